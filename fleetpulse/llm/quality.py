"""Quality rules: a threshold table compiled into one projection of built-in expressions.

Every text is measured once (lengths, symbols, stop words, repeated lines and
passages) and then held against ``RULES``. Words are runs of characters other
than ASCII white space. Everything runs inside Spark's own expressions; one
document is one row, so no document waits for another.

Defined results for odd rows: a null or empty text has no words, so it fails
the base rule and is not kept; repeated documents each get their own row; an
empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.sources.staging import parse_once

SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it with as was on be by are this from or an at not "
    "le la les de des du un une et est en que qui dans pour par sur au avec pas il elle "
    "der die das und ist zu den mit von ein eine nicht sich auf für dem im "
    "el los las una y del al por con para se su no es lo"
).split()


@dataclass(frozen=True)
class Rule:
    """A measure and the range in which a document passes; texts of fewer than ``from_words`` words pass anyway."""

    measure: str
    low: float
    high: float
    from_words: int = 0


#: The ranges are wide enough for ordinary prose in any of the four languages.
RULES = (
    Rule("mean_word_chars", 2.0, 12.0),
    Rule("symbols_per_word", 0.0, 0.1),
    Rule("marks_per_word", 0.0, 0.5),
    Rule("upper_ratio", 0.0, 0.35),
    Rule("stop_word_ratio", 0.06, 1.0, from_words=30),  # in a short text, one word would decide
    Rule("stutter_ratio", 0.0, 0.3),
    Rule("dup_line_ratio", 0.0, 0.4),
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(hashes: Column) -> Column:
    """How many positions lie in a ``WINDOW``-word window that occurs twice or more.

    ``hashes`` holds one 64-bit hash per word. Windows are compared by a hash of
    their word hashes; equal windows are found by sorting, so a text of n words
    costs n log n. Most texts repeat nothing and stop after the distinct count.
    """
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            twice = F.filter(s, lambda e, j: ((j > 0) & (F.get(s, j - 1)["h"] == e["h"]))
                             | F.coalesce(F.get(s, j + 1)["h"] == e["h"], F.lit(False)))
            return F.sort_array(F.transform(twice, lambda e: e["i"]))

        def union_length(at: Column) -> Column:
            steps = F.transform(at, lambda p, j: F.when(j == 0, WINDOW).otherwise(
                F.least(F.lit(WINDOW), p - F.get(at, j - 1))))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

        return _let(_let(placed, starts), union_length)

    def count(h: Column) -> Column:
        windows = F.transform(F.slice(h, 1, F.size(h) - (WINDOW - 1)), lambda x, i: F.xxhash64(
            x, *[F.get(h, i + k) for k in range(1, WINDOW)]))
        return F.when(F.size(h) <= WINDOW, F.lit(0).cast("long")).otherwise(
            _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long"))
                 .otherwise(covered(w))))

    return _let(hashes, count)


def measures(text: Column) -> dict[str, Column]:
    """The counts that the rules build on; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))

    def of_words(w: Column) -> Column:
        hashes = F.transform(w, lambda x: F.xxhash64(x))
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.size(F.filter(w, lambda x, i: (i > 0) & (F.get(w, i - 1) == x))).cast("long").alias("n_stutters"),
            repeated_words(hashes).alias("n_repeat_words"))

    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda x: x != "")
    return {
        "words": _let(words, of_words),
        "word_chars": F.length(F.regexp_replace(text, f"[{SPACE}]+", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long"),
        "n_marks": F.regexp_count(text, F.lit("[!?]")).cast("long"),
        "n_upper": F.regexp_count(text, F.lit("[A-Z]")).cast("long"),
        "lines": _let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))),
    }


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean expression that holds if every rule of the table does."""
    passed = F.lit(True)
    for r in rules:
        passed = passed & (F.col(r.measure).between(r.low, r.high) | (F.col("n_words") < r.from_words))
    return passed


def score_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with its counts, ratios, ``base_failed`` and ``kept`` in a struct column ``quality``."""
    others = [F.col(f"`{c}`") for c in docs.columns]
    kept_row = docs.select(F.struct(*others).alias("row"))
    m = parse_once(kept_row, ["row"], measures(F.col(f"row.`{text}`")))
    m = m.select("row", "words.*", "lines.*", "word_chars", "n_symbols", "n_marks", "n_upper")
    per_word = lambda c: F.col(c) / F.greatest(F.col("n_words"), F.lit(1))
    ratios = m.select(
        "*",
        per_word("word_chars").alias("mean_word_chars"),
        per_word("n_symbols").alias("symbols_per_word"),
        per_word("n_marks").alias("marks_per_word"),
        (F.col("n_upper") / F.greatest(F.col("word_chars"), F.lit(1))).alias("upper_ratio"),
        per_word("n_stop_words").alias("stop_word_ratio"),
        per_word("n_stutters").alias("stutter_ratio"),
        (F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))).alias("dup_line_ratio"),
        ((F.col("n_words") < MIN_WORDS)
         | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))).alias("base_failed"))
    names = [c for c in ratios.columns if c != "row"]
    return ratios.select("row.*", F.struct(*names, (~F.col("base_failed") & verdict(rules)).alias("kept"))
                         .alias("quality"))


def keep_good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass the base rule and the threshold table, columns unchanged."""
    return score_quality(docs, rules).where("quality.kept").select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, ratios and the keep decision for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    q = score_quality(docs)
    return q.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "mean_word_chars", "symbols_per_word", "marks_per_word", "upper_ratio", "stop_word_ratio",
        "stutter_ratio", "dup_line_ratio")])
