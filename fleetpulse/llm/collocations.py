"""Phrases of two or three words that occur together more often than their parts suggest.

Frequent phrases are mined in two passes, by partitioning. The texts are divided
into ``SHARDS`` shards. A phrase with ``MIN_COUNT`` occurrences has its share of
them, ``MIN_COUNT / SHARDS``, in at least one shard, however large each is. So
the first pass counts all phrases of every shard, by hash, and keeps those with
that many. What any shard kept is then counted over all texts, by its words.

The kept phrases reach the second pass as a table of ``FILTER_BITS`` bits. It
only saves work: a phrase that passes by chance is counted like the others and
found to be rare. In very large corpora more of them pass, and the second pass
shuffles more.

Upper-case ASCII letters are lowered. The characters in ``BREAKS`` end a piece,
and no phrase goes beyond its piece. Words are separated by blanks and tabs.
Everything is counted by language.

Defined results for odd rows: a null text is empty; a null language is ``und``;
repeated rows count each time; an empty table has no phrases; other columns
don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetpulse.llm.batches import slices
from fleetpulse.sinks.tables import fresh_dir

MIN_COUNT = 10
MAX_WORDS = 3
SHARDS = 4
BEST = 2000
#: A phrase goes if a longer one has at least this share of its occurrences.
COVERED_PERCENT = 50
BREAKS = b".,;:!?\n\x0b\x0c\r"
FILTER_BITS = 28
BLOCK_BITS = 16
STEP_BYTES = 3 << 20

_CHARACTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + BREAKS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(BREAKS))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def words_in_pieces(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words, the index of every word in text order, and the number of the piece that it is in."""
    codes = np.frombuffer("\n".join(texts).encode().translate(_CHARACTERS), np.uint8)
    inside = (codes != 32) & (codes != 10)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(ends - starts))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(codes[inside]))
    coded = words.dictionary_encode()
    pieces = np.searchsorted(np.flatnonzero(codes == 10), starts)
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), pieces


class _Phrases:
    """All phrases of some texts of one language: their hashes and where they begin, by number of words."""

    def __init__(self, lang: str, texts: list[str]):
        self.names, self.index, pieces = words_in_pieces(texts)
        seed = xxh64_intdigest(lang)
        words = np.fromiter((xxh64_intdigest(w, seed) for w in self.names), np.uint64, len(self.names))[self.index]
        self.starts, self.hashes, hashed = [], [], words
        for n in range(1, MAX_WORDS + 1):
            if n > 1:
                hashed = _mix(hashed[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[n - 1:]) if len(hashed) else hashed
            at = np.flatnonzero(pieces[:len(hashed)] == pieces[n - 1:])
            self.starts.append(at)
            self.hashes.append(hashed[at])

    def counted(self, kept: np.ndarray) -> Iterator[tuple[list[str], np.ndarray]]:
        """Per number of words, the phrases whose hash is in the table ``kept``, with their counts."""
        for n, (at, hashes) in enumerate(zip(self.starts, self.hashes), 1):
            bit = hashes >> np.uint64(64 - FILTER_BITS)
            at = at[kept[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1]
            key = np.zeros(len(at), np.int64)
            for k in range(n):  # numbered anew with each word, so that the keys stay small
                key = np.unique(key * len(self.names) + self.index[at + k], return_inverse=True)[1]
            _, first, counts = np.unique(key, return_index=True, return_counts=True)
            words = [[self.names[i] for i in self.index[at[first] + k]] for k in range(n)]
            yield list(map(" ".join, zip(*words))), counts


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """Texts of about ``STEP_BYTES`` at a time, each time of one language."""
    for batch in batches:
        batch = batch.take(pc.sort_indices(batch["lang"]))
        langs = batch["lang"].dictionary_encode()
        cuts = [0, *(np.flatnonzero(np.diff(langs.indices.to_numpy())) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            part = batch.slice(a, b - a)
            for some in slices(part, pc.binary_length(part["text"]).to_numpy().astype(np.int64), STEP_BYTES):
                yield some["lang"][0].as_py(), some["text"].to_pylist()


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every phrase as often as it occurs, but no more often than makes it frequent; the last byte is the shard's number."""
    shard = np.uint64(TaskContext.get().partitionId() % SHARDS)
    for lang, texts in _by_language(batches):
        for hashes in _Phrases(lang, texts).hashes:
            found, counts = np.unique(hashes >> np.uint64(8) << np.uint64(8) | shard, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(found, np.minimum(counts, local_support())).view(np.int64))], names=["key"])


def local_support() -> int:
    """How often a frequent phrase occurs in at least one shard."""
    return -(-MIN_COUNT // SHARDS)


def _bits(block: pa.Table) -> pa.Table:
    bits = np.zeros(1 << BLOCK_BITS, bool)
    bits[block["bit"].to_numpy()] = True
    return pa.table({"block": block["block"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})


def _locally_frequent(texts: DataFrame) -> bytes:
    """The table of phrases that are frequent in some shard: ``FILTER_BITS`` decide on the bit of a hash."""
    keys = texts.mapInArrow(_hashes, "key long").repartition("key").groupBy("key").count().where(F.col("count") >= local_support())
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    blocks = keys.select(F.shiftright(place, BLOCK_BITS).alias("block"), place.bitwiseAND((1 << BLOCK_BITS) - 1).alias("bit"))
    table = np.zeros((1 << FILTER_BITS - BLOCK_BITS, 1 << BLOCK_BITS - 3), np.uint8)
    for row in blocks.distinct().groupBy("block").applyInArrow(_bits, "block long, bits binary").toLocalIterator():
        table[row.block] = np.frombuffer(row.bits, np.uint8)
    return table.tobytes()


def phrase_counts(docs: DataFrame) -> DataFrame:
    """``lang, n_words, phrase, count`` for all phrases of up to ``MAX_WORDS`` words in ``docs`` (``lang, text``) that
    occur ``MIN_COUNT`` times or more; the row with no words has the number of all words of the language."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    kept = docs.sparkSession.sparkContext.broadcast(_locally_frequent(texts))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(kept.value, np.uint8)
        for lang, some in _by_language(batches):
            phrases = _Phrases(lang, some)
            for n, (names, counts) in enumerate([([""], np.array([len(phrases.index)])), *phrases.counted(table)]):
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(names)), pa.repeat(pa.scalar(n, pa.int32()), len(names)), pa.array(names, pa.string()), pa.array(counts)],
                    names=["lang", "n_words", "phrase", "count"])

    found = texts.mapInArrow(count, "lang string, n_words int, phrase string, count long")
    counts = found.groupBy("lang", "n_words", "phrase").agg(F.sum("count").alias("count")).where(f"count >= {MIN_COUNT} OR n_words = 0")
    path = fresh_dir(docs.sparkSession, "phrases")
    counts.write.parquet(path)
    return docs.sparkSession.read.schema(counts.schema).parquet(path)


def collocations(counts: DataFrame) -> DataFrame:
    """The ``BEST`` phrases of every language by score: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is the phrase's own count. It is cut in two where that gives the lowest score,
    1,000,000 * a * a / (l * r) for parts that occur ``l`` and ``r`` times. ``counts`` is as from ``phrase_counts``.
    """
    words = F.split("phrase", " ")
    phrases = counts.where("n_words > 1").select("lang", "n_words", "phrase", F.col("count").alias("a"), words.alias("words"))

    def part(first: Column | int, n: Column | int) -> Column:
        return F.array_join(F.slice("words", first, n), " ")

    places = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    cuts = places.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("n_words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.where("n_words > 0").select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    cuts = cuts.select("lang", "phrase", "a", "k", "l", "r", (wide["a"] * wide["a"]).alias("aa"), (wide["l"] * wide["r"]).alias("lr"))
    scored = cuts.select("lang", "phrase", "a", F.struct(F.expr("1000000BD * aa DIV lr").alias("score"), "k", "l", "r").alias("cut"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut"))

    inner = phrases.where("n_words > 2").withColumn("n", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("n") + 1)))
    longer = inner.groupBy("lang", part(F.col("at"), F.col("n")).alias("phrase")).agg(F.max("a").alias("longer"))
    own = lowest.join(longer, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {COVERED_PERCENT} * a")

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = own.withColumn("rank", F.row_number().over(order)).where(f"rank <= {BEST}")
    return best.join(counts.where("n_words = 0").select("lang", F.col("count").alias("n")), "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of all documents, by language."""
    return collocations(phrase_counts(spark.read.parquet(f"{data_dir}/documents.parquet")))
