"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on windows typical of toxic texts,
one on windows of ordinary texts. A window is one word. It is spelled three
ways, forwards, backwards and turned by a letter, so that a familiar word saves
enough to show in a compressed length that counts whole bytes. A window is
toxic if the toxic dictionary makes it shorter than the ordinary one does by a
calibrated share of its length, and a text is toxic if the share of its toxic
windows reaches a calibrated threshold.

The dictionaries and thresholds are learned from a bounded sample of labelled
documents, ``MAX_SAMPLE`` per label of up to ``MAX_SAMPLE_CHARS`` characters.
Typical of toxic texts are words that begin, or are, as many more of the toxic
than of the ordinary documents' words do. Every document is scored on its whole
text, each distinct word once.

Defined results for odd rows: a null or empty text scores 0; without labelled
toxic documents every text scores 0; a document with several labels counts as
toxic if one of them is; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fleetpulse.llm.batches import Remembered, slices, texts_of, words_of

MAX_SAMPLE = 3000
MAX_SAMPLE_CHARS = 100_000
#: A beginning must be this many times as frequent among toxic documents, this many standard deviations off.
LEAST_LIFT, LEAST_DEVIATIONS, LEAST_DOCUMENTS = 6.0, 5.0, 4
DICTIONARY_BYTES = {"toxic": 16_000, "ordinary": 110_000}
SAVINGS = (0.25, 0.3, 0.35, 0.4, 0.45)
STEP_BYTES = 8 << 20
MAX_KNOWN_WORDS = 200_000

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EDGES = ".,;:!?()\"'*#$%&|<>"


def _core(word: str) -> str:
    return word.lower().strip(_EDGES)


def _window(word: str) -> bytes:
    return f" {word} {word[::-1]} {word[1:]}{word[:1]}".encode()


def _beginnings(word: str) -> list[str]:
    """The first 4 to 9 letters, and the whole word, marked by a blank."""
    return [word[:k] for k in range(4, min(len(word), 9) + 1)] + [word + " "]


def _dictionary(windows: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the windows themselves where they are too few to train on."""
    random.Random(0).shuffle(windows)  # training reads stretches of neighbouring windows
    try:
        return zstandard.train_dictionary(size, windows).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(windows))[-size:].ljust(8, b" ")


@dataclass
class ToxicityModel:
    """Two dictionaries, the least saving of a toxic window, and the share of such windows in a toxic text."""

    toxic: bytes
    ordinary: bytes
    saving: float = SAVINGS[0]
    share: float = 1.0

    def savings(self, words: Iterable[str]) -> Iterator[float]:
        """By what share of its length each word is shorter with the toxic dictionary."""
        settings = zstandard.ZstdCompressionParameters.from_level(
            12, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_dict_id=0, write_checksum=0, min_match=3)
        a, b = (zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), compression_params=settings)
                for d in (self.toxic, self.ordinary))
        for w in words:
            if len(w) < 3:
                yield 0.0
            else:
                window = _window(w)
                yield (len(b.compress(window)) - len(a.compress(window))) / len(window)


def _share(toxic: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The share of toxic windows, drawn towards 0 in short texts."""
    return np.maximum(toxic - 0.5, 0) / (words + 30)


def fit(texts: list[tuple[str, bool]]) -> ToxicityModel | None:
    """Learns from ``(text, toxic)`` pairs; None without toxic ones."""
    split = [(Counter(w for x in _WORD.findall(t) if len(w := _core(x)) > 2), toxic) for t, toxic in texts]
    n_toxic = sum(toxic for _, toxic in split)
    n_ordinary = len(split) - n_toxic
    if not n_toxic:
        return None
    begun = [Counter(), Counter()]
    for words, toxic in sorted(split, key=lambda s: not s[1]):
        found = {b for w in words for b in _beginnings(w)}
        begun[toxic].update(found if toxic else found & begun[True].keys())
    typical = set()
    for b, k in begun[True].items():
        every = (k + begun[False][b]) / len(split)
        expected = n_toxic * every
        spread = math.sqrt(expected * (1 - n_toxic / len(split))) + 1e-9
        if (k >= min(LEAST_DOCUMENTS, n_toxic) and k - expected >= LEAST_DEVIATIONS * spread
                and k * n_ordinary >= LEAST_LIFT * begun[False][b] * n_toxic):
            typical.add(b)
    toxic_words, ordinary_words = Counter(), Counter()
    for words, toxic in split:
        for w, k in words.items():
            if toxic and any(b in typical for b in _beginnings(w)):
                toxic_words[w] += k
            elif not toxic:
                ordinary_words[w] += k
    if not toxic_words:
        return None
    repeated = lambda c, most: [_window(w) for turn in range(most) for w, k in sorted(c.items()) if k > turn]
    model = ToxicityModel(
        _dictionary(repeated(toxic_words, 200) * 3, DICTIONARY_BYTES["toxic"]),
        _dictionary(repeated(Counter({w: k for w, k in ordinary_words.items() if w not in toxic_words}), 5), DICTIONARY_BYTES["ordinary"]))
    names = list({w for words, _ in split for w in words})
    saved = dict(zip(names, model.savings(names)))
    label, total = np.array([t for _, t in split]), np.array([w.total() for w, _ in split])
    best = math.inf
    for saving in SAVINGS:
        share = _share(np.array([sum(k for w, k in words.items() if saved[w] >= saving) for words, _ in split]), total)
        for cut in np.unique(share[share > 0]):
            # A clean text that is rejected weighs as much as two toxic ones that pass.
            cost = np.mean(share[label] < cut) + 2 * (np.mean(share[~label] >= cut) if n_ordinary else 0)
            if cost < best:
                best, model.saving, model.share = cost, saving, float(cut)
    return model


def sample_texts(docs: DataFrame, labels: DataFrame) -> list[tuple[str, bool]]:
    """Up to ``MAX_SAMPLE`` labelled texts of either kind, the same ones on every run."""
    marked = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    order = F.xxhash64("doc_id", F.lit("sample"))
    picked = [marked.where(kind).orderBy(order).limit(MAX_SAMPLE) for kind in ("toxic", "NOT toxic")]
    wanted = F.broadcast(picked[0].union(picked[1]))  # a bounded number of ids
    texts = docs.select("doc_id", "text").where(F.length("text") <= MAX_SAMPLE_CHARS).join(wanted, "doc_id").groupBy("doc_id").agg(
        F.first("toxic").alias("toxic"), F.min("text").alias("text"))
    return [(r.text, r.toxic) for r in sorted(texts.collect())]


def score_texts(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """The rows of ``docs`` as a struct ``row``, and their ``toxicity`` from 0 to 1; 0.5 and more is toxic."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    if model is None:
        return rows.withColumn("toxicity", F.lit(0.0))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        known = Remembered(MAX_KNOWN_WORDS)
        for batch in batches:
            texts = batch["row"].field("text")
            sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            for part in slices(batch, sizes, STEP_BYTES):
                names, index, starts = words_of(texts_of(part["row"].field("text")))
                marks = known.look_up([_core(w) for w in names], lambda new: (b"\1" if s >= m.saving else b"\0" for s in m.savings(new)))
                toxic = np.append(0, np.cumsum(np.frombuffer(b"".join(marks), np.uint8)[index], dtype=np.int64))[starts]
                ratio = _share(np.diff(toxic), np.diff(starts)) / m.share
                yield pa.RecordBatch.from_arrays([part["row"], pa.array(ratio**2 / (1 + ratio**2))], names=["row", "toxicity"])

    return rows.mapInArrow(score, StructType([*rows.schema.fields, StructField("toxicity", DoubleType())]))


def keep_civil_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not toxic by a model learned from ``labels`` (``doc_id, toxic``)."""
    return score_texts(docs, fit(sample_texts(docs, labels))).where("toxicity < 0.5").select("row.*")


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned without a fifth of the documents by their id."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return score_texts(docs, fit(sample_texts(docs, labels))).select("row.*", "toxicity").select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
