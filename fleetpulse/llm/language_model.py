"""Language-model scoring with a log-frequency Bloom filter.

Words are lower-cased and counted over the training documents. Pairs of
neighbouring words are kept in a Bloom filter that holds their counts on a
logarithmic scale: a pair on level q is entered once for each level up to q.
The filter is sent to the workers, in parts if it is large, and a pair's count is read back by probing
level after level until one is missing. Pairs are smoothed with the exact
counts of single words:

    P(w | h) = (c(h, w) + PRIOR * P(w)) / (c(h) + PRIOR)

Words are counted in hashed slices that each task can hold: documents are packed
in blocks, a block sends each slice its distinct words once, and gets their
totals back. So no word, however frequent, weighs on one task, and the counts
follow the corpus. The filter takes at least ``BITS_PER_PAIR`` for each distinct
pair, however many there are. At most ``BROADCAST_BITS`` of it are sent at once;
each part is probed in a pass of its own, and the levels of all passes come
together before a text is scored.

Defined results for odd rows: a null or empty text is one end of text; a null
``doc_id`` counts as not held out; repeated rows are scored and learned from
each time; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetpulse.llm.batches import packed, slices, texts_of, unpacked, words_of
from fleetpulse.sinks.tables import fresh_dir

PRIOR = 300.0
LEVEL_BASE = 1.5
MAX_LEVEL = 60
PROBES = 2
BITS_PER_PAIR = 16
LEAST_FILTER_BITS = 1 << 13
BROADCAST_BITS = 1 << 29
BLOCK_BYTES = 8 << 20
#: So many words of all blocks are merged by one task.
SLICE_WORDS = 1 << 21
LEAST_SLICES = 128
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: The end of a text; a word's hash is never this value.
END = np.uint64(2**64 - 1)


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _pairs(words: np.ndarray) -> np.ndarray:
    """A key for each word with the one before it; the first follows an end."""
    return mix(np.concatenate([[END], words[:-1]]) * np.uint64(3) + mix(words))


def level_of(count: np.ndarray) -> np.ndarray:
    return np.minimum(1 + np.floor(np.log(count) / np.log(LEVEL_BASE) + 1e-9), MAX_LEVEL).astype(np.int64)


def _bits(keys: np.ndarray, level: int, probe: int, size: int) -> np.ndarray:
    return mix(keys + np.uint64((level * PROBES + probe) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)


def fill_filter(keys: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """A filter of ``size`` bits, in bytes, holding every key's level."""
    bits = np.zeros(size, bool)
    levels = level_of(counts)
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys, levels = keys[levels >= level], levels[levels >= level]
        for probe in range(PROBES):
            bits[_bits(keys, level, probe, size)] = True
    return np.packbits(bits, bitorder="little")


def read_levels(filters: np.ndarray, keys: np.ndarray, n: int | None = None, first: int = 0) -> np.ndarray:
    """The level of every key, 0 if unseen; ``filters`` has a row for each of ``n`` slices of keys, from ``first`` on."""
    n, size = n or len(filters), filters.shape[1] * 8
    level, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
    for q in range(1, MAX_LEVEL + 1):
        for probe in range(PROBES):
            k = keys[left]
            at = _bits(k, q, probe, size)
            left = left[(filters[_slice(k, n) - first, (at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1]
        if len(left) == 0:
            break
        level[left] = q
    return level


def _slice(keys: np.ndarray, n: int) -> np.ndarray:
    return (keys >> np.uint64(64 - n.bit_length() + 1)).astype(np.int64)


_BLOCKS = "block long, doc_ids array<long>, trained array<boolean>, ends binary, tokens binary, words binary, n_tokens long"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seq = TaskContext.get().partitionId() << 32
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        for part in slices(batch, sizes, BLOCK_BYTES):
            names, index, starts = words_of(texts_of(part["text"]))
            hashes = np.fromiter((min(xxh64_intdigest(w.translate(LOWER)), 2**64 - 2) for w in names), np.uint64, len(names))
            words, place = np.unique(np.append(hashes, END), return_inverse=True)
            tokens = np.insert(place[index], starts[1:], place[-1]).astype("<u4")
            ends = starts[1:] + np.arange(1, len(starts))
            yield pa.RecordBatch.from_arrays(
                [pa.array([seq]), pa.ListArray.from_arrays([0, part.num_rows], part["doc_id"]),
                 pa.ListArray.from_arrays([0, part.num_rows], part["trained"]), pa.array([ends.astype("<i8").tobytes()]),
                 pa.array([packed(tokens)]), pa.array([packed(np.diff(words, prepend=np.uint64(0)))]), pa.array([len(tokens)])],
                names=[c.split()[0] for c in _BLOCKS.split(", ")])
            seq += 1


def _sorted_keys(data: bytes) -> np.ndarray:
    """Ascending keys from their packed differences, which take less room in a shuffle."""
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def _trained_tokens(row: dict) -> np.ndarray:
    """Whether each token of a block belongs to a training document."""
    return np.repeat(np.array(row["trained"], bool), np.diff(np.frombuffer(row["ends"], "<i8"), prepend=0))


def _send(n: int, pairs: bool):
    """Distinct words, or trained pairs, of every block with their counts, in ``n`` slices of the hash."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, tokens, trained = _sorted_keys(row["words"]), unpacked(row["tokens"], "<u4"), _trained_tokens(row)
                if pairs:
                    keys, counts = np.unique(_pairs(words[tokens])[trained], return_counts=True)
                else:
                    keys, counts = words, np.bincount(tokens[trained], minlength=len(words))
                cuts = np.searchsorted(_slice(keys, n), np.arange(n + 1))
                parts = list(zip(cuts[:-1], cuts[1:]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]] * n), pa.array(range(n), pa.int32()), pa.array([packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in parts]),
                     pa.array([packed(counts[a:b].astype("<u4")) for a, b in parts])], names=["block", "slice", "keys", "counts"])
    return send


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All keys of a slice, the place of each row's keys among them, where each row's end, and the total counts."""
    rows = [_sorted_keys(k) for k in table["keys"].to_pylist()]
    counts = np.concatenate([unpacked(c, "<u4") for c in table["counts"].to_pylist()])
    every, place = np.unique(np.concatenate(rows), return_inverse=True)
    return every, place, np.cumsum([len(k) for k in rows]), np.bincount(place, counts, len(every)).astype("<i8")


def _total(table: pa.Table) -> pa.Table:
    _, place, ends, totals = _merged(table)
    back = [packed(x) for x in np.split(totals[place], ends[:-1])]
    distinct = np.zeros(len(back), np.int64)
    distinct[0] = np.count_nonzero(totals)
    return pa.table({"block": table["block"], "slice": table["slice"], "totals": back, "distinct": distinct})


def _filter_slice(table: pa.Table) -> pa.Table:
    keys, _, _, counts = _merged(table)
    size = max(LEAST_FILTER_BITS, 1 << (BITS_PER_PAIR * len(keys)).bit_length())
    return pa.table({"slice": table["slice"][:1], "size": [size], "filter": [fill_filter(keys, counts, size).tobytes()]})


def _filter_part(filters: DataFrame, first: int, last: int, size: int) -> np.ndarray:
    """The filters of the slices from ``first`` to before ``last``, each ``size`` bits wide.

    Sizes are powers of two, so a smaller filter that is repeated answers like itself.
    """
    part = np.zeros((last - first, size // 8), np.uint8)
    for row in filters.where(F.col("slice").between(first, last - 1)).toLocalIterator():
        own = np.frombuffer(row["filter"], np.uint8)
        part[row["slice"] - first] = np.tile(own, part.shape[1] // len(own))
    return part


def _probe(filters, n: int, first: int, last: int):
    """The levels of those pairs of every block that are in the slices from ``first`` to before ``last``."""
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = _pairs(_sorted_keys(row["words"])[unpacked(row["tokens"], "<u4")])
                of = _slice(keys, n)
                levels = read_levels(filters.value, keys[(of >= first) & (of < last)], n, first)
                yield pa.RecordBatch.from_arrays([pa.array([row["block"]]), pa.array([first]), pa.array([last]), pa.array([packed(levels.astype(np.uint8))])],
                                                 names=["block", "first", "last", "levels"])
    return probe


def _score(filters, n: int, first: int, n_train: int, n_distinct: int):
    """Scores of all texts; the slices before ``first`` have been probed, the others are in ``filters``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = filters.value
        for batch in batches:
            for row in batch.to_pylist():
                words, tokens, ends = _sorted_keys(row["words"]), unpacked(row["tokens"], "<u4"), np.frombuffer(row["ends"], "<i8")
                of_word = np.concatenate([unpacked(t["totals"], "<i8") for t in sorted(row["totals"], key=lambda t: t["slice"])])
                end_count = of_word[-1]
                share = (of_word + 0.5) / (n_train + 0.5 * (n_distinct + 1))
                count = of_word[tokens]
                before = np.concatenate([[end_count], count[:-1]])
                level = np.zeros(len(tokens), np.int64)
                keys = _pairs(words[tokens])
                of, known = _slice(keys, n), (count > 0) & (before > 0)  # other pairs can't have been seen
                for part in row.get("probed", ()):
                    level[(of >= part["first"]) & (of < part["last"])] = unpacked(part["levels"], np.uint8)
                here = known & (of >= first)
                level[here] = read_levels(seen, keys[here], n, first)
                level[~known] = 0
                # The middle of a level, on the logarithmic scale; level 1 is a single pair.
                pair = np.where(level > 1, LEVEL_BASE ** (level - 0.5), level)
                pair = np.minimum(pair, np.minimum(count, before))
                chance = (pair + PRIOR * share[tokens]) / (before + PRIOR)
                sums = lambda x: np.diff(np.cumsum(x)[ends - 1], prepend=0)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_tokens": np.diff(ends, prepend=0), "n_known": sums((count > 0).astype(np.int64)),
                    "train_tokens": np.full(len(ends), n_train), "base_score": sums(np.log10(share)[tokens]), "score": sums(np.log10(chance))})
    return score


def score_documents(docs: DataFrame, trained: Column) -> DataFrame:
    """Log10 probabilities of all ``docs`` (``doc_id, text``) under a model of those where ``trained`` holds."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "language_model")
    picked = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(trained, F.lit(False)).alias("trained"))
    picked.mapInArrow(_pack, _BLOCKS).write.option("compression", "zstd").parquet(f"{path}/blocks")
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    in_all = blocks.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    n = max(LEAST_SLICES, 1 << (in_all // SLICE_WORDS).bit_length())
    sent = "block long, slice int, keys binary, counts binary"
    (blocks.mapInArrow(_send(n, False), sent).groupBy("slice").applyInArrow(_total, "block long, slice int, totals binary, distinct long")
     .write.parquet(f"{path}/totals"))
    totals = spark.read.schema("block long, slice int, totals binary, distinct long").parquet(f"{path}/totals")
    n_distinct = totals.agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]
    n_train = blocks.select("trained", "ends").mapInArrow(_count_trained, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    built = "slice int, size long, filter binary"
    blocks.mapInArrow(_send(n, True), sent).groupBy("slice").applyInArrow(_filter_slice, built).write.parquet(f"{path}/filters")
    filters = spark.read.schema(built).parquet(f"{path}/filters")
    size = filters.agg(F.coalesce(F.max("size"), F.lit(LEAST_FILTER_BITS))).first()[0]
    at_once = min(n, max(1, BROADCAST_BITS // size))
    firsts = range(0, n, at_once)
    levels = "block long, first long, last long, levels binary"
    for first in firsts[:-1]:
        part = spark.sparkContext.broadcast(_filter_part(filters, first, first + at_once, size))
        (blocks.select("block", "tokens", "words").mapInArrow(_probe(part, n, first, first + at_once), levels)
         .write.mode("append").parquet(f"{path}/levels"))
        part.destroy()
    back = totals.groupBy("block").agg(F.collect_list(F.struct("slice", "totals")).alias("totals"))
    ready, columns = blocks.join(back, "block"), ["doc_ids", "ends", "tokens", "words", "totals"]
    if len(firsts) > 1:
        probed = spark.read.schema(levels).parquet(f"{path}/levels").groupBy("block").agg(
            F.collect_list(F.struct("first", "last", "levels")).alias("probed"))
        ready, columns = ready.join(probed, "block"), [*columns, "probed"]
    last_part = spark.sparkContext.broadcast(_filter_part(filters, firsts[-1], n, size))
    return ready.select(*columns).mapInArrow(
        _score(last_part, n, firsts[-1], n_train, n_distinct),
        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _count_trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"n": [int(_trained_tokens(row).sum()) for row in batch.to_pylist()]})


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's score under a model that leaves out a fifth of the documents by their id."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_documents(docs, ~held_out()).select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
