"""Near-duplicate documents by Order MinHash.

Words are runs of characters other than ASCII white space, and a text's k-mers
are its five-word windows, each labelled with how many equal ones came before.
For each of ``SKETCHES`` hash functions the two least k-mers are taken and kept
in text order, so a sketch agrees only where two texts share k-mers in the same
order. Texts that agree in a band of three sketches form a bucket, and near
copies share one all but surely. Buckets are compared in two passes. In the
first, they are sorted with the following sketches as the finer order, and each
text is a candidate with the most similar of the few texts before it. This joins
most groups at a cost linear in the number of texts. The second takes the buckets
whose texts are still in different classes. The task that holds such a bucket
compares them all and returns only links that join two classes, so no pair is
left out for the size of its bucket, and n texts give fewer than n links. Large
buckets are split over tasks.

Candidates are verified on the k-mers of their whole texts: at least
``SIMILARITY`` of the distinct ones of both are common, and a banded alignment
finds at least half of them in the same order. Linked texts form classes.

Exact copies count as one text throughout and get the class of that text; texts
are told apart by a 64-bit hash. Defined results for odd rows: a text of fewer
than five words has one k-mer, all its words, so texts without words form one
class, null among them; a class is named by its least ``doc_id``, which is null
only if all its ids are; an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetpulse.llm.batches import slices, texts_of, words_of
from fleetpulse.sinks.tables import fresh_dir, work_root

WINDOW = 5
SIMILARITY = 0.8
ALIGNED = 0.5
SKETCHES = 60
BAND = 3
#: How many texts before it in a sorted bucket a text is compared with.
NEIGHBOURS = 4
#: About so many k-mers of a bucket are compared at once with as many others.
PART_KMERS = 100_000
#: Two texts at ``SIMILARITY`` agree in about 0.64 of the sketches; fewer than this share is out of reach.
AGREEING = 0.35
STEP_BYTES = 4 << 20
MAX_BROADCAST_TEXTS = 1_000_000

_RANDOM = np.random.default_rng(20)
_FACTORS = (_RANDOM.integers(0, 2**63, SKETCHES, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 2**63, SKETCHES, dtype=np.uint64)
_POWERS = [pow(0x9E3779B97F4A7C15, k, 2**64) for k in range(WINDOW)]


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def kmers_of(texts: pa.LargeStringArray) -> list[np.ndarray]:
    """The hashes of every text's five-word windows, in text order."""
    names, index, starts = words_of(texts)
    words = np.fromiter((xxh64_intdigest(w) for w in names), np.uint64, len(names))[index]
    n = max(0, len(words) - WINDOW + 1)
    rolled = np.zeros(n, np.uint64)
    for k, p in enumerate(_POWERS):
        rolled += words[k:k + n] * np.uint64(p)
    rolled = _mix(rolled)
    out = []
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a >= WINDOW:
            out.append(rolled[a:b - WINDOW + 1])
        else:
            out.append(_mix(np.array([sum(int(w) * p for w, p in zip(words[a:b], _POWERS)) + int(b - a)], object)
                            .__mod__(2**64).astype(np.uint64)))
    return out


def order_sketches(kmers: np.ndarray) -> np.ndarray:
    """``SKETCHES`` hashes, each of the two least labelled k-mers in text order."""
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    again = np.concatenate([[False], ranked[1:] == ranked[:-1]])
    if again.any():
        at = np.arange(len(kmers))
        label = np.empty(len(kmers), np.uint64)
        label[order] = at - np.maximum.accumulate(np.where(again, 0, at))
        kmers = _mix(kmers + label * np.uint64(0x2545F4914F6CDD1D))
    least = np.full((2, SKETCHES), 0)
    every = np.arange(SKETCHES)
    best = np.full((2, SKETCHES), np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(kmers), 4096):  # long texts in parts, so that the table of hashes stays small
        hashed = kmers[a:a + 4096] * _FACTORS[:, None] + _OFFSETS[:, None]
        for _ in range(min(2, hashed.shape[1])):
            i = hashed.argmin(axis=1)
            h = hashed[every, i]
            hashed[every, i] = np.iinfo(np.uint64).max
            first, second = h < best[0], (h >= best[0]) & (h < best[1])
            best[1], least[1] = np.where(first, best[0], np.where(second, h, best[1])), np.where(
                first, least[0], np.where(second, i + a, least[1]))
            best[0], least[0] = np.where(first, h, best[0]), np.where(first, i + a, least[0])
    if len(kmers) == 1:
        least[1] = least[0]
    early, late = np.minimum(*least), np.maximum(*least)
    return _mix(kmers[early] * np.uint64(3) + _mix(kmers[late] + np.uint64(1)))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _steps(batches):
        kmers = kmers_of(texts_of(part["text"]))
        sketches = np.array([order_sketches(k) for k in kmers])
        bands = sketches[:, ::BAND]
        for k in range(1, BAND):
            bands = _mix(bands + _mix(sketches[:, k::BAND] + np.uint64(k)))
        short = (sketches >> np.uint64(56)).astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [part["key"], pa.array([len(k) for k in kmers], pa.int64()), pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
             pa.array([s.tobytes() for s in short], pa.binary())], names=["key", "n", "bands", "short"])


def _pack_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The k-mers of each text in text order, 32 bits of each hash."""
    for part in _steps(batches):
        kmers = [(k >> np.uint64(32)).astype(np.uint32).tobytes() for k in kmers_of(texts_of(part["text"]))]
        yield pa.RecordBatch.from_arrays([part["key"], pa.array(kmers, pa.binary())], names=["key", "kmers"])


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        yield from slices(batch, sizes, STEP_BYTES)


def _short(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SKETCHES)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs ``a, b`` among rows ``band, value, short, key`` in that order: each text and the most similar before it."""
    held = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        rows = [*(batch[c].to_numpy() for c in ("band", "value", "key")), _short(batch["short"])]
        if held:
            rows = [np.concatenate(x) for x in zip(held, rows)]
        band, value, key, short = rows
        best, partner = np.full(len(key), AGREEING), np.full(len(key), -1)
        for lag in range(1, min(NEIGHBOURS, len(key) - 1) + 1):
            same = np.flatnonzero((band[lag:] == band[:-lag]) & (value[lag:] == value[:-lag]))
            alike = (short[same + lag] == short[same]).mean(axis=1)
            better = alike > best[same + lag]
            best[same[better] + lag], partner[same[better] + lag] = alike[better], same[better]
        held = [x[-NEIGHBOURS:] for x in rows]
        found = np.flatnonzero(partner >= 0)
        pairs = np.sort(np.stack([key[found], key[partner[found]]]), axis=0)
        a, b = np.unique(pairs, axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def labelled(kmers: np.ndarray) -> np.ndarray:
    """32-bit ``kmers`` with how many equal ones came before in the high bits, so that all differ."""
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    at = np.arange(len(kmers))
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    out = np.empty(len(kmers), np.uint64)
    out[order] = ranked + ((at - np.maximum.accumulate(np.where(first, at, 0))).astype(np.uint64) << np.uint64(32))
    return out


def aligned(at_a: np.ndarray, at_b: np.ndarray, band: int) -> int:
    """How many partners, at places ``at_a`` and ``at_b`` of two texts, can be kept in the same order and at most ``band`` apart.

    This is the longest rising run of places in the second text, taken in the order of the first.
    """
    near = np.abs(at_a - at_b) <= band
    places = at_b[near][np.argsort(at_a[near])]
    if (places[1:] > places[:-1]).all():
        return len(places)
    ends: list[int] = []
    for p in places.tolist():
        i = bisect_left(ends, p)
        ends[i:i + 1] = [p]
    return len(ends)


def is_near_copy(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two texts are near copies, by their 32-bit k-mers in text order.

    Where a fifth of the k-mers differ, partners are at most a quarter of the longer text apart, which is the band.
    """
    a, b = labelled(a), labelled(b)
    common, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    in_a, in_b, in_both = (np.count_nonzero(x < 2**32) for x in (a, b, common))
    if in_both < SIMILARITY * (in_a + in_b - in_both):
        return False
    longer = max(len(a), len(b))
    return aligned(at_a, at_b, longer // 4 + 1) >= ALIGNED * longer


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = [is_near_copy(np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32))
                for a, b in zip(batch["kmers_a"], batch["kmers_b"])]
        yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))


def _joining(texts: pa.Table) -> pa.Table:
    """Links ``a, b`` that join different classes among ``texts`` of one bucket, by the roots of the classes.

    Texts of the bucket's largest class are not compared with each other, nor are those of one part if there are two.
    """
    root, part, largest = (texts[c].to_numpy() for c in ("root", "part", "largest"))
    short = _short(texts["short"])
    kmers = [np.frombuffer(k.as_buffer(), np.uint32) for k in texts["kmers"]]
    sets = [np.unique(k) for k in kmers]
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    chosen = np.zeros(len(ids), bool)
    across = part.min() != part.max()
    now, links = root.copy(), []
    for i in np.flatnonzero(root != largest):
        others = (now != now[i]) & ((short == short[i]).mean(axis=1) >= AGREEING)
        if across:
            others &= part != part[i]
        if not others.any():
            continue
        own = ids[starts[i]:starts[i] + sizes[i]]
        chosen[own] = True
        common = np.add.reduceat(chosen[ids], starts, dtype=np.int64)
        chosen[own] = False
        for j in np.flatnonzero(others & (common >= SIMILARITY * (sizes + sizes[i] - common))):
            if now[j] != now[i] and is_near_copy(kmers[i], kmers[j]):
                links.append((root[i], root[j]))
                now[now == now[j]] = now[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read back, so that what follows does not repeat its work."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _kmers(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """``key, kmers`` for the texts of the distinct ``keys``."""
    keys = _stored(keys, "keys")
    if keys.count() <= MAX_BROADCAST_TEXTS:
        keys = F.broadcast(keys)
    texts = keyed.join(keys, "key", "left_semi").groupBy("key").agg(F.first("text").alias("text"))
    return texts.mapInArrow(_pack_kmers, "key long, kmers binary")


def _near(keyed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the candidate ``pairs`` whose texts are near copies."""
    kmers = _stored(_kmers(keyed, pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()), "kmers")
    both = pairs.join(kmers.toDF("b", "kmers_b"), "b").join(kmers.toDF("a", "kmers_a"), "a")
    return _stored(both.select("a", "b", "kmers_a", "kmers_b").mapInArrow(_verify, "a long, b long"), "links")


def _apart(rooted: DataFrame) -> DataFrame:
    """The rows ``band, value, key, root, n`` of buckets with texts of several classes, in cells to be compared.

    A bucket is dealt into parts of about ``PART_KMERS`` k-mers, and each two parts meet in a cell.
    """
    bucket = ["band", "value"]
    classes = rooted.groupBy(*bucket, "root").agg(F.count("*").alias("texts"), F.sum("n").alias("n"))
    mixed = (classes.groupBy(*bucket).agg(F.max(F.struct("texts", "root"))["root"].alias("largest"),
                                          F.count("*").alias("classes"), F.sum("n").alias("all"))
             .where("classes > 1").select(*bucket, "largest", F.ceil(F.col("all") / PART_KMERS).cast("int").alias("parts")))
    dealt = rooted.drop("n").join(mixed, bucket).withColumn("part", F.pmod(F.hash("key"), F.col("parts")))
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select(*bucket, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                    "part", "largest", "key", "root"))


def near_copy_roots(docs: DataFrame) -> DataFrame:
    """``key, root`` for the keys of texts that have near copies; those of a class have the same root."""
    keyed = docs.select(text_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    sketched = keyed.mapInArrow(_sketch, "key long, n long, bands array<long>, short binary")
    texts = _stored(sketched.dropDuplicates(["key"]), "sketches")
    # The short sketches start behind their own band, which all texts of a bucket share.
    rolled = F.concat(F.expr(f"substring(short, {BAND} * band + 1)"), F.expr(f"substring(short, 1, {BAND} * band)"))
    rows = texts.select("key", "short", F.posexplode("bands").alias("band", "value")).select(
        "band", "value", rolled.alias("short"), "key")
    order = ["band", "value", "short", "key"]
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    pairs = _stored(sorted_rows.mapInArrow(_neighbours, "a long, b long").distinct(), "candidates")
    roots = components(_near(keyed, pairs))

    rooted = texts.join(roots, "key", "left").select(
        "key", F.coalesce("root", "key").alias("root"), "n", F.posexplode("bands").alias("band", "value"))
    apart = _stored(_apart(rooted), "apart")
    compared = _kmers(keyed, apart.select("key").distinct()).join(texts.select("key", "short"), "key")
    cells = apart.join(compared, "key").groupBy("band", "value", "low", "high")
    joined = components(_stored(cells.applyInArrow(_joining, "a long, b long"), "links"))
    moved = roots.join(joined.toDF("root", "top"), "root", "left").select("key", F.coalesce("top", "root").alias("root"))
    return moved.union(joined.join(roots, "key", "left_anti"))


def components(links: DataFrame) -> DataFrame:
    """``key, root``: the least key that each linked key reaches.

    Every key takes the least root among its neighbours and then its root's root, until
    nothing changes; the second step halves the length of chains. Each pass is checkpointed.
    """
    work_root(links.sparkSession)  # sets the shared checkpoint folder
    edges = links.union(links.select("b", "a")).distinct().toDF("key", "other").checkpoint()
    roots = edges.groupBy("key").agg(F.least("key", F.min("other")).alias("root")).checkpoint()
    while True:
        seen = edges.join(roots.toDF("other", "r"), "other").groupBy("key").agg(F.min("r").alias("r"))
        near = roots.join(seen, "key").select("key", "root", F.least("root", "r").alias("new"))
        above = roots.toDF("new", "top")
        moved = near.join(above, "new").select("key", "root", F.least("new", "top").alias("new")).checkpoint()
        roots = moved.select("key", F.col("new").alias("root"))
        if moved.where("root <> new").isEmpty():
            return roots


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """``key, class_id, first_key`` for the key of every text; the class's first text is the one that has its id."""
    roots = near_copy_roots(docs)
    ids = docs.select(text_key().alias("key"), "doc_id").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    rooted = _stored(ids.join(roots, "key", "left").select("key", "doc_id", F.coalesce("root", "key").alias("root")), "texts")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")
    classes = rooted.groupBy("root").agg(first)
    return rooted.join(classes, "root").select("key", F.col("first.doc_id").alias("class_id"),
                                               F.col("first.key").alias("first_key"))


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near copies, the one with the least id."""
    names = docs.columns
    classes = near_copy_classes(docs)
    firsts = _stored(classes.where("key = first_key").select(
        F.col("key").alias("first_key"), F.col("class_id").alias("first_id")), "kept")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), text_key().alias("of_key"),
                       F.col("doc_id").alias("of_id"))

    def is_first(df: DataFrame) -> Column:
        return (df["of_key"] == firsts["first_key"]) & df["of_id"].eqNullSafe(firsts["first_id"])

    # Rows that repeat both id and text are rare; only they are gathered to keep one.
    ids = rows.select("of_key", "of_id").groupBy("of_key", "of_id").count().where("count > 1")
    repeated = _stored(ids.join(firsts, is_first(ids), "left_semi").select("of_key"), "repeated")
    kept = rows.join(firsts, is_first(rows), "left_semi").select("of_key", "row")
    once = kept.join(repeated, "of_key", "left_semi").groupBy("of_key").agg(F.first("row").alias("row"))
    return kept.join(repeated, "of_key", "left_anti").unionByName(once).select("row.*")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    classes = near_copy_classes(docs).select("key", "class_id")
    return docs.select("doc_id", text_key().alias("key")).join(classes, "key").select("doc_id", "class_id")
