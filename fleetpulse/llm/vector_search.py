"""Exact top-k search by inner product with MaxScore.

Components are turned into integers. Each dimension is a term and the values of
a shard's vectors in it are the term's postings, kept together with their
least and greatest value. For a query, that bounds what a term can add to a
score. Terms that together cannot lift a vector into the best k are
non-essential: the search sums the essential postings for all vectors of the
shard, then probes the others term by term, only for vectors that can still
compete. Nothing is approximated.

Queries are packed in blocks and vectors in shards. A block meets every shard
in a grid of cells, so the work spreads over the cluster whatever the number of
queries, and no task holds more than one block and one shard at a time. The
best k of each shard are merged per query.

Defined results for odd rows: rows whose id or vector is null, or whose vector
holds a null or non-finite component, take no part; missing components of
shorter vectors count as 0; rows that repeat a query's id are not its
candidates; a query repeated with the same vector is asked once; ties go to the
smaller id; an empty table gives an empty result. Scores are exact below 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 256
SHARD = 8192
QUERY_BLOCK = 2048
#: Every n-th vector is scored first, for a first bound on the k-th best score.
SAMPLE_STEP = 32

_PACKED = "dim int, ids binary, postings binary"
_HITS = "query_id long, query_key long, vec_id long, score long"


def _pack(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Rows ``vec_id, v`` as groups of up to ``most`` vectors, a column of values per dimension."""
    for batch in batches:
        for at in range(0, batch.num_rows, most):
            part = batch.slice(at, most)
            sizes = part["v"].value_lengths().to_numpy()
            dim = int(sizes.max())
            matrix = np.zeros((part.num_rows, dim))
            matrix[np.arange(dim) < sizes[:, None]] = part["v"].flatten().to_numpy()
            yield dim, part["vec_id"].to_numpy().tobytes(), matrix.T.tobytes()


def _pack_rows(most: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, ids, postings in _pack(batches, most):
            yield pa.RecordBatch.from_pydict({"dim": pa.array([dim], pa.int32()), "ids": [ids], "postings": [postings]})
    return pack


def best_of_shard(query: np.ndarray, own: int, ids: np.ndarray, postings: np.ndarray, low: np.ndarray, high: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the shard's vectors that can be among the ``k`` best for ``query``, ties included.

    ``postings`` has a row per dimension; ``low`` and ``high`` are its least and greatest values.
    """
    terms = np.flatnonzero(query)
    weight = query[terms]
    least = np.minimum(weight * low[terms], weight * high[terms])
    most = np.maximum(weight * low[terms], weight * high[terms])
    at = np.arange(len(ids))[ids != own]
    if len(at) == 0:
        return ids[at], np.empty(0)
    sample = at[::SAMPLE_STEP] if len(at) > k * SAMPLE_STEP else at
    scores = weight @ postings[terms][:, sample] if len(terms) else np.zeros(len(sample))
    bound = np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
    # Terms by what they can add beyond their least; those that stay below the bound together are non-essential.
    order = np.argsort(most - least)
    reach = least.sum() + np.cumsum((most - least)[order])
    split = int(np.searchsorted(reach, bound))
    essential = terms[order[split:]]
    scores = query[essential] @ postings[essential] if len(essential) else np.zeros(len(ids))
    scores = scores[at]
    rest = most[order[:split]].sum()
    for term in order[:split][::-1]:
        near = scores + rest >= bound
        at, scores = at[near], scores[near]
        scores = scores + weight[term] * postings[terms[term], at]
        rest -= most[term]
    if len(scores) > k:
        near = scores >= np.partition(scores, -k)[-k]
        at, scores = at[near], scores[near]
    return ids[at], scores


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, own = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                postings = np.frombuffer(row["postings"]).reshape(row["dim"], -1)
                queries = np.frombuffer(row["queries"]).reshape(row["query_dim"], -1).T
                dim = min(row["dim"], row["query_dim"])
                low, high = postings.min(axis=1), postings.max(axis=1)
                found: list[tuple] = []
                for i, q in enumerate(queries):
                    vec, score = best_of_shard(q[:dim], own[i], ids, postings[:dim], low[:dim], high[:dim], k)
                    order = np.lexsort((vec, -score))[:k]
                    found.append((np.full(len(order), own[i]), np.full(len(order), (row["block"] << 32) + i), vec[order],
                                  score[order].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 names=[c.split()[0] for c in _HITS.split(", ")])
    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``vectors`` with the greatest scores for each of ``queries``.

    Both hold ``vec_id`` and an array ``embedding``.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        v = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")).cast("double"))
        return df.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & whole & (F.size("embedding") > 0)
                        ).select(F.col("vec_id").cast("long"), v.alias("v"))

    packed = usable(queries).distinct().mapInArrow(_pack_rows(QUERY_BLOCK), _PACKED).select(
        F.col("dim").alias("query_dim"), F.col("ids").alias("query_ids"), F.col("postings").alias("queries"),
        F.monotonically_increasing_id().alias("block_id")).checkpoint()
    # A row per block of queries, never per query.
    numbered = packed.withColumn("block", F.row_number().over(Window.orderBy("block_id")) - 1)
    blocks = packed.count()
    cells = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) * 2 // max(1, blocks))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = numbered.drop("block_id").withColumn("cell", every(cells))
    shards = usable(vectors).mapInArrow(_pack_rows(SHARD), _PACKED).withColumn(
        "cell", F.pmod(F.xxhash64("ids"), F.lit(cells)).cast("int")).withColumn("block", every(max(1, blocks)))
    hits = shards.join(asked, ["block", "cell"]).mapInArrow(_search(k), _HITS)
    best = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every embedding whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))
