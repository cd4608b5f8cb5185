"""The search against all inner products."""

from __future__ import annotations

import math

import numpy as np

from fleetpulse.llm.vector_search import nearest_embeddings, top_k


def all_pairs(rows, queries, k=5):
    """``(query, rank, id, score)`` by scoring every row for every query."""
    ok = [(i, np.floor(256 * np.array(v, float))) for i, v in rows
          if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, v in ok:
        if q in queries:
            best = sorted((-int(v[:len(w)] @ w[:len(v)]), i) for i, w in ok if i != q)[:k]
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    return sorted(out)


def test_corpus(spark, small_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()]
    got = sorted(tuple(r) for r in nearest_embeddings(spark, small_dir).collect())
    assert got == all_pairs(rows, {i for i, _ in rows if i % 50 == 0})


def test_odd_vectors_and_ties(spark):
    rng = np.random.default_rng(3)
    same = [0.5, -0.25, 0.125]
    rows = [(i, same) for i in range(40)] + [(i, rng.normal(size=3).round(2).tolist()) for i in range(40, 900)]
    rows += [(900, None), (901, [None, 1.0, 1.0]), (902, [float("nan"), 1.0, 1.0]), (903, [float("inf"), 0.0, 0.0]),
             (None, same), (904, []), (905, [1.0]), (906, [0.0, 0.0, 0.0]), (907, [9.0, 9.0, 9.0, 9.0])]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, score int")
    wanted = {0, 50, 400, 900, 901, 905, 906, 907}
    got = sorted(tuple(r) for r in top_k(df, df.where(df.vec_id.isin(*wanted))).collect())
    assert got == all_pairs(rows, wanted)


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_k(df, df.where("vec_id = 0")).collect()] == [(0, 1, 1, 256 * 512)]
    assert top_k(df.where("vec_id = 0"), df.where("vec_id = 0")).collect() == []
    assert top_k(df.limit(0), df.limit(0)).collect() == []
