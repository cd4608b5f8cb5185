"""Exact counts and base scores against plain Python; the model against the base on texts it has not learned from."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import language_model
from fleetpulse.llm.language_model import document_scores, fill_filter, level_of, mix, read_levels, score_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_filter_holds_levels():
    keys = mix(np.arange(1, 20_001, dtype=np.uint64))
    counts = np.random.default_rng(2).zipf(1.8, 10_000).clip(1, 10**6)
    filters = np.stack([fill_filter(keys[:10_000][keys[:10_000] >> np.uint64(63) == h], counts[keys[:10_000] >> np.uint64(63) == h], 1 << 18)
                        for h in (0, 1)])
    got = read_levels(filters, keys)
    assert (got[:10_000] >= level_of(counts)).all()
    assert (got[:10_000] == level_of(counts)).mean() > 0.95
    assert (got[10_000:] == 0).mean() > 0.95


def expected(rows, trained):
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)), None] for _, t in rows]
    count = Counter(w for t, ok in zip(tokens, trained) if ok for w in t)
    n = sum(count.values())
    base = lambda w: math.log10((count[w] + 0.5) / (n + 0.5 * (len(count) + 1)))
    return [(i, len(t), sum(count[w] > 0 for w in t), n, sum(map(base, t))) for (i, _), t in zip(rows, tokens)]


def same(got, want):
    got, want = (sorted(x, key=lambda r: (r[0] is not None, r)) for x in (got, want))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4]
        assert g[4] == pytest.approx(w[4], rel=1e-9)


def test_corpus(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    got = document_scores(spark, small_dir).collect()
    out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in docs}
    same([(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got],
         expected(docs, [not out[i] for i, _ in docs]))
    assert all(r.held_out == out[r.doc_id] for r in got)
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "A a É"), (3, "A a É"), (None, "a b"), (5, "long words " * 50_000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, score int")
    for trained in ("doc_id < 4", "false"):
        got = [tuple(r)[:5] for r in score_documents(docs, F.expr(trained)).collect()]
        same(got, expected(rows, [trained != "false" and i is not None and i < 4 for i, _ in rows]))
    assert score_documents(docs.limit(0), docs.doc_id > 0).collect() == []


def test_filter_grows_beyond_what_is_sent_at_once(spark, tiny_dir, monkeypatch):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    scores = lambda: sorted(map(tuple, score_documents(docs, docs.doc_id % 2 == 0).collect()))
    whole = scores()
    monkeypatch.setattr(language_model, "BROADCAST_BITS", 1 << 18)
    assert scores() == whole
