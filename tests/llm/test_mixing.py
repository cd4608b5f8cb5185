"""Targets against repeated resharing, and what the mix takes against its targets."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from fleetpulse.llm.mixing import document_mix, mix_documents, source_targets


def reshared(sizes: dict) -> dict:
    """Shares 150% of all sizes by weight, again and again, until no source is above twice its size."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, full = 1.5 * sum(sizes.values()), {}
    while True:
        open_ = [s for s in names if s not in full]
        part = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = [s for s in open_ if part[s] > 2 * sizes[s]]
        if not above:
            return {**full, **part}
        for s in above:
            full[s] = 2 * sizes[s]
            left -= full[s]


@pytest.mark.parametrize("sizes", [
    {"a": 100}, {"a": 1000, "b": 10, "c": 10, None: 5}, {"a": 10, "b": 1000, "c": 400, "d": 5, "é": 70, "Z": 33},
    {"a": 0, "b": 7}, {f"s{i}": i * i for i in range(1, 30)}])
def test_targets(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(df).collect()}
    assert got == pytest.approx(reshared(sizes))


def test_mix_of_a_corpus(spark, small_dir):
    rows = document_mix(spark, small_dir).collect()
    assert sorted(rows) == sorted(document_mix(spark, small_dir).collect())
    sources = {r.doc_id: r.source for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    taken, target = Counter(), {}
    for r in rows:
        assert r.taken <= 2 * r.size
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
    for s in target:
        assert taken[s] == pytest.approx(target[s], rel=0.02)


def test_rows_of_the_mix(spark):
    data = [(i, None if i % 7 == 0 else "w " * (i % 5), "big" if i % 3 else None, "x") for i in range(300)]
    docs = spark.createDataFrame(data + data[:20], "doc_id long, text string, source string, size string")
    got = Counter(mix_documents(docs).collect())
    once = Counter(docs.collect())
    assert mix_documents(docs).columns == docs.columns
    per_source = defaultdict(int)
    for row, n in got.items():
        assert n <= 2 * once[row]
        per_source[row.source] += n
    assert set(per_source) == {"big", None}
    assert mix_documents(docs.limit(0)).collect() == []
