"""Classes of near copies against all pairs of small corpora built here."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fleetpulse.llm.near_copies import (aligned, components, document_classes, keep_first_copies, labelled, near_copy_classes,
                                         text_key)


def longest_common(a, b, band):
    """The longest common subsequence in which the n-th of equal items meets the n-th, at most ``band`` apart."""
    a, b = ([(w, x[:i].count(w)) for i, w in enumerate(x)] for x in (a, b))
    t = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a)):
        for j in range(len(b)):
            t[i + 1][j + 1] = max(t[i][j + 1], t[i + 1][j], t[i][j] + 1 if a[i] == b[j] and abs(i - j) <= band else 0)
    return t[-1][-1]


def test_alignment():
    rng = random.Random(1)
    for _ in range(300):
        a, b = (np.array([rng.randrange(6) for _ in range(rng.randrange(1, 30))], np.uint32) for _ in range(2))
        band = rng.randrange(12)
        _, at_a, at_b = np.intersect1d(labelled(a), labelled(b), return_indices=True)
        assert aligned(at_a, at_b, band) == longest_common(a.tolist(), b.tolist(), band)


def test_classes_are_those_of_all_pairs(spark):
    """Made-up copies edited so differently that many are near only to a few others, or to none."""
    rng = random.Random(5)
    rows = []
    for group in range(12):
        base = [f"g{group}w{i}" for i in range(rng.randrange(40, 250))]
        for n in range(120 if group == 0 else 12):
            text = list(base)
            for _ in range(rng.randrange(1 + len(base) // 15)):
                text[rng.randrange(len(text))] = f"edit{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(text)))
    windows = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for _, t in rows]
    least = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if least[i] != least[j] and len(windows[i] & windows[j]) >= 0.8 * len(windows[i] | windows[j]):
                new, old = sorted((least[i], least[j]))
                least = [new if x == old else x for x in least]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = docs.select("doc_id", text_key().alias("key")).join(near_copy_classes(docs), "key").collect()
    of = {r.doc_id: r.class_id for r in found}
    assert len(set(least)) > 30
    assert all(least[i] == least[c] for i, c in of.items())
    links = len(rows) - len(set(least))
    assert len(rows) - len(set(of.values())) >= 0.98 * links


def corpus():
    """Made-up texts: one large group edited apart from its base, pairs, exact copies and lone texts."""
    rng = random.Random(7)
    word = lambda: "w" + str(rng.randrange(5000))
    rows, of = [], {}
    for group in range(120):
        base = [word() for _ in range(rng.randrange(60, 400))]
        for n in range(150 if group == 0 else rng.choice([1, 1, 2, 4])):
            text = list(base)
            for _ in range(n and max(1, len(text) // 80)):
                text[rng.randrange(len(text))] = word()
            of[len(rows)] = group
            rows.append((len(rows), " ".join(text), group))
    for i in range(0, len(rows), 5):
        of[len(rows)] = of[i]
        rows.append((len(rows), rows[i][1], -1))
    return rows, of


def test_groups_are_found_and_kept_apart(spark):
    rows, of = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    first = {}
    for i, group in sorted(of.items()):
        first.setdefault(group, i)
    kept = keep_first_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(first.values())


def test_copies_near_only_to_their_base_are_found_across_batches(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(400)]  # made-up words
    rows = [(0, " ".join(base))]
    for n in range(1, 200):
        text = list(base)
        for i in rng.sample(range(400), 7):
            text[i] = f"edit{n}-{i}"
        rows.append((n, " ".join(text)))
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 20)
    try:
        classes = near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        spark.conf.set(size, before)
    assert {r.class_id for r in classes} == {0}


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a b"), (4, "a b"), (5, "b a"), (None, "x y z"), (6, long), (7, long + " end"),
            (8, "a  b"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(keep_first_copies(docs).collect(), key=str) == sorted(
        docs.where("doc_id IN (1, 5, 6) OR text = 'x y z'").union(docs.where("doc_id = 4").limit(1)).collect(), key=str)
    assert near_copy_classes(docs.limit(0)).collect() == []


@pytest.mark.parametrize("links", [[], [(1, 2), (3, 2), (3, 9)], [(i, i + 1) for i in range(60)] + [(100, 70), (70, 101)]])
def test_components(spark, links):
    root = {}
    for a, b in links * 70:
        root[a] = root[b] = min(root.get(a, a), root.get(b, b))
    got = components(spark.createDataFrame(links, "a long, b long"))
    assert {r.key: r.root for r in got.collect()} == root


def test_corpus_has_a_class_per_document(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    rows = document_classes(spark, tiny_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.collect())
    assert all(r.class_id <= r.doc_id for r in rows)
