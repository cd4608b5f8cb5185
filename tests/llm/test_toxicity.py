"""Accuracy on documents that the model has not learned from."""

from __future__ import annotations

import random

from fleetpulse.llm.toxicity import document_toxicity, fit, keep_civil_documents, score_texts


def test_held_out_documents(spark, data_root):
    rows = document_toxicity(spark, f"{data_root}/sf0.1").where("held_out").join(
        spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    clean = [r.predicted for r in rows if not r.toxic]
    assert sum(toxic) >= 0.9 * len(toxic)
    assert sum(clean) <= 0.01 * len(clean)
    assert all((r.score >= 0.5) == r.predicted and 0 <= r.score <= 1 for r in rows)


def corpus():
    """Made-up texts; the toxic ones hold invented insults."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(["ba", "re", "ti", "on", "al", "es", "um"]) for _ in range(rng.randrange(1, 5)))
    rows = []
    for i in range(400):
        words = [word() for _ in range(rng.randrange(20, 200))]
        if i % 4 == 0:
            for _ in range(1 + len(words) // 25):
                words[rng.randrange(len(words))] = rng.choice(["zorgface", "quibhead", "zorgling"])
        rows.append((i, " ".join(words), i % 4 == 0))
    return rows


def test_filter_and_odd_rows(spark):
    rows = corpus()
    odd = [(1000, None, 0), (1001, "", 0), (None, "x", 0), (1002, "fine words " * 50_000, 0)]
    docs = spark.createDataFrame([(i, t, int(x)) for i, t, x in rows] + odd, "doc_id long, text string, toxicity int")
    labels = spark.createDataFrame([(i, int(x)) for i, _, x in rows[:300]] + [(None, 1), (5, None)], "doc_id long, toxic int")
    kept = keep_civil_documents(docs.withColumnRenamed("toxicity", "toxic"), labels)
    assert kept.columns == ["doc_id", "text", "toxic"]
    ids = {r.doc_id for r in kept.collect()}
    assert {1000, 1001, 1002, None} <= ids
    assert len(ids & {i for i, _, x in rows[300:] if x}) <= 1
    assert len(ids & {i for i, _, x in rows[300:] if not x}) >= 74


def test_without_toxic_labels(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert fit([("a b c", False)]) is None and fit([]) is None
    assert score_texts(docs, None).first().toxicity == 0
    assert score_texts(docs.limit(0), fit([(t, x) for _, t, x in corpus()])).collect() == []
