"""Quality counts against a plain Python count of the same texts."""

from __future__ import annotations

import re
from collections import Counter

from fleetpulse.llm.quality import document_quality, keep_good_documents, score_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")

# Made-up texts for the edge cases.
ODD = [None, "", " \n\t", "one", "a b c d e", "a b c d e a b c d e", "a a a a a a a a a a a a", "x\n\nx\n x\n\n",
       "a|b <c> & %% $ é ü \U0001f600   z", "w " * 3000, "line one\r\nline one\r\n" * 4,
       "p q r s t p q r s t u v p q r s t q r s t p"]


def counted(text):
    text = text or ""
    w = WORD.findall(text)
    seen = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    inside = {i + k for i in range(len(w) - 4) if seen[tuple(w[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
            len(w) < 10 or 100 * len(inside) > 20 * len(w))


def test_counts_of_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(ODD)], "doc_id long, text string, n_words string")
    rows = {r.doc_id: r for r in score_quality(docs).collect()}
    assert len(rows) == len(ODD)
    for i, t in enumerate(ODD):
        assert tuple(rows[i].quality[c] for c in COUNTS) == counted(t), repr(t)[:60]
        assert rows[i].n_words == "clash"
        assert not (rows[i].quality.base_failed and rows[i].quality.kept)


def test_counts_of_a_corpus(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in document_quality(spark, small_dir).collect():
        assert tuple(r[c] for c in COUNTS) == counted(texts[r.doc_id]), r.doc_id


def test_verdict_follows_the_quality_labels(spark, small_dir):
    q = document_quality(spark, small_dir).join(spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id")
    rows = [(r.quality, r.kept) for r in q.where("NOT base_failed").select("quality", "kept").collect()]
    good = [k for label, k in rows if label == 1]
    bad = [k for label, k in rows if label == 0]
    assert sum(good) >= 0.99 * len(good)
    assert sum(bad) <= 0.1 * len(bad)


def test_short_texts_need_no_stop_words(spark):
    """Made-up lists of ten and of sixty different words without a stop word."""
    docs = spark.createDataFrame([(n, " ".join(f"plain{chr(97 + k // 8)}{chr(97 + k % 8)}" for k in range(n))) for n in (10, 60)], "doc_id long, text string")
    assert [r.doc_id for r in keep_good_documents(docs).collect()] == [10]


def test_keep_leaves_columns_and_takes_empty_tables(spark):
    docs = spark.createDataFrame([(1, "word " * 3)], "doc_id long, text string")
    assert keep_good_documents(docs.limit(0)).collect() == []
    assert keep_good_documents(docs).columns == docs.columns
