"""Collocations equal those of a plain count over all phrases, with exact arithmetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from fleetpulse.llm import collocations as C


def expected(rows: list[tuple[str | None, str | None]]) -> list[tuple]:
    """Counts every phrase of every language in plain Python."""
    found = defaultdict(Counter)
    sizes = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for n in (1, 2, 3):
                found[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= 10}
        scored = []
        for p, a in frequent.items():
            if any(100 * b >= 50 * a for q, b in frequent.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                continue
            score, _, left, right = min((1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, sizes[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:2000], 1)]
    return sorted(out)


def test_corpus(spark, small_dir):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("lang", "text").collect()]
    got = sorted(map(tuple, C.document_collocations(spark, small_dir).collect()))
    assert got == expected(rows)
    assert len(got) > 1000


@pytest.mark.parametrize("seed", [1, 2])
def test_random_texts(spark, seed):
    """Few made-up words, so that many phrases repeat, overlap and tie."""
    random.seed(seed)
    words = ["a", "B", "é", "日本", "x\xa0y", ",", "\t", "\n", "c", "d", "\x00"]
    rows = [(random.choice(["en", "de", None, "und", ""]), " ".join(random.choices(words, k=random.randrange(60)))) for _ in range(300)]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "lang string, text string, count int, phrase string").repartition(7)
    assert sorted(map(tuple, C.collocations(C.phrase_counts(docs)).collect())) == expected(rows)


def test_odd_rows(spark):
    rows = [("en", None), ("en", ""), (None, "a a " * 20), (None, "a a " * 20), ("fr", " ".join(["mot de passe"] * 40_000)), ("fr", "x")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, C.collocations(C.phrase_counts(docs)).collect())) == expected(rows)
    assert C.collocations(C.phrase_counts(docs.limit(0))).collect() == []


def test_large_counts_are_exact(spark):
    """Made-up counts whose products pass 64 bits."""
    big = 3 * 10**12 + 7
    counts = spark.createDataFrame(
        [("en", 0, "", 9 * big), ("en", 1, "new", big + 5), ("en", 1, "york", big + 11), ("en", 2, "new york", big)],
        "lang string, n_words int, phrase string, count long")
    row = C.collocations(counts).first()
    assert row.score == 1_000_000 * big * big // ((big + 5) * (big + 11))
