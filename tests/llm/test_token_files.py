"""Packed ids come back unchanged and equal the tokenizer's own ids of the whole text."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpulse.llm.token_files import (BLOCK, WordEncoder, document_token_files, pack_ids, read_token_files, unpack_ids,
                                        write_token_files)

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoder():
    with open(FILE, encoding="utf-8") as f:
        return WordEncoder(f.read())


@pytest.mark.parametrize("ids", [
    [], [0], [2**32 - 1, 0], [7] * 5000, list(range(BLOCK + 1)), [5] * 3000 + [2**31] + [9] * 3000])
def test_packing(ids):
    ids = np.array(ids, np.uint32)
    data = pack_ids(ids)
    assert np.array_equal(unpack_ids(data), ids)
    if len(ids) > BLOCK:
        assert np.array_equal(unpack_ids(data, range(1, 2)), ids[BLOCK:2 * BLOCK])


def test_packing_of_random_ids():
    rng = np.random.default_rng(1)
    ids = (rng.pareto(0.5, 20_000) * 100).clip(0, 2**32 - 1).astype(np.uint32)
    assert np.array_equal(unpack_ids(pack_ids(ids)), ids)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n\t'sdé́ .,"))),
                      max_size=5))
def test_ids_of_words_are_the_ids_of_the_text(encoder, texts):
    ids, lengths = encoder.encode(pa.array(texts, pa.large_string()))
    want = [[*encoder.tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in texts]
    assert lengths.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


def test_a_word_is_encoded_once_whatever_its_case_and_the_marks_after_it():
    with open(FILE, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    encoder.encode(pa.array(["Größe größe, größe) GRÖSSE", "größe% größe..."], pa.large_string()))
    assert set(encoder.known.recent) == {"größe", "grösse", ",", ")", "%", "..."}


# Odd texts made up for the test: signs beside letters, marks that combine, endings, and added tokens in either case.
@pytest.mark.parametrize("text", [
    "a×. é÷. é. ª. µ! ǆ. 中. …. x.y,z", "H\u0331. h\u0331. e\u0301. E\u0301, =\u0338", "don't. it's, 's. x'S! rock'n.'s",
    "x<|endoftext|>. <|ENDOFTEXT|>. a<|startoftext|>b|>", " \u00a0.\u2003a.\u0085b. ", ".", "é", "\n"])
def test_ids_of_texts_that_are_cut_at_marks(encoder, text):
    for texts in [text], ["", text, "", ". x", text, ""]:
        ids, lengths = encoder.encode(pa.array(texts, pa.large_string()))
        want = [[*encoder.tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in texts]
        assert lengths.tolist() == [len(w) for w in want]
        assert ids.tolist() == [i for w in want for i in w]


def test_files_of_a_corpus(spark, small_dir, encoder):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = sorted(document_token_files(spark, small_dir).collect())
    assert [r.doc_id for r in rows] == sorted(texts)
    start = 0
    for r in rows:
        ids = [*encoder.tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)


def test_odd_rows(spark, scratch_dir, encoder):
    rows = [(3, None, 1), (1, "", 1), (2, "the <|endoftext|> 's x", 1), (2, "the <|endoftext|> 's x", 1), (None, "a", 1),
            (9, "long " * 200_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, seq int")
    write_token_files(docs, f"{scratch_dir}/a", FILE)
    got = sorted(read_token_files(spark, f"{scratch_dir}/a").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 1, 2, 2, 3, 9]
    text = {r[0]: r[1] for r in rows}
    for r in got:
        assert r.ids == [*encoder.tokenizer.encode(text[r.doc_id] or "", add_special_tokens=False).ids, 1]
    write_token_files(docs.limit(0), f"{scratch_dir}/b", FILE)
    assert read_token_files(spark, f"{scratch_dir}/b").collect() == []
