"""Ids equal those of the sentencepiece library, and decode to the text."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fleetpulse.llm.sentence_pieces import Pieces, document_pieces, encode_documents, model_path


@pytest.fixture(scope="module")
def pieces():
    with open(model_path(), "rb") as f:
        return Pieces(f.read())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=model_path())


def ids_of(pieces, texts):
    ids, ends = pieces.encode(pa.array(texts, pa.large_string()))
    return [ids[a:b].tolist() for a, b in zip([0, *ends], ends)]


def test_odd_texts(pieces, library):
    texts = ["", " ", "a", " a", "a ", "", "  a  b", "\n\n a\tb", "▁x", "<s>", "<0x41>", "日本\U0001f600é", "aaaaaaaaaaaaa", "x" * 5000,
             "\0", "the end", *(" " * n for n in range(1, 70)), *(" " * n + "\n" for n in range(1, 40))]
    assert ids_of(pieces, texts) == library.encode(texts)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("   \nabcdeilnorst.,é▁"))), max_size=4))
def test_any_texts(pieces, library, texts):
    got = ids_of(pieces, texts)
    assert got == library.encode(texts)
    assert [pieces.decode(i) for i in got] == [t.replace("▁", " ") for t in texts]


def test_corpus(spark, small_dir, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = document_pieces(spark, small_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.restored and r.n_tokens == len(r.ids) and r.ids == library.encode(texts[r.doc_id])


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (1, "", 0), (None, "a", 0)], "doc_id long, text string, ids int")
    assert [r.n_tokens for r in encode_documents(docs, model_path()).collect()] == [0, 0, 1]
    assert encode_documents(docs.limit(0), model_path()).collect() == []
