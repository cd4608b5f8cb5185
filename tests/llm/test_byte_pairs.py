"""Ids equal those of the tiktoken library, and decoding gives the bytes back."""

from __future__ import annotations

import hashlib
import os
import time

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpulse.llm.byte_pairs import BytePairs, character_classes, document_byte_pairs, encode_documents, read_ranks, with_decoded_bytes

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def pairs():
    return BytePairs(read_ranks(FILE), character_classes())


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("multi", pat_str=PATTERN, mergeable_ranks=read_ranks(FILE), special_tokens={})


@settings(max_examples=1500, deadline=None)
@given(text=st.one_of(
    st.text(alphabet=st.characters(exclude_categories=["Cs"])),
    st.text(alphabet=st.sampled_from(" \n\t  \x1cabetinrsoABé'sdll1２೧.,-ßдл公交")),
    st.text(alphabet="aeinrst", min_size=20, max_size=200)))
def test_ids_are_those_of_the_library(pairs, library, text):
    ids = pairs.encode(text)
    assert ids.tolist() == library.encode_ordinary(text)
    assert pairs.decode(ids) == text.encode()


def test_every_character_is_split_as_in_the_library(pairs, library):
    codes = [*range(0xD800), *range(0xE000, 0x110000)]
    text = "".join(f"a{chr(c)}1{chr(c)} {chr(c)}" for c in codes)
    assert pairs.encode(text).tolist() == library.encode_ordinary(text)


def test_unreachable_tokens_are_found_only_as_whole_pieces():
    """Made-up ranks: no merge leads to ``abcd``, since ``bc`` is joined first."""
    ranks = {bytes([b]): b for b in range(256)} | {b"bc": 256, b"abcd": 257, b"ab": 258, b"cd": 259}
    small = BytePairs(ranks, character_classes())
    library = tiktoken.Encoding("small", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ("abcd", "abcde", "xabcd", "abab cdcd abcd"):
        assert small.encode(text).tolist() == library.encode_ordinary(text)


def test_time_grows_with_the_length_of_a_word(pairs, library):
    word = "abracadabraxyzzy" * 4000
    assert pairs.encode(word[:50_000]).tolist() == library.encode_ordinary(word[:50_000])
    seconds = []
    for n in (1, 8):
        start = time.perf_counter()
        pairs.encode(word * n)
        seconds.append(time.perf_counter() - start)
    assert seconds[1] < 24 * seconds[0]


def test_corpus(spark, small_dir, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = document_byte_pairs(spark, small_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        ids = library.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(texts[r.doc_id].encode()).hexdigest())


def test_odd_rows(spark, library):
    rows = [(1, None, 0, "x"), (2, "", 0, "x"), (3, "a  b", 0, "x"), (3, "a  b", 0, "x"), (None, "ok", 0, "x"), (4, "long words " * 100_000, 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids int, decoded string")
    encoded = encode_documents(docs, FILE)
    got = sorted(with_decoded_bytes(encoded, FILE).collect(), key=lambda r: r.doc_id or 0)
    assert [r.doc_id for r in got] == [None, 1, 2, 3, 3, 4]
    text = {r[0]: r[1] or "" for r in rows}
    assert all(r.ids == library.encode_ordinary(text[r.doc_id]) and r.decoded == text[r.doc_id].encode() for r in got)
    assert with_decoded_bytes(encode_documents(docs.limit(0), FILE), FILE).collect() == []
    assert with_decoded_bytes(spark.createDataFrame([(None,)], "ids array<int>"), FILE).first().decoded == b""
