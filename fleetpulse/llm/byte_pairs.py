"""Byte-level BPE encoding in linear time, and decoding.

A text is cut by the split pattern of its vocabulary, and every match is encoded
by itself. A match that is a token of the vocabulary becomes that token. Any
other is read from its end: an automaton over the tokens, with bytes as Latin-1
characters, has found the longest token that ends at each place. It is taken if
the merges would leave it beside the token to its right. If not, the next shorter
one is tried, and a place without a token left sends the search one token back.
Tokens that all fit their neighbours are exactly what the merges make, and a
place that failed once fails always, so no place is searched twice.

Which characters are letters, numbers or spaces is asked of the tiktoken library,
since its tables may be older or newer than those of Python's regular expressions.

Defined results for odd rows: a null or empty text has no ids; repeated rows each
get their ids; an empty table gives an empty result; other columns don't matter.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from fleetpulse.llm.batches import slices, texts_of

#: The split pattern, with ``L``, ``N`` and ``S`` in braces for the letters, numbers and spaces.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+")
#: Letters that the pattern takes as one match, whatever stands around them.
PLAIN_WORD = re.compile(" ?[A-Za-z]+").fullmatch
STEP_BYTES = 4 << 20
MAX_KNOWN_CHUNKS = 500_000
#: Longer chunks hardly come again and are not remembered.
LONGEST_KNOWN = 64


def read_ranks(file: str) -> dict[bytes, int]:
    """The tokens of a rank file (base64 token and rank per line) with their ids."""
    with open(file, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


def character_classes() -> dict[str, str]:
    """The letters, numbers and spaces of the tiktoken library, as ranges for a regular expression."""
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    found = {}
    for name, pattern in (("L", r"\p{L}"), ("N", r"\p{N}"), ("S", r"\s")):
        lone_bytes = tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        codes = np.array([ord(c) for c in lone_bytes.decode(lone_bytes.encode_ordinary(everything))])
        starts = np.flatnonzero(np.diff(codes, prepend=-2) != 1)
        ends = np.append(starts[1:], len(codes)) - 1
        found[name] = "".join(rf"\U{a:08x}-\U{b:08x}" for a, b in zip(codes[starts], codes[ends]))
    return found


class _KnownChunks(dict):
    """The ids of chunks of text, worked out when first asked for."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, chunk: str) -> bytes:
        ids = array("I", self.encode(chunk)).tobytes()
        if len(chunk) <= LONGEST_KNOWN:
            if len(self) >= MAX_KNOWN_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids


class BytePairs:
    """A byte-level BPE vocabulary, prepared for encoding and decoding."""

    def __init__(self, ranks: dict[bytes, int], classes: dict[str, str]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.length = [len(t) for t in self.tokens]
        # The two tokens that the last merge joins to each token; single bytes and tokens that no merge reaches have none.
        self.halves = {ranks[t]: (ranks[h[0]], ranks[h[1]]) for t in ranks if len(t) > 1 and len(h := self._merge_to_halves(t)) == 2}
        made = {t for t in ranks if len(t) == 1 or ranks[t] in self.halves}
        self.automaton = ahocorasick.Automaton()
        self.shorter = [-1] * len(self.tokens)
        for t in made:
            self.automaton.add_word(t.decode("latin-1"), ranks[t])
            self.shorter[ranks[t]] = next((ranks[t[k:]] for k in range(1, len(t)) if t[k:] in made), -1)
        self.automaton.make_automaton()
        self.fits = lru_cache(1 << 18)(self._fits)
        self.pattern = re.compile(SPLIT.format(**classes))
        # The pattern always cuts after a character before a space, and after letters before anything else.
        self.chunks = re.compile(" ?[A-Za-z]+(?![^ -@])|[{S}]*[^{S}]+|[{S}]+".format(**classes)).findall
        self.known = _KnownChunks(self._encode_chunk)

    def _merge_to_halves(self, token: bytes) -> list[bytes]:
        """The parts of a token before its last merge: the lowest-ranked pair is joined first, the leftmost of equals."""
        parts = [token[k:k + 1] for k in range(len(token))]
        while len(parts) > 2:
            rank, k = min((self.ranks.get(a + b, len(self.tokens)), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.tokens):
                break
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _fits(self, left: int, right: int) -> bool:
        """Whether the merges leave two tokens side by side.

        Their merges are undone from the last to the first. What then touches must not be
        joined before the merge that was just undone takes one of the two away.
        """
        until = len(self.tokens)
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], until) < until:
                return False
            a, b = (t if t in self.halves else -1 for t in (left, right))
            if a == b == -1:
                return True
            if a > b:
                until, left = left, self.halves[left][1]
            else:  # of equal merges, the left one comes first, so one across the border would precede this
                until, right = right + 1, self.halves[right][0]

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        longest = [-1]
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            if end + 1 == len(longest):  # the longest comes first
                longest.append(token)
        length, shorter, fits = self.length, self.shorter, self.fits
        failed = set()
        found = [longest[-1]]
        at = len(piece) - length[found[0]]
        token = longest[at]
        while at:
            right = found[-1] if found else None
            while token >= 0 and (at - length[token] in failed or found and not fits(token, right)):
                token = shorter[token]
            if token >= 0:
                found.append(token)
                at -= length[token]
                token = longest[at]
            else:
                failed.add(at)
                last = found.pop()
                at += length[last]
                token = shorter[last]
        return found[::-1]

    def _encode_chunk(self, chunk: str) -> list[int]:
        pieces = [chunk] if PLAIN_WORD(chunk) else self.pattern.findall(chunk)
        return [i for piece in pieces for i in self.encode_piece(piece.encode())]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        return np.frombuffer(b"".join(map(self.known.__getitem__, self.chunks(text))), np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def _prepared(file_content: tuple[tuple[bytes, int], ...], classes: tuple[tuple[str, str], ...]) -> BytePairs:
    return BytePairs(dict(file_content), dict(classes))


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id, ids`` for ``docs`` (``doc_id, text``)."""
    vocabulary = _broadcast(docs.sparkSession, ranks_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _prepared(*vocabulary.value)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            for part in slices(batch, sizes, STEP_BYTES):
                ids = [pairs.encode(t) for t in texts_of(part["text"]).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32))], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def with_decoded_bytes(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that its ``ids`` stand for, none for null."""
    vocabulary = _broadcast(encoded.sparkSession, ranks_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _prepared(*vocabulary.value)
        for batch in batches:
            for part in slices(batch, pc.fill_null(pc.list_value_length(batch["ids"]), 0).to_numpy().astype(np.int64), STEP_BYTES // 4):
                texts = [b"" if ids.values is None else pairs.decode(ids.values.to_numpy()) for ids in part["ids"]]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=[*part.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))


def _broadcast(spark: SparkSession, ranks_file: str):
    """The vocabulary of a rank file, which has a fixed size, for all tasks."""
    return spark.sparkContext.broadcast((tuple(read_ranks(ranks_file).items()), tuple(character_classes().items())))


def document_byte_pairs(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the bytes that they decode to."""
    file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), file)
    return with_decoded_bytes(encoded, file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
