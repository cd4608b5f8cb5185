"""Token ids in packed binary segments.

Documents are put in ascending ``doc_id`` order, encoded, and written as a
Parquet table of segments. A segment holds whole documents and about
``SEGMENT_TOKENS`` ids as one binary value of patched frame-of-reference
blocks: each block subtracts its minimum, packs the differences at the width
that fits ``PACKED_SHARE`` of them, and keeps what is too wide in a list of
exceptions. The block starts come first, so one block can be read alone.

    header   "PFB1", block length u4, number of ids u8
    index    start of every block from the beginning of the segment, and the end, u4
    block    minimum u4, number of exceptions u2, width u1, packed differences,
             exception positions u2, exception high parts u4          (little endian)

Spark commits the table, so a task that runs again leaves no half-written file,
and any store that Spark can write to will do.

Defined results for odd rows: a null text is encoded as the empty text, which
is one end id; documents that repeat an id are ordered by a hash of their text;
an empty table gives no documents.
"""

from __future__ import annotations

import os
import re
import string
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.batches import SPACES, Remembered, slices, spread, texts_of
from fleetpulse.sinks.tables import fresh_dir

END_ID = 1
BLOCK = 2048
PACKED_SHARE = 0.95
SEGMENT_TOKENS = 1 << 20
#: Texts of about so many bytes are encoded at a time.
STEP_BYTES = 4 << 20
MAX_KNOWN_WORDS = 200_000
#: Latin letters, which the tokenizer keeps together and lowers one by one.
LETTERS = "".join(c for c in map(chr, range(0x100)) if c.isalpha() and c not in "ªµº")
ONLY_LETTERS = re.compile(f"[{LETTERS.lower()}]+").fullmatch


def _bytes_in(characters: str) -> np.ndarray:
    """Whether each byte is one of some ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


IS_SPACE = _bytes_in(" " + SPACES)
IS_LETTER = _bytes_in(string.ascii_letters)

_HEADER = struct.Struct("<4sIQ")
_BLOCK_HEADER = struct.Struct("<IHB")


def _pack_block(ids: np.ndarray) -> bytes:
    least = int(ids.min())
    above = ids - np.uint32(least)
    width = int(np.partition(above, k := int((len(above) - 1) * PACKED_SHARE))[k]).bit_length()
    bits = np.unpackbits(above.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    high = above >> np.uint32(width) if width < 32 else np.zeros_like(above)
    at = np.flatnonzero(high)
    return b"".join((_BLOCK_HEADER.pack(least, len(at), width), np.packbits(bits.ravel(), bitorder="little").tobytes(),
                     at.astype("<u2").tobytes(), high[at].astype("<u4").tobytes()))


def _unpack_block(data: memoryview, n: int) -> np.ndarray:
    least, exceptions, width = _BLOCK_HEADER.unpack_from(data)
    a = _BLOCK_HEADER.size
    b = a + (n * width + 7) // 8
    c = b + 2 * exceptions
    bits = np.zeros((n, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data[a:b], np.uint8), count=n * width, bitorder="little").reshape(n, width)
    out = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    if exceptions:
        out[np.frombuffer(data[b:c], "<u2")] |= np.frombuffer(data[c:c + 4 * exceptions], "<u4") << np.uint32(width)
    return out + np.uint32(least)


def pack_ids(ids: np.ndarray) -> bytes:
    """A segment with the ids of a ``uint32`` array."""
    blocks = [_pack_block(ids[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    first = _HEADER.size + 4 * (len(blocks) + 1)
    starts = first + np.cumsum([0, *map(len, blocks)])
    return b"".join((_HEADER.pack(b"PFB1", BLOCK, len(ids)), starts.astype("<u4").tobytes(), *blocks))


def unpack_ids(segment: bytes, blocks: range | None = None) -> np.ndarray:
    """The ids of a segment, or of a range of its blocks only."""
    magic, length, n = _HEADER.unpack_from(segment)
    if magic != b"PFB1":
        raise ValueError("not a segment of packed token ids")
    count = -(-n // length)
    starts = np.frombuffer(segment, "<u4", count + 1, _HEADER.size)
    data = memoryview(segment)
    parts = [_unpack_block(data[starts[i]:starts[i + 1]], min(length, n - i * length)) for i in blocks or range(count)]
    return np.concatenate(parts) if parts else np.empty(0, np.uint32)


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Such a tokenizer gives a text the ids of its words in turn. It also parts letters from
    the marks after them, so texts are cut there as well, and each distinct part is encoded
    once, whatever its case. The last ``MAX_KNOWN_WORDS`` to twice as many are remembered.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = self.tokenizer.model
        self.known = Remembered(MAX_KNOWN_WORDS)
        # An apostrophe can begin an ending such as 's, and added tokens are found before texts are parted.
        whole = "'" + "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.is_mark = _bytes_in("".join(set(string.punctuation) - set(whole)))
        # Letters as the vocabulary spells them, which is by byte.
        self.spelling = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in LETTERS.lower()}

    def _new_ids(self, words: list[str]) -> Iterator[bytes]:
        # Lower-case letters are one piece as they stand, so they go straight to the vocabulary's merges.
        letters = [ONLY_LETTERS(w) is not None for w in words]
        others = [w for w, plain in zip(words, letters) if not plain]
        encoded = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        merge, spelling = self.merges.tokenize, self.spelling
        for w, plain in zip(words, letters):
            yield array("I", [t.id for t in merge(w.translate(spelling))] if plain else next(encoded).ids).tobytes()

    def _parts_of(self, texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray, np.ndarray]:
        """The distinct parts of a batch, the index of every part in text order, and where each text's parts start."""
        text_starts = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
        data = np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8)
        solid = ~IS_SPACE[data]
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        inner = text_starts[text_starts < len(data)]
        first[inner] = solid[inner]
        marks = np.flatnonzero(self.is_mark[data])
        lead, last = data[np.maximum(marks - 2, 0)], data[marks - 1]
        # The byte C3 leads the accented letters, and the signs × and ÷.
        first[marks[IS_LETTER[last] | (lead == 0xC3) & (last != 0x97) & (last != 0xB7)]] = True
        # White space gives no ids, so the parts are laid side by side without it.
        cuts = np.append(np.flatnonzero(first[solid]), np.count_nonzero(solid))
        parts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data[solid]))
        coded = parts.dictionary_encode()
        return coded.dictionary, coded.indices.to_numpy(), np.searchsorted(np.flatnonzero(first), text_starts)

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text closed by ``END_ID``, and the number of ids per text."""
        names, index, starts = self._parts_of(texts)
        names = pc.if_else(pc.match_substring_regex(names, f"^[{LETTERS}]+$"), pc.utf8_lower(names), names)
        coded = self.known.look_up(names.to_numpy(zero_copy_only=False).tolist(), self._new_ids)
        ends = np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded))) // 4
        ids, word_ends = spread(np.frombuffer(b"".join(coded), "<u4"), ends, index)
        text_ends = np.concatenate([[0], word_ends])[starts]
        return np.insert(ids, text_ends[1:], END_ID), np.diff(text_ends) + 1


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, so that its tasks share the remembered words."""
    return WordEncoder(definition)


SEGMENT_SCHEMA = "part int, seq int, n_tokens long, doc_ids array<long>, lengths array<long>, segment binary"


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Writes the ids of ``docs`` (``doc_id, text``) to ``path``, in ascending ``doc_id`` order."""
    with open(tokenizer_file, encoding="utf-8") as f:  # a vocabulary of fixed size
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seq = worker_encoder(definition.value), TaskContext.get().partitionId(), 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def close() -> pa.RecordBatch:
            ids = np.concatenate([h[1] for h in held])
            doc_ids = pa.concat_arrays([h[0] for h in held])
            lengths = np.concatenate([h[2] for h in held])
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([seq], pa.int32()), pa.array([len(ids)], pa.int64()),
                 pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids), pa.array([lengths], pa.list_(pa.int64())),
                 pa.array([pack_ids(ids)], pa.binary())],
                names=["part", "seq", "n_tokens", "doc_ids", "lengths", "segment"])

        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            for piece in slices(batch, sizes, STEP_BYTES):
                held.append((piece["doc_id"], *encoder.encode(texts_of(piece["text"]))))
                if sum(len(h[1]) for h in held) >= SEGMENT_TOKENS:
                    yield close()
                    seq += 1
        if held:
            yield close()

    tie = F.xxhash64("text")
    ordered = (docs.select(F.col("doc_id").cast("long"), "text", tie.alias("tie"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text"))
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents in the files at ``path``: ``doc_id, start, n_tokens, ids_crc32`` and, if wanted, ``ids``."""
    stored = spark.read.parquet(path)
    schema = "part int, seq int, doc_id long, before long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = unpack_ids(batch["segment"][row].as_py()).astype("<u4")
                lengths = batch["lengths"][row].values.to_numpy()
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends)]
                n = len(ends)
                columns = [pa.repeat(batch["part"][row], n), pa.repeat(batch["seq"][row], n), batch["doc_ids"][row].values,
                           pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])

    # Starts: a running sum over the tasks that wrote (a row each), then over each task's segments.
    counts = stored.select("part", "seq", "n_tokens")
    whole = counts.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = whole.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("seq")) - F.col("n_tokens")
    starts = counts.withColumn("within", within).join(parts, "part").select(
        "part", "seq", (F.col("part_start") + F.col("within")).alias("segment_start"))
    found = stored.select("part", "seq", "doc_ids", "lengths", "segment").mapInArrow(documents, schema)
    return found.join(starts, ["part", "seq"]).select(
        "doc_id", (F.col("segment_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Writes the ids of all documents to a new folder and returns what its files hold, a row per document."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = fresh_dir(spark, "token_files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, file)
    return read_token_files(spark, path, with_ids=False)
