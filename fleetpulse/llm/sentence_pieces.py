"""SentencePiece encoding by suffix array, and decoding.

The distinct words of a batch, but for those that the worker remembers from
earlier ones, are joined into one text, and its suffixes are sorted by as many
characters as the longest piece has. Every piece of the vocabulary finds all its
occurrences at once by binary search. Each occurrence is an edge from where the
piece starts to where it ends; the edges are sorted by position and relaxed from
the start of each word to its end.

The vocabulary is a byte-pair one, where the cheapest path is not the answer:
the merges fix one encoding. A sequence of pieces is that encoding exactly if
each two neighbours are what the merges make of them, so relaxing keeps, for
every position, the one piece that may follow the encoding up to its start.

A blank begins a word and is written as the mark ``▁``. Merges of marks alone
come last in such vocabularies and are made after all others. Characters
without a piece become their UTF-8 bytes.

Defined results for odd rows: a null or empty text has no ids; the mark itself
reads as a blank, as in the reference encoder, and comes back as one; repeated
rows each get their ids; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.batches import Remembered, slices, spread, texts_of

MARK = "▁"
STEP_BYTES = 4 << 20
#: So many new words share a suffix array, which takes some hundred bytes a character.
WORDS_AT_ONCE = 30_000
MAX_KNOWN_WORDS = 200_000
NEVER = 1 << 40


class Pieces:
    """A byte-pair vocabulary with byte fallback, prepared for encoding many texts at once."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        names = [sp.id_to_piece(i) for i in range(len(sp))]
        plain = [i for i in range(len(sp)) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        self.bytes_from = next(i for i in range(len(sp)) if sp.is_byte(i))
        self.mark = names.index(MARK)
        self.mark_runs = {len(names[i]): i for i in plain if set(names[i]) == {MARK}}
        self.decoded = [b""] * len(sp)
        for i in plain:
            self.decoded[i] = names[i].replace(MARK, " ").encode()
        self.decoded[self.bytes_from:self.bytes_from + 256] = [bytes([b]) for b in range(256)]
        ids = {names[i]: i for i in plain if len(names[i]) == 1 or set(names[i]) != {MARK}}
        rank = {i: n for n, i in enumerate(sorted((i for p, i in ids.items() if len(p) > 1), key=lambda i: -sp.get_score(i)))}
        n = len(sp) + 1  # the last number stands for a character without a piece
        self.rank, self.left, self.right = np.full(n, -1), np.zeros(n, np.int64), np.zeros(n, np.int64)
        reached = []
        for piece, i in ids.items():
            parts = [ids[c] for c in piece]
            while len(parts) > 1:
                joined = [(rank[m], k, m) for k in range(len(parts) - 1) if (m := ids.get(names[parts[k]] + names[parts[k + 1]])) is not None]
                if not joined:
                    break
                _, k, m = min(joined)
                last = parts[k:k + 2]
                parts[k:k + 2] = [m]
            if parts == [i]:  # else the merges never make this piece
                reached.append(piece)
                if len(piece) > 1:
                    self.rank[i], (self.left[i], self.right[i]) = rank[i], last
        pairs = sorted((ids[p[:k]] * n + ids[p[k:]], rank[ids[p]]) for p in ids for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids)
        self.pair, self.pair_rank = np.array([p[0] for p in pairs] + [NEVER]), np.array([p[1] for p in pairs] + [NEVER])
        self.n = n
        self.known = Remembered(MAX_KNOWN_WORDS)
        # Characters as two bytes each, in the order of their first use; 0 stands for all others.
        letters = {c: k + 1 for k, c in enumerate(dict.fromkeys("".join(reached)))}
        self.code = np.zeros(0x110000, np.uint16)
        self.code[[ord(c) for c in letters]] = list(letters.values())
        self.longest = max(map(len, reached))
        self.length = np.ones(n, np.int64)
        self.length[[ids[p] for p in reached]] = [len(p) for p in reached]
        self.ids = np.array([ids[p] for p in reached])
        self.from_, self.to = (np.array([b"".join(letters[c].to_bytes(2, "big") for c in p).ljust(2 * self.longest, fill)
                                         for p in reached]) for fill in (b"\0", b"\xff"))

    def _follows(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the merges leave piece ``b`` beside piece ``a``, undoing their merges from the last to the first."""
        out, at, limit = np.ones(len(a), bool), np.arange(len(a)), np.full(len(a), NEVER)
        while len(at):
            key = a * self.n + b
            k = np.searchsorted(self.pair, key)
            broken = (self.pair[k] == key) & (self.pair_rank[k] < limit)
            out[at[broken]] = False
            ra, rb = self.rank[a], self.rank[b]
            left = ~broken & ((ra >= 0) | (rb >= 0))
            later = ra > rb
            limit, a, b = (np.where(later, ra, rb + 1)[left], np.where(later, self.right[a], a)[left], np.where(later, b, self.left[b])[left])
            at = at[left]
        return out

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, each read with a mark before it, and the end of every word's ids."""
        text = np.frombuffer("".join(MARK + w for w in words).encode("utf-32-le"), np.uint32)
        ends = np.cumsum(np.fromiter((len(w) + 1 for w in words), np.int64, len(words)))
        starts = np.append(0, ends[:-1])
        codes = np.append(self.code[text], np.zeros(self.longest, np.uint16)).astype(">u2")
        windows = np.lib.stride_tricks.sliding_window_view(codes, self.longest)[:len(text)]
        suffixes = np.ascontiguousarray(windows).view(f"S{2 * self.longest}").ravel()
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        low, high = np.searchsorted(suffixes, self.from_), np.searchsorted(suffixes, self.to, "right")
        count = high - low
        edge = np.repeat(np.arange(len(count)), count)
        start = order[np.arange(len(edge)) - np.repeat(np.cumsum(count) - count, count) + low[edge]]
        piece = self.ids[edge]
        unknown = np.flatnonzero(codes[:len(text)] == 0)
        start, piece = np.append(start, unknown), np.append(piece, np.full(len(unknown), self.n - 1))
        end = start + self.length[piece]
        word = np.repeat(np.arange(len(words)), ends - starts)
        inside = end <= ends[word[start]]
        start, piece, end = start[inside], piece[inside], end[inside]
        # By how far into its word an edge ends, then by place, the longest first.
        into = end - starts[word[start]]
        by = np.argsort((into << 40) + (end << 6) + (63 - np.minimum(end - start, 63)))
        start, piece, end, into = start[by], piece[by], end[by], into[by]
        first = np.zeros(len(text) + 1, bool)
        first[starts] = True
        reach = np.full(len(text) + 1, -1)  # the piece that ends the encoding up to a position
        levels = np.searchsorted(into, np.arange(1, int(into.max(initial=0)) + 2))
        for a, b in zip(levels[:-1], levels[1:]):
            new = np.flatnonzero(np.diff(end[a:b], prepend=-1)) + a  # the longest edge to every end
            while len(new):
                s = start[new]
                fits = first[s]
                check = np.flatnonzero(~fits)
                fits[check] = self._follows(reach[s[check]], piece[new[check]])
                reach[end[new[fits]]] = piece[new[fits]]
                new = new[~fits] + 1
        # Back from the end of every word.
        at, here, found = [], ends.copy(), []
        while len(here):
            p = reach[here]
            at.append(here - 1)
            found.append(p)
            here = here - self.length[p]
            here = here[~first[here]]
        at, found = np.concatenate([np.empty(0, np.int64), *at]), np.concatenate([np.empty(0, np.int64), *found])
        order = np.argsort(at)
        at, found = at[order], found[order]
        ids_ends = np.searchsorted(at, ends)
        if len(unknown):
            lost = np.flatnonzero(found == self.n - 1)
            coded = [chr(c).encode() for c in text[at[lost]]]
            size = np.ones(len(found), np.int64)
            size[lost] = list(map(len, coded))
            total = np.append(0, np.cumsum(size))
            found = np.repeat(found, size)
            found[found == self.n - 1] = np.frombuffer(b"".join(coded), np.uint8) + self.bytes_from
            ids_ends = total[ids_ends]
        return found, ids_ends

    def _new_words(self, words: list[str]) -> list[bytes]:
        out = []
        for at in range(0, len(words), WORDS_AT_ONCE):
            ids, ends = self.encode_words(words[at:at + WORDS_AT_ONCE])
            data = ids.astype(np.uint32).tobytes()
            out += [data[4 * a:4 * b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        return out

    def _merge_marks(self, run: int) -> list[int]:
        sizes, k = [1] * run, 0
        while k < len(sizes) - 1:
            if sizes[k] + sizes[k + 1] in self.mark_runs:
                sizes[k:k + 2] = [sizes[k] + sizes[k + 1]]
                k = max(k - 1, 0)
            else:
                k += 1
        return [self.mark_runs[s] for s in sizes]

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and the end of every text's ids."""
        parts = pc.split_pattern(pc.replace_substring(texts, MARK, " "), " ")
        coded = parts.flatten().dictionary_encode()
        words = self.known.look_up(coded.dictionary.to_pylist(), self._new_words)
        ids, ends = spread(np.frombuffer(b"".join(words), np.uint32).astype(np.int64), np.cumsum([len(w) // 4 for w in words], dtype=np.int64),
                           coded.indices.to_numpy(zero_copy_only=False))
        text_ends = np.append(0, ends)[parts.offsets.to_numpy() - parts.offsets[0].as_py()]
        keep = np.ones(len(ids), bool)
        empty = np.flatnonzero(pc.binary_length(texts).to_numpy() == 0)
        keep[text_ends[empty]] = False
        # Runs of marks that no word took, never across texts.
        lone = np.flatnonzero((ids == self.mark) & keep)
        breaks = np.flatnonzero((np.diff(lone, prepend=-2) != 1) | np.isin(lone, text_ends))
        for a, b in zip(breaks, np.append(breaks[1:], len(lone))):
            if b - a > 1:
                merged = self._merge_marks(int(b - a))
                ids[lone[a]:lone[a] + len(merged)] = merged
                keep[lone[a] + len(merged):lone[b - 1] + 1] = False
        return ids[keep], np.append(0, np.cumsum(keep))[text_ends[1:]]

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.decoded[i] for i in ids])[1:].decode("utf-8", "replace")


@lru_cache(maxsize=1)
def worker_pieces(model: bytes) -> Pieces:
    """One prepared vocabulary per Python worker."""
    return Pieces(model)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids, restored`` for ``docs``; ``restored`` tells whether decoding gives the text back."""
    with open(model_file, "rb") as f:  # a vocabulary of fixed size
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = worker_pieces(model.value)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            for part in slices(batch, sizes, STEP_BYTES):
                texts = texts_of(part["text"])
                ids, ends = pieces.encode(texts)
                starts = np.append(0, ends[:-1])
                same = [pieces.decode(ids[a:b].tolist()) == t.replace(MARK, " ") for a, b, t in zip(starts, ends, texts.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(ends - starts), pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids.astype(np.int32)),
                     pa.array(same, pa.bool_())], names=["doc_id", "n_tokens", "ids", "restored"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids array<int>, restored boolean")


def model_path(model_file: str | None = None) -> str:
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document."""
    return encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), model_path(model_file))
