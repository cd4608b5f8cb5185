"""Helpers for tasks that work on Arrow batches of texts.

Words repeat far more often than they differ. Work that depends on one word at a
time is therefore done once for each distinct word of a batch and spread over
the text by index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

#: ASCII white space; words are the runs of all other characters.
SPACES = "\t\n\v\f\r"


def texts_of(column: pa.Array) -> pa.LargeStringArray:
    """``column`` with null as the empty text, and offsets wide enough for any batch."""
    return pc.fill_null(column.cast(pa.large_string()), "")


def words_of(texts: pa.LargeStringArray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of a batch, the index of every word in text order, and where each text's words start.

    The last of the starts is the number of all words.
    """
    for c in SPACES:
        texts = pc.replace_substring(texts, c, " ")
    parts = pc.split_pattern(texts, " ")
    flat = parts.flatten()
    coded = flat.dictionary_encode()
    names = coded.dictionary.to_pylist()
    index = coded.indices.to_numpy(zero_copy_only=False)
    starts = parts.offsets.to_numpy() - parts.offsets[0].as_py()
    if "" in names:  # between two neighbouring spaces
        empty = names.index("")
        real = index != empty
        starts = np.concatenate([[0], np.cumsum(real)])[starts]
        index = index[real]
        index = index - (index > empty)
        del names[empty]
    return names, index, starts


def spread(values: np.ndarray, ends: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenates variable-length lists by index.

    List i is ``values[ends[i-1]:ends[i]]``. Returns the concatenation of the lists named
    by ``index`` and the end of each in it.
    """
    first = np.concatenate([[0], ends[:-1]])
    length = (ends - first)[index]
    out_ends = np.cumsum(length)
    total = int(out_ends[-1]) if len(out_ends) else 0
    shift = np.repeat(first[index] - (out_ends - length), length)
    return values[np.arange(total) + shift], out_ends


def packed(values: np.ndarray) -> bytes:
    """``values`` compressed by byte position, so that the mostly equal high bytes take little room."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes, dtype: str | type) -> np.ndarray:
    """The values that ``packed`` was given."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def slices(batch: pa.RecordBatch, sizes: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` whose ``sizes`` add up to about ``most``; a single larger row is a part of its own."""
    if batch.num_rows == 0:
        return
    part = (np.cumsum(sizes) - sizes) // max(most, 1)
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(a, b - a)


class Remembered:
    """Results by word, of which the last ``most`` to twice as many are kept."""

    def __init__(self, most: int):
        self.most, self.recent, self.older = most, {}, {}

    def look_up(self, words: list[str], work_out: Callable[[list[str]], Iterable[bytes]]) -> list[bytes]:
        """The result of every word; ``work_out`` gives those of the words that are not remembered."""
        if len(self.recent) > self.most:
            self.recent, self.older = {}, self.recent
        recent, new = self.recent, []
        for w in words:
            if w not in recent:
                recent[w] = self.older.get(w)
                if recent[w] is None:
                    new.append(w)
        recent.update(zip(new, work_out(new)))
        return [recent[w] for w in words]
