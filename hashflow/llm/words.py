"""Splitting texts into words and hashing them, a slice of an Arrow column at a time.

A word is a run of bytes other than blank and the control characters 9 to 13. All
functions work on whole NumPy arrays; no Python loop runs over words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

STEP = 0x9E3779B97F4A7C17
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: A to Z in lower case, other ASCII than letters a blank; bytes of non-ASCII characters stay.
LETTERS = np.array([b | 32 if chr(b).isascii() and chr(b).isalpha() else b if b > 127 else 32 for b in range(256)], np.uint8)
#: Bytes of text hashed at once: bounds the memory of the 8-byte arrays made per byte.
SLICE_BYTES = 1 << 20


class Words(NamedTuple):
    """``first[d]`` to ``first[d + 1]`` are document d's words; word w is ``data[start[w]:end[w]]``."""

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def texts(self) -> pa.LargeStringArray:
        """The words themselves, as an Arrow column."""
        length = self.end - self.start
        offsets = np.zeros(len(length) + 1, np.int64)
        np.cumsum(length, out=offsets[1:])
        inside = np.zeros(len(self.data) + 1, np.int8)
        inside[self.start] += 1
        inside[self.end] -= 1
        held = self.data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
        return pa.LargeStringArray.from_buffers(len(length), pa.py_buffer(offsets), pa.py_buffer(held))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    held = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data and offsets[-1] else np.zeros(0, np.uint8)
    return held, offsets - offsets[0]


def split_words(column: pa.Array | pa.ChunkedArray, fold: bool = False) -> Words:
    """All words of a text column; ``fold`` lower-cases A to Z."""
    data, offsets = text_bytes(column)
    if fold:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(data, np.searchsorted(start, offsets), start, end)


def letters_only(column: pa.Array | pa.ChunkedArray) -> pa.LargeStringArray:
    """The texts in lower case, with blanks for digits and symbols."""
    data, offsets = text_bytes(column)
    return pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(LETTERS[data]))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all their bits."""
    v = values.astype(np.uint64)
    v = (v ^ (v >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    v = (v ^ (v >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


_powers: dict[str, np.ndarray] = {}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """STEP and its inverse modulo 2**64, each to the powers 0 to n - 1."""
    if len(_powers.get("up", ())) < n:
        size = max(n, 1 << 16)
        for name, base in (("up", STEP), ("down", pow(STEP, -1, 2**64))):
            out = np.full(size, base, np.uint64)
            out[0] = 1
            _powers[name] = np.cumprod(out)
    return _powers["up"][:n], _powers["down"][:n]


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]`` that depends on order, not on place."""
    up, down = _power(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * down[:-1], out=sums[1:])
    return mixed((sums[end] - sums[start]) * up[start])


def word_hashes(words: Words) -> np.ndarray:
    return span_hashes(BYTE_VALUES[words.data], words.start, words.end)


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` consecutive values, across documents too; callers skip those."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    start = np.arange(len(hashes) - n + 1)
    return span_hashes(hashes, start, start + n)


def slices(batch: pa.RecordBatch | pa.Table, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut a batch into runs of rows with about ``most`` bytes of text; a longer text stands alone."""
    _, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
    at, n = 0, batch.num_rows
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def blocks(column: pa.Array | pa.ChunkedArray, classes: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.LargeStringArray]]:
    """Runs of texts of about ``most`` bytes, each with the number of its first text.

    ``classes`` maps every byte to the one that stands for it; those between words map to a
    blank. A longer text is cut at blanks, so that the next block goes on with the same text.
    """
    data, offsets = text_bytes(column)
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        start, end = offsets[at], offsets[to]
        while end - start > most:  # one text
            near = classes[data[start + most: end]] == 32
            cut = start + most + (int(near.argmax()) if near.any() else len(near))
            yield at, _texts(classes[data[start:cut]], np.array([0, cut - start]))
            start = cut
        yield at, _texts(classes[data[start:end]], np.maximum(offsets[at: to + 1] - start, 0))
        at = to


def _texts(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))


def release_memory() -> None:
    """Give memory that this Python worker no longer uses back to the system.

    Workers serve one stage after another; what they keep for reuse counts against the executor.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only the GNU C library has it
        trim(0)
