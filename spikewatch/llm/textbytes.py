"""Vectorised work on the UTF-8 bytes of a column of texts.

An Arrow string column is one run of bytes and an array of offsets.  Word
bounds, word hashes and window hashes of all its texts are found with a few
numpy passes over that run, without a Python object per word or per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at once.  A single longer text is handled alone, and whole.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_BASE_INV = pow(_BASE, -1, 1 << 64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection, so distinct values stay distinct)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A random-looking 64-bit value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    out = []
    for base in (_BASE, _BASE_INV):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(SLICE_BYTES * 2, 1 << int(n).bit_length()))


def column_bytes(col: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(data, offsets)`` of a string or binary column; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``.

    A null counts as an empty text.
    """
    if col.null_count:
        col = pc.fill_null(col, b"" if pa.types.is_binary(col.type) or pa.types.is_large_binary(col.type) else "")
    wide = pa.types.is_large_string(col.type) or pa.types.is_large_binary(col.type)
    _, off, data = col.buffers()
    if not len(col) or off is None:
        return np.zeros(0, np.uint8), np.zeros(len(col) + 1, np.int64)
    offsets = np.frombuffer(off, np.int64 if wide else np.int32)[col.offset : col.offset + len(col) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that each part holds about ``most`` bytes of text, or one text."""
    _, offsets = column_bytes(batch.column(batch.schema.get_field_index(column)))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


class Words:
    """Bounds, text number and hash of every word; a word is a run without ASCII white space."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.n_texts = len(offsets) - 1
        inside = ~IS_SPACE[data]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        cuts = offsets[1:-1]
        at = cuts[cuts < len(data)]
        starts[at] |= inside[at]
        before = cuts[cuts > 0] - 1
        ends[before] |= inside[before]
        self.starts = np.flatnonzero(starts)
        self.ends = np.flatnonzero(ends) + 1
        #: Words of text i are numbers first[i] to first[i + 1] - 1.
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(self.n_texts), self.counts)
        self._data = data

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, data: np.ndarray | None = None) -> np.ndarray:
        """64-bit hashes of the words, from ``data`` if given (for example lower-cased bytes)."""
        data = self._data if data is None else data
        total = prefix_hash(data)
        _, inverse = powers(len(data) + 1)
        h = (total[self.ends] - total[self.starts]) * inverse[self.starts]
        return mix(h + (self.ends - self.starts).astype(np.uint64))


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any stretch of ``data`` follows (see :func:`window_hash`)."""
    power, _ = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * power[: len(data)], out=total[1:])
    return total


def window_hash(total: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every stretch of ``size`` bytes, by start."""
    n = len(total) - size
    if n <= 0:
        return np.zeros(0, np.uint64)
    _, inverse = powers(len(total))
    return mix((total[size:] - total[:n]) * inverse[:n])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return data + (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)


def word_windows(hashes: np.ndarray, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(start, hash)`` of every run of ``size`` words inside one text; ``start`` is a word number."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    power, _ = powers(size + 1)
    h = hashes[:n].copy()
    for k in range(1, size):
        h += hashes[k : n + k] * power[k]
    start = np.flatnonzero(words.text[:n] == words.text[size - 1 :])
    return start, mix(h[start])


def window_sets(hashes: np.ndarray, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word windows of every text: ``(bounds, values)``.

    The set of text ``i`` is ``values[bounds[i]:bounds[i + 1]]``, in ascending
    order.  A text with fewer words, but at least one, has its whole word
    sequence as its only window.
    """
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    start, h = word_windows(hashes, words, size)
    text = words.text[start] if len(start) else np.zeros(0, np.int64)
    if len(short):
        power, _ = powers(size + 1)
        one = [(hashes[a:b] * power[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a) for a, b in zip(words.first[short], words.first[short + 1])]
        at = np.searchsorted(text, short)
        text, h = np.insert(text, at, short), np.insert(h, at, mix(np.array(one, np.uint64)))
    bounds = np.searchsorted(text, np.arange(words.n_texts + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        h[a:b].sort()
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    return np.concatenate([[0], np.cumsum(new)])[bounds], h[new]
