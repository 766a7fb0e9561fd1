"""Token ids of whole texts from remembered encodings of their pieces.

A text is cut before white space wherever a tokenizer's own split rule always
cuts, whatever stands around it.  Each distinct piece is then encoded once by
the tokenizer and remembered, and the ids of a text are those of its pieces in
order.  Words repeat, so most of a corpus is looked up rather than encoded.

This holds for tokenizers that never join white space to what stands before it
(byte-level and word-end BPE with the usual split patterns); it does not hold
for those that merge across words.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np

from spikewatch.llm.textbytes import IS_SPACE, powers, prefix_hash, mix

#: Distinct pieces that a worker remembers (about 40 bytes each) before it starts afresh.
REMEMBERED = 2_500_000


def piece_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Cuts between pieces, text ends included.

    A piece begins where ASCII white space follows anything else.  No cut is
    made after bytes that may end a non-ASCII space, since a split pattern
    takes such a space and the white space after it together.
    """
    space = IS_SPACE[data]
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    at = np.flatnonzero(cut)
    at = at[at > 0]
    last, second, third = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
    odd = (second == 0xC2) & ((last == 0xA0) | (last == 0x85))
    odd |= (third >= 0xE1) & (third <= 0xE3) & ((second == 0x80) | (second == 0x81) | (second == 0x9A))
    cut = np.zeros(len(data) + 1, bool)
    cut[at[~odd]] = True
    cut[offsets] = True
    return np.flatnonzero(cut)


class PieceMemo:
    """Ids of pieces by hash: sorted keys, with a stretch of one flat id array for each."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], most: int = REMEMBERED):
        self._encode, self._most = encode, most
        self._forget()

    def _forget(self) -> None:
        self.keys, self.at, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        if len(self.keys) + len(keys) > self._most:
            self._forget()
        ids = self._encode(pieces)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((x for piece in ids for x in piece), np.int32, int(sizes.sum()))
        at = len(self.ids) + np.cumsum(sizes) - sizes
        where = np.searchsorted(self.keys, keys)
        self.keys, self.at, self.sizes = (np.insert(old, where, new) for old, new in ((self.keys, keys), (self.at, at), (self.sizes, sizes)))
        self.ids = np.concatenate([self.ids, flat])

    def _find(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each piece its place in the memo, and the first piece of each text."""
        bounds = piece_bounds(data, offsets)
        total, (_, inverse) = prefix_hash(data), powers(len(data) + 1)
        h = mix((total[bounds[1:]] - total[bounds[:-1]]) * inverse[bounds[:-1]] + np.diff(bounds).astype(np.uint64))
        order = np.argsort(h)
        new = np.ones(len(h), bool)
        new[1:] = h[order[1:]] != h[order[:-1]]
        first = order[new]
        distinct, back = h[first], np.empty(len(h), np.int64)
        back[order] = np.cumsum(new) - 1
        for again in (False, True):
            where = np.minimum(np.searchsorted(self.keys, distinct), max(len(self.keys) - 1, 0))
            new = self.keys[where] != distinct if len(self.keys) else np.ones(len(distinct), bool)
            if not new.any():
                break
            if again:  # the memo was emptied meanwhile: learn this slice's pieces anew
                self._forget()
                new[:] = True
            raw = data.tobytes()
            self._learn(distinct[new], [raw[a:b].decode() for a, b in zip(bounds[first[new]].tolist(), bounds[first[new] + 1].tolist())])
        where = np.searchsorted(self.keys, distinct)
        return where[back], np.searchsorted(bounds, offsets)

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of tokens of every text."""
        where, first = self._find(data, offsets)
        return np.diff(np.concatenate([[0], np.cumsum(self.sizes[where])])[first])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, bounds)``: the ids of text ``i`` are ``ids[bounds[i]:bounds[i + 1]]``."""
        where, first = self._find(data, offsets)
        sizes = self.sizes[where]
        ends = np.cumsum(sizes)
        take = np.repeat(self.at[where] - (ends - sizes), sizes) + np.arange(int(ends[-1]) if len(ends) else 0)
        return self.ids[take], np.concatenate([[0], ends])[first]


def read_bytes(path: str) -> bytes:
    """A tokenizer's file, read where the job is started and sent to the tasks with their code."""
    with open(path, "rb") as f:
        return f.read()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def version_of(model: bytes) -> str:
    return hashlib.sha256(model).hexdigest()[:16]


@lru_cache(maxsize=4)
def piece_memo(model: bytes, special_as_text: bool) -> PieceMemo:
    """The worker's memo for a ``tokenizers`` file; it lasts as long as the worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.encode_special_tokens = special_as_text
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return PieceMemo(lambda pieces: [x.ids for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)])
