"""Byte-level BPE of long texts by halves, joined at their boundaries.

Encoding is a tree reduction.  A short text is encoded at once.  A longer one
is cut in half, both halves are encoded in the same way, and the two token
lists are joined: only the text around the cut is encoded again, in a window
that grows until both its ends are places where the tokenizer splits whatever
stands around them.  Tokens outside the window cannot change from then on, so
the result equals that of the whole text.  Decoding joins the bytes of halves
up the same tree.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spikewatch.llm import frames, pieces
from spikewatch.llm.textbytes import column_bytes

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space after a visible ASCII character: the pattern always splits between the two.
_SPLIT = re.compile(rb"(?<=[!-~])[\t-\r ]")

LEAF_BYTES = 16384
FIRST_WINDOW = 64


class BoundaryBpe:
    """Encoder and decoder for one rank file; ``leaf`` is the size in bytes that is encoded at once."""

    def __init__(self, ranks: bytes, leaf: int = LEAF_BYTES, pattern: str = PATTERN):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._bpe = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        self._sizes = np.zeros(max(table.values()) + 1, np.int64)
        self._sizes[list(table.values())] = [len(token) for token in table]
        self._leaf = max(leaf, 8)

    def _direct(self, text: bytes) -> np.ndarray:
        return np.array(self._bpe.encode_ordinary(text.decode()), np.uint32)

    def encode(self, text: bytes) -> np.ndarray:
        """Ids of a UTF-8 text."""
        return self._encode(text, 0, len(text))

    def _encode(self, text: bytes, start: int, end: int) -> np.ndarray:
        if end - start <= self._leaf:
            return self._direct(text[start:end])
        middle = (start + end) // 2
        while text[middle] & 0xC0 == 0x80:  # not inside a character
            middle -= 1
        return self._join(text, start, middle, end, self._encode(text, start, middle), self._encode(text, middle, end))

    def _join(self, text: bytes, start: int, middle: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        reach = FIRST_WINDOW
        while True:
            low, high = max(start, middle - reach), min(end, middle + reach)
            # One visible character stands before each place, inside the same half.
            before = [m.start() for m in _SPLIT.finditer(text, low, middle)]
            after = _SPLIT.search(text, middle + 1, high)
            a = start if low == start else before[0] if before else None
            b = after.start() if after else end if high == end else None
            if a is not None and b is not None:
                break
            reach *= 2
        keep = int(np.searchsorted(np.cumsum(self._sizes[left]), a - start, "right")) if a > start else 0
        skip = int(np.searchsorted(np.cumsum(self._sizes[right]), b - middle, "left")) + 1
        return np.concatenate([left[:keep], self._direct(text[a:b]), right[skip:]])

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of token ids, joined from halves."""
        if len(ids) <= self._leaf:
            return self._bpe.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def boundary_bpe(ranks: bytes) -> BoundaryBpe:
    """The worker's encoder for a rank file."""
    return BoundaryBpe(ranks)


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, ids, decoded``: token ids (little-endian, 4 bytes each) and the bytes they decode to.

    A null or empty text has no ids.  Every row gives a row, repeated ones
    too; other columns are ignored.
    """

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        for doc_id, ids, decoded in _round_trips(batch, ranks):
            yield {"doc_id": doc_id, "ids": [x.tobytes() for x in ids], "decoded": decoded}

    return frames.map_arrow(_texts(docs), work, "doc_id bigint, ids binary, decoded binary")


def document_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of :func:`encode_documents`, without moving the ids."""

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        for doc_id, ids, decoded in _round_trips(batch, ranks):
            digests = [[hashlib.sha256(x).hexdigest() for x in column] for column in (ids, decoded)]
            yield {"doc_id": doc_id, "n_tokens": list(map(len, ids)), "ids_sha256": digests[0], "decoded_sha256": digests[1]}

    return frames.map_arrow(_texts(docs), work, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(docs["doc_id"].cast("bigint"), docs["text"].cast("string"))


def _round_trips(batch: pa.RecordBatch, ranks: bytes) -> Iterator[tuple[pa.Array, list[np.ndarray], list[bytes]]]:
    bpe = boundary_bpe(ranks)
    for start in range(0, batch.num_rows, 500):
        rows = batch.slice(start, 500)
        data, offsets = column_bytes(rows.column("text"))
        raw = data.tobytes()
        ids = [bpe.encode(raw[a:b]).astype("<u4") for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        yield rows.column("doc_id"), ids, [bpe.decode(x) for x in ids]


def document_encoding_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    ranks = pieces.read_bytes(pieces.tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    return document_digests(frames.documents(spark, data_dir), ranks)
