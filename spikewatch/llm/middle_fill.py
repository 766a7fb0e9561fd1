"""Texts for training a model to fill in the middle.

A text is cut into prefix, middle and suffix, and the parts are put in another
order behind marks, so that a model that reads from left to right learns to
write what stands between two given parts.  Where to cut is drawn in
characters, while texts are stored as UTF-8.  The byte of a character is found
by counting the last bytes of characters in 64-bit words, eight bytes at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.llm import frames
from spikewatch.llm.textbytes import column_bytes, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of texts that stay as they are, and of the others that start with the suffix.
PLAIN_PCT, SUFFIX_FIRST_PCT = 10, 20

_HIGH_BITS = np.uint64(0x8080808080808080)
_LOW_BITS = np.uint64(0x0101010101010101)


class CharacterEnds:
    """Finds the byte at which any character of a run of UTF-8 bytes ends."""

    def __init__(self, data: np.ndarray):
        words = np.zeros(len(data) // 8 + 2, "<u8")
        words.view(np.uint8)[: len(data)] = data
        # A byte that continues a character has its first bit set and its second clear.
        starts = ~(words & ~(words << np.uint64(1))) & _HIGH_BITS
        # A character ends where the next byte starts another one; the zeros after the data start some.
        self._ends = starts >> np.uint64(8)
        self._ends[:-1] |= starts[1:] << np.uint64(56)
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._ends), dtype=np.int64)])

    def count(self, at: np.ndarray) -> np.ndarray:
        """Characters that end before byte ``at``."""
        word, byte = np.divmod(at, 8)
        inside = self._ends[word] & ((np.uint64(1) << (byte * 8).astype(np.uint64)) - np.uint64(1))
        return self._before[word] + np.bitwise_count(inside)

    def after(self, n: np.ndarray) -> np.ndarray:
        """The byte after the ``n``-th character, 0 for none."""
        word = np.searchsorted(self._before, n) - 1
        # The product holds in each byte how many characters have ended by it.
        running = ((self._ends[word] >> np.uint64(7)) * _LOW_BITS)[:, None].view(np.uint8)
        byte = (running < (n - self._before[word])[:, None]).sum(1)
        return np.where(n > 0, word * 8 + byte + 1, 0)


def _arranged(batch: pa.RecordBatch) -> Iterator[dict]:
    marks = [x.encode() for x in (PREFIX, SUFFIX, MIDDLE)]
    for rows in slices(batch):
        data, offsets = column_bytes(rows.column("text"))
        ends = CharacterEnds(data)
        before = ends.count(offsets[:-1])
        n = ends.count(offsets[1:]) - before
        one, two = (rows.column(name).to_numpy() % (n + 1) for name in ("first_draw", "second_draw"))
        first, second = np.minimum(one, two), np.maximum(one, two)
        cuts = [np.where(x > 0, ends.after(before + x), offsets[:-1]).tolist() for x in (first, second)]
        raw, plain, suffix_first = data.tobytes(), rows.column("plain").to_pylist(), rows.column("suffix_first").to_pylist()
        form, output = [], []
        for k, (start, a, b, end) in enumerate(zip(offsets.tolist(), *cuts, offsets[1:].tolist())):
            text = raw[start:end]
            if plain[k] or not text or any(mark in text for mark in marks):
                form.append("plain")
                output.append(text)
                continue
            p, s, m = marks[0] + raw[start:a], marks[1] + raw[b:end], marks[2] + raw[a:b]
            form.append("spm" if suffix_first[k] else "psm")
            output.append(s + p + m if suffix_first[k] else p + s + m)
        cut = np.array([x != "plain" for x in form], bool)
        yield {
            "doc_id": rows.column("doc_id"),
            "n": n,
            "form": form,
            "prefix_chars": pa.array(first, mask=~cut),
            "middle_chars": pa.array(second - first, mask=~cut),
            "output": pa.array(output, pa.binary()).cast(pa.string()),
        }


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_pct: int = PLAIN_PCT, suffix_first_pct: int = SUFFIX_FIRST_PCT) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs`` (``doc_id``, ``text``).

    ``n`` is the text's length in characters.  ``form`` is ``psm`` (prefix,
    suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``, the text
    itself: a share of the texts, those that contain a mark and empty ones,
    null included.  Plain rows have null for the two lengths.  All draws come
    from ``seed`` and ``doc_id``, so a rerun gives the same rows, and repeated
    rows agree; rows without an id draw alike.  Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("bigint").cast("string"), F.lit(""))), 256)

    def draw(k: int) -> Column:
        return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint")

    drawn = docs.select(
        F.col("doc_id").cast("bigint"),
        F.col("text").cast("string"),
        draw(0).alias("first_draw"),
        draw(1).alias("second_draw"),
        (draw(2) % 100 >= 100 - plain_pct).alias("plain"),
        (draw(3) % 100 < suffix_first_pct).alias("suffix_first"),
    )
    return frames.map_arrow(drawn, _arranged, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored_text(form: Column, output: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""

    def part(text: Column, mark: str, k: int) -> Column:
        return F.split_part(text, F.lit(mark), F.lit(k))

    # A text with marks of its own is always plain, so each mark stands here once.
    head, middle = part(output, MIDDLE, 1), part(output, MIDDLE, 2)
    prefix_first = F.concat(part(part(head, SUFFIX, 1), PREFIX, 2), middle, part(head, SUFFIX, 2))
    suffix_first = F.concat(part(head, PREFIX, 2), middle, part(part(head, PREFIX, 1), SUFFIX, 2))
    return F.when(form == "plain", output).when(form == "psm", prefix_first).otherwise(suffix_first)


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, lengths and digests of every document arranged for filling in the middle."""
    made = fill_in_middle(frames.documents(spark, data_dir))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output"), 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("form"), F.col("output")), 256).alias("restored_sha256"),
    )
