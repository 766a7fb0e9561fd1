"""Removal of passages that an earlier document already has, with suffix arrays.

A passage is repeated where some window of 50 bytes also starts in a document
with a smaller id.  To find equal windows of a whole corpus in suffix arrays
that fit a task, text is dealt out by content: every window belongs to the
smallest hash among the short stretches in it, so equal windows always meet.
Neighbouring windows mostly share that anchor and travel as one stretch of
text, and only anchors that two documents have travel at all.  Each task sorts
the suffixes of its distinct stretches by induction, reads groups of equal
windows off the common prefixes, and gives each group its first document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.llm import frames
from spikewatch.llm.suffix_array import repeats_previous, suffix_array
from spikewatch.llm.textbytes import column_bytes, mix, powers, prefix_hash, slices, window_hash

WINDOW = 50
#: Bytes of the stretches whose hashes are anchors; any window holds WINDOW - ANCHOR + 1 of them.
ANCHOR = 16
#: Text whose suffixes are sorted at once, unless the windows of one anchor are more.
ARRAY_BYTES = 3 << 20
#: Text whose anchors are found at once; the arrays for it fit the processor's cache.
CACHED_BYTES = 1 << 17

_LAST = np.int64((1 << 63) - 1)  # a null id is later than all others
_SEEN = np.dtype([("anchor", "<u8"), ("row", "<u4")])
_DOC = np.dtype([("row", "<u8"), ("doc", "<i8"), ("null", "<u1"), ("size", "<u8")])
_PART = np.dtype([("anchor", "<u4"), ("row", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("size", "<u4")])
_CUT = np.dtype([("row", "<u8"), ("start", "<u4"), ("end", "<u4")])
_DEALT = "bucket int, head binary, body binary"


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of stretches, one stretch after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


def _deal(by: np.ndarray, buckets: int, head: np.ndarray, data: np.ndarray | None = None, starts: np.ndarray | None = None, sizes: np.ndarray | None = None) -> dict:
    """A row for each bucket with the entries of ``head`` that ``by`` puts there, and their stretches of ``data``."""
    bucket = (mix(by) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket, head = bucket[order], head[order]
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    last = np.append(first[1:], len(bucket))
    body = [b""] * len(first)
    if data is not None:
        starts, sizes, pack = starts[order], sizes[order], zstandard.ZstdCompressor(level=1)
        body = [pack.compress(data[_spread(starts[a:b], sizes[a:b])].tobytes()) for a, b in zip(first, last)]
    return {"bucket": bucket[first], "head": [head[a:b].tobytes() for a, b in zip(first, last)], "body": body}


def _heads(table: pa.Table, kind: np.dtype) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *[np.frombuffer(x.as_buffer(), kind) for x in table["head"]]])


def _bodies(table: pa.Table) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor()
    return np.frombuffer(b"".join(unpack.decompress(x.as_buffer()) for x in table["body"]), np.uint8)


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same anchor: ``(anchor, text, start, number of windows)``."""
    found, start = [_anchors_of(data[:0], offsets[:1])], 0
    while start < len(offsets) - 1:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + CACHED_BYTES, "right")) - 1)
        anchor, text, at, count = _anchors_of(data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start])
        found.append((anchor, text + start, at + offsets[start], count))
        start = end
    return tuple(np.concatenate(x) for x in zip(*found))


def _anchors_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    last = offsets[1:] - WINDOW  # start of the last window of each text
    if len(data) < WINDOW or not (last >= offsets[:-1]).any():
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none
    least, reach, wanted = window_hash(prefix_hash(data), ANCHOR), 1, WINDOW - ANCHOR + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    new = np.ones(len(least), bool)
    new[1:] = least[1:] != least[:-1]
    new[offsets[:-1][offsets[:-1] < len(least)]] = True
    starts = np.flatnonzero(new)
    text = np.searchsorted(offsets, starts, "right") - 1
    count = np.minimum(np.append(starts[1:], len(least)), last[text] + 1) - starts
    whole = count > 0
    return least[starts[whole]], text[whole], starts[whole], count[whole]


def _places(anchor: np.ndarray, row: np.ndarray) -> np.ndarray:
    """One number for an anchor in a document; two with the same number only cost a stretch of text too many."""
    return mix(anchor) + row


def _cuts(parts: np.ndarray, data: np.ndarray) -> Iterator[np.ndarray]:
    """Stretches of documents to remove, from parts whose equal windows are all here."""
    sizes = parts["size"].astype(np.int64)
    starts, order = np.cumsum(sizes) - sizes, np.argsort(parts["anchor"], kind="stable")
    anchor, filled = parts["anchor"][order], np.cumsum(sizes[order])
    begin = 0
    while begin < len(order):  # some anchors at a time, each whole
        end = max(begin + 1, int(np.searchsorted(filled, filled[begin] + ARRAY_BYTES)))
        end = int(np.searchsorted(anchor, anchor[end - 1], "right"))
        own = order[begin:end]
        yield _first_documents(parts[own], data[_spread(starts[own], sizes[own])])
        begin = end


def _first_documents(parts: np.ndarray, data: np.ndarray) -> np.ndarray:
    sizes = parts["size"].astype(np.int64)
    starts, total = np.cumsum(sizes) - sizes, prefix_hash(data)
    _, inverse = powers(len(total))
    content = mix((total[starts + sizes] - total[starts]) * inverse[starts] + parts["size"])
    order = np.argsort(content)
    parts, starts, sizes = parts[order], starts[order], sizes[order]
    new = np.append(True, content[order[1:]] != content[order[:-1]])
    first, kind = np.flatnonzero(new), np.cumsum(new) - 1
    # Distinct stretches in one string, each ended by a character of its own, under their first document.
    width = sizes[first] + 1
    text = data[np.minimum(_spread(starts[first], width), len(data) - 1)].astype(np.int16) + 1
    text[np.cumsum(width) - 1] = 0
    at, owner = np.cumsum(width) - width, np.repeat(np.arange(len(first)), width)
    array = suffix_array(text, WINDOW)
    windows = array[array - at[owner[array]] < width[owner[array]] - WINDOW]
    group = np.cumsum(np.append(0, ~repeats_previous(text, windows, WINDOW)[1:]))
    docs = np.minimum.reduceat(parts["doc"], first)[owner[windows]]
    earliest = np.full(len(text), _LAST)
    earliest[windows] = np.minimum.reduceat(docs, np.flatnonzero(np.diff(group, prepend=-1)))[group]
    # Back to every document that has a stretch.
    count = sizes - WINDOW + 1
    which = np.repeat(np.arange(len(parts)), count)
    repeated = earliest[_spread(at[kind], count)] < parts["doc"][which]
    edge = np.flatnonzero(np.diff(np.concatenate([[0], repeated * (which + 1), [0]])))
    a, b = _runs(edge, repeated)
    cut = np.empty(len(a), _CUT)
    cut["row"] = parts["row"][which[a]]
    start = parts["start"][which[a]] + a - (np.cumsum(count) - count)[which[a]]
    cut["start"], cut["end"] = start, start + (b - a) + WINDOW - 1
    return cut


def _runs(edge: np.ndarray, flag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of set flags that stay within one stretch; ``edge`` has all places of change."""
    starts = edge[edge < len(flag)]
    starts = starts[flag[starts]]
    return starts, edge[np.searchsorted(edge, starts, "right")]


def _covered(cuts: np.ndarray, starts: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Which bytes of the texts one after the other are inside a cut; ``rows`` may repeat."""
    edges, order = np.zeros(size + 1, np.int32), np.argsort(rows)
    low, high = np.searchsorted(rows[order], cuts["row"], "left"), np.searchsorted(rows[order], cuts["row"], "right")
    copies = high - low
    at, cut = starts[order[_spread(low, copies)]], np.repeat(cuts, copies)
    np.add.at(edges, at + cut["start"].astype(np.int64), 1)
    np.subtract.at(edges, at + cut["end"].astype(np.int64), 1)
    return np.cumsum(edges[:-1]) > 0


def _without_repeats(docs: DataFrame, finish: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], dict], schema: str) -> DataFrame:
    """Find what to remove and call ``finish`` with documents, their bytes, offsets and the bytes to remove."""
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))

    def see(batch: pa.RecordBatch) -> Iterator[dict]:
        for rows in slices(batch, most=8 << 20):
            anchor, text, _, _ = anchored_runs(*column_bytes(rows.column("text")))
            seen = np.empty(len(anchor), _SEEN)
            seen["anchor"], seen["row"] = anchor, rows.column("row").to_numpy().view(np.uint64)[text] & np.uint64(0xFFFFFFFF)
            yield _deal(anchor, buckets, seen)

    def share(bucket: pa.Table) -> pa.Table:
        """Anchors that at least two documents have, dealt out to these documents."""
        seen = _heads(bucket, _SEEN)
        seen = seen[np.argsort(seen["anchor"])]
        anchor, row = seen["anchor"].copy(), seen["row"].astype(np.uint64)
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[: len(anchor)])
        several = np.minimum.reduceat(row, first) != np.maximum.reduceat(row, first) if len(first) else first > 0
        several = np.repeat(several, np.diff(np.append(first, len(row))))
        row, place = row[several], _places(anchor[several], row[several])
        order = np.argsort(place)
        order = order[np.append(True, place[order[1:]] != place[order[:-1]])[: len(order)]]
        return table_of(_deal(row[order], buckets, place[order]))

    def pack(batch: pa.RecordBatch) -> Iterator[dict]:
        for rows in slices(batch, most=8 << 20):
            data, offsets = column_bytes(rows.column("text"))
            head = np.empty(rows.num_rows, _DOC)
            head["row"], head["size"] = rows.column("row").to_numpy().view(np.uint64), np.diff(offsets)
            head["null"] = rows.column("doc_id").is_null().to_numpy(zero_copy_only=False)
            head["doc"] = np.where(head["null"], _LAST, rows.column("doc_id").fill_null(0).to_numpy())
            yield _deal(head["row"] & np.uint64(0xFFFFFFFF), buckets, head, data, offsets[:-1], np.diff(offsets))

    def take(shared: pa.Table, packed: pa.Table) -> pa.Table:
        """The stretches of text at shared anchors."""
        key, head, data = np.sort(_heads(shared, np.dtype("<u8"))), _heads(packed, _DOC), _bodies(packed)
        offsets = np.concatenate([[0], np.cumsum(head["size"].astype(np.int64))])
        out = {"bucket": [], "head": [], "body": []}
        start = 0
        while start < len(head) and len(key):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + (2 << 20), "right")) - 1)
            part, base = data[offsets[start] : offsets[end]], offsets[start]
            anchor, text, at, count = anchored_runs(part, offsets[start : end + 1] - base)
            want = _places(anchor, head["row"][start:end][text] & np.uint64(0xFFFFFFFF))
            hit = key[np.minimum(np.searchsorted(key, want), len(key) - 1)] == want
            anchor, text, at, count = anchor[hit], text[hit], at[hit], count[hit]
            parts = np.empty(len(anchor), _PART)
            parts["anchor"], parts["row"], parts["doc"] = anchor & np.uint64(0xFFFFFFFF), head["row"][start:end][text], head["doc"][start:end][text]
            parts["start"], parts["size"] = at - (offsets[start:end] - base)[text], count + WINDOW - 1
            for name, values in _deal(anchor, buckets, parts, part, at, count + WINDOW - 1).items():
                out[name].extend(values)
            start = end
        return table_of(out)

    def remove(bucket: pa.Table) -> pa.Table:
        parts, data = _heads(bucket, _PART), _bodies(bucket)
        cuts = np.concatenate([np.zeros(0, _CUT), *_cuts(parts, data)]) if len(parts) else np.zeros(0, _CUT)
        return table_of(_deal(cuts["row"] & np.uint64(0xFFFFFFFF), buckets, cuts))

    def end(cuts: pa.Table, packed: pa.Table) -> pa.Table:
        head, data = _heads(packed, _DOC), _bodies(packed)
        offsets = np.concatenate([[0], np.cumsum(head["size"].astype(np.int64))])
        gone = _covered(_heads(cuts, _CUT), offsets[:-1], head["row"], len(data))
        return table_of(finish(head, data, offsets, gone), columns)

    columns = frames.arrow_schema(schema)
    dealt = frames.arrow_schema(_DEALT)

    def table_of(values: dict, kind: pa.Schema = dealt) -> pa.Table:
        return pa.Table.from_batches([frames.record_batch(values, kind)])

    shared = frames.map_arrow(texts, see, _DEALT).groupBy("bucket").applyInArrow(share, _DEALT)
    packed = frames.map_arrow(texts, pack, _DEALT)
    parts = shared.groupBy("bucket").cogroup(packed.groupBy("bucket")).applyInArrow(take, _DEALT)
    cuts = parts.groupBy("bucket").applyInArrow(remove, _DEALT)
    return cuts.groupBy("bucket").cogroup(packed.groupBy("bucket")).applyInArrow(end, schema)


def measure_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row of ``docs`` (``doc_id``, ``text``).

    Texts count as UTF-8 bytes, null ones as empty.  A byte is removed when a
    window of 50 bytes over it also starts in a document with a smaller id; what
    else is removed makes no difference.  Rows with the same id don't remove
    each other's text, and a null id is later than all others.  Repeated rows
    give rows of their own; other columns are ignored.
    """

    def finish(head: np.ndarray, data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> dict:
        before = np.concatenate([[0], np.cumsum(gone)])
        starts = gone.copy()
        starts[1:] &= ~gone[:-1]
        at = offsets[:-1][offsets[:-1] < len(data)]
        starts[at] = gone[at]
        spans = np.concatenate([[0], np.cumsum(starts)])
        kept, left = data[~gone].tobytes(), offsets - before[offsets]
        digests = [hashlib.sha256(kept[a:b]).hexdigest() for a, b in zip(left[:-1].tolist(), left[1:].tolist())]
        return {
            "doc_id": pa.array(head["doc"], mask=head["null"].astype(bool)),
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(before[offsets]),
            "n_spans": np.diff(spans[offsets]),
            "kept_sha256": digests,
        }

    return _without_repeats(docs, finish, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; ids are taken to be unique.

    A character that is cut in two goes as a whole.  Other columns stay as
    they are, and a null text stays null.
    """

    def finish(head: np.ndarray, data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> dict:
        kept, left = data[~gone].tobytes(), offsets - np.concatenate([[0], np.cumsum(gone)])[offsets]
        _, once = np.unique(head["row"], return_index=True)
        texts = [kept[left[k] : left[k + 1]].decode("utf-8", "ignore") for k in once.tolist()]
        return {"_row": head["row"][once].view(np.int64), "_kept": texts}

    cleaned = _without_repeats(docs, finish, "_row bigint, _kept string")
    # The other columns travel as one struct, so that their names can't clash with those used here.
    others = F.struct(*[name for name in docs.columns if name != "text"])
    joined = docs.select(frames.row_key().alias("_row"), F.col("text").isNotNull().alias("had"), others.alias("doc")).join(cleaned, "_row")
    text = F.when(F.col("had"), F.col("_kept"))
    return joined.select(*[(text if name == "text" else F.col("doc")[name]).alias(name) for name in docs.columns])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document repeats from earlier ones."""
    return measure_repeats(frames.documents(spark, data_dir))
