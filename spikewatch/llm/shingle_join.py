"""Near-duplicate texts by an exact Jaccard join of their word shingles.

Two sets whose Jaccard similarity reaches the threshold differ in few shingles.
So, with all shingles in one order, rare ones first, they must share something
near the front: a rare shingle, or two frequent ones of the same class.  A
prefix is made as long as that needs (one more shingle for every class of which
two are asked), its rare shingles are indexed one by one and its frequent ones
as pairs, which are far rarer than either.  Sets that meet in the index and
have like sketches form candidate clusters, and every cluster is then verified
on the whole sets.

A short sketch says little about a large set.  So large sets are halved, by
ranges of shingle hashes, until parts of similar sets may differ in LIKE
shingles at most.  What two sets lack is spread over their parts, so at least
one part lacks no more than its share: it is enough to index and sketch each
part for that share, and no similar pair is lost.

A class of frequent shingles can always lose one without a pair, so a prefix is
complete when its rare shingles, and those of each class but one, outnumber the
shingles that a similar set may lack.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.llm import components, frames
from spikewatch.llm.textbytes import Words, column_bytes, lower_ascii, mix, slices, window_sets

SHINGLE_WORDS = 4
LEAST_PERCENT = 85

#: A shingle is frequent from this share of all shingles on.  Twice its inverse
#: bounds how many there are, and with that the table sent to every task.
FREQUENT = 1e-5
#: Sets of a cluster that are compared with each other at once.
TILE = 1024
#: Shingles of a tile that are compared at once.
COLUMNS = 8192

#: A sketch has a bit for each of so many ranges of hashes, drawn from the
#: smallest shingle of the range.  A shingle that only one of two sets has
#: changes one bit at most.  Unlike sets differ in about half of the bits.
SKETCH_BITS = 128
#: Shingles that may differ between parts of similar sets.
LIKE = 32
#: Low bits of a signature that tell how often its set was halved.
HALVINGS = np.uint64(31)
#: Signatures that one task should hold at once.
ENTRIES = 1 << 20

_ENTRY = np.dtype([("signature", "<u8"), ("key", "<i8"), ("n", "<u4"), ("low", "<u8"), ("high", "<u8")])

_TAG = np.uint64(0xD6E8FEB86659FD93)


def _sets(rows: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds and shingles of every text's set, and a hash of the whole set."""
    data, offsets = column_bytes(rows.column("text"))
    words = Words(data, offsets)
    bounds, values = window_sets(words.hashes(lower_ascii(data)), words, size)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values + _TAG), out=total[1:])
    return bounds, values, mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _survey(docs: DataFrame, size: int) -> DataFrame:
    """A row for each document with the size and hash of its set, and rows for shingles frequent within a task."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        none, seen = (lambda n: pa.nulls(n, pa.int64())), []
        for batch in batches:
            for rows in slices(batch):
                bounds, values, key = _sets(rows, size)
                yield {"doc_id": rows.column("doc_id"), "row_key": rows.column("row_key"), "n": np.diff(bounds), "key": key, "shingle": none(len(key)), "times": none(len(key))}
                seen.append(np.sort(values))
                if sum(map(len, seen)) > 1 << 22:
                    yield common(seen, none)
                    seen = []
        if seen:
            yield common(seen, none)

    def common(seen: list[np.ndarray], none) -> dict:
        values = np.sort(np.concatenate(seen), kind="stable")
        starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])
        times = np.diff(np.append(starts, len(values)))
        often = times >= max(2, FREQUENT * len(values))
        n = int(often.sum())
        return {"doc_id": none(n), "row_key": none(n), "n": none(n), "key": none(n), "shingle": values[starts[often]].view(np.int64), "times": times[often]}

    return frames.map_parts(docs, work, "doc_id bigint, row_key bigint, n bigint, key bigint, shingle bigint, times bigint")


def _pairs(shingles: np.ndarray, need: int, classes: int) -> np.ndarray:
    """Pairs within classes among the first of ``shingles`` that leave ``need`` after each class has lost one."""
    of = (mix(shingles) % np.uint64(classes)).astype(np.int64)
    order = np.argsort(of, kind="stable")
    spare = np.ones(len(of), bool)
    spare[order[np.concatenate([[True], np.diff(of[order]) != 0])]] = False
    end = int(np.searchsorted(np.cumsum(spare), need)) + 1
    of, shingles = of[:end], shingles[:end]
    order = np.argsort(of, kind="stable")
    of, shingles, found = of[order], shingles[order], []
    for step in range(1, len(of)):
        same = np.flatnonzero(of[step:] == of[:-step])
        if not len(same):
            break
        a, b = shingles[same], shingles[same + step]
        found.append(mix(np.minimum(a, b) * _TAG + np.maximum(a, b)))
    return np.concatenate(found) if found else shingles[:0]


def _halvings(n: np.ndarray, percent: int) -> np.ndarray:
    """How often a set of ``n`` shingles, the larger of two similar ones, is halved."""
    share = 2 * (100 - percent) * n // ((100 + percent) * (LIKE + 1))
    return np.frexp(share.astype(float))[1]


def _parts(bounds: np.ndarray, values: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """Sets cut into parts by hash: ``(set, halvings, range, bounds, values)``.

    A set whose larger partners are halved more often comes in both forms.
    """
    n = np.diff(bounds)
    own, larger = _halvings(n, percent), _halvings(100 * n // percent, percent)
    forms = [(np.arange(len(n)), own)]
    for more in range(1, int((larger - own).max(initial=0)) + 1):
        also = np.flatnonzero(larger >= own + more)
        forms.append((also, own[also] + more))
    chosen, halved = (np.concatenate(x) for x in zip(*forms))
    of = np.repeat(np.arange(len(chosen)), n[chosen])
    first = np.concatenate([[0], np.cumsum(n[chosen])])
    values = values[np.arange(len(of)) - first[of] + bounds[chosen][of]]
    part = np.concatenate([[0], np.cumsum(1 << halved)])
    # A shift by 64 is undefined, so the one bit that always goes is shifted on its own.
    place = part[of] + ((values >> np.uint64(1)) >> (63 - halved[of]).astype(np.uint64)).astype(np.int64)
    owner = np.repeat(np.arange(len(chosen)), 1 << halved)
    return chosen[owner], halved[owner], np.arange(len(owner)) - part[owner], np.searchsorted(place, np.arange(len(owner) + 1)), values


def signatures(bounds: np.ndarray, values: np.ndarray, frequent: np.ndarray, times: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(set, signature, sketch)``: similar sets have a signature in common, with sketches that are like.

    ``frequent`` holds the frequent shingles in ascending order and ``times``
    how often each occurs; the join is complete whatever they are.
    """
    whole = np.diff(bounds)
    of, halved, place, bounds, values = _parts(bounds, values, percent)
    n, whole = np.diff(bounds), whole[of]
    # Similar sets differ in (100 - p) / p of either's shingles at most, and a part in its share of them.
    lack = np.minimum((100 - percent) * whole // percent >> halved, LIKE)
    need = np.minimum(lack, (100 - percent) * whole // 100) + 1
    at = np.minimum(np.searchsorted(frequent, values), max(len(frequent) - 1, 0))
    often = frequent[at] == values if len(frequent) else np.zeros(len(values), bool)
    rare = np.concatenate([[0], np.cumsum(~often)])
    owner = np.repeat(np.arange(len(n)), n)
    single = ~often & (rare[1:] - rare[bounds[:-1]][owner] <= need[owner])
    # Parts so small that similar ones may share too little are indexed by their place; hashing hardly ever makes any.
    small = np.flatnonzero((halved > 0) & (7 * n <= 9 * lack + 8))
    parts, found = [owner[single], small], [values[single], mix(place[small].astype(np.uint64) + _TAG)]
    short = need - (rare[bounds[1:]] - rare[bounds[:-1]])
    for k in np.flatnonzero((short > 0) & (n > 1)).tolist():
        part = slice(bounds[k], bounds[k + 1])
        chosen = values[part][often[part]]
        chosen = chosen[np.lexsort((chosen, times[at[part][often[part]]]))]
        # Classes grow with the size of the parts; a similar part may lie in another range of sizes.
        for scale in range(int(max(n[k] - lack[k], 0)).bit_length(), int(n[k] + lack[k]).bit_length() + 1):
            pairs = _pairs(chosen, int(short[k]), max(1, (1 << scale) >> 4))
            parts.append(np.full(len(pairs), k))
            found.append(pairs)
    part, signature = np.concatenate(parts), np.concatenate(found)
    return of[part], signature & ~HALVINGS | halved[part].astype(np.uint64), _sketches(bounds, values, halved)[part]


def _sketches(bounds: np.ndarray, values: np.ndarray, halved: np.ndarray) -> np.ndarray:
    """Two 64-bit words for each part of a set."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = owner * SKETCH_BITS + ((values << halved[owner].astype(np.uint64)) >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])[: len(place)])
    bits = np.zeros((len(bounds) - 1) * SKETCH_BITS, np.uint8)
    bits[place[first]] = (mix(values[first]) & np.uint64(1)).astype(np.uint8)
    return np.packbits(bits).view("<u8").reshape(-1, 2)


def _alike(entry: np.ndarray, run: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between entries of the same run whose sketches are like; ``run`` is ascending.

    Only what connects a run matters, so one that is connected is left alone.
    """
    ends = np.searchsorted(run, run, "right")
    active, links, root = np.arange(len(entry)), [], np.arange(len(entry))
    low, high, n = entry["low"].copy(), entry["high"].copy(), entry["n"].astype(np.int64)
    halved = (entry["signature"] & HALVINGS).astype(np.int64)
    for step in range(1, len(entry)):
        active = active[active + step < ends[active]]
        if not len(active):
            break
        other = active + step
        differ = np.bitwise_count(low[active] ^ low[other]) + np.bitwise_count(high[active] ^ high[other])
        near = differ <= LIKE
        like, other = active[near], other[near]
        # At the threshold the sets lack (100 - p) / (100 + p) of their shingles in common.
        lacking = (100 - percent) * (n[like] + n[other]) // (100 + percent) >> halved[like]
        like = like[differ[near] <= lacking]
        links.append((like, like + step))
        if step & 15 == 0:
            root = components.forest_roots(*(np.concatenate(x) for x in zip((root, np.arange(len(root))), *links)), len(root))
            links = []
            starts = np.searchsorted(run, run[active])
            whole = np.maximum.reduceat(root, np.unique(starts)) == np.unique(starts) if len(active) else root[:0]
            active = active[~whole[np.searchsorted(np.unique(starts), starts)]]
    return tuple(np.concatenate(x) for x in zip((root, np.arange(len(root))), *links))


def _candidates(docs: DataFrame, size: int, percent: int, frequent: np.ndarray, times: np.ndarray, total: int) -> DataFrame:
    """Links that connect all sets of about equal size with a common signature and like sketches.

    ``total`` is the size of all sets together, which the number of signatures follows.
    """
    expected = total * (100 - percent) // percent
    buckets = max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), expected // ENTRIES)

    def index(batch: pa.RecordBatch) -> Iterator[dict]:
        for rows in slices(batch, most=8 << 20):
            parts = []
            for few in slices(rows):
                bounds, values, key = _sets(few, size)
                own, signature, sketch = signatures(bounds, values, frequent, times, percent)
                entry = np.empty(len(own), _ENTRY)
                entry["signature"], entry["key"], entry["n"] = signature, key[own], np.diff(bounds)[own]
                entry["low"], entry["high"] = sketch.T
                parts.append(entry)
            entry = np.concatenate(parts)
            bucket = (mix(entry["signature"]) % np.uint64(buckets)).astype(np.int32)
            order = np.lexsort((entry["key"], entry["signature"], bucket))
            entry, bucket = entry[order], bucket[order]
            same = (entry["signature"][1:] == entry["signature"][:-1]) & (entry["key"][1:] == entry["key"][:-1])
            new = np.concatenate([[True], ~same])[: len(entry)]  # copies of a text count once
            entry, bucket = entry[new], bucket[new]
            starts = np.flatnonzero(np.diff(bucket, prepend=-1))
            ends = np.append(starts[1:], len(entry))
            yield {"bucket": bucket[starts], "entries": [entry[a:b].tobytes() for a, b in zip(starts, ends)]}

    def meet(bucket: pa.Table) -> pa.Table:
        entry = np.concatenate([np.frombuffer(x.as_buffer(), _ENTRY) for x in bucket["entries"]])
        order = np.argsort(entry["signature"])
        same = entry["signature"][order[1:]] == entry["signature"][order[:-1]]
        entry = entry[order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]]
        entry = entry[np.lexsort((entry["key"], entry["n"], entry["signature"]))]
        n = entry["n"].astype(np.int64)
        apart = (entry["signature"][1:] != entry["signature"][:-1]) | (100 * n[:-1] < percent * n[1:])
        a, b = _alike(entry, np.concatenate([[0], np.cumsum(apart)])[: len(entry)], percent)
        keys, node = np.unique(entry["key"], return_inverse=True)
        root = components.forest_roots(node[a], node[b], len(keys))
        linked = np.flatnonzero(root != np.arange(len(keys)))
        return pa.table({"a": keys[linked], "b": keys[root[linked]]})

    indexed = frames.map_arrow(docs, index, "bucket int, entries binary")
    return indexed.groupBy("bucket").applyInArrow(meet, "a bigint, b bigint").distinct()


def _similar(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets that reach the threshold."""
    n = np.array(list(map(len, sets)))
    values = np.concatenate(sets)
    order = np.argsort(values)
    new = np.concatenate([[True], values[order[1:]] != values[order[:-1]]])
    column = np.empty(len(values), np.int64)
    column[order] = np.cumsum(new) - 1
    shared = np.bincount(column) > 1
    owner, keep = np.repeat(np.arange(len(sets)), n), shared[column]
    owner, column = owner[keep], (np.cumsum(shared) - 1)[column[keep]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, (start, start + COLUMNS))
        part = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - start)), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    both = common.astype(np.int64)
    return np.nonzero(np.triu(100 * both >= percent * (n[:, None] + n[None] - both), 1))


def _verified(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that connect the similar sets of each cluster; ``members`` has ``row_key, key, cluster``."""
    tiles = members.groupBy("cluster").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    placed = members.join(tiles, "cluster").withColumn("tile", F.pmod(F.hash("key"), F.col("tiles")))

    def read(batch: pa.RecordBatch) -> Iterator[dict]:
        for rows in slices(batch):
            bounds, values, key = _sets(rows, size)
            right = np.flatnonzero(key == rows.column("key").to_numpy())  # other texts may have the same hash
            sets = [values[a:b].tobytes() for a, b in zip(bounds[right].tolist(), bounds[right + 1].tolist())]
            yield {name: rows.column(name).take(pa.array(right)) for name in ("key", "cluster", "tile", "tiles")} | {"shingles": sets}

    def verify(group: pa.Table) -> pa.Table:
        key, first = np.unique(group["key"].to_numpy(), return_index=True)
        shingles = group["shingles"].combine_chunks()
        a, b = _similar([np.frombuffer(shingles[k].as_buffer(), np.uint64) for k in first.tolist()], percent)
        root = components.forest_roots(a, b, len(key))
        linked = np.flatnonzero(root != np.arange(len(key)))
        return pa.table({"a": key[linked], "b": key[root[linked]]})

    texts = docs.join(placed, "row_key")
    sets = frames.map_arrow(texts.select("text", "key", "cluster", "tile", "tiles"), read, "key bigint, cluster bigint, tile int, tiles int, shingles binary")
    # Every two tiles of a cluster meet once; nearly all clusters are one tile.
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    met = sets.withColumn("other", other).withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
    return met.groupBy("cluster", "low", "high").applyInArrow(verify, "a bigint, b bigint")


def group_similar(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, row_key, component`` for every row of ``docs`` (``doc_id``, ``text``).

    Words are runs without ASCII white space, with A-Z lower-cased.  A text's
    set has its distinct ``size``-word shingles, or its whole word sequence if
    it has fewer words.  Texts are linked when ``percent`` percent of the union
    of their sets is in both, and ``component_id`` is the smallest id that
    links lead to.  Null texts and those without words have an empty set and
    are linked with nothing.  ``component`` is the same for all texts of a
    group, also where none has an id, and null for an empty set.  Repeated rows
    give rows of their own; columns other than the two are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), frames.row_key().alias("row_key"))
    survey = frames.written(_survey(docs, size), "shingle-survey")
    sets = survey.where("shingle is null").select("doc_id", "row_key", "n", "key")
    total = sets.agg(F.sum("n")).first()[0] or 0
    frequent = survey.where("shingle is not null").groupBy("shingle").agg(F.sum("times").alias("times"))
    frequent = frequent.where(F.col("times") >= FREQUENT * total / 2).toPandas()
    shingles = frequent["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    met = components.components(_candidates(docs.select("text"), size, percent, shingles[order], frequent["times"].to_numpy(np.int64)[order], total))

    # One document stands for all that have the same set.
    classes = frames.written(sets.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key")), "shingle-classes")
    members = classes.select("key", "row_key").join(met.withColumnRenamed("node", "key").withColumnRenamed("component", "cluster"), "key")
    linked = components.components(_verified(docs, members, size, percent))
    known = classes.join(linked.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    smallest = known.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = known.join(smallest, "component").select("key", "component_id", "component")
    named = sets.withColumn("key", F.when(F.col("n") > 0, F.col("key"))).join(found, "key", "left")
    return named.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "row_key", "component")


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """One row of ``docs`` for each group of similar texts, with all its columns.

    It is the one with the smallest id; a row without an id stays only if its
    whole group has none.  Texts without words all stay, repeated rows once.
    """
    groups = group_similar(docs, **options)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    group = F.coalesce("component", "row_key")
    return frames.keep_rows(docs, first.groupBy(group).agg(F.min("row_key").alias("row_key")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return group_similar(frames.documents(spark, data_dir))
