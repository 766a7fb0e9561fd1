"""Near-duplicate vectors by a pigeonhole join of subspaces.

Two unit vectors whose cosine is at least c lie within a squared distance of
2 - 2c.  After a rotation the coordinates are cut into blocks; in one block at
least, the two are within an equal share of that squared distance.  So each
block is joined by range on a grid, which finds every such pair, and each pair
found is verified on the whole vectors.  Copies of a vector are joined once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.llm import components, frames

BLOCKS = 8
#: Coordinates of a block that place a vector on the grid; cells are CELL reaches wide.
GRID = 2
CELL = 4
#: Rows of a cell that are compared at once.
TILE = 1024
#: Pairs of whole vectors that are compared at once.
PAIRS = 1 << 16
#: A cell with more rows is split into parts of about so many; every two parts meet in a group of their own.
PART_ROWS = 1 << 14


def _rotation(size: int) -> np.ndarray:
    """A fixed random rotation, so that no block holds most of what tells vectors apart."""
    q, r = np.linalg.qr(np.random.default_rng(11).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def _links(unit: np.ndarray, blocks: list[np.ndarray], left: np.ndarray, right: np.ndarray, block: int, least: float, budget: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row of ``left`` and one of ``right`` with a cosine of ``least`` or more that no earlier block finds.

    Whole vectors are compared only where the few coordinates of the block lie
    within its budget.
    """
    x, y = blocks[block][left], blocks[block][right]
    apart = np.einsum("ij,ij->i", x, x)[:, None] + np.einsum("ij,ij->i", y, y) - 2 * (x @ y.T)
    near, found = np.flatnonzero(apart <= budget + 1e-9), []
    for start in range(0, len(near), PAIRS):
        i, j = np.divmod(near[start : start + PAIRS], len(right))
        i, j = left[i], right[j]
        keep = np.einsum("ij,ij->i", unit[i], unit[j]) >= least
        i, j = i[keep], j[keep]
        for k in range(block + 1):
            gap = blocks[k][i] - blocks[k][j]
            keep = (np.einsum("ij,ij->i", gap, gap) <= budget) == (k == block)
            i, j = i[keep], j[keep]
        found.append((i, j))
    return tuple(np.concatenate(z) for z in zip((left[:0], left[:0]), *found))


def _split_cells(placed: DataFrame, most: int) -> DataFrame:
    """``placed`` with the group of each row (``i``, ``j``) in its cell, and whether it ``looks`` for links there or is ``seen``.

    Every row of a cell looks in one group at each row at home there, so no
    group grows with its cell.
    """
    cell = ["label", "size", "block", "x", "y"]
    large = placed.groupBy(*cell).count().where(F.col("count") > most).select(*cell, F.ceil(F.col("count") / most).alias("parts"))
    rows = placed.join(F.broadcast(large), cell, "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("bigint"))).withColumn("part", F.expr("pmod(id, parts)"))
    looks = "transform(sequence(0L, parts - 1), k -> struct(part as i, k as j, true as looks, home and k = part as seen))"
    seen = "transform(filter(sequence(0L, parts - 1), k -> home and k <> part), k -> struct(k as i, part as j, false as looks, true as seen))"
    return rows.select(*cell, "id", "n", "unit", F.inline(F.expr(f"concat({looks}, {seen})")))


def link_vectors(vectors: DataFrame, least: float = 0.98, blocks: int = BLOCKS, part_rows: int = PART_ROWS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Rows are linked when their labels are equal and their cosine, in double
    precision, is at least ``least``.  ``n_links`` counts the other rows
    linked directly, ``component_id`` is the smallest id reachable.  A vector
    that is null, zero or has null or non-finite components is linked with
    nothing, and so is one without a label.  Vectors of different lengths are
    not compared.  Repeated rows are rows of their own.
    """
    budget = (2 - 2 * least) / blocks * (1 + 1e-6) + 1e-12
    reach = float(np.sqrt(budget))

    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("v"), F.col("label"))
    sound = F.expr("v is not null and label is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x <> 0)")
    rows = frames.written(rows.withColumn("sound", F.coalesce(sound, F.lit(False))), "vectors")
    # One row for the copies of a vector; ids may repeat, so a hash of its content names it.
    copies = rows.where("sound").groupBy("label", "v").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n"))
    classes = frames.written(copies.withColumn("id", F.xxhash64("label", "v")), "vector-classes")

    def place(batch: pa.RecordBatch) -> Iterator[dict]:
        """Each vector in its own cell of every block, and in the other cells within reach."""
        lists = batch.column("v")
        sizes = np.diff(lists.offsets.to_numpy())
        for size in np.unique(sizes):
            chosen = np.flatnonzero(sizes == size)
            unit = np.array(lists.take(pa.array(chosen)).flatten().to_numpy(), float).reshape(len(chosen), size)
            unit /= np.abs(unit).max(1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            turned = unit @ _rotation(int(size))
            for block, part in enumerate(np.array_split(np.arange(size), blocks)):
                low, high = (np.floor((turned[:, part[:GRID]] + side) / (CELL * reach)).astype(np.int64) for side in (-reach, reach))
                home = np.floor(turned[:, part[:GRID]] / (CELL * reach)).astype(np.int64)
                for corner in np.ndindex(*(2,) * low.shape[1]):
                    cell = np.where(corner, high, low)
                    new = np.all((cell != low) | (np.array(corner) == 0), axis=1)
                    at = np.flatnonzero(new)
                    take = pa.array(chosen[at])
                    yield {
                        "label": batch.column("label").take(take),
                        "size": np.full(len(at), size, np.int32),
                        "block": np.full(len(at), block, np.int32),
                        "x": cell[at, 0] if len(part) > 0 else np.zeros(len(at), np.int64),
                        "y": cell[at, 1] if len(part) > 1 else np.zeros(len(at), np.int64),
                        "home": (cell[at] == home[at]).all(1),
                        "id": batch.column("id").take(take),
                        "n": batch.column("n").take(take),
                        "unit": list(unit[at]),
                    }

    kind = dict(vectors.dtypes)["label"]
    placed = frames.map_arrow(classes, place, f"label {kind}, size int, block int, x bigint, y bigint, home boolean, id bigint, n bigint, unit array<double>")

    def join(cell: pa.Table) -> pa.Table:
        """Count the links of the rows that look with those that are seen, and keep one link to each root they lead to."""
        unit = cell["unit"].combine_chunks().flatten().to_numpy().reshape(cell.num_rows, -1)
        ids, n = cell["id"].to_numpy(), cell["n"].to_numpy()
        looks, home = (np.flatnonzero(cell[x].to_numpy()) for x in ("looks", "seen"))
        block = cell["block"][0].as_py()
        parts = np.array_split(unit @ _rotation(unit.shape[1]), blocks, axis=1)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for i in range(0, len(looks), TILE):
            for j in range(0, len(home), TILE):
                a, b = _links(unit, parts, looks[i : i + TILE], home[j : j + TILE], block, least, budget)
                other = ids[a] != ids[b]
                a, b = a[other], b[other]
                np.add.at(links, a, n[b])
                root = components.forest_roots(np.concatenate([a, np.arange(len(ids))]), np.concatenate([b, root]), len(ids)) if len(a) else root
        some = np.flatnonzero((links > 0) | (root != np.arange(len(ids))))
        return pa.table({"id": ids[some], "root": ids[root[some]], "links": links[some]})

    found = _split_cells(placed, part_rows).groupBy("label", "size", "block", "x", "y", "i", "j").applyInArrow(join, "id bigint, root bigint, links bigint")
    found = frames.written(found, "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    member = components.components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = classes.join(counts, "id", "left").join(member.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = known.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    known = known.join(smallest, "component").select("label", "v", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    linked = rows.where("sound").join(known, ["label", "v"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not sound").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links among all stored embeddings."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
