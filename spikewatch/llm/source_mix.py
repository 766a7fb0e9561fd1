"""Mix the documents of many sources to target weights by systematic sampling.

Each source gets a share of the words by its weight, at most a set multiple of
what it has.  Its documents stand in a row, each as long as its expected number
of copies; a document is taken once for every whole number that its stretch
crosses, after one random offset for the source.  The row is ordered by size,
so the words taken stay close to the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spikewatch.llm import frames

WEIGHTS = (3, 1, 2)
TOTAL = 1.5
MOST_COPIES = 2.0

#: Documents of a source and size class are dealt to so many groups, each placed
#: in the source's row as a whole, so that no task sorts a whole source.
GROUPS = 256


def n_words(text: str = "text") -> F.Column:
    """Runs without ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL, most: float = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` from one row ``(source, source_size)`` per source.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``total`` times all words.  A target stops at ``most`` times its source's
    size and what it can't use is shared again by weight.  That is one common
    level: the target is the smaller of the limit and level x weight.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((order - 1) % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * F.lit(float(most))
    # With the first k sources at their limit, the others share the rest; the level is the highest such share.
    full = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rest = F.lit(float(total)) * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(full), F.lit(0.0))
    share = rest / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full), F.lit(0)))
    shared = weighted.withColumn("share", share).withColumn("level", F.max("share").over(everything))
    return shared.select("source", "source_size", F.greatest(F.lit(0.0), F.least(limit, F.col("level") * F.col("weight"))).alias("target"))


def with_copies(docs: DataFrame, seed: int = 17, **mix) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, the times each row is taken.

    Needs ``doc_id``, ``text`` and ``source``; other columns stay, but for
    those with the names above, which are replaced.  The same rows and seed
    give the same copies, however the rows are partitioned.  Texts without
    words, null ones too, have size 0.
    """
    made = ("size", "source_size", "target", "copies")
    docs = docs.drop(*made, "_class", "_group", "_before")
    sized = docs.withColumn("size", n_words()).withColumn("_class", F.when(F.col("size") > 0, F.floor(F.log2("size") * 8)).otherwise(-1).cast("int"))
    sized = sized.withColumn("_group", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(GROUPS)).cast("int"))
    counts = sized.groupBy("source", "_class", "_group").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    counts = frames.written(counts, "mix-counts")
    targets = source_targets(counts.groupBy("source").agg(F.sum("words").alias("source_size")), **mix)
    before = Window.partitionBy("source").orderBy("_class", "_group").rowsBetween(Window.unboundedPreceding, -1)
    placed = counts.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0))).select("source", "_class", "_group", "_before")
    placed = placed.alias("p").join(F.broadcast(targets.alias("t")), F.expr("p.source <=> t.source")).select("p.*", "source_size", "target")
    placed = placed.select(F.col("source").alias("_source"), F.col("_class").alias("_c"), F.col("_group").alias("_g"), "_before", "source_size", "target")
    inside = Window.partitionBy("source", "_class", "_group").orderBy("size", F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id")
    ranked = sized.withColumn("_rank", F.row_number().over(inside))
    joined = ranked.join(placed, F.expr("source <=> _source and _class = _c and _group = _g"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.lit(seed + 2)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    place = F.col("_before") + F.col("_rank")
    copies = F.floor(offset + place * rate) - F.floor(offset + (place - 1) * rate)
    return joined.withColumn("copies", copies.cast("bigint")).select(*docs.columns, *made)


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as it is taken, with the columns of ``docs``."""
    used = ("doc_id", "text", "source")
    # The other columns travel as one struct, so that their names can't clash with those used here.
    others = F.struct(F.lit(0).alias("_"), *[name for name in docs.columns if name not in used])
    taken = with_copies(docs.select(*used, others.alias("doc")), **options).where("copies > 0")
    copied = taken.select(*used, "doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return copied.select(*[(F.col(name) if name in used else F.col("doc")[name]).alias(name) for name in docs.columns])


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its source's size and target and the words that the mix takes from it."""
    mixed = with_copies(frames.documents(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
