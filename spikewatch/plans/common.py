"""Building blocks shared by the queries: the clean feeds and the two feature grains.

Everything here is lazy; nothing is computed until a caller runs an action.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spikewatch import schemas, session
from spikewatch.functions.stamps import parse_instant
from spikewatch.operators import conform, enrich, indicators, monitor
from spikewatch.sources import tables

# Moment the bundled monitoring queries are evaluated at: the landed history
# ends on 2026-03-01, so panels are replayed as of the following midnight UTC.
DEFAULT_AS_OF = datetime(2026, 3, 2, tzinfo=timezone.utc)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    The indicators read their input several times (row pass, per-slice
    context, per-slice tails); reading a written copy avoids repeating the
    cleaning shuffle for each read, and the lineage ends at the written files,
    so a lost executor never recomputes the cleaning.  The jobs get the same
    effect by writing the enriched table before computing features from it.
    """
    spark = df.sparkSession
    path = os.path.join(session.checkpoint_dir(spark), "spikewatch-stages", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def clean_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.clean_snapshots(tables.raw_snapshots(spark, data_dir))


def clean_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.clean_candles(tables.raw_candles(spark, data_dir))


def clean_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.clean_macro(tables.raw_macro(spark, data_dir))


def wide_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.pivot_macro(clean_macro(spark, data_dir))


def enriched_from_raw(snapshots: DataFrame, candles: DataFrame, macro: DataFrame) -> DataFrame:
    """Enriched rows (19 columns) from the three raw tables."""
    return enrich.enriched(
        conform.clean_snapshots(snapshots),
        conform.clean_candles(candles),
        enrich.pivot_macro(conform.clean_macro(macro)),
    )


def enriched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_from_raw(
        tables.raw_snapshots(spark, data_dir),
        tables.raw_candles(spark, data_dir),
        tables.raw_macro(spark, data_dir),
    )


def _candle_days(candles: DataFrame) -> DataFrame:
    """Per coin and day its clean candles in time order: no more rows than mapped pairs times days."""
    candle = F.struct("open_time", *[c for c in schemas.CANDLE_ATTACH_COLUMNS if c != "open_time"])
    return candles.groupBy("coin_id", "ingestion_date").agg(F.array_sort(F.collect_list(candle)).alias("_candles"))


def features_with_candles(snapshots: DataFrame, candles: DataFrame) -> DataFrame:
    """Feature rows of ``snapshots`` (with macro values), each repeated for every candle of its day.

    The indicators are those over the repeated rows, where a snapshot counts
    once per candle: rows of a coin are ordered by ``ingested_at`` and then
    ``open_time``.  They are computed on the snapshots, weighed by their
    candles, so repeated rows are neither shuffled nor sorted.  Rows after a
    snapshot's first have no time since the one before, so no velocity, and
    their relative strength reaches less far back.
    """
    days = _candle_days(candles)
    weighed = snapshots.join(F.broadcast(days.select("coin_id", "ingestion_date", F.size("_candles").alias("_weight"))), ["coin_id", "ingestion_date"], "left")
    weighed = materialize(weighed.withColumn("_weight", F.coalesce("_weight", F.lit(1))))
    rows = indicators.add_indicators(weighed, weight="_weight", keep=["recent"])
    strengths = indicators.repeated_strengths(F.col("recent"), F.col("current_price"), F.col("_weight"))
    rows = rows.withColumn("_strengths", strengths).drop("recent")
    rows = rows.join(F.broadcast(days), ["coin_id", "ingestion_date"], "left").select("*", F.posexplode_outer("_candles").alias("_nth", "_candle"))
    repeated = F.coalesce(F.col("_nth") > 0, F.lit(False))
    strength = F.coalesce(F.get("_strengths", F.col("_nth") - 1), F.lit(100.0))
    return rows.withColumns(
        {
            "price_velocity": F.when(~repeated, F.col("price_velocity")),
            "rsi_14": F.when(repeated, strength).otherwise(F.col("rsi_14")),
            **{c: F.col(f"_candle.{c}") for c in schemas.CANDLE_ATTACH_COLUMNS},
        }
    ).select(*schemas.FEATURE_COLUMNS)


def joined_grain_features(enriched: DataFrame) -> DataFrame:
    """Feature rows of the enriched rows, which hold a snapshot once per candle of its day."""
    candles = materialize(enriched.where("open_time is not null").select("coin_id", "ingestion_date", *schemas.CANDLE_ATTACH_COLUMNS).distinct())
    first = candles.groupBy("coin_id", "ingestion_date").agg(F.min("open_time").alias("_first"))
    # One row of each snapshot: the one with the day's first candle, or with none.
    once = enriched.join(F.broadcast(first), ["coin_id", "ingestion_date"], "left").where(F.col("open_time").eqNullSafe(F.col("_first")))
    return features_with_candles(once.select(*schemas.CLEAN_SNAPSHOT_COLUMNS, *schemas.MACRO_VALUE_COLUMNS), candles)


def raw_snapshots_of(spark: SparkSession, data_dir: str, as_of: datetime, span: timedelta) -> DataFrame:
    """Raw snapshot rows of the days that ``span`` up to ``as_of`` touches: a filter on the scan."""
    as_of = monitor.utc(as_of)
    return tables.raw_snapshots(spark, data_dir).where(F.col("ingestion_date").between((as_of - span).date().isoformat(), as_of.date().isoformat()))


def recent_enriched_rows(spark: SparkSession, data_dir: str, as_of: datetime, span: timedelta) -> DataFrame:
    """Enriched rows of the days that ``span`` up to ``as_of`` touches."""
    return enriched_from_raw(raw_snapshots_of(spark, data_dir, as_of, span), tables.raw_candles(spark, data_dir), tables.raw_macro(spark, data_dir))


def enriched_with_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows with their batch dominance share only.

    Feature rows are the enriched rows plus indicator columns, one to one, so
    a query that reads no indicator other than the dominance share gets the
    same rows without the per-coin indicator work.
    """
    return indicators.add_mcap_dominance(enriched_rows(spark, data_dir))


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows as the rebuild job computes them (joined grain)."""
    snapshots = enrich.attach_macro(clean_snapshots(spark, data_dir), wide_macro(spark, data_dir))
    return features_with_candles(snapshots, materialize(clean_candles(spark, data_dir)))


SNAPSHOT_FEATURE_COLUMNS = (
    *schemas.CLEAN_SNAPSHOT_COLUMNS,
    *schemas.MACRO_VALUE_COLUMNS,
    *schemas.INDICATOR_COLUMNS,
)


def snapshot_features_from(snapshots: DataFrame, wide: DataFrame) -> DataFrame:
    """One row per clean snapshot with its exact-date macro values and indicators."""
    with_macro = materialize(enrich.attach_macro(snapshots, wide))
    return indicators.add_indicators(with_macro).select(*SNAPSHOT_FEATURE_COLUMNS)


def snapshot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_features_from(clean_snapshots(spark, data_dir), wide_macro(spark, data_dir))


def snapshot_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean snapshots with the indicators that need no macro data."""
    return indicators.add_indicators(materialize(clean_snapshots(spark, data_dir)), rate_col=None)


def snapshot_grain_features_from(snap_features: DataFrame, candles: DataFrame) -> DataFrame:
    """Enriched rows carrying the indicators of their snapshot (each snapshot counted once)."""
    right = candles.select("coin_id", "ingestion_date", *schemas.CANDLE_ATTACH_COLUMNS)
    return snap_features.join(F.broadcast(right), ["coin_id", "ingestion_date"], "left").select(
        *schemas.FEATURE_COLUMNS
    )


def raw_snapshots_since(spark: SparkSession, data_dir: str, since: datetime) -> DataFrame:
    """The raw snapshot rows needed to compute exact indicators for rows stamped at or after ``since``.

    Every row from ``indicators.REACH_DAYS`` days before ``since`` (a day filter that
    reaches the Parquet scan), plus, per coin, the rows of its last
    ``indicators.REACH_ROWS`` priced instants before that (a ``dense_rank`` top-k that
    Spark limits map-side).  A coin and instant always falls on one day, so
    cleaning sees whole keys.
    """
    raw = tables.raw_snapshots(spark, data_dir)
    since = since.astimezone(timezone.utc) if since.tzinfo else since.replace(tzinfo=timezone.utc)
    cutoff = (since - timedelta(days=indicators.REACH_DAYS)).date().isoformat()
    recent = raw.where(F.col("ingestion_date") >= cutoff)
    priced = F.col("current_price").isNotNull() & ~F.isnan("current_price")
    newest = Window.partitionBy("id").orderBy(parse_instant("ingested_at").desc())
    tail = (
        raw.where((F.col("ingestion_date") < cutoff) & priced)
        .withColumn("_k", F.dense_rank().over(newest))
        .where(F.col("_k") <= indicators.REACH_ROWS)
        .drop("_k")
    )
    return recent.unionByName(tail)


def feature_rows_since(spark: SparkSession, data_dir: str, since: datetime) -> DataFrame:
    """Joined-grain feature rows, exact for rows stamped at or after ``since``."""
    clean = conform.clean_snapshots(raw_snapshots_since(spark, data_dir, since))
    return features_with_candles(enrich.attach_macro(clean, wide_macro(spark, data_dir)), materialize(clean_candles(spark, data_dir)))


def snapshot_indicators_since(spark: SparkSession, data_dir: str, since: datetime) -> DataFrame:
    """Snapshot-grain indicators (no macro), exact for rows stamped at or after ``since``."""
    clean = conform.clean_snapshots(raw_snapshots_since(spark, data_dir, since))
    return indicators.add_indicators(materialize(clean), rate_col=None)
