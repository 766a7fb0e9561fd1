"""Volume spike alerts maintained continuously from a stream of snapshot pages.

Pages can land hours or days after their stamp.  A late row changes the
30-day baseline of its coin for every row stamped up to 30 days after it, so
each micro-batch:

1. appends its raw rows to a snapshot store partitioned by day (replayed rows
   are harmless: cleaning keeps one row per coin and instant);
2. lists the affected (coin, day) pairs: each new row's day and the 30 days
   after it;
3. recomputes the spike ratio of the affected coins from the store, reading
   only the days that the affected frames can reach (partition pruning);
4. adds a new revision of every alert that appeared, changed or no longer
   holds (``active = false``).  Alerts of other coins and days aren't touched,
   and a batch that is done again after a stop finds nothing left to change.

Readers take ``active_alerts``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spikewatch.functions.codes import AMBER_RATIO, RED_RATIO
from spikewatch.functions.stamps import parse_instant, utc_date
from spikewatch.operators import conform, indicators
from spikewatch.plans import common
from spikewatch.sources import sinks
from spikewatch.streaming import revisions

ALERT_SCHEMA = "coin_id string, symbol string, ingested_at timestamp, current_price double, total_volume double, vol_spike_ratio double, severity string, active boolean, ingestion_date date"
ALERT_KEY = ("coin_id", "ingested_at")
ALERT_COLUMNS = ("coin_id", "symbol", "ingested_at", "current_price", "total_volume", "vol_spike_ratio", "severity")
REACH_DAYS = indicators.RATIO_WINDOW_SECONDS // 86_400


def _materialize(df: DataFrame) -> DataFrame:
    """Cut lineage through the session's reliable checkpoint folder."""
    return df.checkpoint(eager=True)


def recompute_alerts(store: DataFrame, affected: DataFrame, lo, hi) -> DataFrame:
    """Alerts of the ``affected`` (coin_id, day) pairs, from store days ``[lo - 30 d, hi]``."""
    hist = store.where(F.col("ingestion_date").between(F.lit(lo - timedelta(days=REACH_DAYS + 1)), F.lit(hi + timedelta(days=1))))
    # One id per coin, so a small broadcast.  A join by shuffle would put all rows of a busy coin
    # in one task, for this and all later steps.
    coins = affected.select(F.col("coin_id").alias("id")).distinct()
    hist = hist.join(F.broadcast(coins), "id", "left_semi")
    feats = indicators.add_indicators(common.materialize(conform.clean_snapshots(hist)), rate_col=None)
    feats = feats.withColumn("day", utc_date("ingested_at")).join(affected, ["coin_id", "day"], "left_semi")
    return feats.where(F.col("vol_spike_ratio") > AMBER_RATIO).select(
        "coin_id",
        "symbol",
        "ingested_at",
        "current_price",
        "total_volume",
        "vol_spike_ratio",
        F.when(F.col("vol_spike_ratio") > RED_RATIO, F.lit("red")).otherwise(F.lit("amber")).alias("severity"),
        F.lit(True).alias("active"),
        F.col("day").alias("ingestion_date"),
    )


def process_batch(spark: SparkSession, batch: DataFrame, store_path: str, alerts_path: str) -> None:
    """One micro-batch of raw snapshot rows: store them, then correct the affected alerts."""
    if batch.isEmpty():
        return
    sinks.write(batch, store_path, "append")
    stamps = batch.select(F.col("id").alias("coin_id"), utc_date(parse_instant("ingested_at")).alias("d0")).distinct()
    affected = _materialize(
        stamps.select("coin_id", F.explode(F.sequence("d0", F.date_add("d0", REACH_DAYS))).alias("day")).distinct()
    )
    bounds = affected.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    store = sinks.read(spark, store_path, batch.schema)
    fresh = _materialize(recompute_alerts(store, affected, bounds["lo"], bounds["hi"]))
    # The alerts that the affected coins and days had so far; the days bound what is read.
    stored = revisions.newest(spark, alerts_path, ALERT_KEY, ALERT_SCHEMA).where("active")
    stored = stored.where(F.col("ingestion_date").between(F.lit(bounds["lo"]), F.lit(bounds["hi"])))
    stored = stored.join(affected.withColumnRenamed("day", "ingestion_date"), ["coin_id", "ingestion_date"], "left_semi").select(*fresh.columns)
    withdrawn = stored.join(fresh, list(ALERT_KEY), "left_anti").withColumn("active", F.lit(False))
    # The table is read above and added to below: settle the changes first.
    changes = _materialize(fresh.exceptAll(stored).unionByName(withdrawn))
    revisions.append(changes, alerts_path)


def start_spike_alerts(
    spark: SparkSession, raw_stream: DataFrame, store_path: str, alerts_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    w = (
        raw_stream.writeStream.queryName("spike_alerts")
        .foreachBatch(lambda batch, _epoch: process_batch(spark, batch, store_path, alerts_path))
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def active_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts that hold now."""
    return revisions.newest(spark, alerts_path, ALERT_KEY, ALERT_SCHEMA).where("active").select(*ALERT_COLUMNS)
