"""One summary row per coin and UTC day, kept current from a stream of snapshot pages.

Long price charts and volume baselines read these rows instead of every
snapshot.  Pages can land late or twice, and a later page can replace a
snapshot, so a batch doesn't add to sums.  It stores its raw rows by day, then
summarises the coins and days that it touches anew, reading only those days.
The new summaries are added as revisions: a batch done again after a stop says
the same once more.

Readers take ``coin_days``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spikewatch.functions.stamps import parse_instant, utc_date
from spikewatch.operators import conform
from spikewatch.sources import sinks
from spikewatch.streaming import revisions

DAY_SCHEMA = (
    "coin_id string, ingestion_date date, snapshots bigint, volumes bigint, volume_sum double, "
    "open_price double, high_price double, low_price double, close_price double"
)


def summarize_days(clean: DataFrame) -> DataFrame:
    """Per coin and UTC day: snapshots, known volumes and their sum, and the first, highest, lowest and last price."""
    return clean.groupBy("coin_id", utc_date("ingested_at").alias("ingestion_date")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count("total_volume").alias("volumes"),
        F.sum("total_volume").alias("volume_sum"),
        F.min_by("current_price", "ingested_at").alias("open_price"),
        F.max("current_price").alias("high_price"),
        F.min("current_price").alias("low_price"),
        F.max_by("current_price", "ingested_at").alias("close_price"),
    )


def process_batch(spark: SparkSession, batch: DataFrame, store_path: str, days_path: str) -> None:
    """One micro-batch of raw snapshot rows: store them, then summarise the coins and days that they touch."""
    if batch.isEmpty():
        return
    sinks.write(batch, store_path, "append")
    day = utc_date(parse_instant("ingested_at"))
    touched = batch.select("id", day.alias("_day")).distinct()
    bounds = touched.agg(F.min("_day").alias("lo"), F.max("_day").alias("hi")).first()
    # The stored date may be that of another time zone, a day off at most.
    near = F.col("ingestion_date").between(F.lit(bounds["lo"] - timedelta(days=1)), F.lit(bounds["hi"] + timedelta(days=1)))
    rows = sinks.read(spark, store_path, batch.schema).where(near).withColumn("_day", day)
    rows = rows.join(touched, ["id", "_day"], "left_semi").select(*batch.columns)
    revisions.append(summarize_days(conform.clean_snapshots(rows)), days_path)


def start_coin_days(
    spark: SparkSession, raw_stream: DataFrame, store_path: str, days_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    w = (
        raw_stream.writeStream.queryName("coin_days")
        .foreachBatch(lambda batch, _epoch: process_batch(spark, batch, store_path, days_path))
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def coin_days(spark: SparkSession, days_path: str) -> DataFrame:
    """The current summary of every coin and day."""
    newest = revisions.newest(spark, days_path, ["coin_id", "ingestion_date"], DAY_SCHEMA)
    return newest.select("coin_id", F.col("ingestion_date").alias("day"), *[c for c in newest.columns if c not in ("coin_id", "ingestion_date")])
