"""The streaming jobs over the stored tables: each catches up with all files there are, then stops.

Spark reads the table's own files, some in each micro-batch and all of a
batch in parallel.  Run again with the same checkpoint, a job takes in only
files that are new.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spikewatch import schemas, session
from spikewatch.plans import jobs
from spikewatch.plans.oracle_sql import CLEAN_SNAPSHOTS_CTE, SNAPSHOT_INDICATORS_CTE
from spikewatch.sources import tables
from spikewatch.streaming import alerts, coin_days, ingest, upsert

#: Files of a table that one micro-batch takes in at most.
FILES_PER_BATCH = 100


def _table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # A table may be one file, while Spark takes the path of a stream for a folder, unless it is a pattern.
    path = tables.table_path(spark, data_dir, name)
    return ingest.read_landing(spark, f"{path[:-1]}[{path[-1]}]", schemas.RAW_TABLES[name], FILES_PER_BATCH)


def stream_ingest_market_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest market pages as a stream into a fresh lake; return the appended rows."""
    lake = jobs.fresh_lake(spark, "stream-pages")
    ingest.start_page_ingest(spark, _table_stream(spark, data_dir, "market_pages"), lake, lake.path("checkpoint"), available_now=True).awaitTermination()
    return jobs.appended_rows(spark, "market_snapshots", lake.raw_snapshots)


def stream_ingest_candle_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest candle responses as a stream into a fresh lake; return the appended rows."""
    lake = jobs.fresh_lake(spark, "stream-candles")
    ingest.start_candle_ingest(spark, _table_stream(spark, data_dir, "candle_responses"), lake, lake.path("checkpoint"), available_now=True).awaitTermination()
    return jobs.appended_rows(spark, "price_candles", lake.raw_candles)


def stream_clean_candles_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw candle fetches as they arrive; return the clean candle table."""
    run = session.new_run_dir(spark, "stream-clean-candles")
    table, checkpoint = os.path.join(run, "candles"), os.path.join(run, "checkpoint")
    upsert.start_clean_candle_upsert(spark, _table_stream(spark, data_dir, "price_candles"), table, checkpoint, available_now=True).awaitTermination()
    return upsert.clean_candles(spark, table)


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and correct volume alerts as snapshot pages arrive; return those that hold."""
    run = session.new_run_dir(spark, "stream-alerts")
    store, table, checkpoint = (os.path.join(run, x) for x in ("store", "alerts", "checkpoint"))
    alerts.start_spike_alerts(spark, _table_stream(spark, data_dir, "market_snapshots"), store, table, checkpoint, available_now=True).awaitTermination()
    return alerts.active_alerts(spark, table)


STREAM_SPIKE_ALERTS_SQL = f"""
WITH {SNAPSHOT_INDICATORS_CTE}
SELECT coin_id, symbol, ingested_at, current_price, total_volume, vol_spike_ratio,
       CASE WHEN vol_spike_ratio > 5 THEN 'red' ELSE 'amber' END AS severity
FROM snapshot_ind WHERE vol_spike_ratio > 2.5"""


def stream_coin_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a summary row of every coin and day current as snapshot pages arrive; return the summaries."""
    run = session.new_run_dir(spark, "stream-coin-days")
    store, table, checkpoint = (os.path.join(run, x) for x in ("store", "days", "checkpoint"))
    coin_days.start_coin_days(spark, _table_stream(spark, data_dir, "market_snapshots"), store, table, checkpoint, available_now=True).awaitTermination()
    return coin_days.coin_days(spark, table)


STREAM_COIN_DAYS_SQL = f"""
WITH {CLEAN_SNAPSHOTS_CTE}
SELECT coin_id, CAST(ingested_at AS DATE) AS day, count(*) AS snapshots, count(total_volume) AS volumes, sum(total_volume) AS volume_sum,
       first(current_price ORDER BY ingested_at) AS open_price, max(current_price) AS high_price,
       min(current_price) AS low_price, last(current_price ORDER BY ingested_at) AS close_price
FROM clean_snapshots GROUP BY ALL"""
