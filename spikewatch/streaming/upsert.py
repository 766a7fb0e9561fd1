"""Keep the clean hourly candle table current from a stream of raw candle fetches.

The survivor of each candle key is a streaming aggregation
(``max(struct(fetch stamp, values...))`` per ``(symbol, open_time)``), so
Spark's checkpointed state store holds the current revision of every key and
late or replayed fetches can only win when they really are newer.  Each
micro-batch adds only the candles that it changed, as new revisions.

Readers take ``clean_candles``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spikewatch.functions.codes import PAIR_TO_COIN, lookup
from spikewatch.functions.stamps import nan_to_null, parse_day, parse_instant
from spikewatch.streaming import revisions

CANDLE_SCHEMA = "coin_id string, symbol string, open_time bigint, open double, high double, low double, close double, volume double, num_trades bigint, ingestion_date date"
VALUES = ("open", "high", "low", "close", "volume", "num_trades")


def clean_candle_state(raw_stream: DataFrame, pairs: dict[str, str] = PAIR_TO_COIN, interval: str = "1h") -> DataFrame:
    """Streaming survivor per (symbol, open_time): newest fetch with a known volume."""
    rows = raw_stream.where((F.col("interval") == interval) & F.col("symbol").isin(list(pairs))).select(
        "symbol",
        "open_time",
        "open",
        "high",
        "low",
        "close",
        nan_to_null("volume").alias("volume"),
        "num_trades",
        parse_instant("ingested_at", "ingested_at").alias("ingested_at"),
        parse_day("ingestion_date", "ingestion_date").alias("ingestion_date"),
    ).where(F.col("volume").isNotNull())
    best = F.max(F.struct("ingested_at", *VALUES, "ingestion_date")).alias("_b")
    return rows.groupBy("symbol", "open_time").agg(best).select(
        lookup(pairs, "symbol").alias("coin_id"),
        "symbol",
        "open_time",
        *[F.col(f"_b.{c}").alias(c) for c in VALUES],
        F.col("_b.ingestion_date").alias("ingestion_date"),
    )


def start_clean_candle_upsert(
    spark: SparkSession, raw_stream: DataFrame, table: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Maintain ``table`` (partitioned by ingestion_date) as the revisions of the clean hourly candles."""

    w = (
        clean_candle_state(raw_stream)
        .writeStream.queryName("clean_candles_upsert")
        .outputMode("update")
        .foreachBatch(lambda batch, _epoch: revisions.append(batch, table))
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def clean_candles(spark: SparkSession, table: str) -> DataFrame:
    """The latest revision of every candle."""
    return revisions.newest(spark, table, ["symbol", "open_time"], CANDLE_SCHEMA)
