"""Continuous ingest of landed responses with Structured Streaming.

Each micro-batch runs the same decode / append / quarantine step as the batch
ingest.  Progress is checkpointed by Spark; a batch replayed after a stop is
harmless because appends skip responses already in the table (keyed by
``response_id`` within the landing day), so every landed response is appended
exactly once however often the query stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spikewatch import schemas
from spikewatch.plans import jobs


def read_landing(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Landed responses arriving as Parquet files in ``folder``, oldest file first."""
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def _start(stream: DataFrame, step, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    w = stream.writeStream.queryName(name).foreachBatch(step).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def start_page_ingest(
    spark: SparkSession, pages: DataFrame, lake: jobs.Lake, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Stream landed market pages into the raw snapshot table and the quarantine."""
    return _start(
        pages,
        lambda batch, _epoch: jobs.ingest_pages_into(spark, batch, lake),
        checkpoint,
        available_now,
        "ingest_market_pages",
    )


def start_candle_ingest(
    spark: SparkSession, responses: DataFrame, lake: jobs.Lake, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Stream landed candle responses into the raw candle table and the quarantine."""
    return _start(
        responses,
        lambda batch, _epoch: jobs.ingest_candles_into(spark, batch, lake),
        checkpoint,
        available_now,
        "ingest_candle_responses",
    )


MARKET_PAGES_SCHEMA = schemas.MARKET_PAGES
CANDLE_RESPONSES_SCHEMA = schemas.CANDLE_RESPONSES
