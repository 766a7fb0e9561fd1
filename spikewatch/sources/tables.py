"""Scans of the raw and landing tables with declared schemas.

A data folder holds one Parquet dataset per table, named after the table
(``<folder>/<table>.parquet``).  Schemas are always supplied, so a scan never
infers types and column pruning and filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spikewatch import schemas
from spikewatch.sources import sinks


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = os.path.join(data_dir, f"{name}.parquet")
    # Tables written by the jobs are plain folders named after the table.
    return path if sinks.exists(spark, path) else os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one known table of a data folder with its declared schema."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(spark, data_dir, name))


def raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_snapshots")


def raw_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_candles")


def raw_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "macro_observations")


def market_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_pages")


def candle_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candle_responses")


def macro_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "macro_responses")
