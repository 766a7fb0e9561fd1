"""Writes of the raw, derived and serving tables (Parquet folders partitioned by day).

* ``append_once``: append a batch keyed by ``response_id`` so that re-running
  it after a stop appends nothing twice.  A response's rows always land in
  the partition of its landing day, so the check only reads those partitions.
* ``replace``: replace a whole table and its schema.
* ``replace_partitions``: rewrite only the day partitions present in the batch.

Before each write the rows are rebalanced on the partition column (an AQE
hint that also splits an oversized day), so a day does not become one task or
thousands of small files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION = "ingestion_date"


def exists(spark: SparkSession, path: str) -> bool:
    """True when the table folder exists (it may hold no committed file yet)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def _rebalanced(df: DataFrame, partition: str | None) -> DataFrame:
    return df.hint("rebalance", partition) if partition else df


def write(df: DataFrame, path: str, mode: str, partition: str | None = PARTITION, dynamic: bool = False) -> None:
    w = _rebalanced(df, partition).write.mode(mode)
    if partition:
        w = w.partitionBy(partition)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def append_once(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    key: str | list[str] = "response_id",
    partition: str = PARTITION,
) -> None:
    """Append ``batch`` rows whose ``key`` is not in the table yet.

    The membership test is an anti-join on ``(partition, key)`` restricted to
    the batch's days, so it scans only those partitions of the table.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if exists(spark, path):
        # Distinct landing days of the batch: at most one row per calendar day.
        days = batch.select(partition).distinct()
        present = (
            read(spark, path, batch.schema)
            .join(F.broadcast(days), partition, "left_semi")
            .select(partition, *keys)
            .distinct()
        )
        batch = batch.join(present, [partition, *keys], "left_anti")
    write(batch, path, "append", partition)


def replace(df: DataFrame, path: str, partition: str | None = PARTITION) -> None:
    """Replace the whole table, schema included."""
    write(df, path, "overwrite", partition)


def replace_partitions(df: DataFrame, path: str, partition: str = PARTITION) -> None:
    """Rewrite only the partitions that ``df`` has rows for; others stay as they are."""
    write(df, path, "overwrite", partition, dynamic=True)
