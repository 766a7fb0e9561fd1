"""Tables whose rows are corrected by adding newer revisions.

A streaming job that rewrites files can lose rows of others when it is stopped
half-way.  Here a correction is appended as a new revision of its key, and
readers take the newest one.  A stop leaves either all rows of a write or none,
and a batch that is done again adds revisions that say the same.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.sources import sinks


def append(rows: DataFrame, path: str) -> None:
    """Add ``rows``, which have an ``ingestion_date`` to store them by, as the newest revisions of their keys."""
    sinks.write(rows.withColumn("revised_at", F.lit(time.time_ns())), path, "append")


def newest(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The newest revision of every key; no rows if nothing was written yet."""
    if not sinks.exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = sinks.read(spark, path, spark.createDataFrame([], f"{schema}, revised_at bigint").schema)
    rest = [c for c in rows.columns if c not in keys and c != "revised_at"]
    best = rows.groupBy(*keys).agg(F.max(F.struct("revised_at", *rest)).alias("row"))
    return best.select(*[c if c in keys else F.col(f"row.{c}").alias(c) for c in rows.columns if c != "revised_at"])
