"""Small DataFrame helpers shared by the operations of this package."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from spikewatch import session


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(T.StructType.fromDDL(schema))


def map_parts(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]], schema: str) -> DataFrame:
    """Apply ``work`` to the Arrow batches of each partition; it yields columns of the result as dicts of arrays."""
    columns = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (record_batch(out, columns) for out in work(batches))

    return df.mapInArrow(run, schema)


def map_arrow(df: DataFrame, work: Callable[[pa.RecordBatch], Iterable[dict]], schema: str) -> DataFrame:
    """Like :func:`map_parts`, for work that needs one batch at a time."""
    return map_parts(df, lambda batches: (out for batch in batches for out in work(batch)), schema)


def record_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """A batch of ``schema`` from arrays by column name."""
    return pa.RecordBatch.from_arrays([x if isinstance(x := columns[f.name], pa.Array) else pa.array(x, f.type) for f in schema], schema=schema)


def row_key() -> F.Column:
    """A hash that tells rows of documents apart, also those without an id or with the same one."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")))


def keep_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose :func:`row_key` is in ``keys``, repeated rows once, with all their columns."""
    # The columns travel as one struct, so that their names can't clash with those used here.
    keyed = docs.select(row_key().alias("row_key"), "doc_id", F.struct("*").alias("doc"))
    return keyed.join(keys.select("row_key"), "row_key", "left_semi").dropDuplicates(["row_key", "doc_id"]).select("doc.*")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path not yet in use, in the folder that all executors share."""
    return os.path.join(session.lake_dir(spark), f"{name}-{uuid.uuid4().hex}")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later steps start from files."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
