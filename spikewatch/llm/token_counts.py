"""Token counts of documents, remembered by content so that no text is encoded twice.

The cache is a Parquet table of ``(version, digest, n_tokens)``: a digest of
the tokenizer, a digest of the text, and its count.  Counting joins the
digests of the documents to it, encodes one document for each digest that is
missing, and appends those counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.llm import frames, pieces
from spikewatch.llm.textbytes import column_bytes, slices
from spikewatch.sources import sinks

CACHE_SCHEMA = "version string, digest binary, n_tokens bigint"


def _digest(text: str) -> F.Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")), 256))


def _cached(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """One count per digest; two runs that fill the cache at once may both add a text."""
    if not sinks.exists(spark, cache):
        return spark.createDataFrame([], "digest binary, n_tokens bigint")
    rows = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("version") == version)
    return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, cache: str, model: bytes, special_as_text: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs`` (``doc_id``, ``text``).

    ``cache`` is the folder of the stored counts; it is made when missing.  A
    null text counts as empty and has no tokens.  Repeated rows each get their
    row, and their text is encoded once.  Other columns are ignored.
    """
    spark, version = docs.sparkSession, pieces.version_of(model)

    def count(batch: pa.RecordBatch) -> Iterator[dict]:
        memo = pieces.piece_memo(model, special_as_text)
        for rows in slices(batch):
            n = memo.counts(*column_bytes(rows.column("text")))
            yield {"version": [version] * rows.num_rows, "digest": rows.column("digest"), "n_tokens": n}

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keyed = frames.written(texts.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), _digest("text").alias("digest")), "text-digests")
    # One document stands for each text that the cache lacks.
    missing = keyed.join(_cached(spark, cache, version), "digest", "left_anti").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    chosen = texts.join(missing.withColumnRenamed("digest", "wanted"), texts["doc_id"].eqNullSafe(missing["doc_id"]))
    chosen = chosen.withColumn("digest", _digest("text")).where("digest = wanted").select("digest", "text")
    counted = frames.map_arrow(chosen, count, CACHE_SCHEMA).dropDuplicates(["digest"])  # repeated rows
    counted.write.mode("append").parquet(cache)
    return keyed.join(_cached(spark, cache, version), "digest").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens."""
    model = pieces.read_bytes(pieces.tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    counts = count_tokens(frames.documents(spark, data_dir), frames.new_folder(spark, "token-counts"), model)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
