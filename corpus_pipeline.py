"""Turn a table of documents into token ids for training.

The stages run in order, each on what the one before it kept: drop documents
of poor quality, keep one of each group of near copies, cut out passages that
earlier documents have, mix the sources to their weights, and encode.  Each
stage's result is written as Parquet and read again, so a lost executor costs
only work of the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.llm import boundary_bpe, frames, pieces, quality_votes, repeated_passages, shingle_join, source_mix


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the quality rules, weighed together, find good; null and empty texts go."""
    return quality_votes.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its five-word shingles, and all without words."""
    return shingle_join.keep_one_of_each(docs, size=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document has; null and empty texts stay as they are."""
    return repeated_passages.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents until every source has its share of the words; some are taken twice. Texts without words add nothing to it and may come along."""
    return source_mix.mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the bytes that they decode to; a null text counts as empty."""
    return boundary_bpe.encode_documents(docs, pieces.read_bytes(pieces.tokenizer_path("byte_bpe_multi_50k.tiktoken")))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = frames.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = frames.written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
