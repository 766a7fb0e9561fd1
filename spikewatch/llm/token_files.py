"""Token ids of a corpus in Parquet files that can be read selectively.

One row per document, in ascending ``doc_id`` order over all files: its place
in the token stream and a list column with its ids.  The files use dictionary
pages (delta encoding where a dictionary would not pay), bounded row groups
and small pages with a page index, so a reader that wants some documents, or
only their sizes, reads the pages of those and nothing else.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spikewatch.llm import frames, pieces
from spikewatch.llm.textbytes import column_bytes, slices

#: Parquet settings of the token files: row groups small enough for a task to
#: hold, pages small enough to skip, second-version pages for delta encoding.
FORMAT = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.writer.version": "PARQUET_2_0",
    "compression": "zstd",
}
SCHEMA = "doc_id bigint, part int, start_in_part bigint, n_tokens bigint, ids array<int>"


def write_tokens(docs: DataFrame, path: str, model: bytes, end_id: int = 0, special_as_text: bool = True) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``) and write the token files to ``path``.

    ``end_id`` follows the ids of each document.  A null text counts as empty,
    so it has only the end id; documents with the same ``doc_id`` are all
    written, in the order of their texts.  Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        memo, part, start = pieces.piece_memo(model, special_as_text), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch):
                ids, bounds = memo.encode(*column_bytes(rows.column("text")))
                ids = np.insert(ids, bounds[1:], end_id).astype(np.int32)
                bounds = bounds + np.arange(len(bounds))
                yield {
                    "doc_id": rows.column("doc_id"),
                    "part": np.full(rows.num_rows, part, np.int32),
                    "start_in_part": start + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                }
                start += int(bounds[-1])

    ordered = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    frames.map_parts(ordered, encode, SCHEMA).write.options(**FORMAT).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of token files; columns that a caller drops are not read.

    ``start`` counts the ids of all documents before this one.  Each file
    holds starts within itself; one row per file is summed to place it.
    """
    files = spark.read.schema(SCHEMA).parquet(path)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    place = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return files.join(F.broadcast(place), "part").select("doc_id", (F.col("offset") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")


def _checksums(batch: pa.RecordBatch) -> Iterator[dict]:
    lists = batch.column("ids")
    data, bounds = memoryview(np.ascontiguousarray(lists.values.to_numpy(), "<u4")).cast("B"), lists.offsets.to_numpy() * 4
    crc = [zlib.crc32(data[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    yield {"doc_id": batch.column("doc_id"), "start": batch.column("start"), "n_tokens": batch.column("n_tokens"), "ids_crc32": crc}


def token_file_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read the files back and return a checksum of each document's ids."""
    path = frames.new_folder(spark, "token-files")
    write_tokens(frames.documents(spark, data_dir), path, pieces.read_bytes(pieces.tokenizer_path("byte_bpe_50k.json", tokenizer_dir)))
    return frames.map_arrow(read_tokens(spark, path), _checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
