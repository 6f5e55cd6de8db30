"""Corpora as token-id files: ORC stripes in document order that readers can skip or read in parallel.

ORC stores the ids with integer run-length encoding, keeps minima and maxima of
``doc_id`` per file, stripe and row group, and a Bloom filter on it.  Because the
rows are in ``doc_id`` order, a lookup of one document or a range of documents
reads only the stripes that hold it, and a training job can read stripes in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from towerflow.llm.batches import text_slices
from towerflow.llm.tokens import json_encoder, tokenizer_json
from towerflow.session import new_work_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
ORC_OPTIONS = {
    "orc.compress": "ZSTD",
    "orc.create.index": "true",
    "orc.row.index.stride": "2000",
    "orc.stripe.size": str(32 * 1024 * 1024),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def encode_documents(documents: DataFrame, tokenizer: str, end_id: int | None = END_ID) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every whole text, in the order and partitions of the input.

    ``tokenizer`` is the content of a tokenizer file.  A null or empty text has
    only the end id.  Other columns of ``documents`` are not kept.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = json_encoder(tokenizer)
        for batch in batches:
            for part in text_slices(batch):
                ids, offsets = encoder.encode(part.column("text").to_pylist(), end_id)
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(offsets)), lists], ["doc_id", "n_tokens", "ids"]
                )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, n_tokens long, ids array<int>"
    )


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int | None = END_ID) -> None:
    """Write the ids of ``documents`` as ORC files in ascending ``doc_id`` order (nulls first).

    The texts are range-partitioned before they are encoded, so each is encoded
    once and a lost task repeats only its own range.
    """
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encode_documents(ordered, tokenizer, end_id).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, n_tokens, ids, file`` of token files; filters on ``doc_id`` skip stripes."""
    return spark.read.orc(path).withColumn("file", F.col("_metadata.file_name"))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids lie in the corpus: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the CRC-32 of
    its ids as little-endian unsigned 32-bit integers.  Repeated ``doc_id`` values are
    separate documents, in any order among themselves.  Files are ranges of ``doc_id``, so the ids before a file come
    from one total per file, and only counts are sorted within files.
    """

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            offsets = lists.offsets.to_numpy()
            values = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("file"), pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "file", "n_tokens", "ids_crc32"],
            )

    rows = read_token_files(spark, path)
    before_file = Window.orderBy(F.col("first_id").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        rows.groupBy("file")
        .agg(F.sum("n_tokens").alias("file_tokens"), F.min("doc_id").alias("first_id"), F.count_if(F.col("doc_id").isNull()).alias("nulls"))
        .withColumn("first_id", F.when(F.col("nulls") == 0, F.col("first_id")))
        .select("file", F.coalesce(F.sum("file_tokens").over(before_file), F.lit(0)).alias("file_start"))
    )
    before_row = Window.partitionBy("file").orderBy(F.col("doc_id").asc_nulls_first(), "n_tokens", "ids_crc32")
    counted = rows.select("doc_id", "file", "ids").mapInArrow(
        checksums, "doc_id long, file string, n_tokens long, ids_crc32 long"
    )
    within = F.sum("n_tokens").over(before_row.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_tokens")
    return (
        counted.withColumn("within", within)
        .join(files, "file")
        .select("doc_id", (F.col("file_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
    )


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the token files of the ``documents`` table under ``root`` and index what they hold."""
    path = new_work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), path, tokenizer_json(TOKENIZER))
    return token_index(spark, path)
