"""Packs documents into training sequences of a fixed length with sum-of-squares best fit.

Pieces are placed in descending length.  Each goes to the open sequence whose
choice makes the sum, over all residual gaps, of the squared number of open
sequences with that gap smallest, and to a new sequence only if it fits in none.
This keeps gaps of every size in stock, so later pieces fill sequences exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from towerflow.llm.batches import extended, text_slices
from towerflow.llm.tokens import json_encoder, tokenizer_json

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
CAPACITY = 1024


def cut(total: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all are full but the first, which takes the remainder."""
    first = total % capacity or capacity
    bounds = [0, *range(first, total + 1, capacity)]
    return [(a, b - a) for a, b in zip(bounds, bounds[1:])]


def cut_documents(
    documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = True
) -> DataFrame:
    """The token pieces of every whole text: ``doc_id, piece, start, length, ids_crc32[, ids]``.

    ``start`` counts the document's ids before the piece.  A null or empty text
    is one piece that holds the end id alone.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = json_encoder(tokenizer)
        for batch in batches:
            for part in text_slices(batch):
                ids, offsets = encoder.encode(part.column("text").to_pylist(), end_id)
                found = [
                    (doc, number, start, length, begin + start)
                    for doc, begin, total in zip(part.column("doc_id").to_pylist(), offsets.tolist(), np.diff(offsets).tolist())
                    for number, (start, length) in enumerate(cut(total, capacity))
                ]
                doc_ids, numbers, starts, lengths, begins = zip(*found)
                sums = [zlib.crc32(ids[b : b + n]) for b, n in zip(begins, lengths)]
                columns = [
                    pa.array(doc_ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()), pa.array(sums, pa.int64()),
                ]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:  # pieces follow each other without gaps
                    columns.append(pa.ListArray.from_arrays(pa.array([*begins, len(ids)], pa.int32()), pa.array(ids.view(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, schema)


class Shelf:
    """Open sequences by residual gap, filled by the sum-of-squares rule."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of this length, and the piece's offset there."""
        gaps = np.flatnonzero(self.counts[length:]) + length
        if len(gaps):
            # Full sequences have gap 0, whose count stays 0, so filling one up is favoured.
            gap = int(gaps[np.argmin(self.counts[gaps - length] - self.counts[gaps])])
            self.counts[gap] -= 1
            sequence = self.open[gap].pop()
        else:
            gap, sequence = self.capacity, self.next_id
            self.next_id += 1
        if left := gap - length:
            self.counts[left] += 1
            self.open[left].append(sequence)
        return sequence, self.capacity - gap


def place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``length`` 1 to ``capacity``.

    Each task packs a hashed share of the pieces; all lengths occur in every
    share, so only the last few sequences of a task stay partly empty.  Columns of the two names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shelf = Shelf(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            placed = [shelf.place(n) for n in batch.column("length").to_pylist()]
            spots = np.array(placed, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(spots[:, 0]), pa.array(spots[:, 1])], [*batch.schema.names, "sequence_id", "offset"]
            )

    schema = extended(pieces.schema, sequence_id=LongType(), offset=LongType())
    key = F.xxhash64("doc_id", "piece", "ids_crc32")
    order = [F.col("length").desc(), "doc_id", "piece", "ids_crc32"]
    return pieces.repartition(key).sortWithinPartitions(*order).mapInArrow(fill, schema)


def sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id, n_tokens, ids, doc_ids, offsets``.

    ``placed`` is the result of ``place`` with ``ids``.  No group is larger than a sequence.
    """
    part = F.struct("offset", "doc_id", "ids")
    whole = placed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), F.sort_array(F.collect_list(part)).alias("parts"))
    return whole.select(
        "sequence_id", "n_tokens", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids"), F.col("parts.offset").alias("offsets")
    )


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each token piece of the ``documents`` table under ``root`` lies in the packed sequences."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return place(cut_documents(documents, tokenizer_json(TOKENIZER), with_ids=False))
