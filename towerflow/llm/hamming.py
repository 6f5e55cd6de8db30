"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into segments, each indexed by its value.  Codes that differ in
few bits agree, or nearly so, in some segment.  A search therefore looks up each segment's
value, then all values one bit away, then two, and stops when no code still
unseen can be nearer than the last of the results that it has.

Codes are dealt into blocks, each with its own index.  A query is answered by one
block first.  What it finds there bounds the search in all others, which return only what is nearer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from towerflow.llm.batches import ragged
from towerflow.session import new_work_dir

BITS, SEGMENTS = 64, 4
SEGMENT_BITS = BITS // SEGMENTS
NEIGHBOURS = 10
QUERY_STEP = 50
# More codes make more blocks and larger ones, up to the greatest size.  Queries are searched so many at a time.
BLOCKS_PER_ROOT, GREATEST_BLOCK, QUERY_BLOCK = 1 / 64, 4_000_000, 10_000


def binary_codes(embeddings: DataFrame) -> DataFrame:
    """``vec_id, code`` of vectors: on which side of each of 64 fixed random planes they lie.

    Vectors that are null, empty or zero or hold null or non-finite numbers have no code and are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = np.diff(lists.offsets.to_numpy())
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                matrix = rows.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                planes = np.random.default_rng(int(size)).normal(size=(size, BITS))
                bits = np.packbits(matrix / np.abs(matrix).max(axis=1, keepdims=True) @ planes > 0, axis=1)
                yield pa.RecordBatch.from_arrays([rows.column("vec_id"), pa.array(bits.view(np.int64).ravel())], ["vec_id", "code"])

    vector = F.col("vector")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    return rows.where(F.coalesce(sound, F.lit(False))).mapInArrow(run, "vec_id long, code long")


@lru_cache(maxsize=None)
def _flips(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << bit for bit in bits) for bits in combinations(range(SEGMENT_BITS), radius)], np.int64)


class CodeIndex:
    """Codes of one block by the value of each segment."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray):
        self.codes, self.ids = codes, ids
        self.seen = np.zeros(len(codes), bool)
        self.order, self.starts = [], []
        for segment in range(SEGMENTS):
            values = self._value(codes, segment)
            self.order.append(np.argsort(values, kind="stable"))
            self.starts.append(np.concatenate([[0], np.cumsum(np.bincount(values, minlength=1 << SEGMENT_BITS))]))

    @staticmethod
    def _value(codes: np.ndarray, segment: int) -> np.ndarray:
        return codes >> (segment * SEGMENT_BITS) & ((1 << SEGMENT_BITS) - 1)

    def nearest(self, code: np.int64, wanted: int, bound: int) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the ``wanted`` nearest codes, none farther than ``bound``; ties go to the smallest ids."""
        found, distances = [np.zeros(0, np.int64)], np.zeros(0, np.int64)
        for step in range((SEGMENT_BITS + 1) * SEGMENTS):
            radius, segment = divmod(step, SEGMENTS)
            # A code not met yet differs by more than the radius in the segments done, and by the radius or more in the rest.
            if bound < step or len(self.codes) == sum(map(len, found)):
                break
            if len(_flips(radius)) < len(self.codes):
                values = self._value(code, segment) ^ _flips(radius)
                begins = self.starts[segment][values]
                met = self.order[segment][ragged(begins, self.starts[segment][values + 1] - begins)]
            else:
                met = np.arange(len(self.codes))
            met = met[~self.seen[met]]
            if len(met):
                self.seen[met] = True
                found.append(met)
                distances = np.concatenate([distances, np.bitwise_count((self.codes[met] ^ code).view(np.uint64))])
                if len(distances) >= wanted:
                    bound = min(bound, int(np.partition(distances, wanted - 1)[wanted - 1]))
        met = np.concatenate(found)
        self.seen[met] = False
        near = distances <= bound
        distances, ids = distances[near], self.ids[met[near]]
        best = np.lexsort((ids, distances))[:wanted]
        return distances[best], ids[best]


def nearest_codes(codes: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The nearest codes of each query: ``query_id, rank, vec_id, distance``.

    ``codes`` and ``queries`` have ``vec_id, code``; a query never finds its own
    id.  Distances are exact, and ties go to the smallest id.  Fewer
    rows come back only if there are fewer other codes.

    Queries with equal codes are searched once.  Of each code only the
    ``neighbours + 1`` smallest ids are kept, as no other can be among the results.
    """
    spark, folder = codes.sparkSession, new_work_dir(codes.sparkSession, "nearest-codes")
    wanted = neighbours + 1  # the query's own row takes one place

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    by_id = Window.partitionBy("code").orderBy("vec_id")
    distinct = codes.select("vec_id", "code").where("vec_id is not null and code is not null").distinct()
    kept = stored(distinct.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= wanted).drop("place"), "codes")
    asked = stored(queries.select("vec_id", "code").where("vec_id is not null and code is not null").distinct(), "queries")
    searched = stored(asked.select(F.col("code").alias("query")).distinct(), "distinct-queries")
    total = kept.count()
    blocks = max(1, ceil(sqrt(total) * BLOCKS_PER_ROOT), ceil(total / GREATEST_BLOCK))
    parts = max(1, ceil(searched.count() / QUERY_BLOCK))
    own_block, part = F.pmod(F.xxhash64("query"), F.lit(blocks)), F.pmod(F.hash("query"), F.lit(parts))
    # Every block of codes meets every part of the queries.
    indexed = kept.select("code", "vec_id", F.pmod(F.xxhash64("code"), F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))

    def search(found: pa.Table, wished: pa.Table) -> pa.Table:
        index = CodeIndex(found["code"].to_numpy(), found["vec_id"].to_numpy())
        numbers = wished["query"].to_numpy()
        results = [index.nearest(query, wanted, bound) for query, bound in zip(numbers, wished["bound"].to_pylist())]
        sizes = [len(ids) for _, ids in results]
        none = [np.zeros(0, np.int64)]
        return pa.table({
            "query": np.repeat(numbers, sizes),
            "distance": np.concatenate(none + [d for d, _ in results]).astype(np.int32),
            "vec_id": np.concatenate(none + [ids for _, ids in results]),
        })

    def in_blocks(wished: DataFrame) -> DataFrame:
        """Results of ``query, bound, block, part`` rows, each from its block alone."""
        return indexed.groupBy("block", "part").cogroup(wished.groupBy("block", "part")).applyInArrow(search, "query long, distance int, vec_id long")

    first = stored(in_blocks(searched.select("query", F.lit(BITS).alias("bound"), own_block.alias("block"), part.alias("part"))), "first")
    last = F.when(F.count("*") == wanted, F.max("distance")).otherwise(BITS)
    bounds = searched.join(first.groupBy("query").agg(last.alias("bound")), "query", "left").withColumn("bound", F.coalesce("bound", F.lit(BITS)))
    others = bounds.select("query", "bound", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), part.alias("part")).where(F.col("block") != own_block)
    nearest, ranked = Window.partitionBy("query").orderBy("distance", "vec_id"), Window.partitionBy("query_id").orderBy("distance", "vec_id")
    best = first.union(in_blocks(others)).withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= wanted)
    return (
        asked.select(F.col("vec_id").alias("query_id"), F.col("code").alias("query"))
        .join(best, "query")
        .where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "distance")
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest binary codes, among all of the ``embeddings`` table under ``root``, of every 50th id."""
    path = f"{new_work_dir(spark, 'binary-codes')}/codes"
    binary_codes(spark.read.parquet(f"{root}/embeddings.parquet")).write.parquet(path)
    codes = spark.read.parquet(path)
    return nearest_codes(codes, codes.where(F.col("vec_id") % QUERY_STEP == 0))
