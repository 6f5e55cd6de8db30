"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated by fast Hadamard transforms with random signs; the hash is
the axis, with its sign, that it then lies nearest to.  Two such hashes make a
bucket.  Each vector goes to its own bucket and to those of the next nearest
axes, so that similar vectors meet in one even if their own buckets differ.  Cosines are
computed for all pairs that meet, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerflow.llm.batches import group_bounds, whole_groups
from towerflow.llm.components import component_ids
from towerflow.session import new_work_dir

SIMILAR = 0.93
# At a cosine of 0.93, one table misses a pair in about 30; two miss one in about 1,000, three one in 30,000.
TABLES, PROBES, AXES = 3, 8, 4
# Rows of a bucket that one task compares at a time.
BLOCK = 1_500


def hadamard(vectors: np.ndarray) -> np.ndarray:
    """The orthonormal Walsh-Hadamard transform of each row; the row length is a power of two."""
    rows, size = vectors.shape
    step = 1
    while step < size:
        pairs = vectors.reshape(rows, -1, 2, step)
        vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, size)
        step *= 2
    return vectors / np.sqrt(size)


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """A pseudo-random rotation: three rounds of random signs and a Hadamard transform."""
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, vectors.shape[1]))
    for one in signs:
        vectors = hadamard(vectors * one)
    return vectors


def buckets(vectors: np.ndarray, table: int, probes: int = PROBES) -> np.ndarray:
    """The ``probes`` best buckets of each row in a table, its own bucket first."""
    codes, losses = [], []
    for half in range(2):
        turned = rotate(vectors, 2 * table + half)
        axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :AXES]
        near = np.take_along_axis(turned, axes, 1)
        codes.append(axes * 2 + (near > 0))
        losses.append((np.abs(near[:, :1]) - np.abs(near)) ** 2)
    choices = list(product(range(codes[0].shape[1]), repeat=2))
    loss = np.stack([losses[0][:, i] + losses[1][:, j] for i, j in choices], axis=1)
    code = np.stack([codes[0][:, i] * 2 * vectors.shape[1] + codes[1][:, j] for i, j in choices], axis=1)
    best = np.argsort(loss, axis=1, kind="stable")[:, :probes]
    return np.take_along_axis(code, best, 1) * TABLES + table


def _matrix(lists: pa.ListArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def hashed(vectors: DataFrame) -> DataFrame:
    """Add ``buckets`` to ``vec_id, label, size, vector`` and scale the vectors to length 1, padded to a power of two."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):  # one, unless models are mixed
                rows = batch.filter(pa.array(sizes == size))
                matrix = np.pad(_matrix(rows.column("vector")), ((0, 0), (0, (1 << int(size - 1).bit_length()) - size)))
                matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)  # keeps squares finite
                matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
                found = np.concatenate([buckets(matrix, table) for table in range(TABLES)], axis=1)
                lists = lambda m, kind: pa.ListArray.from_arrays(pa.array(np.arange(len(m) + 1) * m.shape[1], pa.int32()), pa.array(m.ravel(), kind))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("vec_id"), rows.column("copies"), rows.column("space"), lists(matrix, pa.float64()), lists(found, pa.int64())],
                    ["vec_id", "copies", "space", "vector", "buckets"],
                )

    return vectors.mapInArrow(run, "vec_id long, copies long, space long, vector array<double>, buckets array<long>")


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it is connected to."""
    roots = np.arange(len(linked))
    while True:
        least = np.minimum(roots, np.where(linked, roots, len(roots)).min(axis=1))
        if (least == roots).all():
            return roots
        roots = least


def links(candidates: DataFrame, similar: float) -> DataFrame:
    """Compare the rows that share a ``meeting``: ``vec_id, n_links, root``.

    A pair may meet in several buckets and counts only in the first that both
    have.  ``root`` is a vector connected to the row; no pairs are returned.
    """

    def compare(rows: pa.Table) -> pa.RecordBatch | None:
        bounds = group_bounds(rows["meeting"].to_numpy())
        ids, copies, sides, met = (rows[c].to_numpy() for c in ("vec_id", "copies", "side", "bucket"))
        vectors, codes = rows["vector"].combine_chunks(), rows["buckets"].combine_chunks()
        counts, roots = np.zeros(len(ids), np.int64), ids.copy()
        for start, end in zip(bounds, bounds[1:]):
            if end - start < 2:
                continue
            here = slice(start, end)
            matrix = _matrix(vectors[here])
            linked = matrix @ matrix.T >= similar
            np.fill_diagonal(linked, False)
            side = sides[here]
            if side.any():  # two blocks of one bucket: only pairs between them
                linked &= side[:, None] != side
            if not linked.any():
                continue
            roots[here] = ids[here][_roots(linked)]
            met_in = _matrix(codes[here])
            a, b = np.nonzero(np.triu(linked))
            for part in range(0, len(a), 20_000):
                i, j = a[part : part + 20_000], b[part : part + 20_000]
                shared = (met_in[i][:, :, None] == met_in[j][:, None, :]).any(axis=2)
                first = np.where(shared, met_in[i], np.iinfo(np.int64).max).min(axis=1) == met[start]
                i, j = i[first] + start, j[first] + start
                np.add.at(counts, i, copies[j])
                np.add.at(counts, j, copies[i])
        told = (counts > 0) | (roots != ids)
        return pa.RecordBatch.from_arrays([pa.array(ids[told]), pa.array(counts[told]), pa.array(roots[told])], ["vec_id", "n_links", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(compare, whole_groups(batches, "meeting"))

    together = candidates.repartition("meeting").sortWithinPartitions("meeting")
    return together.mapInArrow(run, "vec_id long, n_links long, root long")


def near_duplicates(embeddings: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Groups of near-duplicate vectors: ``vec_id, n_links, component_id, kept``, a row per input row.

    Vectors of ``embeddings`` (``vec_id, embedding, label``) are linked if their
    labels and lengths are equal and their cosine is at least ``similar``.  A vector
    that is null, zero or holds null or non-finite numbers has no links, nor has one
    without a label or id.  ``component_id`` is the smallest ``vec_id`` reachable by links.

    Equal vectors are compared once, for all their copies.  A bucket of more than
    ``BLOCK`` rows is compared block by block, in as many tasks.
    """
    spark, folder = embeddings.sparkSession, new_work_dir(embeddings.sparkSession, "near-duplicate-vectors")
    value, vector = F.col("embedding").cast("array<double>"), F.col("vector")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    keyed = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("string").alias("label"), value.alias("vector"))
    usable = keyed.where(F.coalesce(sound, F.lit(False)) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    same = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    size = F.size("vector")
    hashed(same.select("vec_id", "copies", F.xxhash64("label", size).alias("space"), size.alias("size"), "vector")).write.parquet(f"{folder}/hashed")
    stored = spark.read.parquet(f"{folder}/hashed")

    slots = stored.select("space", F.explode("buckets").alias("bucket"))
    large = slots.groupBy("space", "bucket").count().where(F.col("count") > BLOCK).select("space", "bucket", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    placed = stored.withColumn("bucket", F.explode("buckets")).join(large, ["space", "bucket"], "left")
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("vec_id"), blocks)
    spread = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    candidates = spread.select(
        "vec_id", "copies", "vector", "buckets", "bucket",
        F.xxhash64("space", "bucket", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"),
        F.when(F.col("own") > F.col("other"), 2).when(F.col("own") < F.col("other"), 1).otherwise(0).alias("side"),
    )
    links(candidates, similar).write.parquet(f"{folder}/links")
    found = spark.read.parquet(f"{folder}/links")

    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("others"))
    components = component_ids(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    groups = (
        same.select("label", "vector", F.col("vec_id").alias("first"), "copies")
        .join(counts.withColumnRenamed("vec_id", "first"), "first", "left")
        .join(components.withColumnRenamed("node", "first"), "first", "left")
        .select("label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    return keyed.join(groups, ["label", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table under ``root``."""
    return near_duplicates(spark.read.parquet(f"{root}/embeddings.parquet"))
