"""Compresses vectors to short codes, with codebooks trained and applied in exact integer arithmetic.

Vectors are cut into parts, and each part is replaced by the number of the
nearest entry in the codebook of its position.  Codebooks are trained by
repeated assignment and averaging.  Every assignment is exact but compares few
entries: the distances of all parts to a few fixed pivots are computed once and
stored.  By the triangle inequality, the difference between a part's and an
entry's distance to a pivot is a lower bound of the distance between the two.
Entries are tried in the order of their bounds until no bound is below the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerflow.session import new_work_dir

PARTS, ENTRIES, ROUNDS, PIVOTS = 8, 16, 6, 4
SCALE = 4096
# Greatest absolute component: up to it, squared distances fit 64-bit integers.
LARGEST = 32_768.0
# More than the rounding error of a distance to a pivot.
SLACK = 0.001


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of integer vectors along the last axis."""
    return np.square(a - b).sum(axis=-1)


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and squared distance of each part's nearest entry, and how many distances that took.

    ``to_pivots`` are the distances of ``parts`` to ``pivots``.  Ties go to the lower number.
    """
    entry_to_pivots = np.sqrt(squared(entries[:, None], pivots[None]).astype(np.float64))
    bounds = np.zeros((len(parts), len(entries)))
    for pivot in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, pivot, None] - entry_to_pivots[:, pivot]), out=bounds)
    bounds = np.square(np.maximum(bounds - SLACK, 0))
    order = np.argsort(bounds, axis=1, kind="stable")
    best = np.full(len(parts), np.iinfo(np.int64).max)
    number = np.full(len(parts), len(entries))
    active, evaluated = np.arange(len(parts)), 0
    for place in range(len(entries)):
        entry = order[active, place]
        near = bounds[active, entry] <= best[active]
        active, entry = active[near], entry[near]  # later bounds are no smaller
        if not len(active):
            break
        evaluated += len(active)
        distance = squared(parts[active], entries[entry])
        better = (distance < best[active]) | (distance == best[active]) & (entry < number[active])
        best[active[better]], number[active[better]] = distance[better], entry[better]
    return number, best, evaluated


def spread_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """``count`` of the entries that lie far from each other, starting with the first."""
    chosen = [0]
    nearest = squared(entries, entries[0])
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared(entries, entries[chosen[-1]]))
    return entries[chosen]


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` with each component x as the integer floor(4096 x).

    Vectors are left out if they are null or empty, if they hold null or
    non-finite components or ones beyond ``LARGEST``, or if their length is no multiple of the number of parts.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST)) & (F.size(vector) > 0) & (F.size(vector) % PARTS == 0)
    return embeddings.where(F.coalesce(sound, F.lit(False))).select(
        F.col("vec_id").cast("long"), "label", F.transform(vector, lambda x: F.floor(x * SCALE).cast("int")).alias("vector")
    )


def _matrix(column: pa.ListArray, dtype) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``to_pivots``, the distances of each part to the pivots of its position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _matrix(batch.column("vector"), np.int64).reshape(batch.num_rows, PARTS, -1)
            distances = np.sqrt(squared(parts[:, :, None], pivots[None]).astype(np.float64)).reshape(-1)
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * (PARTS * pivots.shape[1])
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(distances))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "to_pivots"])

    fields = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes)
    return vectors.mapInArrow(run, f"{fields}, to_pivots array<double>")


def _assigned(batch: pa.RecordBatch, codebooks: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts, entry numbers and squared distances of a batch, each by row and part."""
    parts = _matrix(batch.column("vector"), np.int64).reshape(batch.num_rows, PARTS, -1)
    known = _matrix(batch.column("to_pivots"), np.float64).reshape(batch.num_rows, PARTS, -1)
    found = [nearest_entries(parts[:, p], known[:, p], codebooks[p], pivots[p]) for p in range(PARTS)]
    return parts, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _averaged(vectors: DataFrame, codebooks: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry is the floored mean of its parts, unused entries stay."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width + 1), np.int64)  # the last column counts
        for batch in batches:
            if batch.num_rows:
                values, numbers, _ = _assigned(batch, codebooks, pivots)
                place = (numbers + np.arange(parts) * entries).ravel()
                np.add.at(sums, place, np.concatenate([values.reshape(-1, width), np.ones((len(place), 1), np.int64)], axis=1))
        spots = np.flatnonzero(sums.any(axis=1))
        offsets = np.arange(len(spots) + 1, dtype=np.int32) * (width + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(spots), pa.ListArray.from_arrays(pa.array(offsets), pa.array(sums[spots].ravel()))], ["spot", "sums"]
        )

    partial = vectors.select("vector", "to_pivots").mapInArrow(run, "spot long, sums array<long>")
    wide = F.col("total").cast("decimal(38,0)")  # sums over all rows may exceed 64 bits
    totals = partial.select("spot", F.posexplode("sums").alias("position", "total")).groupBy("spot", "position").agg(F.sum(wide).alias("total"))
    found: dict[int, dict[int, int]] = {}
    for row in totals.collect():  # as many numbers as the codebooks hold
        found.setdefault(row["spot"], {})[row["position"]] = int(row["total"])
    fresh = codebooks.copy()
    for spot, total in found.items():
        fresh[spot // entries, spot % entries] = [total[i] // total[width] for i in range(width)]
    return fresh


def compress(embeddings: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` of every usable vector, and the codebooks by part, entry and position.

    ``code`` is an array of entry numbers in part order, ``error`` the sum of
    their squared distances.  See ``integer_vectors`` for the vectors that are left out; of the
    rest, those whose length differs from the first one's are left out as well.
    Codebooks start as the parts of the vectors with the smallest ids (ties by content), and have
    fewer entries if there are fewer vectors.  Repeated rows count each time.
    Vectors and their distances to the pivots are written once to the shared work folder.
    """
    spark, folder = embeddings.sparkSession, new_work_dir(embeddings.sparkSession, "vector-codes")
    vectors = integer_vectors(embeddings)
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(1).first()
    if first is None:
        return spark.createDataFrame([], f"vec_id long, label {dict(embeddings.dtypes)['label']}, code array<int>, error long"), np.zeros((PARTS, 0, 0), np.int64)
    vectors = vectors.where(F.size("vector") == len(first["vector"]))
    start = [r["vector"] for r in vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()]
    codebooks = np.ascontiguousarray(np.array(start, np.int64).reshape(len(start), PARTS, -1).swapaxes(0, 1))
    pivots = np.stack([spread_pivots(book) for book in codebooks])
    _with_pivot_distances(vectors, pivots).write.parquet(f"{folder}/vectors")
    stored = spark.read.parquet(f"{folder}/vectors")
    for _ in range(rounds):
        codebooks = _averaged(stored, codebooks, pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, numbers, distances = _assigned(batch, codebooks, pivots)
                offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * PARTS
                codes = pa.ListArray.from_arrays(pa.array(offsets), pa.array(numbers.astype(np.int32).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), codes, pa.array(distances.sum(axis=1))], ["vec_id", "label", "code", "error"]
                )

    kind = dict(stored.dtypes)["label"]
    return stored.mapInArrow(run, f"vec_id long, label {kind}, code array<int>, error long"), codebooks


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Codes and errors of the ``embeddings`` table under ``root``, with the total error of each label.

    ``code`` is written as two hexadecimal digits per part; ``codebooks_sha256``
    identifies the codebooks by the digest of their components.
    """
    codes, codebooks = compress(spark.read.parquet(f"{root}/embeddings.parquet"))
    path = f"{new_work_dir(spark, 'vector-codes')}/codes"
    codes.write.parquet(path)
    stored = spark.read.parquet(path)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    totals = stored.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    written = F.array_join(F.transform("code", lambda n: F.lower(F.lpad(F.hex(n), 2, "0"))), "")
    return stored.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", written.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
