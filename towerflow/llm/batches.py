"""Helpers for code that works on Arrow batches of text inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import DataType, StructField, StructType

# Text taken into Python objects at a time, so that a task's memory does not
# depend on how many long documents share an Arrow batch.
TEXT_BYTES = 1_000_000


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``TEXT_BYTES`` of text each.

    Between batches, Arrow's allocator gives back what it no longer needs: workers
    live on after their task, and would keep the memory of their largest batch.
    """
    pa.default_memory_pool().release_unused()
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    blocks = np.cumsum(sizes, dtype=np.int64) // TEXT_BYTES
    starts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), batch.num_rows]
    for start, end in zip(starts, starts[1:]):
        yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the concatenation of the runs ``[start, start + length)``."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def extended(schema: StructType, **types: DataType) -> StructType:
    """A schema with further columns at its end."""
    return StructType([*schema.fields, *(StructField(name, kind) for name, kind in types.items())])


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Batches of sorted rows cut anew, so that rows with equal ``key`` (a number) are never torn apart."""
    held = None  # the last group of a batch may go on in the next
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        keys = rows[key].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        held = rows.slice(last)
        if last:
            yield rows.slice(0, last).combine_chunks()
    if held is not None:
        yield held.combine_chunks()


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin, and the end of the last."""
    return np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
