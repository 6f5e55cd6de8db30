"""Removal of redelivered topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerflow.functions.decode import decode_records
from towerflow.schemas import EVENT_COLUMNS


def first_deliveries(records: DataFrame) -> DataFrame:
    """One decoded record per group of copies (equal key and value bytes, null equal to null).

    The kept record is the earliest by arrival time, then lowest partition,
    then lowest offset; its ``partition``, ``offset`` and decoded fields are
    returned.

    Records are decoded first and grouped by key plus the payload's SHA-256
    digest and length, so the shuffle carries a few dozen bytes per record
    instead of whole payloads; copies have equal bytes, hence equal decoded
    fields.  The grouping is an aggregate, not a window: each task keeps one
    candidate per group before the shuffle, so a group with very many copies
    (heartbeats, empty payloads) never lands whole on one task.
    """
    decoded = decode_records(
        records,
        keep=[
            "key",
            F.unhex(F.sha2(F.col("value"), 256)).alias("_digest"),
            F.length("value").alias("_size"),
            F.col("timestamp").alias("_arrived"),
            "partition",
            "offset",
        ],
    )
    first = F.min(F.struct("_arrived", "partition", "offset", *EVENT_COLUMNS)).alias("_first")
    return (
        decoded.groupBy("key", "_digest", "_size")
        .agg(first)
        .select("_first.partition", "_first.offset", *[f"_first.{c}" for c in EVENT_COLUMNS])
    )
