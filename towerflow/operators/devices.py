"""Devices that send traffic but are missing from the user table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unknown_devices(events: DataFrame, users: DataFrame) -> DataFrame:
    """Per unknown device id: records, total bytes, first and last event time.

    Events are summarised per id first; only the summaries are anti-joined
    with the distinct user ids, so the join input has one row per device.
    """
    per_device = (
        events.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.try_sum("bytes").alias("total_bytes"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    known = users.select("id").where(F.col("id").isNotNull()).distinct()
    return per_device.join(known, "id", "left_anti")
