"""Serving: one hourly view over both layers, and where the layers disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerflow.schemas import METRIC_COLUMNS, SPEED_FAMILIES


def serving_view(
    batch_hourly: DataFrame, speed_hourly: DataFrame, batch_hours: DataFrame | None = None
) -> DataFrame:
    """Batch rows for every hour the batch layer has, rolled-up speed rows otherwise.

    A batch hour takes no speed rows at all.  ``batch_hours`` (one
    ``timestamp`` per hour) may be given when it is cheaper to obtain than
    from the batch rows, e.g. from a table's hour partitions.  It has one row
    per hour, so the anti join's build side stays small.
    """
    if batch_hours is None:
        batch_hours = batch_hourly.select("timestamp").distinct()
    speed_only = speed_hourly.join(batch_hours, "timestamp", "left_anti")
    return batch_hourly.select(*METRIC_COLUMNS, F.lit("batch").alias("layer")).unionByName(
        speed_only.select(*METRIC_COLUMNS, F.lit("speed").alias("layer"))
    )


def reconcile(batch_hourly: DataFrame, speed_hourly: DataFrame, families=tuple(SPEED_FAMILIES)) -> DataFrame:
    """Rows where batch and speed totals differ, in hours both layers cover.

    Rows match on (timestamp, type, id) with null ids matching each other; a
    missing side or a null value reads as null, and two nulls are equal.
    """
    common = batch_hourly.select("timestamp").distinct().join(
        speed_hourly.select("timestamp").distinct(), "timestamp", "left_semi"
    )

    def side(df: DataFrame, name: str) -> DataFrame:
        return (
            df.where(F.col("type").isin(list(families)))
            .join(common, "timestamp", "left_semi")
            .select("timestamp", "type", "id", F.col("value").alias(name))
        )

    b, s = side(batch_hourly, "batch_value").alias("b"), side(speed_hourly, "speed_value").alias("s")
    on = (
        (F.col("b.timestamp") == F.col("s.timestamp"))
        & (F.col("b.type") == F.col("s.type"))
        & F.col("b.id").eqNullSafe(F.col("s.id"))
    )
    joined = b.join(s, on, "full_outer")
    return joined.where(~F.col("b.batch_value").eqNullSafe(F.col("s.speed_value"))).select(
        F.coalesce(F.col("b.timestamp"), F.col("s.timestamp")).alias("timestamp"),
        F.coalesce(F.col("b.type"), F.col("s.type")).alias("type"),
        F.when(F.col("b.type").isNotNull(), F.col("b.id")).otherwise(F.col("s.id")).alias("id"),
        F.col("b.batch_value").alias("batch_value"),
        F.col("s.speed_value").alias("speed_value"),
    )
