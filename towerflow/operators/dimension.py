"""The user dimension: bulk load with rejection, and change-log upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerflow.schemas import USER_COLUMNS

CHANGE_OPS = ("insert", "update", "delete")


def _row_struct() -> F.Column:
    return F.struct("name", "email", "quota")


def load_dimension(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw user rows into a clean dimension and rejected rows.

    Clean: one row per non-null id whose rows are all identical (exact repeats
    collapse).  Rejected: every row with a null id (reason ``null_id``) and
    every row of an id whose rows differ (reason ``conflicting_rows``).

    Identity is tested with the least and greatest row per id: they are equal
    exactly when all rows are.  Both are plain aggregates, so they are
    combined map-side and no id's rows are gathered in one place.
    """
    per_id = (
        users.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(_row_struct()).alias("_lo"), F.max(_row_struct()).alias("_hi"))
    )
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    clean = per_id.where(same).select("id", "_lo.name", "_lo.email", "_lo.quota")
    conflicting = per_id.where(~same).select("id")
    rejected = (
        users.join(conflicting, "id", "left_semi")
        .withColumn("reason", F.lit("conflicting_rows"))
        .unionByName(users.where(F.col("id").isNull()).withColumn("reason", F.lit("null_id")))
        .select(*USER_COLUMNS, "reason")
    )
    return clean.select(*USER_COLUMNS), rejected


def latest_changes(changes: DataFrame) -> DataFrame:
    """The last change per id by (changed_at, change_id); repeated changes count once."""
    last = F.max(F.struct("changed_at", "change_id", "op", "name", "email", "quota")).alias("_c")
    return (
        changes.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(last)
        .select("id", "_c.op", "_c.name", "_c.email", "_c.quota")
    )


def apply_changes(dimension: DataFrame, changes: DataFrame) -> DataFrame:
    """The dimension after the change log: deletes remove, inserts and updates set.

    Only the last change per id matters.  An upsert of an absent id adds it;
    a delete of an absent id does nothing.  Ids without changes keep their row.
    """
    last = latest_changes(changes).select(
        "id",
        F.col("op").alias("_op"),
        F.col("name").alias("_name"),
        F.col("email").alias("_email"),
        F.col("quota").alias("_quota"),
    )
    merged = dimension.join(last, "id", "full_outer")
    changed = F.col("_op").isNotNull()
    return merged.where(F.coalesce(F.col("_op") != F.lit("delete"), F.lit(True))).select(
        "id",
        F.when(changed, F.col("_name")).otherwise(F.col("name")).alias("name"),
        F.when(changed, F.col("_email")).otherwise(F.col("email")).alias("email"),
        F.when(changed, F.col("_quota")).otherwise(F.col("quota")).alias("quota"),
    )
