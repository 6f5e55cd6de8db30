"""What the user table said about a device at any time, rebuilt from the operators' change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from towerflow.schemas import USER_COLUMNS


def user_versions(first: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every device: the user columns, ``valid_from`` and ``valid_to``.

    ``first`` holds the rows that applied before any change, one per id; their
    ``valid_from`` is null.  An insert or update starts a version and any later change
    ends it; ``valid_to`` is null while nothing has.  Of changes to one id at
    the same time only the one with the greatest ``change_id`` counts, and
    redelivered changes count once.
    """
    counting = (
        changes.groupBy("id", "changed_at")
        .agg(F.max_by(F.struct("op", "name", "email", "quota"), "change_id").alias("last"))
        .select("id", "last.name", "last.email", "last.quota", F.col("changed_at").alias("valid_from"), "last.op")
    )
    known = first.select(*USER_COLUMNS, F.lit(None).cast("timestamp").alias("valid_from"), F.lit("insert").alias("op"))
    next_change = F.lead("valid_from").over(Window.partitionBy("id").orderBy(F.col("valid_from").asc_nulls_first()))
    return (
        known.unionByName(counting)
        .withColumn("valid_to", next_change)
        .where(F.col("op") != "delete")
        .select(*USER_COLUMNS, "valid_from", "valid_to")
    )


def disputed_verdicts(usage: DataFrame, versions: DataFrame) -> DataFrame:
    """Hours of a device that exceed either today's quota or the quota of that hour, but not both.

    ``usage`` has one row per ``timestamp`` (start of the hour) and ``id``.  A device without a
    version at that time, or today, has a null quota, which nothing exceeds.
    """
    start = F.col("timestamp")
    then = versions.select("id", F.col("quota").alias("quota_then"), "valid_from", "valid_to")
    now = versions.where("valid_to IS NULL").select("id", F.col("quota").alias("quota_now"))
    in_force = (
        (usage["id"] == then["id"])
        & (then["valid_from"].isNull() | (then["valid_from"] <= start))
        & (then["valid_to"].isNull() | (then["valid_to"] > start))
    )
    over = lambda quota: F.coalesce(F.col("usage") > F.col(quota), F.lit(False))
    return (
        usage.join(then, in_force, "left")
        .select(start, usage["id"], "usage", "quota_then")
        .join(now, "id", "left")
        .where(over("quota_then") != over("quota_now"))
        .select("timestamp", "id", "usage", "quota_then", "quota_now")
    )
