"""The event archive: decoded events partitioned by UTC year/month/day/hour."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerflow.sinks.rewrites import ArchiveRewrites


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The whole archive at ``path`` (a partitioned folder or a single file).

    A folder written by the streaming archiver is read through its commit log,
    so files of unfinished micro-batches are never seen.  Files that a maintenance
    run has replaced (see ``towerflow.plans.archive_jobs``) are read from their replacement.
    """
    return ArchiveRewrites(path).live(spark)


def to_utc(hour: datetime) -> datetime:
    """``hour`` as an aware UTC datetime (naive values are taken as UTC)."""
    if hour.tzinfo is None:
        return hour.replace(tzinfo=timezone.utc)
    return hour.astimezone(timezone.utc)


def hour_predicate(hour: datetime):
    """Equality on the four calendar columns for the UTC hour holding ``hour``."""
    h = to_utc(hour)
    return (
        (F.col("year") == h.year)
        & (F.col("month") == h.month)
        & (F.col("day") == h.day)
        & (F.col("hour") == h.hour)
    )


def scan_hour(archive: DataFrame, hour: datetime) -> DataFrame:
    """Rows of one archived UTC hour.

    The filter is on the partition columns, so on a partitioned archive only
    that hour's folder is listed and read (``PartitionFilters`` in the plan).
    """
    return archive.where(hour_predicate(hour))


def scan_hours(archive: DataFrame, start: datetime, end: datetime, unfiled: bool = False) -> DataFrame:
    """Rows of the archived UTC hours in ``[start, end)``, pruned by partition.

    ``unfiled`` adds the rows whose calendar columns are not all known.
    """
    s, e = to_utc(start), to_utc(end)
    key = (
        F.col("year").cast("bigint") * 1_000_000
        + F.col("month") * 10_000
        + F.col("day") * 100
        + F.col("hour")
    )

    def as_key(t: datetime) -> int:
        return t.year * 1_000_000 + t.month * 10_000 + t.day * 100 + t.hour

    # Whole hours only: an end inside an hour still covers that hour's start.
    end_key = as_key(e) if (e.minute, e.second, e.microsecond) == (0, 0, 0) else as_key(e) + 1
    inside = (key >= as_key(s)) & (key < end_key)
    return archive.where(inside | key.isNull() if unfiled else inside)
