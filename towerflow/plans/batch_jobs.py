"""Batch layer: hourly metrics and quota violations written to result tables.

A run covers whole UTC hours of the archive.  It reads only those hours'
partitions, computes ``bytes_hourly`` (antenna, app, device and e-mail
totals) and ``user_quota_limit`` (devices over quota), and replaces exactly
those hours in both tables.  Rerunning an hour, also one that became empty,
gives the same tables; hours outside the run are untouched.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerflow.functions.time import epoch_hour
from towerflow.operators.lateness import arrived_late, late_hours
from towerflow.operators.metrics import family_metrics, hourly_metrics, with_email_family
from towerflow.operators.quota import over_quota, usage_from_device_totals
from towerflow.plans import inputs
from towerflow.plans.batch_queries import DEFAULT_HOUR
from towerflow.plans.sql_common import ARCHIVE_HOURLY, DECODED_TOPIC, bucket, hourly_over
from towerflow.plans.stream_queries import topic_stream
from towerflow.schemas import (
    BATCH_WINDOW,
    EVENT_COLUMNS,
    METRIC_SCHEMA,
    QUOTA_SCHEMA,
    SPEED_FAMILIES,
    USER_BYTES,
)
from towerflow.session import new_work_dir
from towerflow.sinks.jdbc import Database, DatabaseTable
from towerflow.sinks.tables import HourlyTable, hours_between
from towerflow.sources.archive import read_archive, scan_hour, scan_hours
from towerflow.streaming import speed

# Default backfill range: the archive's first two weeks of March 2026.
DEFAULT_BACKFILL = (
    datetime(2026, 3, 1, tzinfo=timezone.utc),
    datetime(2026, 3, 15, tzinfo=timezone.utc),
)


@dataclass
class ResultTables:
    """The batch layer's two result tables under one folder."""

    root: str

    @property
    def bytes_hourly(self) -> HourlyTable:
        return HourlyTable(f"{self.root}/bytes_hourly", METRIC_SCHEMA)

    @property
    def user_quota_limit(self) -> HourlyTable:
        return HourlyTable(f"{self.root}/user_quota_limit", QUOTA_SCHEMA)


@dataclass
class DatabaseResultTables:
    """The same two tables in a relational database, where they must exist."""

    database: Database

    @property
    def bytes_hourly(self) -> DatabaseTable:
        return DatabaseTable(self.database, "bytes_hourly", METRIC_SCHEMA)

    @property
    def user_quota_limit(self) -> DatabaseTable:
        return DatabaseTable(self.database, "user_quota_limit", QUOTA_SCHEMA)


def process_hours(
    spark: SparkSession,
    archived: DataFrame,
    users: DataFrame,
    tables: ResultTables | DatabaseResultTables,
    hours: list[int] | None,
) -> None:
    """Compute both results over ``archived`` rows and replace ``hours`` in both tables.

    ``archived`` should already be limited to those hours (partition pruning);
    rows outside them are ignored anyway.  ``hours=None`` takes every hour of
    ``archived`` and replaces the hours that have results.  The antenna/device/app totals are
    computed once and kept for both results: the e-mail totals and the quota
    check both start from the per-device hourly totals, so the archive is
    read once per run and only aggregated rows are kept in memory.
    """
    events = archived.select(*EVENT_COLUMNS)
    if hours is not None:
        events = events.where(epoch_hour(F.col("timestamp")).isin(hours))
    totals = family_metrics(events, BATCH_WINDOW, SPEED_FAMILIES).persist()
    try:
        tables.bytes_hourly.replace_hours(spark, with_email_family(totals, users), hours)
        per_device = totals.where(F.col("type") == F.lit(USER_BYTES))
        violations = over_quota(usage_from_device_totals(per_device, users))
        tables.user_quota_limit.replace_hours(spark, violations, hours)
    finally:
        totals.unpersist()


def run_hour(
    spark: SparkSession,
    archive_path: str,
    users: DataFrame,
    tables: ResultTables | DatabaseResultTables,
    hour: datetime,
) -> None:
    """The hourly batch job for the UTC hour holding ``hour``."""
    h = hour.astimezone(timezone.utc) if hour.tzinfo else hour.replace(tzinfo=timezone.utc)
    hours = hours_between(h, h + timedelta(microseconds=1))
    process_hours(spark, scan_hour(read_archive(spark, archive_path), h), users, tables, hours)


def backfill(
    spark: SparkSession,
    archive_path: str,
    users: DataFrame,
    tables: ResultTables | DatabaseResultTables,
    start: datetime,
    end: datetime,
    hours_per_run: int | None = None,
) -> None:
    """Rerun the batch job for every hour in ``[start, end)``.

    Every hour is replaced as a whole, so a stopped backfill is simply started
    again.  By default the range is one run (one scan, one write per table);
    ``hours_per_run`` splits it into runs that each commit on their own, so a
    stop loses at most one run's work on very long ranges.
    """
    hours = hours_between(start, end)
    archive = read_archive(spark, archive_path)
    step = hours_per_run or max(1, len(hours))
    for i in range(0, len(hours), step):
        chunk = hours[i : i + step]
        first = datetime.fromtimestamp(chunk[0] * 3600, timezone.utc)
        last = datetime.fromtimestamp((chunk[-1] + 1) * 3600, timezone.utc)
        # Rows may be filed an hour off or without calendar columns; their time decides.
        around = scan_hours(archive, first - timedelta(hours=1), last + timedelta(hours=1), unfiled=True)
        process_hours(spark, around, users, tables, chunk)


def run_all_hours(spark: SparkSession, archive_path: str, users: DataFrame, tables: ResultTables) -> None:
    """Run the batch job over every hour the archive holds.

    The results become the tables' whole content, however many hours the archive spans.
    """
    process_hours(spark, read_archive(spark, archive_path), users, tables, None)


def rerun_late_hours(spark: SparkSession, decoded: DataFrame, users: DataFrame, tables: ResultTables) -> DataFrame:
    """Run the batch job again for hours that got records after their run; return the totals that this corrects.

    ``decoded`` are all events with ``arrived_at``.  Only the list of late hours reaches the driver.  The old
    totals are still read from their own files after the new ones are published.
    """
    late = [r[0] for r in late_hours(decoded).select(epoch_hour("hour")).collect()]
    published = tables.bytes_hourly.read(spark, late)
    process_hours(spark, decoded, users, tables, late)
    old, new = published.alias("old"), tables.bytes_hourly.read(spark, late).alias("new")
    same = F.expr("old.timestamp = new.timestamp AND old.type = new.type AND old.id <=> new.id")
    return (
        old.join(new, same, "full")
        .where("NOT old.value <=> new.value")
        .select(
            *(F.coalesce(f"old.{c}", f"new.{c}").alias(c) for c in ("timestamp", "type", "id")),
            F.col("old.value").alias("published_value"),
            F.col("new.value").alias("corrected_value"),
        )
    )


def metrics_hourly_for(spark: SparkSession, root: str, start: datetime, end: datetime | None = None) -> DataFrame:
    """Hourly metrics of the archive restricted to ``[start, end)`` (default: one hour)."""
    end = end or start + timedelta(hours=1)
    events = read_archive(spark, f"{root.rstrip('/')}/{inputs.ARCHIVE}.parquet").select(*EVENT_COLUMNS)
    result = hourly_metrics(events, inputs.users(spark, root))
    return result.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))


def _hour_key(hour: datetime) -> list[int]:
    return hours_between(hour, hour + timedelta(microseconds=1))


def batch_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the hourly batch job twice for one hour; return that hour of ``bytes_hourly``."""
    tables = ResultTables(new_work_dir(spark, "batch"))
    users = inputs.users(spark, root)
    archive_path = f"{root.rstrip('/')}/{inputs.ARCHIVE}.parquet"
    for _ in range(2):
        run_hour(spark, archive_path, users, tables, DEFAULT_HOUR)
    return tables.bytes_hourly.read(spark, _hour_key(DEFAULT_HOUR))


def batch_jdbc_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write one hour's quota violations twice; return that hour of ``user_quota_limit``."""
    tables = ResultTables(new_work_dir(spark, "batch"))
    users = inputs.users(spark, root)
    archive_path = f"{root.rstrip('/')}/{inputs.ARCHIVE}.parquet"
    for _ in range(2):
        run_hour(spark, archive_path, users, tables, DEFAULT_HOUR)
    return tables.user_quota_limit.read(spark, _hour_key(DEFAULT_HOUR))


def batch_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Backfill the default range; return ``bytes_hourly`` rows of that range."""
    tables = ResultTables(new_work_dir(spark, "backfill"))
    users = inputs.users(spark, root)
    archive_path = f"{root.rstrip('/')}/{inputs.ARCHIVE}.parquet"
    start, end = DEFAULT_BACKFILL
    backfill(spark, archive_path, users, tables, start, end)
    return tables.bytes_hourly.read(spark, hours_between(start, end))


def late_hours_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Publish every hour as it stood ten minutes after its end, then rerun the late ones; return the corrections."""
    tables = ResultTables(new_work_dir(spark, "late-hours"))
    decoded, users = inputs.decoded_topic(spark, root), inputs.users(spark, root)
    process_hours(spark, decoded.where(~arrived_late()), users, tables, None)
    return rerun_late_hours(spark, decoded, users, tables)


def _topic_through_archive(spark: SparkSession, root: str) -> ResultTables:
    work = new_work_dir(spark, "topic-batch")
    events = speed.decoded_stream(topic_stream(spark, root))
    query = speed.start_archive(
        events,
        f"{work}/archive",
        f"{work}/checkpoint",
        available_now=True,
        writers=speed.backlog_writers(spark),
    )
    speed.await_all([query])
    tables = ResultTables(f"{work}/tables")
    run_all_hours(spark, f"{work}/archive", inputs.users(spark, root), tables)
    return tables


def topic_metrics_hourly(spark: SparkSession, root: str) -> DataFrame:
    """End to end: archive the topic by event hour, batch every archived hour, read bytes_hourly."""
    return _topic_through_archive(spark, root).bytes_hourly.read(spark)


def topic_quota_violations(spark: SparkSession, root: str) -> DataFrame:
    """End to end: archive the topic, batch every archived hour, read user_quota_limit."""
    return _topic_through_archive(spark, root).user_quota_limit.read(spark)


# SQL statements of what the jobs above return (see towerflow.plans.sql_common).

BATCH_JOB_SQL = (
    ARCHIVE_HOURLY
    + "\nSELECT \"timestamp\", id, value, type FROM mh WHERE \"timestamp\" = TIMESTAMPTZ '2026-03-10 19:00:00+00'"
)

BATCH_JDBC_SINK_SQL = ARCHIVE_HOURLY + """
SELECT email, usage, quota, "timestamp" FROM usage
WHERE usage > quota AND "timestamp" = TIMESTAMPTZ '2026-03-10 19:00:00+00'"""

BATCH_BACKFILL_SQL = ARCHIVE_HOURLY + """
SELECT "timestamp", id, value, type FROM mh
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-03-15 00:00:00+00'"""

_TOPIC_HOURLY = "WITH " + DECODED_TOPIC + "," + hourly_over("decoded")

TOPIC_METRICS_HOURLY_SQL = _TOPIC_HOURLY + '\nSELECT "timestamp", id, value, type FROM mh'

TOPIC_QUOTA_VIOLATIONS_SQL = (
    _TOPIC_HOURLY + '\nSELECT email, usage, quota, "timestamp" FROM usage WHERE usage > quota'
)

LATE_HOURS_RERUN_SQL = "WITH " + DECODED_TOPIC + f""",
on_time AS (
  SELECT * FROM decoded
  WHERE epoch_us(arrived_at) < epoch_us({bucket('"timestamp"', 3600)}) + 4200000000
), published AS (WITH {hourly_over("on_time")} SELECT * FROM mh),
corrected AS (WITH {hourly_over("decoded")} SELECT * FROM mh)
SELECT coalesce(p."timestamp", c."timestamp") AS "timestamp", coalesce(p.type, c.type) AS type,
       coalesce(p.id, c.id) AS id, p.value AS published_value, c.value AS corrected_value
FROM published p FULL JOIN corrected c
  ON p."timestamp" = c."timestamp" AND p.type = c.type AND p.id IS NOT DISTINCT FROM c.id
WHERE p.value IS DISTINCT FROM c.value"""
