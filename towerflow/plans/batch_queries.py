"""Batch-layer jobs over the archive and the user table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerflow.operators import metrics as M
from towerflow.operators.enrich import enrich
from towerflow.operators.history import disputed_verdicts
from towerflow.operators.quota import hourly_usage, over_quota
from towerflow.plans import inputs
from towerflow.plans.dimension_jobs import USER_VERSIONS, user_history
from towerflow.plans.sql_common import ARCHIVE_HOURLY, bucket
from towerflow.schemas import ANTENNA_BYTES, APP_BYTES, EMAIL_BYTES, USER_BYTES
from towerflow.sources.archive import scan_hour

# The hour used when an hourly job is run without naming one.
DEFAULT_HOUR = datetime(2026, 3, 10, 19, tzinfo=timezone.utc)


def user_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The user table as the enrichment dimension: every row, unchanged."""
    return inputs.users(spark, root)


def enrich_events(spark: SparkSession, root: str) -> DataFrame:
    """Archived events joined to their user rows (name, e-mail, quota)."""
    return enrich(inputs.archived_events(spark, root), inputs.users(spark, root))


def archive_hour_scan(spark: SparkSession, root: str, hour: datetime = DEFAULT_HOUR) -> DataFrame:
    """One calendar hour of the archive, read by partition pruning."""
    return scan_hour(inputs.archive(spark, root), hour)


def metrics_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly totals per antenna, app, device id (all events) and e-mail (known devices)."""
    return M.hourly_metrics(inputs.archived_events(spark, root), inputs.users(spark, root))


def antenna_bytes_hourly(spark: SparkSession, root: str) -> DataFrame:
    return M.family_metrics(inputs.archived_events(spark, root), "1 hour", {ANTENNA_BYTES: "antenna_id"})


def app_bytes_hourly(spark: SparkSession, root: str) -> DataFrame:
    return M.family_metrics(inputs.archived_events(spark, root), "1 hour", {APP_BYTES: "app"})


def user_bytes_hourly(spark: SparkSession, root: str) -> DataFrame:
    return M.family_metrics(inputs.archived_events(spark, root), "1 hour", {USER_BYTES: "id"})


def email_bytes_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly totals per e-mail, from the per-device totals alone."""
    return M.select_family(M.with_email_family(user_bytes_hourly(spark, root), inputs.users(spark, root)), EMAIL_BYTES)


def antenna_app_mix_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bytes per antenna and app: what each cell carries, for capacity planning."""
    return M.antenna_app_totals(inputs.archived_events(spark, root))


def quota_audit(spark: SparkSession, root: str) -> DataFrame:
    """Hours whose quota verdict differs between the quota then in force and today's."""
    usage = user_bytes_hourly(spark, root).where("id IS NOT NULL").select("timestamp", "id", F.col("value").alias("usage"))
    return disputed_verdicts(usage, user_history(spark, root))


def hourly_user_usage(spark: SparkSession, root: str) -> DataFrame:
    """Hourly usage of each known device beside its e-mail and quota."""
    return hourly_usage(inputs.archived_events(spark, root), inputs.users(spark, root))


def quota_violations(spark: SparkSession, root: str) -> DataFrame:
    """Devices whose hourly usage exceeded their quota, as (email, usage, quota, hour)."""
    return over_quota(hourly_user_usage(spark, root))


# SQL statements of what the jobs above return (see towerflow.plans.sql_common).

USER_DIMENSION_SQL = "SELECT id, name, email, quota FROM user_metadata"

ENRICH_EVENTS_SQL = """
SELECT a."timestamp", a.id, a.antenna_id, a.app, a.bytes, u.name, u.email, u.quota
FROM event_archive a JOIN user_metadata u ON a.id = u.id
"""

ARCHIVE_HOUR_SCAN_SQL = """
SELECT "timestamp", id, antenna_id, app, bytes, year, month, day, hour
FROM event_archive WHERE year = 2026 AND month = 3 AND day = 10 AND hour = 19
"""

METRICS_HOURLY_SQL = ARCHIVE_HOURLY + "\nSELECT \"timestamp\", id, value, type FROM mh"


def _family_sql(base: str, label: str, relation: str) -> str:
    return base + f"\nSELECT \"timestamp\", id, value, type FROM {relation} WHERE type = '{label}'"


ANTENNA_BYTES_HOURLY_SQL = _family_sql(ARCHIVE_HOURLY, ANTENNA_BYTES, "mh")
APP_BYTES_HOURLY_SQL = _family_sql(ARCHIVE_HOURLY, APP_BYTES, "mh")
USER_BYTES_HOURLY_SQL = _family_sql(ARCHIVE_HOURLY, USER_BYTES, "mh")
EMAIL_BYTES_HOURLY_SQL = _family_sql(ARCHIVE_HOURLY, EMAIL_BYTES, "mh")

HOURLY_USER_USAGE_SQL = ARCHIVE_HOURLY + '\nSELECT "timestamp", id, email, quota, usage FROM usage'

QUOTA_VIOLATIONS_SQL = (
    ARCHIVE_HOURLY + '\nSELECT email, usage, quota, "timestamp" FROM usage WHERE usage > quota'
)

ANTENNA_APP_MIX_HOURLY_SQL = f"""
SELECT {bucket('"timestamp"', 3600)} AS "timestamp", antenna_id, app, CAST(sum(bytes) AS BIGINT) AS value
FROM event_archive WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3"""

QUOTA_AUDIT_SQL = "WITH " + USER_VERSIONS + f""",
device_hours AS (
  SELECT {bucket('"timestamp"', 3600)} AS "timestamp", id, CAST(sum(bytes) AS BIGINT) AS usage
  FROM event_archive WHERE "timestamp" IS NOT NULL AND id IS NOT NULL GROUP BY 1, 2
), judged AS (
  SELECT h.*, t.quota AS quota_then, n.quota AS quota_now
  FROM device_hours h
  LEFT JOIN versions t ON h.id = t.id AND (t.valid_from IS NULL OR t.valid_from <= h."timestamp")
                      AND (t.valid_to IS NULL OR t.valid_to > h."timestamp")
  LEFT JOIN versions n ON h.id = n.id AND n.valid_to IS NULL
)
SELECT * FROM judged WHERE coalesce(usage > quota_then, false) <> coalesce(usage > quota_now, false)"""
