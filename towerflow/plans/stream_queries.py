"""Speed-layer jobs run over a topic export, returning what their sinks hold.

Each job streams ``device_messages`` with an ``availableNow`` trigger (all
records present, then stop) into a fresh folder under the checkpoint root,
and returns the sink read back.  With the whole topic in one micro-batch the
watermark closes every window that ends at least one minute before the
greatest joined event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from towerflow.operators.enrich import enrich
from towerflow.plans import inputs
from towerflow.plans.sql_common import DECODED_TOPIC, ENRICHED_TOPIC, FIVE_MINUTE, bucket
from towerflow.schemas import ANTENNA_BYTES, APP_BYTES, METRIC_SCHEMA, USER_BYTES
from towerflow.session import new_work_dir, use_utc
from towerflow.sinks.tables import BatchKeyedTable
from towerflow.sources.archive import read_archive
from towerflow.sources.tables import table_path
from towerflow.sources.topic import stream_topic_files
from towerflow.streaming import speed
from towerflow.streaming.corrections import CorrectedMetrics
from towerflow.streaming.open_windows import open_windows


def topic_stream(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return stream_topic_files(spark, table_path(root, inputs.TOPIC))


def _run_append(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    work = new_work_dir(spark, purpose)
    query = speed.start_append(df, f"{work}/out", f"{work}/checkpoint", available_now=True)
    speed.await_all([query])
    return spark.read.schema(df.schema).parquet(f"{work}/out")


def archive_events(spark: SparkSession, root: str) -> DataFrame:
    """Archive every decoded topic record by event hour; return the archive read back."""
    work = new_work_dir(spark, "archive")
    events = speed.decoded_stream(topic_stream(spark, root))
    query = speed.start_archive(
        events,
        f"{work}/archive",
        f"{work}/checkpoint",
        available_now=True,
        writers=speed.backlog_writers(spark),
    )
    speed.await_all([query])
    return read_archive(spark, f"{work}/archive")


def stream_enrich_events(spark: SparkSession, root: str) -> DataFrame:
    """Streamed events joined to the user table (no lateness filter)."""
    events = speed.decoded_stream(topic_stream(spark, root))
    return _run_append(spark, enrich(events, inputs.users(spark, root)), "enriched")


def _metrics(spark: SparkSession, root: str, families: dict[str, str] | None, purpose: str) -> DataFrame:
    events = speed.decoded_stream(topic_stream(spark, root))
    return _run_append(spark, speed.speed_metrics(events, inputs.users(spark, root), families), purpose)


def stream_metrics_5m(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute totals per antenna, device and app, each window emitted once when closed."""
    return _metrics(spark, root, None, "metrics-5m")


def stream_antenna_bytes_5m(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(spark, root, {ANTENNA_BYTES: "antenna_id"}, "antenna-5m")


def stream_user_bytes_5m(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(spark, root, {USER_BYTES: "id"}, "user-5m")


def stream_app_bytes_5m(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(spark, root, {APP_BYTES: "app"}, "app-5m")


def stream_quota_violations(spark: SparkSession, root: str) -> DataFrame:
    """Devices over their hourly quota, alerted when the hour closes."""
    events = speed.decoded_stream(topic_stream(spark, root))
    return _run_append(spark, speed.quota_alerts(events, inputs.users(spark, root)), "quota-alerts")


def stream_jdbc_sink(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute metrics written per micro-batch to the metrics table, replay-safe."""
    work = new_work_dir(spark, "metrics-table")
    table = BatchKeyedTable(f"{work}/bytes", METRIC_SCHEMA)
    events = speed.decoded_stream(topic_stream(spark, root))
    query = speed.start_table_sink(
        speed.speed_metrics(events, inputs.users(spark, root)),
        table,
        f"{work}/checkpoint",
        available_now=True,
    )
    speed.await_all([query])
    return table.read(spark)


def speed_job(spark: SparkSession, root: str) -> DataFrame:
    """The speed layer end to end: archive plus metrics table; returns the metrics table."""
    work = new_work_dir(spark, "speed")
    speed.run_speed_layer(
        spark,
        topic_stream(spark, root),
        inputs.users(spark, root),
        metrics_path=f"{work}/bytes",
        archive_path=f"{work}/archive",
        checkpoint_root=f"{work}/checkpoints",
        available_now=True,
        archive_writers=speed.backlog_writers(spark),
    )
    return BatchKeyedTable(f"{work}/bytes", METRIC_SCHEMA).read(spark)


def stream_corrected_metrics_5m(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute totals of closed windows, as published and as corrected by late events."""
    work = new_work_dir(spark, "corrected")
    metrics = CorrectedMetrics(f"{work}/metrics", f"{work}/checkpoint")
    speed.await_all([metrics.start(topic_stream(spark, root), lambda: inputs.users(spark, root), available_now=True)])
    return metrics.read(spark)


def stream_open_windows(spark: SparkSession, root: str) -> DataFrame:
    """Totals so far of the five-minute windows that the speed layer has not published yet."""
    work = new_work_dir(spark, "open-windows")
    rows = speed.speed_metrics(speed.timely_events(topic_stream(spark, root)), inputs.users(spark, root))
    speed.await_all([speed.start_append(rows, f"{work}/out", f"{work}/checkpoint", available_now=True)])
    return open_windows(spark, f"{work}/checkpoint")


# SQL statements of what the jobs above return (see towerflow.plans.sql_common).

ARCHIVE_EVENTS_SQL = "WITH " + DECODED_TOPIC + """
SELECT "timestamp", id, antenna_id, app, bytes,
       CAST(year(timezone('UTC', "timestamp")) AS INTEGER) AS year,
       CAST(month(timezone('UTC', "timestamp")) AS INTEGER) AS month,
       CAST(day(timezone('UTC', "timestamp")) AS INTEGER) AS day,
       CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour
FROM decoded"""

STREAM_ENRICH_EVENTS_SQL = (
    "WITH " + ENRICHED_TOPIC
    + '\nSELECT "timestamp", id, antenna_id, app, bytes, name, email, quota FROM enriched'
)

STREAM_METRICS_5M_SQL = "WITH " + FIVE_MINUTE + '\nSELECT "timestamp", id, value, type FROM closed5'
STREAM_ANTENNA_BYTES_5M_SQL = STREAM_METRICS_5M_SQL + f" WHERE type = '{ANTENNA_BYTES}'"
STREAM_USER_BYTES_5M_SQL = STREAM_METRICS_5M_SQL + f" WHERE type = '{USER_BYTES}'"
STREAM_APP_BYTES_5M_SQL = STREAM_METRICS_5M_SQL + f" WHERE type = '{APP_BYTES}'"
STREAM_JDBC_SINK_SQL = STREAM_METRICS_5M_SQL
SPEED_JOB_SQL = STREAM_METRICS_5M_SQL

STREAM_QUOTA_VIOLATIONS_SQL = "WITH " + ENRICHED_TOPIC + f""",
usage AS (
  SELECT {bucket('"timestamp"', 3600)} AS "timestamp", id, email, quota, CAST(sum(bytes) AS BIGINT) AS usage
  FROM enriched WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT email, usage, quota, "timestamp" FROM usage
WHERE usage > quota
  AND epoch_us("timestamp") + 3600000000 <= (SELECT epoch_us(max("timestamp")) - 60000000 FROM enriched)"""


# Events of known devices with their arrival, once per family.
_ARRIVED = "WITH " + DECODED_TOPIC + f""",
joined AS (
  SELECT d."timestamp" AS t, d.id AS device, d.antenna_id, d.app, d.bytes, d.arrived_at
  FROM decoded d JOIN user_metadata u ON d.id = u.id WHERE d."timestamp" IS NOT NULL
), keyed AS (
  SELECT t, arrived_at, bytes, antenna_id AS id, '{ANTENNA_BYTES}' AS type FROM joined
  UNION ALL SELECT t, arrived_at, bytes, device, '{USER_BYTES}' FROM joined
  UNION ALL SELECT t, arrived_at, bytes, app, '{APP_BYTES}' FROM joined
), placed AS (SELECT *, {bucket("t", 300)} AS "timestamp" FROM keyed)"""

STREAM_CORRECTED_METRICS_5M_SQL = _ARRIVED + """
SELECT "timestamp", id, CAST(sum(bytes) AS BIGINT) AS value, type,
       CAST(sum(bytes) FILTER (epoch_us(arrived_at) < epoch_us("timestamp") + 360000000) AS BIGINT) AS published_value
FROM placed
WHERE epoch_us("timestamp") + 360000000 <= (SELECT max(epoch_us("timestamp")) FROM device_messages)
GROUP BY "timestamp", id, type"""

STREAM_OPEN_WINDOWS_SQL = _ARRIVED + """,
timely AS (SELECT * FROM placed WHERE epoch_us(t) <= epoch_us(arrived_at) + 3600000000)
SELECT "timestamp", id, CAST(sum(bytes) AS BIGINT) AS value, type
FROM timely
WHERE epoch_us("timestamp") + 300000000 > (SELECT max(epoch_us(t)) FROM timely) - 60000000
GROUP BY "timestamp", id, type"""
