"""Jobs over the raw topic records: decoding, quality, lateness, speed metrics in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerflow.functions.decode import decode_records
from towerflow.functions.time import hour_start
from towerflow.operators import metrics as M
from towerflow.operators.dedupe import first_deliveries
from towerflow.operators.devices import unknown_devices
from towerflow.operators.lateness import (
    delay_quantiles,
    late_by_antenna,
    late_records,
)
from towerflow.operators.lateness import late_hours as late_hours_of
from towerflow.operators.lead_time import quota_alert_lead_time as alert_lead_time
from towerflow.operators.quality import outcome_summary, split_valid, validate
from towerflow.operators.serving import reconcile, serving_view as serve
from towerflow.operators.silences import antenna_silences as silences
from towerflow.plans import inputs
from towerflow.session import new_work_dir
from towerflow.plans.batch_queries import metrics_hourly
from towerflow.plans.sql_common import DECODED_TOPIC, FIVE_MINUTE, bucket, hourly_over
from towerflow.schemas import ANTENNA_BYTES, APP_BYTES, USER_BYTES
from towerflow.session import checkpoint_root


def decode_events(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record decoded into the five event fields, keyed by partition and offset."""
    return decode_records(inputs.topic_records(spark, root), keep=["partition", "offset"])


def _validated(spark: SparkSession, root: str) -> DataFrame:
    records = inputs.topic_records(spark, root)
    decoded = decode_records(
        records, keep=["partition", "offset", "value", F.col("timestamp").alias("arrived_at")]
    )
    return validate(decoded)


def validate_events(spark: SparkSession, root: str) -> DataFrame:
    """Each record's first validation failure, or null when it is usable."""
    return record_outcomes(spark, root, new_work_dir(spark, "outcomes")).select("partition", "offset", "reason")


def record_outcomes(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write every record's ``partition, offset, arrived_at, reason`` to the new folder ``path``, with the ``value`` of unusable ones.

    The topic is decoded once; rows with a reason are the quarantine.
    """
    kept = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    _validated(spark, root).select("partition", "offset", "arrived_at", "reason", kept).write.parquet(path)
    return spark.read.parquet(path)


def quarantine_topic(spark: SparkSession, root: str, quarantine_path: str) -> DataFrame:
    """Replace ``quarantine_path`` by the unusable records (raw value and reason); return usable events."""
    validated = _validated(spark, root)
    valid, rejected = split_valid(validated)
    rejected.select("partition", "offset", "arrived_at", "value", "reason").write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    return valid


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Records per broker hour and validation outcome, with the outcome's share."""
    return outcome_summary(_validated(spark, root))


def dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    """One decoded event per distinct message (redelivered copies dropped)."""
    return first_deliveries(inputs.topic_records(spark, root))


def unknown_device_events(spark: SparkSession, root: str) -> DataFrame:
    """Devices sending traffic that the user table does not know."""
    return unknown_devices(inputs.topic_events(spark, root), inputs.users(spark, root))


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """Records that arrived after their five-minute window closed (watermark 1 minute)."""
    return late_records(inputs.decoded_topic(spark, root))


def late_hours(spark: SparkSession, root: str) -> DataFrame:
    """Event hours that got records after the hour's batch run (10 minutes after the hour)."""
    return late_hours_of(inputs.decoded_topic(spark, root))


def late_events_by_antenna(spark: SparkSession, root: str) -> DataFrame:
    """Late records per antenna and event hour: count, bytes and worst delay in seconds."""
    return late_by_antenna(inputs.decoded_topic(spark, root))


def arrival_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate arrival-delay percentiles per event hour."""
    return delay_quantiles(inputs.decoded_topic(spark, root))


def antenna_silences(spark: SparkSession, root: str) -> DataFrame:
    """Times in which an antenna sent nothing for an hour or more, those still going on included."""
    last_arrival = inputs.topic_records(spark, root).agg(F.max("timestamp"))
    return silences(inputs.decoded_topic(spark, root), last_arrival)


def quota_alert_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Per quota violation, minutes between the streaming alert and the batch result."""
    return alert_lead_time(inputs.decoded_topic(spark, root), inputs.users(spark, root))


def metrics_5m(spark: SparkSession, root: str, families: dict[str, str] | None = None) -> DataFrame:
    """Five-minute totals per antenna, device and app over topic events of known devices, all windows."""
    return M.five_minute_metrics(inputs.topic_events(spark, root), inputs.users(spark, root), families=families)


def antenna_bytes_5m(spark: SparkSession, root: str) -> DataFrame:
    return metrics_5m(spark, root, {ANTENNA_BYTES: "antenna_id"})


def user_bytes_5m(spark: SparkSession, root: str) -> DataFrame:
    return metrics_5m(spark, root, {USER_BYTES: "id"})


def app_bytes_5m(spark: SparkSession, root: str) -> DataFrame:
    return metrics_5m(spark, root, {APP_BYTES: "app"})


def rollup_hourly(spark: SparkSession, root: str) -> DataFrame:
    """The five-minute speed metrics rolled up into hours."""
    return M.rollup(metrics_5m(spark, root))


def _both_layers(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Hourly results of both layers, each computed once.

    Reconciliation reads each layer twice (its hours, then its rows), so both
    are checkpointed to the shared checkpoint folder first, as a deployment
    reads the two stored tables instead of recomputing them.
    """
    checkpoint_root(spark)
    return metrics_hourly(spark, root).checkpoint(), rollup_hourly(spark, root).checkpoint()


def serving_view(spark: SparkSession, root: str) -> DataFrame:
    """Batch hourly metrics where the batch layer has the hour, rolled-up speed rows elsewhere.

    The batch layer has exactly the hours of the archived events with a time,
    so those hours come from a one-column scan of the archive and each
    layer's metrics are computed once.
    """
    archived_hours = (
        inputs.archive(spark, root)
        .where(F.col("timestamp").isNotNull())
        .select(hour_start(F.col("timestamp")).alias("timestamp"))
        .distinct()
    )
    return serve(metrics_hourly(spark, root), rollup_hourly(spark, root), archived_hours)


def layer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """(hour, family, id) rows where batch and speed totals differ."""
    return reconcile(*_both_layers(spark, root))


# SQL statements of what the jobs above return (see towerflow.plans.sql_common).

DECODE_EVENTS_SQL = (
    "WITH " + DECODED_TOPIC
    + '\nSELECT "partition", "offset", "timestamp", id, antenna_id, app, bytes FROM decoded'
)

_REASON = """
CASE WHEN NOT is_obj THEN 'not_json'
     WHEN "timestamp" IS NULL THEN 'bad_timestamp'
     WHEN epoch_us("timestamp") - epoch_us(arrived_at) > 3600000000 THEN 'future_timestamp'
     WHEN id IS NULL OR id = '' THEN 'bad_id'
     WHEN antenna_id IS NULL THEN 'bad_antenna'
     WHEN app IS NULL THEN 'bad_app'
     WHEN bytes IS NULL OR bytes < 0 THEN 'bad_bytes'
END"""

VALIDATE_EVENTS_SQL = (
    "WITH " + DECODED_TOPIC + f'\nSELECT "partition", "offset", {_REASON} AS reason FROM decoded'
)

VALIDATION_SUMMARY_SQL = "WITH " + DECODED_TOPIC + f""",
outcomes AS (
  SELECT {bucket('arrived_at', 3600)} AS hour, coalesce({_REASON}, 'valid') AS reason FROM decoded
), counted AS (
  SELECT hour, reason, count(*) AS records FROM outcomes GROUP BY 1, 2
)
SELECT hour, reason, records, records / sum(records) OVER (PARTITION BY hour) AS share FROM counted"""

DEDUPE_EVENTS_SQL = "WITH " + DECODED_TOPIC + """
SELECT "partition", "offset", "timestamp", id, antenna_id, app, bytes FROM decoded
QUALIFY row_number() OVER (PARTITION BY "key", "value" ORDER BY arrived_at, "partition", "offset") = 1"""

UNKNOWN_DEVICE_EVENTS_SQL = "WITH " + DECODED_TOPIC + """
SELECT id, count(*) AS records, CAST(sum(bytes) AS BIGINT) AS total_bytes,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM decoded
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM user_metadata WHERE id IS NOT NULL)
GROUP BY id"""

LATE_EVENTS_SQL = "WITH " + DECODED_TOPIC + f"""
SELECT "partition", "offset", "timestamp" AS event_time, {bucket('"timestamp"', 300)} AS window_start,
       arrived_at
FROM decoded
WHERE "timestamp" IS NOT NULL
  AND epoch_us(arrived_at) >= epoch_us({bucket('"timestamp"', 300)}) + 360000000"""

LATE_HOURS_SQL = "WITH " + DECODED_TOPIC + f"""
SELECT {bucket('"timestamp"', 3600)} AS hour, count(*) AS late_records,
       CAST(sum(bytes) AS BIGINT) AS late_bytes, max(arrived_at) AS last_arrival
FROM decoded
WHERE "timestamp" IS NOT NULL
  AND epoch_us(arrived_at) >= epoch_us({bucket('"timestamp"', 3600)}) + 4200000000
GROUP BY 1"""

LATE_EVENTS_BY_ANTENNA_SQL = "WITH " + DECODED_TOPIC + f"""
SELECT {bucket('"timestamp"', 3600)} AS hour, antenna_id, count(*) AS late_records,
       CAST(sum(bytes) AS BIGINT) AS late_bytes,
       max((epoch_us(arrived_at) - epoch_us("timestamp")) / 1000000.0) AS max_delay
FROM decoded
WHERE "timestamp" IS NOT NULL
  AND epoch_us(arrived_at) >= epoch_us({bucket('"timestamp"', 300)}) + 360000000
GROUP BY 1, 2"""

METRICS_5M_SQL = "WITH " + FIVE_MINUTE + '\nSELECT "timestamp", id, value, type FROM m5'
ANTENNA_BYTES_5M_SQL = "WITH " + FIVE_MINUTE + f"\nSELECT \"timestamp\", id, value, type FROM m5 WHERE type = '{ANTENNA_BYTES}'"
USER_BYTES_5M_SQL = "WITH " + FIVE_MINUTE + f"\nSELECT \"timestamp\", id, value, type FROM m5 WHERE type = '{USER_BYTES}'"
APP_BYTES_5M_SQL = "WITH " + FIVE_MINUTE + f"\nSELECT \"timestamp\", id, value, type FROM m5 WHERE type = '{APP_BYTES}'"
ROLLUP_HOURLY_SQL = "WITH " + FIVE_MINUTE + '\nSELECT "timestamp", id, value, type FROM rolled'

_BOTH_LAYERS = "WITH " + FIVE_MINUTE + "," + hourly_over("event_archive")

SERVING_VIEW_SQL = _BOTH_LAYERS + """
SELECT "timestamp", id, value, type, 'batch' AS layer FROM mh
UNION ALL
SELECT "timestamp", id, value, type, 'speed' AS layer FROM rolled
WHERE "timestamp" NOT IN (SELECT DISTINCT "timestamp" FROM mh)"""

LAYER_RECONCILIATION_SQL = _BOTH_LAYERS + """,
common AS (SELECT DISTINCT "timestamp" FROM mh INTERSECT SELECT DISTINCT "timestamp" FROM rolled),
b AS (SELECT * FROM mh WHERE type <> 'email_bytes_total' AND "timestamp" IN (SELECT "timestamp" FROM common)),
s AS (SELECT * FROM rolled WHERE "timestamp" IN (SELECT "timestamp" FROM common))
SELECT coalesce(b."timestamp", s."timestamp") AS "timestamp", coalesce(b.type, s.type) AS type,
       CASE WHEN b.type IS NOT NULL THEN b.id ELSE s.id END AS id,
       b.value AS batch_value, s.value AS speed_value
FROM b FULL OUTER JOIN s
  ON b."timestamp" = s."timestamp" AND b.type = s.type AND b.id IS NOT DISTINCT FROM s.id
WHERE b.value IS DISTINCT FROM s.value"""

ANTENNA_SILENCES_SQL = "WITH " + DECODED_TOPIC + """,
heard AS (
  SELECT antenna_id, arrived_at AS silent_from,
         lead(arrived_at) OVER (PARTITION BY antenna_id ORDER BY arrived_at) AS silent_to
  FROM decoded WHERE antenna_id IS NOT NULL
), lengths AS (
  SELECT *, (epoch_us(coalesce(silent_to, (SELECT max("timestamp") FROM device_messages)))
             - epoch_us(silent_from)) / 60000000.0 AS minutes
  FROM heard
)
SELECT * FROM lengths WHERE minutes >= 60"""

QUOTA_ALERT_LEAD_TIME_SQL = "WITH " + DECODED_TOPIC + f""",
joined AS (
  SELECT epoch_us(d."timestamp") AS t, epoch_us(arrived_at) AS a, epoch_us(d."timestamp") // 3600000000 AS h,
         d.id, u.email, u.quota, bytes
  FROM decoded d JOIN user_metadata u ON d.id = u.id
  WHERE epoch_us(d."timestamp") <= epoch_us(arrived_at) + 3600000000
), closed AS (
  SELECT h, (SELECT min(a) FROM joined j WHERE j.t >= (hours.h + 1) * 3600000000 + 60000000) AS closed_at
  FROM (SELECT DISTINCT h FROM joined) hours
), sums AS (
  SELECT h, id, email, quota, closed_at, (h + 1) * 3600000000 + 600000000 AS batch_at,
         CAST(sum(bytes) AS BIGINT) AS usage, sum(bytes) FILTER (a < closed_at) > quota AS seen
  FROM joined JOIN closed USING (h)
  WHERE a < (h + 1) * 3600000000 + 600000000
  GROUP BY h, id, email, quota, closed_at
), alerts AS (SELECT *, CASE WHEN seen THEN closed_at END AS alerted FROM sums WHERE usage > quota)
SELECT to_timestamp(h * 3600) AS "timestamp", id, email, quota, usage,
       make_timestamptz(alerted) AS alerted_at, (batch_at - alerted) / 60000000.0 AS lead_minutes
FROM alerts"""
