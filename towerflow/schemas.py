"""Schemas, column names and metric labels shared by both layers."""

from pyspark.sql import types as T

# Decoded device event: the five payload fields of a topic record.
EVENT_COLUMNS = ["timestamp", "id", "antenna_id", "app", "bytes"]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("antenna_id", T.StringType()),
        T.StructField("app", T.StringType()),
        T.StructField("bytes", T.LongType()),
    ]
)

# Raw topic record, as a streaming topic reader returns it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamptype", T.IntegerType()),
    ]
)

USER_COLUMNS = ["id", "name", "email", "quota"]

USER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("quota", T.LongType()),
    ]
)

# Archive partition columns, the UTC calendar parts of event time.
CALENDAR_COLUMNS = ["year", "month", "day", "hour"]

ARCHIVE_SCHEMA = T.StructType(
    list(EVENT_SCHEMA.fields)
    + [T.StructField(c, T.IntegerType()) for c in CALENDAR_COLUMNS]
)

# Long-format metric rows (tables `bytes` and `bytes_hourly`).
METRIC_COLUMNS = ["timestamp", "id", "value", "type"]

METRIC_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("type", T.StringType()),
    ]
)

# Quota violations (table `user_quota_limit`).
QUOTA_COLUMNS = ["email", "usage", "quota", "timestamp"]

QUOTA_SCHEMA = T.StructType(
    [
        T.StructField("email", T.StringType()),
        T.StructField("usage", T.LongType()),
        T.StructField("quota", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Metric family labels written to the `type` column.
ANTENNA_BYTES = "antenna_bytes_total"
USER_BYTES = "user_bytes_total"
APP_BYTES = "app_bytes_total"
EMAIL_BYTES = "email_bytes_total"

# The speed layer's three families: label -> event column that keys it.
SPEED_FAMILIES = {ANTENNA_BYTES: "antenna_id", USER_BYTES: "id", APP_BYTES: "app"}

# Window sizes and watermark delay of the two layers.
SPEED_WINDOW = "5 minutes"
BATCH_WINDOW = "1 hour"
WATERMARK_DELAY = "1 minute"

# Decoded events with their user's name, e-mail and quota.
ENRICHED_SCHEMA = T.StructType(
    list(EVENT_SCHEMA.fields)
    + [
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("quota", T.LongType()),
    ]
)
