"""Inputs of the jobs, resolved from a folder holding one Parquet file per table.

``root`` holds ``device_messages.parquet`` (topic records),
``event_archive.parquet`` (the archive read back as one table),
``user_metadata.parquet`` and ``user_updates.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerflow.functions.decode import decode_records
from towerflow.session import use_utc
from towerflow.sources.archive import read_archive
from towerflow.sources.tables import table_path
from towerflow.sources.topic import read_topic
from towerflow.sources.users import read_users

TOPIC = "device_messages"
ARCHIVE = "event_archive"
USERS = "user_metadata"
USER_CHANGES = "user_updates"


def topic_records(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, table_path(root, TOPIC))


def decoded_topic(spark: SparkSession, root: str) -> DataFrame:
    """Topic records decoded; keeps partition, offset and the arrival time."""
    return decode_records(
        topic_records(spark, root),
        keep=["partition", "offset", F.col("timestamp").alias("arrived_at")],
    )


def topic_events(spark: SparkSession, root: str) -> DataFrame:
    """Decoded events of every topic record (the five fields only)."""
    return decode_records(topic_records(spark, root))


def archive(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_archive(spark, table_path(root, ARCHIVE))


def archived_events(spark: SparkSession, root: str) -> DataFrame:
    events = archive(spark, root).select("timestamp", "id", "antenna_id", "app", "bytes")
    return events


def users(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_users(spark, table_path(root, USERS))


def user_changes(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(root, USER_CHANGES))
