"""The `devices` topic: raw records as a batch table or as a stream.

On a cluster the speed layer subscribes to the topic through Spark's Kafka
source.  Records kept as Parquet (a topic export, or the test tables) are read
with the same columns, either in full or as a file stream, so every operator
downstream sees the columns a Kafka reader returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from towerflow.schemas import TOPIC_SCHEMA


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """All records of a topic export stored as Parquet at ``path``."""
    return spark.read.parquet(path)


def stream_topic_files(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of a topic export at ``path``.

    ``path`` may be a single file or a folder of files, whatever its name; each
    micro-batch reads files not seen before (at most ``files_per_batch`` of
    them).  A path that doesn't exist raises an error.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = location.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(location)
    if status.isDirectory():
        return reader.parquet(path)
    # A file stream watches folders: take the file's own and pick only that file.
    return reader.option("pathGlobFilter", location.getName()).parquet(str(location.getParent()))


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    **extra: str,
) -> dict[str, str]:
    """Options of Spark's Kafka source for subscribing to ``topic``.

    ``max_offsets_per_trigger`` bounds a micro-batch (and so the hours one
    archive batch spans when catching up); ``min_partitions`` splits topic
    partitions into more Spark tasks, without a shuffle, when the topic has
    fewer partitions than the cluster has cores.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    options.update(extra)
    return options


def stream_kafka(spark: SparkSession, **options: str) -> DataFrame:
    """Subscribe to a Kafka topic; needs the spark-sql-kafka package on the classpath."""
    return spark.readStream.format("kafka").options(**options).load()
