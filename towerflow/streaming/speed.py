"""Speed layer: archive every decoded event and publish five-minute metrics.

Two streaming queries read the same topic:

* the archiver writes every decoded event (no join, nothing dropped for
  lateness) to Parquet partitioned by the UTC calendar parts of event time,
  through Spark's file sink, whose commit log makes the write exactly-once
  and hides files of unfinished micro-batches from readers;
* the metrics query enriches events with the user table, sets a watermark on
  event time and keeps one running sum per (window, family, id) in the state
  store.  In append mode each window is emitted once, when the watermark
  (greatest event time seen minus the delay) passes its end.

Each query has its own checkpoint folder, so a restart resumes from the last
committed offsets and state.  Metric rows go to a table through
``foreachBatch`` keyed by batch id, so a replayed micro-batch replaces its
own rows instead of adding a second copy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from towerflow.functions.decode import decode_records
from towerflow.operators.enrich import enrich
from towerflow.operators.metrics import family_metrics
from towerflow.operators.quota import over_quota, streaming_hourly_usage
from towerflow.schemas import (
    BATCH_WINDOW,
    CALENDAR_COLUMNS,
    EVENT_COLUMNS,
    METRIC_SCHEMA,
    SPEED_FAMILIES,
    SPEED_WINDOW,
    WATERMARK_DELAY,
)
from towerflow.session import use_utc
from towerflow.sinks.jdbc import DatabaseTable
from towerflow.sinks.tables import BatchKeyedTable
from towerflow.sinks.versions import SnapshotTable
from towerflow.streaming.following import run_with_current_users

MetricsTable = BatchKeyedTable | DatabaseTable


def with_calendar(events: DataFrame, max_ahead: str | None = None) -> DataFrame:
    """Add the archive's partition columns: UTC year, month, day and hour of event time.

    With ``max_ahead`` set (e.g. ``"1 day"``), times further than that after
    processing time keep their ``timestamp`` but get null calendar columns,
    so they land in the default partition instead of opening one folder per
    far-future hour.
    """
    ts = F.col("timestamp")
    filed = ts
    if max_ahead:
        filed = F.when(ts <= F.current_timestamp() + F.expr(f"INTERVAL {max_ahead}"), ts)
    return events.select(
        "*",
        F.year(filed).alias("year"),
        F.month(filed).alias("month"),
        F.dayofmonth(filed).alias("day"),
        F.hour(filed).alias("hour"),
    )


def decoded_stream(records: DataFrame) -> DataFrame:
    """Decode a stream of topic records into device events, with their place in the topic."""
    return decode_records(records, keep=["partition", "offset"])


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def backlog_writers(spark: SparkSession) -> int:
    """Writers per hour for a run that replays a backlog spanning many hours.

    An eighth of the cluster's cores: few files per hour when a batch spans
    hundreds of hours, many writers for a hot hour on a large cluster.
    """
    return max(1, spark.sparkContext.defaultParallelism // 8)


def spread_by_hour(events: DataFrame, writers: int) -> DataFrame:
    """Hash-partition calendar-tagged rows by hour and one of ``writers`` salts.

    Bounds the files written per hour to ``writers`` at the price of a
    shuffle of the event stream.  The salt takes in all columns, the place in the topic
    included, so records that decoded to nothing spread as well.
    """
    salt = F.pmod(F.xxhash64(*events.columns), F.lit(writers))
    return events.repartition(*[F.col(c) for c in CALENDAR_COLUMNS], salt)


def start_archive(
    events: DataFrame,
    archive_path: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
    name: str | None = None,
    writers: int | None = None,
    max_ahead: str | None = None,
) -> StreamingQuery:
    """Archive decoded events as Parquet partitioned by year/month/day/hour.

    Rows whose event time did not decode land in the default partition.

    By default the write keeps the source's partitioning: no shuffle, and each
    task writes one file per hour it holds.  In steady state a micro-batch
    spans one or two hours; bound catch-up batches with the source's
    ``maxOffsetsPerTrigger`` (or ``maxFilesPerTrigger``) so they do too.
    ``writers`` instead hash-partitions every hour over that many tasks, which
    caps files per hour when batches must span many hours.  ``max_ahead``
    files implausibly late-dated events under the default partition (see
    ``with_calendar``).
    """
    tagged = with_calendar(events, max_ahead)
    if writers:
        tagged = spread_by_hour(tagged, writers)
    writer = (
        tagged.select(*EVENT_COLUMNS, *CALENDAR_COLUMNS)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(*CALENDAR_COLUMNS)
        .option("path", archive_path)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start()


def plausible_times(events: DataFrame, max_ahead: str | None) -> DataFrame:
    """Drop events stamped more than ``max_ahead`` after processing time.

    The watermark follows the greatest event time seen, so one far-future
    time (a millisecond value read as seconds) would close every open window
    at once.  With ``max_ahead`` set (e.g. ``"1 hour"``) such events are
    kept out of the metrics; the archive still has them.
    """
    if not max_ahead:
        return events
    limit = F.current_timestamp() + F.expr(f"INTERVAL {max_ahead}")
    return events.where(F.col("timestamp") <= limit)


def timely_events(records: DataFrame, max_ahead: str = "1 hour") -> DataFrame:
    """Decode a stream of topic records; leave out events without a time or stamped more than ``max_ahead`` after their arrival."""
    events = decode_records(records, keep=[F.col("timestamp").alias("arrived_at")])
    return events.where(F.col("timestamp") <= F.col("arrived_at") + F.expr(f"INTERVAL {max_ahead}")).drop("arrived_at")


def speed_metrics(
    events: DataFrame,
    users: DataFrame,
    families: dict[str, str] | None = None,
    size: str = SPEED_WINDOW,
    delay: str = WATERMARK_DELAY,
    max_ahead: str | None = None,
    hot_devices: Sequence[str] = (),
) -> DataFrame:
    """Windowed byte totals of enriched events, closed by an event-time watermark.

    The watermark is set after the join, so unknown devices do not move it.
    ``hot_devices`` are spread over several tasks in the join (see ``enrich``).
    ``max_ahead`` optionally bounds plausible event times (see ``plausible_times``).
    """
    enriched = plausible_times(enrich(events, users, hot_devices), max_ahead).withWatermark("timestamp", delay)
    return family_metrics(enriched, size, families or SPEED_FAMILIES)


def quota_alerts(
    events: DataFrame,
    users: DataFrame,
    size: str = BATCH_WINDOW,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Devices over their hourly quota, emitted once per hour when it closes."""
    enriched = enrich(events, users).withWatermark("timestamp", delay)
    return over_quota(streaming_hourly_usage(enriched, size))


def start_append(
    df: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder with Spark's exactly-once file sink."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start()


def start_table_sink(
    df: DataFrame,
    table: MetricsTable,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Write each micro-batch of ``df`` to ``table``; replays overwrite their own batch."""
    writer = (
        df.writeStream.outputMode("append")
        .foreachBatch(table.of_checkpoint(checkpoint).write_batch)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start()


def run_speed_layer(
    spark: SparkSession,
    records: DataFrame,
    users: DataFrame | SnapshotTable,
    metrics_path: str | MetricsTable,
    archive_path: str,
    checkpoint_root: str,
    available_now: bool = False,
    interval: str | None = None,
    wait: bool = True,
    archive_writers: int | None = None,
    max_ahead: str | None = None,
    state_partitions: int | None = None,
    poll_seconds: float = 30,
    hot_devices: Sequence[str] = (),
) -> list[StreamingQuery]:
    """Start the archiver and the metrics query over the topic ``records``.

    ``users`` is the user table, or a maintained dimension whose edits the metrics
    query follows while it runs: events processed after an edit are joined to the edited
    table (looked up every ``poll_seconds``; such a run always waits for its end).
    ``metrics_path`` is a folder, or a table in a database (``towerflow.sinks.jdbc``).

    ``checkpoint_root`` holds one checkpoint folder per query; pointing a new
    run at the same folder resumes where the last one stopped.
    ``archive_writers`` spreads each archived hour over that many tasks (see
    ``start_archive``); use it when replaying a backlog.  ``max_ahead`` keeps
    event times further than that after processing time out of the metrics'
    watermark and files them under the archive's default partition.
    ``state_partitions`` sets the state store's partition count when the
    metrics checkpoint is new (it is read from ``spark.sql.shuffle.partitions``
    at that moment and kept by the checkpoint afterwards); size it for the
    expected number of open (window, family, id) keys.  ``hot_devices`` names
    devices that send a large share of all events, if the user table is too large to be broadcast.
    """
    use_utc(spark)
    events = decoded_stream(records)
    archive = start_archive(
        events,
        archive_path,
        f"{checkpoint_root}/archive",
        available_now,
        interval,
        "archive",
        writers=archive_writers,
        max_ahead=max_ahead,
    )
    table = BatchKeyedTable(metrics_path, METRIC_SCHEMA) if isinstance(metrics_path, str) else metrics_path

    def start_metrics(current_users: DataFrame) -> StreamingQuery:
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        if state_partitions:
            spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
        try:
            rows = speed_metrics(events, current_users, max_ahead=max_ahead, hot_devices=hot_devices)
            return start_table_sink(rows, table, f"{checkpoint_root}/metrics", available_now, interval, "metrics_5m")
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", previous)

    if isinstance(users, SnapshotTable):
        run_with_current_users(spark, users, start_metrics, poll_seconds, cancelled=lambda: archive.exception() is not None)
        await_all([archive])
        return [archive]
    queries = [archive, start_metrics(users)]
    if wait:
        await_all(queries)
    return queries


def await_all(queries: list[StreamingQuery], on_done: Callable[[StreamingQuery], None] | None = None) -> None:
    """Wait for every query; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if on_done:
            on_done(q)
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")
