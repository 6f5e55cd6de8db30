"""Speed-layer semantics: watermark, late data, restarts and replayed micro-batches."""

import shutil
from datetime import datetime, timezone
from pyspark.sql import functions as F

from streamdata import record, write_batches
from towerflow.functions.decode import decode_records
from towerflow.schemas import USER_SCHEMA
from towerflow.sources.topic import stream_topic_files
from towerflow.streaming import speed


def at(hh, mm, ss=0):
    return datetime(2024, 1, 1, hh, mm, ss, tzinfo=timezone.utc)


# One device; powers of two show which events each window counted.
LATE_SEQUENCE = [
    [(at(10, 0, 10), 1), (at(10, 4, 59), 2), (at(10, 5, 0), 4), (None, 1000)],
    [(at(10, 5, 40), 8)],
    [(at(10, 0, 20), 16)],
    [(at(10, 7, 0), 32)],
    [(at(10, 0, 30), 64)],
    [(at(10, 0, 40), 128)],
    [(at(10, 20, 0), 256)],
]


def _sequence(spark, folder):
    batches, offset = [], 0
    for rows in LATE_SEQUENCE:
        batch = []
        for event_time, nbytes in rows:
            batch.append(record(offset, event_time, "u1", nbytes))
            offset += 1
        batches.append(batch)
    return write_batches(spark, folder, batches)


def _users(spark):
    return spark.createDataFrame([("u1", "One", "a@example.com", 100)], USER_SCHEMA)


def _antenna_rows(table, spark):
    rows = table.read(spark).where(F.col("type") == "antenna_bytes_total").collect()
    return {r.timestamp.astimezone(timezone.utc).strftime("%H:%M"): r.value for r in rows}


def test_far_future_event_can_be_kept_out_of_the_watermark(spark, tmp_path):
    rows = [record(0, at(10, 0), "u1", 1), record(1, at(10, 3), "u1", 2),
            record(2, datetime(9000, 1, 1, tzinfo=timezone.utc), "u1", 4, arrived=at(10, 4))]
    write_batches(spark, str(tmp_path / "topic"), [rows])

    def run(max_ahead, name):
        events = decode_records(stream_topic_files(spark, str(tmp_path / "topic")))
        metrics = speed.speed_metrics(events, _users(spark), max_ahead=max_ahead)
        q = speed.start_append(metrics, str(tmp_path / name), str(tmp_path / f"cp-{name}"), available_now=True)
        speed.await_all([q])
        return spark.read.parquet(str(tmp_path / name)).where(F.col("type") == "antenna_bytes_total").count()

    # Without a bound the year-9000 event closes the 10:00 window at once.
    assert run(None, "unbounded") == 1
    # Bounded, the far-future event is ignored and 10:00 stays open.
    assert run("1 hour", "bounded") == 0


def test_far_future_events_can_be_filed_in_the_default_partition(spark, tmp_path):
    from towerflow.streaming.speed import with_calendar

    events = spark.createDataFrame(
        [(at(10, 0), "u1", "A", "chat", 1), (datetime(9000, 1, 1, tzinfo=timezone.utc), "u1", "A", "chat", 2)],
        "timestamp timestamp, id string, antenna_id string, app string, bytes long",
    )
    rows = sorted(
        (r.bytes, r.year, r.hour) for r in with_calendar(events, max_ahead="1 day").drop("timestamp").collect()
    )
    assert rows == [(1, 2024, 10), (2, None, None)]
