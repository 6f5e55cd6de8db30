"""Late events correct published totals, and open windows can be looked at while the stream goes on."""

from datetime import datetime, timezone

from streamdata import record, write_batches
from towerflow.schemas import USER_SCHEMA
from towerflow.sources.topic import stream_topic_files
from towerflow.streaming import speed
from towerflow.streaming.corrections import CorrectedMetrics
from towerflow.streaming.open_windows import open_windows


def at(minute, hour=10):
    return datetime(2024, 1, 1, hour, minute, tzinfo=timezone.utc)


BATCHES = [
    [record(0, at(1), "u", 1), record(1, at(2), "u", None), record(2, at(6), "u", 2)],
    [record(3, at(3), "u", 4, arrived=at(5)), record(4, at(3), "u", 8, arrived=at(6)), record(5, at(9), "x", 16)],
    [record(6, at(4), "u", 32, arrived=at(59)), record(7, at(59), "u", 64), record(8, at(0, 12), "u", 128, arrived=at(59))],
]


def users(spark):
    return spark.createDataFrame([("u", "One", "a@example.com", 1), ("u", "One", "b@example.com", 1)], USER_SCHEMA)


def user_totals(rows, *columns):
    return {r.timestamp.astimezone(timezone.utc).strftime("%H:%M"): tuple(r[c] for c in columns) for r in rows.where("type = 'user_bytes_total'").collect()}


def test_late_events_correct_published_totals(spark, tmp_path):
    topic = str(tmp_path / "topic")
    metrics = CorrectedMetrics(str(tmp_path / "metrics"), str(tmp_path / "checkpoint"))
    seen = []
    for i, batch in enumerate(BATCHES):
        write_batches(spark, f"{topic}-{i}", [batch], first_mtime=1_700_000_000 + i)
        (tmp_path / "topic").mkdir(exist_ok=True)
        (tmp_path / f"topic-{i}" / "batch-000.parquet").rename(tmp_path / "topic" / f"{i}.parquet")
        speed.await_all([metrics.start(stream_topic_files(spark, topic), lambda: users(spark), available_now=True)])
        seen.append(user_totals(metrics.read(spark), "value", "published_value"))
    # The device has two user rows, so all counts twice.  One window closes as the clock reads 10:06.
    assert seen == [{"10:00": (2, 2)}, {"10:00": (26, 10)}, {"10:00": (90, 10), "10:05": (4, 4)}]
    # A replayed micro-batch takes its own place.
    part = metrics.parts.read(spark).count()
    again = CorrectedMetrics(str(tmp_path / "metrics"), str(tmp_path / "checkpoint"))
    (tmp_path / "checkpoint" / "commits" / "2").unlink()
    (tmp_path / "checkpoint" / "commits" / ".2.crc").unlink(missing_ok=True)
    speed.await_all([again.start(stream_topic_files(spark, topic), lambda: users(spark), available_now=True)])
    assert again.parts.read(spark).count() == part
    assert user_totals(again.read(spark), "value", "published_value") == seen[-1]


def test_open_windows_come_from_the_saved_state(spark, tmp_path):
    topic, checkpoint = str(tmp_path / "topic"), str(tmp_path / "checkpoint")
    for i, expected in enumerate([{"10:00": (2,), "10:05": (4,)}, {"10:00": (26,), "10:05": (4,)}, {"10:55": (128,)}]):
        batch = [record(0, at(1), "u", 1), record(1, at(5), "u", 2)] if i == 0 else BATCHES[i]
        write_batches(spark, f"{topic}-{i}", [batch], first_mtime=1_700_000_000 + i)
        (tmp_path / "topic").mkdir(exist_ok=True)
        (tmp_path / f"topic-{i}" / "batch-000.parquet").rename(tmp_path / "topic" / f"{i}.parquet")
        rows = speed.speed_metrics(speed.timely_events(stream_topic_files(spark, topic)), users(spark))
        speed.await_all([speed.start_append(rows, str(tmp_path / "out"), checkpoint, available_now=True)])
        assert user_totals(open_windows(spark, checkpoint), "value") == expected
