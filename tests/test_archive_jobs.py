"""Archive maintenance: merged files hold the same rows, erased devices are gone, stops midway change nothing."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from towerflow.plans import archive_jobs
from towerflow.schemas import ARCHIVE_SCHEMA, CALENDAR_COLUMNS
from towerflow.sinks.rewrites import ArchiveRewrites
from towerflow.sources.archive import read_archive, scan_hour


def event(hour, device, n, filed=True):
    at = datetime(2026, 3, 1, hour, n, tzinfo=timezone.utc)
    return (at, device, "Antenne é", "chat ", n, *((2026, 3, 1, hour) if filed else (None, None, 1, None)))


def write(spark, path, rows):
    spark.createDataFrame(rows, ARCHIVE_SCHEMA).coalesce(1).write.mode("append").partitionBy(*CALENDAR_COLUMNS).parquet(path)


@pytest.fixture
def archive(spark, tmp_path):
    """Three files in hour 5, one in hour 6, two in the folder of rows without a full date."""
    path = str(tmp_path / "archive")
    for rows in ([event(5, "a", 1), event(5, "a", 1), event(6, "b", 2)], [event(5, "B", 3), event(7, "b ", 9, False)], [event(5, None, 4), event(7, "a", 8, False), (None,) * 9]):
        write(spark, path, rows)
    return path


def content(spark, path):
    return sorted(map(tuple, read_archive(spark, path).collect()), key=repr)


def files(spark, path):
    found = ArchiveRewrites(path).live(spark, with_files=True).groupBy("hour").agg(F.collect_set("file").alias("files"))
    return {r.hour: set(r.files) for r in found.collect()}


def test_small_files_are_merged_in_their_hour(spark, archive):
    before, old = content(spark, archive), files(spark, archive)
    assert archive_jobs.compact_archive(spark, archive) == 5
    assert content(spark, archive) == before and len(before) == 8
    merged = files(spark, archive)
    assert len(old[5]) == 3 and len(merged[5]) == 1 and merged[6] == old[6]
    assert archive_jobs.compact_archive(spark, archive) == 0
    write(spark, archive, [event(5, "new", 7)])  # what arrives later is read, and merged next time
    assert len(content(spark, archive)) == 9
    assert archive_jobs.compact_archive(spark, archive) == 2
    assert len(content(spark, archive)) == 9 and len(files(spark, archive)[5]) == 1
    hour = scan_hour(read_archive(spark, archive), datetime(2026, 3, 1, 6))
    assert hour.count() == 1 and hour._jdf.queryExecution().toString().count("hour#") and "PartitionFilters: [isnotnull(" in hour._jdf.queryExecution().toString()


def test_file_sizes_decide_what_is_merged(spark):
    rows = [(2026, 3, 1, 5, f"f{i}", size) for i, size in enumerate([90, 90, 40, 200])] + [(2026, 3, 1, 6, "g0", 60), (2026, 3, 1, 6, "g1", 60)]
    listed = spark.createDataFrame(rows, "year int, month int, day int, hour int, file string, file_size long")
    assert {tuple(r) for r in archive_jobs.mergeable_files(listed, 100).collect()} == set()
    assert {tuple(r) for r in archive_jobs.mergeable_files(listed, 120).collect()} == {("f0", 2), ("f1", 2), ("f2", 2), ("g0", 1), ("g1", 1)}


def test_a_stop_before_the_switch_changes_nothing(spark, archive, monkeypatch):
    before = content(spark, archive)
    with monkeypatch.context() as stopped:
        stopped.setattr(type(spark.range(1)), "coalesce", lambda *_: 1 / 0)  # just before the commit
        with pytest.raises(ZeroDivisionError):
            archive_jobs.compact_archive(spark, archive)
    assert content(spark, archive) == before
    assert archive_jobs.compact_archive(spark, archive) == 5
    assert content(spark, archive) == before


def test_erased_devices_leave_no_live_row(spark, archive):
    changes = [
        (1, 1, "delete", "A"), (2, 1, "delete", "b"), (3, 2, "update", "B"), (4, 1, "insert", "c"), (5, 1, "delete", "gone"),
    ]
    table = spark.createDataFrame(changes, "change_id long, changed_at long, op string, id string")
    deleted = archive_jobs.deleted_devices(table)
    assert {r.device for r in deleted.collect()} == {"a", "gone"}
    before, old = content(spark, archive), files(spark, archive)
    assert archive_jobs.erase_devices(spark, archive, deleted) == 2
    assert content(spark, archive) == [r for r in before if r[1] != "a"]
    kept = files(spark, archive)
    assert kept[6] == old[6] and len(kept[5] & old[5]) == 2
    assert archive_jobs.erase_devices(spark, archive, deleted) == 0
    assert archive_jobs.compact_archive(spark, archive) > 0
    assert content(spark, archive) == [r for r in before if r[1] != "a"]
