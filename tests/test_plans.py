"""Physical plans: pruning, pushdown, single scans, no Python evaluation."""

import contextlib
import io
from datetime import datetime, timezone

import pytest

from towerflow.functions.decode import decode_records
from towerflow.plans import batch_queries as B
from towerflow.plans import topic_queries as Q
from towerflow.sources.archive import read_archive, scan_hour
from towerflow.streaming.speed import with_calendar

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def explain_text(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def plan_text(df) -> str:
    """The physical plan as ``explain`` prints it."""
    return explain_text(df, "simple")


def optimized_text(df) -> str:
    """The optimized logical plan section of ``explain``."""
    text = explain_text(df, "extended")
    return text[text.index("== Optimized Logical Plan ==") : text.index("== Physical Plan ==")]


@pytest.fixture(scope="module")
def partitioned_archive(spark, data_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archive") / "data")
    records = spark.read.parquet(f"{data_dir}/sf0.001/device_messages.parquet")
    with_calendar(decode_records(records)).write.partitionBy("year", "month", "day", "hour").parquet(path)
    return path


def test_hour_scan_prunes_partitions(spark, partitioned_archive):
    hour = datetime(2026, 3, 20, 12, tzinfo=timezone.utc)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        df = scan_hour(read_archive(spark, partitioned_archive), hour)
        plan = plan_text(df)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    filters = plan[plan.index("PartitionFilters: [") :].split("]")[0]
    for column, value in (("year", 2026), ("month", 3), ("day", 20), ("hour", 12)):
        assert f"({column}#" in filters and f" = {value})" in filters
    rows = df.select("year", "month", "day", "hour").distinct().collect()
    assert [tuple(r) for r in rows] == [(2026, 3, 20, 12)]


def test_scans_read_only_needed_columns(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    plan = plan_text(B.quota_violations(spark, root))
    assert "ReadSchema: struct<timestamp:timestamp,id:string,bytes:bigint>" in plan
    assert "ReadSchema: struct<id:string,email:string,quota:bigint>" in plan


def test_hourly_metrics_scan_the_archive_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    plan = plan_text(B.metrics_hourly(spark, root))
    assert plan.count("event_archive.parquet") == 1


def test_payload_parsed_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for df in (Q.metrics_5m(spark, root), Q.decode_events(spark, root), Q.validation_summary(spark, root), Q.late_events(spark, root)):
        assert optimized_text(df).count("from_json(") == 1
        assert optimized_text(df).count("try_to_timestamp(") + optimized_text(df).count("gettimestamp(") <= 1


def test_five_minute_join_reads_sums(spark, data_dir):
    plan = optimized_text(Q.metrics_5m(spark, f"{data_dir}/sf0.001"))
    assert "Aggregate [window" in plan[plan.index("Join Inner") :]


@pytest.mark.parametrize(
    "job",
    [
        B.metrics_hourly, B.quota_violations, B.hourly_user_usage, B.enrich_events,
        Q.decode_events, Q.validate_events, Q.validation_summary, Q.dedupe_events,
        Q.unknown_device_events, Q.late_events, Q.late_hours, Q.arrival_delay_quantiles,
        Q.metrics_5m, Q.rollup_hourly, Q.serving_view, Q.layer_reconciliation,
        Q.late_events_by_antenna,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation(spark, data_dir, job):
    plan = plan_text(job(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)
