"""Every job against the SQL statement of its result, run by DuckDB over the same tables."""

import pytest

from sqlcheck import diff, duckdb_over
from towerflow.plans import batch_jobs as J
from towerflow.plans import batch_queries as B
from towerflow.plans import dimension_jobs as D
from towerflow.plans import stream_queries as S
from towerflow.plans import topic_queries as Q

BATCH_CASES = [
    (B.user_dimension, B.USER_DIMENSION_SQL),
    (B.enrich_events, B.ENRICH_EVENTS_SQL),
    (B.archive_hour_scan, B.ARCHIVE_HOUR_SCAN_SQL),
    (B.metrics_hourly, B.METRICS_HOURLY_SQL),
    (B.antenna_bytes_hourly, B.ANTENNA_BYTES_HOURLY_SQL),
    (B.app_bytes_hourly, B.APP_BYTES_HOURLY_SQL),
    (B.user_bytes_hourly, B.USER_BYTES_HOURLY_SQL),
    (B.email_bytes_hourly, B.EMAIL_BYTES_HOURLY_SQL),
    (B.hourly_user_usage, B.HOURLY_USER_USAGE_SQL),
    (B.quota_violations, B.QUOTA_VIOLATIONS_SQL),
    (B.antenna_app_mix_hourly, B.ANTENNA_APP_MIX_HOURLY_SQL),
    (B.quota_audit, B.QUOTA_AUDIT_SQL),
    (Q.decode_events, Q.DECODE_EVENTS_SQL),
    (Q.validate_events, Q.VALIDATE_EVENTS_SQL),
    (Q.validation_summary, Q.VALIDATION_SUMMARY_SQL),
    (Q.dedupe_events, Q.DEDUPE_EVENTS_SQL),
    (Q.unknown_device_events, Q.UNKNOWN_DEVICE_EVENTS_SQL),
    (Q.late_events, Q.LATE_EVENTS_SQL),
    (Q.late_hours, Q.LATE_HOURS_SQL),
    (Q.late_events_by_antenna, Q.LATE_EVENTS_BY_ANTENNA_SQL),
    (Q.antenna_silences, Q.ANTENNA_SILENCES_SQL),
    (Q.quota_alert_lead_time, Q.QUOTA_ALERT_LEAD_TIME_SQL),
    (Q.metrics_5m, Q.METRICS_5M_SQL),
    (Q.antenna_bytes_5m, Q.ANTENNA_BYTES_5M_SQL),
    (Q.user_bytes_5m, Q.USER_BYTES_5M_SQL),
    (Q.app_bytes_5m, Q.APP_BYTES_5M_SQL),
    (Q.rollup_hourly, Q.ROLLUP_HOURLY_SQL),
    (Q.serving_view, Q.SERVING_VIEW_SQL),
    (Q.layer_reconciliation, Q.LAYER_RECONCILIATION_SQL),
    (D.user_dimension_load, D.USER_DIMENSION_LOAD_SQL),
    (D.user_dimension_upsert, D.USER_DIMENSION_UPSERT_SQL),
    (D.user_history, D.USER_HISTORY_SQL),
]

JOB_CASES = [
    (S.archive_events, S.ARCHIVE_EVENTS_SQL),
    (S.stream_enrich_events, S.STREAM_ENRICH_EVENTS_SQL),
    (S.stream_metrics_5m, S.STREAM_METRICS_5M_SQL),
    (S.stream_antenna_bytes_5m, S.STREAM_ANTENNA_BYTES_5M_SQL),
    (S.stream_user_bytes_5m, S.STREAM_USER_BYTES_5M_SQL),
    (S.stream_app_bytes_5m, S.STREAM_APP_BYTES_5M_SQL),
    (S.stream_quota_violations, S.STREAM_QUOTA_VIOLATIONS_SQL),
    (S.stream_jdbc_sink, S.STREAM_JDBC_SINK_SQL),
    (S.speed_job, S.SPEED_JOB_SQL),
    (S.stream_corrected_metrics_5m, S.STREAM_CORRECTED_METRICS_5M_SQL),
    (S.stream_open_windows, S.STREAM_OPEN_WINDOWS_SQL),
    (J.batch_job, J.BATCH_JOB_SQL),
    (J.batch_jdbc_sink, J.BATCH_JDBC_SINK_SQL),
    (J.batch_backfill, J.BATCH_BACKFILL_SQL),
    (J.late_hours_rerun, J.LATE_HOURS_RERUN_SQL),
    (J.topic_metrics_hourly, J.TOPIC_METRICS_HOURLY_SQL),
    (J.topic_quota_violations, J.TOPIC_QUOTA_VIOLATIONS_SQL),
]


def _ids(cases):
    return [f.__name__ for f, _ in cases]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", BATCH_CASES, ids=_ids(BATCH_CASES))
def test_batch_job_matches_sql(spark, data_dir, scale, job, sql):
    root = f"{data_dir}/{scale}"
    problem = diff(job(spark, root), duckdb_over(root), sql)
    assert problem is None, problem


@pytest.mark.parametrize("job,sql", JOB_CASES, ids=_ids(JOB_CASES))
def test_stream_and_table_job_matches_sql(spark, data_dir, job, sql):
    root = f"{data_dir}/sf0.01"
    problem = diff(job(spark, root), duckdb_over(root), sql)
    assert problem is None, problem
