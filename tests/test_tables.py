"""Hour-replacing result tables and the batch jobs built on them."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from towerflow.plans import batch_jobs as J
from towerflow.plans import inputs
from towerflow.schemas import METRIC_SCHEMA


def at(day, hh):
    return datetime(2026, 3, day, hh, tzinfo=timezone.utc)


def rows(spark, *items):
    return spark.createDataFrame([(t, i, v, "antenna_bytes_total") for t, i, v in items], METRIC_SCHEMA)


def content(table, spark):
    return sorted((r.timestamp.astimezone(timezone.utc).hour, r.id, r.value) for r in table.read(spark).collect())


def test_batch_hour_rerun_changes_nothing(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    tables = J.ResultTables(str(tmp_path / "tables"))
    users = inputs.users(spark, root)
    archive = f"{root}/event_archive.parquet"
    hour = at(10, 19)
    J.run_hour(spark, archive, users, tables, hour)
    first = tables.bytes_hourly.read(spark).collect(), tables.user_quota_limit.read(spark).collect()
    J.run_hour(spark, archive, users, tables, hour)
    second = tables.bytes_hourly.read(spark).collect(), tables.user_quota_limit.read(spark).collect()
    assert sorted(map(tuple, first[0])) == sorted(map(tuple, second[0]))
    assert sorted(map(tuple, first[1])) == sorted(map(tuple, second[1]))
    expected = J.metrics_hourly_for(spark, root, hour)
    assert sorted(map(tuple, second[0])) == sorted(map(tuple, expected.collect()))


def test_serving_view_over_stored_layers(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    from towerflow.plans.serving import publish_serving_view
    from towerflow.plans.stream_queries import topic_stream
    from towerflow.streaming import speed

    root = f"{data_dir}/sf0.001"
    users = inputs.users(spark, root)
    speed.run_speed_layer(
        spark, topic_stream(spark, root), users,
        metrics_path=str(tmp_path / "bytes"), archive_path=str(tmp_path / "archive"),
        checkpoint_root=str(tmp_path / "checkpoints"), available_now=True,
    )
    tables = J.ResultTables(str(tmp_path / "results"))
    J.run_hour(spark, f"{root}/event_archive.parquet", users, tables, at(10, 19))
    publish_serving_view(spark, str(tmp_path / "results"), str(tmp_path / "bytes"), "serving_test")
    view = spark.sql("SELECT * FROM serving_test")
    def hours(layer):
        rows = view.where(F.col("layer") == layer).select(F.unix_micros("timestamp")).distinct().collect()
        return {r[0] for r in rows}

    batch_hours, speed_hours = hours("batch"), hours("speed")
    assert batch_hours == {int(at(10, 19).timestamp()) * 1_000_000}
    assert speed_hours and not (batch_hours & speed_hours)
