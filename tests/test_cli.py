"""The command-line entry points, run in-process against small tables."""

from pyspark.sql import functions as F

from towerflow.__main__ import main
from towerflow.plans.batch_jobs import ResultTables
from towerflow.plans.dimension_jobs import dimension_table


def test_batch_hour_and_user_dimension_commands(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    users = f"{root}/user_metadata.parquet"
    main(
        ["batch-hour", "--archive-path", f"{root}/event_archive.parquet", "--users-path", users,
         "--results-root", str(tmp_path / "results"), "--hour", "2026-03-10T19:00:00"],
        spark=spark,
    )
    metrics = ResultTables(str(tmp_path / "results")).bytes_hourly.read(spark)
    assert metrics.count() > 0
    assert metrics.select(F.unix_micros("timestamp")).distinct().count() == 1

    main(["load-users", "--users-path", users, "--dimension-path", str(tmp_path / "dim"),
          "--quarantine-path", str(tmp_path / "rejected")], spark=spark)
    main(["merge-users", "--dimension-path", str(tmp_path / "dim"),
          "--changes-path", f"{root}/user_updates.parquet"], spark=spark)
    dimension = dimension_table(str(tmp_path / "dim")).read(spark)
    assert dimension.count() == dimension.select("id").distinct().count()


def test_speed_command_processes_a_topic_export(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    main(
        ["speed", "--topic-path", f"{root}/device_messages.parquet",
         "--users-path", f"{root}/user_metadata.parquet",
         "--metrics-path", str(tmp_path / "bytes"), "--archive-path", str(tmp_path / "archive"),
         "--checkpoint-root", str(tmp_path / "checkpoints"), "--available-now"],
        spark=spark,
    )
    assert spark.read.parquet(str(tmp_path / "archive")).count() == spark.read.parquet(
        f"{root}/device_messages.parquet"
    ).count()
    assert spark.read.parquet(str(tmp_path / "bytes")).count() > 0
