"""Command-line entry points for the speed layer, the batch layer and the user dimension.

Run with ``python -m towerflow <command> ...`` (local or client mode), or submit
``towerflow/__main__.py`` with ``spark-submit`` and the package on the Python path.
Database passwords are read from the environment variable named by
``--jdbc-password-env`` and are never printed.
"""

from __future__ import annotations

import argparse
import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from towerflow.plans.archive_jobs import compact_archive, deleted_devices, erase_devices
from towerflow.plans.batch_jobs import DatabaseResultTables, ResultTables, backfill, run_hour
from towerflow.plans.dimension_jobs import dimension_table, load_users, merge_changes
from towerflow.schemas import METRIC_SCHEMA
from towerflow.session import build_session
from towerflow.sinks.jdbc import DatabaseTable, jdbc_database
from towerflow.sources.topic import kafka_options, stream_kafka, stream_topic_files
from towerflow.sources.users import jdbc_options, read_users, read_users_jdbc
from towerflow.streaming.speed import run_speed_layer


def _hour(text: str) -> datetime:
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def _users(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.users_dimension:
        return dimension_table(args.users_dimension).read(spark)
    if args.jdbc_url and not args.users_path:
        return read_users_jdbc(spark, **jdbc_options(args.jdbc_url, args.users_table, args.jdbc_user, _password(args)))
    return read_users(spark, args.users_path)


def _password(args: argparse.Namespace) -> str | None:
    return os.environ.get(args.jdbc_password_env) if args.jdbc_password_env else None


def _metrics_table(args: argparse.Namespace) -> DatabaseTable:
    return DatabaseTable(jdbc_database(args.jdbc_url, args.jdbc_user, _password(args)), args.metrics_table, METRIC_SCHEMA)


def _results(args: argparse.Namespace) -> ResultTables | DatabaseResultTables:
    if args.results_root:
        return ResultTables(args.results_root)
    return DatabaseResultTables(jdbc_database(args.jdbc_url, args.jdbc_user, _password(args)))


def _add_users(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("user table (Parquet path, maintained dimension or JDBC)")
    group.add_argument("--users-path", help="Parquet folder or file of the user table")
    group.add_argument("--users-dimension", help="folder of the dimension that load-users and merge-users maintain")
    group.add_argument("--jdbc-url", help="JDBC URL of the database holding the user table")
    group.add_argument("--users-table", default="user_metadata")
    group.add_argument("--jdbc-user")
    group.add_argument("--jdbc-password-env", help="environment variable holding the password")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="towerflow", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master when not launched by spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)

    speed = sub.add_parser("speed", help="run the speed layer: archive and five-minute metrics")
    source = speed.add_mutually_exclusive_group(required=True)
    source.add_argument("--topic-path", help="Parquet export of the topic to stream")
    source.add_argument("--kafka-bootstrap", help="Kafka bootstrap servers")
    speed.add_argument("--topic", default="devices")
    speed.add_argument("--max-offsets-per-trigger", type=int)
    metrics = speed.add_mutually_exclusive_group(required=True)
    metrics.add_argument("--metrics-path", help="folder of the metrics table")
    metrics.add_argument("--metrics-table", help="existing table in the database at --jdbc-url")
    speed.add_argument("--archive-path", required=True)
    speed.add_argument("--checkpoint-root", required=True)
    speed.add_argument("--interval", default="1 minute", help="micro-batch interval")
    speed.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    speed.add_argument(
        "--max-event-ahead",
        help="e.g. '1 day': later event times stay out of the watermark and the hour folders",
    )
    _add_users(speed)

    hour = sub.add_parser("batch-hour", help="hourly metrics and quota violations for one hour")
    hour.add_argument("--archive-path", required=True)
    hour.add_argument("--results-root", help="folder of the result tables; by default they are in the database at --jdbc-url")
    hour.add_argument("--hour", required=True, type=_hour, help="ISO time inside the hour (UTC if no zone)")
    _add_users(hour)

    fill = sub.add_parser("backfill", help="rerun the hourly batch over a range of hours")
    fill.add_argument("--archive-path", required=True)
    fill.add_argument("--results-root", help="see batch-hour")
    fill.add_argument("--start", required=True, type=_hour)
    fill.add_argument("--end", required=True, type=_hour)
    fill.add_argument("--hours-per-run", type=int)
    _add_users(fill)

    load = sub.add_parser("load-users", help="bulk-load raw user rows into the clean dimension")
    load.add_argument("--dimension-path", required=True)
    load.add_argument("--quarantine-path", required=True)
    _add_users(load)

    merge = sub.add_parser("merge-users", help="merge the operators' change log into the dimension")
    merge.add_argument("--dimension-path", required=True)
    merge.add_argument("--changes-path", required=True)

    compact = sub.add_parser("compact-archive", help="merge the small files of every archived hour")
    compact.add_argument("--archive-path", required=True)

    erase = sub.add_parser("erase-users", help="erase the archived events of devices whose last change is a deletion")
    erase.add_argument("--archive-path", required=True)
    erase.add_argument("--changes-path", required=True)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = spark or build_session(args.master)
    if args.command == "speed":
        if args.topic_path:
            records = stream_topic_files(spark, args.topic_path)
        else:
            options = kafka_options(
                args.kafka_bootstrap, args.topic, max_offsets_per_trigger=args.max_offsets_per_trigger
            )
            records = stream_kafka(spark, **options)
        run_speed_layer(
            spark,
            records,
            dimension_table(args.users_dimension) if args.users_dimension else _users(spark, args),
            metrics_path=args.metrics_path or _metrics_table(args),
            archive_path=args.archive_path,
            checkpoint_root=args.checkpoint_root,
            available_now=args.available_now,
            interval=args.interval,
            max_ahead=args.max_event_ahead,
        )
    elif args.command == "batch-hour":
        run_hour(spark, args.archive_path, _users(spark, args), _results(args), args.hour)
    elif args.command == "backfill":
        backfill(
            spark,
            args.archive_path,
            _users(spark, args),
            _results(args),
            args.start,
            args.end,
            args.hours_per_run,
        )
    elif args.command == "load-users":
        load_users(spark, _users(spark, args), args.dimension_path, args.quarantine_path)
    elif args.command == "merge-users":
        merge_changes(spark, spark.read.parquet(args.changes_path), args.dimension_path)
    elif args.command == "compact-archive":
        compact_archive(spark, args.archive_path)
    elif args.command == "erase-users":
        erase_devices(spark, args.archive_path, deleted_devices(spark.read.parquet(args.changes_path)))


if __name__ == "__main__":
    main()
