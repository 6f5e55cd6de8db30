"""The user table: device id -> name, e-mail and hourly byte quota."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from towerflow.schemas import USER_COLUMNS


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """The user table as stored (Parquet): every row, unchanged."""
    return spark.read.parquet(path).select(*USER_COLUMNS)


def jdbc_options(
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    fetch_size: int = 10_000,
    **extra: str,
) -> dict[str, str]:
    """Options of Spark's JDBC source for a relational user table.

    Credentials are passed through and never logged.  For a large table add
    ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions``
    so that the read is split across tasks.
    """
    options = {"url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    if user is not None:
        options["user"] = user
    if password is not None:
        options["password"] = password
    options.update(extra)
    return options


def read_users_jdbc(spark: SparkSession, **options: str) -> DataFrame:
    """The user table read over JDBC.  Re-read on every use, so edits show up."""
    return spark.read.format("jdbc").options(**options).load().select(*USER_COLUMNS)
