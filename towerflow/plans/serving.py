"""Publishing the serving view over the tables both layers write.

Dashboards query one relation: ``bytes_hourly`` rows for every hour the
batch layer has written, and the speed layer's five-minute rows rolled up to
hours for the others.  ``publish_serving_view`` registers it as a SQL view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from towerflow.operators.metrics import rollup
from towerflow.operators.serving import serving_view
from towerflow.plans.batch_jobs import ResultTables
from towerflow.schemas import METRIC_SCHEMA
from towerflow.sinks.tables import BatchKeyedTable


def serving_metrics(spark: SparkSession, results_root: str, speed_metrics_path: str) -> DataFrame:
    """The serving view over stored results (batch tables and the speed metrics table)."""
    table = ResultTables(results_root).bytes_hourly
    speed = BatchKeyedTable(speed_metrics_path, METRIC_SCHEMA).read(spark)
    return serving_view(table.read(spark), rollup(speed), table.hours(spark))


def publish_serving_view(
    spark: SparkSession, results_root: str, speed_metrics_path: str, name: str = "hourly_metrics"
) -> DataFrame:
    """Register the serving view under ``name`` for SQL clients of this session."""
    view = serving_metrics(spark, results_root, speed_metrics_path)
    view.createOrReplaceTempView(name)
    return view
