"""What a running metrics query has summed up so far, in windows that it has not published yet.

The sums are read from the query's state store as of its last finished micro-batch.
Neither the topic nor the query is touched, so a dashboard may look as often as it likes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerflow.schemas import METRIC_COLUMNS


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Metric rows of the windows still open in the query (see ``speed_metrics``) that keeps ``checkpoint``."""
    state = spark.read.format("statestore").load(checkpoint)
    running = state.select("key.*", "value.*")
    # The running sum comes with a flag that tells whether it has had any value yet.
    total, empty = running.columns[-2:]
    return running.select(
        F.col("window.start").alias("timestamp"), "id", F.when(~F.col(empty), F.col(total)).alias("value"), "type"
    ).select(*METRIC_COLUMNS)
