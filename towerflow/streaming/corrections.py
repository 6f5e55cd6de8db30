"""Five-minute metrics that late events correct after their publication.

A watermark makes a streaming aggregate forget a window once it has closed, and drops what
comes later.  Here each micro-batch instead adds its own sums, as a batch-keyed part
of a table, and readers add the parts up.  Nothing is ever too late, no state grows
with the time that one is ready to wait, and a replayed micro-batch replaces its own part.

A window closes one minute after its end, by the clock of arriving records, and is
visible from then on.  Each row tells the total as published at closing and as it is now.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from towerflow.functions.decode import decode_records
from towerflow.schemas import SPEED_FAMILIES, SPEED_WINDOW, WATERMARK_DELAY
from towerflow.sinks.tables import BatchKeyedTable

EXACT = T.DecimalType(38, 0)
PART_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("closes_at", T.TimestampType()),
        T.StructField("type", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("value", EXACT),
        T.StructField("published_value", EXACT),
    ]
)
CLOCK_SCHEMA = T.StructType([T.StructField("arrived_at", T.TimestampType())])


def partial_totals(events: DataFrame, users: DataFrame, size: str = SPEED_WINDOW, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Sums over some events of known devices, in all and of those that arrived before their window closed.

    ``events`` has ``arrived_at``.  As in the batch metrics, events are summed per
    device before the join, and count once for each user row of their device.
    """
    keys = list(dict.fromkeys(["id", *SPEED_FAMILIES.values()]))
    in_windows = events.where("id IS NOT NULL").withColumn("window", F.window("timestamp", size))
    dated = in_windows.withColumn("closes_at", F.col("window.end") + F.expr(f"INTERVAL {delay}"))
    value = F.col("bytes").cast(EXACT)
    summed = dated.groupBy(F.col("window.start").alias("timestamp"), "closes_at", *keys).agg(
        F.sum(value).alias("value"), F.sum(F.when(F.col("arrived_at") < F.col("closes_at"), value)).alias("published_value")
    )
    known = users.groupBy(F.col("id").alias("user_id")).agg(F.count("*").alias("rows"))
    joined = summed.join(known, F.col("id") == F.col("user_id"))
    families = F.array(*(F.struct(F.lit(label).alias("type"), F.col(key).alias("id")) for label, key in SPEED_FAMILIES.items()))
    amounts = [(F.col(name) * F.col("rows")).cast(EXACT).alias(name) for name in ("value", "published_value")]
    rows = joined.select("timestamp", "closes_at", *amounts, F.inline(families))
    return _added_up(rows).select(*PART_SCHEMA.names)


def _added_up(rows: DataFrame) -> DataFrame:
    sums = [F.sum(name).cast(EXACT).alias(name) for name in ("value", "published_value")]
    return rows.groupBy("timestamp", "closes_at", "type", "id").agg(*sums)


class CorrectedMetrics:
    """The metrics kept under ``path``."""

    def __init__(self, path: str, checkpoint: str):
        self.parts = BatchKeyedTable(f"{path}/parts", PART_SCHEMA).of_checkpoint(checkpoint)
        self.clock = BatchKeyedTable(f"{path}/clock", CLOCK_SCHEMA).of_checkpoint(checkpoint)
        self.checkpoint = checkpoint

    def start(self, records: DataFrame, read_users: Callable[[], DataFrame], available_now: bool = False, interval: str | None = None) -> StreamingQuery:
        """Add a stream of topic records, each micro-batch joined to what ``read_users`` then returns."""

        def write(batch: DataFrame, batch_id: int) -> None:
            events = decode_records(batch, keep=[F.col("timestamp").alias("arrived_at")])
            self.parts.write_batch(partial_totals(events, read_users()), batch_id)
            # Windows show up only when the clock has moved on, after the sums are there.
            self.clock.write_batch(batch.agg(F.max("timestamp").alias("arrived_at")), batch_id)

        writer = records.writeStream.foreachBatch(write).option("checkpointLocation", self.checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif interval:
            writer = writer.trigger(processingTime=interval)
        return writer.start()

    def read(self, spark: SparkSession) -> DataFrame:
        """``timestamp, id, value, type, published_value`` of all windows closed so far."""
        now = self.clock.read(spark).select(F.max("arrived_at").alias("now"))
        closed = self.parts.read(spark).join(F.broadcast(now), F.col("closes_at") <= F.col("now")).drop("now")
        return _added_up(closed).select(
            "timestamp", "id", F.col("value").try_cast("long").alias("value"), "type",
            F.col("published_value").try_cast("long").alias("published_value"),
        )
