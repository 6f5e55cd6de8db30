"""Times in which an antenna was not heard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def antenna_silences(records: DataFrame, last_arrival: DataFrame) -> DataFrame:
    """Silences of an hour or more: ``antenna_id, silent_from, silent_to, minutes``.

    ``records`` holds ``antenna_id`` and ``arrived_at``; ``last_arrival`` is one row with the greatest
    arrival of the whole topic.  An antenna not heard for an hour before that is still silent: its
    ``silent_to`` is null.

    Two arrivals in one clock hour are less than an hour apart, so each antenna's first and last
    arrival per clock hour are enough, and a busy antenna costs no more than a quiet one.
    """
    heard = (
        records.where("antenna_id IS NOT NULL")
        .groupBy("antenna_id", F.date_trunc("hour", "arrived_at").alias("hour"))
        .agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("silent_from"))
    )
    following = F.lead("first").over(Window.partitionBy("antenna_id").orderBy("hour"))
    until = F.coalesce("silent_to", last_arrival.scalar())
    length = F.unix_micros(until) - F.unix_micros("silent_from")
    return (
        heard.select("antenna_id", "silent_from", following.alias("silent_to"))
        .withColumn("minutes", length / F.lit(60_000_000.0))
        .where("minutes >= 60")
    )
