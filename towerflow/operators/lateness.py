"""Arrival delay of topic records relative to their event time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerflow.functions.time import hour_start, seconds_between, window_start
from towerflow.schemas import SPEED_WINDOW


def _micros(minutes: int) -> int:
    return minutes * 60 * 1_000_000


def late_records(
    decoded: DataFrame,
    size: str = SPEED_WINDOW,
    size_minutes: int = 5,
    delay_minutes: int = 1,
) -> DataFrame:
    """Records that arrived once their window had closed under the watermark delay.

    A record is late when it arrived at or after ``window end + delay``.
    ``decoded`` carries ``partition``, ``offset``, ``arrived_at`` and the
    decoded ``timestamp``.
    """
    start = window_start("timestamp", size)
    closes = F.unix_micros(start) + F.lit(_micros(size_minutes + delay_minutes))
    return (
        decoded.where(F.col("timestamp").isNotNull())
        .select(
            "partition",
            "offset",
            F.col("timestamp").alias("event_time"),
            start.alias("window_start"),
            "arrived_at",
            closes.alias("_closes"),
        )
        .where(F.unix_micros("arrived_at") >= F.col("_closes"))
        .drop("_closes")
    )


def late_by_antenna(
    decoded: DataFrame,
    size: str = SPEED_WINDOW,
    size_minutes: int = 5,
    delay_minutes: int = 1,
) -> DataFrame:
    """Late records per antenna and event hour, with their bytes and worst delay.

    Late has the meaning of ``late_records``.  Antennas whose clocks or links
    lag show up with many late records; a null antenna is its own group.
    """
    start = window_start("timestamp", size)
    closes = F.unix_micros(start) + F.lit(_micros(size_minutes + delay_minutes))
    return (
        decoded.where(F.col("timestamp").isNotNull())
        .where(F.unix_micros("arrived_at") >= closes)
        .groupBy(hour_start(F.col("timestamp")).alias("hour"), "antenna_id")
        .agg(
            F.count(F.lit(1)).alias("late_records"),
            F.try_sum("bytes").alias("late_bytes"),
            F.max(seconds_between(F.col("arrived_at"), F.col("timestamp"))).alias("max_delay"),
        )
    )


def arrived_late(wait_minutes: int = 10) -> Column:
    """Whether a record arrived after its event hour's batch run (hour end + wait); null without event time."""
    runs_at = F.unix_micros(hour_start("timestamp")) + F.lit(_micros(60 + wait_minutes))
    return F.unix_micros("arrived_at") >= runs_at


def late_hours(decoded: DataFrame, wait_minutes: int = 10) -> DataFrame:
    """Event hours that got records after their batch run."""
    return (
        decoded.where(arrived_late(wait_minutes))
        .groupBy(hour_start("timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("late_records"),
            F.try_sum("bytes").alias("late_bytes"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )


# Steps of the grid of percentages at which sketches are read.
RANK_GRID = 2000


def nearest_rank_quantiles(values: str, percentages, accuracy: int = 10_000):
    """Aggregate expressions: the count and, per percentage q, a value near rank q*n.

    ``percentile_approx`` answers a percentage q with the value at rank
    ceil(q*n), which can be a whole rank above q*n.  The sketch is therefore
    read on a fine grid of percentages, at the point next to the middle of the
    nearest rank's interval.  One mergeable sketch per group: nothing is gathered.

    Returns ``(sketch, picks)``: aggregate the sketch as ``_sketch`` next to
    the group's count as ``_n``, then select ``picks`` (one column per
    percentage); see ``delay_quantiles``.
    """
    grid = [i / RANK_GRID for i in range(RANK_GRID + 1)]
    sketch = F.percentile_approx(values, grid, accuracy)
    n = F.col("_n")
    picks = []
    for q in percentages:
        rank = F.least(F.greatest(F.round(F.lit(q) * n), F.lit(1)), n)
        cell = F.floor(F.lit(RANK_GRID) * (rank - F.lit(0.5)) / n).cast("int")
        picks.append(F.col("_sketch")[cell])
    return sketch, picks


def delay_quantiles(
    decoded: DataFrame,
    percentages: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Per event hour: record count, delay percentiles near rank q*n, and maximum delay.

    The delay is arrival minus event time in seconds (negative when stamped
    ahead).  Percentiles come from a ``percentile_approx`` sketch per hour,
    built map-side and merged, so a hot hour is never gathered in one task.
    """
    delay = seconds_between(F.col("arrived_at"), F.col("timestamp"))
    sketch, picks = nearest_rank_quantiles("delay", percentages, accuracy)
    names = [f"p{int(round(p * 100))}" for p in percentages]
    summary = (
        decoded.where(F.col("timestamp").isNotNull())
        .select(hour_start(F.col("timestamp")).alias("hour"), delay.alias("delay"))
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            sketch.alias("_sketch"),
            F.max("delay").alias("max_delay"),
        )
    )
    return summary.select(
        "hour",
        F.col("_n").alias("records"),
        *[pick.alias(name) for pick, name in zip(picks, names)],
        "max_delay",
    )
