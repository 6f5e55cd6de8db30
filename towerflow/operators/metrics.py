"""Byte totals per time window in the long metrics format.

A metric row is ``(timestamp, id, value, type)``: ``timestamp`` is the window
start, ``type`` names the family and says what ``id`` means, ``value`` sums
bytes (nulls ignored; null when every input is null).  Keys are used exactly
as stored, and a null key is a group of its own.

All families of one input are computed by a single aggregate: the rows are
unpivoted into ``(type, id)`` pairs and grouped once by
``(window, type, id)``.  Spark aggregates each task's rows before the shuffle,
so a hot antenna, app or device sends one row per window per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerflow.schemas import (
    BATCH_WINDOW,
    EMAIL_BYTES,
    METRIC_COLUMNS,
    SPEED_FAMILIES,
    SPEED_WINDOW,
    USER_BYTES,
)


def unpivot_families(events: DataFrame, families: dict[str, str], value: str = "bytes") -> DataFrame:
    """One ``(timestamp, type, id, value)`` row per input row and family.

    ``families`` maps a label to the column that keys it.  The rows are
    generated with ``inline`` over an array of ``(type, id)`` pairs; unlike
    ``unpivot`` this keeps the event-time column's watermark on a stream.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(label).alias("type"), F.col(column).cast("string").alias("id"))
            for label, column in families.items()
        ]
    )
    return events.select("timestamp", F.col(value).alias("value"), F.inline(pairs)).select(
        "timestamp", "type", "id", "value"
    )


def window_totals(rows: DataFrame, size: str) -> DataFrame:
    """Sum ``value`` per (window of ``size``, type, id); null times are skipped.

    Grouping is on the ``window`` struct itself so that, on a stream with a
    watermark, Spark knows when each group is final and can emit it once.
    """
    return (
        rows.groupBy(F.window("timestamp", size).alias("window"), "type", "id")
        .agg(F.try_sum("value").alias("value"))
        .select(F.col("window.start").alias("timestamp"), "id", "value", "type")
    )


def family_metrics(
    events: DataFrame,
    size: str = SPEED_WINDOW,
    families: dict[str, str] | None = None,
) -> DataFrame:
    """Window totals of bytes for each family in ``families`` (default: speed families)."""
    return window_totals(unpivot_families(events, families or SPEED_FAMILIES), size)


def antenna_app_totals(events: DataFrame, size: str = BATCH_WINDOW) -> DataFrame:
    """Bytes per window, antenna and app; a null antenna or app is a value of its own."""
    return (
        events.groupBy(F.window("timestamp", size).alias("window"), "antenna_id", "app")
        .agg(F.try_sum("bytes").alias("value"))
        .select(F.col("window.start").alias("timestamp"), "antenna_id", "app", "value")
    )


def five_minute_metrics(
    events: DataFrame, users: DataFrame, size: str = SPEED_WINDOW, families: dict[str, str] | None = None
) -> DataFrame:
    """The speed layer's metrics: per antenna, device and app over the events of known devices.

    Equal to ``family_metrics`` over enriched events, but events are summed per
    device before the join, and a sum counts as often as the user table has the
    device.  Sums are exact; those beyond 64 bits are null.
    """
    families = families or SPEED_FAMILIES
    keys = list(dict.fromkeys(["id", *families.values()]))
    exact = F.sum(F.col("bytes").cast("decimal(38,0)"))
    summed = events.where("id IS NOT NULL").groupBy(F.window("timestamp", size).alias("window"), *keys).agg(exact.alias("bytes"))
    known = users.groupBy(F.col("id").alias("user_id")).agg(F.count("*").alias("rows"))
    joined = summed.join(known, F.col("id") == F.col("user_id")).select(
        F.col("window.start").alias("timestamp"), *keys, (F.col("bytes") * F.col("rows")).alias("bytes")
    )
    totals = unpivot_families(joined, families).groupBy("timestamp", "type", "id").agg(F.sum("value").try_cast("long").alias("value"))
    return totals.select(*METRIC_COLUMNS)


def select_family(metrics: DataFrame, label: str) -> DataFrame:
    return metrics.where(F.col("type") == F.lit(label)).select(*METRIC_COLUMNS)


def hourly_metrics(events: DataFrame, users: DataFrame, size: str = BATCH_WINDOW) -> DataFrame:
    """The batch layer's metrics over archived events.

    Antenna, app and device families cover every event, known device or not.
    The e-mail family covers events of known devices, one row per matching
    user row (a repeated user row counts again), added up per e-mail.
    """
    return with_email_family(family_metrics(events, size, SPEED_FAMILIES), users)


def with_email_family(speed: DataFrame, users: DataFrame) -> DataFrame:
    """Add e-mail totals to already aggregated antenna/device/app metric rows.

    User rows are first counted per (id, e-mail): a repeated row becomes a
    multiplicity, not extra rows.  Each per-device total is left-joined to
    its device's list of (e-mail, multiplicity) pairs -- one list per id, so
    the join never multiplies metric rows -- and expanded into one extra
    e-mail row per pair, worth value x multiplicity.  A second aggregate
    over these summed rows adds devices up per e-mail.  Both shuffles carry
    aggregated rows, never raw events, and the join input is one row per
    device and window even when a device is hot.
    """
    emails = (
        users.groupBy("id", "email")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("id")
        .agg(F.collect_list(F.struct("email", "n")).alias("_emails"))
    )
    tagged = speed.join(
        emails,
        (speed["id"] == emails["id"]) & (speed["type"] == F.lit(USER_BYTES)),
        "left",
    ).select(speed["timestamp"], speed["type"], speed["id"], speed["value"], emails["_emails"])
    own = F.array(
        F.struct(
            F.col("type").alias("type"), F.col("id").alias("id"), F.col("value").alias("value")
        )
    )
    by_email = F.transform(
        F.coalesce(F.col("_emails"), F.array()),
        lambda u: F.struct(
            F.lit(EMAIL_BYTES).alias("type"),
            u["email"].alias("id"),
            (F.col("value") * u["n"]).alias("value"),
        ),
    )
    rows = tagged.select("timestamp", F.inline(F.concat(own, by_email)))
    return (
        rows.groupBy("timestamp", "type", "id")
        .agg(F.try_sum("value").alias("value"))
        .select(*METRIC_COLUMNS)
    )


def rollup(metrics: DataFrame, size: str = BATCH_WINDOW) -> DataFrame:
    """Re-aggregate metric rows into coarser windows (five minutes -> hour)."""
    return window_totals(metrics, size)
