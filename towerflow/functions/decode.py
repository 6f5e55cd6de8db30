"""Decoding of topic payloads into typed device events.

A payload is a UTF-8 JSON object ``{"timestamp", "id", "antenna_id", "app",
"bytes"}``.  Decoding never drops a record: anything that cannot be read
becomes null, field by field.

* ``timestamp``: a JSON integer counts seconds since the epoch (millisecond
  values therefore land in far-future years); an ISO-8601 string with a zone
  is that instant; anything else, including quoted digits, fractions and the
  misspelt key ``timestmap``, is null.  Integers beyond the timestamp range
  (about 9.2e12 seconds, less room for arithmetic) are null rather than wrapped.
* ``bytes``: a JSON integer within 64 bits, negatives kept; otherwise null.
* ``id``, ``antenna_id``, ``app``: the JSON string exactly as written; a
  number gives its text.

Everything is a built-in Spark expression, so decoding stays inside
whole-stage code generation.  The payload is parsed once with ``from_json``;
only the rare records whose time is not an integer are looked at again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Payload schema as parsed: the time is read as a JSON integer first.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("antenna_id", T.StringType()),
        T.StructField("app", T.StringType()),
        T.StructField("bytes", T.LongType()),
    ]
)

# Strict JSON: no single quotes, no comments, no unquoted names, no NaN.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# ISO-8601 date-time with an explicit zone, extended or basic, e.g.
# 2026-03-15T04:05:02Z, 2026-03-15T04:05+02 or 20260315T040502+0200.
ISO_WITH_ZONE = (
    r"^(\d{4})-?(\d{2})-?(\d{2})T(\d{2}):?(\d{2})(?::?(\d{2})([.]\d{1,9})?)?(?:(Z)|([+-]\d{2}):?(\d{2})?)$"
)

# Largest number of seconds read as a time.  A microsecond timestamp could hold
# 4 billion more; they leave room for windows and differences of times.
MAX_EPOCH_SECONDS = 9_219_372_036_854


def payload_text(value: Column) -> Column:
    """The binary payload read as UTF-8 text."""
    return value.cast("string")


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one valid JSON object, false otherwise (never null)."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone & _closed(text), F.lit(False))


def _closed(text: Column) -> Column:
    return F.regexp_replace(text, r"\s+$", "").endswith("}")


def _parsed_list(text: Column) -> Column:
    """The payload parsed as the content of an array.

    ``from_json`` ignores text after a complete value; inside an array such text is an error.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(PAYLOAD_SCHEMA), JSON_OPTIONS)


def _only(text: Column, parsed: Column) -> Column:
    """The element of a parsed list; null if the payload isn't exactly one JSON object."""
    return F.when(_closed(text) & (F.size(parsed) == 1), F.get(parsed, F.lit(0)))


def _iso_time(iso: Column) -> Column:
    """The instant of an ISO-8601 string with a zone, else null."""
    part = lambda n: F.regexp_extract(iso, ISO_WITH_ZONE, n)
    filled = lambda n: F.when(part(n) == "", "00").otherwise(part(n))
    zone = F.when(part(8) == "Z", "Z").otherwise(F.concat(part(9), F.lit(":"), filled(10)))
    day = F.concat_ws("-", part(1), part(2), part(3))
    clock = F.concat(F.concat_ws(":", part(4), part(5), filled(6)), part(7))
    return F.when(iso.rlike(ISO_WITH_ZONE), F.try_to_timestamp(F.concat(day, F.lit("T"), clock, zone)))


def _event_time(text: Column, parsed: Column) -> Column:
    seconds = parsed["timestamp"]
    in_range = seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    from_iso = F.when(parsed.isNotNull(), _iso_time(F.get_json_object(text, "$.timestamp")))
    return F.when(seconds.isNotNull(), F.when(in_range, F.timestamp_seconds(seconds))).otherwise(from_iso)


def decode_payload(value: Column) -> Column:
    """Struct ``<timestamp, id, antenna_id, app, bytes>`` decoded from ``value``."""
    text = payload_text(value)
    parsed = _only(text, _parsed_list(text))
    return F.struct(
        _event_time(text, parsed).alias("timestamp"),
        parsed["id"].alias("id"),
        parsed["antenna_id"].alias("antenna_id"),
        parsed["app"].alias("app"),
        parsed["bytes"].alias("bytes"),
    )


def decode_records(records: DataFrame, keep: list | None = None) -> DataFrame:
    """Decode the ``value`` column of topic records into the five event fields.

    ``keep`` lists record columns (names or aliased columns, e.g. the arrival
    time) to carry along in front.  Works on static and streaming frames.

    The parse is produced by a one-row ``inline`` generator.  Filters that the
    optimizer infers downstream (a join's ``id IS NOT NULL``, a window's
    ``timestamp IS NOT NULL``) cannot be pushed below a generator, so they do
    not copy ``from_json`` into the filter: every payload is parsed once.  The
    event time has a generator of its own, as its expression is long and many operators use it several times.
    """
    keep = [F.col(c) if isinstance(c, str) else c for c in (keep or [])]
    text = payload_text(F.col("value"))
    parsed = records.select(
        *keep,
        F.inline(
            F.array(
                F.struct(
                    text.alias("_text"),
                    _parsed_list(text).alias("_list"),
                )
            )
        ),
    )
    kept = [c for c in parsed.columns if c not in ("_text", "_list")]
    found = parsed.select(*kept, "_text", _only(F.col("_text"), F.col("_list")).alias("_p"))
    time = F.struct(_event_time(F.col("_text"), F.col("_p")).alias("timestamp"))
    return found.select(*kept, "_p", F.inline(F.array(time))).select(
        *kept,
        "timestamp",
        F.col("_p.id").alias("id"),
        F.col("_p.antenna_id").alias("antenna_id"),
        F.col("_p.app").alias("app"),
        F.col("_p.bytes").alias("bytes"),
    )
