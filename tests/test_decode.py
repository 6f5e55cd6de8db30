"""Payload decoding: edge cases and a field-by-field check against a plain-Python decoder."""

import json
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from towerflow.functions.decode import MAX_EPOCH_SECONDS, decode_records

ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})")
NULLS = (None, None, None, None, None)


def python_decode(value):
    """Straightforward reading of the decoding rules, one record at a time."""
    if value is None:
        return NULLS
    text = bytes(value).decode("utf-8", errors="replace")
    if text == "":
        return NULLS
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return NULLS
    if not isinstance(obj, dict):
        return NULLS
    ts = obj.get("timestamp")
    micros = None
    if isinstance(ts, int) and not isinstance(ts, bool):
        micros = ts * 1_000_000 if abs(ts) <= MAX_EPOCH_SECONDS else None
    elif isinstance(ts, str) and ISO.fullmatch(ts):
        parsed = datetime.fromisoformat(ts.replace("Z", "+00:00"))
        micros = round(parsed.timestamp() * 1_000_000)

    def text_of(v):
        # Strings as written; numbers and booleans as their JSON text.
        if isinstance(v, str):
            return v
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (int, float)):
            return str(v)
        return None

    b = obj.get("bytes")
    b = b if isinstance(b, int) and not isinstance(b, bool) and -(2**63) <= b < 2**63 else None
    return (micros, text_of(obj.get("id")), text_of(obj.get("antenna_id")), text_of(obj.get("app")), b)


def decode_rows(spark, payloads):
    df = spark.createDataFrame(
        [(i, None if p is None else bytearray(p.encode("utf-8"))) for i, p in enumerate(payloads)],
        "i int, value binary",
    )
    out = decode_records(df, keep=["i"]).orderBy("i")
    return [
        (r["ts"], r["id"], r["antenna_id"], r["app"], r["bytes"])
        for r in out.select("i", F.unix_micros("timestamp").alias("ts"), "id", "antenna_id", "app", "bytes").collect()
    ]


S = 1_600_000_200  # 2020-09-13 12:30:00 UTC

# Payloads made up for the test, including deliberately broken ones, each with
# the decoded (epoch micros, id, antenna_id, app, bytes) it must give.
CASES = [
    ('{"timestamp": 1600000200, "x": 1, "id": 7}', (S * 10**6, "7", None, None, None)),
    ('{"timestamp": "2020-09-13T12:30:00Z"}', (S * 10**6, None, None, None, None)),
    ('{"timestamp": "2020-09-13T12:30:00+02:00"}', ((S - 7200) * 10**6, None, None, None, None)),
    ('{"timestamp": "2020-09-13T12:30:00"}', NULLS),
    ('{"timestmap": 1600000200, "id": "a", "antenna_id": "b", "app": "c", "bytes": 5}', (None, "a", "b", "c", 5)),
    ('{"timestamp": 1600000200000}', (S * 10**9, None, None, None, None)),
    ('{"timestamp": "1600000200", "bytes": -1}', (None, None, None, None, -1)),
    ('{"timestamp": 1600000200.5, "bytes": 1.5}', NULLS),
    ('{"bytes": "12", "id": "a"}', (None, "a", None, None, None)),
    ('{"bytes": 99999999999999999999, "id": "big"}', (None, "big", None, None, None)),
    ('{"timestamp": 99999999999999999}', NULLS),
    ('{"bytes": 12', NULLS),
    ("", NULLS),
    (None, NULLS),
    ('[{"id": "x"}]', NULLS),
    ('"text"', NULLS),
    ("123", NULLS),
    ("{'id': 'q'}", NULLS),
    ('{"app": "MÚSICA ", "id": "ABC"}', (None, "ABC", None, "MÚSICA ", None)),
    ('{"ping": true, "antenna_id": "x"}', (None, None, "x", None, None)),
]


def test_decoding_cases(spark):
    got = decode_rows(spark, [p for p, _ in CASES])
    for (payload, expected), row in zip(CASES, got):
        assert row == expected, payload


def test_python_decoder_agrees_with_cases():
    for payload, expected in CASES:
        value = None if payload is None else payload.encode("utf-8")
        assert python_decode(value) == expected, payload


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_every_topic_record_decodes_like_python(spark, data_dir, scale):
    records = spark.read.parquet(f"{data_dir}/{scale}/device_messages.parquet")
    decoded = decode_records(records, keep=["partition", "offset", "value"]).select(
        "partition", "offset", "value", F.unix_micros("timestamp").alias("ts"), "id", "antenna_id", "app", "bytes"
    )
    mismatches = []
    for r in decoded.toLocalIterator():
        got = (r["ts"], r["id"], r["antenna_id"], r["app"], r["bytes"])
        want = python_decode(r["value"])
        if got != want:
            mismatches.append((r["partition"], r["offset"], got, want))
    assert not mismatches, mismatches[:5]


def test_quarantine_keeps_raw_value_and_passes_valid_events(spark, data_dir, tmp_path):
    from towerflow.plans.topic_queries import quarantine_topic, validate_events

    root = f"{data_dir}/sf0.001"
    valid = quarantine_topic(spark, root, str(tmp_path / "quarantine"))
    rejected = spark.read.parquet(str(tmp_path / "quarantine"))
    reasons = validate_events(spark, root)
    assert rejected.count() == reasons.where(F.col("reason").isNotNull()).count()
    assert valid.count() == reasons.where(F.col("reason").isNull()).count()
    assert rejected.where(F.col("value").isNull() & (F.col("reason") != "not_json")).count() == 0
    assert valid.where(F.col("timestamp").isNull() | F.col("id").isNull()).count() == 0


def test_only_one_whole_json_object_decodes(spark):
    good = '{"id": "a", "bytes": 1}'
    rows = decode_rows(spark, [good, good + " \n", good + " xyz", good + '{"a": 1}', '{"id": "a", "bytes": NaN}', f"[{good}]"])
    assert rows == [(None, "a", None, None, 1)] * 2 + [NULLS] * 4


def test_extreme_times_are_null_and_stop_nothing(spark):
    times = [-(2**63), 2**63 - 1, 9_223_372_036_854, -9_223_372_036_854, 0]
    rows = decode_rows(spark, [f'{{"timestamp": {t}, "id": "a"}}' for t in times])
    assert [r[0] for r in rows] == [None] * 4 + [0]


def test_times_with_any_iso_zone(spark):
    times = ["2026-03-15T04:05Z", "2026-03-15T06:05:00+02", "2026-03-15T06:05:00+0200", "20260315T040500Z"]
    rows = decode_rows(spark, [f'{{"timestamp": "{t}"}}' for t in times])
    assert {r[0] for r in rows} == {1_773_547_500_000_000}
