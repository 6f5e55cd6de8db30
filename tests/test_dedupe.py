"""Redelivered copies: which record of a group is kept, and what counts as a copy."""

from datetime import datetime, timezone

from towerflow.operators.dedupe import first_deliveries
from towerflow.schemas import TOPIC_SCHEMA


def at(s):
    return datetime(2026, 3, 15, 10, 0, s, tzinfo=timezone.utc)


def test_earliest_copy_is_kept(spark):
    # Made-up records: three copies of one message, a byte-different payload
    # that decodes alike, and heartbeats without a key.
    a = b'{"timestamp": 1773568800, "id": "d1", "antenna_id": "A", "app": "X", "bytes": 5}'
    a_spaced = b'{"timestamp":1773568800,"id":"d1","antenna_id":"A","app":"X","bytes":5}'
    ping = b'{"ping": true, "antenna_id": "A"}'
    rows = [
        (b"d1", a, "devices", 1, 10, at(5), 0),
        (b"d1", a, "devices", 0, 30, at(5), 0),
        (b"d1", a, "devices", 2, 5, at(9), 0),
        (b"d1", a_spaced, "devices", 3, 1, at(1), 0),
        (None, ping, "devices", 0, 1, at(3), 0),
        (None, ping, "devices", 0, 2, at(2), 0),
        (None, None, "devices", 1, 7, at(4), 0),
        (None, None, "devices", 1, 8, at(4), 0),
    ]
    got = sorted(
        (r.partition, r.offset, r.bytes)
        for r in first_deliveries(spark.createDataFrame(rows, TOPIC_SCHEMA)).collect()
    )
    # Earliest arrival wins, then the lower partition; null key and null value group together.
    assert got == [(0, 2, None), (0, 30, 5), (1, 7, None), (3, 1, 5)]
