"""A hand-computed case: window edges, unknown device, shared e-mail, null bytes, quota boundary."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from towerflow.operators.metrics import family_metrics, five_minute_metrics, hourly_metrics, rollup
from towerflow.schemas import EVENT_SCHEMA, USER_SCHEMA


def t(hh, mm, ss=0):
    return datetime(2024, 1, 1, hh, mm, ss, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def users(spark):
    # Made-up users; u1 and u3 share an e-mail (a family plan), u4 has quota 0.
    rows = [
        ("u1", "One", "a@example.com", 100),
        ("u2", "Two", "b@example.com", 50),
        ("u3", "Three", "a@example.com", 10),
        ("u4", "Four", "d@example.com", 0),
    ]
    return spark.createDataFrame(rows, USER_SCHEMA)


@pytest.fixture(scope="module")
def events(spark):
    # u9 is not in the user table; the last event has null bytes.
    rows = [
        (t(10, 0), "u1", "A", "chat", 40),
        (t(10, 2), "u3", "A", "chat", 11),
        (t(10, 3), "u9", "B", "chat", 500),
        (t(10, 4, 59), "u1", "B", "video", 60),
        (t(10, 5), "u2", "A", "chat", 30),
        (t(10, 59, 59), "u2", "A", "video", 21),
        (t(11, 0), "u2", "B", "chat", 50),
        (t(11, 1), "u1", "A", "chat", None),
    ]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def as_dict(df):
    return {
        (r["timestamp"].astimezone(timezone.utc).strftime("%H:%M"), r["type"].split("_")[0], r["id"]): r["value"]
        for r in df.collect()
    }


def test_five_minute_metrics(events, users):
    got = as_dict(five_minute_metrics(events, users))
    expected = {
        ("10:00", "antenna", "A"): 51, ("10:00", "antenna", "B"): 60,
        ("10:00", "user", "u1"): 100, ("10:00", "user", "u3"): 11,
        ("10:00", "app", "chat"): 51, ("10:00", "app", "video"): 60,
        ("10:05", "antenna", "A"): 30, ("10:05", "user", "u2"): 30, ("10:05", "app", "chat"): 30,
        ("10:55", "antenna", "A"): 21, ("10:55", "user", "u2"): 21, ("10:55", "app", "video"): 21,
        ("11:00", "antenna", "A"): None, ("11:00", "antenna", "B"): 50,
        ("11:00", "user", "u1"): None, ("11:00", "user", "u2"): 50, ("11:00", "app", "chat"): 50,
    }
    assert got == expected


def test_hourly_metrics(events, users):
    got = as_dict(hourly_metrics(events, users))
    expected = {
        ("10:00", "antenna", "A"): 102, ("10:00", "antenna", "B"): 560,
        ("10:00", "user", "u1"): 100, ("10:00", "user", "u2"): 51,
        ("10:00", "user", "u3"): 11, ("10:00", "user", "u9"): 500,
        ("10:00", "app", "chat"): 581, ("10:00", "app", "video"): 81,
        ("10:00", "email", "a@example.com"): 111, ("10:00", "email", "b@example.com"): 51,
        ("11:00", "antenna", "A"): None, ("11:00", "antenna", "B"): 50,
        ("11:00", "user", "u1"): None, ("11:00", "user", "u2"): 50, ("11:00", "app", "chat"): 50,
        ("11:00", "email", "a@example.com"): None, ("11:00", "email", "b@example.com"): 50,
    }
    assert got == expected


def test_repeated_user_row_counts_again(spark, events, users):
    doubled = users.unionByName(users.where(F.col("id") == "u3"))
    got = as_dict(hourly_metrics(events, doubled))
    assert got[("10:00", "email", "a@example.com")] == 100 + 2 * 11
    assert got[("10:00", "user", "u3")] == 11
