"""A running speed layer follows edits of the user table."""

import threading
import time
from datetime import datetime, timezone

import pytest
from towerflow.plans.dimension_jobs import dimension_table
from towerflow.schemas import USER_SCHEMA
from towerflow.streaming import speed


def at(minute):
    return datetime(2024, 1, 1, 10, minute, tzinfo=timezone.utc)


def until(condition):
    end = time.monotonic() + 90
    while not condition():
        assert time.monotonic() < end
        time.sleep(0.3)


def test_a_stopped_merge_keeps_the_last_version(spark, tmp_path, monkeypatch):
    users = dimension_table(str(tmp_path / "users"))
    assert users.version(spark) is None and users.read(spark).isEmpty()
    users.replace(spark.createDataFrame([("a", "A", None, 1)], USER_SCHEMA))
    reader, version = users.read(spark), users.version(spark)
    with monkeypatch.context() as stopped:
        stopped.setattr(type(spark.range(1)), "coalesce", lambda *_: 1 / 0)  # just before the commit
        with pytest.raises(ZeroDivisionError):
            users.replace(users.read(spark).where("false"))
    assert users.version(spark) == version and users.read(spark).count() == 1
    users.replace(users.read(spark).where("false"))
    assert users.read(spark).isEmpty() and reader.count() == 1
