"""Approximate delay percentiles against exact ranks computed in plain Python."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from towerflow.plans import inputs
from towerflow.plans.topic_queries import arrival_delay_quantiles


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_percentiles_within_rank_tolerance(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = {
        r["hour"]: r
        for r in arrival_delay_quantiles(spark, root)
        .select(F.unix_micros("hour").alias("hour"), "records", "p50", "p90", "p99", "max_delay")
        .collect()
    }
    delays = defaultdict(list)
    decoded = inputs.decoded_topic(spark, root).where(F.col("timestamp").isNotNull())
    for r in decoded.select(
        F.unix_micros("timestamp").alias("ts"), F.unix_micros("arrived_at").alias("arr")
    ).toLocalIterator():
        hour = r["ts"] - r["ts"] % 3_600_000_000
        delays[hour].append((r["arr"] - r["ts"]) / 1_000_000)
    assert set(got) == set(delays)
    for hour, values in delays.items():
        values.sort()
        n = len(values)
        row = got[hour]
        assert row["records"] == n
        assert math.isclose(row["max_delay"], values[-1], abs_tol=1e-6)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = max(1, math.ceil(q * n - 0.01 * n))
            hi = min(n, math.floor(q * n + 0.01 * n))
            ranks = range(lo, hi + 1)
            if not ranks:
                # No rank lies within 1% of q*n in a tiny hour: the nearest rank is best.
                ranks = [min(n, max(1, math.floor(q * n + 0.5)))]
            allowed = {values[k - 1] for k in ranks}
            assert any(math.isclose(row[name], v, abs_tol=1e-6) for v in allowed), (hour, name)
