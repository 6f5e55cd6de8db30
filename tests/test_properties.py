"""Properties that tie the jobs together, and decoding of generated payloads."""

import json

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from test_decode import decode_rows, python_decode
from towerflow.plans import stream_queries as S
from towerflow.plans import topic_queries as Q


def test_families_add_up_per_window(spark, data_dir):
    metrics = Q.metrics_5m(spark, f"{data_dir}/sf0.01")
    totals = metrics.groupBy("timestamp").pivot("type").agg(F.sum("value"))
    bad = totals.where(
        ~F.col("antenna_bytes_total").eqNullSafe(F.col("user_bytes_total"))
        | ~F.col("user_bytes_total").eqNullSafe(F.col("app_bytes_total"))
    )
    assert bad.count() == 0


def test_closed_stream_windows_equal_batch_windows(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    streamed = S.stream_metrics_5m(spark, root)
    batch = Q.metrics_5m(spark, root)
    # Every streamed row is the batch row of the same window, family and id.
    assert streamed.exceptAll(batch).count() == 0
    # Only the last windows (within a minute of the newest event) are held back.
    held_back = batch.exceptAll(streamed)
    assert held_back.count() == batch.count() - streamed.count()
    newest_start = batch.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    six_minutes = 6 * 60 * 1_000_000
    assert held_back.where(F.unix_micros("timestamp") < F.lit(newest_start - six_minutes)).count() == 0


# Generated payloads (made up for the test): field values of every JSON type,
# sometimes missing, sometimes under a misspelt key, sometimes cut short.
SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=12),
    st.sampled_from(["2026-03-15T04:05:02Z", "2026-03-15T04:05:02+02:00", "2026-03-15 04:05:02", "1773533407"]),
)
FIELDS = ["timestamp", "timestmap", "id", "antenna_id", "app", "bytes", "extra"]


@st.composite
def payloads(draw):
    obj = draw(st.dictionaries(st.sampled_from(FIELDS), SCALARS, max_size=7))
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()))
    cut = draw(st.one_of(st.none(), st.integers(min_value=0, max_value=len(text))))
    return text if cut is None else text[:cut]


@settings(
    max_examples=5,
    deadline=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(st.lists(payloads(), min_size=50, max_size=50))
def test_generated_payloads_decode_like_python(spark, batch):
    got = decode_rows(spark, batch)
    for payload, row in zip(batch, got):
        want = python_decode(payload.encode("utf-8"))
        # Python renders floats differently from JSON text; compare those fields loosely.
        for g, w in zip(row, want):
            if isinstance(w, str) and isinstance(g, str) and g != w:
                assert float(g) == float(w), payload
            else:
                assert g == w, payload
