"""Properties over random small reading sets (values made up by the generator)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assayline.operators.anomalies import flag_anomalies, rolling_means, rolling_means_single_window
from assayline.operators.rollups import hourly_metrics
from tests.builders import clean_frame

T0 = dt.datetime(2026, 5, 4)

reading_rows = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", None]),
        st.integers(min_value=0, max_value=600),          # minutes after T0; some collide
        st.one_of(st.none(), st.floats(min_value=-20, max_value=120, allow_nan=False)),
        st.one_of(st.none(), st.floats(min_value=0, max_value=12, allow_nan=False)),
        st.sampled_from(["running", "error", "idle", "Running", None]),
    ),
    min_size=1, max_size=160,
)


def _frame(spark, rows):
    built = [(m, "S", "X", T0 + dt.timedelta(minutes=t), temp, vib, 1.0, 1, status, None, T0 + dt.timedelta(days=1))
             for m, t, temp, vib, status in rows]
    return clean_frame(spark, built)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=reading_rows, block=st.integers(min_value=61, max_value=90))
def test_rollups_and_baselines_are_consistent(spark, rows, block):
    readings = _frame(spark, rows)
    assert hourly_metrics(readings).agg(F.sum("reading_count")).first()[0] == len(rows)
    valid = readings.where(F.col("temperature_c").isNotNull())
    cols = valid.columns + ["rolling_avg_temp", "rolling_avg_vibration"]
    blocked = rolling_means(valid, 60, block_rows=block, bucket_seconds=1800).select(*cols)
    single = rolling_means_single_window(valid, 60).select(*cols)
    assert blocked.exceptAll(single).count() == 0 and single.exceptAll(blocked).count() == 0
    flagged = flag_anomalies(single)
    mismatched = flagged.where(
        F.col("anomaly_severity") != F.col("is_temp_anomaly").cast("int") + F.col("is_vibration_anomaly").cast("int")
        + F.col("is_error_state").cast("int"))
    assert mismatched.count() == 0
