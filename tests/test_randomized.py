"""Randomized inputs against brute-force definitions: the bucketed
sessionization against one ordered window per user, and the distributed
quintiles against Spark's NTILE window.  The generated rows are made up for
the tests."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.operators import sessions
from shoplens.operators.ranking import exact_ntile
from tests.builders import staged
from tests.compare import rows_equal

BASE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
# Gaps around the session boundary, in seconds: 30:59 continues, 31:00 splits.
GAPS = st.sampled_from([0, 1, 59, 1799, 1859, 1860, 1861, 3600, 86_399, 86_400])


@st.composite
def event_rows(draw):
    rows = []
    next_id = 0
    for user in draw(st.lists(st.sampled_from([None, 1, 2, 3]), min_size=1, max_size=4, unique=True)):
        t = BASE + dt.timedelta(seconds=draw(st.integers(0, 5000)))
        for _ in range(draw(st.integers(1, 12))):
            next_id += draw(st.integers(1, 3))
            t = t + dt.timedelta(seconds=draw(GAPS))
            untimed = draw(st.integers(0, 9)) == 0
            row = {"id": next_id, "user_id": user, "created_at": None if untimed else t, "uri": f"/{next_id}"}
            rows.append(row)
            if draw(st.integers(0, 7)) == 0:
                rows.append(dict(row))  # an exact repeated row
    return rows


def single_window(events):
    w = Window.partitionBy("user_id").orderBy(F.col("created_at").asc_nulls_first(), "id")
    prev = F.lag("created_at").over(w)
    opens = F.when(prev.isNull() | F.col("created_at").isNull() |
                   (F.timestamp_diff("MINUTE", prev, F.col("created_at")) > 30), 1).otherwise(0)
    numbered = events.withColumn("f", opens).withColumn(
        "n", F.sum("f").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.select("user_id", F.col("id").alias("event_id"), F.col("n").cast("long").alias("n"),
                           F.col("f").cast("int").alias("f"))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=event_rows())
def test_sessionize_equals_single_window(spark, rows):
    events = staged(spark, "web_events", rows)
    got = sessions.sessionize(events).select(
        "user_id", "event_id", F.col("user_session_number").alias("n"), F.col("is_new_session").alias("f"))
    assert rows_equal(got, single_window(events))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(0, 4)), min_size=1, max_size=40),
       ranges=st.integers(1, 6))
def test_exact_ntile_equals_window_ntile(spark, values, ranges):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "user_id long, v long")
    order = [F.col("v").desc_nulls_last(), F.col("user_id").asc()]
    got = exact_ntile(df, order, 5, "tile", "user_id", partitions=ranges)
    expected = df.select("user_id", F.ntile(5).over(Window.orderBy(*order)).alias("tile"))
    assert rows_equal(got, expected)
