"""Cart reminders: issued as the clock passes, withdrawn by late events, and the
same after any order of arrival, stops and repeats.  All small rows are made up."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from shoplens.plans.insight_sql import CART_REMINDERS_SQL
from shoplens.streaming.reminders import stream_cart_reminders
from tests.builders import raw, ts
from tests.compare import assert_same_rows


def _event(id: int, user: int | None, day: str, clock: str, kind: str) -> dict:
    return {"id": id, "user_id": user, "created_at": ts(day, clock), "event_type": kind}


def test_reminders_follow_the_clock(spark, tmp_path):
    inbox, state = str(tmp_path / "web_events.parquet"), str(tmp_path / "state")

    def after(*events: dict) -> set[int]:
        raw(spark, "web_events", list(events)).coalesce(1).write.mode("append").parquet(inbox)
        return {r.event_id for r in stream_cart_reminders(spark, inbox, state).collect()}

    left = _event(1, 7, "03-01", "10:00:00", "cart")
    assert after(left, _event(2, 8, "03-01", "11:00:00", "cart"), _event(3, 8, "03-02", "09:59:59", "home")) == set()
    # An anonymous visitor moves the clock to the very moment the first is due.
    assert after(left, _event(4, None, "03-02", "10:00:00", "cart")) == {1}
    assert after(_event(5, None, "03-09", "10:00:00", "home")) == {1, 2}
    # Late: a purchase just in time, and one a second too late.
    assert after(_event(6, 7, "03-02", "10:00:00", "purchase"), _event(7, 8, "03-02", "11:00:01", "purchase")) == {2}
    # A late cart takes the place of the one before it.
    assert after(_event(8, 8, "03-01", "12:00:00", "cart"), {"id": 9, "user_id": 7, "event_type": "cart"}) == set()
    assert after(_event(10, 8, "02-20", "12:00:00", "cart")) == {10}
    notices = spark.read.parquet(f"{state}/notices").orderBy("batch_id").select("event_id", "change")
    assert [tuple(r) for r in notices.collect()] == [(1, 1), (2, 1), (1, -1), (2, -1), (10, 1)]


def test_any_arrival_order_and_a_repeated_batch(spark, odd, tmp_path):
    inbox, state = str(tmp_path / "web_events.parquet"), str(tmp_path / "state")
    events = spark.read.parquet(f"{odd}/web_events.parquet")
    part = F.pmod(F.xxhash64("id", "browser"), F.lit(3))
    for n in range(3):
        events.filter(part == n).coalesce(1).write.mode("append").parquet(inbox)
        stream_cart_reminders(spark, inbox, state)
    # As if the job had stopped before it noted that the last batch was done.
    commits = Path(state, "checkpoint", "commits")
    for name in ("2", ".2.crc"):
        (commits / name).unlink()
    assert_same_rows(stream_cart_reminders(spark, inbox, state), odd, CART_REMINDERS_SQL)
