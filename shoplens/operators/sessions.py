"""Web sessions: inactivity sessionization and per-session funnel metrics.

Sessionization is a per-user ordered scan, which a plain
``Window.partitionBy("user_id")`` would run in one task per user.  A crawler
account or the anonymous (NULL user) traffic can hold a large share of all
events, so that task would not finish at scale.  ``sessionize`` instead cuts
each user's timeline into buckets no wider than the session gap, so a
session can never break inside a bucket:

* a map-side aggregate summarises each (user, bucket) in one row (first and
  last time, row count);
* a window over those summaries, per user in bucket order, decides whether
  each bucket's first event opens a session and how many sessions the
  user's earlier buckets opened (at most one row per user and bucket, so
  even the heaviest user's window is small);
* the events, ordered only inside their (user, bucket) partition, are
  joined to their bucket's summary on the same partitioning.

Events without a time sort first and each opens a session; they are spread
over buckets by id range so that they are never gathered into one task
either.  The result is identical to the single-window definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numeric import (
    micros_to_dollars,
    r2,
    sum_micros,
)
from shoplens.functions.timeutil import elapsed_micros, utc_date, whole_minutes

#: A gap opens a new session when its whole minutes exceed this many.
SESSION_GAP_MINUTES = 30

#: Events without a time are bucketed by id, this many ids per bucket.
UNTIMED_IDS_PER_BUCKET = 1 << 16

_MIN_LONG = -(2 ** 63)
# Buckets of untimed events sit far below every time bucket, in id order.
_UNTIMED_BASE = -(2 ** 62)

SESSIONIZED_COLUMNS = [
    "session_id", "user_id", "user_session_number", "event_id", "event_time",
    "event_type", "uri", "traffic_source", "browser", "state", "city", "is_new_session",
]


def _opens(prev_time: F.Column, time: F.Column, gap_micros: int) -> F.Column:
    """1 when an event opens a session given its predecessor's time."""
    return F.when(
        prev_time.isNull() | time.isNull() | (elapsed_micros(prev_time, time) >= gap_micros), 1
    ).otherwise(0)


def sessionize(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES,
               bucket_seconds: int | None = None) -> DataFrame:
    """Label every staged web event with its inactivity session.

    Per user (all anonymous events together form one user) in
    (created_at, id) order, NULL times first, an event opens a session when
    it has no predecessor, either time is NULL, or the gap truncated to whole
    minutes exceeds ``gap_minutes`` (so 30:59 continues and 31:00 splits).
    ``user_session_number`` counts openings from 1; ``session_id`` is
    ``<user_id>-<number>`` and NULL for anonymous events.  The site's own
    session id and sequence number are ignored.

    ``bucket_seconds`` (default: the gap) must not exceed the gap plus one
    minute, so that no session break falls inside a bucket.
    """
    gap_micros = (gap_minutes + 1) * 60_000_000
    bucket_micros = (bucket_seconds or gap_minutes * 60) * 1_000_000
    if bucket_micros > gap_micros:
        raise ValueError("bucket_seconds must not exceed the session gap plus one minute")
    ev = events.select(
        F.col("user_id"),
        F.col("id").alias("event_id"),
        F.col("created_at").alias("event_time"),
        "event_type", "uri", "traffic_source", "browser", "state", "city",
    ).withColumns({
        # Non-NULL partition keys, so that the correction join is a plain
        # equi-join on the same hash partitioning as the ordered window.
        "_ukey": F.coalesce(F.col("user_id"), F.lit(_MIN_LONG)),
        "_anon": F.col("user_id").isNull(),
        "_bucket": F.when(
            F.col("event_time").isNull(),
            F.lit(_UNTIMED_BASE) + F.floor(F.col("event_id") / float(UNTIMED_IDS_PER_BUCKET)).cast("long"),
        ).otherwise(F.floor(F.unix_micros("event_time") / float(bucket_micros)).cast("long")),
    })
    keys = ["_ukey", "_anon", "_bucket"]

    summary = ev.groupBy(*keys).agg(
        F.min("event_time").alias("_first_time"),
        F.max("event_time").alias("_last_time"),
        F.count(F.lit(1)).alias("_rows"),
    )
    per_user = Window.partitionBy("_ukey", "_anon").orderBy("_bucket")
    untimed = F.col("_first_time").isNull()
    summary = summary.withColumns({
        "_first_opens": F.when(F.row_number().over(per_user) == 1, 1).otherwise(
            _opens(F.lag("_last_time").over(per_user), F.col("_first_time"), gap_micros)),
        # Untimed events each open a session; timed buckets hold no break.
        "_inner_opens": F.when(untimed, F.col("_rows") - 1).otherwise(0),
    }).withColumn(
        "_offset",
        F.coalesce(
            F.sum(F.col("_first_opens") + F.col("_inner_opens")).over(
                per_user.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("long")),
    ).select(*keys, "_first_opens", "_offset", untimed.alias("_untimed"))

    in_bucket = Window.partitionBy(*keys).orderBy("event_time", "event_id")
    positioned = ev.withColumn("_pos", F.row_number().over(in_bucket))
    labelled = positioned.join(summary, keys)
    number = F.col("_offset") + F.when(F.col("_untimed"), F.col("_pos")).otherwise(F.col("_first_opens"))
    is_new = (F.when(F.col("_untimed"), 1)
              .when(F.col("_pos") == 1, F.col("_first_opens"))
              .otherwise(0))
    return labelled.select(
        F.concat(F.col("user_id").cast("string"), F.lit("-"), number.cast("string")).alias("session_id"),
        "user_id",
        number.cast("long").alias("user_session_number"),
        "event_id", "event_time", "event_type", "uri", "traffic_source", "browser", "state", "city",
        is_new.cast("int").alias("is_new_session"),
    )


def session_key(sessions: DataFrame) -> DataFrame:
    """Add ``_snum``: the session number for signed-in users, NULL for the
    anonymous user, so that (user_id, _snum) identifies a session the way
    ``session_id`` does but hashes as two longs."""
    return sessions.withColumn(
        "_snum", F.when(F.col("user_id").isNotNull(), F.col("user_session_number")))


def session_id_of(user_id: F.Column, snum: F.Column) -> F.Column:
    return F.concat(user_id.cast("string"), F.lit("-"), snum.cast("string"))


def user_day_items(items: DataFrame) -> DataFrame:
    """Per (user, UTC day): distinct orders and item revenue, any status.

    The shared "same-day revenue" table: sessions and attribution groups join
    it one-to-one on (user, day) instead of fanning out to every item.
    ``_revenue_micros`` is NULL when no item of the day has a price.
    """
    return (
        items.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", utc_date("created_at").alias("_day"))
        .agg(
            F.count_distinct("order_id").alias("_orders"),
            sum_micros("sale_price").alias("_revenue_micros"),
        )
    )


def _first_by_time(value: str) -> F.Column:
    """First non-NULL value by (event_time, event_id); NULL times first."""
    order = F.struct("event_time", "event_id")
    return F.min_by(value, F.when(F.col(value).isNotNull(), order))


def _rate(num: str, den: str) -> F.Column:
    return F.when(F.col(den) == 0, F.lit(0.0)).otherwise(r2(F.col(num) / F.col(den) * 100.0))


def session_metrics(sessions: DataFrame, items: DataFrame) -> DataFrame:
    """Funnel, engagement and same-day revenue for every session.

    One row per session; all anonymous events form one row.  Revenue and
    orders are the user's items (any status) on the UTC day the session
    started, whether or not the session purchased.
    """
    keyed = session_key(sessions)
    order = F.struct("event_time", "event_id")
    per_session = keyed.groupBy("user_id", "_snum").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("event_type").alias("unique_event_types"),
        _first_by_time("traffic_source").alias("traffic_source"),
        _first_by_time("browser").alias("browser"),
        _first_by_time("state").alias("state"),
        _first_by_time("city").alias("city"),
        F.count_if(F.col("event_type") == "home").alias("home_views"),
        F.count_if(F.col("event_type") == "product").alias("product_views"),
        F.count_if(F.col("event_type") == "cart").alias("cart_adds"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.min_by("uri", order).alias("landing_page"),
        F.max_by("uri", order).alias("exit_page"),
    ).withColumn("_day", utc_date("session_start"))

    with_revenue = per_session.join(user_day_items(items), ["user_id", "_day"], "left")
    duration = whole_minutes("session_start", "session_end")
    revenue = micros_to_dollars("_revenue_micros")
    return with_revenue.select(
        session_id_of(F.col("user_id"), F.col("_snum")).alias("session_id"),
        "user_id", "session_start", "session_end",
        duration.alias("session_duration_minutes"),
        "total_events", "unique_event_types",
        "traffic_source", "browser", "state", "city",
        "home_views", "product_views", "cart_adds", "purchases",
        "landing_page", "exit_page",
        F.coalesce("_orders", F.lit(0).cast("long")).alias("orders_placed"),
        revenue.alias("session_revenue"),
        _rate("cart_adds", "product_views").alias("add_to_cart_rate"),
        _rate("purchases", "cart_adds").alias("cart_to_purchase_rate"),
        _rate("purchases", "product_views").alias("overall_conversion_rate"),
        F.when(duration == 0, F.col("total_events").cast("double"))
        .otherwise(r2(F.col("total_events") / duration)).alias("events_per_minute"),
        F.coalesce(revenue > 0, F.lit(False)).alias("is_converting_session"),
    )


__all__ = [
    "SESSIONIZED_COLUMNS",
    "SESSION_GAP_MINUTES",
    "session_id_of",
    "session_key",
    "session_metrics",
    "sessionize",
    "user_day_items",
]
