"""Approximate distinct counts and quantiles for dashboards at scale.

Exact distinct counts shuffle every distinct (group, value) pair; HLL
sketches (Apache DataSketches, ``hll_sketch_agg``) merge map-side in a few
kilobytes per group instead.  The sketch keeps an exact list of hashes while
a group has few values, so small groups are counted exactly, and switches to
HLL registers (relative standard error 1.04 / sqrt(2^lgK)) for large ones.
Quantiles use Spark's Greenwald-Khanna based ``percentile_approx``, which
returns actual values of the column with a rank error of at most
``1 / accuracy`` of the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.timeutil import utc_date

#: log2 of the HLL sketch's register count: 2^14 registers give a relative
#: standard error of about 0.8% and take 8 KB per group.
SKETCH_LG_K = 14

#: percentile_approx accuracy; the rank error is at most 1/ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str, lg_k: int = SKETCH_LG_K) -> F.Column:
    """Approximate count of distinct non-NULL values, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def daily_unique_visitors_approx(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per UTC day: exact event count, approximate distinct signed-in users
    and exact anonymous events."""
    return (
        events.filter(F.col("created_at").isNotNull())
        .groupBy(utc_date("created_at").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            approx_distinct("user_id", lg_k).alias("approx_users"),
            F.count_if(F.col("user_id").isNull()).alias("anonymous_events"),
        )
    )


def visitor_summaries(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One small row per UTC day of ``events``: ``date``, ``events`` and a sketch
    of its signed-in ``users``.

    Summaries add up: those of new events, also late ones, are stored beside the
    earlier ones, whose events are not read again."""
    return events.filter(F.col("created_at").isNotNull()).groupBy(utc_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("events"), F.hll_sketch_agg("user_id", lg_k).alias("users"))


def visitors_by_range(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Events and approximate distinct signed-in users of each range of dates
    (``first_date`` to ``last_date``, both included), from stored summaries alone.

    A user seen on several days counts once, as the days' sketches are merged.
    Ranges may overlap; one without events has 0."""
    days = ranges.distinct().withColumn("date", F.explode(F.sequence("first_date", "last_date")))
    zero = F.lit(0).cast("long")
    return days.join(summaries, "date", "left").groupBy("first_date", "last_date").agg(
        F.coalesce(F.sum("events"), zero).alias("events"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), zero).cast("double").alias("approx_users"))


def months_and_years(summaries: DataFrame) -> DataFrame:
    """Every calendar month and year from the first to the last summarised day."""
    bounds = summaries.agg(F.min("date").alias("_lo"), F.max("date").alias("_hi")).filter("_lo is not null")
    spans = None
    for unit, months in (("month", 1), ("year", 12)):
        first = F.explode(F.sequence(F.trunc("_lo", unit), F.trunc("_hi", unit), F.expr(f"INTERVAL {months} MONTH"))).alias("first_date")
        span = bounds.select(first).withColumn("last_date", F.date_sub(F.add_months("first_date", months), 1))
        spans = span if spans is None else spans.union(span)
    return spans


def session_duration_quantiles_approx(metrics: DataFrame,
                                      accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per traffic source: session count and approximate median, 90th and 99th
    percentile session length in whole minutes."""
    q = F.percentile_approx("session_duration_minutes", [0.5, 0.9, 0.99], accuracy)
    return (
        metrics.groupBy("traffic_source")
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
        .select(
            "traffic_source", "sessions",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )


def campaign_reach_approx(attribution: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per (campaign, platform): matched attribution rows (exact) and the
    approximate distinct users and sessions reached."""
    return (
        attribution.filter(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", "platform")
        .agg(
            F.count(F.lit(1)).alias("matched_rows"),
            approx_distinct("user_id", lg_k).alias("approx_users"),
            approx_distinct("session_id", lg_k).alias("approx_sessions"),
        )
    )


__all__ = [
    "approx_distinct",
    "campaign_reach_approx",
    "daily_unique_visitors_approx",
    "session_duration_quantiles_approx",
]
