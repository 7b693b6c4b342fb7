"""Customer value: acquisition channels, profiles, RFM segments and cohorts.

Items are always reduced per user (or per user and month) before they meet
the users table, so a heavy buyer costs one row in every join and the
aggregations combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numeric import micros_to_dollars, money_sum, r2, sum_micros
from shoplens.functions.timeutil import utc_date
from shoplens.operators.ranking import exact_ntile
from shoplens.session import shared_dir

PROFILE_COLUMNS = [
    "user_id", "first_name", "last_name", "email", "country", "traffic_source",
    "customer_since", "total_orders", "lifetime_value", "first_order_date",
    "last_order_date", "days_since_last_order", "customer_status",
]

#: Recency thresholds in days: up to ACTIVE_DAYS is Active, up to AT_RISK_DAYS At Risk.
ACTIVE_DAYS, AT_RISK_DAYS = 30, 90


def _user_item_totals(items: DataFrame) -> DataFrame:
    """Per user: distinct orders, item revenue (micro-dollars), first and last
    item time.  Any status counts."""
    return (
        items.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_distinct("order_id").alias("_orders"),
            sum_micros("sale_price").alias("_ltv_micros"),
            F.min("created_at").alias("_first"),
            F.max("created_at").alias("_last"),
            F.lit(True).alias("_bought"),
        )
    )


def user_acquisition(users: DataFrame, items: DataFrame) -> DataFrame:
    """Conversion and lifetime value per acquisition channel.

    Every users row counts (a repeated row counts twice in the value sums),
    users without items count as not converted, and a channel without buyers
    has NULL value figures.
    """
    user_rows = users.groupBy("user_id", "traffic_source").agg(F.count(F.lit(1)).alias("_copies"))
    totals = _user_item_totals(items).select("user_id", "_ltv_micros", "_bought")
    joined = user_rows.join(totals, "user_id", "left")
    per_source = joined.groupBy("traffic_source").agg(
        F.count("user_id").alias("total_users"),
        F.count_if(F.col("_bought")).alias("converted_users"),
        F.sum(F.col("_ltv_micros") * F.col("_copies")).alias("_ltv"),
        F.sum(F.when(F.col("_ltv_micros").isNotNull(), F.col("_copies"))).alias("_valued_rows"),
    )
    total_ltv = micros_to_dollars("_ltv")
    return per_source.select(
        "traffic_source", "total_users", "converted_users",
        r2(F.col("converted_users") / F.col("total_users") * 100.0).alias("conversion_rate"),
        total_ltv.alias("total_ltv"),
        r2(total_ltv / F.col("_valued_rows")).alias("avg_ltv"),
        r2(total_ltv / F.col("total_users")).alias("ltv_per_user"),
    )


def customer_profiles(users: DataFrame, items: DataFrame, as_of) -> DataFrame:
    """One profile per distinct user row: orders, lifetime value, first and
    last item times, recency in calendar days to ``as_of`` and churn status.

    Exact repeated user rows merge into one profile; as a one-to-many join
    would, their lifetime value is multiplied by the number of copies.  Items
    dated after ``as_of`` are kept and give a negative recency.
    """
    as_of_day = F.lit(str(as_of)).cast("date")
    distinct_users = users.groupBy(
        "user_id", "first_name", "last_name", "email", "country", "traffic_source",
        F.col("created_at").alias("customer_since"),
    ).agg(F.count(F.lit(1)).alias("_copies"))
    joined = distinct_users.join(_user_item_totals(items), "user_id", "left")
    days = F.datediff(as_of_day, utc_date("_last")).cast("long")
    return joined.select(
        "user_id", "first_name", "last_name", "email", "country", "traffic_source", "customer_since",
        F.coalesce("_orders", F.lit(0).cast("long")).alias("total_orders"),
        micros_to_dollars(F.col("_ltv_micros") * F.col("_copies")).alias("lifetime_value"),
        F.col("_first").alias("first_order_date"),
        F.col("_last").alias("last_order_date"),
        days.alias("days_since_last_order"),
        F.when(days.isNull(), "Never Purchased")
        .when(days <= ACTIVE_DAYS, "Active")
        .when(days <= AT_RISK_DAYS, "At Risk")
        .otherwise("Churned").alias("customer_status"),
    )


# Segment rules: (segment, r range, f range, m range), each range an inclusive
# (lowest, highest) score.  The first matching rule names the segment.
_CHAMPIONS = ("Champions", (4, 5), (4, 5), (4, 5))
_LOYAL = ("Loyal Customers", (3, 5), (3, 5), (3, 5))
_NEW = ("New Customers", (4, 5), (1, 2), (1, 2))
_POTENTIAL = ("Potential Loyalists", (3, 5), (1, 3), (1, 3))
_AT_RISK = ("At Risk", (1, 2), (3, 5), (3, 5))
_CANT_LOSE = ("Cant Lose Them", (1, 2), (4, 5), (4, 5))
_HIBERNATING = ("Hibernating High Value", (1, 2), (1, 2), (3, 5))
_FALLBACK_SEGMENT = "Lost"

#: Rule order of the established segmentation, where 'Cant Lose Them' comes after
#: 'At Risk' (which covers it, so it never occurs).
SHIPPED_SEGMENT_RULES = [_CHAMPIONS, _LOYAL, _NEW, _POTENTIAL, _AT_RISK, _CANT_LOSE, _HIBERNATING]
#: Rule order of the corrected segmentation.
BEST_HIGH_SEGMENT_RULES = [_CHAMPIONS, _LOYAL, _NEW, _POTENTIAL, _CANT_LOSE, _AT_RISK, _HIBERNATING]


def _segment(rules) -> F.Column:
    expr = None
    for name, *ranges in rules:
        cond = None
        for col, (lo, hi) in zip(("r_score", "f_score", "m_score"), ranges):
            part = F.col(col).between(lo, hi)
            cond = part if cond is None else cond & part
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(_FALLBACK_SEGMENT)


RFM_COLUMNS = [
    "user_id", "first_name", "last_name", "email", "frequency", "monetary", "recency",
    "r_score", "f_score", "m_score", "rfm_score", "customer_segment",
]


def rfm_scores(profiles: DataFrame, tiles: int = 5) -> DataFrame:
    """Recency, frequency and monetary quintiles of customers with an order.

    Ranks are global and exact: recency ascending, frequency and monetary
    descending (NULL monetary last), ties by ``user_id``.  In this
    established scoring the best customers get tile 1.  The customer set is checkpointed because the
    three rankings each read it twice.
    """
    base = profiles.filter(F.col("total_orders") > 0).select(
        "user_id", "first_name", "last_name", "email",
        F.col("total_orders").alias("frequency"),
        F.col("lifetime_value").alias("monetary"),
        F.col("days_since_last_order").alias("recency"),
    )
    shared_dir(base.sparkSession)
    base = base.checkpoint(eager=True)
    keys = base.select("user_id", "recency", "frequency", "monetary")
    uid = F.col("user_id").asc()
    r = exact_ntile(keys, [F.col("recency").asc(), uid], tiles, "r_score", "user_id")
    f = exact_ntile(keys, [F.col("frequency").desc(), uid], tiles, "f_score", "user_id")
    m = exact_ntile(keys, [F.col("monetary").desc_nulls_last(), uid], tiles, "m_score", "user_id")
    return base.join(r, "user_id").join(f, "user_id").join(m, "user_id")


def rfm_segments(profiles: DataFrame) -> DataFrame:
    """RFM quintiles and named segments in the established scoring.

    Note that this scoring is inverted: tile 1 holds the most recent, most
    frequent and highest-spending customers, while the segment rules read 5
    as best, so the best customers land in 'Lost'.  'Cant Lose Them' is tested
    after 'At Risk' and never occurs.  ``rfm_segments_best_high`` corrects both.
    """
    scored = rfm_scores(profiles)
    return scored.withColumn(
        "rfm_score", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    ).withColumn("customer_segment", _segment(SHIPPED_SEGMENT_RULES)).select(*RFM_COLUMNS)


def rfm_segments_best_high(profiles: DataFrame) -> DataFrame:
    """Corrected RFM: each score becomes 6 minus the established score, so 5 is
    best, and 'Cant Lose Them' is tested before 'At Risk'."""
    scored = rfm_scores(profiles).withColumns({
        "r_score": (6 - F.col("r_score")).cast("int"),
        "f_score": (6 - F.col("f_score")).cast("int"),
        "m_score": (6 - F.col("m_score")).cast("int"),
    })
    return scored.withColumn(
        "rfm_score", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    ).withColumn("customer_segment", _segment(BEST_HIGH_SEGMENT_RULES)).select(*RFM_COLUMNS)


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """How customers moved between the segments of two dates, with their value
    at the later one.  Customers new since then have no earlier segment."""
    moved = after.select("user_id", "monetary", F.col("customer_segment").alias("segment_to")).join(
        before.select("user_id", F.col("customer_segment").alias("segment_from")), "user_id", "left")
    per = moved.groupBy("segment_from", "segment_to").agg(
        F.count(F.lit(1)).alias("customers"), money_sum("monetary").alias("value_to"))
    origin = F.sum("customers").over(Window.partitionBy("segment_from"))
    return per.withColumn("share_pct", r2(F.col("customers") / origin * 100.0))


def _user_months(items: DataFrame) -> DataFrame:
    """Per (user, month of item): item revenue in micro-dollars, plus the
    user's cohort month (month of the earliest item)."""
    months = (
        items.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", F.trunc(utc_date("created_at"), "month").alias("_month"))
        .agg(sum_micros("sale_price").alias("_rev"))
    )
    # At most one row per user and calendar month, so the per-user window is
    # bounded by the calendar even for the heaviest buyer.
    return months.withColumn("cohort_month", F.min("_month").over(Window.partitionBy("user_id"))) \
        .withColumn("months_since_first_purchase",
                    F.months_between("_month", "cohort_month").cast("long"))


def _cohort_cells(user_months: DataFrame, extra_keys: list[str]) -> DataFrame:
    keys = [*extra_keys, "cohort_month", "months_since_first_purchase"]
    cells = user_months.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("customers_active"),
        F.sum("_rev").alias("_rev"),
    )
    cohort = Window.partitionBy(*extra_keys, "cohort_month")
    cells = cells.withColumn(
        "cohort_size",
        F.max(F.when(F.col("months_since_first_purchase") == 0, F.col("customers_active"))).over(cohort))
    revenue = micros_to_dollars("_rev")
    return cells.select(
        *keys, "customers_active", "cohort_size",
        r2(F.col("customers_active") * 100.0 / F.col("cohort_size")).alias("retention_rate"),
        revenue.alias("revenue"),
        r2(revenue / F.col("customers_active")).alias("avg_order_value"),
    )


def cohort_retention(items: DataFrame) -> DataFrame:
    """Monthly first-purchase cohorts: active customers, retention and revenue
    by calendar months since the cohort month.  Offsets without activity are
    absent; ``avg_order_value`` is revenue per active customer."""
    return _cohort_cells(_user_months(items), [])


def cohort_retention_by_channel(items: DataFrame, users: DataFrame) -> DataFrame:
    """``cohort_retention`` split by the customer's acquisition source (NULL
    when the user is unknown or has no source)."""
    sources = users.select("user_id", "traffic_source").distinct()
    months = _user_months(items).join(sources, "user_id", "left")
    return _cohort_cells(months, ["traffic_source"])


__all__ = [
    "PROFILE_COLUMNS",
    "RFM_COLUMNS",
    "cohort_retention",
    "cohort_retention_by_channel",
    "customer_profiles",
    "rfm_scores",
    "rfm_segments",
    "rfm_segments_best_high",
    "user_acquisition",
]
