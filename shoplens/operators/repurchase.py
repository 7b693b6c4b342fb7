"""Whether and when customers buy again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.timeutil import midnight, utc_date

#: Earlier dates, each a horizon apart, whose outcomes are known and learned from.
PAST_DATES = 3
#: Days added to a customer's time since the first purchase, so that one recent
#: purchase does not look like a high rate.
PRIOR_DAYS = 180
#: Customers' worth of the overall share mixed into the share of each band.
PRIOR_CUSTOMERS = 10.0


def repurchase_forecast(items: DataFrame, as_of, horizon: int = 90) -> DataFrame:
    """Probability that each customer with a purchase before ``as_of`` buys in
    the ``horizon`` days from then on, beside what happened.

    Customers are put into bands by their purchase days per day since the first
    purchase.  The probability is the share of the band's customers who bought
    again after earlier dates; only purchases before ``as_of`` enter it."""
    today = dt.date.fromisoformat(str(as_of))
    dates = F.array(*[F.lit(today - dt.timedelta(days=horizon * k)) for k in range(PAST_DATES + 1)])
    bought = items.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull()).select(
        "user_id", utc_date("created_at").alias("_day")).distinct()
    again = (F.col("_day") >= F.col("_date")) & (F.col("_day") < F.date_add("_date", horizon))
    rate = F.col("_days") / (F.date_diff("_date", "_first") + PRIOR_DAYS)
    seen = (
        bought.withColumn("_date", F.explode(dates)).groupBy("user_id", "_date").agg(
            F.count_if(F.col("_day") < F.col("_date")).alias("_days"), F.min("_day").alias("_first"),
            F.max(again).alias("bought_again"))
        .filter("_days > 0").withColumn("_band", F.floor(F.log2(rate) * 2))
    )
    past = seen.filter(F.col("_date") < F.lit(today))
    hit = F.col("bought_again").cast("double")
    overall = F.coalesce(past.agg(F.avg(hit)).scalar(), F.lit(0.5))
    bands = past.groupBy("_band").agg(F.sum(hit).alias("_hits"), F.count(F.lit(1)).alias("_customers"))
    share = (F.coalesce("_hits", F.lit(0.0)) + overall * PRIOR_CUSTOMERS) / (
        F.coalesce("_customers", F.lit(0)) + PRIOR_CUSTOMERS)
    return seen.filter(F.col("_date") == F.lit(today)).join(bands, "_band", "left").select(
        "user_id", share.alias("probability"), "bought_again")


def second_purchase_curve(items: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """How soon new customers buy again, per acquisition source: for each number
    of days after which some did, the share that had bought again by then.

    Customers who have not bought again by ``as_of`` count for as long as they
    have been waiting (the product-limit estimate)."""
    today = F.lit(dt.date.fromisoformat(str(as_of)))
    orders = items.filter(F.col("user_id").isNotNull() & F.col("order_id").isNotNull()).groupBy("user_id", "order_id").agg(
        F.min("created_at").alias("_time")).filter(F.col("_time") < midnight(as_of))
    # One row per user and day, however many orders a user has.
    per_day = orders.groupBy("user_id", utc_date("_time").alias("_day")).agg(F.count(F.lit(1)).alias("_orders"))
    by_day = Window.partitionBy("user_id").orderBy("_day")
    second = F.when(F.col("_orders") > 1, F.col("_day")).otherwise(F.lead("_day").over(by_day))
    waits = per_day.withColumns({"_nth": F.row_number().over(by_day), "_second": second}).filter("_nth = 1").select(
        "user_id", F.date_diff(F.coalesce("_second", today), "_day").cast("long").alias("days"), F.col("_second").isNotNull().alias("_again"))
    sources = users.groupBy("user_id").agg(F.min("traffic_source").alias("traffic_source"))
    counts = waits.join(sources, "user_id", "left").groupBy("traffic_source", "days").agg(
        F.count(F.lit(1)).alias("_waited"), F.count_if("_again").alias("returned"))
    source = Window.partitionBy("traffic_source")
    at_risk = F.sum("_waited").over(source.orderBy(F.desc("days")))
    still = F.product(1 - F.col("returned") / F.col("at_risk")).over(source.orderBy("days"))
    return counts.withColumn("at_risk", at_risk).withColumn("returned_share", 1 - still).filter("returned > 0").select(
        "traffic_source", "days", "at_risk", "returned", "returned_share")
