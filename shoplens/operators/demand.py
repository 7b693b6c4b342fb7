"""How many units of each product will sell soon."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.timeutil import midnight

#: Length of a window in days, and how many past windows are forecast too.
WINDOW_DAYS, PAST_WINDOWS = 30, 12
#: Weight of a window's sales relative to those of the window after it.
FADING = 0.9


def demand_forecast(products: DataFrame, items: DataFrame, as_of) -> DataFrame:
    """Units that each product will sell in the 30 days from ``as_of``, and the
    same forecast for twelve windows before it, beside what was sold.

    Most products sell rarely, so their last 30 days say little.  What is steady is
    a product's share of all sales, which is taken from its whole past with older
    windows fading, and how much the shop sells, which is taken from the last
    window.  Only sales before a window enter its forecast."""
    today = dt.date.fromisoformat(str(as_of))
    age = F.floor((F.unix_micros(midnight(today)) - F.unix_micros("created_at") - 1) / (WINDOW_DAYS * 86_400_000_000))
    sold = items.filter(F.col("created_at") < midnight(today)).groupBy("product_id", age.cast("int").alias("_age")).agg(
        F.count(F.lit(1)).alias("_n"))
    # Window w begins w windows before today; sales of age w lie just before it.
    windows = F.explode(F.sequence(F.lit(0), F.least(F.col("_age") + 1, F.lit(PAST_WINDOWS)))).alias("_window")
    behind = F.col("_age") - F.col("_window")
    figures = sold.select("product_id", "_age", "_n", windows).groupBy("product_id", "_window").agg(
        F.sum(F.when(behind >= 0, F.col("_n") * F.pow(F.lit(FADING), behind))).alias("_past"),
        F.sum(F.when(behind == 0, F.col("_n"))).alias("_recent"), F.sum(F.when(behind == -1, F.col("_n"))).alias("_actual"))
    shop = figures.groupBy("_window").agg(F.sum("_past").alias("_shop_past"), F.sum("_recent").alias("_shop_recent"))
    grid = products.filter(F.col("product_id").isNotNull()).select("product_id").distinct().withColumn(
        "_window", F.explode(F.sequence(F.lit(0), F.lit(PAST_WINDOWS))))
    share = F.try_divide(F.col("_past"), F.col("_shop_past"))
    zero = F.lit(0).cast("long")
    return grid.join(figures, ["product_id", "_window"], "left").join(shop, "_window", "left").select(
        "product_id", F.date_sub(F.lit(today), F.col("_window") * WINDOW_DAYS).alias("window_start"),
        F.coalesce(share * F.col("_shop_recent"), F.lit(0.0)).alias("forecast_units"),
        F.coalesce("_recent", zero).alias("recent_units"),
        F.when(F.col("_window") > 0, F.coalesce("_actual", zero)).alias("actual_units"))
