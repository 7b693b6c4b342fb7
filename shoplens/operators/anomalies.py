"""Days on which the shop did unusually well or badly, and what ad spend brings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numeric import micros_to_dollars, sum_micros
from shoplens.functions.timeutil import utc_date

#: Days on either side of a date that make up its trend, and how many times the
#: usual distance from the expected value is unusual.
SIDE_DAYS, UNUSUAL = 14, 5


def _median(values: Column) -> Column:
    ordered = F.array_sort(values)
    size = F.size(ordered)
    lower, upper = (F.element_at(ordered, F.floor((size + k) / 2).cast("int")) for k in (1, 2))
    return (lower + upper) / 2


def unusual_days(pnl: DataFrame, events: DataFrame) -> DataFrame:
    """Revenue, orders and web events of every calendar day against what its
    weekday and the trend suggest.

    Trend, weekday effect and spread are medians, so the unusual days themselves
    hardly move them.  All windows run over one row per measure and day."""
    visits = events.filter(F.col("created_at").isNotNull()).groupBy(utc_date("created_at").alias("date")).agg(F.count("*").cast("double").alias("events"))
    days = pnl.filter(F.col("date").isNotNull()).select("date", F.col("total_revenue").alias("revenue"), F.col("total_orders").cast("double").alias("orders")).join(
        visits, "date", "full")
    whole = Window.partitionBy(F.lit(0)).orderBy("date")
    upto = F.coalesce(F.date_sub(F.lead("date").over(whole), 1), F.col("date"))
    calendar = days.withColumn("_to", upto).withColumn("_day", F.explode(F.sequence("date", "_to")))
    value = {m: F.when(F.col("_day") == F.col("date"), F.coalesce(m, F.lit(0.0))).otherwise(0.0) for m in ("revenue", "orders", "events")}
    rows = calendar.select(F.col("_day").alias("date"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), v.alias("value")) for m, v in value.items()])).alias("_m")).select("_m.measure", "date", "_m.value")
    near = Window.partitionBy("measure").orderBy("date").rowsBetween(-SIDE_DAYS, SIDE_DAYS)
    weekday = Window.partitionBy("measure", F.dayofweek("date"))
    rows = rows.withColumn("_trend", _median(F.collect_list("value").over(near)))
    rows = rows.withColumn("expected", F.col("_trend") + _median(F.collect_list(F.col("value") - F.col("_trend")).over(weekday)))
    off = F.abs(F.col("value") - F.col("expected"))
    rows = rows.withColumn("spread", _median(F.collect_list(off).over(near)))
    return rows.select("measure", "date", "value", "expected", "spread", ((F.col("spread") > 0) & (off > UNUSUAL * F.col("spread"))).alias("is_unusual"))


def least_squares(days: pd.DataFrame, platforms: list[str]) -> pd.DataFrame:
    """Coefficients and standard errors of ``platforms`` for ``revenue``, beside
    constants for each month and weekday."""
    date = pd.to_datetime(days["date"])
    months, weekdays = pd.get_dummies(date.dt.strftime("%Y-%m"), dtype=float), pd.get_dummies(date.dt.weekday, dtype=float)
    spend, others = days[platforms].to_numpy(float), np.hstack([months, weekdays])
    revenue = days["revenue"].to_numpy(float)
    # Dollars in units of their size keep the fit well conditioned.
    scale = np.maximum(np.abs(spend).max(0, initial=0), 1e-9)
    design = np.hstack([spend / scale, others])
    _, sizes, axes = np.linalg.svd(design, full_matrices=False)
    kept = sizes > sizes.max(initial=0) * 1e-7  # less than that is rounding of money
    inverse = (axes[kept].T / sizes[kept] ** 2) @ axes[kept]
    fit = inverse @ (design.T @ revenue)
    free = len(days) - int(kept.sum())
    variance = float(((revenue - design @ fit) ** 2).sum()) / free if free else np.nan
    # A coefficient is determined if no direction that changes nothing moves it.
    span = np.einsum("ij,ij->j", axes[kept], axes[kept])[:len(platforms)]
    known = span > 1 - 1e-6
    error = np.sqrt(np.maximum(np.diag(inverse)[:len(platforms)], 0) * variance) / scale
    return pd.DataFrame({"platform": platforms, "revenue_per_dollar": np.where(known, fit[:len(platforms)] / scale, np.nan),
                         "standard_error": np.where(known, error, np.nan)})


def spend_effect(calendar: DataFrame, spend: DataFrame) -> DataFrame:
    """How much revenue one more dollar of ad spend brings on each platform, at
    equal spend on the others and apart from months and weekdays.

    ``calendar`` has ``total_revenue`` for every ``date``.  NULL where the data do
    not tell; names of platforms differ in more than case and outer blanks."""
    booked = spend.filter(F.col("platform").isNotNull()).groupBy("date", F.lower(F.trim("platform")).alias("platform")).agg(sum_micros("spend").alias("_micros"))
    totals = booked.groupBy("platform").agg(micros_to_dollars(F.sum("_micros")).alias("total_spend"))
    per_day = booked.groupBy("date").agg(F.map_from_entries(F.collect_list(F.struct("platform", micros_to_dollars("_micros")))).alias("spend"))

    def fit(days: pd.DataFrame) -> pd.DataFrame:
        by_day = pd.DataFrame([dict(s) if s is not None else {} for s in days["spend"]], index=days.index).fillna(0.0)
        names = sorted(by_day.columns)
        return least_squares(by_day.assign(date=days["date"], revenue=days["revenue"]), names)

    # One row for each day of the calendar.
    fitted = calendar.select("date", F.col("total_revenue").alias("revenue")).join(per_day, "date", "left").groupBy().applyInPandas(
        fit, "platform string, revenue_per_dollar double, standard_error double")
    return totals.join(fitted, "platform", "left").select(
        "platform", "total_spend", *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("revenue_per_dollar", "standard_error")])
