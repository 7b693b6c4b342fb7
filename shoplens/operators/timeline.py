"""What was so at a moment: values and sums carried along each key's timeline.

A product or user can hold a large share of all rows, so a timeline is never
ordered as a whole.  Rows are ordered within their key and UTC day; what earlier
days add comes from one row per key and day.  Rows without a time come first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.timeutil import utc_date


def _windows(key: str, order: Sequence[Column | str], upto: int) -> tuple:
    within = Window.partitionBy(key, "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    return within, Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)


def _with_earlier(line: DataFrame, days: DataFrame, key: str) -> DataFrame:
    same = line[key].eqNullSafe(days[key]) & line["_day"].eqNullSafe(days["_day"])
    return line.join(days, same, "left").drop(days[key]).drop(days["_day"])


def running_sum(line: DataFrame, key: str, time: str, order: Sequence[Column | str], value: str, name: str) -> DataFrame:
    """``line`` with the sum ``name`` of ``value`` over the key's rows up to each
    one, in order of ``time`` and then ``order``."""
    line = line.withColumn("_day", utc_date(time))
    within, before = _windows(key, [time, *order], 0)
    days = line.groupBy(key, "_day").agg(F.sum(value).alias("_total")).select(
        key, "_day", F.sum("_total").over(before).alias("_earlier"))
    summed = _with_earlier(line.withColumn("_own", F.sum(value).over(within)), days, key)
    return summed.withColumn(name, F.coalesce("_own", F.lit(0)) + F.coalesce("_earlier", F.lit(0))).drop("_day", "_own", "_earlier")


def last_known(line: DataFrame, key: str, time: str, order: Sequence[str], value: str, name: str,
               upto: int = 0) -> DataFrame:
    """``line`` with the last non-NULL ``value`` of the key as ``name``: up to
    each row, in order of ``time`` and then ``order``, or with ``upto`` -1 up to
    the row before it."""
    line = line.withColumn("_day", utc_date(time))
    within, before = _windows(key, [time, *order], upto)
    place = F.struct(time, *order)
    days = line.groupBy(key, "_day").agg(F.max_by(value, F.when(F.col(value).isNotNull(), place)).alias("_last")).select(
        key, "_day", F.last("_last", ignorenulls=True).over(before).alias("_earlier"))
    known = _with_earlier(line.withColumn("_own", F.last(value, ignorenulls=True).over(within)), days, key)
    return known.withColumn(name, F.coalesce("_own", "_earlier")).drop("_day", "_own", "_earlier")
