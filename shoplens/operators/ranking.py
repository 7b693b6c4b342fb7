"""Exact global quantile tiles without a single-partition window.

``F.ntile(n).over(Window.orderBy(...))`` moves every row into one task.  Here
the rows are range-partitioned on the sort key (Spark samples the key to pick
balanced, ordered ranges), sorted inside each range, numbered by position,
and the position is offset by the row counts of all earlier ranges.  The
per-range counts form a table with one row per range, so broadcasting it is
bounded by the number of ranges chosen here.  Ties in the sort key must be
broken by a unique column for the result to be deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numeric import tile_of_rank
from shoplens.session import run_folder

_POSITION_BITS = 33  # monotonically_increasing_id puts the row index in the low 33 bits


def _range_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    configured = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(configured))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "_rank0",
                partitions: int | None = None) -> DataFrame:
    """Add the zero-based position of each row in ``order`` and the row total.

    Every evaluation of a range partitioning samples its own range borders, so
    the numbered rows are written once to the shared folder; counting the
    ranges and placing the rows then agree on them.  Pass only the columns that
    the ranking needs.
    """
    spark = df.sparkSession
    ranges = _range_count(df, partitions)
    ranked = (
        df.repartitionByRange(ranges, *order)
        .sortWithinPartitions(*order)
        .withColumns({
            "_range": F.spark_partition_id(),
            "_pos": F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1),
        })
    )
    path = run_folder(spark, "ranked")
    ranked.write.parquet(path)
    ranked = spark.read.schema(ranked.schema).parquet(path)
    counts = ranked.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    in_order = Window.orderBy("_range")
    offsets = counts.select(
        "_range",
        F.coalesce(
            F.sum("_n").over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("long")).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    return (
        ranked.join(F.broadcast(offsets), "_range")
        .withColumn(rank_col, F.col("_offset") + F.col("_pos"))
        .drop("_range", "_pos", "_offset")
    )


def exact_ntile(df: DataFrame, order: list[Column], tiles: int, name: str,
                key: str, partitions: int | None = None) -> DataFrame:
    """(key, tile) for every row of ``df``: SQL ``NTILE(tiles)`` over ``order``.

    ``order`` must end with the unique ``key`` column so ties are broken.
    """
    ranked = global_rank(df, order, partitions=partitions)
    return ranked.select(key, tile_of_rank("_rank0", "_total", tiles).alias(name))


__all__ = ["exact_ntile", "global_rank"]
