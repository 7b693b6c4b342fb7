"""Publishing and writing results: views, tables, partitioned tables and
incremental partition refreshes.  Tables are Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import run_folder


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result to SQL under ``name`` (session-scoped) and return it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def write_table(df: DataFrame, target: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at ``target`` (``overwrite`` replaces
    earlier content, ``append`` adds to it) and return the table read back."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return df.sparkSession.read.parquet(target)


def _range_partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def write_partitioned(df: DataFrame, target: str, date_col: str, cluster_cols: list[str],
                      partitions: int | None = None) -> DataFrame:
    """Write ``df`` partitioned by ``date_col`` with rows clustered by
    ``cluster_cols`` inside each date, replacing the table.

    Rows are range-partitioned on (date, cluster columns), so each write task
    covers a contiguous slice of dates and keys: files are few per date, a
    busy date is split over several tasks instead of one, and each file is
    sorted by the cluster columns, which keeps Parquet min/max statistics
    tight for key filters.
    """
    order = [F.col(date_col), *[F.col(c) for c in cluster_cols]]
    laid_out = (
        df.repartitionByRange(_range_partitions(df, partitions), *order)
        .sortWithinPartitions(*order)
    )
    (laid_out.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(date_col).parquet(target))
    return df.sparkSession.read.parquet(target)


def refresh_partitions(df: DataFrame, target: str, date_col: str, since,
                       existing_dates: list | None = None) -> DataFrame:
    """Replace the date partitions of ``target`` on or after ``since`` with
    the rows of ``df`` (which must only hold such dates), leaving older
    partitions untouched.

    Partitions that ``df`` fills are swapped by dynamic partition overwrite.
    A date on or after ``since`` that the table holds but ``df`` no longer
    does is overwritten with no rows, so its stale row disappears.
    ``existing_dates`` lists the table's dates when already known.
    """
    spark = df.sparkSession
    since_day = F.lit(str(since)).cast("date")
    # Computed once: written here, then copied into the table and listed.
    path = run_folder(spark, "refresh")
    df.filter(F.col(date_col) >= since_day).write.parquet(path)
    fresh = spark.read.schema(df.schema).parquet(path)
    (fresh.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col).parquet(target))
    if existing_dates is None:
        stored = spark.read.parquet(target)
        existing_dates = [r[0] for r in stored.filter(F.col(date_col) >= since_day)
                          .select(date_col).distinct().collect()]
    new_dates = {r[0] for r in fresh.select(date_col).distinct().collect()}
    empty = fresh.drop(date_col).limit(0)
    for day in sorted(set(existing_dates) - new_dates):
        empty.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{date_col}={day}")
    return spark.read.parquet(target)


__all__ = ["publish_view", "refresh_partitions", "write_partitioned", "write_table"]


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the cluster's shared folder and read
    it back: later steps then start from files that survive lost executors."""
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
