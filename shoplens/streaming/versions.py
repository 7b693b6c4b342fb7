"""A table of users' rows that a stream changes by adding files.

Every batch adds a version: new rows of the users it touches, and from which
event on these replace the user's older rows.  Reading leaves out what a later
version replaces.  Every sixteenth version holds the whole table, and those
before it are no longer read; a retention rule on the folder may remove them.

A version counts once its record of replaced users is written, and a batch that
runs again reads only the versions before its own, so a stop at any point loses
and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from shoplens.session import shared_dir

#: Columns that name a user, the anonymous one included; neither is NULL.
USER = ["_ukey", "_anon"]
#: Batches from one version with the whole table to the next.
WHOLE_EVERY = 16

_PLACE = "struct<event_time:timestamp,event_id:bigint>"


def user_keys() -> dict[str, Column]:
    return {"_ukey": F.coalesce(F.col("user_id"), F.lit(-(2 ** 63))), "_anon": F.col("user_id").isNull()}


class VersionedTable:
    """Rows of ``schema``, which has a ``user_id``.  ``order`` gives a row's
    place (event time and id) where versions replace part of a user's rows."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, order: Column | None = None):
        self.spark, self.path, self.columns = spark, path, schema.fieldNames()
        self.order = F.lit(None).cast(_PLACE) if order is None else order
        self.schema = StructType([*schema.fields]).add("version", IntegerType())
        shared_dir(spark)
        # An empty version to start from; an existing one (a restart) is kept.
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/rows/version=-1")
        self._marks(False).limit(0).write.mode("ignore").parquet(f"{path}/replaced/version=-1")

    def _marks(self, whole: bool) -> DataFrame:
        """The row that completes a version."""
        return self.spark.range(1).select(F.lit(None).cast("long").alias("_ukey"), F.lit(None).cast("boolean").alias("_anon"),
                                          F.lit(None).cast(_PLACE).alias("since"), F.lit(whole).alias("whole"))

    def read(self, before: int | None = None, users: DataFrame | None = None,
             replaced: DataFrame | None = None) -> DataFrame:
        """The table as of the last version, or the last one before ``before``;
        only rows of ``users``, and without those in ``replaced``, if given."""
        marks = (self.spark.read.schema(f"_ukey long, _anon boolean, since {_PLACE}, whole boolean, version int")
                 .parquet(f"{self.path}/replaced"))
        if before is not None:
            marks = marks.filter(F.col("version") < before)
        first, last = marks.agg(F.max(F.when(F.col("whole"), F.col("version"))), F.max("version")).first()
        first, last = -1 if first is None else first, -1 if last is None else last
        rows = (self.spark.read.schema(self.schema).parquet(f"{self.path}/rows")
                .filter(F.col("version").between(first, last)).withColumns(user_keys()))
        if users is not None:
            rows = rows.join(users.select(*USER), USER, "left_semi")
        later = marks.filter((F.col("version") > first) & F.col("_ukey").isNotNull()).select(*USER, "since", "version")
        if replaced is not None:
            later = later.unionByName(replaced.withColumn("version", F.lit(last + 1)))
        # At most one entry for each version since the last whole one.
        changes = later.groupBy(*USER).agg(F.collect_list(F.struct("version", "since")).alias("_changes"))
        gone = F.exists("_changes", lambda c: (c["version"] > F.col("version")) & F.coalesce(
            self.order >= c["since"], F.lit(True)))
        return (rows.join(changes, USER, "left").filter(~F.coalesce(gone, F.lit(False)))
                .select(*self.columns))

    def add(self, version: int, rows: DataFrame, replaced: DataFrame | None = None) -> None:
        """Add ``rows`` in place of older rows of the users in ``replaced``: all
        of them, or those from the place in its column ``since`` on."""
        rows, whole = rows.select(*self.columns), version % WHOLE_EVERY == WHOLE_EVERY - 1
        done = self._marks(whole)
        if replaced is not None:
            since = F.col("since") if "since" in replaced.columns else F.lit(None).cast(_PLACE)
            replaced = replaced.select(*USER, since.alias("since"))
        if whole:
            rows = self.read(before=version, replaced=replaced).unionByName(rows)
        elif replaced is not None:
            done = done.unionByName(replaced.withColumn("whole", F.lit(False)))
        rows.write.mode("overwrite").parquet(f"{self.path}/rows/version={version}")
        done.write.mode("overwrite").parquet(f"{self.path}/replaced/version={version}")


__all__ = ["USER", "VersionedTable", "user_keys"]
