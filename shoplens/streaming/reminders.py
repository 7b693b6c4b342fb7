"""A stream that reminds users of the carts they left.

The state is only added to: carts and purchases as they arrive, the clock of each
batch, and its notices.  A notice issues a reminder (``change`` 1) or withdraws one
that a late event disproves (-1); a mailer can follow the folder ``notices`` batch
by batch, and their sum is the table of reminders.

The clock is the latest event time seen, whoever caused it, so a reminder comes due
without its user doing anything more.  There is no watermark, which would drop the
late events.  A batch compares the reminders before and after it on the days that it
can change, from what arrived up to it.  So one that Spark repeats after a failure
writes the same notices again, in the same place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.sources.staging import stage_events
from shoplens.streaming import incremental

REMINDER = "event_id long, user_id long, cart_time timestamp, due_at timestamp"
_STEP = "id long, user_id long, created_at timestamp, event_type string, stretch long, span long, batch_id int"
#: Stretches of one delay that share a folder.
_STRETCHES_PER_SPAN = 30


def _stretch(time: str, delay: int) -> Column:
    """The number of the stretch, one delay long, that a time lies in."""
    at = F.unix_micros(time)
    return ((at - F.pmod(at, F.lit(delay))) / delay).cast("long")


def due_reminders(events: DataFrame, clock: Column, delay_hours: int = 24) -> DataFrame:
    """Carts that their user left for ``delay_hours``, as far as these ended by
    ``clock``: no other cart or purchase of the user came in that time.

    Each user's events are cut into stretches of one delay, and the first of a
    stretch also ends the one before, so no user is one task."""
    delay = delay_hours * 3_600_000_000
    steps = events.filter(
        F.col("user_id").isNotNull() & F.col("created_at").isNotNull() & F.col("event_type").isin("cart", "purchase")
    ).select("user_id", _stretch("created_at", delay).alias("_stretch"), F.struct("created_at", "id").alias("_at"),
             (F.col("event_type") == "cart").alias("_is_cart")).distinct()
    ends = steps.groupBy("user_id", (F.col("_stretch") - 1).alias("_stretch")).agg(
        F.min("_at").alias("_at"), F.lit(False).alias("_is_cart"))
    following = F.lead("_at").over(Window.partitionBy("user_id", "_stretch").orderBy("_at"))
    due = F.timestamp_micros(F.unix_micros("_at.created_at") + delay)
    return (steps.unionByName(ends).withColumns({"_next": following, "due_at": due})
            .filter(F.col("_is_cart") & (F.col("due_at") <= clock))
            .filter(F.col("_next").isNull() | (F.col("_next.created_at") > F.col("due_at")))
            .select(F.col("_at.id").alias("event_id"), "user_id", F.col("_at.created_at").alias("cart_time"), "due_at"))


def stream_cart_reminders(spark: SparkSession, events_path: str, state_dir: str, delay_hours: int = 24,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the due cart reminders current as web events arrive; return them.

    ``state_dir`` holds what arrived, the notices and the stream checkpoint;
    rerunning with the same ``state_dir`` resumes."""
    delay = delay_hours * 3_600_000_000
    landed, clocks, notices = (f"{state_dir}/{name}" for name in ("steps", "clock", "notices"))
    events = stage_events(incremental._read_stream(spark, events_path, "web_events", max_files_per_trigger))

    def process(batch: DataFrame, batch_id: int) -> None:
        latest = F.max(F.unix_micros("created_at"))
        batch.agg(latest.alias("clock")).write.mode("overwrite").parquet(f"{clocks}/batch_id={batch_id}")
        seen = spark.read.schema("clock long, batch_id int").parquet(clocks).filter(F.col("batch_id") <= batch_id)
        before, now = seen.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("clock"))), F.max("clock")).first()
        if now is None:
            return
        stretch = _stretch("created_at", delay)
        arrived = batch.filter(
            F.col("user_id").isNotNull() & F.col("created_at").isNotNull() & F.col("event_type").isin("cart", "purchase")
        ).select("id", "user_id", "created_at", "event_type", stretch.alias("stretch"),
                 F.floor(stretch / _STRETCHES_PER_SPAN).alias("span"), F.lit(batch_id).alias("batch_id"))
        incremental._land(arrived, landed, ["span", "batch_id"])
        steps = spark.read.schema(_STEP).parquet(landed).filter(F.col("batch_id") <= batch_id)
        # An event can end the wait of carts in its own stretch and the one before.
        new = {r[0] for r in steps.filter(F.col("batch_id") == batch_id).select("stretch").distinct().collect()}
        changing = new | {s - 1 for s in new}
        if before is not None:  # and these come due as the clock moves on
            changing |= set(range(before // delay - 1, now // delay))
        needed = changing | {s + 1 for s in changing}
        steps = steps.filter(F.col("span").isin(sorted({s // _STRETCHES_PER_SPAN for s in needed}))
                             & F.col("stretch").isin(sorted(needed)))

        def reminders(rows: DataFrame, clock: int | None, change: int) -> DataFrame:
            due = due_reminders(rows, F.timestamp_micros(F.lit(clock).cast("long")), delay_hours)
            return due.filter(_stretch("cart_time", delay).isin(sorted(changing))).withColumn("change", F.lit(change))

        changes = reminders(steps, now, 1).unionByName(reminders(steps.filter(F.col("batch_id") < batch_id), before, -1))
        (_summed(changes).filter("change != 0")
         .write.mode("overwrite").parquet(f"{notices}/batch_id={batch_id}"))

    # Empty folders to start from; existing ones (a restart) are kept.
    for path, schema in ((landed, _STEP.replace(", span long, batch_id int", "")), (notices, f"{REMINDER}, change long")):
        first = "span=0/batch_id=-1" if path == landed else "batch_id=-1"
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/{first}")
    incremental._run(events, process, state_dir)
    issued = spark.read.schema(f"{REMINDER}, change long, batch_id int").parquet(notices)
    return _summed(issued).filter("change > 0").drop("change")


def _summed(notices: DataFrame) -> DataFrame:
    return notices.groupBy("event_id", "user_id", "cart_time", "due_at").agg(F.sum("change").alias("change"))


def run_stream_cart_reminders(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """``stream_cart_reminders`` over the web events of a raw-table folder."""
    return stream_cart_reminders(spark, incremental.stream_path(source_dir, "web_events"),
                                 incremental._state(spark, state_dir, "stream_cart_reminders"))


__all__ = ["due_reminders", "run_stream_cart_reminders", "stream_cart_reminders"]
