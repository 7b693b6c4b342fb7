"""Streaming jobs that keep sessions, session metrics and the daily P&L current.

Raw rows are read with Structured Streaming file sources in arrival order, and
each micro-batch recomputes, with the operators of the batch jobs, what its rows
can change: a late row can merge, split or renumber earlier sessions or update
an old date.  After all input is processed the maintained table equals the batch
result.

The session tables are kept in versions (:mod:`shoplens.streaming.versions`): a
batch adds the new rows of the users it touches and copies nobody else's.  The
daily P&L is kept by calendar month, from landed rows partitioned by month and
batch.  A batch that Spark replays after a failure overwrites only what it wrote
itself, so rows are never counted twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import finance, sessions
from shoplens.session import apply_required_conf, run_folder, shared_dir
from shoplens.sources.readers import conform
from shoplens.sources.schemas import RAW_SCHEMAS
from shoplens.sources.staging import stage_events, stage_marketing, stage_order_items, stage_orders
from shoplens.streaming.versions import USER, VersionedTable, user_keys


def stream_path(location: str, name: str) -> str:
    """File-source path of a raw table: a glob matching ``<name>.parquet``
    whether it is one Parquet file or a folder of part files (new files in
    the folder are new arrivals)."""
    return f"{location.rstrip('/')}/{name}.parque[t]"


def _read_stream(spark: SparkSession, path: str, raw_name: str,
                 max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMAS[raw_name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(path), raw_name)


def _land(rows: DataFrame, path: str, partition_cols: list[str]) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def _overwrite_partitions(rows: DataFrame, path: str, partition_col: str) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def _run(stream: DataFrame, process, state_dir: str) -> None:
    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


#: What sessionization needs of an event, by its name in the labelled table.
_EVENT_COLUMNS = {"event_id": "id", "event_time": "created_at"} | {
    c: c for c in ("user_id", "event_type", "uri", "traffic_source", "browser", "state", "city")}


def stream_sessionize(spark: SparkSession, events_path: str, state_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a sessionized copy of the web events current; return it.

    For each user in a micro-batch, only the part of the user's history that
    the new events can change is recomputed: from the last stored event before
    the earliest new one (the "cut"), whose stored session number the
    recomputed sessions continue from.

    ``state_dir`` holds the maintained table and the stream checkpoint;
    rerunning with the same ``state_dir`` resumes.
    """
    events = stage_events(_read_stream(spark, events_path, "web_events", max_files_per_trigger))
    order = F.struct("event_time", "event_id")
    table = VersionedTable(spark, f"{state_dir}/sessionized", sessions.sessionize(events.limit(0)).schema, order)

    def process(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*[F.col(raw).alias(name) for name, raw in _EVENT_COLUMNS.items()])
        # Earliest new event of every touched user.
        starts = new.withColumns(user_keys()).groupBy(*USER).agg(F.min(order).alias("_t0")).checkpoint(eager=True)
        if starts.isEmpty():
            return
        stored = table.read(before=batch_id, users=starts).withColumns(user_keys())
        # The cut: the user's last stored event before the earliest new one.
        # Copies of the cut event share its number, except untimed copies,
        # which each open a session; numbering resumes from the first copy.
        cuts = (stored.join(starts, USER).filter(order < F.col("_t0"))
                .groupBy(*USER, order.alias("_cut"))
                .agg(F.min("user_session_number").alias("number"), F.max("is_new_session").alias("flag"))
                .groupBy(*USER).agg(F.max(F.struct("_cut", "number", "flag")).alias("_last")))
        froms = starts.join(cuts, USER, "left").select(
            *USER,
            F.coalesce("_last._cut", "_t0").alias("since"),
            F.coalesce(F.col("_last.number") - 1, F.lit(0).cast("long")).alias("_offset"),
            F.col("_last.flag").alias("_cut_flag"),
        ).checkpoint(eager=True)
        # Each touched user's events from the cut onward, sessionized again.
        changing = stored.join(froms, USER).filter(order >= F.col("since")).select(*_EVENT_COLUMNS)
        history = changing.unionByName(new).withColumnsRenamed(_EVENT_COLUMNS)
        relabelled = sessions.sessionize(history).withColumns(user_keys()).join(froms, USER)
        number = F.col("user_session_number") + F.col("_offset")
        first_of_cut = F.col("_cut_flag").isNotNull() & (order == F.col("since")) & (F.col("is_new_session") == 1)
        recomputed = relabelled.withColumns({
            "session_id": F.concat(F.col("user_id").cast("string"), F.lit("-"), number.cast("string")),
            "user_session_number": number,
            "is_new_session": F.when(first_of_cut, F.col("_cut_flag")).otherwise(F.col("is_new_session")).cast("int"),
        })
        table.add(batch_id, recomputed, froms)

    _run(events, process, state_dir)
    return table.read().select(*sessions.SESSIONIZED_COLUMNS)


def stream_session_metrics(spark: SparkSession, events_path: str, items_path: str, state_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-session funnel and revenue metrics current as events and
    order items arrive; return the maintained table.

    A micro-batch recomputes the sessions of the users it brings events or
    items for, from all their events and items so far.
    """
    streams = {
        "event": stage_events(_read_stream(spark, events_path, "web_events", max_files_per_trigger)),
        "item": stage_order_items(_read_stream(spark, items_path, "order_items", max_files_per_trigger)),
    }
    held = {kind: VersionedTable(spark, f"{state_dir}/{kind}s", stream.schema) for kind, stream in streams.items()}
    schema = sessions.session_metrics(sessions.sessionize(streams["event"].limit(0)), streams["item"].limit(0)).schema
    table = VersionedTable(spark, f"{state_dir}/session_metrics", schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        new = {kind: batch.filter(F.col(kind).isNotNull()).select(f"{kind}.*") for kind in streams}
        new["item"] = new["item"].filter("user_id is not null")
        users = (new["event"].select("user_id").union(new["item"].select("user_id"))
                 .select(*[c.alias(name) for name, c in user_keys().items()]).distinct().checkpoint(eager=True))
        if users.isEmpty():
            return
        events, items = (held[kind].read(before=batch_id, users=users).unionByName(new[kind]) for kind in streams)
        table.add(batch_id, sessions.session_metrics(sessions.sessionize(events), items), users)
        for kind, rows in new.items():
            held[kind].add(batch_id, rows)

    _run(_tagged(streams), process, state_dir)
    return table.read()


def _tagged(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream of all rows, each in the column named after its kind."""
    rows = [stream.select(F.struct(*stream.columns).alias(kind)) for kind, stream in streams.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)


def stream_daily_pnl(spark: SparkSession, items_path: str, spend_path: str, orders_path: str,
                     state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the daily P&L current as order items, spend rows and orders arrive.

    Rows are landed and the table is kept by calendar month: a late item or
    spend row recomputes the days of its month, however old, and an order that
    arrives after its items those of the items' months.
    """
    landed = {kind: f"{state_dir}/landed_{kind}" for kind in ("item", "spend", "order")}
    out = f"{state_dir}/daily_pnl"
    streams = {
        "item": stage_order_items(_read_stream(spark, items_path, "order_items", max_files_per_trigger)),
        "spend": stage_marketing(_read_stream(spark, spend_path, "marketing_spend", max_files_per_trigger)),
        "order": stage_orders(_read_stream(spark, orders_path, "shop_orders", max_files_per_trigger)),
    }
    month = {"item": F.to_date("created_at"), "spend": F.col("date"), "order": F.to_date("created_at")}

    def process(batch: DataFrame, batch_id: int) -> None:
        new = {kind: batch.filter(F.col(kind).isNotNull()).select(f"{kind}.*").withColumns(
            {"month": F.trunc(month[kind], "month"), "batch_id": F.lit(batch_id)}) for kind in streams}
        for kind, arrived in new.items():
            _land(arrived, landed[kind], ["month", "batch_id"])
        held = {kind: spark.read.schema(arrived.schema).parquet(landed[kind]) for kind, arrived in new.items()}
        late = held["item"].join(new["order"].select("order_id").distinct(), "order_id", "left_semi")
        touched = [r[0] for r in new["item"].select("month").union(new["spend"].select("month"))
                   .union(late.select("month")).distinct().collect()]
        if not touched:
            return
        # Rows without a time have no month, but a day's row of their own.
        is_touched = F.col("month").isin([m for m in touched if m is not None])
        if None in touched:
            is_touched = is_touched | F.col("month").isNull()
        items, spend = (held[kind].filter(is_touched).drop("month", "batch_id") for kind in ("item", "spend"))
        pnl = finance.daily_pnl(finance.daily_sales(items, held["order"].drop("month", "batch_id")),
                                finance.daily_marketing(spend))
        _overwrite_partitions(pnl.withColumn("month", F.trunc("date", "month")), out, "month")

    empty = finance.daily_sales_pnl(*(spark.createDataFrame([], streams[kind].schema) for kind in ("item", "order", "spend")))
    schema = empty.withColumn("month", F.trunc("date", "month")).schema
    # An empty table to start from; an existing one (a restart) is kept.
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy("month").parquet(out)
    _run(_tagged(streams), process, state_dir)
    return spark.read.schema(schema).parquet(out).select(*finance.PNL_COLUMNS)


def _state(spark: SparkSession, state_dir: str | None, label: str) -> str:
    apply_required_conf(spark)
    return (state_dir or run_folder(spark, label)).rstrip("/")


def run_stream_sessionize(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """``stream_sessionize`` over the web events of a raw-table folder."""
    return stream_sessionize(spark, stream_path(source_dir, "web_events"),
                             _state(spark, state_dir, "stream_sessionize"))


def run_stream_session_metrics(spark: SparkSession, source_dir: str,
                               state_dir: str | None = None) -> DataFrame:
    """``stream_session_metrics`` over the events and items of a raw-table folder."""
    return stream_session_metrics(spark, stream_path(source_dir, "web_events"),
                                  stream_path(source_dir, "order_items"),
                                  _state(spark, state_dir, "stream_session_metrics"))


def run_stream_daily_pnl(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """``stream_daily_pnl`` over the items, spend and orders of a raw-table folder."""
    return stream_daily_pnl(spark, stream_path(source_dir, "order_items"),
                            stream_path(source_dir, "marketing_spend"), stream_path(source_dir, "shop_orders"),
                            _state(spark, state_dir, "stream_daily_pnl"))


__all__ = [
    "run_stream_daily_pnl",
    "run_stream_session_metrics",
    "run_stream_sessionize",
    "stream_daily_pnl",
    "stream_path",
    "stream_session_metrics",
    "stream_sessionize",
]
