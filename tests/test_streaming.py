"""Streaming jobs: rows arriving in several files, late and repeated, with a
stop and restart between arrivals, end in the same table as the batch job."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoplens.operators import finance, sessions
from shoplens.plans.tables import load_shop_tables
from shoplens.streaming import incremental, versions
from tests.compare import rows_equal


def _arrivals(df, parts: int, folder: str) -> list[str]:
    """Split a table into ``parts`` files by a hash of the row id, so every
    file mixes old and new times: later files carry late rows."""
    paths = []
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for k in range(parts):
        path = f"{folder}/part{k}"
        keyed.filter(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, paths: list[str], inbox: str) -> None:
    for path in paths:
        spark.read.parquet(path).coalesce(1).write.mode("append").parquet(inbox)


@pytest.fixture()
def workdir():
    with tempfile.TemporaryDirectory(prefix="shoplens-stream-") as d:
        yield d


@pytest.mark.parametrize("whole_every", [2, 16])
def test_stream_sessionize_restart_and_late_rows(spark, odd, workdir, monkeypatch, whole_every):
    monkeypatch.setattr(versions, "WHOLE_EVERY", whole_every)
    raw = spark.read.parquet(f"{odd}/web_events.parquet")
    parts = _arrivals(raw, 4, f"{workdir}/parts")
    inbox, state = f"{workdir}/inbox/web_events.parquet", f"{workdir}/state"
    _feed(spark, parts[:2], inbox)
    incremental.stream_sessionize(spark, inbox, state, max_files_per_trigger=1)
    _feed(spark, parts[2:], inbox)
    result = incremental.stream_sessionize(spark, inbox, state, max_files_per_trigger=1)
    expected = sessions.sessionize(load_shop_tables(spark, odd).events)
    assert rows_equal(result, expected)


def test_stream_session_metrics_restart(spark, odd, workdir):
    events = spark.read.parquet(f"{odd}/web_events.parquet")
    items = spark.read.parquet(f"{odd}/order_items.parquet")
    state = f"{workdir}/state"
    ev_in, it_in = f"{workdir}/in/web_events.parquet", f"{workdir}/in/order_items.parquet"
    ev_parts = _arrivals(events, 3, f"{workdir}/ev")
    it_parts = _arrivals(items, 3, f"{workdir}/it")
    _feed(spark, ev_parts[:1] + [], ev_in)
    _feed(spark, it_parts[:2], it_in)
    incremental.stream_session_metrics(spark, ev_in, it_in, state, max_files_per_trigger=1)
    _feed(spark, ev_parts[1:], ev_in)
    _feed(spark, it_parts[2:], it_in)
    result = incremental.stream_session_metrics(spark, ev_in, it_in, state, max_files_per_trigger=1)
    t = load_shop_tables(spark, odd)
    expected = sessions.session_metrics(sessions.sessionize(t.events), t.items)
    assert rows_equal(result.select(*expected.columns), expected)


def _stop_while_writing(state: str, table: str, part: str) -> None:
    """Put the state where a stop leaves it while the last batch writes ``part``
    of its version."""
    commits = sorted((p for p in Path(state, "checkpoint", "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    for path in (commits[-1], commits[-1].with_name(f".{commits[-1].name}.crc")):
        path.unlink(missing_ok=True)
    shutil.rmtree(f"{state}/{table}/{part}/version={commits[-1].name}")


@pytest.mark.parametrize("part", ["rows", "replaced"])
def test_stream_sessionize_stopped_while_writing(spark, odd, workdir, part):
    parts = _arrivals(spark.read.parquet(f"{odd}/web_events.parquet"), 2, f"{workdir}/parts")
    inbox, state = f"{workdir}/inbox/web_events.parquet", f"{workdir}/state"
    _feed(spark, parts, inbox)
    incremental.stream_sessionize(spark, inbox, state, max_files_per_trigger=1)
    _stop_while_writing(state, "sessionized", part)
    result = incremental.stream_sessionize(spark, inbox, state, max_files_per_trigger=1)
    assert rows_equal(result, sessions.sessionize(load_shop_tables(spark, odd).events))


def test_small_late_batch_writes_little(spark, odd, workdir):
    """Late events of a few users leave everyone else's rows alone."""
    raw = spark.read.parquet(f"{odd}/web_events.parquet")
    late = F.coalesce((F.pmod("user_id", F.lit(50)) == 0) & (F.pmod("id", F.lit(2)) == 0), F.lit(False))
    inbox, state = f"{workdir}/inbox/web_events.parquet", f"{workdir}/state"
    for arriving in (raw.filter(~late), raw.filter(late)):
        arriving.coalesce(1).write.mode("append").parquet(inbox)
        result = incremental.stream_sessionize(spark, inbox, state)
    assert rows_equal(result, sessions.sessionize(load_shop_tables(spark, odd).events))
    written = [spark.read.parquet(f"{state}/sessionized/rows/version={n}").count() for n in (0, 1)]
    assert 0 < written[1] < 0.1 * written[0]


def test_stream_daily_pnl_restart(spark, odd, workdir):
    """Orders arrive after their items, and nothing else arrives with the last
    ones.  A tenth of the items has no time."""
    t = load_shop_tables(spark, odd)

    def untimed(df):
        return df.withColumn("created_at", F.when(F.col("order_id") % 10 != 3, F.col("created_at")))

    state, inboxes, parts = f"{workdir}/state", [], []
    for name in ("order_items", "marketing_spend", "shop_orders"):
        rows = spark.read.parquet(f"{odd}/{name}.parquet")
        parts.append(_arrivals(untimed(rows) if name == "order_items" else rows, 2, f"{workdir}/{name}"))
        inboxes.append(f"{workdir}/in/{name}.parquet")
        spark.read.parquet(parts[-1][0]).limit(0).write.parquet(inboxes[-1])
    assert incremental.stream_daily_pnl(spark, *inboxes, state).count() == 0
    for arriving in ((0, 0), (1, 0), (0, 1), (1, 1), (2, 0), (2, 1)):
        _feed(spark, [parts[arriving[0]][arriving[1]]], inboxes[arriving[0]])
        if arriving[0] == 2:
            result = incremental.stream_daily_pnl(spark, *inboxes, state)
    assert rows_equal(result, finance.daily_sales_pnl(untimed(t.items), t.orders, t.spend))
