"""Streams over the vendor feed and the earnings calendar: any order, restarts, replays and compaction."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roomcast.plans import jobs
from roomcast.sources import quotes
from roomcast.sources.tables import EARNINGS_EVENTS, QUOTES, read_landed
from roomcast.streaming import driver_incremental, earnings_reactions, late_loads, quotes_upsert

from .frames import close_rows, duck, duck_rows, spark_rows
from .test_history import quote
from .test_streams import _split


def land(df, folder, name):
    """Write rows as one more file of a feed."""
    stage = os.path.join(folder, f"_stage-{name}")
    df.coalesce(1).write.parquet(stage)
    file = next(f for f in os.listdir(stage) if f.endswith(".parquet"))
    os.link(os.path.join(stage, file), os.path.join(folder, f"{name}.parquet"))


def shuffled_files(landed_dir, folder, name, parts):
    """A landed table in ``parts`` files, its rows in random order."""
    source = os.path.join(landed_dir, f"{name}.parquet")
    order = list(range(pq.read_metadata(source).num_rows))
    random.Random(parts).shuffle(order)
    return _split(source, folder, name, parts, order=order)


@pytest.fixture
def folders(tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    return str(feed), str(tmp_path / "table"), str(tmp_path / "checkpoint")


def assert_same(got, want, columns=None):
    columns = columns or want.columns
    ok, why = close_rows(spark_rows(got, columns), spark_rows(want, columns))
    assert ok, why


def test_late_loads_in_any_order(spark, odd_dir, folders, tmp_path):
    feed, table, checkpoint = folders
    raw = read_landed(spark, odd_dir, "quotes")
    for i, file in enumerate(shuffled_files(odd_dir, str(tmp_path), "quotes", 4)):
        os.link(file, os.path.join(feed, os.path.basename(file)))
        if i % 2:
            late_loads.start(spark, feed, table, checkpoint, max_files_per_trigger=1).awaitTermination()
            late_loads.compact(spark, table)
    columns = ["market", "week", *late_loads.COUNTS]
    want = duck_rows(duck(odd_dir), late_loads.WEEKLY_LOADS_SQL, columns)
    assert spark_rows(late_loads.weekly_loads(spark, table), columns) == want
    missed = late_loads.missed_loads(spark, table)
    assert missed.count() == sum(r[-1] for r in want) > 0
    clock = raw.agg(F.max(quotes.utc_date(F.col("loaded_at")))).first()[0]
    reported = spark_rows(late_loads.reported_weeks(spark, table), columns)
    assert reported == [r for r in want if r[1] + dt.timedelta(days=8) <= clock]


def test_weeks_are_reported_once_their_deadline_has_passed(spark, folders):
    feed, table, checkpoint = folders

    def run(name, *rows):
        land(spark.createDataFrame(rows, QUOTES), feed, name)
        late_loads.start(spark, feed, table, checkpoint).awaitTermination()
        return {str(r.week): (r.n_on_time, r.n_late, r.n_missed) for r in late_loads.reported_weeks(spark, table).collect()}

    # The week ends on Sunday 7 January; its deadline is Monday 15 January, 00:00.
    assert run("quotes-a", quote("A", "1-05", 1.0, "01-05 22"), quote("A", "1-04", 1.0, "01-14 23")) == {}
    assert run("quotes-b", quote("A", "1-12", 1.0, "01-15 00")) == {"2024-01-07": (1, 1, 0)}
    # A row that arrives afterwards corrects the report: one loaded in time, one not.
    assert run("quotes-c", quote("B", "1-03", 1.0, "01-06 10"), quote("B", "1-03", 2.0, "01-15 00")) == {"2024-01-07": (1, 2, 1)}


def test_a_replayed_batch_counts_once(spark, folders):
    _, table, _ = folders
    rows = late_loads.judged(spark.createDataFrame([quote("A", "1-05", 1.0, "01-05 22")] * 3, QUOTES))
    for attempt, whole in (("a", False), ("b", True), ("c", True)):
        late_loads.write_epoch(late_loads.count_loads(rows), f"{table}/weeks", 0, attempt)
        if whole:
            late_loads.commit_epoch(spark, f"{table}/commits", 0, attempt)
    assert [r.n_on_time for r in late_loads.weekly_loads(spark, table).collect()] == [3]


def test_reactions_in_any_order(spark, odd_dir, folders, tmp_path):
    feed, table, checkpoint = folders
    files = shuffled_files(odd_dir, str(tmp_path), "quotes", 3) + shuffled_files(odd_dir, str(tmp_path), "earnings_events", 2)
    random.Random(1).shuffle(files)
    for i, file in enumerate(files):
        os.link(file, os.path.join(feed, os.path.basename(file)))
        if i in (1, 2, 4):
            earnings_reactions.start(spark, feed, feed, table, checkpoint, max_files_per_trigger=1).awaitTermination()
            earnings_reactions.compact(spark, table)
    assert_same(earnings_reactions.reaction_table(spark, table), jobs.event_reaction(spark, odd_dir))


def test_closes_correct_and_take_back_reactions(spark, folders):
    feed, table, checkpoint = folders
    event = (1, "A", "2024-01-10 07:00:00-05:00", None, None)
    land(spark.createDataFrame([event, (2, *event[1:])], EARNINGS_EVENTS), feed, "earnings_events-a")

    def run(name, *rows):
        land(spark.createDataFrame(rows, QUOTES), feed, f"quotes-{name}")
        earnings_reactions.start(spark, feed, feed, table, checkpoint).awaitTermination()
        return [round(r.reaction_pct, 6) for r in earnings_reactions.reaction_table(spark, table).collect()]

    assert run("a", quote("A", "1-09", 100.0, "01-09 22"), quote("A", "1-11", 101.0, "01-11 22"), quote("A", "1-12", 102.0, "01-12 22")) == []
    assert run("b", quote("A", "1-16", 110.0, "01-16 22")) == [10]
    assert run("c", quote("A", "1-15", 105.0, "01-17 22")) == [5]  # a late close is now the third
    assert run("d", quote("A", "1-10", 50.0, "01-18 22")) == [110]  # and a later one stands before the event
    assert run("e", quote("A", "1-11", None, "01-19 22"), quote("A", "1-12", None, "01-19 22")) == []


def test_compacted_tables_go_on(spark, small_dir, folders):
    feed, table, checkpoint = folders
    raw = read_landed(spark, small_dir, "quotes")
    for i in range(3):
        land(raw.where(F.abs(F.hash("ticker", "loaded_at")) % 3 == i), feed, f"quotes-{i}")
        quotes_upsert.start(spark, feed, table, checkpoint, max_files_per_trigger=1).awaitTermination()
        quotes_upsert.compact(spark, table)
    assert len(os.listdir(os.path.join(table, "_merged"))) == 2
    assert_same(quotes_upsert.close_table(spark, table), quotes.quotes_upsert(raw))
    pages = read_landed(spark, small_dir, "checkpoint_pages")
    for i in range(3):
        land(pages.where(F.abs(F.hash("page_id")) % 3 == i), feed, f"checkpoint_pages-{i}")
        driver_incremental.start(spark, feed, f"{table}-driver", f"{checkpoint}-driver").awaitTermination()
        driver_incremental.compact(spark, f"{table}-driver")
    assert_same(driver_incremental.driver_table(spark, f"{table}-driver"), jobs.driver_daily(spark, small_dir), ["market", "date", "value"])
