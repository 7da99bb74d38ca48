"""Steps over the vendor feed and the search pulls shuffle and sort them once, in partitions of bounded size."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roomcast.functions.partitions import gathered
from roomcast.operators import events
from roomcast.plans.inputs import ingested
from roomcast.sources import quotes, search
from roomcast.sources.tables import QUOTES, SEARCH_INTEREST
from roomcast.streaming import quotes_upsert

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(d) for d in range(90)]


def _feed(spark, tickers=40):
    rows = [(f"T{t}", "m1", d, float(t + 1), 10, dt.datetime.combine(d, dt.time(22))) for t in range(tickers) for d in DAYS]
    return spark.createDataFrame(rows, QUOTES)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_partitions_grow_with_the_table(spark):
    df = spark.range(1000).withColumn("k", F.col("id") % 100)
    dealt = gathered(df, "k", rows=50)
    assert dealt.rdd.getNumPartitions() == 20
    assert dealt.select("k", F.spark_partition_id()).distinct().count() == 100


def test_closes_merge_with_one_shuffle_and_one_sort(spark):
    plan = _plan(quotes.quotes_upsert(_feed(spark)).sortWithinPartitions("ticker", "trade_date"))
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1 and "Aggregate" not in plan


@pytest.fixture
def landed(spark):
    """A landed feed, with shuffles that keep all their partitions."""
    folder = tempfile.mkdtemp(prefix="feed-size-")
    _feed(spark).write.parquet(os.path.join(folder, "quotes.parquet"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield folder
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def _tickers_in_files(df) -> tuple[int, int]:
    files = df.select("ticker", F.input_file_name().alias("file"))
    return files.distinct().count(), files.select("file").distinct().count()


def test_stored_closes_of_a_ticker_share_a_file(spark, landed):
    pairs, files = _tickers_in_files(ingested(spark, landed, "closes"))
    assert pairs == 40 and files > 1


def test_streamed_closes_of_a_ticker_share_a_file(spark, landed):
    table = os.path.join(landed, "table")
    quotes_upsert.start(spark, os.path.join(landed, "quotes.parquet"), table, os.path.join(landed, "checkpoint"),
                        file_glob="*").awaitTermination()
    pairs, files = _tickers_in_files(spark.read.parquet(table))
    assert pairs == 40 and files > 1
    assert quotes_upsert.close_table(spark, table).count() == 40 * len(DAYS)


def test_search_pulls_are_read_with_one_shuffle_and_one_sort(spark):
    early, late = (dt.datetime(2024, 3, n) for n in (1, 2))

    def pull(request, ticker, week, interest, at):
        return request, "m1", ticker, "inn", DAYS[7 * week], interest, False, at

    rows = [pull(9, "A", 0, 1, early), pull(3, "A", 0, 2, late), pull(4, "A", 0, 3, late), pull(4, "A", 1, None, late),
            pull(4, "A", 2, 3, early), pull(5, "B", 0, 7, early)]
    weekly = search.search_weekly(spark.createDataFrame(rows * 3, SEARCH_INTEREST))
    plan = _plan(weekly)
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1 and "Aggregate" not in plan
    assert sorted((r.ticker, r.week, r.interest) for r in weekly.collect()) == [
        ("A", DAYS[0], 3.0), ("A", DAYS[7], None), ("A", DAYS[14], 3.0), ("B", DAYS[0], 7.0)]


def test_feed_report_compares_neighbours(spark):
    day, other = DAYS[:2]
    early, late = (dt.datetime.combine(day, dt.time(22)) + dt.timedelta(n) for n in (0, 3))
    rows = [("A", "m1", day, 1.0, 1, early)] * 3 + [("A", "m1", day, None, 1, late)] * 2 + [
        ("A", "m1", other, float("nan"), 1, late), ("B", "m1", day, 2.0, 1, early)]
    report = quotes.quote_quality_report(spark.createDataFrame(rows, QUOTES))
    assert _plan(report).count("Exchange") == 2
    assert [tuple(r) for r in report.collect()] == [("m1", 7, 3, 3, 1, 2, 1, 3)]


def test_reactions_take_one_pass_over_the_closes(spark):
    closes = spark.createDataFrame([("A", d, None if i in (1, 4) else 100.0 + i) for i, d in enumerate(DAYS[:8])],
                                   "ticker string, trade_date date, close double")
    calendar = spark.createDataFrame([(i, "A", dt.datetime.combine(d, dt.time(9))) for i, d in enumerate(
        [DAYS[0] - dt.timedelta(1), DAYS[1], DAYS[2], DAYS[2], DAYS[6]])], "event_id bigint, ticker string, event_ts timestamp_ntz")
    out = events.event_reaction(calendar, closes)
    assert _plan(out).count("Window [") == 1
    got = {r.event_day: r.reaction_pct for r in out.collect()}
    assert got == {DAYS[1]: pytest.approx(5.0), DAYS[2]: pytest.approx((106 / 102 - 1) * 100)}
