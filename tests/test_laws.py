"""Laws the results must obey, checked on the landed test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from roomcast.plans import jobs
from roomcast.plans.inputs import StudyInputs
from roomcast.plans.study import Study
from roomcast.sources import checkpoint_pages
from roomcast.sources.tables import read_landed
from tests.frames import close_rows, spark_rows


def test_parsed_plus_rejects_are_all_body_rows(spark, odd_dir):
    pages = read_landed(spark, odd_dir, "checkpoint_pages")
    rows = checkpoint_pages.parsed_rows(pages)
    total = checkpoint_pages.body_rows(pages).count()
    assert rows.where("ok").count() + jobs.driver_rejects(spark, odd_dir).count() == total


def test_bucket_observations_sum_to_pooled(spark, small_dir):
    pooled = {r.market: r.n_obs for r in jobs.pooled_validation(spark, small_dir).collect()}
    buckets = (jobs.bucket_validation(spark, small_dir).groupBy("market")
               .agg(F.sum("n_obs").alias("n")).collect())
    assert buckets and all(pooled[r.market] == r.n for r in buckets)


def test_delimited_round_trip_loses_nothing(spark, odd_dir):
    back = jobs.series_io_roundtrip(spark, odd_dir)
    written = jobs.labor_monthly(spark, odd_dir).drop("payload_id")
    cols = ["market", "measure", "month", "value"]
    assert back.schema == written.select(*cols).schema
    ok, why = close_rows(spark_rows(back, cols), spark_rows(written, cols), tol=0)
    assert ok, why


def test_stress_windows_are_independent(spark, small_dir):
    inputs = StudyInputs.stored(spark, small_dir)
    cols = ["market", "portfolio", "months", "total_growth", "sharpe", "max_drawdown"]
    together = (Study(inputs.windows(("2019-01-01", "2022-01-01"))).series_stats
                .where(F.col("start") == F.lit("2022-01-01").cast("date")))
    alone = Study(inputs.cut("2022-01-01")).series_stats
    ok, why = close_rows(spark_rows(together, cols), spark_rows(alone, cols))
    assert ok, why


def test_adding_a_market_changes_no_other_market(spark, small_dir):
    inputs = StudyInputs.stored(spark, small_dir)
    markets = [r.market for r in inputs.securities.select("market").distinct().collect()]
    keep = markets[:-1]

    def only(df, col="market"):
        return df.where(F.col(col).isin(keep))

    fewer = StudyInputs(
        securities=only(inputs.securities), driver=only(inputs.driver),
        labor=only(inputs.labor), search=only(inputs.search), closes=only(inputs.closes),
        calendar=inputs.calendar)
    for name in ("backtest_summary", "risk", "nowcast", "pooled"):
        full = only(getattr(Study(inputs), name))
        part = getattr(Study(fewer), name)
        cols = full.columns
        ok, why = close_rows(spark_rows(full, cols), spark_rows(part, cols))
        assert ok, f"{name}: {why}"


def test_close_table_keeps_one_row_per_key(spark, odd_dir):
    closes = jobs.quotes_upsert(spark, odd_dir)
    assert closes.count() == closes.select("ticker", "trade_date").distinct().count()
    raw = read_landed(spark, odd_dir, "quotes")
    assert closes.count() == raw.select("ticker", "trade_date").distinct().count()


def test_merging_into_the_stored_table_twice_changes_nothing(spark, odd_dir):
    first = jobs.quotes_upsert(spark, odd_dir)
    stored = first.inputFiles()[0].rsplit("/", 1)[0]
    again = jobs.quotes_upsert(spark, odd_dir, existing_dir=stored)
    cols = first.columns
    ok, why = close_rows(spark_rows(again, cols), spark_rows(first, cols), tol=0)
    assert ok, why
