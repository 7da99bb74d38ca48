"""The whole study: its written tables, and its options."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomcast.operators import risk
from roomcast.plans import jobs
from roomcast.plans.report import monthly_signals
from roomcast.sources.sinks import read_delimited

from .frames import close_rows, spark_rows


def test_written_tables_hold_the_results(spark, small_dir, tmp_path):
    out = str(tmp_path / "study")
    summary = {r.market: r for r in jobs.study_summary(spark, small_dir, out_dir=out).collect()}
    s = jobs._study(spark, small_dir, jobs.STUDY_CUT)
    tables = {"nowcast_lags": s.lag_table, "trades": s.trades.drop("month"), "monthly_signals": monthly_signals(s),
              "equity_curves": risk.equity_curves(s.returns), "anomalies": s.anomalies, "events": s.event_table,
              "upcoming_events": s.upcoming()}
    assert set(os.listdir(out)) == {*tables, "summary", "stress"}
    for name, want in tables.items():
        header = next(line for f in sorted(os.listdir(f"{out}/{name}")) if f.endswith(".csv")
                      for line in open(f"{out}/{name}/{f}")).strip().split(",")
        back = read_delimited(spark, f"{out}/{name}", StructType([want.schema[c] for c in header]))
        assert sorted(back.columns) == sorted(want.columns)
        ok, why = close_rows(spark_rows(back, want.columns), spark_rows(want, want.columns))
        assert ok, f"{name}: {why}"
    stress = spark.read.json(f"{out}/stress")
    assert stress.count() == jobs.stress_test(spark, small_dir).count()
    for r in s.backtest_summary.collect():
        got = summary[r.market].strategy
        assert (got.n_trades, got.n_rebalances) == (r.n_trades, r.n_rebalances)
        assert got.hit_rate == (r.hit_rate if r.hit_rate is None else pytest.approx(r.hit_rate, abs=6e-4))
    for r in s.nowcast.collect():
        assert summary[r.market].nowcast.best_lag_months == r.best_lag_months
    assert set(summary) == {r.market for r in s.markets.collect()}


def test_without_search_data_ties_follow_the_listing_order(spark, small_dir, tmp_path):
    out = str(tmp_path / "tables")
    jobs.study_backtest(spark, small_dir, out_dir=out, search=False).collect()
    s = jobs._study(spark, small_dir, jobs.STUDY_CUT, search=False)
    first = {}
    for r in s.inputs.securities.where("traded").orderBy("ord", "ticker").collect():
        first.setdefault(r.market, []).append(r.ticker)
    picks = s.picks.collect()
    assert picks and all(r.brand_mom == 0 and r.ticker == first[r.market][r["rank"] - 1] for r in picks)
    assert spark.read.parquet(f"{out}/study_trades").count() == s.trades.count()


def test_longer_holds(spark, small_dir):
    s = jobs._study(spark, small_dir, jobs.STUDY_CUT, hold_months=3)
    closes = {(r.ticker, r.month): r.close for r in s.month_end.collect()}
    later = {(r.ticker, r.month): r.later for r in s.trades.select("ticker", "month", F.add_months("month", 3).alias("later")).collect()}
    trades = s.trades.collect()
    assert trades
    for r in trades:
        key = (r.ticker, r.month)
        assert r.fwd_return_pct == pytest.approx(100 * (closes[r.ticker, later[key]] / closes[key] - 1), abs=0.0051)
    # Monthly returns and risk don't depend on how long positions are held.
    ok, why = close_rows(*(spark_rows(x.returns, x.returns.columns) for x in (s, jobs._study(spark, small_dir, jobs.STUDY_CUT))))
    assert ok, why
