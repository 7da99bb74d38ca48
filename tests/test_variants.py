"""The study run another way, against the plain study and against loops over its parts."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomcast.operators import nowcast, signals
from roomcast.plans import jobs, variants
from roomcast.sources import earnings, search
from roomcast.sources.tables import read_landed

from .frames import close_rows, spark_rows


@pytest.fixture(params=["small_dir", "odd_dir"])
def landed(request):
    return request.getfixturevalue(request.param)


def assert_same(a, b, columns=None):
    columns = columns or b.columns
    ok, why = close_rows(spark_rows(a, columns), spark_rows(b, columns))
    assert ok, why


def test_flat_interest_keeps_the_baseline(spark, landed, tmp_path):
    got = variants.study_without_search(spark, landed, out_dir=str(tmp_path))
    assert_same(got, jobs.study_backtest(spark, landed), ["market", "baseline_hit", "baseline_mean"])
    trades = {r.market: r.n for r in spark.read.parquet(f"{tmp_path}/trades").groupBy("market").agg(F.count("*").alias("n")).collect()}
    assert {r.market: r.n_trades for r in got.collect()} == {r.market: trades.get(r.market, 0) for r in got.collect()}


def test_forks_hold_the_headline_backtest(spark, landed):
    forks = variants.design_fork_backtest(spark, landed)
    headline = jobs.study_backtest(spark, landed)
    assert forks.count() == 24 * headline.count()
    assert_same(forks.where("start = '2022-01-01' AND names = 6 AND sizing = 'top2' AND hold_months = 1"), headline)


def test_equal_sizing_holds_every_name(spark, small_dir):
    s = jobs._study(spark, small_dir, jobs.STUDY_CUT)
    closes = {(r.ticker, r.month): r.close for r in s.month_end.collect()}
    names = defaultdict(list)
    for r in s.inputs.securities.where("traded AND ord <= 3").collect():
        names[r.market].append(r.ticker)
    want = defaultdict(list)
    for g in s.gate.where("gate = 1").collect():
        end = dt.date(g.month.year + (g.month.month + 2) // 12, (g.month.month + 2) % 12 + 1, 1)
        for t in names[g.market]:
            now, then = closes.get((t, g.month)), closes.get((t, end))
            if now and then is not None:
                want[g.market].append(100 * (then / now - 1))
    got = variants.design_fork_backtest(spark, small_dir).where(
        "start = '2022-01-01' AND names = 3 AND sizing = 'equal' AND hold_months = 3").collect()
    for r in got:
        assert r.n_trades == len(want[r.market])
        assert r.mean_return == (pytest.approx(np.mean(want[r.market]), abs=0.0051) if want[r.market] else None)


def test_buckets_match_a_loop(spark, landed):
    s = jobs._study(spark, landed)
    companies = {r.ticker: r for r in s.inputs.securities.collect()}
    brand = s.inputs.search
    named = search.search_weekly(read_landed(spark, landed, "company_search"))
    momentum = {}
    for source in (named, brand):  # the brand search replaces the other one
        rows = signals.monthly_interest_yoy(source).collect()
        for who in {(r.market, r.ticker) for r in source.select("market", "ticker").distinct().collect()}:
            momentum[who] = {}
        for r in rows:
            momentum[r.market, r.ticker][r.month] = r.brand_mom
    fwd = {(r.market, r.ticker, r.month): r.fwd for r in s.fwd.where("fwd IS NOT NULL").collect()}
    gates = [(r.market, r.month) for r in s.gate.where("gate = 1").collect()]
    want = {}
    for key in {(c.market, c.bucket) for c in companies.values()}:
        trades, rebalances = [], 0
        for market, month in gates:
            scores = [(-m, c.ord is None, c.ord or 0, t) for t, c in companies.items() if (c.market, c.bucket) == key and market == c.market
                      and (m := momentum.get((market, t), {}).get(month)) is not None]
            if len(scores) >= 2:
                rebalances += 1
                trades += [fwd[market, t, month] for *_, t in sorted(scores)[:2] if (market, t, month) in fwd]
        base = [100 * f for (m, t, _), f in fwd.items() if t in companies and (m, companies[t].bucket) == key]
        want[key] = (len(trades), rebalances if trades else 0, 100 * np.mean(trades) if trades else None, np.mean(base) if base else None)
    got = {(r.market, r.bucket): r for r in variants.bucket_backtest(spark, landed).collect()}
    assert got.keys() == want.keys()
    for key, (n, rebalances, mean, base) in want.items():
        r = got[key]
        assert (r.n_trades, r.n_rebalances) == (n, rebalances)
        assert r.mean_return == (mean if mean is None else pytest.approx(mean, abs=0.0051))
        assert r.baseline_mean == (base if base is None else pytest.approx(base))


def test_buckets_rank_their_companies_once(spark, landed):
    """The summary starts from the stored picks, and doesn't read and rank all search interest again."""
    assert "Window" not in variants.bucket_backtest(spark, landed)._jdf.queryExecution().executedPlan().toString()


def test_room_rate_lags_are_those_of_the_scan(spark, landed, tmp_path):
    got = variants.lodging_ppi_nowcast(spark, landed, out_dir=str(tmp_path))
    scan = jobs.indicator_lag_scan(spark, landed).where("measure = 'lodging_ppi'").drop("measure")
    assert_same(spark.read.parquet(f"{tmp_path}/lodging_ppi_lags"), scan)
    best = {r.market: r for r in nowcast.best_lag(scan, got.select("market")).collect()}
    assert all(r.best_lag_months == best[r.market].best_lag_months for r in got.collect())


def test_walk_forward_uses_earlier_months_only(spark, landed):
    s = jobs._study(spark, landed, jobs.STUDY_CUT)
    x, y = ({(r.market, r.month): r.yoy for r in nowcast.nonnull_yoy(m, ["market"]).collect()} for m in (s.driver_monthly, s.target_monthly))
    want = {}
    for market, month in x:
        train = [(x[k], y[k]) for k in x if k in y and k[0] == market and k[1] < month]
        if len(train) > 6:
            slope, level = np.polyfit(*zip(*train), 1)
            want[market, month] = (len(train), slope * x[market, month] + level, y.get((market, month)))
    got = {(r.market, r.month): r for r in variants.walk_forward_nowcast(spark, landed).collect()}
    assert got.keys() == want.keys() and want
    for key, (n, predicted, actual) in want.items():
        r = got[key]
        assert r.n_train == n and r.predicted_yoy == pytest.approx(predicted, rel=1e-6, abs=1e-6) and r.actual_yoy == actual
        assert r.error == (None if actual is None else pytest.approx(predicted - actual, rel=1e-5, abs=1e-5))


def test_surprises_match_a_loop(spark, landed):
    s = jobs._study(spark, landed)
    reaction = {(r.ticker, r.event_day): r.reaction_pct for r in s.reaction.collect()}
    market = {r.ticker: r.market for r in s.inputs.securities.collect()}
    day = {r.event_id: (r.ticker, r.event_ts.date()) for r in earnings.event_calendar(read_landed(spark, landed, "earnings_events")).collect()}
    want = defaultdict(list)
    for e in read_landed(spark, landed, "earnings_events").collect():
        a, b = e.eps_reported, e.eps_estimate
        if day.get(e.event_id) in reaction and e.ticker in market and None not in (a, b) and a == a and b == b:
            want[market[e.ticker], "beat" if a > b else "miss" if a < b else "in_line"].append((a - b, round(reaction[day[e.event_id]], 2)))
    got = {(r.market, r.outcome): tuple(r)[2:] for r in variants.earnings_surprise_reaction(spark, landed).collect()}
    assert got.keys() == want.keys()
    for key, rows in want.items():
        up = np.mean([r > 0 for _, r in rows])
        assert got[key] == pytest.approx((len(rows), np.mean([d for d, _ in rows]), np.mean([r for _, r in rows]), up))


def test_watchlist_joins_what_is_known(spark, landed):
    rows = variants.earnings_watchlist(spark, landed).collect()
    soon = {r.ticker: r.event_ts for r in jobs.upcoming_events(spark, landed).where("market IS NOT NULL").collect()}
    assert len({r.ticker for r in rows}) == len(rows)
    assert soon == {r.ticker: r.event_ts for r in rows if r.days_out <= 30}
    alerts = {(r.market, r.ticker): r.alert for r in jobs.search_anomaly_scan(spark, landed).collect()}
    for r in rows:
        assert r.search_alert == alerts.get((r.market, r.ticker))
        assert r.watch == ("YES" in (r.search_alert, r.driver_alert))


def test_watcher_goes_on_from_its_states(spark, landed, tmp_path):
    first = variants.regime_watch_run(spark, landed)
    assert first.where("changed").count() > 0
    path = str(tmp_path)
    dry = variants.regime_watch_run(spark, landed, path, dry_run=True)
    assert_same(dry, first)
    assert_same(variants.regime_watch_run(spark, landed, path), first)
    again = variants.regime_watch_run(spark, landed, path)
    assert again.where("changed").count() == 0 and again.where("previous_gate = gate").count() == first.count()


def test_publishing_again_leaves_the_same_tables(spark, small_dir, tmp_path):
    first, second = (variants.published_results(spark, small_dir, str(tmp_path)).collect() for _ in range(2))
    assert sorted(map(str, first)) == sorted(map(str, second))
    assert_same(variants.published_table(spark, str(tmp_path), "study_backtest"), jobs.study_backtest(spark, small_dir))
    assert spark.read.parquet(f"{tmp_path}/runs").count() == 2
