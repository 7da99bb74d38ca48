"""Jobs about the past, against DuckDB statements and plain loops over the landed tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomcast.operators import anomalies, daily_read, risk, selection, validation
from roomcast.plans import history, jobs
from roomcast.sources import close_history, feed_profile
from roomcast.sources.tables import QUOTES, read_landed
from roomcast.streaming import late_loads

from .frames import close_rows, duck, duck_rows, spark_rows

SQL = {
    "point_in_time_closes": (history.point_in_time_closes, close_history.MONTH_END_AS_KNOWN_SQL),
    "alert_episodes": (history.alert_episodes, anomalies.ALERT_EPISODES_SQL),
    "daily_travel_read": (history.daily_travel_read, daily_read.DAILY_READ_SQL),
    "late_load_monitor": (history.late_load_monitor, late_loads.WEEKLY_LOADS_SQL),
}


@pytest.fixture(params=["small_dir", "odd_dir"])
def landed(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, landed, name):
    job, sql = SQL[name]
    df = job(spark, landed)
    con = duck(landed)
    assert [c[0] for c in con.execute(f"DESCRIBE {sql}").fetchall()] == df.columns
    ok, why = close_rows(spark_rows(df, df.columns), duck_rows(con, sql, df.columns))
    assert ok, why


def quote(ticker, day, close, loaded, market="m"):
    """A vendor row made up for the test; the load time is ``MM-DD HH`` of 2024."""
    return (ticker, market, dt.date(2024, *map(int, day.split("-"))), close, 1,
            dt.datetime.strptime(f"2024-{loaded}", "%Y-%m-%d %H").replace(tzinfo=dt.timezone.utc))


MADE_UP = [quote("A", "1-30", 10.0, "01-30 22"), quote("A", "1-31", 11.0, "01-31 22"), quote("A", "1-31", 12.0, "02-01 00"),
           quote("A", "1-31", None, "03-05 09"), quote("A", "1-30", 10.0, "01-30 22"), quote("A", "4-02", float("nan"), "04-02 22"),
           quote("B", "1-31", 5.0, "02-10 00"), quote("B", "2-01", 6.0, "02-01 22"), quote("B", "2-01", 7.0, "02-29 23")]


def test_closes_known_on_any_day(spark):
    quotes = spark.createDataFrame(MADE_UP, QUOTES)
    versions = close_history.close_versions(quotes)
    for day in [dt.date(2024, 1, 30) + dt.timedelta(days=i) for i in (0, 1, 2, 3, 11, 12, 30, 31, 35, 36, 80)]:
        start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        want = {}
        for t, _, d, close, _, loaded in sorted(MADE_UP, key=lambda q: q[5]):
            if loaded < start:
                want[t, d] = None if close != close else close
        assert {(r.ticker, r.trade_date): r.close for r in close_history.closes_as_of(versions, str(day)).collect()} == want
        wanted = spark.createDataFrame([(t, d, day, "x") for t, d in {(q[0], q[2]) for q in MADE_UP}],
                                       "ticker string, trade_date date, as_of date, market string")
        got = close_history.closes_known_on(versions, wanted).collect()
        assert {(r.ticker, r.trade_date): r.close for r in got} == {(q[0], q[2]): want.get((q[0], q[2])) for q in MADE_UP}


def test_month_ends_keep_what_was_known(spark):
    rows = close_history.month_end_as_known(close_history.close_versions(spark.createDataFrame(MADE_UP, QUOTES))).collect()
    got = {(r.ticker, r.month.month): (r.known_close, r.today_close, r.changed) for r in rows}
    assert got == {("A", 1): (11.0, 10.0, True), ("A", 2): (None, None, False), ("A", 3): (None, None, False), ("A", 4): (None, None, False),
                   ("B", 1): (None, 5.0, True), ("B", 2): (7.0, 7.0, False)}


def page_figures(html):
    """Dates and counts of a page's first table, the first row of a date winning."""
    table = re.search(r"(?is)<table\b.*?</table>", html)
    bodies = re.findall(r"(?is)<tbody\b[^>]*>(.*?)</tbody>", table.group()) if table else []
    out = {}
    for row in re.findall(r"(?is)<tr\b[^>]*>(.*?)</tr>", "".join(bodies) or (table.group() if table else "")):
        cells = [re.sub(r"[,\s ]", "", c) for c in re.findall(r"(?is)<td\b[^>]*>(.*?)</td>", row)]
        if cells and re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", cells[0]):
            month, day, year = map(int, cells[0].split("/"))
            out.setdefault(("driver", dt.date(year, month, day)), float(cells[1]) if re.fullmatch("[0-9]+", cells[1]) else None)
    return out


def payload_figures(body):
    out = {}
    for series in body["Results"].get("series") or []:
        for o in series["data"]:
            if re.fullmatch("M(0[1-9]|1[0-2])", o["period"]):
                text = o["value"].replace(",", "")
                out[series["seriesID"], dt.date(int(o["year"]), int(o["period"][1:]), 1)] = float(text) if re.fullmatch(r"-?[0-9.]+", text) else None
    return out


def test_revisions_match_a_loop(spark, landed):
    groups = defaultdict(list)
    for p in read_landed(spark, landed, "checkpoint_pages").collect():
        groups["driver", p.market, p.page_year].append((p.fetched_at, p.page_id, page_figures(p.html)))
    for p in read_landed(spark, landed, "labor_payloads").collect():
        body = json.loads(p.body)
        if body["status"] == "REQUEST_SUCCEEDED":
            groups["labor", p.market, None].append((p.requested_at, p.payload_id, payload_figures(body)))
    want = set()
    for (source, market, _), landings in groups.items():
        landings.sort(key=lambda x: x[:2])
        for (_, _, old), (_, i, new) in zip(landings, landings[1:]):
            for key in old.keys() | new.keys():
                change = "added" if key not in old else "removed" if key not in new else "revised"
                if change != "revised" or old[key] != new[key]:
                    want.add((source, market, i, *key, change, old.get(key), new.get(key)))
    got = [tuple(r) for r in history.landing_revisions(spark, landed).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_feed_profile_estimates(spark, landed):
    week = F.date_add(F.date_trunc("week", "trade_date").cast("date"), 6)
    quotes = read_landed(spark, landed, "quotes").withColumn("week", week)
    counts = [F.count("*").alias("n"), F.count_distinct("ticker").alias("t"), F.count_distinct("ticker", "trade_date").alias("d")]
    exact = {(r.market, r.year): r for r in quotes.groupBy("market", F.year("week").alias("year")).agg(*counts).collect()}
    got = {(r.market, r.year): r for r in history.feed_profile(spark, landed).collect()}
    assert got.keys() == exact.keys()
    for key, r in exact.items():
        assert (got[key].n_rows, got[key].companies, got[key].company_days) == (r.n, pytest.approx(r.t, rel=0.05), pytest.approx(r.d, rel=0.05))
    # A span of weeks over all markets, from two landings that share some rows.
    a, b = (feed_profile.weekly_summaries(quotes.where(c)) for c in ("volume % 3 < 2 OR volume IS NULL", "volume % 3 > 0"))
    r = feed_profile.feed_size(a.unionByName(b), first_week="2021-02-07", last_week="2023-07-30").first()
    x = quotes.where("week BETWEEN '2021-02-07' AND '2023-07-30'").agg(*counts).first()
    assert (r.companies, r.company_days) == (pytest.approx(x.t, rel=0.05), pytest.approx(x.d, rel=0.05)) and r.n_rows > x.n


def test_ongoing_episodes_are_the_flagged_signals(spark, landed):
    ongoing = {(r.market, r.signal) for r in history.alert_episodes(spark, landed).where("ongoing").collect()}
    flagged = {(r.market, r.signal) for r in jobs.anomaly_flags(spark, landed).where("alert = 'YES'").collect()}
    assert ongoing == flagged


def test_later_days_never_change_the_daily_read(spark, small_dir):
    driver = jobs.driver_daily(spark, small_dir)
    cut = "date < '2023-03-04'"
    columns = ["market", "date", "avg_7d", "yoy_7d", "z_1y", "alert"]
    early, late = (spark_rows(x, columns) for x in (daily_read.daily_travel_read(driver.where(cut)), daily_read.daily_travel_read(driver).where(cut)))
    assert early == late


def test_levels_match_separate_runs(spark, landed):
    rows = history.validation_by_level(spark, landed)
    both = jobs.bucket_validation(spark, landed)
    ok, why = close_rows(spark_rows(rows.where("market IS NOT NULL AND bucket IS NOT NULL"), both.columns), spark_rows(both, both.columns))
    assert ok, why
    markets = jobs.pooled_validation(spark, landed)
    ok, why = close_rows(spark_rows(rows.where("market IS NOT NULL AND bucket IS NULL"), markets.columns), spark_rows(markets, markets.columns))
    assert ok, why
    # Over all markets: as if all companies were in one, each with its own market's acceleration.
    s = jobs._study(spark, landed)
    where = s.inputs.securities.select("ticker", "market", "bucket")
    accel = {(r.market, r.month): r.accel for r in s.accel.collect()}
    home = {r.ticker: r for r in where.collect()}
    pairs = [(accel.get((home[r.ticker].market, r.month)), r.fwd * 100, r.month, home[r.ticker].bucket) for r in s.fwd.collect()
             if r.fwd is not None and r.ticker in home]
    for r in rows.where("market IS NULL").collect():
        x = [p for p in pairs if p[0] is not None and r.bucket in (None, p[3])]
        on = [p for p in x if p[0] > 0]
        assert (r.n_obs, r.n_eff) == (len(on), len({p[2] for p in on}))
        assert r.pooled_r == pytest.approx(np.corrcoef([p[0] for p in x], [p[1] for p in x])[0, 1])
        assert (r.signal_on_mean, r.baseline_hit) == (pytest.approx(np.mean([p[1] for p in on])), pytest.approx(np.mean([p[1] > 0 for p in x])))


def test_bucket_without_pairs_has_zero_counts(spark):
    companies = spark.createDataFrame([("A", "m", "reit")], "ticker string, market string, bucket string")
    accel = spark.createDataFrame([], "market string, month date, accel double")
    fwd = spark.createDataFrame([], "ticker string, market string, month date, fwd double")
    rows = validation.validation_by_level(accel, fwd, companies).collect()
    assert len(rows) == 4 and all(r.n_obs == r.n_eff == 0 and r.pooled_r is None and r.hit_lo is None for r in rows)


def test_fifths_match_a_loop(spark, landed, tmp_path):
    s = jobs._study(spark, landed)
    months, fwd = defaultdict(list), {(r.ticker, r.month): r.fwd for r in s.fwd.collect()}
    for r in s.momentum.where("brand_mom IS NOT NULL").collect():
        months[r.month].append((-round(r.brand_mom, 6), r.ord is None, r.ord or 0, r.ticker))
    returns = defaultdict(dict)
    n = defaultdict(int)
    for month, scores in months.items():
        if len(scores) >= 5:
            for i, part in enumerate(np.array_split([x[3] for x in sorted(scores)], 5), 1):
                known = [100 * fwd[t, month] for t in part.tolist() if fwd.get((t, month)) is not None]
                n[i] += len(known)
                if known:
                    returns[i][month] = np.mean(known)
    got = history.momentum_fifths(spark, landed, out_dir=str(tmp_path)).collect()
    assert sorted(r.fifth for r in got) == [1, 2, 3, 4, 5]
    assert spark.read.parquet(f"{tmp_path}/fifth_returns").count() == sum(map(len, returns.values()))
    for r in got:
        x = returns[r.fifth]
        assert (r.n_months, r.n_returns, r.mean_return) == (len(x), n[r.fifth], pytest.approx(np.mean(list(x.values()))))
        gaps = [x[m] - returns[5][m] for m in x if m in returns[5]] if r.fifth < 5 else []
        if gaps:
            assert (r.gap, r.gap_t) == (pytest.approx(np.mean(gaps)), pytest.approx(np.mean(gaps) / np.std(gaps, ddof=1) * len(gaps) ** 0.5))
            assert 0 <= r.gap_p <= 1
        else:
            assert (r.gap, r.gap_t, r.gap_p) == (None, None, None)


def test_fifths_without_returns(spark):
    nothing = spark.createDataFrame([], "fifth int, month date, r double, n long")
    assert [(r.n_months, r.gap) for r in selection.momentum_spread(nothing).collect()] == [(0, None)] * 5


def test_portfolio_of_all_markets(spark, landed, tmp_path):
    s = jobs._study(spark, landed, jobs.STUDY_CUT)
    got = {r.portfolio: r for r in history.all_markets_portfolio(spark, landed, out_dir=str(tmp_path)).collect()}
    assert got.keys() == set(risk.PORTFOLIOS)
    rows = s.returns.collect()
    for name, column in zip(risk.PORTFOLIOS, ("strategy", "baseline")):
        months = defaultdict(list)
        for r in rows:
            months[r.month].append(r[column])
        mean = np.array([np.mean(months[m]) for m in sorted(months)])
        growth = np.cumprod(1 + mean)
        r = got[name]
        assert (r.months, r.total_growth) == (len(mean), pytest.approx(growth[-1]))
        assert r.max_drawdown == pytest.approx((growth / np.maximum.accumulate(growth) - 1).min())
        assert r.invested == pytest.approx(np.mean([x != 0 for m in months.values() for x in m]))
    one = s.returns.where("market = 'us'")
    alone = risk.pooled_portfolio(one, risk.pooled_returns(one), s.series_stats.where("market = 'us'"))
    columns = ["portfolio", "months", "total_growth", "ann_return", "ann_vol", "sharpe", "max_drawdown"]
    ok, why = close_rows(spark_rows(alone, columns), spark_rows(s.series_stats.where("market = 'us'"), columns))
    assert ok, why
