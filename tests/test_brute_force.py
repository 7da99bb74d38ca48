"""Composite queries against plain pandas loops over the same cleaned inputs.

The cleaned inputs themselves are checked against SQL elsewhere; here the
Spark plans of the composed queries are compared with direct per-group
computations written for clarity, not speed.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from roomcast.operators import nowcast
from roomcast.plans import jobs
from roomcast.plans.inputs import StudyInputs
from roomcast.plans.study import Study


@pytest.fixture(scope="module")
def study(spark, small_dir):
    return Study(StudyInputs.stored(spark, small_dir))


@pytest.fixture(scope="module")
def frames(study):
    i = study.inputs
    return {
        "driver": i.driver.toPandas(), "search": i.search.toPandas(),
        "labor": i.labor.toPandas(), "closes": i.closes.toPandas(),
        "securities": i.securities.toPandas(), "calendar": i.calendar.toPandas(),
    }


def _month(d):
    return pd.Timestamp(d).to_period("M").to_timestamp().date()


def _yoy(values: pd.Series, periods: int) -> pd.Series:
    base = values.shift(periods)
    out = (values / base.where(base != 0) - 1) * 100
    return out.where(values.notna() & base.notna() & (base != 0))


def _monthly(df, key_cols, date_col, value_col):
    df = df.assign(month=df[date_col].map(_month))
    out = []
    for key, g in df.groupby(key_cols):
        m = g.groupby("month")[value_col].mean()
        idx = pd.period_range(min(m.index), max(m.index), freq="M").to_timestamp().date
        s = m.reindex(idx)
        out.append(pd.DataFrame({**dict(zip(key_cols, key if isinstance(key, tuple) else (key,))),
                                 "month": idx, "value": s.values}))
    return pd.concat(out, ignore_index=True)


def _gate(frames):
    m = _monthly(frames["driver"], ["market"], "date", "value")
    rows = []
    for market, g in m.groupby("market"):
        g = g.sort_values("month")
        yoy = _yoy(g["value"].reset_index(drop=True), 12)
        acc = yoy - yoy.shift(1)
        for month, y, a in zip(g["month"], yoy, acc):
            if pd.notna(a):
                rows.append((market, month, y, a, int(a > 0)))
    return pd.DataFrame(rows, columns=["market", "month", "yoy", "accel", "gate"])


def test_demand_gate_brute(study, frames):
    want = _gate(frames)
    got = study.gate.toPandas()
    merged = want.merge(got, on=["market", "month"], suffixes=("", "_s"))
    assert len(merged) == len(want) == len(got)
    assert np.allclose(merged["accel"], merged["accel_s"])
    assert (merged["gate"] == merged["gate_s"]).all()


def test_backtest_trades_brute(study, frames, spark, small_dir):
    gate = _gate(frames)
    sec = frames["securities"]
    traded = sec[sec["traded"]]
    mom = _monthly(frames["search"], ["market", "ticker"], "week", "interest")
    mom = mom.sort_values(["market", "ticker", "month"])
    mom["brand_mom"] = mom.groupby(["market", "ticker"])["value"].transform(lambda s: _yoy(s.reset_index(drop=True), 12).values)
    month_end = []
    closes = frames["closes"].assign(month=frames["closes"]["trade_date"].map(_month))
    for ticker, g in closes.groupby("ticker"):
        last = g[g["close"].notna()].sort_values("trade_date").groupby("month")["close"].last()
        idx = pd.period_range(min(g["month"]), max(g["month"]), freq="M").to_timestamp().date
        s = last.reindex(idx)
        fwd = s.shift(-1) / s.where(s != 0) - 1
        month_end.append(pd.DataFrame({"ticker": ticker, "month": idx, "fwd": fwd.values}))
    fwd = pd.concat(month_end)
    rows = []
    for _, gr in gate[gate["gate"] == 1].iterrows():
        cand = traded[traded["market"] == gr["market"]].merge(
            mom[(mom["market"] == gr["market"]) & (mom["month"] == gr["month"])][["ticker", "brand_mom"]],
            on="ticker")
        cand = cand[cand["brand_mom"].notna()]
        if len(cand) < 2:
            continue
        cand = cand.sort_values(["brand_mom", "ord", "ticker"], ascending=[False, True, True]).head(2)
        for rank, (_, c) in enumerate(cand.iterrows(), start=1):
            f = fwd[(fwd["ticker"] == c["ticker"]) & (fwd["month"] == gr["month"])]["fwd"]
            if len(f) and pd.notna(f.iloc[0]):
                rows.append((gr["market"], gr["month"].strftime("%Y-%m"), rank, c["ticker"],
                             round(gr["accel"], 2), round(c["brand_mom"], 2),
                             round(f.iloc[0] * 100, 2)))
    want = sorted(rows)
    got = sorted(tuple(r) for r in jobs._trade_columns(study.trades).collect())
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:4] == b[:4]
        assert np.allclose(a[4:], b[4:], atol=0.0101)


def test_lag_correlation_brute(study, frames):
    drv = _monthly(frames["driver"], ["market"], "date", "value")
    lab = frames["labor"][frames["labor"]["measure"] == "accom_emp"]
    tgt = _monthly(lab, ["market"], "month", "value")
    rows = []
    for market in sorted(set(drv["market"]) & set(tgt["market"])):
        d = drv[drv["market"] == market].sort_values("month")
        d = d.assign(yoy=_yoy(d["value"].reset_index(drop=True), 12).values).dropna(subset=["yoy"])
        t = tgt[tgt["market"] == market].sort_values("month")
        t = t.assign(yoy=_yoy(t["value"].reset_index(drop=True), 12).values).dropna(subset=["yoy"])
        d = d.reset_index(drop=True)
        pos = {m: i for i, m in enumerate(d["month"])}
        for lag in range(7):
            pairs = [(d["yoy"][pos[m] - lag], y) for m, y in zip(t["month"], t["yoy"])
                     if m in pos and pos[m] - lag >= 0]
            if len(pairs) > 6:
                x, y = np.array(pairs).T
                r = np.corrcoef(x, y)[0, 1] if x.std() > 0 and y.std() > 0 else None
                rows.append((market, lag, r, len(pairs)))
    got = {(r.market, r.lag_months): (r.r, r.n) for r in study.lag_table.collect()}
    assert len(got) == len(rows)
    for market, lag, r, n in rows:
        gr, gn = got[(market, lag)]
        assert gn == n
        assert (gr is None and r is None) or abs(gr - r) < 1e-9


def test_weekly_signals_brute(study, frames):
    drv = frames["driver"].assign(week=frames["driver"]["date"].map(
        lambda d: d + dt.timedelta(days=(6 - d.weekday()) % 7)))
    sec = frames["securities"]
    out = []

    def z_of(values):
        yoy = _yoy(values.reset_index(drop=True), 52)
        ok = yoy.dropna()
        sd = ok.std(ddof=1) if len(ok) > 1 else np.nan
        return ((yoy - ok.mean()) / sd) if sd and sd > 0 else pd.Series([np.nan] * len(yoy))

    for market, g in drv.groupby("market"):
        w = g.groupby("week")["value"].mean()
        weeks = pd.date_range(min(w.index), max(w.index), freq="7D").date
        spine = set(weeks)
        series = {"driver_yoy": w.reindex(weeks)}
        srch = frames["search"][(frames["search"]["market"] == market)
                                & frames["search"]["ticker"].isin(sec[sec["traded"]]["ticker"])]
        for ticker, s in srch.groupby("ticker"):
            sw = s.groupby("week")["interest"].mean()
            series[f"search_{ticker}"] = sw.reindex(pd.date_range(min(sw.index), max(sw.index), freq="7D").date)
        lab = frames["labor"][(frames["labor"]["market"] == market)
                              & (frames["labor"]["measure"] == "job_openings")].sort_values("month")
        if len(lab):
            first = lab["month"].iloc[0]
            last = lab["month"].iloc[-1]
            sundays = pd.date_range(first + dt.timedelta(days=(6 - first.weekday()) % 7),
                                    last + dt.timedelta(days=(6 - last.weekday()) % 7), freq="7D").date
            vals = [lab[lab["month"] <= s]["value"].iloc[-1] for s in sundays]
            series["aux_yoy"] = pd.Series(vals, index=sundays)
        for name, s in series.items():
            z = z_of(s)
            for wk, zz in zip(s.index, z):
                if wk in spine:
                    out.append((market, name, wk, None if pd.isna(zz) else float(zz)))
    got = {(r.market, r.signal, r.week): r.z for r in study.weekly_signals.collect()}
    assert len(got) == len(out)
    for market, name, wk, z in out:
        g = got[(market, name, wk)]
        assert (g is None and z is None) or abs(g - z) < 1e-9


def test_event_features_brute(study, frames):
    search = frames["search"].dropna(subset=["interest"])
    closes = frames["closes"].dropna(subset=["close"])
    days = {(r.ticker, r.event_ts.date()) for r in frames["calendar"].itertuples()}
    want_z, want_r = {}, {}
    for ticker, day in days:
        s = search[(search["ticker"] == ticker) & (search["week"] < day)].sort_values("week")["interest"]
        if len(s) >= 30:
            base = s.iloc[-52:]
            sd = base.std(ddof=1)
            if sd > 0:
                want_z[(ticker, day)] = (s.iloc[-4:].mean() - base.mean()) / sd
        c = closes[closes["ticker"] == ticker].sort_values("trade_date")
        before = c[c["trade_date"] <= day]
        after = c[c["trade_date"] > day]
        if len(before) and len(after) >= 3 and before["close"].iloc[-1] != 0:
            want_r[(ticker, day)] = (after["close"].iloc[2] / before["close"].iloc[-1] - 1) * 100
    got_z = {(r.ticker, r.event_day): r.pre_search_z for r in study.pre_event.collect()}
    got_r = {(r.ticker, r.event_day): r.reaction_pct for r in study.reaction.collect()}
    assert set(got_z) == set(want_z) and set(got_r) == set(want_r)
    assert all(abs(got_z[k] - want_z[k]) < 1e-9 for k in want_z)
    assert all(abs(got_r[k] - want_r[k]) < 1e-9 for k in want_r)


def _t_two_sided(t: float, df: float) -> float:
    """Two-sided Student t tail by direct integration of the density.

    With s = sqrt(df) tan(theta) the tail integral becomes the integral of
    cos(theta)^(df - 1) from atan(|t| / sqrt(df)) to pi/2 (Simpson's rule).
    """
    from math import atan, cos, exp, lgamma, pi, sqrt
    lo = atan(abs(t) / sqrt(df))
    n = 20000
    h = (pi / 2 - lo) / n
    total = 0.0
    for i in range(n + 1):
        w = 1 if i in (0, n) else (4 if i % 2 else 2)
        total += w * max(cos(min(lo + i * h, pi / 2)), 0.0) ** (df - 1)
    return 2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi) * total * h / 3


def test_significance_brute(study, spark):
    trades = jobs._trade_columns(study.trades).toPandas()
    sig = {r.market: r for r in study.significance.collect()}
    for market, g in trades.groupby("market"):
        x = g["fwd_return_pct"].to_numpy()
        s = sig[market]
        assert s.n_positions == len(x)
        if len(x) >= 2 and x.std(ddof=1) > 0:
            t = x.mean() / (x.std(ddof=1) / np.sqrt(len(x)))
            assert s.naive_t == pytest.approx(t, rel=1e-9)
            assert s.naive_p == pytest.approx(_t_two_sided(t, len(x) - 1), abs=1e-7)
        monthly = g.groupby("rebalance")["fwd_return_pct"].mean().to_numpy()
        assert s.n_months == len(monthly)
        if len(monthly) >= 2 and monthly.std(ddof=1) > 0:
            t = monthly.mean() / (monthly.std(ddof=1) / np.sqrt(len(monthly)))
            assert s.clustered_p == pytest.approx(_t_two_sided(t, len(monthly) - 1), abs=1e-7)
        if s.naive_p is not None:
            assert s.naive_label == "p = %.3f (%s)" % (
                s.naive_p, "significant" if s.naive_p < 0.05 else "not significant")


def test_gate_welch_brute(study):
    joined = study.gate.join(study.ew, ["market", "month"]).toPandas()
    welch = {r.market: r for r in study.welch_test.collect()}
    for market, g in joined.groupby("market"):
        on = g[g["gate"] == 1]["ew_return"].to_numpy()
        off = g[g["gate"] == 0]["ew_return"].to_numpy()
        w = welch[market]
        if len(on) < 2 or len(off) < 2:
            assert w.gate_p is None
            continue
        a, b = on.var(ddof=1) / len(on), off.var(ddof=1) / len(off)
        t = (on.mean() - off.mean()) / np.sqrt(a + b)
        df = (a + b) ** 2 / (a * a / (len(on) - 1) + b * b / (len(off) - 1))
        assert w.gate_t == pytest.approx(t, rel=1e-9)
        assert w.gate_df == pytest.approx(df, rel=1e-9)
        assert w.gate_p == pytest.approx(_t_two_sided(t, df), abs=1e-7)


def test_correlation_test_brute(study):
    rows = study.changes.collect()
    tests = {r.market: r for r in nowcast.correlation_test(study.changes).collect()}
    for c in rows:
        r, n = c.r_deseason, c.r_deseason_n
        got = tests[c.market]
        if r is None or n < 3:
            assert got.p is None
        elif abs(r) < 1:
            t = r * np.sqrt((n - 2) / (1 - r * r))
            assert got.t == pytest.approx(t, rel=1e-9)
            assert got.p == pytest.approx(_t_two_sided(t, n - 2), abs=1e-7)
