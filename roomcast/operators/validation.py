"""Pooled validation of the gate and significance tests of the backtest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.functions.stats import (
    fixed_decimals, one_sample_t, pearson, share, t_two_sided_p, wilson_bounds,
)

MARKET = ("market",)
ALPHA = 0.05


def _pooled_measures() -> list[Column]:
    """Aggregates over pairs of acceleration ``accel`` and % return ``r``."""
    on = F.col("accel") > 0
    return [pearson(F.col("accel"), F.col("r")).alias("pooled_r"),
            share(F.col("r") > 0, on).alias("signal_on_hit"),
            F.avg(F.when(on, F.col("r"))).alias("signal_on_mean"),
            share(F.col("r") > 0).alias("baseline_hit"),
            F.avg("r").alias("baseline_mean"),
            F.count(F.when(on, F.lit(1))).alias("n_obs"),
            F.count_distinct(F.when(on, F.col("month"))).alias("n_eff")]


def _pooled_columns() -> list[Column | str]:
    """The pooled measures with zero counts for rows without pairs, and the hit rate's interval."""
    lo, hi = wilson_bounds(F.col("signal_on_hit"), F.col("n_eff"))
    return ["pooled_r", "signal_on_hit", "signal_on_mean", "baseline_hit", "baseline_mean",
            F.coalesce("n_obs", F.lit(0)).cast("bigint").alias("n_obs"),
            F.coalesce("n_eff", F.lit(0)).cast("bigint").alias("n_eff"), lo.alias("hit_lo"), hi.alias("hit_hi")]


def pooled_validation(accel: DataFrame, fwd: DataFrame, securities: DataFrame,
                      base: DataFrame, keys: Sequence[str] = MARKET,
                      by: Sequence[str] = ()) -> DataFrame:
    """Pool (acceleration, next-month % return) over every company of the market.

    On-rows have accel > 0.  n_obs counts on-rows, n_eff distinct on-months,
    and the Wilson interval uses n_eff.  ``by`` adds securities columns to
    the grouping (``("bucket",)`` splits franchisors and REITs).
    """
    keys = list(keys)
    by = list(by)
    gkeys = keys + by
    companies = securities.select("ticker", *by)
    pairs = (fwd.where(F.col("fwd").isNotNull()).join(companies, "ticker")
             .join(accel.where(F.col("accel").isNotNull()).select(*keys, "month", "accel"),
                   keys + ["month"])
             .withColumn("r", F.col("fwd") * 100))
    stats = pairs.groupBy(*gkeys).agg(*_pooled_measures())
    rows = base.join(stats, keys, "left") if not by else \
        base.join(securities.select("market", *by).distinct(), "market").join(stats, gkeys, "left")
    return rows.select(*gkeys, *_pooled_columns())


def validation_by_level(accel: DataFrame, fwd: DataFrame, securities: DataFrame,
                        levels: Sequence[str] = ("market", "bucket")) -> DataFrame:
    """The pooled validation over all companies and for every combination of the levels.

    One pass computes all levels as grouping sets; a level that a row covers in full is NULL
    there.  Each return is paired with the acceleration of the company's own market,
    and n_eff counts distinct calendar months, also across markets.  Combinations with
    companies but without pairs have zero counts.
    """
    levels = list(levels)
    companies = securities.select("ticker", *dict.fromkeys(["market", *levels]))
    pairs = (fwd.where(F.col("fwd").isNotNull()).select("ticker", "month", (F.col("fwd") * 100).alias("r"))
             .join(companies, "ticker")
             .join(accel.where(F.col("accel").isNotNull()).select("market", "month", "accel"), ["market", "month"]))
    stats = pairs.cube(*levels).agg(*_pooled_measures())
    every = companies.cube(*levels).agg(F.count(F.lit(1)).alias("_companies")).select(*[F.col(c).alias(f"_{c}") for c in levels])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in levels]
    rows = every.join(stats, same, "left").select(*[F.col(f"_{c}").alias(c) for c in levels], *[c for c in stats.columns if c not in levels])
    return rows.select(*levels, *_pooled_columns())


def hit_rate_interval(pooled: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Wilson interval of the gate-on hit rate with distinct months as n."""
    return pooled.select(*keys, F.col("signal_on_hit").alias("p"), F.col("n_eff").alias("n"),
                         "hit_lo", "hit_hi")


def _t_test(values: DataFrame, keys, value_col: str, n_name: str, t_name: str,
            p_name: str, base: DataFrame) -> DataFrame:
    g = values.groupBy(*keys).agg(F.count(value_col).alias("_n"), F.avg(value_col).alias("_m"),
                                  F.stddev_samp(value_col).alias("_sd"))
    n = F.coalesce("_n", F.lit(0))
    t = one_sample_t(F.col("_m"), F.col("_sd"), n)
    return (base.join(g, list(keys), "left")
            .select(*keys, n.cast("bigint").alias(n_name), t.alias(t_name),
                    t_two_sided_p(t, (n - 1).cast("double")).alias(p_name)))


def position_ttest(trades: DataFrame, base: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """One-sample t test that the mean per-position return is zero (n - 1 df)."""
    return _t_test(trades, list(keys), "fwd_return_pct", "n_positions", "naive_t",
                   "naive_p", base)


def clustered_ttest(trades: DataFrame, base: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """The same test on one mean return per rebalance month."""
    keys = list(keys)
    monthly = trades.groupBy(*keys, "rebalance").agg(F.avg("fwd_return_pct").alias("m"))
    return _t_test(monthly, keys, "m", "n_months", "clustered_t", "clustered_p", base)


def gate_welch_test(gate: DataFrame, ew: DataFrame, base: DataFrame,
                    keys: Sequence[str] = MARKET) -> DataFrame:
    """Welch test of equal-weight return in gate-on against gate-off months.

    df is the Welch-Satterthwaite value and the p-value uses it unrounded.
    """
    keys = list(keys)
    joined = gate.select(*keys, "month", "gate").join(
        ew.select(*keys, "month", "ew_return"), keys + ["month"])
    on, off = F.col("gate") == 1, F.col("gate") == 0
    r = F.col("ew_return")
    g = joined.groupBy(*keys).agg(
        F.count(F.when(on, r)).alias("n_on"), F.avg(F.when(on, r)).alias("gate_on_mean"),
        F.var_samp(F.when(on, r)).alias("v_on"),
        F.count(F.when(off, r)).alias("n_off"), F.avg(F.when(off, r)).alias("gate_off_mean"),
        F.var_samp(F.when(off, r)).alias("v_off"))
    a = F.col("v_on") / F.col("n_on")
    b = F.col("v_off") / F.col("n_off")
    ok = (F.col("n_on") >= 2) & (F.col("n_off") >= 2) & ((a + b) > 0)
    t = F.when(ok, (F.col("gate_on_mean") - F.col("gate_off_mean")) / F.sqrt(a + b))
    df = F.when(ok, (a + b) * (a + b) / (a * a / (F.col("n_on") - 1)
                                         + b * b / (F.col("n_off") - 1)))
    return (base.join(g, keys, "left")
            .select(*keys, "gate_on_mean", "gate_off_mean", t.alias("gate_t"),
                    df.alias("gate_df"), t_two_sided_p(t, df).alias("gate_p")))


def p_label(p: Column, alpha: float = ALPHA) -> Column:
    """'n/a', or 'p = 0.123 (significant)' / '(not significant)' at ``alpha``."""
    text = F.concat(F.lit("p = "), fixed_decimals(p, 3))
    return (F.when(p.isNull(), F.lit("n/a"))
            .when(p < alpha, F.concat(text, F.lit(" (significant)")))
            .otherwise(F.concat(text, F.lit(" (not significant)"))))


def strategy_significance(naive: DataFrame, clustered: DataFrame, welch: DataFrame,
                          base: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Per-position, month-clustered and gate on/off tests with significance labels."""
    keys = list(keys)
    return (base.join(naive, keys, "left").join(clustered, keys, "left")
            .join(welch, keys, "left")
            .select(*keys, F.coalesce("n_positions", F.lit(0)).cast("bigint").alias("n_positions"),
                    F.coalesce("n_months", F.lit(0)).cast("bigint").alias("n_months"),
                    "naive_t", "naive_p", "clustered_t", "clustered_p", "gate_on_mean",
                    "gate_off_mean", "gate_t", "gate_p",
                    p_label(F.col("naive_p")).alias("naive_label"),
                    p_label(F.col("clustered_p")).alias("clustered_label"),
                    p_label(F.col("gate_p")).alias("gate_label")))


def _pooled_sql(by_bucket: bool) -> str:
    from roomcast.operators.transforms import DRIVER_ACCELERATION_SQL, FORWARD_RETURN_SQL
    by = ", s.bucket" if by_bucket else ""
    grp = ", bucket" if by_bucket else ""
    base = ("SELECT DISTINCT market, bucket FROM securities" if by_bucket
            else "SELECT DISTINCT market FROM securities")
    z = 1.96
    return f"""
WITH a AS ({DRIVER_ACCELERATION_SQL}), f AS ({FORWARD_RETURN_SQL}),
p AS (SELECT f.market{by}, f.month, a.accel, f.fwd * 100 AS r
      FROM f JOIN securities s ON s.ticker = f.ticker
      JOIN a ON a.market = f.market AND a.month = f.month
      WHERE f.fwd IS NOT NULL AND a.accel IS NOT NULL),
st AS (SELECT market{grp},
              CASE WHEN stddev_samp(accel) > 0 AND stddev_samp(r) > 0 THEN corr(accel, r) END
              AS pooled_r,
              avg(CASE WHEN r > 0 THEN 1.0 ELSE 0.0 END) FILTER (WHERE accel > 0) AS signal_on_hit,
              avg(r) FILTER (WHERE accel > 0) AS signal_on_mean,
              avg(CASE WHEN r > 0 THEN 1.0 ELSE 0.0 END) AS baseline_hit,
              avg(r) AS baseline_mean,
              count(*) FILTER (WHERE accel > 0) AS n_obs,
              count(DISTINCT month) FILTER (WHERE accel > 0) AS n_eff
       FROM p GROUP BY market{grp}),
j AS (SELECT b.*, st.pooled_r, st.signal_on_hit, st.signal_on_mean, st.baseline_hit,
             st.baseline_mean, coalesce(st.n_obs, 0) AS n_obs, coalesce(st.n_eff, 0) AS n_eff
      FROM ({base}) b LEFT JOIN st USING (market{grp}))
SELECT *,
  CASE WHEN n_eff > 0 AND signal_on_hit IS NOT NULL THEN
    (signal_on_hit + {z * z} / (2 * n_eff)
     - {z} * sqrt(signal_on_hit * (1 - signal_on_hit) / n_eff + {z * z} / (4 * n_eff * n_eff)))
    / (1 + {z * z} / n_eff) END AS hit_lo,
  CASE WHEN n_eff > 0 AND signal_on_hit IS NOT NULL THEN
    (signal_on_hit + {z * z} / (2 * n_eff)
     + {z} * sqrt(signal_on_hit * (1 - signal_on_hit) / n_eff + {z * z} / (4 * n_eff * n_eff)))
    / (1 + {z * z} / n_eff) END AS hit_hi
FROM j
"""


# DuckDB statements of the pooled validation, overall and per bucket.
POOLED_VALIDATION_SQL = _pooled_sql(by_bucket=False)
BUCKET_VALIDATION_SQL = _pooled_sql(by_bucket=True)
HIT_RATE_INTERVAL_SQL = f"""
SELECT market, signal_on_hit AS p, n_eff AS n, hit_lo, hit_hi FROM ({POOLED_VALIDATION_SQL}) v
"""



def _trades_sql():
    from roomcast.operators.selection import BACKTEST_TRADES_SQL
    return BACKTEST_TRADES_SQL


def _one_sample_sql(values: str, n_name: str, t_name: str, p_name: str) -> str:
    from roomcast.functions.stats import t_two_sided_p_sql
    return f"""
WITH v AS ({values}),
g AS (SELECT market, count(x) AS n, avg(x) AS m, stddev_samp(x) AS sd FROM v GROUP BY market),
b AS (SELECT DISTINCT market FROM securities WHERE traded),
j AS (SELECT b.market, coalesce(g.n, 0) AS n,
             CASE WHEN g.n >= 2 AND g.sd > 0 THEN g.m / (g.sd / sqrt(g.n)) END AS t
      FROM b LEFT JOIN g USING (market))
SELECT market, n AS {n_name}, t AS {t_name}, {t_two_sided_p_sql("t", "(n - 1)")} AS {p_name}
FROM j
"""


# t tests of the mean per-position return and of one mean per rebalance month.
POSITION_TTEST_SQL = _one_sample_sql(
    f"SELECT market, fwd_return_pct AS x FROM ({_trades_sql()}) t",
    "n_positions", "naive_t", "naive_p")
CLUSTERED_TTEST_SQL = _one_sample_sql(
    f"SELECT market, avg(fwd_return_pct) AS x FROM ({_trades_sql()}) t GROUP BY market, rebalance",
    "n_months", "clustered_t", "clustered_p")


def _welch_sql() -> str:
    from roomcast.functions.stats import t_two_sided_p_sql
    from roomcast.operators.risk import EQUAL_WEIGHT_RETURN_SQL
    from roomcast.operators.signals import DEMAND_GATE_SQL
    return f"""
WITH j AS (SELECT g.market, g.gate, e.ew_return AS r FROM ({DEMAND_GATE_SQL}) g
           JOIN ({EQUAL_WEIGHT_RETURN_SQL}) e USING (market, month)),
s AS (SELECT market,
             count(r) FILTER (WHERE gate = 1) AS n_on, avg(r) FILTER (WHERE gate = 1) AS m_on,
             var_samp(r) FILTER (WHERE gate = 1) AS v_on,
             count(r) FILTER (WHERE gate = 0) AS n_off, avg(r) FILTER (WHERE gate = 0) AS m_off,
             var_samp(r) FILTER (WHERE gate = 0) AS v_off
      FROM j GROUP BY market),
w AS (SELECT *, v_on / n_on AS a, v_off / n_off AS b FROM s),
x AS (SELECT market, m_on, m_off,
             CASE WHEN n_on >= 2 AND n_off >= 2 AND a + b > 0 THEN (m_on - m_off) / sqrt(a + b) END
             AS t,
             CASE WHEN n_on >= 2 AND n_off >= 2 AND a + b > 0
                  THEN (a + b) * (a + b) / (a * a / (n_on - 1) + b * b / (n_off - 1)) END AS df
      FROM w),
mk AS (SELECT DISTINCT market FROM securities)
SELECT mk.market, x.m_on AS gate_on_mean, x.m_off AS gate_off_mean, x.t AS gate_t,
       x.df AS gate_df, {t_two_sided_p_sql("x.t", "x.df")} AS gate_p
FROM mk LEFT JOIN x USING (market)
"""


# Welch test of equal-weight returns in gate-on against gate-off months.
GATE_WELCH_TEST_SQL = _welch_sql()


def _label_sql(p: str) -> str:
    return (f"CASE WHEN {p} IS NULL THEN 'n/a' "
            f"WHEN {p} < {ALPHA} THEN 'p = ' || printf('%.3f', {p}) || ' (significant)' "
            f"ELSE 'p = ' || printf('%.3f', {p}) || ' (not significant)' END")


# All three tests per market with significance labels.
STRATEGY_SIGNIFICANCE_SQL = f"""
WITH a AS ({POSITION_TTEST_SQL}), c AS ({CLUSTERED_TTEST_SQL}), w AS ({GATE_WELCH_TEST_SQL})
SELECT a.market, a.n_positions, c.n_months, a.naive_t, a.naive_p, c.clustered_t, c.clustered_p,
       w.gate_on_mean, w.gate_off_mean, w.gate_t, w.gate_p,
       {_label_sql("a.naive_p")} AS naive_label, {_label_sql("c.clustered_p")} AS clustered_label,
       {_label_sql("w.gate_p")} AS gate_label
FROM a JOIN c USING (market) LEFT JOIN w USING (market)
"""
