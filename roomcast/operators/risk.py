"""Portfolio returns, equity curves and risk statistics per key row."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomcast.functions.stats import Z_95, finite_or_null, share
from roomcast.operators.selection import traded_forward

MARKET = ("market",)
STRATEGY = "Signal (demand-gated)"
ALWAYS_LONG = "Always-long"
PORTFOLIOS = (STRATEGY, ALWAYS_LONG)
SQRT12 = math.sqrt(12.0)


def equal_weight_return(fwd: DataFrame, securities: DataFrame,
                        keys: Sequence[str] = MARKET) -> DataFrame:
    """Mean next-month % return of the traded companies that have one.

    Columns: keys..., month, ew_return, n.
    """
    keys = list(keys)
    return (traded_forward(fwd, securities).groupBy(*keys, "month")
            .agg(F.avg(F.col("fwd") * 100).alias("ew_return"),
                 F.count(F.lit(1)).cast("bigint").alias("n")))


def strategy_returns(ew: DataFrame, trades: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Monthly strategy (cash when out) and always-long returns as fractions."""
    keys = list(keys)
    held = trades.groupBy(*keys, "month").agg(F.avg("fwd_return_pct").alias("_t"))
    return (ew.join(held, keys + ["month"], "left")
            .select(*keys, "month",
                    F.coalesce(F.col("_t") / 100, F.lit(0.0)).alias("strategy"),
                    (F.col("ew_return") / 100).alias("baseline")))


def equity_curves(returns: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Running products of (1 + r), dated at the start of the signal month."""
    keys = list(keys)
    cum = Window.partitionBy(*keys).orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return returns.select(*keys, "month",
                          F.product(1 + F.col("strategy")).over(cum).alias("strategy_equity"),
                          F.product(1 + F.col("baseline")).over(cum).alias("baseline_equity"))


def portfolio_returns(returns: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Long form: one row per (keys, portfolio, month) with return r."""
    keys = list(keys)
    return returns.select(*keys, "month", F.explode(F.array(
        F.struct(F.lit(STRATEGY).alias("portfolio"), F.col("strategy").alias("r")),
        F.struct(F.lit(ALWAYS_LONG).alias("portfolio"), F.col("baseline").alias("r")),
    )).alias("_p")).select(*keys, "_p.portfolio", "month", "_p.r")


def series_stats(returns: DataFrame, base: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Growth, annualised return and volatility, Sharpe, drawdown and exposure.

    The drawdown peak starts at the first compounded value, not at 1.  Key
    rows without months keep NULL statistics.
    Columns: keys..., portfolio, months, total_growth, ann_return, ann_vol,
    sharpe, max_drawdown, in_market.
    """
    keys = list(keys)
    pkeys = keys + ["portfolio"]
    cum = Window.partitionBy(*pkeys).orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    long = (portfolio_returns(returns, keys)
            .withColumn("_cum", F.product(1 + F.col("r")).over(cum)))
    long = long.withColumn("_dd", F.col("_cum") / F.max("_cum").over(cum) - 1)
    n = F.count("r")
    ann_vol = F.stddev_samp("r") * SQRT12
    stats = (long.groupBy(*pkeys)
             .agg(n.cast("bigint").alias("months"),
                  F.max_by("_cum", "month").alias("total_growth"),
                  ann_vol.alias("ann_vol"),
                  F.avg("r").alias("_mean"),
                  F.min("_dd").alias("max_drawdown"),
                  share(F.col("r") != 0).alias("in_market")))
    stats = stats.select(
        *pkeys, "months", "total_growth",
        finite_or_null(F.pow("total_growth", 12.0 / F.col("months")) - 1).alias("ann_return"),
        "ann_vol",
        F.when(F.col("ann_vol") > 0, F.col("_mean") * 12 / F.col("ann_vol")).alias("sharpe"),
        "max_drawdown", "in_market")
    names = F.explode(F.array(*[F.lit(p) for p in PORTFOLIOS])).alias("portfolio")
    return (base.select(*keys, names).join(stats, pkeys, "left")
            .select(*pkeys, F.coalesce("months", F.lit(0)).cast("bigint").alias("months"),
                    "total_growth", "ann_return", "ann_vol", "sharpe", "max_drawdown",
                    "in_market"))


def pooled_returns(returns: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Monthly returns of one portfolio that holds all key rows in equal parts.

    Key rows in cash count as 0; those without a row in a month leave their part to the
    others.  Columns: by..., month, strategy, baseline.
    """
    return returns.groupBy(*by, "month").agg(F.avg("strategy").alias("strategy"), F.avg("baseline").alias("baseline"))


def pooled_portfolio(returns: DataFrame, monthly: DataFrame, single: DataFrame) -> DataFrame:
    """Risk of holding all markets at once against holding a single one.

    ``returns`` has each market's monthly returns, ``monthly`` those of the pooled
    portfolio and ``single`` each market's :func:`series_stats`.  invested is the share of
    market-months with a return other than 0; single_vol and single_drawdown are means over the
    markets.  Always two rows.
    """
    base = monthly.sparkSession.range(1)
    pooled = series_stats(monthly, base, keys=()).drop("in_market")
    exposure = portfolio_returns(returns).groupBy("portfolio").agg(share(F.col("r") != 0).alias("invested"))
    alone = single.groupBy("portfolio").agg(F.avg("ann_vol").alias("single_vol"), F.avg("max_drawdown").alias("single_drawdown"))
    return pooled.join(exposure, "portfolio", "left").join(alone, "portfolio", "left")


def deployed_stats(returns: DataFrame, base: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Statistics over invested months only, with a Sharpe confidence interval.

    With ``sr = mean / sd``: sharpe = sr * sqrt(12), standard error
    sqrt((1 + sr^2 / 2) / n) * sqrt(12), interval sharpe +- 1.96 se.  Only the
    count is given below two invested months.
    """
    keys = list(keys)
    s = F.col("strategy")
    g = (returns.where(s != 0).groupBy(*keys)
         .agg(F.count(F.lit(1)).alias("n_invested"), F.avg(s).alias("_m"),
              F.stddev_samp(s).alias("_sd")))
    enough = F.col("n_invested") >= 2
    sr = F.when(enough & (F.col("_sd") > 0), F.col("_m") / F.col("_sd"))
    sharpe = sr * SQRT12
    se = F.sqrt((1 + sr * sr / 2) / F.col("n_invested")) * SQRT12
    out = g.select(*keys, "n_invested",
                   F.when(enough, F.col("_m")).alias("mean_per_month"),
                   F.when(enough, finite_or_null(F.pow(1 + F.col("_m"), 12.0) - 1))
                   .alias("ann_rate_deployed"),
                   sharpe.alias("sharpe"), (sharpe - Z_95 * se).alias("sharpe_lo"),
                   (sharpe + Z_95 * se).alias("sharpe_hi"))
    return (base.join(out, keys, "left")
            .select(*keys, F.coalesce("n_invested", F.lit(0)).cast("bigint").alias("n_invested"),
                    "mean_per_month", "ann_rate_deployed", "sharpe", "sharpe_lo", "sharpe_hi"))


def risk_metrics(returns: DataFrame, base: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Gated strategy against always-long: Sharpe and drawdown gaps, deployed stats."""
    keys = list(keys)
    stats = series_stats(returns, base, keys)

    def side(name, prefix):
        return stats.where(F.col("portfolio") == name).select(
            *keys, F.col("months").alias(f"{prefix}_months"),
            F.col("sharpe").alias(f"{prefix}_sharpe"),
            F.col("max_drawdown").alias(f"{prefix}_max_drawdown"))

    dep = deployed_stats(returns, base, keys)
    return (base.join(side(STRATEGY, "signal"), keys, "left")
            .join(side(ALWAYS_LONG, "long"), keys, "left")
            .join(dep, keys, "left")
            .select(*keys, F.coalesce("signal_months", F.lit(0)).cast("bigint").alias("months"),
                    "signal_sharpe", "signal_max_drawdown", "long_sharpe", "long_max_drawdown",
                    (F.col("signal_max_drawdown") - F.col("long_max_drawdown")).alias("dd_gap"),
                    (F.col("signal_sharpe") - F.col("long_sharpe")).alias("sharpe_gap"),
                    "n_invested", F.col("sharpe").alias("deployed_sharpe"),
                    F.col("sharpe_lo").alias("deployed_lo"),
                    F.col("sharpe_hi").alias("deployed_hi")))


# DuckDB statement of the equal-weight basket return over the landed tables.
def _fwd_sql():
    from roomcast.operators.transforms import FORWARD_RETURN_SQL
    return FORWARD_RETURN_SQL


EQUAL_WEIGHT_RETURN_SQL = f"""
SELECT f.market, f.month, avg(f.fwd * 100) AS ew_return, count(*) AS n
FROM ({_fwd_sql()}) f JOIN securities s ON s.ticker = f.ticker AND s.traded
WHERE f.fwd IS NOT NULL
GROUP BY f.market, f.month
"""



def _trades_sql():
    from roomcast.operators.selection import BACKTEST_TRADES_SQL
    return BACKTEST_TRADES_SQL


# Strategy and baseline returns, equity curves and their statistics.
STRATEGY_RETURNS_SQL = f"""
WITH h AS (SELECT market, month, avg(fwd_return_pct) AS t FROM ({_trades_sql()}) tr GROUP BY ALL)
SELECT ew.market, ew.month, coalesce(h.t / 100, 0.0) AS strategy, ew.ew_return / 100 AS baseline
FROM ({EQUAL_WEIGHT_RETURN_SQL}) ew LEFT JOIN h USING (market, month)
"""

EQUITY_CURVES_SQL = f"""
SELECT market, month,
       product(1 + strategy) OVER w AS strategy_equity,
       product(1 + baseline) OVER w AS baseline_equity
FROM ({STRATEGY_RETURNS_SQL}) r
WINDOW w AS (PARTITION BY market ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SERIES_STATS_SQL = f"""
WITH r AS ({STRATEGY_RETURNS_SQL}),
l AS (SELECT market, '{STRATEGY}' AS portfolio, month, strategy AS r FROM r
      UNION ALL SELECT market, '{ALWAYS_LONG}', month, baseline FROM r),
c AS (SELECT *, product(1 + r) OVER (PARTITION BY market, portfolio ORDER BY month
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM l),
d AS (SELECT *, cum / max(cum) OVER (PARTITION BY market, portfolio ORDER BY month
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS dd FROM c),
s AS (SELECT market, portfolio, count(r) AS months, arg_max(cum, month) AS total_growth,
             stddev_samp(r) * sqrt(12) AS ann_vol, avg(r) AS mean, min(dd) AS max_drawdown,
             avg(CASE WHEN r <> 0 THEN 1.0 ELSE 0.0 END) AS in_market
      FROM d GROUP BY market, portfolio),
m AS (SELECT DISTINCT market FROM securities),
p AS (SELECT unnest(['{STRATEGY}', '{ALWAYS_LONG}']) AS portfolio)
SELECT m.market, p.portfolio, coalesce(s.months, 0) AS months, s.total_growth,
       pow(s.total_growth, 12.0 / s.months) - 1 AS ann_return, s.ann_vol,
       CASE WHEN s.ann_vol > 0 THEN s.mean * 12 / s.ann_vol END AS sharpe,
       s.max_drawdown, s.in_market
FROM m CROSS JOIN p LEFT JOIN s USING (market, portfolio)
"""

DEPLOYED_STATS_SQL = f"""
WITH g AS (SELECT market, count(*) AS n, avg(strategy) AS m, stddev_samp(strategy) AS sd
           FROM ({STRATEGY_RETURNS_SQL}) r WHERE strategy <> 0 GROUP BY market),
x AS (SELECT *, CASE WHEN n >= 2 AND sd > 0 THEN m / sd END AS sr FROM g),
mk AS (SELECT DISTINCT market FROM securities)
SELECT mk.market, coalesce(x.n, 0) AS n_invested,
       CASE WHEN x.n >= 2 THEN x.m END AS mean_per_month,
       CASE WHEN x.n >= 2 THEN pow(1 + x.m, 12) - 1 END AS ann_rate_deployed,
       x.sr * sqrt(12) AS sharpe,
       x.sr * sqrt(12) - {Z_95} * sqrt((1 + x.sr * x.sr / 2) / x.n) * sqrt(12) AS sharpe_lo,
       x.sr * sqrt(12) + {Z_95} * sqrt((1 + x.sr * x.sr / 2) / x.n) * sqrt(12) AS sharpe_hi
FROM mk LEFT JOIN x USING (market)
"""

RISK_METRICS_SQL = f"""
WITH s AS ({SERIES_STATS_SQL}), d AS ({DEPLOYED_STATS_SQL}),
a AS (SELECT market, months, sharpe AS signal_sharpe, max_drawdown AS signal_max_drawdown
      FROM s WHERE portfolio = '{STRATEGY}'),
b AS (SELECT market, sharpe AS long_sharpe, max_drawdown AS long_max_drawdown
      FROM s WHERE portfolio = '{ALWAYS_LONG}')
SELECT a.market, a.months, a.signal_sharpe, a.signal_max_drawdown, b.long_sharpe,
       b.long_max_drawdown, a.signal_max_drawdown - b.long_max_drawdown AS dd_gap,
       a.signal_sharpe - b.long_sharpe AS sharpe_gap, d.n_invested,
       d.sharpe AS deployed_sharpe, d.sharpe_lo AS deployed_lo, d.sharpe_hi AS deployed_hi
FROM a JOIN b USING (market) JOIN d USING (market)
"""


# Portfolio statistics as the statistics report shows them.
PORTFOLIO_STATS_SQL = f"""
SELECT market, portfolio, total_growth, ann_return, ann_vol, sharpe, max_drawdown, in_market
FROM ({SERIES_STATS_SQL}) s
"""
