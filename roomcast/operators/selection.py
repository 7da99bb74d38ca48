"""Gated top-k selection and its backtest: a ranking, a join and aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomcast.functions.stats import one_sample_t, round_exact, share, t_two_sided_p

MARKET = ("market",)
TOP_K = 2
FIFTHS = 5


def gated_topk(gate: DataFrame, momentum: DataFrame, keys: Sequence[str] = MARKET,
               k: int = TOP_K) -> DataFrame:
    """The k highest-momentum traded companies in each eligible gate-on month.

    Eligible months have gate = 1 and at least k non-null scores.  Ties go to
    the smaller ``ord`` (NULL last), then the ticker.  ``row_number <= k`` lets Spark
    apply a per-group limit before the window sort completes.
    Columns: keys..., month, rank, ticker, brand_mom, ord, accel.
    """
    keys = list(keys)
    on = (momentum.where(F.col("brand_mom").isNotNull())
          .join(gate.where(F.col("gate") == 1).select(*keys, "month", "accel"),
                keys + ["month"]))
    grp = Window.partitionBy(*keys, "month")
    ranked = Window.partitionBy(*keys, "month").orderBy(
        F.col("brand_mom").desc(), F.col("ord").asc_nulls_last(), "ticker")
    return (on.withColumn("_n", F.count(F.lit(1)).over(grp))
            .withColumn("rank", F.row_number().over(ranked))
            .where((F.col("_n") >= k) & (F.col("rank") <= k))
            .select(*keys, "month", F.col("rank").cast("int").alias("rank"), "ticker",
                    "brand_mom", "ord", "accel"))


def backtest_trades(picks: DataFrame, fwd: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Picks joined to their next-month return; a pick without one is dropped.

    accel, brand_mom and fwd_return_pct are rounded to 2 decimals by the
    exact binary value.  Columns: keys..., month, rebalance, rank, ticker,
    accel, brand_mom, fwd_return_pct.
    """
    keys = list(keys)
    realised = fwd.where(F.col("fwd").isNotNull()).select(*keys, "ticker", "month", "fwd")
    return (picks.join(realised, keys + ["ticker", "month"])
            .select(*keys, "month", F.date_format("month", "yyyy-MM").alias("rebalance"),
                    "rank", "ticker",
                    round_exact(F.col("accel")).alias("accel"),
                    round_exact(F.col("brand_mom")).alias("brand_mom"),
                    round_exact(F.col("fwd") * 100).alias("fwd_return_pct")))


def traded_forward(fwd: DataFrame, securities: DataFrame) -> DataFrame:
    """Forward returns of traded companies where defined."""
    traded = securities.where(F.col("traded")).select("ticker")
    return fwd.where(F.col("fwd").isNotNull()).join(traded, "ticker", "left_semi")


def baseline_stats(fwd: DataFrame, securities: DataFrame, base: DataFrame,
                   keys: Sequence[str] = MARKET) -> DataFrame:
    """Always-long share of positive and mean next-month % return, all months.

    Columns: keys..., baseline_hit, baseline_mean, n.
    """
    keys = list(keys)
    r = F.col("fwd") * 100
    stats = (traded_forward(fwd, securities).groupBy(*keys)
             .agg(share(r > 0).alias("baseline_hit"), F.avg(r).alias("baseline_mean"),
                  F.count(F.lit(1)).alias("n")))
    return (base.join(stats, keys, "left")
            .select(*keys, "baseline_hit", "baseline_mean",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def backtest_summary(trades: DataFrame, picks: DataFrame, baseline: DataFrame,
                     base: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Hit rate, mean, trade and rebalance counts against the baseline.

    n_rebalances counts eligible months whether or not a return was
    realised, but is 0 when there are no trades at all.
    """
    keys = list(keys)
    pct = F.col("fwd_return_pct")
    t = trades.groupBy(*keys).agg(share(pct > 0).alias("hit_rate"),
                                  F.avg(pct).alias("mean_return"),
                                  F.count(F.lit(1)).alias("n_trades"))
    reb = picks.select(*keys, "month").distinct().groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_reb"))
    n_trades = F.coalesce("n_trades", F.lit(0))
    return (base.join(t, keys, "left").join(reb, keys, "left")
            .join(baseline.select(*keys, "baseline_hit", "baseline_mean"), keys, "left")
            .select(*keys, "hit_rate", n_trades.cast("bigint").alias("n_trades"),
                    F.when(n_trades > 0, F.coalesce("_reb", F.lit(0))).otherwise(0)
                    .cast("bigint").alias("n_rebalances"),
                    "mean_return", "baseline_hit", "baseline_mean"))


def score_groups(momentum: DataFrame, groups: int = FIFTHS) -> DataFrame:
    """Companies of all markets ranked by search momentum each month and cut into equal groups.

    Group 1 has the highest scores (6 decimals count); ties go by ``ord`` (NULL last), then
    ticker.  When sizes can't be equal, the first groups hold one more.  Months with fewer
    scores than groups are left out.  A month's companies are ranked together, as a rank needs.
    Columns: month, market, ticker, fifth.
    """
    month = Window.partitionBy("month")
    ranked = month.orderBy(F.desc("_score"), F.asc_nulls_last("ord"), "ticker")
    scored = momentum.where(F.col("brand_mom").isNotNull()).withColumn("_score", F.round("brand_mom", 6))
    return (scored.withColumn("fifth", F.ntile(groups).over(ranked)).withColumn("_n", F.count(F.lit(1)).over(month))
            .where(F.col("_n") >= groups).select("month", "market", "ticker", "fifth"))


def group_returns(ranked: DataFrame, fwd: DataFrame) -> DataFrame:
    """Mean next-month % return of each group and month: ``fifth, month, r, n``."""
    known = fwd.where(F.col("fwd").isNotNull()).select("ticker", "month", "fwd")
    return ranked.join(known, ["ticker", "month"]).groupBy("fifth", "month").agg(
        F.avg(F.col("fwd") * 100).alias("r"), F.count(F.lit(1)).alias("n"))


def momentum_spread(monthly: DataFrame, groups: int = FIFTHS) -> DataFrame:
    """Mean monthly return of each group and its gap to the lowest one, with a t test.

    The gap pairs months in which both groups have a return; all of it is NULL for the lowest group.
    One row per group, also without returns.
    """
    low = monthly.where(F.col("fifth") == groups).select("month", F.col("r").alias("_low"))
    gap = F.when(F.col("fifth") < groups, F.col("r") - F.col("_low"))
    g = monthly.join(low, "month", "left").withColumn("_gap", gap).groupBy("fifth").agg(
        F.count(F.lit(1)).alias("n_months"), F.sum("n").alias("n_returns"), F.avg("r").alias("mean_return"),
        F.avg("_gap").alias("gap"), F.stddev_samp("_gap").alias("_sd"), F.count("_gap").alias("_n"))
    t = one_sample_t(F.col("gap"), F.col("_sd"), F.col("_n"))
    every = monthly.sparkSession.range(1, groups + 1).select(F.col("id").cast("int").alias("fifth"))
    return (every.join(g, "fifth", "left")
            .select("fifth", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_months", "n_returns")],
                    "mean_return", "gap", t.alias("gap_t"), t_two_sided_p(t, (F.col("_n") - 1).cast("double")).alias("gap_p")))


def position_curve(trades: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Growth of one unit compounded trade after trade, in month then rank order."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("rebalance", "rank")
    cum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return trades.select(*keys, F.row_number().over(w).cast("bigint").alias("seq"),
                         "rebalance", "ticker",
                         F.product(1 + F.col("fwd_return_pct") / 100).over(cum).alias("equity"))


def signal_history(trades: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Per rebalance month: picks in rank order, rounded mean return, direction."""
    keys = list(keys)
    g = (trades.groupBy(*keys, "rebalance")
         .agg(F.sort_array(F.collect_list(F.struct("rank", "ticker"))).alias("_p"),
              F.avg("fwd_return_pct").alias("_m")))
    mean = round_exact(F.col("_m"))
    return g.select(*keys, "rebalance",
                    F.array_join(F.transform("_p", lambda s: s["ticker"]), ", ").alias("picks"),
                    mean.alias("mean_return"),
                    F.when(mean > 0, "up").otherwise("down").alias("direction"))


# DuckDB statement of the always-long baseline over the landed tables.
def _fwd_sql():
    from roomcast.operators.transforms import FORWARD_RETURN_SQL
    return FORWARD_RETURN_SQL


BASELINE_STATS_SQL = f"""
WITH r AS (
  SELECT f.market, f.fwd * 100 AS r
  FROM ({_fwd_sql()}) f JOIN securities s ON s.ticker = f.ticker AND s.traded
  WHERE f.fwd IS NOT NULL),
m AS (SELECT DISTINCT market FROM securities WHERE traded)
SELECT m.market, avg(CASE WHEN r > 0 THEN 1.0 ELSE 0.0 END) AS baseline_hit,
       avg(r) AS baseline_mean, count(r) AS n
FROM m LEFT JOIN r USING (market) GROUP BY m.market
"""



def _picks_sql():
    from roomcast.operators.signals import DEMAND_GATE_SQL, GATED_TOPK_SQL
    return GATED_TOPK_SQL, DEMAND_GATE_SQL


# Realised trades of the picks (2-decimal outputs formatted from the exact
# binary value, as the job rounds them), the per-market summary, the
# compounded position curve and the per-month history.
BACKTEST_TRADES_SQL = f"""
SELECT t.market, t.month, strftime(t.month, '%Y-%m') AS rebalance, t.rank, t.ticker,
       CAST(printf('%.2f', g.accel) AS DOUBLE) AS accel,
       CAST(printf('%.2f', t.brand_mom) AS DOUBLE) AS brand_mom,
       CAST(printf('%.2f', f.fwd * 100) AS DOUBLE) AS fwd_return_pct
FROM ({_picks_sql()[0]}) t JOIN ({_picks_sql()[1]}) g USING (market, month)
JOIN ({_fwd_sql()}) f ON f.ticker = t.ticker AND f.month = t.month
WHERE f.fwd IS NOT NULL
"""

BACKTEST_SUMMARY_SQL = f"""
WITH tr AS ({BACKTEST_TRADES_SQL}),
ts AS (SELECT market, avg(CASE WHEN fwd_return_pct > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate,
              avg(fwd_return_pct) AS mean_return, count(*) AS n_trades FROM tr GROUP BY market),
rb AS (SELECT market, count(DISTINCT month) AS n_reb FROM ({_picks_sql()[0]}) k GROUP BY market),
m AS (SELECT DISTINCT market FROM securities WHERE traded)
SELECT m.market, ts.hit_rate, coalesce(ts.n_trades, 0) AS n_trades,
       CASE WHEN coalesce(ts.n_trades, 0) > 0 THEN coalesce(rb.n_reb, 0) ELSE 0 END AS n_rebalances,
       ts.mean_return, b.baseline_hit, b.baseline_mean
FROM m LEFT JOIN ts USING (market) LEFT JOIN rb USING (market)
LEFT JOIN ({BASELINE_STATS_SQL}) b USING (market)
"""

POSITION_CURVE_SQL = f"""
SELECT market, row_number() OVER (PARTITION BY market ORDER BY rebalance, rank) AS seq,
       rebalance, ticker,
       product(1 + fwd_return_pct / 100) OVER (PARTITION BY market ORDER BY rebalance, rank
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity
FROM ({BACKTEST_TRADES_SQL}) t
"""

SIGNAL_HISTORY_SQL = f"""
SELECT market, rebalance, string_agg(ticker, ', ' ORDER BY rank) AS picks,
       CAST(printf('%.2f', avg(fwd_return_pct)) AS DOUBLE) AS mean_return,
       CASE WHEN CAST(printf('%.2f', avg(fwd_return_pct)) AS DOUBLE) > 0 THEN 'up' ELSE 'down' END
       AS direction
FROM ({BACKTEST_TRADES_SQL}) t GROUP BY market, rebalance
"""


# Trades as the trades table stores them.
TRADES_TABLE_SQL = f"""
SELECT market, rebalance, rank, ticker, accel, brand_mom, fwd_return_pct
FROM ({BACKTEST_TRADES_SQL}) t
"""
