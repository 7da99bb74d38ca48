"""The whole study as one run: a nested summary per market and every result table.

``run_study`` cuts the inputs at the study start, computes every headline
result, adds the full-history stress statistics, and writes the summary
(JSON, one record per market) and the detail tables (delimited text with a
header: lag table, trades, monthly signals, equity curves, anomalies, events,
upcoming events; JSON: stress).
Empty tables are written too.  ``out_dir`` must be a new folder: existing
output is never replaced.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.functions.stats import round_exact
from roomcast.operators import risk
from roomcast.plans.study import Study
from roomcast.sources.sinks import write_delimited

SUMMARY_DP = 3
P_VALUE_DP = 4


def _r(name: str, digits: int = SUMMARY_DP) -> Column:
    return round_exact(F.col(name), digits).alias(name)


def study_summary(study: Study, generated_at: Column | None = None) -> DataFrame:
    """One nested record per market of every headline statistic.

    Statistics are rounded to 3 decimals, p-values and deployed-capital
    statistics to 4; the hit rate and mean return are NULL without trades.
    """
    k = study.keys
    when = generated_at if generated_at is not None else F.date_format(
        F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss")
    nowcast = study.nowcast.select(*k, F.struct(
        _r("r_deseason"), _r("r_deseason_p", P_VALUE_DP), "r_deseason_n", _r("r_mom_growth"),
        _r("r_levels"), _r("r_diff_yoy"), "best_lag_months", _r("best_r")).alias("nowcast"))
    strategy = study.backtest_summary.select(*k, F.struct(
        _r("hit_rate"), _r("mean_return"), "n_trades", "n_rebalances", _r("baseline_hit"),
        _r("baseline_mean")).alias("strategy"))
    significance = study.significance.select(*k, F.struct(
        "n_positions", "n_months", _r("naive_p", P_VALUE_DP), _r("clustered_p", P_VALUE_DP),
        _r("gate_on_mean"), _r("gate_off_mean"), _r("gate_p", P_VALUE_DP)).alias("significance"))
    risk = (study.series_stats.groupBy(*k).agg(F.sort_array(F.collect_list(F.struct(
        "portfolio", "months", _r("total_growth"), _r("ann_return"), _r("ann_vol"), _r("sharpe"),
        _r("max_drawdown"), _r("in_market")))).alias("risk")))
    deployed = study.deployed.select(*k, F.struct(
        "n_invested", _r("mean_per_month", P_VALUE_DP), _r("ann_rate_deployed", P_VALUE_DP),
        _r("sharpe", P_VALUE_DP), _r("sharpe_lo", P_VALUE_DP),
        _r("sharpe_hi", P_VALUE_DP)).alias("deployed"))
    validation = study.pooled.select(*k, F.struct(
        _r("pooled_r"), _r("signal_on_hit"), _r("hit_lo"), _r("hit_hi"), _r("signal_on_mean"),
        _r("baseline_hit"), "n_obs", "n_eff").alias("validation"))
    out = study.markets
    for part in (nowcast, strategy, significance, risk, deployed, validation):
        out = out.join(part, k, "left")
    return out.select(*k, when.alias("generated_at"), "nowcast", "strategy", "significance",
                      "risk", "deployed", "validation")


def monthly_signals(study: Study) -> DataFrame:
    """Gate months with each traded company's momentum (long form)."""
    k = study.keys
    return study.gate.join(study.momentum.select(*k, "month", "ticker", "brand_mom"),
                           k + ["month"], "left")


def write_results(study: Study, stress: Study, out_dir: str,
                  stress_start: str) -> dict[str, str]:
    """Write the summary and every detail table under ``out_dir``; return their paths."""
    paths = {name: os.path.join(out_dir, name) for name in (
        "summary", "stress", "nowcast_lags", "trades", "monthly_signals", "equity_curves",
        "anomalies", "events", "upcoming_events")}
    study_summary(study).write.json(paths["summary"])
    (stress.series_stats.withColumn("start", F.lit(stress_start)).write.json(paths["stress"]))
    write_delimited(study.lag_table, paths["nowcast_lags"])
    write_delimited(study.trades.drop("month"), paths["trades"])
    write_delimited(monthly_signals(study), paths["monthly_signals"], date_first="month")
    write_delimited(risk.equity_curves(study.returns, study.keys), paths["equity_curves"], date_first="month")
    write_delimited(study.anomalies, paths["anomalies"])
    write_delimited(study.event_table, paths["events"])
    write_delimited(study.upcoming(), paths["upcoming_events"])
    return paths


def run_study(study: Study, stress: Study, out_dir: str, stress_start: str) -> DataFrame:
    """Every study-window result plus the full-history stress result, written out.

    ``study`` holds the inputs cut at the study start, ``stress`` the uncut
    inputs.  Returns the summary read back from its written JSON.
    """
    summary_schema = study_summary(study).schema
    paths = write_results(study, stress, out_dir, stress_start)
    return study.inputs.securities.sparkSession.read.schema(summary_schema).json(
        paths["summary"])
