"""Each checkable job equals its DuckDB statement over the same landed tables."""

from __future__ import annotations

import pytest

from roomcast.operators import (
    anomalies, events, nowcast, regime, resample, risk, selection, signals, transforms,
    validation,
)
from roomcast.plans import jobs, study
from roomcast.sources import checkpoint_pages, earnings, labor, quotes, search
from tests.frames import close_rows, duck, duck_rows, spark_rows

CASES = {
    "market_scorecard": (jobs.market_scorecard, study.MARKET_SCORECARD_SQL),
    "series_io_roundtrip": (jobs.series_io_roundtrip, jobs.INDICATOR_TEXT_SQL),
    "study_nowcast": (jobs.study_nowcast, jobs.STUDY_NOWCAST_SQL),
    "study_backtest": (jobs.study_backtest, jobs.STUDY_BACKTEST_SQL),
    "study_risk": (jobs.study_risk, jobs.STUDY_RISK_SQL),
    "stress_windows": (jobs.stress_windows, jobs.STRESS_WINDOWS_SQL),
    "weekly_signals": (jobs.weekly_signals, signals.WEEKLY_SIGNALS_SQL),
    "anomaly_flags": (jobs.anomaly_flags, anomalies.ANOMALY_FLAGS_SQL),
    "search_anomaly_scan": (jobs.search_anomaly_scan, anomalies.SEARCH_ANOMALY_SCAN_SQL),
    "regime_state": (jobs.regime_state, regime.REGIME_STATE_SQL),
    "backtest_trades": (jobs.backtest_trades, selection.TRADES_TABLE_SQL),
    "backtest_summary": (jobs.backtest_summary, selection.BACKTEST_SUMMARY_SQL),
    "position_curve": (jobs.position_curve, selection.POSITION_CURVE_SQL),
    "signal_history": (jobs.signal_history, selection.SIGNAL_HISTORY_SQL),
    "strategy_returns": (jobs.strategy_returns, risk.STRATEGY_RETURNS_SQL),
    "equity_curves": (jobs.equity_curves, risk.EQUITY_CURVES_SQL),
    "series_stats": (jobs.series_stats, risk.PORTFOLIO_STATS_SQL),
    "deployed_stats": (jobs.deployed_stats, risk.DEPLOYED_STATS_SQL),
    "risk_metrics": (jobs.risk_metrics, risk.RISK_METRICS_SQL),
    "entity_momentum": (jobs.entity_momentum, signals.MOMENTUM_REPORT_SQL),
    "gated_topk": (jobs.gated_topk, signals.GATED_TOPK_SQL),
    "current_signal": (jobs.current_signal, signals.CURRENT_SIGNAL_SQL),
    "pooled_validation": (jobs.pooled_validation, validation.POOLED_VALIDATION_SQL),
    "bucket_validation": (jobs.bucket_validation, validation.BUCKET_VALIDATION_SQL),
    "hit_rate_interval": (jobs.hit_rate_interval, validation.HIT_RATE_INTERVAL_SQL),
    "lag_correlation": (jobs.lag_correlation, nowcast.LAG_CORRELATION_SQL),
    "change_correlations": (jobs.change_correlations, nowcast.CHANGE_CORRELATIONS_SQL),
    "correlation_test": (jobs.correlation_test, nowcast.CORRELATION_TEST_SQL),
    "demand_nowcast": (jobs.demand_nowcast, nowcast.DEMAND_NOWCAST_SQL),
    "position_ttest": (jobs.position_ttest, validation.POSITION_TTEST_SQL),
    "clustered_ttest": (jobs.clustered_ttest, validation.CLUSTERED_TTEST_SQL),
    "gate_welch_test": (jobs.gate_welch_test, validation.GATE_WELCH_TEST_SQL),
    "strategy_significance": (jobs.strategy_significance, validation.STRATEGY_SIGNIFICANCE_SQL),
    "indicator_lag_scan": (jobs.indicator_lag_scan, nowcast.INDICATOR_LAG_SCAN_SQL),
    "event_reaction": (jobs.event_reaction, events.EVENT_REACTION_SQL),
    "pre_event_zscore": (jobs.pre_event_zscore, events.PRE_EVENT_ZSCORE_SQL),
    "best_lag": (jobs.best_lag, nowcast.BEST_LAG_SQL),
    "labor_rejects": (jobs.labor_rejects, labor.REJECTED_ENTRIES_SQL),
    "close_prices": (jobs.close_prices, quotes.CLOSE_SETS_SQL),
    "weekly_ffill": (jobs.weekly_ffill, resample.JOB_OPENINGS_SUNDAYS_SQL),
    "mom_growth": (jobs.mom_growth, transforms.DRIVER_TARGET_GROWTH_SQL),
    "deseasonalize": (jobs.deseasonalize, transforms.DESEASONALIZED_GROWTH_SQL),
    "zscore_full": (jobs.zscore_full, transforms.SEARCH_Z_FULL_SQL),
    "rolling_zscore": (jobs.rolling_zscore, transforms.SEARCH_Z_ROLLING_SQL),
    "interest_wide": (jobs.interest_wide, signals.INTEREST_BY_POSITION_SQL),
    "constant_panel": (jobs.constant_panel, signals.CONSTANT_INTEREST_SQL),
    "upcoming_events": (jobs.upcoming_events, events.UPCOMING_EVENTS_SQL),
    "study_slice": (jobs.study_slice, jobs.STUDY_SLICE_SQL),
    "series_freshness": (jobs.series_freshness, jobs.SERIES_FRESHNESS_SQL),
    "driver_daily": (jobs.driver_daily, checkpoint_pages.DAILY_COUNTS_SQL),
    "driver_rejects": (jobs.driver_rejects, checkpoint_pages.UNPARSED_ROWS_SQL),
    "labor_monthly": (jobs.labor_monthly, labor.MONTHLY_VALUES_SQL),
    "search_weekly": (jobs.search_weekly, search.CURRENT_PULL_WEEKS_SQL),
    "quotes_upsert": (jobs.quotes_upsert, quotes.LATEST_CLOSES_SQL),
    "quote_quality_report": (jobs.quote_quality_report, quotes.FEED_QUALITY_SQL),
    "event_calendar": (jobs.event_calendar, earnings.EVENT_TIMESTAMPS_SQL),
    "regime_changes": (jobs.regime_changes, regime.RUN_CHANGES_SQL),
    "regime_stream": (jobs.regime_stream, regime.CHANGED_RUNS_SQL),
    "event_table": (jobs.event_table, events.EVENT_TABLE_SQL),
    "event_study": (jobs.event_study, events.EVENT_STUDY_SQL),
    "stress_test": (jobs.stress_test, jobs.STRESS_TEST_SQL),
    "monthly_mean": (jobs.monthly_mean, resample.DRIVER_MONTHLY_MEAN_SQL),
    "weekly_mean": (jobs.weekly_mean, resample.DRIVER_WEEKLY_MEAN_SQL),
    "monthly_last": (jobs.monthly_last, resample.MONTH_END_CLOSE_SQL),
    "yoy_growth": (jobs.yoy_growth, transforms.DRIVER_YOY_SQL),
    "acceleration": (jobs.acceleration, transforms.DRIVER_ACCELERATION_SQL),
    "forward_return": (jobs.forward_return, transforms.FORWARD_RETURN_SQL),
    "demand_gate": (jobs.demand_gate, signals.DEMAND_GATE_SQL),
    "equal_weight_return": (jobs.equal_weight_return, risk.EQUAL_WEIGHT_RETURN_SQL),
    "baseline_stats": (jobs.baseline_stats, selection.BASELINE_STATS_SQL),
}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, request, which, name):
    landed = request.getfixturevalue(which)
    job, sql = CASES[name]
    df = job(spark, landed)
    con = duck(landed)
    assert [c[0] for c in con.execute(f"DESCRIBE {sql}").fetchall()] == df.columns
    got = spark_rows(df, df.columns)
    want = duck_rows(con, sql, df.columns)
    ok, why = close_rows(got, want)
    assert ok, f"{name} on {which}: {why}"
