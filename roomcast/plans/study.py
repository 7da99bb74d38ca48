"""The lodging-demand study as one lazily composed set of DataFrames.

Nothing here runs until an action: each property is a logical plan built
from the cleaned inputs, and identical sub-plans inside one action share
their shuffles through Spark's exchange reuse.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.operators import (
    anomalies, events, nowcast, regime, resample, risk, selection, signals, transforms,
    validation,
)
from roomcast.plans.inputs import StudyInputs
from roomcast.session import checkpoint_root

UPCOMING_AS_OF = "2027-01-09"


class Study:
    """Every result of the study for the given inputs, keyed by ``inputs.keys``.

    With ``materialize`` the period-grain tables that several results share
    (acceleration, momentum, forward returns, picks, trades, returns, weekly
    signals) are checkpointed into the shared checkpoint folder when first
    used, so each is computed once and later plans start from stored rows.
    Backtest positions and their baseline are held ``hold_months`` months;
    monthly returns and risk are those of one-month positions all the same.
    """

    def __init__(self, inputs: StudyInputs, materialize: bool = False, hold_months: int = 1):
        self.inputs = inputs
        self.hold_months = hold_months
        self.keys = list(inputs.keys)
        self.materialize = materialize

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)

    # ---- shared frames -------------------------------------------------
    @cached_property
    def base(self) -> DataFrame:
        """Markets with traded companies: the rows of selection results."""
        return self.inputs.traded_markets()

    @cached_property
    def markets(self) -> DataFrame:
        """Every market with listed companies: the rows of market-wide results."""
        return self.inputs.all_markets()

    @cached_property
    def driver_monthly(self) -> DataFrame:
        return self._keep(resample.monthly_mean(self.inputs.driver, self.keys))

    @cached_property
    def accel(self) -> DataFrame:
        return self._keep(transforms.acceleration(
            transforms.yoy_growth(self.driver_monthly, self.keys), self.keys))

    @cached_property
    def gate(self) -> DataFrame:
        return signals.demand_gate(self.accel, self.keys)

    @cached_property
    def momentum(self) -> DataFrame:
        return self._keep(signals.entity_momentum(self.gate, self.inputs.search,
                                                  self.inputs.securities, self.keys))

    @cached_property
    def picks(self) -> DataFrame:
        return self._keep(selection.gated_topk(self.gate, self.momentum, self.keys))

    @cached_property
    def month_end(self) -> DataFrame:
        if self.inputs.month_end is not None:
            return self.inputs.month_end
        return resample.monthly_last(self.inputs.closes, self.inputs.entity_keys)

    @cached_property
    def fwd(self) -> DataFrame:
        return self._keep(transforms.forward_return(self.month_end, self.inputs.entity_keys))

    @cached_property
    def held(self) -> DataFrame:
        """Returns over the holding period."""
        if self.hold_months == 1:
            return self.fwd
        return self._keep(transforms.forward_return(self.month_end, self.inputs.entity_keys,
                                                    horizon=self.hold_months))

    @cached_property
    def trades(self) -> DataFrame:
        return self._keep(selection.backtest_trades(self.picks, self.held, self.keys))

    @cached_property
    def baseline(self) -> DataFrame:
        return selection.baseline_stats(self.held, self.inputs.securities, self.base, self.keys)

    @cached_property
    def backtest_summary(self) -> DataFrame:
        return self._keep(selection.backtest_summary(self.trades, self.picks, self.baseline,
                                                     self.base, self.keys))

    @cached_property
    def ew(self) -> DataFrame:
        return risk.equal_weight_return(self.fwd, self.inputs.securities, self.keys)

    @cached_property
    def returns(self) -> DataFrame:
        trades = self.trades if self.hold_months == 1 else selection.backtest_trades(
            self.picks, self.fwd, self.keys)
        return self._keep(risk.strategy_returns(self.ew, trades, self.keys))

    @cached_property
    def series_stats(self) -> DataFrame:
        return self._keep(risk.series_stats(self.returns, self.markets, self.keys))

    @cached_property
    def deployed(self) -> DataFrame:
        return self._keep(risk.deployed_stats(self.returns, self.markets, self.keys))

    @cached_property
    def risk(self) -> DataFrame:
        return risk.risk_metrics(self.returns, self.markets, self.keys)

    @cached_property
    def naive_test(self) -> DataFrame:
        return validation.position_ttest(self.trades, self.base, self.keys)

    @cached_property
    def clustered_test(self) -> DataFrame:
        return validation.clustered_ttest(self.trades, self.base, self.keys)

    @cached_property
    def welch_test(self) -> DataFrame:
        return validation.gate_welch_test(self.gate, self.ew, self.markets, self.keys)

    @cached_property
    def significance(self) -> DataFrame:
        return self._keep(validation.strategy_significance(
            self.naive_test, self.clustered_test, self.welch_test, self.base, self.keys))

    @cached_property
    def pooled(self) -> DataFrame:
        return self._keep(validation.pooled_validation(
            self.accel, self.fwd, self.inputs.securities, self.markets, self.keys))

    @cached_property
    def bucket_pooled(self) -> DataFrame:
        return validation.pooled_validation(self.accel, self.fwd, self.inputs.securities,
                                            self.markets, self.keys, by=("bucket",))

    @cached_property
    def current(self) -> DataFrame:
        return signals.current_signal(self.gate, self.picks, self.keys)

    # ---- nowcast ---------------------------------------------------------
    @cached_property
    def target_monthly(self) -> DataFrame:
        return self._keep(nowcast.measure_monthly(self.inputs.labor, self.keys).drop("measure"))

    @cached_property
    def nowcast_base(self) -> DataFrame:
        d = self.inputs.driver.select(*self.keys).distinct()
        t = (self.inputs.labor.where(F.col("measure") == nowcast.TARGET_MEASURE)
             .select(*self.keys).distinct())
        return d.join(t, self.keys)

    @cached_property
    def lag_table(self) -> DataFrame:
        return self._keep(nowcast.lag_correlation(
            nowcast.nonnull_yoy(self.driver_monthly, self.keys),
            nowcast.nonnull_yoy(self.target_monthly, self.keys), self.keys))

    @cached_property
    def changes(self) -> DataFrame:
        return self._keep(nowcast.change_correlations(self.driver_monthly, self.target_monthly,
                                                      self.nowcast_base, self.keys))

    @cached_property
    def nowcast(self) -> DataFrame:
        return self._keep(nowcast.nowcast_record(self.lag_table, self.changes,
                                                 self.nowcast_base, self.keys))

    # ---- weekly signals and regime ----------------------------------------
    @cached_property
    def weekly_signals(self) -> DataFrame:
        i = self.inputs
        return self._keep(signals.weekly_signals(i.driver, i.search, i.labor, i.securities,
                                                 self.keys))

    @cached_property
    def anomalies(self) -> DataFrame:
        return anomalies.anomaly_flags(self.weekly_signals, self.keys + ["signal"])

    @cached_property
    def regime_state(self) -> DataFrame:
        return regime.regime_state(self.gate, self.anomalies, self.keys)

    # ---- events ----------------------------------------------------------
    @cached_property
    def pre_event(self) -> DataFrame:
        return events.pre_event_zscore(self.inputs.calendar, self.inputs.search)

    @cached_property
    def reaction(self) -> DataFrame:
        return events.event_reaction(self.inputs.calendar, self.inputs.closes)

    @cached_property
    def event_table(self) -> DataFrame:
        return events.event_table(self.inputs.calendar, self.pre_event, self.reaction,
                                  self.inputs.securities)

    @cached_property
    def event_study(self) -> DataFrame:
        return events.event_study(self.event_table)

    def upcoming(self, as_of: str = UPCOMING_AS_OF, within_days: int = events.WITHIN_DAYS):
        return events.upcoming_events(self.inputs.calendar, self.inputs.securities, as_of,
                                      within_days)

    # ---- headline records -----------------------------------------------
    @cached_property
    def scorecard(self) -> DataFrame:
        k = self.keys
        cur = self.current.select(*k, "month", "gate", "picks")
        now = self.nowcast.select(*k, "best_lag_months", "best_r", "r_deseason", "r_deseason_p")
        bt = self.backtest_summary.select(*k, "hit_rate", "n_trades", "mean_return",
                                          "baseline_hit")
        rk = self.risk.select(*k, "dd_gap", "sharpe_gap")
        return (cur.join(now, k, "full").join(bt, k, "full").join(rk, k, "full")
                .select(*k, "month", "gate", "picks", "best_lag_months", "best_r", "r_deseason",
                        "r_deseason_p", "hit_rate", "n_trades", "mean_return", "baseline_hit",
                        "dd_gap", "sharpe_gap"))



def _scorecard_sql() -> str:
    from roomcast.operators.nowcast import DEMAND_NOWCAST_SQL
    from roomcast.operators.risk import RISK_METRICS_SQL
    from roomcast.operators.selection import BACKTEST_SUMMARY_SQL
    from roomcast.operators.signals import CURRENT_SIGNAL_SQL
    return f"""
WITH c AS ({CURRENT_SIGNAL_SQL}), n AS ({DEMAND_NOWCAST_SQL}), b AS ({BACKTEST_SUMMARY_SQL}),
r AS ({RISK_METRICS_SQL})
SELECT coalesce(c.market, n.market, b.market, r.market) AS market, c.month, c.gate, c.picks,
       n.best_lag_months, n.best_r, n.r_deseason, n.r_deseason_p, b.hit_rate, b.n_trades,
       b.mean_return, b.baseline_hit, r.dd_gap, r.sharpe_gap
FROM c FULL JOIN n ON n.market = c.market
FULL JOIN b ON b.market = coalesce(c.market, n.market)
FULL JOIN r ON r.market = coalesce(c.market, n.market, b.market)
"""


# DuckDB statement of the cross-market screening table.
MARKET_SCORECARD_SQL = _scorecard_sql()
