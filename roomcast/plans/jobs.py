"""Runnable jobs: each takes a session and the folder of landed tables.

Every job reads the landed Parquet tables of ``landed_dir``, cleans them and
returns the result as a DataFrame.  Jobs that store tables take ``out_dir``, a
folder in which each table gets a folder of its own name; an existing table is
an error.  Without it they write under a fresh run folder of the shared
checkpoint root.  A job whose product is a stored table returns it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.operators import anomalies, nowcast, resample, signals, transforms
from roomcast.plans.inputs import StudyInputs, ingested
from roomcast.plans.study import Study
from roomcast.session import new_run_dir
from roomcast.sources import checkpoint_pages, earnings, labor, quotes, sinks
from roomcast.sources.tables import read_landed, stream_source

STUDY_CUT = "2022-01-01"
STRESS_START = "2019-01-01"
STRESS_STARTS = ("2019-01-01", "2020-01-01", "2022-01-01")
MARKET = ["market"]


def _persist(spark: SparkSession, df: DataFrame, table: str, out_dir: str | None = None) -> DataFrame:
    return sinks.write_table(df, sinks.run_path(out_dir or new_run_dir(spark, table), table))


def _inputs(spark, landed_dir) -> StudyInputs:
    return StudyInputs.stored(spark, landed_dir)


_STUDIES: dict[tuple, Study] = {}


def _study(spark, landed_dir, cut: str | None = None, search: bool = True,
           hold_months: int = 1) -> Study:
    """The study over the stored inputs, shared by every job of the session.

    Its shared intermediates are checkpointed once, so a second report over
    the same landed state starts from stored period-grain tables.
    """
    inputs = _inputs(spark, landed_dir)
    key = (id(inputs), cut, search, hold_months)
    if key not in _STUDIES:
        window = inputs if search else inputs.without_search()
        _STUDIES[key] = Study(window.cut(cut) if cut else window, materialize=True, hold_months=hold_months)
    return _STUDIES[key]


# ---- ingestion ---------------------------------------------------------------

def driver_daily(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Parse checkpoint pages into the daily driver table and store it."""
    return ingested(spark, landed_dir, "driver")


def driver_rejects(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Checkpoint table rows whose date or count does not parse."""
    return checkpoint_pages.driver_rejects(read_landed(spark, landed_dir, "checkpoint_pages"))


def labor_monthly(spark: SparkSession, landed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge labor payloads into the monthly indicator table and store it.

    Failed payloads and unparsable values are set aside in their own table.
    """
    payloads = read_landed(spark, landed_dir, "labor_payloads")
    _persist(spark, labor.labor_rejects(payloads), "labor_rejects", out_dir)
    return ingested(spark, landed_dir, "labor")


def labor_rejects(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Failed labor payloads and unparsable monthly values."""
    return labor.labor_rejects(read_landed(spark, landed_dir, "labor_payloads"))


def search_weekly(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Keep each company's latest search pull as its weekly series and store it."""
    return ingested(spark, landed_dir, "search")


def quotes_upsert(spark: SparkSession, landed_dir: str,
                  existing_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Merge the vendor feed into the close table (latest load wins) and store it.

    With ``existing_dir`` the landed rows are merged into that stored close
    table and the result is written as a new table (the old one is kept);
    late rows and restatements replace stored rows only when loaded later.
    """
    if existing_dir is None:
        return ingested(spark, landed_dir, "closes")
    from roomcast.sources.tables import QUOTES
    existing = spark.read.schema(QUOTES).parquet(existing_dir)
    merged = quotes.quotes_upsert(read_landed(spark, landed_dir, "quotes"), existing=existing)
    return _persist(spark, merged, "closes", out_dir)


def quote_quality_report(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Repeat, restatement, late-load and missing-close counts per market."""
    return quotes.quote_quality_report(read_landed(spark, landed_dir, "quotes"))


def close_prices(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Closes of the traded set and of the wider universe from the fetch start."""
    i = _inputs(spark, landed_dir)
    return quotes.close_prices(i.closes, i.securities)


def event_calendar(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Earnings events as zone-less timestamps from the study start."""
    return earnings.event_calendar(read_landed(spark, landed_dir, "earnings_events"))


def series_io_roundtrip(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Write monthly indicators as delimited text and read them back."""
    monthly = labor_monthly(spark, landed_dir).drop("payload_id")
    path = sinks.run_path(new_run_dir(spark, "indicators_text"), "indicators")
    return sinks.roundtrip_delimited(monthly, path, date_col="month")


def study_slice(spark: SparkSession, landed_dir: str, cut: str = STUDY_CUT) -> DataFrame:
    """Cleaned driver, labor, search and price series cut to the study window."""
    i = _inputs(spark, landed_dir).cut(cut)
    return _series_long(i)


def _series_long(i: StudyInputs) -> DataFrame:
    val = F.col("value").cast("double")
    return (i.driver.select(F.lit("driver").alias("source"), "market",
                            F.lit("driver").alias("series"), "date", val.alias("value"))
            .unionByName(i.labor.select(F.lit("labor").alias("source"), "market",
                                        F.col("measure").alias("series"),
                                        F.col("month").alias("date"), "value"))
            .unionByName(i.search.select(F.lit("search").alias("source"), "market",
                                         F.col("ticker").alias("series"),
                                         F.col("week").alias("date"),
                                         F.col("interest").alias("value")))
            .unionByName(i.closes.select(F.lit("price").alias("source"), "market",
                                         F.col("ticker").alias("series"),
                                         F.col("trade_date").alias("date"),
                                         F.col("close").alias("value"))))


def series_freshness(spark: SparkSession, landed_dir: str) -> DataFrame:
    """First and latest date and row counts of every cleaned series."""
    long = _series_long(_inputs(spark, landed_dir))
    return (long.groupBy("source", "market", "series")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count(F.lit(1)).alias("n_rows"), F.count("value").alias("n_values")))


def constant_panel(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Stand-in interest of 50 for each traded company in each driver week."""
    i = _inputs(spark, landed_dir)
    return signals.constant_panel(i.driver, i.securities)


def interest_wide(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Weekly search interest with one column per traded position."""
    i = _inputs(spark, landed_dir)
    return signals.interest_wide(i.search, i.securities)


# ---- resampling and transforms -----------------------------------------------

def monthly_mean(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Monthly mean of the daily driver on a gap-free month spine."""
    return _study(spark, landed_dir).driver_monthly


def monthly_last(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Last non-null close of each company per month."""
    return _study(spark, landed_dir).month_end.select("ticker", "market", "month", "close")


def weekly_mean(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Weekly mean of the daily driver, Sunday-labelled weeks."""
    return resample.weekly_mean(_inputs(spark, landed_dir).driver, MARKET)


def weekly_ffill(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Job openings carried forward onto Sundays."""
    lab = _inputs(spark, landed_dir).labor
    return resample.weekly_ffill(lab.where(F.col("measure") == signals.AUX_MEASURE), MARKET)


def yoy_growth(spark: SparkSession, landed_dir: str) -> DataFrame:
    """YoY percent growth of the monthly driver mean."""
    return _study(spark, landed_dir).accel.select("market", "month", "yoy")


def acceleration(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Month-to-month change of driver YoY in percentage points."""
    return _study(spark, landed_dir).accel


def _driver_and_target(s: Study) -> DataFrame:
    d = s.driver_monthly.select("market", F.lit("driver").alias("series"), "month", "value")
    t = s.target_monthly.select("market", F.lit("target").alias("series"), "month", "value")
    return d.unionByName(t)


def mom_growth(spark: SparkSession, landed_dir: str) -> DataFrame:
    """One-month growth of the driver mean and of target employment."""
    both = _driver_and_target(_study(spark, landed_dir))
    return transforms.mom_growth(both, ["market", "series"]).select(
        "market", "series", "month", "growth")


def deseasonalize(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Growth minus its calendar-month mean, for driver and target."""
    both = _driver_and_target(_study(spark, landed_dir))
    g = transforms.mom_growth(both, ["market", "series"])
    return transforms.deseasonalize(g, ["market", "series"]).select(
        "market", "series", "month", "deseason")


def zscore_full(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Whole-sample z of weekly search interest per company."""
    s = _inputs(spark, landed_dir).search
    return transforms.zscore_full(s, ["market", "ticker"], "interest").select(
        "market", "ticker", "week", "z")


def rolling_zscore(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Trailing 52-row z of weekly search interest per company."""
    s = _inputs(spark, landed_dir).search
    return transforms.rolling_zscore(s, ["market", "ticker"], "week", "interest", 52).select(
        "market", "ticker", "week", "z")


def forward_return(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Next-month return of each company from month-end closes."""
    return _study(spark, landed_dir).fwd.select("ticker", "market", "month", "fwd")


# ---- nowcast -----------------------------------------------------------------

def lag_correlation(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Correlation of lagged driver YoY with target YoY per market and lag."""
    return _study(spark, landed_dir).lag_table


def best_lag(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The driver lead most correlated with target YoY, and the lag-0 r."""
    s = _study(spark, landed_dir)
    return nowcast.best_lag(s.lag_table, s.nowcast_base, MARKET)


def change_correlations(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Correlations of raw, deseasonalized and differenced-YoY changes."""
    return _study(spark, landed_dir).changes


def correlation_test(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Significance of the deseasonalized growth correlation."""
    return nowcast.correlation_test(_study(spark, landed_dir).changes, MARKET)


def demand_nowcast(spark: SparkSession, landed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nowcast record per market on full history; stores the lag table too."""
    s = _study(spark, landed_dir)
    _persist(spark, s.lag_table, "nowcast_lags", out_dir)
    return s.nowcast


def study_nowcast(spark: SparkSession, landed_dir: str, cut: str = STUDY_CUT, out_dir: str | None = None) -> DataFrame:
    """Headline nowcast with driver and labor cut at the study start first."""
    s = _study(spark, landed_dir, cut)
    _persist(spark, s.lag_table, "study_nowcast_lags", out_dir)
    return s.nowcast


def indicator_lag_scan(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Lag correlation of driver YoY against every labor measure's YoY."""
    s = _study(spark, landed_dir)
    measures = nowcast.measure_monthly(s.inputs.labor, MARKET, measures=None)
    target = nowcast.nonnull_yoy(measures, ["market", "measure"])
    driver = nowcast.nonnull_yoy(s.driver_monthly, MARKET)
    return nowcast.lag_correlation(driver, target, MARKET, target_keys=("measure",))


# ---- signals, selection and backtest ----------------------------------------

def demand_gate(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Monthly gate: on when driver YoY growth accelerates."""
    return _study(spark, landed_dir).gate


def entity_momentum(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Search momentum of each traded company on the gate months."""
    return _study(spark, landed_dir).momentum.select("market", "month", "ticker", "brand_mom")


def weekly_signals(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Weekly z-scored YoY signals on the driver's weeks."""
    return _study(spark, landed_dir).weekly_signals


def current_signal(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Latest month's call per market with its top-momentum picks."""
    return _study(spark, landed_dir).current


def gated_topk(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Top-2 momentum picks of each eligible gate-on month."""
    return _study(spark, landed_dir).picks.select("market", "month", "rank", "ticker",
                                                  "brand_mom")


def _trade_columns(trades: DataFrame, keys=MARKET) -> DataFrame:
    return trades.select(*keys, "rebalance", "rank", "ticker", "accel", "brand_mom",
                         "fwd_return_pct")


def backtest_trades(spark: SparkSession, landed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Realised trades of the gated top-2 selection; stores the trades table."""
    return _persist(spark, _trade_columns(_study(spark, landed_dir).trades), "trades", out_dir)


def baseline_stats(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Always-long hit rate and mean over all traded company-months."""
    return _study(spark, landed_dir).baseline


def backtest_summary(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per-market backtest result against the always-long baseline."""
    return _study(spark, landed_dir).backtest_summary


def study_backtest(spark: SparkSession, landed_dir: str, cut: str = STUDY_CUT, out_dir: str | None = None,
                   search: bool = True, hold_months: int = 1) -> DataFrame:
    """Headline backtest on the study window; stores trades and monthly signals.

    Without ``search`` every company has the same constant interest, so picks follow the listing
    order.  Positions are held ``hold_months`` months.
    """
    s = _study(spark, landed_dir, cut, search, hold_months)
    _persist(spark, _trade_columns(s.trades), "study_trades", out_dir)
    monthly = s.gate.join(s.momentum.select("market", "month", "ticker", "brand_mom"),
                          ["market", "month"], "left")
    _persist(spark, monthly, "study_monthly_signals", out_dir)
    return s.backtest_summary


def position_curve(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Growth of one unit compounded trade after trade."""
    from roomcast.operators.selection import position_curve as curve
    return curve(_study(spark, landed_dir).trades, MARKET)


def signal_history(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Trade history per rebalance month."""
    from roomcast.operators.selection import signal_history as history
    return history(_study(spark, landed_dir).trades, MARKET)


# ---- validation and significance ---------------------------------------------

def pooled_validation(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Driver acceleration against next-month returns of every listed company."""
    return _study(spark, landed_dir).pooled


def hit_rate_interval(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Wilson interval of the gate-on hit rate."""
    from roomcast.operators.validation import hit_rate_interval as interval
    return interval(_study(spark, landed_dir).pooled, MARKET)


def bucket_validation(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Pooled validation per business bucket."""
    return _study(spark, landed_dir).bucket_pooled


def position_ttest(spark: SparkSession, landed_dir: str) -> DataFrame:
    """t test of the mean per-position return."""
    return _study(spark, landed_dir).naive_test


def clustered_ttest(spark: SparkSession, landed_dir: str) -> DataFrame:
    """t test of the mean return per rebalance month."""
    return _study(spark, landed_dir).clustered_test


def gate_welch_test(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Welch test of equal-weight returns in gate-on against gate-off months."""
    return _study(spark, landed_dir).welch_test


def strategy_significance(spark: SparkSession, landed_dir: str) -> DataFrame:
    """All three tests per market with significance labels."""
    return _study(spark, landed_dir).significance


# ---- returns and risk ----------------------------------------------------------

def equal_weight_return(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Equal-weight next-month % return of the traded companies."""
    return _study(spark, landed_dir).ew


def strategy_returns(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Monthly gated-strategy and always-long returns as fractions."""
    return _study(spark, landed_dir).returns


def equity_curves(spark: SparkSession, landed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Growth of one unit for both portfolios; stores the curve table."""
    from roomcast.operators.risk import equity_curves as curves
    return _persist(spark, curves(_study(spark, landed_dir).returns, MARKET), "equity_curves", out_dir)


def series_stats(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Return, volatility, Sharpe, drawdown and exposure of both portfolios."""
    return _study(spark, landed_dir).series_stats.drop("months")


def deployed_stats(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Statistics over invested months with a Sharpe interval."""
    return _study(spark, landed_dir).deployed


def risk_metrics(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Gated strategy against always-long: risk gaps and deployed statistics."""
    return _study(spark, landed_dir).risk


def study_risk(spark: SparkSession, landed_dir: str, cut: str = STUDY_CUT) -> DataFrame:
    """Headline risk and significance on the study window."""
    s = _study(spark, landed_dir, cut)
    sig = s.significance.select("market", "naive_p", "clustered_p", "gate_p")
    return s.risk.join(sig, "market")


def _stress_columns(stats: DataFrame, start: str) -> DataFrame:
    return stats.select("market", F.lit(start).alias("start"), "portfolio", "months", "total_growth",
                        "ann_return", "ann_vol", "sharpe", "max_drawdown", "in_market")


def stress_test(spark: SparkSession, landed_dir: str, start: str = STRESS_START, out_dir: str | None = None) -> DataFrame:
    """Risk statistics on full history, labelled by start; stores the result."""
    return _persist(spark, _stress_columns(_study(spark, landed_dir).series_stats, start), "stress_test", out_dir)


def stress_windows(spark: SparkSession, landed_dir: str,
                   starts: tuple[str, ...] = STRESS_STARTS) -> DataFrame:
    """Stress statistics for several start dates in one plan, keyed by start."""
    s = Study(_inputs(spark, landed_dir).windows(starts))
    return s.series_stats.select("market", "start", "portfolio", "months", "total_growth",
                                 "ann_return", "ann_vol", "sharpe", "max_drawdown", "in_market")


# ---- anomalies, events and regime ---------------------------------------------

def anomaly_flags(spark: SparkSession, landed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest-week anomaly flag per weekly signal; stores the anomalies table."""
    return _persist(spark, _study(spark, landed_dir).anomalies, "anomalies", out_dir)


def search_anomaly_scan(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Anomaly flags on every company's search interest."""
    return anomalies.search_anomaly_scan(_inputs(spark, landed_dir).search)


def upcoming_events(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Next earnings event per company within 30 days of the landing day."""
    return _study(spark, landed_dir).upcoming()


def pre_event_zscore(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Pre-earnings search z-score per ticker and event day."""
    return _study(spark, landed_dir).pre_event


def event_reaction(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Price reaction around each earnings day."""
    return _study(spark, landed_dir).reaction


def event_table(spark: SparkSession, landed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Events with both features, rounded; stores the event study table."""
    return _persist(spark, _study(spark, landed_dir).event_table, "event_table", out_dir)


def event_study(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per-market link between pre-event search and price reaction."""
    return _study(spark, landed_dir).event_study


def regime_state(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Current regime per market with sorted alerting signals."""
    return _study(spark, landed_dir).regime_state


def regime_changes(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Change flags over the recorded watcher runs."""
    from roomcast.operators.regime import regime_changes as changes
    return changes(read_landed(spark, landed_dir, "regime_snapshots"))


def market_scorecard(spark: SparkSession, landed_dir: str) -> DataFrame:
    """One row per market: current call, nowcast lead, backtest and risk gaps."""
    return _study(spark, landed_dir).scorecard


# ---- the whole study ----------------------------------------------------------

def study_summary(spark: SparkSession, landed_dir: str, cut: str = STUDY_CUT,
                  stress_start: str = STRESS_START, out_dir: str | None = None,
                  search: bool = True, hold_months: int = 1) -> DataFrame:
    """Run the whole study, write every result table and return the summary.

    ``search`` and ``hold_months`` are those of ``study_backtest``.
    """
    from roomcast.plans.report import run_study
    return run_study(_study(spark, landed_dir, cut, search, hold_months),
                     _study(spark, landed_dir, None, search, hold_months),
                     out_dir or new_run_dir(spark, "study"), stress_start)


# ---- streams ----------------------------------------------------------------

def _run_stream(spark: SparkSession, module, landed_dir: str, table: str, source: str,
                run: str | None = None) -> str:
    """Stream what has landed since the last call with the same ``run`` folder; the table's path.

    The folder holds the table and the stream's checkpoint.  Without one, a new table is made.
    """
    run = run or new_run_dir(spark, table)
    folder, glob = stream_source(spark, landed_dir, source)
    query = module.start(spark, folder, sinks.run_path(run, table),
                         sinks.run_path(run, "_checkpoint"), file_glob=glob)
    query.awaitTermination()
    return sinks.run_path(run, table)


def quotes_stream_upsert(spark: SparkSession, landed_dir: str, run: str | None = None) -> DataFrame:
    """Stream the vendor feed into the close table and return the merged table."""
    from roomcast.streaming import quotes_upsert as stream
    return stream.close_table(spark, _run_stream(spark, stream, landed_dir, "closes",
        "quotes", run))


def driver_incremental(spark: SparkSession, landed_dir: str, run: str | None = None) -> DataFrame:
    """Stream landed pages into the driver table and return the merged table."""
    from roomcast.streaming import driver_incremental as stream
    return stream.driver_table(spark, _run_stream(spark, stream, landed_dir, "driver",
        "checkpoint_pages", run))


def regime_stream(spark: SparkSession, landed_dir: str, run: str | None = None) -> DataFrame:
    """Stream watcher runs through change detection and return the change records."""
    from roomcast.streaming import regime_watch as stream
    return stream.change_table(spark, _run_stream(spark, stream, landed_dir, "regime_changes",
        "regime_snapshots", run))



# ---- DuckDB statements of the cleaned-series reports ----------------------------

def _cleaned_series_sql(cut: str | None) -> str:
    from roomcast.sources.checkpoint_pages import DAILY_COUNTS_SQL
    from roomcast.sources.labor import MONTHLY_VALUES_SQL
    from roomcast.sources.quotes import LATEST_CLOSES_SQL
    from roomcast.sources.search import CURRENT_PULL_WEEKS_SQL
    where = f"WHERE date >= DATE '{cut}'" if cut else ""
    return f"""
SELECT * FROM (
  SELECT 'driver' AS source, market, 'driver' AS series, date, value FROM ({DAILY_COUNTS_SQL}) a
  UNION ALL
  SELECT 'labor', market, measure, month, value FROM ({MONTHLY_VALUES_SQL}) b
  UNION ALL
  SELECT 'search', market, ticker, week, interest FROM ({CURRENT_PULL_WEEKS_SQL}) c
  UNION ALL
  SELECT 'price', market, ticker, trade_date, close FROM ({LATEST_CLOSES_SQL}) d) x
{where}
"""


# Cleaned series cut at the study start.
STUDY_SLICE_SQL = _cleaned_series_sql(STUDY_CUT)

# First and latest dates and row counts of every cleaned series.
SERIES_FRESHNESS_SQL = f"""
SELECT source, market, series, min(date) AS first_date, max(date) AS last_date,
       count(*) AS n_rows, count(value) AS n_values
FROM ({_cleaned_series_sql(None)}) s GROUP BY source, market, series
"""


def _series_stats_sql():
    from roomcast.operators.risk import SERIES_STATS_SQL
    return SERIES_STATS_SQL


# Full-history risk statistics labelled by the stress start.
STRESS_TEST_SQL = f"""
SELECT market, '{STRESS_START}' AS start, portfolio, months, total_growth, ann_return, ann_vol,
       sharpe, max_drawdown, in_market
FROM ({_series_stats_sql()}) s
"""



def _cut_sql(sql: str, cut: str) -> str:
    """A DuckDB statement with every cleaned series cut at ``cut`` before use.

    The composed statements embed the cleaning statements verbatim, so each
    is wrapped in a date filter, exactly as the jobs cut the cleaned tables
    before any growth rate is taken.
    """
    from roomcast.sources.checkpoint_pages import DAILY_COUNTS_SQL
    from roomcast.sources.labor import MONTHLY_VALUES_SQL
    from roomcast.sources.quotes import LATEST_CLOSES_SQL
    from roomcast.sources.search import CURRENT_PULL_WEEKS_SQL
    for base, col in ((DAILY_COUNTS_SQL, "date"), (MONTHLY_VALUES_SQL, "month"),
                      (CURRENT_PULL_WEEKS_SQL, "week"), (LATEST_CLOSES_SQL, "trade_date")):
        sql = sql.replace(base, f"SELECT * FROM ({base}) cut WHERE {col} >= DATE '{cut}'")
    return sql


def _study_sql():
    from roomcast.operators.nowcast import DEMAND_NOWCAST_SQL
    from roomcast.operators.risk import RISK_METRICS_SQL, SERIES_STATS_SQL
    from roomcast.operators.selection import BACKTEST_SUMMARY_SQL
    from roomcast.operators.validation import STRATEGY_SIGNIFICANCE_SQL
    nowcast = _cut_sql(DEMAND_NOWCAST_SQL, STUDY_CUT)
    backtest = _cut_sql(BACKTEST_SUMMARY_SQL, STUDY_CUT)
    risk = f"""
SELECT r.*, s.naive_p, s.clustered_p, s.gate_p
FROM ({_cut_sql(RISK_METRICS_SQL, STUDY_CUT)}) r
JOIN ({_cut_sql(STRATEGY_SIGNIFICANCE_SQL, STUDY_CUT)}) s USING (market)
"""
    windows = "\nUNION ALL\n".join(
        f"SELECT market, DATE '{s}' AS start, portfolio, months, total_growth, ann_return, "
        f"ann_vol, sharpe, max_drawdown, in_market FROM ({_cut_sql(SERIES_STATS_SQL, s)}) w{i}"
        for i, s in enumerate(STRESS_STARTS))
    return nowcast, backtest, risk, windows


# The headline study on the window from the study cut, and the stress windows.
STUDY_NOWCAST_SQL, STUDY_BACKTEST_SQL, STUDY_RISK_SQL, STRESS_WINDOWS_SQL = _study_sql()



def _indicators_sql():
    from roomcast.sources.labor import MONTHLY_VALUES_SQL
    return MONTHLY_VALUES_SQL


# Monthly indicators as they must read back from delimited text.
INDICATOR_TEXT_SQL = f"""
SELECT market, measure, month, value FROM ({_indicators_sql()}) m
"""
