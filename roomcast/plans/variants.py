"""Jobs that run the study another way: other companies, targets, designs and events.

Like the jobs of ``roomcast.plans.jobs``, each takes a session and the folder of landed
tables.  ``out_dir`` is where a job stores its tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomcast.functions.stats import round_exact, share
from roomcast.operators import events, nowcast, regime, risk, selection, signals, transforms
from roomcast.operators.selection import TOP_K
from roomcast.plans import jobs
from roomcast.plans.inputs import StudyInputs
from roomcast.plans.study import UPCOMING_AS_OF
from roomcast.session import new_run_dir
from roomcast.sources import earnings, search
from roomcast.sources.sinks import run_path, write_table
from roomcast.sources.tables import REGIME_SNAPSHOTS, landed_files, read_landed

FORK_STARTS = ("2019-01-01", "2022-01-01")
FORK_HOLDS = (1, 3, 6)
HEADLINE_NAMES, ALL_NAMES = 3, 6
# Days between two earnings reports of a company.
REPORT_GAP = 90


def study_without_search(spark: SparkSession, landed_dir: str, cut: str = jobs.STUDY_CUT,
                         out_dir: str | None = None) -> DataFrame:
    """Headline backtest and risk with flat interest for every company; stores the trades.

    All momentum scores tie, so the picks follow the listing order.
    """
    s = jobs._study(spark, landed_dir, cut, search=False)
    jobs._persist(spark, jobs._trade_columns(s.trades), "trades", out_dir)
    measures = ["months", "signal_sharpe", "signal_max_drawdown", "long_sharpe", "long_max_drawdown",
                "dd_gap", "sharpe_gap"]
    return (s.backtest_summary.join(s.risk.select("market", *measures), "market", "left")
            .select(*s.backtest_summary.columns, *measures))


def bucket_backtest(spark: SparkSession, landed_dir: str, out_dir: str | None = None) -> DataFrame:
    """The gated top-2 backtest among all franchisors and among all REITs of each market.

    Companies need not be traded.  Interest comes from the brand search, or from the search
    for the company's name where there is none.  Stores the trades.
    """
    s = jobs._study(spark, landed_dir)
    keys = ["market", "bucket"]
    companies = s.inputs.securities.withColumn("traded", F.lit(True))
    brand = s.inputs.search
    named = search.search_weekly(read_landed(spark, landed_dir, "company_search"))
    interest = brand.unionByName(named.join(brand.select("market", "ticker").distinct(), ["market", "ticker"], "left_anti"))
    bucket_of = companies.select("ticker", "bucket")
    base = companies.select(*keys).distinct()
    momentum = signals.entity_momentum(s.gate, interest, companies).join(bucket_of, "ticker")
    fwd = s.fwd.join(bucket_of, "ticker")
    picks = s._keep(selection.gated_topk(s.gate.join(base, "market"), momentum, keys))
    trades = jobs._persist(spark, selection.backtest_trades(picks, fwd, keys), "bucket_trades", out_dir)
    baseline = selection.baseline_stats(fwd, companies, base, keys)
    return selection.backtest_summary(trades, picks, baseline, base, keys)


def design_fork_backtest(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The backtest for every mix of study start, number of names, sizing and holding period.

    ``top2`` holds the two companies with the highest momentum, ``equal`` all of them in
    every month with an open gate.
    """
    inputs: StudyInputs = jobs._inputs(spark, landed_dir).windows(FORK_STARTS)
    s = jobs.Study(inputs, materialize=True)
    among = F.explode(F.when(F.col("ord").between(1, HEADLINE_NAMES), F.array(F.lit(HEADLINE_NAMES), F.lit(ALL_NAMES)))
                      .otherwise(F.array(F.lit(ALL_NAMES)))).alias("names")
    group = [*s.keys, "names"]
    scores = s.momentum.select("*", among)
    gate = s.gate.select("*", F.explode(F.array(F.lit(HEADLINE_NAMES), F.lit(ALL_NAMES))).alias("names"))
    top = selection.gated_topk(gate, scores, group).withColumn("sizing", F.lit(f"top{TOP_K}"))
    order = Window.partitionBy(*group, "month").orderBy("ord", "ticker")
    every = (scores.join(gate.where("gate = 1").select(*group, "month", "accel"), [*group, "month"])
             .withColumn("rank", F.row_number().over(order)).withColumn("sizing", F.lit("equal")))
    holds = F.explode(F.array(*map(F.lit, FORK_HOLDS))).alias("hold_months")
    picks = s._keep(top.unionByName(every).select("*", holds))

    traded = signals.traded_companies(inputs.securities).select("ticker", "ord")
    returns = [transforms.forward_return(s.month_end, inputs.entity_keys, horizon=h).withColumn("hold_months", F.lit(h))
               for h in FORK_HOLDS]
    fwd = returns[0]
    for more in returns[1:]:
        fwd = fwd.unionByName(more)
    sizes = F.explode(F.array(F.lit(f"top{TOP_K}"), F.lit("equal"))).alias("sizing")
    fwd = s._keep(fwd.join(traded, "ticker").select("*", among).select("*", sizes))
    keys = [*group, "sizing", "hold_months"]
    base = (s.base.select("*", F.explode(F.array(F.lit(HEADLINE_NAMES), F.lit(ALL_NAMES))).alias("names"))
            .select("*", sizes).select("*", holds))
    trades = selection.backtest_trades(picks, fwd, keys)
    out = selection.backtest_summary(trades, picks, selection.baseline_stats(fwd, inputs.securities, base, keys), base, keys)
    return out.select("market", "start", *[c for c in out.columns if c not in ("market", "start")])


def lodging_ppi_nowcast(spark: SparkSession, landed_dir: str, out_dir: str | None = None) -> DataFrame:
    """How closely traveller counts track room rates, by levels, changes and lead; stores the lag table."""
    s = jobs._study(spark, landed_dir)
    rates = nowcast.measure_monthly(s.inputs.labor, measures=("lodging_ppi",)).drop("measure")
    base = (s.inputs.driver.select("market").distinct()
            .join(s.inputs.labor.where("measure = 'lodging_ppi'").select("market").distinct(), "market"))
    record, lags = nowcast.demand_nowcast(s.driver_monthly, rates, base)
    jobs._persist(spark, lags, "lodging_ppi_lags", out_dir)
    return record


def walk_forward_nowcast(spark: SparkSession, landed_dir: str, cut: str = jobs.STUDY_CUT) -> DataFrame:
    """Each month's employment growth, estimated from traveller growth by a line through earlier months only."""
    s = jobs._study(spark, landed_dir, cut)
    driver = nowcast.nonnull_yoy(s.driver_monthly, s.keys).withColumnRenamed("yoy", "driver_yoy")
    actual = nowcast.nonnull_yoy(s.target_monthly, s.keys).withColumnRenamed("yoy", "actual_yoy")
    earlier = Window.partitionBy("market").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    y = F.col("actual_yoy")
    x = F.when(y.isNotNull(), F.col("driver_yoy"))
    slope = F.try_divide(F.covar_pop(x, y).over(earlier), F.var_pop(x).over(earlier))
    predicted = F.avg(y).over(earlier) + slope * (F.col("driver_yoy") - F.avg(x).over(earlier))
    return (driver.join(actual, ["market", "month"], "left")
            .select("market", "month", "driver_yoy", F.count(x).over(earlier).alias("n_train"),
                    predicted.alias("predicted_yoy"), "actual_yoy")
            .where(F.col("n_train") >= nowcast.MIN_PAIRS)
            .withColumn("error", F.col("predicted_yoy") - F.col("actual_yoy")))


def earnings_surprise_reaction(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Price reactions per market after earnings above, at and below the estimate."""
    s = jobs._study(spark, landed_dir)
    reported, estimate = F.col("eps_reported"), F.col("eps_estimate")
    known = read_landed(spark, landed_dir, "earnings_events").where(
        reported.isNotNull() & estimate.isNotNull() & ~F.isnan(reported) & ~F.isnan(estimate))
    outcome = F.when(reported > estimate, "beat").when(reported < estimate, "miss").otherwise("in_line")
    reaction = F.col("reaction_pct")
    return (earnings.event_calendar(known, extra=("eps_reported", "eps_estimate"))
            .withColumn("event_day", F.to_date("event_ts"))
            .join(s.reaction.select("ticker", "event_day", round_exact(reaction).alias("reaction_pct")), ["ticker", "event_day"])
            .join(s.inputs.securities.select("ticker", "market"), "ticker")
            .groupBy("market", outcome.alias("outcome"))
            .agg(F.count("*").alias("n_events"), F.avg(reported - estimate).alias("mean_surprise"),
                 F.avg(reaction).alias("mean_reaction"), share(reaction > 0).alias("positive_share")))


def earnings_watchlist(spark: SparkSession, landed_dir: str, as_of: str = UPCOMING_AS_OF,
                       within_days: int = REPORT_GAP) -> DataFrame:
    """Companies about to report, with the demand gate and unusual moves in their search interest or in travel."""
    s = jobs._study(spark, landed_dir)
    gate = s.gate.groupBy("market").agg(F.max_by("gate", "month").alias("gate"))
    searched = jobs.search_anomaly_scan(spark, landed_dir).select(
        "market", "ticker", F.col("z_vs_1y").alias("search_z"), F.col("alert").alias("search_alert"))
    travel = s.anomalies.where("signal = 'driver_yoy'").select(
        "market", F.col("z_vs_1y").alias("driver_z"), F.col("alert").alias("driver_alert"))
    watch = F.coalesce(F.col("search_alert") == "YES", F.lit(False)) | F.coalesce(F.col("driver_alert") == "YES", F.lit(False))
    return (events.upcoming_events(s.inputs.calendar, s.inputs.securities, as_of, within_days)
            .where(F.col("market").isNotNull())
            .join(gate, "market", "left").join(searched, ["market", "ticker"], "left").join(travel, "market", "left")
            .select("ticker", "market", "event_ts", "days_out", "gate", "search_z", "search_alert",
                    "driver_z", "driver_alert", watch.alias("watch")))


def published_results(spark: SparkSession, landed_dir: str, out_dir: str | None = None,
                      cut: str = jobs.STUDY_CUT) -> DataFrame:
    """Publish every result table of the study in ``out_dir`` and count what can be read there by market.

    Each run writes its own folder, and the ``runs`` table names it once all tables are
    complete.  ``published_table`` reads those of the last complete run, so a rerun replaces
    the results for readers without deleting any, and a failed one changes nothing.
    """
    out_dir = out_dir or new_run_dir(spark, "published")
    s, full = jobs._study(spark, landed_dir, cut), jobs._study(spark, landed_dir)
    significance = s.significance.select("market", "naive_p", "clustered_p", "gate_p")
    tables = {
        "study_nowcast": s.nowcast, "study_backtest": s.backtest_summary, "study_risk": s.risk.join(significance, "market"),
        "bucket_validation": s.bucket_pooled, "demand_gate": s.gate,
        "entity_momentum": s.momentum.select("market", "month", "ticker", "brand_mom"), "lag_correlation": s.lag_table,
        "backtest_trades": jobs._trade_columns(s.trades), "equity_curves": risk.equity_curves(s.returns),
        "anomaly_flags": s.anomalies, "event_table": s.event_table, "upcoming_events": full.upcoming(),
        "stress_test": jobs._stress_columns(full.series_stats, jobs.STRESS_START)}
    run = f"run-{uuid.uuid4().hex}"
    for name, df in tables.items():
        write_table(df, run_path(run_path(out_dir, run), name))
    runs = spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("finished"))
    runs.write.mode("append").parquet(run_path(out_dir, "runs"))
    counts = [published_table(spark, out_dir, name).groupBy("market").agg(F.count("*").alias("n_rows"))
              .select(F.lit(name).alias("output"), "market", "n_rows") for name in tables]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def published_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A result table of the last complete run of ``published_results``."""
    run = spark.read.parquet(run_path(out_dir, "runs")).agg(F.max_by("run", F.struct("finished", "run"))).first()[0]
    return spark.read.parquet(run_path(run_path(out_dir, run), name))


def regime_watch_run(spark: SparkSession, landed_dir: str, out_dir: str | None = None,
                     dry_run: bool = False) -> DataFrame:
    """Compare each market's regime with the last recorded one, then record the new state.

    States are recorded in the ``regime_states`` table of ``out_dir``, from which the next run goes on.
    A dry run records nothing.
    """
    path = run_path(out_dir or new_run_dir(spark, "regime-watch"), "regime_states")
    recorded = read_landed(spark, landed_dir, "regime_snapshots")
    if landed_files(spark, path):
        recorded = recorded.unionByName(spark.read.schema(REGIME_SNAPSHOTS).parquet(path))
    last = (recorded.groupBy("market").agg(F.max_by(F.struct("gate", "alerts", "snapshot_ts", "snapshot_id"),
                                                    F.struct("snapshot_ts", "snapshot_id")).alias("last")))
    before, flipped = F.col("last.gate"), F.col("last.gate") != F.col("gate")
    alerts = regime.normalised_alerts(F.col("last.alerts")) != regime.normalised_alerts(F.col("alerts"))
    state = jobs.regime_state(spark, landed_dir)
    compared = state.join(last, "market", "left").select(
        *state.columns, before.alias("previous_gate"), (before.isNull() | flipped | alerts).alias("changed"),
        F.when(flipped, F.concat(before, F.lit(" -> "), "gate")).otherwise(F.col("gate")).alias("tag"),
        # A new state always comes after the one that it was compared with.
        F.greatest(F.current_timestamp(), "last.snapshot_ts").alias("snapshot_ts"),
        (F.coalesce("last.snapshot_id", F.lit(0)) + 1).alias("snapshot_id"))
    compared = jobs._persist(spark, compared, "regime_report")
    if not dry_run:
        compared.select(*REGIME_SNAPSHOTS.names).write.mode("append").parquet(path)
    return compared.drop("snapshot_ts", "snapshot_id")
