"""Jobs about the past: what was known when, what landings changed, and what was unusual.

Like the jobs of ``roomcast.plans.jobs``, each takes a session and the folder of landed tables;
``out_dir`` is where a job stores its tables, and ``run`` the folder that a stream goes on from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.operators import anomalies, daily_read, risk, selection, validation
from roomcast.plans import jobs
from roomcast.session import new_run_dir
from roomcast.sources import close_history, revisions
from roomcast.sources import feed_profile as profile
from roomcast.sources.sinks import run_path
from roomcast.sources.tables import read_landed, stream_source


def point_in_time_closes(spark: SparkSession, landed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Month-end closes as known when each month ended, beside today's; stores every version of every close.

    ``close_history.closes_as_of`` answers from the stored versions for any past day.
    """
    versions = close_history.close_versions(read_landed(spark, landed_dir, "quotes"))
    return close_history.month_end_as_known(jobs._persist(spark, versions, "close_versions", out_dir))


def landing_revisions(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Traveller counts and labor figures that a newer page or payload added, removed or revised."""
    return revisions.landing_revisions(read_landed(spark, landed_dir, "checkpoint_pages"),
                                       read_landed(spark, landed_dir, "labor_payloads"))


def feed_profile(spark: SparkSession, landed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows, companies and company days of the vendor feed per market and year, from stored weekly summaries."""
    weeks = jobs._persist(spark, profile.weekly_summaries(read_landed(spark, landed_dir, "quotes")), "feed_weeks", out_dir)
    return profile.feed_size(weeks, "market", F.year("week").alias("year"))


def late_load_monitor(spark: SparkSession, landed_dir: str, run: str | None = None) -> DataFrame:
    """Stream the vendor feed and count, per market and week, the closes on time, late and too late."""
    from roomcast.streaming import late_loads as stream
    return stream.weekly_loads(spark, jobs._run_stream(spark, stream, landed_dir, "late_loads", "quotes", run))


def earnings_reaction_stream(spark: SparkSession, landed_dir: str, run: str | None = None) -> DataFrame:
    """Stream the earnings calendar and the vendor feed into a table of share-price reactions."""
    from roomcast.streaming import earnings_reactions as stream
    run = run or new_run_dir(spark, "earnings_reactions")
    quotes, quotes_glob = stream_source(spark, landed_dir, "quotes")
    events, events_glob = stream_source(spark, landed_dir, "earnings_events")
    table = run_path(run, "earnings_reactions")
    stream.start(spark, quotes, events, table, run_path(run, "_checkpoint"), quotes_glob, events_glob).awaitTermination()
    return stream.reaction_table(spark, table)


def alert_episodes(spark: SparkSession, landed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Past alerts of every weekly signal, joined into episodes; stores them."""
    weekly = jobs._study(spark, landed_dir).weekly_signals
    return jobs._persist(spark, anomalies.alert_episodes(weekly, ["market", "signal"]), "alert_episodes", out_dir)


def daily_travel_read(spark: SparkSession, landed_dir: str) -> DataFrame:
    """7-day traveller average against a year earlier for every day, flagged when its growth is unusual."""
    return daily_read.daily_travel_read(jobs.driver_daily(spark, landed_dir))


def validation_by_level(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The pooled validation over all companies, per bucket, per market, and per bucket within a market."""
    s = jobs._study(spark, landed_dir)
    return validation.validation_by_level(s.accel, s.fwd, s.inputs.securities)


def momentum_fifths(spark: SparkSession, landed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Next-month returns of the traded companies by fifths of search momentum; stores the monthly ones."""
    s = jobs._study(spark, landed_dir)
    monthly = selection.group_returns(selection.score_groups(s.momentum), s.fwd)
    return selection.momentum_spread(jobs._persist(spark, monthly, "fifth_returns", out_dir))


def all_markets_portfolio(spark: SparkSession, landed_dir: str, cut: str = jobs.STUDY_CUT, out_dir: str | None = None) -> DataFrame:
    """The gated strategy in all markets as one portfolio, against always-long and a single market; stores its returns."""
    s = jobs._study(spark, landed_dir, cut)
    monthly = jobs._persist(spark, risk.pooled_returns(s.returns), "portfolio_returns", out_dir)
    return risk.pooled_portfolio(s.returns, monthly, s.series_stats)
