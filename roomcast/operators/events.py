"""Earnings event study: pre-event search z, price reaction and their link.

Both per-event features are as-of lookups.  Instead of an inequality join
(which grows as events times history) the events are unioned with the
observations of their ticker and a running ``last(..., ignorenulls)`` over
date order carries the latest observation's features onto each event.
Partitions are one ticker's history, bounded by calendar length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomcast.functions.stats import pearson, round_exact, share

PRE_WEEKS = 4
BASE_WEEKS = 52
MIN_HISTORY = 30
POST_DAYS = 3
WITHIN_DAYS = 30
MIN_EVENTS = 3


def event_days(calendar: DataFrame) -> DataFrame:
    """Distinct (ticker, event_day) pairs of the calendar."""
    return calendar.select("ticker", F.to_date("event_ts").alias("event_day")).distinct()


def _before(obs: DataFrame, events: DataFrame, obs_date: str, feature: str) -> DataFrame:
    """Carry the ``feature`` struct of the latest earlier observation onto each event day."""
    o = obs.select("ticker", F.col(obs_date).alias("_d"), F.lit(1).alias("_tag"),
                   F.col(feature).alias("_f"))
    e = events.select("ticker", F.col("event_day").alias("_d"), F.lit(0).alias("_tag"),
                      F.lit(None).cast(o.schema["_f"].dataType).alias("_f"))
    w = Window.partitionBy("ticker").orderBy("_d", "_tag").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (o.unionByName(e).withColumn("_last", F.last("_f", ignorenulls=True).over(w))
            .where(F.col("_tag") == 0)
            .select("ticker", F.col("_d").alias("event_day"), "_last"))


def pre_event_zscore(calendar: DataFrame, search: DataFrame, pre_weeks: int = PRE_WEEKS,
                     base_weeks: int = BASE_WEEKS, min_history: int = MIN_HISTORY) -> DataFrame:
    """z of the mean of the last ``pre_weeks`` weeks strictly before the event
    against the last ``base_weeks`` weeks, with at least ``min_history`` points.

    Columns: ticker, event_day, pre_search_z.
    """
    w = Window.partitionBy("ticker").orderBy("week")
    obs = (search.where(F.col("interest").isNotNull())
           .select("ticker", "week", F.struct(
               F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cnt"),
               F.avg("interest").over(w.rowsBetween(1 - pre_weeks, 0)).alias("recent"),
               F.avg("interest").over(w.rowsBetween(1 - base_weeks, 0)).alias("mean"),
               F.stddev_samp("interest").over(w.rowsBetween(1 - base_weeks, 0)).alias("sd"),
           ).alias("feat")))
    hit = _before(obs, event_days(calendar), "week", "feat")
    f = F.col("_last")
    return (hit.where((f["cnt"] >= min_history) & (f["sd"] > 0))
            .select("ticker", "event_day",
                    ((f["recent"] - f["mean"]) / f["sd"]).alias("pre_search_z")))


def event_reaction(calendar: DataFrame, closes: DataFrame, post_days: int = POST_DAYS) -> DataFrame:
    """% change from the last close on or before the event day to the
    ``post_days``-th close after it (non-null closes only).

    Events are sorted among the closes of their ticker, after one of the same day.  Both
    closes are then the nearest non-null ones before and after, found in one pass.
    Columns: ticker, event_day, reaction_pct.
    """
    known = closes.where(F.col("close").isNotNull()).select(
        "ticker", F.col("trade_date").alias("event_day"), "close", F.lit(False).alias("_event"))
    days = event_days(calendar).select("ticker", "event_day", F.lit(None).cast("double").alias("close"),
                                       F.lit(True).alias("_event"))
    by_day = "OVER (PARTITION BY ticker ORDER BY event_day, _event)"
    before, after = F.col("_before"), F.col("_after")
    pct = (F.try_divide(after, F.when(before != 0, before)) - 1) * 100
    return (known.unionByName(days)
            .select("*", F.expr(f"last(close) IGNORE NULLS {by_day}").alias("_before"),
                    F.expr(f"lead(close, {int(post_days)}) IGNORE NULLS {by_day}").alias("_after"))
            .where("_event").select("ticker", "event_day", pct.alias("reaction_pct"))
            .where(F.col("reaction_pct").isNotNull()))


def event_table(calendar: DataFrame, pre: DataFrame, reaction: DataFrame,
                securities: DataFrame) -> DataFrame:
    """One row per event having both features, rounded to 2 decimals."""
    return (calendar.withColumn("event_day", F.to_date("event_ts"))
            .join(pre, ["ticker", "event_day"]).join(reaction, ["ticker", "event_day"])
            .join(securities.select("ticker", "market"), "ticker", "left")
            .select("event_id", "ticker", "market", "event_day",
                    round_exact(F.col("pre_search_z")).alias("pre_search_z"),
                    round_exact(F.col("reaction_pct")).alias("reaction_pct")))


def event_study(table: DataFrame, min_events: int = MIN_EVENTS) -> DataFrame:
    """Per market: correlation of pre-event z with reaction, hit rate after high search."""
    z, r = F.col("pre_search_z"), F.col("reaction_pct")
    g = table.groupBy("market").agg(F.count(F.lit(1)).alias("n"),
                                    pearson(z, r).alias("_c"),
                                    share(r > 0, z > 0).alias("_h"))
    enough = F.col("n") >= min_events
    return g.select("market", F.when(enough, F.col("_c")).alias("corr"),
                    F.when(enough, F.col("_h")).alias("high_search_hit"),
                    F.col("n").cast("bigint").alias("n"))


def upcoming_events(calendar: DataFrame, securities: DataFrame, as_of: str,
                    within_days: int = WITHIN_DAYS) -> DataFrame:
    """Earliest event per ticker from ``as_of`` midnight within ``within_days``.

    ``as_of`` is a day passed in, never the clock.
    Columns: ticker, market, event_ts, days_out.
    """
    start = F.lit(as_of).cast("timestamp_ntz")
    nxt = (calendar.where(F.col("event_ts") >= start).groupBy("ticker")
           .agg(F.min("event_ts").alias("event_ts")))
    # from midnight, whole days rounded down are the difference of the dates
    days = F.datediff(F.to_date("event_ts"), F.lit(as_of).cast("date"))
    return (nxt.withColumn("days_out", days).where(F.col("days_out") <= within_days)
            .join(securities.select("ticker", "market"), "ticker", "left")
            .select("ticker", "market", "event_ts", "days_out"))


def _calendar_sql():
    from roomcast.sources.earnings import EVENT_TIMESTAMPS_SQL
    return EVENT_TIMESTAMPS_SQL


# Next event per ticker within 30 days of 2027-01-09.
UPCOMING_EVENTS_SQL = f"""
WITH n AS (SELECT ticker, min(event_ts) AS event_ts FROM ({_calendar_sql()}) e
           WHERE event_ts >= TIMESTAMP '2027-01-09 00:00:00' GROUP BY ticker)
SELECT n.ticker, s.market, n.event_ts,
       CAST(date_diff('day', DATE '2027-01-09', CAST(n.event_ts AS DATE)) AS INTEGER) AS days_out
FROM n LEFT JOIN securities s USING (ticker)
WHERE date_diff('day', DATE '2027-01-09', CAST(n.event_ts AS DATE)) <= 30
"""



def _closes_sql():
    from roomcast.sources.quotes import LATEST_CLOSES_SQL
    return LATEST_CLOSES_SQL


def _search_sql():
    from roomcast.sources.search import CURRENT_PULL_WEEKS_SQL
    return CURRENT_PULL_WEEKS_SQL


# DuckDB statements of the event features with as-of joins: the reaction from
# the last close on or before the event day to the third close after it, and
# the pre-event search z strictly before the event day.
EVENT_REACTION_SQL = f"""
WITH e AS (SELECT DISTINCT ticker, CAST(event_ts AS DATE) AS event_day FROM ({_calendar_sql()}) x),
c AS (SELECT ticker, trade_date, close,
             row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS rn
      FROM ({_closes_sql()}) q WHERE close IS NOT NULL),
b AS (SELECT e.ticker, e.event_day, c.close AS before, c.rn
      FROM e ASOF JOIN c ON e.ticker = c.ticker AND c.trade_date <= e.event_day)
SELECT b.ticker, b.event_day, (a.close / b.before - 1) * 100 AS reaction_pct
FROM b JOIN c AS a ON a.ticker = b.ticker AND a.rn = b.rn + 3
WHERE b.before <> 0
"""

PRE_EVENT_ZSCORE_SQL = f"""
WITH e AS (SELECT DISTINCT ticker, CAST(event_ts AS DATE) AS event_day FROM ({_calendar_sql()}) x),
s AS (SELECT ticker, week,
             count(*) OVER (PARTITION BY ticker ORDER BY week
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt,
             avg(interest) OVER (PARTITION BY ticker ORDER BY week
                                 ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS recent,
             avg(interest) OVER (PARTITION BY ticker ORDER BY week
                                 ROWS BETWEEN 51 PRECEDING AND CURRENT ROW) AS m,
             stddev_samp(interest) OVER (PARTITION BY ticker ORDER BY week
                                         ROWS BETWEEN 51 PRECEDING AND CURRENT ROW) AS sd
      FROM ({_search_sql()}) w WHERE interest IS NOT NULL)
SELECT e.ticker, e.event_day, (s.recent - s.m) / s.sd AS pre_search_z
FROM e ASOF JOIN s ON e.ticker = s.ticker AND s.week < e.event_day
WHERE s.cnt >= 30 AND s.sd > 0
"""


# Events with both features (rounded to 2 decimals from the exact binary
# value), and the per-market study over them.
EVENT_TABLE_SQL = f"""
SELECT e.event_id, e.ticker, s.market, CAST(e.event_ts AS DATE) AS event_day,
       CAST(printf('%.2f', z.pre_search_z) AS DOUBLE) AS pre_search_z,
       CAST(printf('%.2f', r.reaction_pct) AS DOUBLE) AS reaction_pct
FROM ({_calendar_sql()}) e
JOIN ({PRE_EVENT_ZSCORE_SQL}) z ON z.ticker = e.ticker AND z.event_day = CAST(e.event_ts AS DATE)
JOIN ({EVENT_REACTION_SQL}) r ON r.ticker = e.ticker AND r.event_day = CAST(e.event_ts AS DATE)
LEFT JOIN securities s ON s.ticker = e.ticker
"""

EVENT_STUDY_SQL = f"""
SELECT market,
       CASE WHEN count(*) >= 3 AND stddev_samp(pre_search_z) > 0 AND stddev_samp(reaction_pct) > 0
            THEN corr(pre_search_z, reaction_pct) END AS corr,
       CASE WHEN count(*) >= 3 THEN
            avg(CASE WHEN reaction_pct > 0 THEN 1.0 ELSE 0.0 END) FILTER (WHERE pre_search_z > 0)
       END AS high_search_hit,
       count(*) AS n
FROM ({EVENT_TABLE_SQL}) t GROUP BY market
"""
