"""Latest-week anomaly flags on weekly z-signals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomcast.functions.stats import round_exact
from roomcast.operators.resample import weekly_mean
from roomcast.operators.transforms import with_yoy, zscore_full

THRESHOLD = 1.5
LOOKBACK = 52
MIN_POINTS = 10
GAP_DAYS = 28


def anomaly_flags(signals: DataFrame, keys: Sequence[str], value_col: str = "z",
                  order: str = "week", threshold: float = THRESHOLD,
                  lookback: int = LOOKBACK, min_points: int = MIN_POINTS) -> DataFrame:
    """z of each series' latest value against its last ``lookback`` values.

    Only non-null values count; series with fewer than ``min_points`` are
    skipped.  The window includes the latest value.  ``row_number <= n``
    keeps a per-group top-n, so only the trailing rows reach the aggregate.
    Columns: keys..., as_of, latest_z, z_vs_1y, alert.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    recent = (signals.where(F.col(value_col).isNotNull())
              .withColumn("_rn", F.row_number().over(w))
              .withColumn("_total", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
              .where(F.col("_rn") <= lookback))
    g = (recent.groupBy(*keys)
         .agg(F.max("_total").alias("_total"), F.max(order).alias("as_of"),
              F.max_by(value_col, order).alias("_latest"),
              F.avg(value_col).alias("_mean"), F.stddev_samp(value_col).alias("_sd"))
         .where(F.col("_total") >= min_points))
    zz = F.when(F.col("_sd") > 0, (F.col("_latest") - F.col("_mean")) / F.col("_sd"))
    return g.select(*keys, "as_of", round_exact(F.col("_latest")).alias("latest_z"),
                    round_exact(zz).alias("z_vs_1y"),
                    F.when(F.abs(zz) >= threshold, "YES").otherwise("").alias("alert"))


def alert_episodes(signals: DataFrame, keys: Sequence[str], value_col: str = "z",
                   order: str = "week", threshold: float = THRESHOLD, lookback: int = LOOKBACK,
                   min_points: int = MIN_POINTS, gap_days: int = GAP_DAYS) -> DataFrame:
    """Every past alert of each series, with nearby ones joined into episodes.

    Each non-null value from the ``min_points``-th on is judged by the rule of
    :func:`anomaly_flags` as if it were the latest.  Alerts at most ``gap_days`` apart form
    one session window.  ``peak`` is the z furthest from 0, the earliest on ties; an
    episode is ongoing if it holds the series' latest value.
    Columns: keys..., start_week, end_week, n_alerts, peak, peak_week, ongoing.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(order)
    trailing = w.rowsBetween(1 - lookback, 0)
    judged = (signals.where(F.col(value_col).isNotNull())
              .withColumn("_n", F.row_number().over(w)).withColumn("_sd", F.stddev_samp(value_col).over(trailing))
              .withColumn("_last", F.lead(order).over(w).isNull())
              .withColumn("_z", F.when(F.col("_sd") > 0, (F.col(value_col) - F.avg(value_col).over(trailing)) / F.col("_sd"))))
    alerts = judged.where((F.col("_n") >= min_points) & (F.abs("_z") >= threshold))
    # A session ends when its gap has passed in full, so one more day keeps the last day in.
    session = F.session_window(F.col(order).cast("timestamp"), f"{gap_days + 1} days")
    height = F.struct(F.abs("_z"), -F.unix_date(order))
    return (alerts.groupBy(*keys, session)
            .agg(F.min(order).alias("start_week"), F.max(order).alias("end_week"), F.count(F.lit(1)).alias("n_alerts"),
                 F.max_by("_z", height).alias("peak"), F.max_by(order, height).alias("peak_week"),
                 F.bool_or("_last").alias("ongoing"))
            .drop("session_window"))


def search_anomaly_scan(search: DataFrame, keys: Sequence[str] = ("market",)) -> DataFrame:
    """Anomaly flags on 52-week YoY z of every company's weekly search interest."""
    ekeys = list(keys) + ["ticker"]
    weekly = weekly_mean(search, ekeys, date_col="week", value_col="interest")
    z = zscore_full(with_yoy(weekly, ekeys, order="week", periods=52), ekeys, "yoy")
    return anomaly_flags(z, ekeys)



def _weekly_signals_sql():
    from roomcast.operators.signals import WEEKLY_SIGNALS_SQL
    return WEEKLY_SIGNALS_SQL


# Latest-week flags over the weekly signals (2-decimal outputs formatted from
# the exact binary value, as the job rounds them).
ANOMALY_FLAGS_SQL = f"""
WITH nz AS (SELECT *, row_number() OVER (PARTITION BY market, signal ORDER BY week DESC) AS rn,
                   count(*) OVER (PARTITION BY market, signal) AS tot
            FROM ({_weekly_signals_sql()}) w WHERE z IS NOT NULL),
g AS (SELECT market, signal, max(week) AS as_of, arg_max(z, week) AS latest, avg(z) AS m,
             stddev_samp(z) AS sd, max(tot) AS tot
      FROM nz WHERE rn <= 52 GROUP BY market, signal),
f AS (SELECT *, CASE WHEN sd > 0 THEN (latest - m) / sd END AS zz FROM g WHERE tot >= 10)
SELECT market, signal, as_of, CAST(printf('%.2f', latest) AS DOUBLE) AS latest_z,
       CAST(printf('%.2f', zz) AS DOUBLE) AS z_vs_1y,
       CASE WHEN abs(zz) >= 1.5 THEN 'YES' ELSE '' END AS alert
FROM f
"""



def _search_sql():
    from roomcast.sources.search import CURRENT_PULL_WEEKS_SQL
    return CURRENT_PULL_WEEKS_SQL


# Flags on the 52-week YoY z of every company's weekly search interest.
SEARCH_ANOMALY_SCAN_SQL = f"""
WITH sw AS (SELECT market, ticker, week, avg(interest) AS v FROM ({_search_sql()}) s GROUP BY ALL),
sws AS (SELECT market, ticker,
               CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week
        FROM sw GROUP BY market, ticker),
u AS (SELECT sws.market, sws.ticker, sws.week, sw.v FROM sws LEFT JOIN sw USING (market, ticker, week)),
y AS (SELECT market, ticker, week,
             CASE WHEN p IS NULL OR p = 0 OR v IS NULL THEN NULL ELSE (v / p - 1) * 100 END AS yoy
      FROM (SELECT *, lag(v, 52) OVER (PARTITION BY market, ticker ORDER BY week) AS p FROM u) a),
z AS (SELECT market, ticker, week,
             CASE WHEN sd > 0 THEN (yoy - m) / sd END AS z
      FROM (SELECT *, avg(yoy) OVER (PARTITION BY market, ticker) AS m,
                   stddev_samp(yoy) OVER (PARTITION BY market, ticker) AS sd FROM y) b),
nz AS (SELECT *, row_number() OVER (PARTITION BY market, ticker ORDER BY week DESC) AS rn,
              count(*) OVER (PARTITION BY market, ticker) AS tot
       FROM z WHERE z IS NOT NULL),
g AS (SELECT market, ticker, max(week) AS as_of, arg_max(z, week) AS latest, avg(z) AS m,
             stddev_samp(z) AS sd, max(tot) AS tot
      FROM nz WHERE rn <= 52 GROUP BY market, ticker),
f AS (SELECT *, CASE WHEN sd > 0 THEN (latest - m) / sd END AS zz FROM g WHERE tot >= 10)
SELECT market, ticker, as_of, CAST(printf('%.2f', latest) AS DOUBLE) AS latest_z,
       CAST(printf('%.2f', zz) AS DOUBLE) AS z_vs_1y,
       CASE WHEN abs(zz) >= 1.5 THEN 'YES' ELSE '' END AS alert
FROM f
"""


# Every past week judged as the latest one, and alerts at most 28 days apart numbered alike.
ALERT_EPISODES_SQL = f"""
WITH w AS (SELECT market, signal, week, z, row_number() OVER s AS n, avg(z) OVER t AS m, stddev_samp(z) OVER t AS sd,
                  max(week) OVER (PARTITION BY market, signal) AS latest
           FROM ({_weekly_signals_sql()}) x WHERE z IS NOT NULL
           WINDOW s AS (PARTITION BY market, signal ORDER BY week),
                  t AS (PARTITION BY market, signal ORDER BY week ROWS BETWEEN {LOOKBACK - 1} PRECEDING AND CURRENT ROW)),
a AS (SELECT *, (z - m) / sd AS v FROM w WHERE n >= {MIN_POINTS} AND sd > 0 AND abs((z - m) / sd) >= {THRESHOLD}),
g AS (SELECT *, CASE WHEN week - lag(week) OVER (PARTITION BY market, signal ORDER BY week) <= {GAP_DAYS} THEN 0 ELSE 1 END AS opens FROM a),
e AS (SELECT *, sum(opens) OVER (PARTITION BY market, signal ORDER BY week) AS episode FROM g)
SELECT market, signal, min(week) AS start_week, max(week) AS end_week, count(*) AS n_alerts,
       first(v ORDER BY abs(v) DESC, week) AS peak, first(week ORDER BY abs(v) DESC, week) AS peak_week,
       max(week) = max(latest) AS ongoing
FROM e GROUP BY market, signal, episode
"""
