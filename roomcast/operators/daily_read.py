"""Daily read on travel demand: averages over spans of dates, compared with a year earlier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomcast.operators.anomalies import MIN_POINTS, THRESHOLD
from roomcast.sources.checkpoint_pages import DAILY_COUNTS_SQL

WEEK = 7
# 52 whole weeks, so that weekdays match.
YEAR = 364


def daily_travel_read(driver: DataFrame, keys: Sequence[str] = ("market",), threshold: float = THRESHOLD,
                      min_points: int = MIN_POINTS) -> DataFrame:
    """7-day average of the daily driver, its growth on a year earlier, and whether that is unusual.

    All windows are spans of dates: a missing day leaves a window with fewer values and never
    stretches it, and later days never change earlier rows.  ``z_1y`` compares the growth with that
    of the 364 days up to it.  Columns: keys..., date, avg_7d, yoy_7d, z_1y, alert.
    """
    keys = list(keys)
    days = Window.partitionBy(*keys).orderBy(F.unix_date("date"))
    base = F.avg("value").over(days.rangeBetween(1 - YEAR - WEEK, -YEAR))
    past_year = days.rangeBetween(1 - YEAR, 0)
    growth = (driver.withColumn("avg_7d", F.avg("value").over(days.rangeBetween(1 - WEEK, 0))).withColumn("_base", base)
              .withColumn("yoy_7d", (F.try_divide("avg_7d", "_base") - 1) * 100))
    x = F.col("yoy_7d")
    judged = growth.withColumn("_sd", F.stddev_samp(x).over(past_year)).withColumn("_n", F.count(x).over(past_year))
    z = F.when((F.col("_n") >= min_points) & (F.col("_sd") > 0), (x - F.avg(x).over(past_year)) / F.col("_sd"))
    return (judged.withColumn("z_1y", z)
            .select(*keys, "date", "avg_7d", "yoy_7d", "z_1y", F.when(F.abs("z_1y") >= threshold, "YES").otherwise("").alias("alert")))


# The same windows as date ranges over the daily counts.
DAILY_READ_SQL = f"""
WITH a AS (SELECT market, date, avg(value) OVER (PARTITION BY market ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS avg_7d,
                  avg(value) OVER (PARTITION BY market ORDER BY date RANGE BETWEEN INTERVAL 370 DAYS PRECEDING AND INTERVAL 364 DAYS PRECEDING) AS base
           FROM ({DAILY_COUNTS_SQL}) d),
g AS (SELECT market, date, avg_7d, CASE WHEN base <> 0 THEN (avg_7d / base - 1) * 100 END AS yoy_7d FROM a),
s AS (SELECT *, avg(yoy_7d) OVER w AS m, stddev_samp(yoy_7d) OVER w AS sd, count(yoy_7d) OVER w AS n FROM g
      WINDOW w AS (PARTITION BY market ORDER BY date RANGE BETWEEN INTERVAL 363 DAYS PRECEDING AND CURRENT ROW)),
z AS (SELECT *, CASE WHEN n >= {MIN_POINTS} AND sd > 0 THEN (yoy_7d - m) / sd END AS z_1y FROM s)
SELECT market, date, avg_7d, yoy_7d, z_1y, CASE WHEN abs(z_1y) >= {THRESHOLD} THEN 'YES' ELSE '' END AS alert FROM z
"""
