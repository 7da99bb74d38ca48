"""Calendar resampling onto gap-free month and week spines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomcast.functions.calendar import fill_gaps, month_start, week_ending

MARKET = ("market",)


def monthly_mean(daily: DataFrame, keys: Sequence[str] = MARKET,
                 date_col: str = "date", value_col: str = "value") -> DataFrame:
    """Mean of non-null values per month on a gap-free month spine.

    Partial months count; a month without values is NULL with n_days 0.
    Columns: keys..., month, value, n_days.
    """
    keys = list(keys)
    agg = (daily.withColumn("month", month_start(date_col))
           .groupBy(*keys, "month")
           .agg(F.avg(value_col).alias("value"), F.count(value_col).alias("n_days")))
    return (fill_gaps(agg, keys, "month", "1 month")
            .select(*keys, "month", "value",
                    F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days")))


def monthly_last(daily: DataFrame, keys: Sequence[str] = ("ticker",),
                 date_col: str = "trade_date", value_col: str = "close",
                 carry: Sequence[str] = ("market",)) -> DataFrame:
    """Last non-null value per month on a gap-free month spine.

    A trailing NULL does not hide an earlier value in the month.  Months run
    from each key's first to last dated row.  ``carry`` columns must be
    fixed per key (a ticker's market).  Columns: keys..., carry..., month,
    close.
    """
    keys = list(keys)
    carry = [c for c in carry if c not in keys]
    # carried columns are functions of the keys (a ticker's market), so they
    # join the grouping: every buffer stays primitive and the aggregate hashes
    agg = (daily.withColumn("month", month_start(date_col))
           .groupBy(*keys, *carry, "month")
           .agg(F.max_by(value_col, F.when(F.col(value_col).isNotNull(),
                                           F.col(date_col))).alias(value_col)))
    return (fill_gaps(agg, keys + carry, "month", "1 month")
            .select(*keys, *carry, "month", value_col))


def weekly_mean(daily: DataFrame, keys: Sequence[str] = MARKET,
                date_col: str = "date", value_col: str = "value") -> DataFrame:
    """Mean per Monday-to-Sunday week labelled by its Sunday, gap-free spine.

    Columns: keys..., week, value.
    """
    keys = list(keys)
    agg = (daily.withColumn("week", week_ending(date_col))
           .groupBy(*keys, "week").agg(F.avg(value_col).alias("value")))
    return fill_gaps(agg, keys, "week", "7 days").select(*keys, "week", "value")


def weekly_ffill(monthly: DataFrame, keys: Sequence[str] = MARKET,
                 date_col: str = "month", value_col: str = "value") -> DataFrame:
    """Carry dated rows forward onto Sundays (a backward as-of lookup).

    Each Sunday takes the latest row dated on or before it, even a NULL
    value.  Sundays run from the first Sunday on or after the first row to
    the first Sunday on or after the last row.  Each row explodes into the
    Sundays it covers (until the next row), so no join is needed.
    Columns: keys..., week, value.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(date_col)
    rows = (monthly.where(F.col(date_col).isNotNull())
            .select(*keys, date_col, value_col)
            .withColumn("_next", F.lead(date_col).over(w)))
    first = week_ending(date_col)
    last = F.when(F.col("_next").isNull(), week_ending(date_col)).otherwise(
        F.date_sub(week_ending("_next"), 7))
    return (rows.withColumn("_a", first).withColumn("_b", last)
            .where(F.col("_a") <= F.col("_b"))
            .select(*keys, F.explode(F.sequence("_a", "_b", F.expr("interval 7 days"))).alias("week"),
                    F.col(value_col).alias("value")))


# DuckDB statements of the driver and close resampling over the landed
# tables (they embed the cleaning statements of the sources).
def _driver_sql():
    from roomcast.sources.checkpoint_pages import DAILY_COUNTS_SQL
    return DAILY_COUNTS_SQL


def _closes_sql():
    from roomcast.sources.quotes import LATEST_CLOSES_SQL
    return LATEST_CLOSES_SQL


DRIVER_MONTHLY_MEAN_SQL = f"""
WITH d AS ({_driver_sql()}),
a AS (SELECT market, CAST(date_trunc('month', date) AS DATE) AS month,
             avg(value) AS value, count(value) AS n_days FROM d GROUP BY ALL),
s AS (SELECT market, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))
                          AS DATE) AS month FROM a GROUP BY market)
SELECT s.market, s.month, a.value, coalesce(a.n_days, 0) AS n_days
FROM s LEFT JOIN a USING (market, month)
"""

DRIVER_WEEKLY_MEAN_SQL = f"""
WITH d AS ({_driver_sql()}),
a AS (SELECT market, CAST(date + INTERVAL ((7 - isodow(date)) % 7) DAY AS DATE) AS week,
             avg(value) AS value FROM d GROUP BY ALL),
s AS (SELECT market, CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))
                          AS DATE) AS week FROM a GROUP BY market)
SELECT s.market, s.week, a.value FROM s LEFT JOIN a USING (market, week)
"""

MONTH_END_CLOSE_SQL = f"""
WITH c AS ({_closes_sql()}),
a AS (SELECT ticker, any_value(market) AS market, CAST(date_trunc('month', trade_date) AS DATE) AS month,
             arg_max(close, trade_date) FILTER (WHERE close IS NOT NULL) AS close
      FROM c GROUP BY ticker, 3),
s AS (SELECT ticker, any_value(market) AS market,
             CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM a GROUP BY ticker)
SELECT s.ticker, s.market, s.month, a.close FROM s LEFT JOIN a USING (ticker, month)
"""


def _labor_sql():
    from roomcast.sources.labor import MONTHLY_VALUES_SQL
    return MONTHLY_VALUES_SQL


# Job openings carried onto Sundays with an as-of join (NULL values kept).
JOB_OPENINGS_SUNDAYS_SQL = f"""
WITH l AS (SELECT market, month, value FROM ({_labor_sql()}) m WHERE measure = 'job_openings'),
b AS (SELECT market, min(month) AS lo, max(month) AS hi FROM l GROUP BY market),
s AS (SELECT market, CAST(unnest(generate_series(
          lo + INTERVAL ((7 - isodow(lo)) % 7) DAY, hi + INTERVAL ((7 - isodow(hi)) % 7) DAY,
          INTERVAL 7 DAY)) AS DATE) AS week FROM b)
SELECT s.market, s.week, l.value FROM s ASOF JOIN l ON s.market = l.market AND l.month <= s.week
"""
