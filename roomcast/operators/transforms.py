"""Window transforms on gap-free period spines: growth, z-scores, seasonality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARKET = ("market",)


def ratio_growth(value: Column, base: Column) -> Column:
    """value / base - 1, NULL when either is NULL or the base is 0."""
    return F.try_divide(value, F.when(base != 0, base)) - 1


def with_yoy(df: DataFrame, keys: Sequence[str], order: str = "month",
             value_col: str = "value", periods: int = 12,
             out: str = "yoy") -> DataFrame:
    """Percent growth against ``periods`` rows earlier on a gap-free spine."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(out, ratio_growth(F.col(value_col),
                                           F.lag(value_col, periods).over(w)) * 100)


def yoy_growth(monthly: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Year-over-year percent growth of a monthly spine.  Columns: keys..., month, yoy."""
    return with_yoy(monthly, keys).select(*keys, "month", "yoy")


def acceleration(yoy: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Change of YoY against the previous month, in percentage points.

    Columns: keys..., month, yoy, accel.
    """
    w = Window.partitionBy(*keys).orderBy("month")
    return yoy.withColumn("accel", F.col("yoy") - F.lag("yoy").over(w)) \
        .select(*keys, "month", "yoy", "accel")


def mom_growth(monthly: DataFrame, keys: Sequence[str], order: str = "month",
               value_col: str = "value") -> DataFrame:
    """One-period growth as a fraction on a gap-free spine.  Adds ``growth``."""
    w = Window.partitionBy(*keys).orderBy(order)
    return monthly.withColumn("growth", ratio_growth(F.col(value_col),
                                                     F.lag(value_col).over(w)))


def deseasonalize(growth: DataFrame, keys: Sequence[str], order: str = "month",
                  value_col: str = "growth", out: str = "deseason") -> DataFrame:
    """Growth minus the series' mean growth for the same calendar month."""
    w = Window.partitionBy(*keys, F.month(order))
    return growth.withColumn(out, F.col(value_col) - F.avg(value_col).over(w))


def zscore_full(df: DataFrame, keys: Sequence[str], value_col: str,
                out: str = "z") -> DataFrame:
    """Whole-sample z with the sample standard deviation over non-null values.

    NULL for NULL values, and for every row when fewer than two values exist
    or the deviation is 0.
    """
    w = Window.partitionBy(*keys)
    sd = F.stddev_samp(value_col).over(w)
    return df.withColumn(out, F.when(sd > 0, (F.col(value_col) - F.avg(value_col).over(w)) / sd))


def rolling_zscore(df: DataFrame, keys: Sequence[str], order: str,
                   value_col: str, n: int = 52, out: str = "z") -> DataFrame:
    """Trailing z over the current row and the ``n - 1`` rows before it.

    Defined only when all ``n`` window values are non-null and sd > 0.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(1 - n, 0)
    full = F.count(value_col).over(w) == n
    sd = F.stddev_samp(value_col).over(w)
    return df.withColumn(out, F.when(full & (sd > 0),
                                     (F.col(value_col) - F.avg(value_col).over(w)) / sd))


def forward_return(month_end: DataFrame, keys: Sequence[str] = ("ticker",),
                   value_col: str = "close", horizon: int = 1) -> DataFrame:
    """Return from this month-end to ``horizon`` months later, labelled now.

    Adds ``fwd`` as a fraction; NULL when either close is NULL, the later
    month is absent or this close is 0.
    """
    w = Window.partitionBy(*keys).orderBy("month")
    return month_end.withColumn("fwd", ratio_growth(F.lead(value_col, horizon).over(w),
                                                    F.col(value_col)))


# DuckDB statements of the growth transforms over the landed tables.
def _monthly_sql():
    from roomcast.operators.resample import DRIVER_MONTHLY_MEAN_SQL
    return DRIVER_MONTHLY_MEAN_SQL


def _month_end_sql():
    from roomcast.operators.resample import MONTH_END_CLOSE_SQL
    return MONTH_END_CLOSE_SQL


DRIVER_YOY_SQL = f"""
SELECT market, month,
       CASE WHEN l12 IS NULL OR l12 = 0 OR value IS NULL THEN NULL
            ELSE (value / l12 - 1) * 100 END AS yoy
FROM (SELECT *, lag(value, 12) OVER (PARTITION BY market ORDER BY month) AS l12
      FROM ({_monthly_sql()}) m) t
"""

DRIVER_ACCELERATION_SQL = f"""
SELECT market, month, yoy, yoy - lag(yoy) OVER (PARTITION BY market ORDER BY month) AS accel
FROM ({DRIVER_YOY_SQL}) y
"""

FORWARD_RETURN_SQL = f"""
SELECT ticker, market, month,
       CASE WHEN close IS NULL OR close = 0 OR nxt IS NULL THEN NULL ELSE nxt / close - 1 END AS fwd
FROM (SELECT *, lead(close) OVER (PARTITION BY ticker ORDER BY month) AS nxt
      FROM ({_month_end_sql()}) m) t
"""


def _labor_sql():
    from roomcast.sources.labor import MONTHLY_VALUES_SQL
    return MONTHLY_VALUES_SQL


def _weekly_search_sql():
    from roomcast.sources.search import CURRENT_PULL_WEEKS_SQL
    return CURRENT_PULL_WEEKS_SQL


# One-month growth of the driver mean and of target employment on their spines.
DRIVER_TARGET_GROWTH_SQL = f"""
WITH t AS (SELECT market, month, value FROM ({_labor_sql()}) l WHERE measure = 'accom_emp'),
ts AS (SELECT market, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))
                           AS DATE) AS month FROM t GROUP BY market),
both_series AS (
  SELECT market, 'driver' AS series, month, value FROM ({_monthly_sql()}) d
  UNION ALL
  SELECT ts.market, 'target', ts.month, t.value FROM ts LEFT JOIN t USING (market, month))
SELECT market, series, month,
       CASE WHEN p IS NULL OR p = 0 OR value IS NULL THEN NULL ELSE value / p - 1 END AS growth
FROM (SELECT *, lag(value) OVER (PARTITION BY market, series ORDER BY month) AS p
      FROM both_series) x
"""

# Growth minus its calendar-month mean.
DESEASONALIZED_GROWTH_SQL = f"""
SELECT market, series, month,
       growth - avg(growth) OVER (PARTITION BY market, series, month(month)) AS deseason
FROM ({DRIVER_TARGET_GROWTH_SQL}) g
"""

# Whole-sample and trailing 52-row z of weekly search interest.
SEARCH_Z_FULL_SQL = f"""
SELECT market, ticker, week, CASE WHEN sd > 0 THEN (interest - m) / sd END AS z
FROM (SELECT *, avg(interest) OVER w AS m, stddev_samp(interest) OVER w AS sd
      FROM ({_weekly_search_sql()}) s WINDOW w AS (PARTITION BY market, ticker)) x
"""

SEARCH_Z_ROLLING_SQL = f"""
SELECT market, ticker, week, CASE WHEN c = 52 AND sd > 0 THEN (interest - m) / sd END AS z
FROM (SELECT *, count(interest) OVER w AS c, avg(interest) OVER w AS m,
             stddev_samp(interest) OVER w AS sd
      FROM ({_weekly_search_sql()}) s
      WINDOW w AS (PARTITION BY market, ticker ORDER BY week
                   ROWS BETWEEN 51 PRECEDING AND CURRENT ROW)) x
"""
