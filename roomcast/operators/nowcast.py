"""Lead-lag nowcast of target employment from the traveller driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomcast.functions.calendar import fill_gaps
from roomcast.functions.stats import pair_count, pearson, t_two_sided_p
from roomcast.operators.transforms import deseasonalize, mom_growth, with_yoy

MARKET = ("market",)
TARGET_MEASURE = "accom_emp"
MAX_LAG = 6
MIN_PAIRS = 7  # a lag is reported only with more than six pairs


def measure_monthly(labor: DataFrame, keys: Sequence[str] = MARKET,
                    measures: Sequence[str] | None = (TARGET_MEASURE,)) -> DataFrame:
    """Labor values of the chosen measures on each series' gap-free month spine.

    Columns: keys..., measure, month, value.
    """
    rows = labor if measures is None else labor.where(F.col("measure").isin(*measures))
    rows = rows.select(*keys, "measure", "month", "value")
    skeys = list(keys) + ["measure"]
    return fill_gaps(rows, skeys, "month", "1 month")


def nonnull_yoy(monthly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """12-month YoY on the spine, keeping only rows where it is defined."""
    return (with_yoy(monthly, keys).where(F.col("yoy").isNotNull())
            .select(*keys, "month", "yoy"))


def lag_correlation(driver_yoy: DataFrame, target_yoy: DataFrame,
                    keys: Sequence[str] = MARKET, target_keys: Sequence[str] = (),
                    max_lag: int = MAX_LAG, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Pearson r of driver YoY lagged 0..max_lag rows against target YoY.

    Lags count non-null driver rows, not calendar months; each target month
    pairs with the driver row ``lag`` rows before the driver row of the same
    month.  The lags are built as one array per driver row and exploded, so
    the pairing is a single equi-join on (keys, month).
    Columns: keys..., target_keys..., lag_months, r, n.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("month")
    lagged = (driver_yoy.withColumn("_lags", F.array(*[F.lag("yoy", k).over(w)
                                                       for k in range(max_lag + 1)]))
              .select(*keys, "month", F.posexplode("_lags").alias("lag_months", "d")))
    pairs = (lagged.join(target_yoy.withColumnRenamed("yoy", "t"), keys + ["month"])
             .where(F.col("d").isNotNull() & F.col("t").isNotNull()))
    return (pairs.groupBy(*keys, *target_keys, "lag_months")
            .agg(pearson(F.col("d"), F.col("t")).alias("r"),
                 F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_pairs)
            .select(*keys, *target_keys, F.col("lag_months").cast("int").alias("lag_months"),
                    "r", F.col("n").cast("bigint").alias("n")))


def best_lag(lags: DataFrame, base: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Lag with the largest |r| (ties to the smallest lag) and the lag-0 r.

    ``base`` lists the key rows to report; keys without any lag get NULLs.
    Columns: keys..., r_levels, best_lag_months, best_r.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.abs("r").desc(), "lag_months")
    best = (lags.where(F.col("r").isNotNull())
            .withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select(*keys, F.col("lag_months").alias("best_lag_months"),
                    F.col("r").alias("best_r")))
    level = lags.where("lag_months = 0").select(*keys, F.col("r").alias("r_levels"))
    return (base.join(level, keys, "left").join(best, keys, "left")
            .select(*keys, "r_levels", "best_lag_months", "best_r"))


def _diff_yoy(monthly: DataFrame, keys: Sequence[str]) -> DataFrame:
    yoy = nonnull_yoy(monthly, keys)
    w = Window.partitionBy(*keys).orderBy("month")
    return yoy.withColumn("dy", F.col("yoy") - F.lag("yoy").over(w)).select(*keys, "month", "dy")


def change_correlations(driver_monthly: DataFrame, target_monthly: DataFrame,
                        base: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Correlations of raw growth, deseasonalized growth and differenced YoY.

    Each statistic uses its own complete (driver, target) month pairs.
    Columns: keys..., r_mom_growth, r_deseason, r_deseason_n, r_diff_yoy.
    """
    keys = list(keys)

    def changes(monthly):
        return deseasonalize(mom_growth(monthly, keys), keys).select(
            *keys, "month", "growth", "deseason")

    d = changes(driver_monthly).withColumnRenamed("growth", "gd").withColumnRenamed("deseason", "sd")
    t = changes(target_monthly).withColumnRenamed("growth", "gt").withColumnRenamed("deseason", "st")
    growth = (d.join(t, keys + ["month"])
              .groupBy(*keys)
              .agg(pearson(F.col("gd"), F.col("gt")).alias("r_mom_growth"),
                   pearson(F.col("sd"), F.col("st")).alias("r_deseason"),
                   pair_count(F.col("sd"), F.col("st")).alias("r_deseason_n")))
    diffs = (_diff_yoy(driver_monthly, keys).withColumnRenamed("dy", "dd")
             .join(_diff_yoy(target_monthly, keys).withColumnRenamed("dy", "dt"), keys + ["month"])
             .groupBy(*keys).agg(pearson(F.col("dd"), F.col("dt")).alias("r_diff_yoy")))
    return (base.join(growth, keys, "left").join(diffs, keys, "left")
            .select(*keys, "r_mom_growth", "r_deseason",
                    F.coalesce("r_deseason_n", F.lit(0)).cast("bigint").alias("r_deseason_n"),
                    "r_diff_yoy"))


def correlation_test(changes: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Two-sided t test of the deseasonalized correlation with n - 2 df.

    p is 0 when |r| >= 1 and NULL when r is NULL or n < 3.
    Columns: keys..., r, n, t, p.
    """
    r, n = F.col("r_deseason"), F.col("r_deseason_n")
    usable = r.isNotNull() & (n >= 3)
    t = F.when(usable & (F.abs(r) < 1), r * F.sqrt((n - 2) / (1 - r * r)))
    p = (F.when(~usable, F.lit(None).cast("double"))
         .when(F.abs(r) >= 1, F.lit(0.0))
         .otherwise(t_two_sided_p(t, (n - 2).cast("double"))))
    return changes.select(*keys, r.alias("r"), n.alias("n"), t.alias("t"), p.alias("p"))


def nowcast_record(lags: DataFrame, changes: DataFrame, base: DataFrame,
                   keys: Sequence[str] = MARKET) -> DataFrame:
    """Join the lag, change-correlation and significance results per key row."""
    keys = list(keys)
    best = best_lag(lags, base, keys)
    test = correlation_test(changes, keys).select(*keys, F.col("p").alias("r_deseason_p"))
    return (best.join(changes, keys, "left").join(test, keys, "left")
            .select(*keys, "r_levels", "r_mom_growth", "r_deseason", "r_deseason_p",
                    "r_deseason_n", "r_diff_yoy", "best_lag_months", "best_r"))


def demand_nowcast(driver_monthly: DataFrame, target_monthly: DataFrame, base: DataFrame,
                   keys: Sequence[str] = MARKET) -> tuple[DataFrame, DataFrame]:
    """One nowcast record per key row, and the lag table it was built from."""
    keys = list(keys)
    lags = lag_correlation(nonnull_yoy(driver_monthly, keys),
                           nonnull_yoy(target_monthly, keys), keys)
    changes = change_correlations(driver_monthly, target_monthly, base, keys)
    return nowcast_record(lags, changes, base, keys), lags


def _yoy_sql():
    from roomcast.operators.transforms import DRIVER_YOY_SQL
    return DRIVER_YOY_SQL


def _labor_sql():
    from roomcast.sources.labor import MONTHLY_VALUES_SQL
    return MONTHLY_VALUES_SQL


def _lag_scan_sql(measures: str) -> str:
    """DuckDB lag table of driver YoY against the YoY of the given measures."""
    return f"""
WITH d AS (SELECT market, month, yoy, row_number() OVER (PARTITION BY market ORDER BY month) AS rn
           FROM ({_yoy_sql()}) y WHERE yoy IS NOT NULL),
l AS (SELECT market, measure, month, value FROM ({_labor_sql()}) x WHERE {measures}),
ls AS (SELECT market, measure,
              CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE)
              AS month
       FROM l GROUP BY market, measure),
lv AS (SELECT ls.market, ls.measure, ls.month, l.value
       FROM ls LEFT JOIN l USING (market, measure, month)),
t AS (SELECT market, measure, month, yoy FROM (
        SELECT market, measure, month,
               CASE WHEN p IS NULL OR p = 0 OR value IS NULL THEN NULL
                    ELSE (value / p - 1) * 100 END AS yoy
        FROM (SELECT *, lag(value, 12) OVER (PARTITION BY market, measure ORDER BY month) AS p
              FROM lv) a) b
      WHERE yoy IS NOT NULL),
pairs AS (
  SELECT t.market, t.measure, g.lag, d2.yoy AS dy, t.yoy AS ty
  FROM t JOIN d ON d.market = t.market AND d.month = t.month
  CROSS JOIN (SELECT unnest(range(0, 7)) AS lag) g
  JOIN d AS d2 ON d2.market = d.market AND d2.rn = d.rn - g.lag)
SELECT market, measure, CAST(lag AS INTEGER) AS lag_months,
       CASE WHEN stddev_samp(dy) > 0 AND stddev_samp(ty) > 0 THEN corr(dy, ty) END AS r,
       count(*) AS n
FROM pairs GROUP BY market, measure, lag HAVING count(*) > 6
"""


# DuckDB statements of the lag tables: driver YoY rows numbered per market,
# each target month paired with the driver row ``lag`` rows earlier.
LAG_CORRELATION_SQL = f"""
SELECT market, lag_months, r, n FROM ({_lag_scan_sql("measure = 'accom_emp'")}) l
"""
INDICATOR_LAG_SCAN_SQL = _lag_scan_sql("TRUE")

# Best lead by |r| (ties to the smaller lag) and the lag-0 r, per market
# with both a driver and a target series.
BEST_LAG_SQL = f"""
WITH lt AS ({LAG_CORRELATION_SQL}),
m AS (SELECT DISTINCT y.market FROM ({_yoy_sql()}) y
      JOIN (SELECT DISTINCT market FROM ({_labor_sql()}) x WHERE measure = 'accom_emp') t
      USING (market)),
b AS (SELECT market, arg_min(lag_months, (-abs(r), lag_months)) AS best_lag_months,
             arg_min(r, (-abs(r), lag_months)) AS best_r
      FROM lt WHERE r IS NOT NULL GROUP BY market)
SELECT m.market, l0.r AS r_levels, b.best_lag_months, b.best_r
FROM m LEFT JOIN (SELECT market, r FROM lt WHERE lag_months = 0) l0 USING (market)
LEFT JOIN b USING (market)
"""



def _growth_sql():
    from roomcast.operators.transforms import DRIVER_TARGET_GROWTH_SQL
    return DRIVER_TARGET_GROWTH_SQL


def _monthly_sql():
    from roomcast.operators.resample import DRIVER_MONTHLY_MEAN_SQL
    return DRIVER_MONTHLY_MEAN_SQL


# Correlations of raw growth, deseasonalized growth and differenced YoY,
# each on its own complete month pairs.
CHANGE_CORRELATIONS_SQL = f"""
WITH g AS (SELECT market, series, month, growth,
                  growth - avg(growth) OVER (PARTITION BY market, series, month(month)) AS ds
           FROM ({_growth_sql()}) x),
gp AS (SELECT d.market, d.growth AS gd, t.growth AS gt,
              CASE WHEN d.ds IS NOT NULL AND t.ds IS NOT NULL THEN d.ds END AS sd,
              CASE WHEN d.ds IS NOT NULL AND t.ds IS NOT NULL THEN t.ds END AS st
       FROM g d JOIN g t ON d.market = t.market AND d.month = t.month
       WHERE d.series = 'driver' AND t.series = 'target'),
gc AS (SELECT market,
              CASE WHEN stddev_samp(gd) FILTER (WHERE gt IS NOT NULL) > 0
                    AND stddev_samp(gt) FILTER (WHERE gd IS NOT NULL) > 0
                   THEN corr(gd, gt) END AS r_mom_growth,
              CASE WHEN stddev_samp(sd) > 0 AND stddev_samp(st) > 0 THEN corr(sd, st) END
              AS r_deseason,
              count(sd) AS r_deseason_n
       FROM gp GROUP BY market),
lv AS (SELECT market, series, month, value FROM (
         SELECT market, 'driver' AS series, month, value FROM ({_monthly_sql()}) a
         UNION ALL
         SELECT ls.market, 'target', ls.month, l.value
         FROM (SELECT market, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))
                                  AS DATE) AS month
               FROM ({_labor_sql()}) b WHERE measure = 'accom_emp' GROUP BY market) ls
         LEFT JOIN (SELECT market, month, value FROM ({_labor_sql()}) c
                    WHERE measure = 'accom_emp') l USING (market, month)) u),
yy AS (SELECT market, series, month, yoy FROM (
         SELECT market, series, month,
                CASE WHEN p IS NULL OR p = 0 OR value IS NULL THEN NULL
                     ELSE (value / p - 1) * 100 END AS yoy
         FROM (SELECT *, lag(value, 12) OVER (PARTITION BY market, series ORDER BY month) AS p
               FROM lv) a) b WHERE yoy IS NOT NULL),
dy AS (SELECT market, series, month,
              yoy - lag(yoy) OVER (PARTITION BY market, series ORDER BY month) AS dy FROM yy),
dp AS (SELECT d.market, d.dy AS dd, t.dy AS dt FROM dy d JOIN dy t
       ON d.market = t.market AND d.month = t.month
       WHERE d.series = 'driver' AND t.series = 'target' AND d.dy IS NOT NULL AND t.dy IS NOT NULL),
dc AS (SELECT market, CASE WHEN stddev_samp(dd) > 0 AND stddev_samp(dt) > 0 THEN corr(dd, dt) END
              AS r_diff_yoy FROM dp GROUP BY market),
m AS (SELECT DISTINCT a.market FROM ({_monthly_sql()}) a
      JOIN (SELECT DISTINCT market FROM ({_labor_sql()}) b WHERE measure = 'accom_emp') t
      USING (market))
SELECT m.market, gc.r_mom_growth, gc.r_deseason, coalesce(gc.r_deseason_n, 0) AS r_deseason_n,
       dc.r_diff_yoy
FROM m LEFT JOIN gc USING (market) LEFT JOIN dc USING (market)
"""



def _correlation_test_sql() -> str:
    from roomcast.functions.stats import t_two_sided_p_sql
    return f"""
WITH c AS (SELECT market, r_deseason AS r, r_deseason_n AS n FROM ({CHANGE_CORRELATIONS_SQL}) x),
t AS (SELECT *, CASE WHEN r IS NOT NULL AND n >= 3 AND abs(r) < 1
                     THEN r * sqrt((n - 2) / (1 - r * r)) END AS t FROM c)
SELECT market, r, n, t,
       CASE WHEN r IS NULL OR n < 3 THEN NULL WHEN abs(r) >= 1 THEN 0.0
            ELSE {t_two_sided_p_sql("t", "(n - 2)")} END AS p
FROM t
"""


# Significance of the deseasonalized correlation, and the nowcast record.
CORRELATION_TEST_SQL = _correlation_test_sql()

DEMAND_NOWCAST_SQL = f"""
SELECT b.market, b.r_levels, c.r_mom_growth, c.r_deseason, t.p AS r_deseason_p,
       c.r_deseason_n, c.r_diff_yoy, b.best_lag_months, b.best_r
FROM ({BEST_LAG_SQL}) b LEFT JOIN ({CHANGE_CORRELATIONS_SQL}) c USING (market)
LEFT JOIN ({CORRELATION_TEST_SQL}) t USING (market)
"""
