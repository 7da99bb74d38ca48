"""Monthly timing gate, search momentum, weekly z-signals and the current call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.functions.calendar import fill_gaps, month_start, week_ending, week_spine
from roomcast.operators.resample import monthly_mean, weekly_ffill, weekly_mean
from roomcast.operators.transforms import acceleration, with_yoy, yoy_growth, zscore_full

MARKET = ("market",)
AUX_MEASURE = "job_openings"
CONSTANT_INTEREST = 50.0


def gate_table(driver: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Driver monthly mean, YoY and acceleration on the month spine."""
    return acceleration(yoy_growth(monthly_mean(driver, keys), keys), keys)


def demand_gate(accel: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Gate = 1 when acceleration is strictly positive; warm-up months are dropped.

    Columns: keys..., month, yoy, accel, gate.
    """
    return (accel.where(F.col("accel").isNotNull())
            .select(*keys, "month", "yoy", "accel",
                    (F.col("accel") > 0).cast("int").alias("gate")))


def traded_companies(securities: DataFrame) -> DataFrame:
    return securities.where(F.col("traded")).select("market", "ticker", "ord")


def monthly_interest_yoy(search: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """12-month YoY of monthly mean interest per company on its own month spine."""
    ekeys = list(keys) + ["ticker"]
    agg = (search.withColumn("month", month_start("week"))
           .groupBy(*ekeys, "month").agg(F.avg("interest").alias("value")))
    monthly = fill_gaps(agg, ekeys, "month", "1 month")
    return with_yoy(monthly, ekeys, out="brand_mom").select(*ekeys, "month", "brand_mom")


def entity_momentum(gate: DataFrame, search: DataFrame, securities: DataFrame,
                    keys: Sequence[str] = MARKET) -> DataFrame:
    """Every gate month crossed with the market's traded companies, with momentum.

    The expansion is an equi-join of gate months to the traded list on
    market; brand_mom is NULL where a company has no usable search.
    Columns: keys..., month, ticker, ord, brand_mom.
    """
    keys = list(keys)
    rows = gate.select(*keys, "month").join(traded_companies(securities), "market")
    return (rows.join(monthly_interest_yoy(search, keys), keys + ["ticker", "month"], "left")
            .select(*keys, "month", "ticker", "ord", "brand_mom"))


def weekly_series(driver: DataFrame, search: DataFrame, labor: DataFrame,
                  securities: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Weekly values of every signal: driver, traded search, filled job openings.

    Columns: keys..., signal, week, value; each signal on its own spine.
    """
    keys = list(keys)
    drv = weekly_mean(driver, keys).select(*keys, F.lit("driver_yoy").alias("signal"),
                                           "week", "value")
    traded = search.join(traded_companies(securities).select("ticker"), "ticker", "left_semi")
    srch = (weekly_mean(traded, keys + ["ticker"], date_col="week", value_col="interest")
            .select(*keys, F.concat(F.lit("search_"), "ticker").alias("signal"),
                    "week", "value"))
    aux = (weekly_ffill(labor.where(F.col("measure") == AUX_MEASURE), keys)
           .select(*keys, F.lit("aux_yoy").alias("signal"), "week", "value"))
    return drv.unionByName(srch).unionByName(aux)


def weekly_signals(driver: DataFrame, search: DataFrame, labor: DataFrame,
                   securities: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Whole-sample z of each signal's 52-week YoY, cut to the driver's weeks.

    The z-score is taken on each signal's own weeks first; only then are
    rows restricted to the market's weekly driver spine.
    Columns: keys..., signal, week, z.
    """
    keys = list(keys)
    skeys = keys + ["signal"]
    series = weekly_series(driver, search, labor, securities, keys)
    yoy = with_yoy(series, skeys, order="week", periods=52)
    z = zscore_full(yoy, skeys, "yoy")
    driver_weeks = weekly_mean(driver, keys).select(*keys, "week")
    return z.join(driver_weeks, keys + ["week"], "left_semi").select(*skeys, "week", "z")


def current_signal(gate: DataFrame, picks: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Latest gate month per key row with its top picks (empty when none).

    ``picks`` is the gated top-k selection; it only has rows for gate-on
    months with enough scores, so other months get an empty list.
    Columns: keys..., month, yoy, accel, gate, picks.
    """
    keys = list(keys)
    latest = gate.groupBy(*keys).agg(F.max("month").alias("month"))
    now = gate.join(latest, keys + ["month"])
    chosen = (picks.join(latest, keys + ["month"])
              .groupBy(*keys)
              .agg(F.sort_array(F.collect_list(F.struct("rank", "ticker"))).alias("_p")))
    return (now.join(chosen, keys, "left")
            .select(*keys, "month", "yoy", "accel", "gate",
                    F.coalesce(F.transform("_p", lambda s: s["ticker"]),
                               F.array().cast("array<string>")).alias("picks")))


def constant_panel(driver: DataFrame, securities: DataFrame,
                   keys: Sequence[str] = MARKET, interest: float = CONSTANT_INTEREST) -> DataFrame:
    """Stand-in interest for every traded company in every driver week.

    Columns: keys..., ticker, week, interest.
    """
    keys = list(keys)
    weeks = week_spine(driver.select(*keys, week_ending("date").alias("week")), keys)
    return (weeks.join(traded_companies(securities).select("market", "ticker"), "market")
            .select(*keys, "ticker", "week", F.lit(interest).alias("interest")))


def interest_wide(search: DataFrame, securities: DataFrame, positions: int = 6,
                  keys: Sequence[str] = MARKET) -> DataFrame:
    """Wide weekly interest: one column per traded position (p1..pN).

    Conditional aggregates per (market, week) instead of a pivot: the column
    set is fixed by the positions, so no extra pass discovers it.
    """
    keys = list(keys)
    rows = search.join(traded_companies(securities), ["market", "ticker"])
    return (rows.groupBy(*keys, "week")
            .agg(*[F.max(F.when(F.col("ord") == i, F.col("interest"))).alias(f"p{i}")
                   for i in range(1, positions + 1)]))


# DuckDB statement of the gate over the landed tables.
def _accel_sql():
    from roomcast.operators.transforms import DRIVER_ACCELERATION_SQL
    return DRIVER_ACCELERATION_SQL


DEMAND_GATE_SQL = f"""
SELECT market, month, yoy, accel, CAST(accel > 0 AS INTEGER) AS gate
FROM ({_accel_sql()}) a WHERE accel IS NOT NULL
"""


def _weekly_search_sql():
    from roomcast.sources.search import CURRENT_PULL_WEEKS_SQL
    return CURRENT_PULL_WEEKS_SQL


def _driver_sql():
    from roomcast.sources.checkpoint_pages import DAILY_COUNTS_SQL
    return DAILY_COUNTS_SQL


# Wide weekly interest by traded position.
INTEREST_BY_POSITION_SQL = f"""
SELECT s.market, s.week,
       max(CASE WHEN c.ord = 1 THEN s.interest END) AS p1,
       max(CASE WHEN c.ord = 2 THEN s.interest END) AS p2,
       max(CASE WHEN c.ord = 3 THEN s.interest END) AS p3,
       max(CASE WHEN c.ord = 4 THEN s.interest END) AS p4,
       max(CASE WHEN c.ord = 5 THEN s.interest END) AS p5,
       max(CASE WHEN c.ord = 6 THEN s.interest END) AS p6
FROM ({_weekly_search_sql()}) s
JOIN securities c ON c.ticker = s.ticker AND c.market = s.market AND c.traded
GROUP BY s.market, s.week
"""

# Stand-in interest of 50 for traded companies over every driver week.
CONSTANT_INTEREST_SQL = f"""
WITH d AS (SELECT market, CAST(date + INTERVAL ((7 - isodow(date)) % 7) DAY AS DATE) AS week
           FROM ({_driver_sql()}) x),
s AS (SELECT market, CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE)
             AS week FROM d GROUP BY market)
SELECT s.market, c.ticker, s.week, 50.0 AS interest
FROM s JOIN securities c ON c.market = s.market AND c.traded
"""


# Search momentum of traded companies on the gate months.
ENTITY_MOMENTUM_SQL = f"""
WITH g AS ({DEMAND_GATE_SQL}),
m AS (SELECT market, ticker, CAST(date_trunc('month', week) AS DATE) AS month,
             avg(interest) AS v FROM ({_weekly_search_sql()}) s GROUP BY ALL),
sp AS (SELECT market, ticker, CAST(unnest(generate_series(min(month), max(month),
                                   INTERVAL 1 MONTH)) AS DATE) AS month
       FROM m GROUP BY market, ticker),
mv AS (SELECT sp.market, sp.ticker, sp.month, m.v FROM sp LEFT JOIN m USING (market, ticker, month)),
y AS (SELECT market, ticker, month,
             CASE WHEN p IS NULL OR p = 0 OR v IS NULL THEN NULL ELSE (v / p - 1) * 100 END
             AS brand_mom
      FROM (SELECT *, lag(v, 12) OVER (PARTITION BY market, ticker ORDER BY month) AS p
            FROM mv) a)
SELECT g.market, g.month, c.ticker, c.ord, y.brand_mom
FROM g JOIN securities c ON c.market = g.market AND c.traded
LEFT JOIN y ON y.market = g.market AND y.ticker = c.ticker AND y.month = g.month
"""

# Top two momentum names of each gate-on month with at least two scores.
GATED_TOPK_SQL = f"""
WITH e AS ({ENTITY_MOMENTUM_SQL}),
g AS ({DEMAND_GATE_SQL}),
c AS (SELECT e.market, e.month, e.ticker, e.brand_mom,
             row_number() OVER (PARTITION BY e.market, e.month
                                ORDER BY e.brand_mom DESC, e.ord, e.ticker) AS rank,
             count(*) OVER (PARTITION BY e.market, e.month) AS n
      FROM e JOIN g USING (market, month) WHERE g.gate = 1 AND e.brand_mom IS NOT NULL)
SELECT market, month, CAST(rank AS INTEGER) AS rank, ticker, brand_mom
FROM c WHERE n >= 2 AND rank <= 2
"""

# Latest gate month per market with its picks (empty when none).
CURRENT_SIGNAL_SQL = f"""
WITH g AS ({DEMAND_GATE_SQL}),
l AS (SELECT market, max(month) AS month FROM g GROUP BY market),
t AS ({GATED_TOPK_SQL}),
p AS (SELECT market, month, list(ticker ORDER BY rank) AS picks FROM t GROUP BY market, month)
SELECT g.market, g.month, g.yoy, g.accel, g.gate, coalesce(p.picks, []::VARCHAR[]) AS picks
FROM g JOIN l USING (market, month) LEFT JOIN p USING (market, month)
"""



def _ffill_sql():
    from roomcast.operators.resample import JOB_OPENINGS_SUNDAYS_SQL
    return JOB_OPENINGS_SUNDAYS_SQL


# Weekly z-scored 52-week YoY of the driver, traded search and filled job
# openings, each on its own week spine, then cut to the driver's weeks.
WEEKLY_SIGNALS_SQL = f"""
WITH dw AS (SELECT market, CAST(date + INTERVAL ((7 - isodow(date)) % 7) DAY AS DATE) AS week,
                   avg(value) AS v FROM ({_driver_sql()}) d GROUP BY ALL),
dws AS (SELECT market, CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE)
               AS week FROM dw GROUP BY market),
drv AS (SELECT dws.market, 'driver_yoy' AS signal, dws.week, dw.v
        FROM dws LEFT JOIN dw USING (market, week)),
sw AS (SELECT s.market, s.ticker,
              CAST(s.week + INTERVAL ((7 - isodow(s.week)) % 7) DAY AS DATE) AS week,
              avg(s.interest) AS v
       FROM ({_weekly_search_sql()}) s JOIN securities c ON c.ticker = s.ticker AND c.traded
       GROUP BY ALL),
sws AS (SELECT market, ticker,
               CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week
        FROM sw GROUP BY market, ticker),
srch AS (SELECT sws.market, 'search_' || sws.ticker AS signal, sws.week, sw.v
         FROM sws LEFT JOIN sw USING (market, ticker, week)),
aux AS (SELECT market, 'aux_yoy' AS signal, week, value AS v FROM ({_ffill_sql()}) f),
u AS (SELECT * FROM drv UNION ALL SELECT * FROM srch UNION ALL SELECT * FROM aux),
y AS (SELECT market, signal, week,
             CASE WHEN p IS NULL OR p = 0 OR v IS NULL THEN NULL ELSE (v / p - 1) * 100 END AS yoy
      FROM (SELECT *, lag(v, 52) OVER (PARTITION BY market, signal ORDER BY week) AS p FROM u) a),
z AS (SELECT *, avg(yoy) OVER (PARTITION BY market, signal) AS m,
             stddev_samp(yoy) OVER (PARTITION BY market, signal) AS sd FROM y)
SELECT z.market, z.signal, z.week, CASE WHEN sd > 0 THEN (yoy - m) / sd END AS z
FROM z JOIN dws USING (market, week)
"""


# Momentum rows as the momentum report shows them.
MOMENTUM_REPORT_SQL = f"""
SELECT market, month, ticker, brand_mom FROM ({ENTITY_MOMENTUM_SQL}) m
"""
