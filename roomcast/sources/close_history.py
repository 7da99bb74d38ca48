"""What was known of the daily closes at any time: versions of each close and the period each held."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomcast.functions.calendar import fill_gaps, month_start
from roomcast.sources.quotes import CLOSE_COLUMNS, LATEST_CLOSES_SQL, clean_close, utc_date


def close_versions(quotes: DataFrame) -> DataFrame:
    """Every load of a (ticker, trade_date) with the period in which it was current.

    A version holds from its ``loaded_at`` up to ``replaced_at``, the next load of the same key
    (NULL while it is current).  Copies of a load are one version.
    """
    loads = (clean_close(quotes.select(*CLOSE_COLUMNS)).groupBy("ticker", "trade_date", "loaded_at")
             .agg(*[F.max(c).alias(c) for c in ("market", "close", "volume")]))
    following = Window.partitionBy("ticker", "trade_date").orderBy("loaded_at")
    return loads.select(*CLOSE_COLUMNS, F.lead("loaded_at").over(following).alias("replaced_at"))


def _held_on(day: Column) -> Column:
    """Whether a version was current when the UTC day began."""
    replaced = utc_date(F.col("replaced_at"))
    return (utc_date(F.col("loaded_at")) < day) & (replaced.isNull() | (replaced >= day))


def closes_as_of(versions: DataFrame, day: str) -> DataFrame:
    """The close table as it stood at 00:00 UTC of ``day`` (``YYYY-MM-DD``): one row per company and day."""
    return versions.where(_held_on(F.lit(day).cast("date"))).select(*CLOSE_COLUMNS)


def closes_known_on(versions: DataFrame, wanted: DataFrame) -> DataFrame:
    """The version that held on each wanted day: ``wanted`` plus ``close, volume, loaded_at``.

    ``wanted`` has ``ticker, trade_date, as_of``, with any other columns, such as the trades of a backtest and the days
    on which they were decided.  Closes not loaded by then are NULL.  Rows meet by company and
    trade date first, where only a handful of versions can hold.
    """
    v = versions.select("ticker", "trade_date", "close", "volume", "loaded_at", "replaced_at")
    held = _held_on(F.col("as_of").cast("date"))
    keys = (wanted["ticker"] == v["ticker"]) & (wanted["trade_date"] == v["trade_date"])
    return (wanted.join(v, keys & held, "left")
            .select(*[wanted[c] for c in wanted.columns], v["close"], v["volume"], v["loaded_at"]))


def month_end_as_known(versions: DataFrame, keys: Sequence[str] = ("ticker", "market")) -> DataFrame:
    """Month-end closes as known when the month had just ended, beside today's.

    ``known_close`` is the last non-null close of the month among the versions that held when
    the next month began, ``today_close`` that among the current ones, each with its trade date.
    ``changed`` tells whether the two differ.  Months run without gaps from each company's
    first to last day.  One aggregate reads both, so no join back is needed.
    """
    keys = list(keys)
    month = month_start("trade_date")
    has_close = F.col("close").isNotNull()
    sides = {"known": _held_on(F.add_months(month, 1)) & has_close, "today": F.col("replaced_at").isNull() & has_close}
    columns = []
    for side, held in sides.items():
        day = F.when(held, F.col("trade_date"))
        columns += [F.max(day).alias(f"{side}_date"), F.max_by("close", day).alias(f"{side}_close")]
    rows = fill_gaps(versions.groupBy(*keys, month.alias("month")).agg(*columns), keys, "month", "1 month")
    same = F.col("known_date").eqNullSafe(F.col("today_date")) & F.col("known_close").eqNullSafe(F.col("today_close"))
    return rows.select(*keys, "month", "known_date", "known_close", "today_date", "today_close", (~same).alias("changed"))


# Month-end closes from the loads before each month's end, and from all loads.
MONTH_END_AS_KNOWN_SQL = f"""
WITH a AS ({LATEST_CLOSES_SQL}),
k AS ({LATEST_CLOSES_SQL.replace("FROM quotes", "FROM quotes WHERE timezone('UTC', loaded_at) < date_trunc('month', trade_date) + INTERVAL 1 MONTH")}),
b AS (SELECT ticker, market, date_trunc('month', min(trade_date)) AS lo, date_trunc('month', max(trade_date)) AS hi FROM a GROUP BY ALL),
s AS (SELECT ticker, market, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
am AS (SELECT ticker, date_trunc('month', trade_date) AS month, max(trade_date) AS d, arg_max(close, trade_date) AS c
       FROM a WHERE close IS NOT NULL GROUP BY ALL),
km AS (SELECT ticker, date_trunc('month', trade_date) AS month, max(trade_date) AS d, arg_max(close, trade_date) AS c
       FROM k WHERE close IS NOT NULL GROUP BY ALL)
SELECT s.ticker, s.market, s.month, km.d AS known_date, km.c AS known_close, am.d AS today_date, am.c AS today_close,
       km.d IS DISTINCT FROM am.d OR km.c IS DISTINCT FROM am.c AS changed
FROM s LEFT JOIN am ON am.ticker = s.ticker AND am.month = s.month LEFT JOIN km ON km.ticker = s.ticker AND km.month = s.month
"""
