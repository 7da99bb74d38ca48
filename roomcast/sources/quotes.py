"""Vendor daily closes: merge by key with the latest load winning, plus feed checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomcast.functions.partitions import gathered

STUDY_START = "2019-01-01"
CLOSE_COLUMNS = ("ticker", "market", "trade_date", "close", "volume", "loaded_at")


def clean_close(df: DataFrame) -> DataFrame:
    """NaN closes become NULL; NULL closes stay NULL."""
    return df.withColumn("close", F.when(~F.isnan("close"), F.col("close")))


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per (ticker, trade_date): the row with the latest ``loaded_at``.

    Rows equal in ticker, day and load time are copies, so the latest row is
    well defined and independent of row order and of how input is split.  A NULL
    close stays when the latest load has one; rows without a load time carry no values.

    Nearly every row has a key of its own, so merging before the shuffle would
    only hold the whole feed once more.  Rows are dealt by ticker and sorted once, and
    the last one of each day stays.  The result is in order of ticker and day.
    """
    loads = Window.partitionBy("ticker").orderBy("trade_date", "loaded_at")
    last = F.lead(F.lit(True)).over(loads).isNull() | ~F.col("trade_date").eqNullSafe(F.lead("trade_date").over(loads))
    loaded = F.col("loaded_at").isNotNull()
    return (gathered(rows.select(*CLOSE_COLUMNS), "ticker").withColumn("_last", last).where("_last")
            .select("ticker", F.when(loaded, F.col("market")).alias("market"), "trade_date",
                    *[F.when(loaded, F.col(c)).alias(c) for c in ("close", "volume")], "loaded_at"))


def quotes_upsert(incoming: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Merge vendor rows into the close table keyed by ticker and day.

    ``existing`` is the current close table (or None for a first load).  A
    late or restated row replaces a stored one only when it was loaded
    later, so merging the same input twice leaves the table unchanged.
    """
    rows = clean_close(incoming.select(*CLOSE_COLUMNS))
    if existing is not None:
        rows = existing.select(*CLOSE_COLUMNS).unionByName(rows)
    return latest_per_key(rows)


def close_prices(closes: DataFrame, securities: DataFrame,
                 sets: tuple[str, ...] = ("traded", "universe"),
                 start: str = STUDY_START) -> DataFrame:
    """Daily closes of the requested company sets from the fetch start.

    ``traded`` is the selection set, ``universe`` every listed company of the
    market.  Rows of tickers missing from ``securities`` are dropped.
    """
    parts = []
    for name in sets:
        members = securities.select("ticker", "traded")
        if name == "traded":
            members = members.where(F.col("traded"))
        elif name != "universe":
            raise ValueError(f"unknown company set {name!r}")
        parts.append(closes.where(F.col("trade_date") >= F.lit(start).cast("date"))
                     .join(members.select("ticker"), "ticker", "left_semi")
                     .select(F.lit(name).alias("set"), "market", "ticker",
                             "trade_date", "close"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def utc_date(ts):
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def quote_quality_report(quotes: DataFrame) -> DataFrame:
    """Per-market validation counts of the raw vendor feed.

    Rows equal in ticker, day and load time are copies of one delivery, so
    distinct whole rows are distinct (ticker, trade_date, loaded_at) loads.
    Rows are dealt by ticker and sorted once; each is compared with the one before
    it, so no table of keys is held in memory.  Every count is exact.
    """
    loads = Window.partitionBy("market", "ticker", "trade_date").orderBy("loaded_at")
    rows = gathered(quotes.select(
        "market", "ticker", "trade_date", "loaded_at", F.col("close").isNull().alias("null_close"),
        F.isnan("close").alias("nan_close")), "ticker")
    marked = rows.select("*", F.row_number().over(loads).alias("nth_row"), F.dense_rank().over(loads).alias("nth_load"),
                         F.lag("loaded_at").over(loads).alias("before"))
    first = F.col("nth_row") == 1
    new_load = first | ~F.col("loaded_at").eqNullSafe(F.col("before"))
    late = utc_date(F.col("loaded_at")) > F.col("trade_date")
    return marked.groupBy("market").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(first).alias("n_keys"), F.count_if(~new_load).alias("n_repeats"),
        F.count_if(new_load & (F.col("nth_load") == 2)).alias("n_restated"),
        F.count_if("null_close").alias("n_null_close"), F.count_if("nan_close").alias("n_nan_close"),
        F.count_if(late).alias("n_late"))


# DuckDB statement over ``quotes``: latest load per (ticker, trade_date),
# NaN closes as NULL.
LATEST_CLOSES_SQL = """
SELECT ticker, w.m AS market, trade_date, CASE WHEN isnan(w.c) THEN NULL ELSE w.c END AS close,
       w.v AS volume, w.l AS loaded_at
FROM (SELECT ticker, trade_date,
             arg_max(struct_pack(m := market, c := close, v := volume, l := loaded_at),
                     loaded_at) AS w
      FROM quotes GROUP BY ticker, trade_date) t
"""

# DuckDB statement of the feed validation counts per market.
FEED_QUALITY_SQL = """
WITH k AS (
  SELECT market, ticker, trade_date, count(*) AS n, count(DISTINCT loaded_at) AS loads
  FROM quotes GROUP BY ALL),
d AS (SELECT market, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM quotes) GROUP BY market),
m AS (
  SELECT market, count(*) AS n_rows,
         count(*) FILTER (WHERE close IS NULL) AS n_null_close,
         count(*) FILTER (WHERE isnan(close)) AS n_nan_close,
         count(*) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) > trade_date) AS n_late
  FROM quotes GROUP BY market)
SELECT m.market, m.n_rows, (SELECT count(*) FROM k WHERE k.market = m.market) AS n_keys,
       m.n_rows - d.distinct_rows AS n_repeats,
       (SELECT count(*) FROM k WHERE k.market = m.market AND loads > 1) AS n_restated,
       m.n_null_close, m.n_nan_close, m.n_late
FROM m JOIN d USING (market)
"""


# DuckDB statement of the traded and universe close sets from the fetch start.
CLOSE_SETS_SQL = f"""
WITH c AS ({LATEST_CLOSES_SQL})
SELECT 'traded' AS set, market, ticker, trade_date, close FROM c
WHERE trade_date >= DATE '2019-01-01' AND ticker IN (SELECT ticker FROM securities WHERE traded)
UNION ALL
SELECT 'universe', market, ticker, trade_date, close FROM c
WHERE trade_date >= DATE '2019-01-01' AND ticker IN (SELECT ticker FROM securities)
"""
