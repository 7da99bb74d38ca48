"""Size of the vendor feed over any period, from one small stored summary per market and week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.functions.calendar import week_ending

# Distinct-count sketches with 2 ** 14 slots: a standard error of 0.8 %, 8 KB at most.
SKETCH_BITS = 14


def weekly_summaries(quotes: DataFrame) -> DataFrame:
    """``market, week, n_rows, tickers, ticker_days``: row counts and distinct-count sketches.

    Weeks run from Monday to Sunday by trade date and are labelled by the Sunday.  A summary
    is built per market and week within each task first, so a hot market costs one sketch a task.
    """
    return quotes.groupBy("market", week_ending("trade_date").alias("week")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_agg("ticker", F.lit(SKETCH_BITS)).alias("tickers"),
        F.hll_sketch_agg(F.xxhash64("ticker", "trade_date"), F.lit(SKETCH_BITS)).alias("ticker_days"))


def merged_summaries(summaries: DataFrame, *by) -> DataFrame:
    """Summaries of longer periods or larger groups, as if made from all their rows at once."""
    return summaries.groupBy(*by).agg(
        F.sum("n_rows").alias("n_rows"), F.hll_union_agg("tickers").alias("tickers"), F.hll_union_agg("ticker_days").alias("ticker_days"))


def feed_size(summaries: DataFrame, *by, first_week: str | None = None, last_week: str | None = None) -> DataFrame:
    """Rows, companies and company days by the given columns, for a span of weeks (Sundays, inclusive).

    Summaries of several landings, also of the same week, can be unioned before: distinct
    counts stay right where landings overlap, n_rows counts the rows of each.
    """
    if first_week:
        summaries = summaries.where(F.col("week") >= F.lit(first_week).cast("date"))
    if last_week:
        summaries = summaries.where(F.col("week") <= F.lit(last_week).cast("date"))
    merged = merged_summaries(summaries, *by)
    kept = [c for c in merged.columns if c not in ("tickers", "ticker_days")]
    return merged.select(*kept, F.hll_sketch_estimate("tickers").cast("double").alias("companies"),
                         F.hll_sketch_estimate("ticker_days").cast("double").alias("company_days"))
