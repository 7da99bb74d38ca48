"""Weekly search interest per company from landed search pulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomcast.functions.partitions import gathered


def search_weekly(pulls: DataFrame) -> DataFrame:
    """One weekly series per (market, ticker), from that company's latest pull.

    The latest pull has the latest ``pulled_at``, ties to the larger request id.  Rows equal in
    (request_id, week) are copies of one delivery and collapse.  Few rows are
    copies, so a table of the rows seen so far would hold nearly all of them: pulls are dealt
    by company instead and sorted once, latest pull first, with copies side by side.
    Columns: market, ticker, week, interest, is_partial.
    """
    company = ["market", "ticker"]
    content = [c for c in pulls.columns if c not in company]
    latest = Window.partitionBy(*company).orderBy(
        F.desc("pulled_at"), F.desc("request_id"), *[c for c in content if c not in ("pulled_at", "request_id")])
    current = F.first("request_id").over(latest.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    copy = F.struct(*content).eqNullSafe(F.lag(F.struct(*content)).over(latest))
    return (gathered(pulls.dropna(subset=company), *company)
            .withColumns({"_current": current, "_copy": copy})
            .where((F.col("request_id") == F.col("_current")) & ~F.col("_copy"))
            .select(*company, "week", F.col("interest").cast("double").alias("interest"), "is_partial"))


# DuckDB statement over ``search_interest``: the weeks of each company's
# latest pull (ties to the larger request id), copies collapsed.
CURRENT_PULL_WEEKS_SQL = """
WITH cur AS (
  SELECT market, ticker, arg_max(request_id, (pulled_at, request_id)) AS request_id
  FROM search_interest GROUP BY market, ticker)
SELECT DISTINCT s.market, s.ticker, s.week, CAST(s.interest AS DOUBLE) AS interest, s.is_partial
FROM search_interest s JOIN cur USING (market, ticker, request_id)
"""
