"""Daily traveller counts parsed from landed checkpoint HTML pages.

Each page is one market and year.  Only the first ``<table>`` carries data:
its body rows hold a ``M/D/YYYY`` date and a count written with thousands
commas.  Later tables are notes.  Parsing runs as regular expressions inside
the JVM, one page per row, then rows are exploded and stitched per market.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STUDY_START = "2019-01-01"

FIRST_TABLE = r"(?is)<table\b.*?</table>"
TABLE_BODY = r"(?is)<tbody\b[^>]*>(.*?)</tbody>"
TABLE_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
DATA_CELL = r"(?is)<td\b[^>]*>(.*?)</td>"
EDGE_SPACE = r"^[\s\u00a0]+|[\s\u00a0]+$"
ANY_SPACE_OR_COMMA = r"[,\s\u00a0]"

# Pages are ranked within a market by this order; the first row wins a date.
PAGE_ORDER = ("page_year", "fetched_at", "page_id", "position")


def body_rows(pages: DataFrame) -> DataFrame:
    """One row per body row of each page's first table, with raw cell text.

    Columns: page_id, market, page_year, fetched_at, position (1-based),
    date_text, count_text.
    """
    # one projection per regular expression, so each runs once per page
    tables = pages.select("page_id", "market", "page_year", "fetched_at",
                          F.regexp_extract("html", FIRST_TABLE, 0).alias("_table"))
    bodies = tables.select("page_id", "market", "page_year", "fetched_at",
                           F.array_join(F.regexp_extract_all("_table", F.lit(TABLE_BODY), F.lit(1)), "").alias("_tbody"), "_table")
    body = F.when(F.col("_tbody") != "", F.col("_tbody")).otherwise(F.col("_table"))
    rows = F.filter(F.regexp_extract_all(body, F.lit(TABLE_ROW), F.lit(1)),
                    lambda r: r.rlike(r"(?i)<td\b"))
    exploded = bodies.select(
        "page_id", "market", "page_year", "fetched_at",
        F.posexplode(rows).alias("pos", "row_html"))
    cells = exploded.select(
        "page_id", "market", "page_year", "fetched_at", "pos",
        F.regexp_extract_all("row_html", F.lit(DATA_CELL), F.lit(1)).alias("_cells"))
    return cells.select(
        "page_id", "market", "page_year", "fetched_at",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.get("_cells", 0).alias("date_text"),
        F.get("_cells", 1).alias("count_text"))


def parsed_date(date_text: Column) -> Column:
    return F.try_to_date(F.regexp_replace(date_text, EDGE_SPACE, ""), "M/d/yyyy")


def parsed_count(count_text: Column) -> Column:
    digits = F.regexp_replace(count_text, ANY_SPACE_OR_COMMA, "")
    return F.when(digits.rlike(r"^[0-9]+$"), digits.try_cast("double"))


def parsed_rows(pages: DataFrame) -> DataFrame:
    """Body rows with parse results; ``ok`` marks rows whose date and count parse."""
    rows = body_rows(pages)
    return (rows
            .withColumn("date", parsed_date(F.col("date_text")))
            .withColumn("value", parsed_count(F.col("count_text")))
            .withColumn("ok", F.col("date").isNotNull() & F.col("value").isNotNull()))


def stitch(parsed: DataFrame, start: str = STUDY_START) -> DataFrame:
    """Keep the first parsed row per (market, date) in page order, from ``start``.

    ``min_by`` over the page-order struct is a plain aggregate, so it is
    partially applied before the shuffle and a repeated page costs nothing
    extra.  Columns: market, date, value.
    """
    order = F.struct(*PAGE_ORDER)
    return (parsed.where(F.col("ok") & (F.col("date") >= F.lit(start).cast("date")))
            .groupBy("market", "date")
            .agg(F.min_by("value", order).alias("value")))


def driver_daily(pages: DataFrame, start: str = STUDY_START) -> DataFrame:
    """Daily traveller count per market and date, earliest page winning."""
    return stitch(parsed_rows(pages), start)


def driver_rejects(pages: DataFrame) -> DataFrame:
    """Body rows whose date or count does not parse, with raw cell text."""
    return (parsed_rows(pages).where(~F.col("ok"))
            .select("page_id", "market", "position", "date_text", "count_text"))


# DuckDB statement of the same parse over the ``checkpoint_pages`` table:
# first-table body rows, trimmed M/D/YYYY dates, digit-only counts.
PAGE_ROWS_SQL = r"""
WITH t AS (
  SELECT page_id, market, page_year, fetched_at,
         regexp_extract(html, '(?is)<table\b.*?</table>') AS tbl
  FROM checkpoint_pages),
b AS (
  SELECT *, CASE WHEN regexp_extract(tbl, '(?is)<tbody\b[^>]*>(.*?)</tbody>', 1) <> ''
                 THEN regexp_extract(tbl, '(?is)<tbody\b[^>]*>(.*?)</tbody>', 1)
                 ELSE tbl END AS body
  FROM t),
r AS (
  SELECT page_id, market, page_year, fetched_at,
         list_filter(regexp_extract_all(body, '(?is)<tr\b[^>]*>(.*?)</tr>', 1),
                     lambda x: regexp_matches(x, '(?i)<td\b')) AS rows
  FROM b),
e AS (
  SELECT page_id, market, page_year, fetched_at,
         unnest(range(1, len(rows) + 1)) AS position, unnest(rows) AS row_html
  FROM r),
c AS (
  SELECT page_id, market, page_year, fetched_at, CAST(position AS INTEGER) AS position,
         regexp_extract_all(row_html, '(?is)<td\b[^>]*>(.*?)</td>', 1) AS cells
  FROM e)
SELECT page_id, market, page_year, fetched_at, position,
       cells[1] AS date_text, cells[2] AS count_text,
       CAST(try_strptime(regexp_replace(cells[1], '^\s+|\s+$', '', 'g'), '%m/%d/%Y') AS DATE) AS date,
       CASE WHEN regexp_matches(regexp_replace(cells[2], '[,\s]', '', 'g'), '^[0-9]+$')
            THEN CAST(regexp_replace(cells[2], '[,\s]', '', 'g') AS DOUBLE) END AS value
FROM c
"""

# Daily driver: first parsed row per (market, date) in page order, from 2019.
DAILY_COUNTS_SQL = f"""
SELECT market, date,
       arg_min(value, (page_year, fetched_at, page_id, position)) AS value
FROM ({PAGE_ROWS_SQL}) p
WHERE date IS NOT NULL AND value IS NOT NULL AND date >= DATE '2019-01-01'
GROUP BY market, date
"""

# Rows of the first table whose date or count does not parse.
UNPARSED_ROWS_SQL = f"""
SELECT page_id, market, position, date_text, count_text
FROM ({PAGE_ROWS_SQL}) p
WHERE date IS NULL OR value IS NULL
"""
