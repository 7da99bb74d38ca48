"""Calendar helpers: month starts, Sunday-ending weeks and gap-free spines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_start(col: Column | str) -> Column:
    """First day of the month holding the date."""
    return F.trunc(F.to_date(F.col(col) if isinstance(col, str) else col), "month")


def week_ending(col: Column | str) -> Column:
    """The first Sunday on or after the date (Monday-to-Sunday weeks)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.next_day(F.date_sub(c, 1), "Sun")


def spine(df: DataFrame, keys: Sequence[str], date_col: str,
          step: str) -> DataFrame:
    """Every period from each key's first to last ``date_col``, gaps included.

    ``step`` is a SQL interval such as ``'1 month'`` or ``'7 days'``.  The
    bounds are one row per key, so the spine grows with calendar length
    times keys, never with raw rows.
    """
    bounds = (df.where(F.col(date_col).isNotNull())
              .groupBy(*keys)
              .agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi")))
    return bounds.select(
        *keys,
        F.explode(F.sequence("_lo", "_hi", F.expr(f"interval {step}")))
        .alias(date_col))


def month_spine(df: DataFrame, keys: Sequence[str], date_col: str = "month") -> DataFrame:
    return spine(df, keys, date_col, "1 month")


def week_spine(df: DataFrame, keys: Sequence[str], date_col: str = "week") -> DataFrame:
    return spine(df, keys, date_col, "7 days")


def fill_gaps(df: DataFrame, keys: Sequence[str], date_col: str, step: str) -> DataFrame:
    """Insert the missing periods between each key's rows, with NULL values.

    One window pass: every row explodes into itself plus the empty periods
    up to the key's next row, so no bounds pass or join back is needed and
    the result stays partitioned by ``keys`` for later windows.  ``step``
    is ``'1 month'`` or ``'7 days'``; other columns are NULL on new rows.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(date_col)
    nxt = F.col("_next")
    if step == "1 month":
        last = F.add_months(nxt, -1)
    else:
        last = F.date_sub(nxt, int(step.split()[0]))
    periods = F.when(nxt.isNull() | (last < F.col(date_col)), F.array(F.col(date_col))) \
        .otherwise(F.sequence(F.col(date_col), last, F.expr(f"interval {step}")))
    others = [c for c in df.columns if c not in keys and c != date_col]
    exploded = (df.withColumn("_next", F.lead(date_col).over(w))
                .select(*keys, F.col(date_col).alias("_own"), *others,
                        F.explode(periods).alias(date_col)))
    own = F.col(date_col) == F.col("_own")
    return exploded.select(*keys, date_col,
                           *[F.when(own, F.col(c)).alias(c) for c in others])
