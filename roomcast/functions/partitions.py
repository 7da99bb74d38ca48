"""Partitions that stay small however long a table is."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_PARTITION = 2_000_000


def gathered(df: DataFrame, *keys: str, rows: int = ROWS_PER_PARTITION) -> DataFrame:
    """``df`` dealt by ``keys``, so that steps grouping by them and more columns need no other shuffle.

    A table too long for one part of at most ``rows`` rows (on average) per core gets more parts, so
    that a task's memory doesn't grow with the table.  Spark sizes the parts of shorter ones.
    """
    parts = -(-df.count() // rows)
    if parts > df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(parts, *keys)
    return df.repartition(*keys)
