"""Table sinks: Parquet result tables and delimited text round trips."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return the table read back.

    Reading the written table back cuts the lineage, so later steps start
    from the stored rows instead of recomputing the plan.  Empty results are
    written too.  An existing path is an error: nothing is ever replaced.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_delimited(df: DataFrame, path: str, date_first: str | None = None) -> None:
    """Write text files with a header row, optionally putting one column first."""
    cols = list(df.columns)
    if date_first:
        cols.remove(date_first)
        cols = [date_first] + cols
    (df.select(*cols).write
     .option("header", "true").option("dateFormat", "yyyy-MM-dd").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header-bearing text files back with an explicit schema.

    Only fields without quotes can be NULL, so empty texts, written as ``""``, stay.
    """
    return (spark.read.schema(schema).option("header", "true")
            .option("dateFormat", "yyyy-MM-dd").option("mode", "FAILFAST")
            .option("multiLine", "true").option("escape", '"').option("nullValue", "\0")
            .csv(path))


def roundtrip_delimited(df: DataFrame, path: str, date_col: str) -> DataFrame:
    """Write ``df`` as delimited text and read it back with the same schema."""
    write_delimited(df, path, date_first=date_col)
    cols = [date_col] + [c for c in df.columns if c != date_col]
    schema = T.StructType([df.schema[c] for c in cols])
    return read_delimited(df.sparkSession, path, schema).select(*df.columns)


def run_path(run_dir: str, table: str) -> str:
    return os.path.join(run_dir, table)
