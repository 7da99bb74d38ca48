"""Declared schemas of the landed tables and a reader that enforces them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SECURITIES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("traded", T.BooleanType()),
    T.StructField("ord", T.IntegerType()),
    T.StructField("search_term", T.StringType()),
    T.StructField("listed_on", T.DateType()),
])

QUOTES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CHECKPOINT_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("market", T.StringType()),
    T.StructField("page_year", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

LABOR_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("market", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

LABOR_SERIES = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("measure", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("seasonal", T.StringType()),
])

SEARCH_INTEREST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("market", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("week", T.DateType()),
    T.StructField("interest", T.IntegerType()),
    T.StructField("is_partial", T.BooleanType()),
    T.StructField("pulled_at", T.TimestampType()),
])

EARNINGS_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("eps_estimate", T.DoubleType()),
    T.StructField("eps_reported", T.DoubleType()),
])

REGIME_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("market", T.StringType()),
    T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("as_of", T.StringType()),
    T.StructField("gate", T.StringType()),
    T.StructField("yoy", T.DoubleType()),
    T.StructField("accel", T.DoubleType()),
    T.StructField("alerts", T.ArrayType(T.StringType())),
])

SCHEMAS = {
    "securities": SECURITIES,
    "quotes": QUOTES,
    "checkpoint_pages": CHECKPOINT_PAGES,
    "labor_payloads": LABOR_PAYLOADS,
    "labor_series": LABOR_SERIES,
    "search_interest": SEARCH_INTEREST,
    "company_search": SEARCH_INTEREST,
    "earnings_events": EARNINGS_EVENTS,
    "regime_snapshots": REGIME_SNAPSHOTS,
}


def table_path(landed_dir: str, name: str) -> str:
    return os.path.join(landed_dir, f"{name}.parquet")


def read_landed(spark: SparkSession, landed_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(landed_dir, name))


def landed_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time of every file of a table, a file or a folder, on any storage.

    Files whose names start with ``_`` or ``.`` are markers, not data.  A missing
    table has no files.
    """
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    storage = where.getFileSystem(spark._jsc.hadoopConfiguration())
    if not storage.exists(where):
        return []
    out, files = [], storage.listFiles(where, True)
    while files.hasNext():
        f = files.next()
        if f.getPath().getName()[0] not in "_.":
            out.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return sorted(out)


def stream_source(spark: SparkSession, landed_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern from which a stream reads a landed table, be it a file or a folder."""
    path = table_path(landed_dir, name)
    files = landed_files(spark, path)
    if not files:
        raise FileNotFoundError(f"no landed files in {path}")
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    if where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory():
        return path, "*"
    return landed_dir, f"{name}.parquet"
