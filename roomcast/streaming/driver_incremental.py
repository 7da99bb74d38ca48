"""Refresh the daily driver table as checkpoint pages land, across restarts.

Each micro-batch of new pages is parsed once; its winning row per (market,
date) is stored with the page-order key that decides between pages.  Old
pages are never reread: the driver table is the first row by page order
over all stored batches, so an earlier-ordered page that lands late still
replaces values that came from a later-ordered one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roomcast.sources.checkpoint_pages import PAGE_ORDER, STUDY_START, parsed_rows
from roomcast.sources.tables import CHECKPOINT_PAGES
from roomcast.streaming.epochs import compact_epochs, read_epochs, write_epoch

CANDIDATES = T.StructType([
    T.StructField("market", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("page_year", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
])


def batch_candidates(pages: DataFrame, start: str = STUDY_START) -> DataFrame:
    """Best parsed row per (market, date) within one batch, with its page order."""
    return _best(parsed_rows(pages).where(F.col("ok") & (F.col("date") >= F.lit(start).cast("date"))))


def _best(rows: DataFrame) -> DataFrame:
    """The first row by page order per (market, date), with that order."""
    order = F.struct(*PAGE_ORDER)
    best = (rows.groupBy("market", "date")
            .agg(F.min_by(F.struct("value", *PAGE_ORDER), order).alias("b")))
    return best.select("market", "date", "b.value", *[f"b.{c}" for c in PAGE_ORDER])


def start(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
          file_glob: str = "checkpoint_pages*.parquet",
          max_files_per_trigger: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start the incremental driver stream over page files in ``source_dir``."""
    reader = spark.readStream.schema(CHECKPOINT_PAGES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch_candidates(batch), table_dir, epoch_id)

    writer = (reader.parquet(source_dir).writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def driver_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The daily driver table: first row by page order over all stored batches."""
    stored = read_epochs(spark, table_dir, CANDIDATES)
    return (stored.groupBy("market", "date")
            .agg(F.min_by("value", F.struct(*PAGE_ORDER)).alias("value")))


def compact(spark: SparkSession, table_dir: str) -> None:
    """Keep only the winning rows so far, between two runs of the stream, which then goes on as before."""
    compact_epochs(spark, table_dir, CANDIDATES, _best)
