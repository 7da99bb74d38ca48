"""Keep the daily close table current from the vendor feed read as a stream.

Each micro-batch is reduced to its latest load per (ticker, trade_date) and
stored in its own epoch folder.  The close table is the latest load per key
over all epochs, so late rows and restatements win only when loaded later,
and the result does not depend on how the feed was split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roomcast.sources.quotes import CLOSE_COLUMNS, clean_close, latest_per_key
from roomcast.sources.tables import QUOTES
from roomcast.streaming.epochs import compact_epochs, read_epochs, write_epoch


def start(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
          file_glob: str = "quotes*.parquet", max_files_per_trigger: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start the upsert stream over vendor files landing in ``source_dir``."""
    reader = spark.readStream.schema(QUOTES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(source_dir)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(latest_per_key(clean_close(batch.select(*CLOSE_COLUMNS))), table_dir,
                    epoch_id)

    writer = (feed.writeStream.foreachBatch(upsert)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def close_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current close table: latest load per key over every stored batch."""
    stored = read_epochs(spark, table_dir, QUOTES).select(*CLOSE_COLUMNS)
    return latest_per_key(stored)


def compact(spark: SparkSession, table_dir: str) -> None:
    """Merge the stored batches so far, between two runs of the stream, which then goes on as before."""
    compact_epochs(spark, table_dir, QUOTES, latest_per_key)
