"""Report share-price reactions to earnings as their closes arrive, from two feeds read as one stream.

The earnings calendar and the vendor feed land in any order.  Each micro-batch stores what is new of
both, then works out the reactions of the companies it touched and stores those that changed.  A late
or restated close thus corrects a reaction, or takes it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roomcast.operators.events import event_days, event_reaction
from roomcast.sources.earnings import event_calendar
from roomcast.sources.quotes import clean_close
from roomcast.sources.sinks import run_path
from roomcast.sources.tables import EARNINGS_EVENTS, QUOTES
from roomcast.streaming.epochs import compact_epochs, read_epochs, write_epoch

CLOSES = T.StructType([QUOTES[c] for c in ("ticker", "trade_date", "close", "loaded_at")])
EVENTS = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("event_day", T.DateType())])
REACTIONS = T.StructType([*EVENTS.fields, T.StructField("reaction_pct", T.DoubleType())])


def _latest_closes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("ticker", "trade_date").agg(F.max_by("close", "loaded_at").alias("close"), F.max("loaded_at").alias("loaded_at"))


def _latest_reactions(rows: DataFrame) -> DataFrame:
    return rows.groupBy("ticker", "event_day").agg(F.max_by("reaction_pct", "epoch").alias("reaction_pct"))


def start(spark: SparkSession, quotes_dir: str, events_dir: str, table_dir: str, checkpoint_dir: str,
          quotes_glob: str = "quotes*.parquet", events_glob: str = "earnings_events*.parquet",
          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream over both feeds; ``table_dir`` gets ``closes``, ``events`` and ``reactions``."""
    def feed(schema: T.StructType, folder: str, glob: str) -> DataFrame:
        reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(folder)

    closes = clean_close(feed(QUOTES, quotes_dir, quotes_glob)).select(*CLOSES.names)
    events = feed(EARNINGS_EVENTS, events_dir, events_glob)
    both = closes.unionByName(events, allowMissingColumns=True)

    def update(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        write_epoch(_latest_closes(batch.where("trade_date IS NOT NULL")), run_path(table_dir, "closes"), epoch_id)
        calendar = event_calendar(batch.where("event_time IS NOT NULL").select(*EARNINGS_EVENTS.names))
        write_epoch(event_days(calendar), run_path(table_dir, "events"), epoch_id)
        touched = batch.select("ticker").distinct()
        write_epoch(_changed(session, table_dir, touched), run_path(table_dir, "reactions"), epoch_id)

    writer = both.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _changed(spark: SparkSession, table_dir: str, touched: DataFrame) -> DataFrame:
    """Reactions of the touched companies that differ from the stored ones; NULL where there is none any more."""
    def stored(name: str, schema: T.StructType) -> DataFrame:
        return read_epochs(spark, run_path(table_dir, name), schema).join(touched, "ticker", "left_semi")

    closes = _latest_closes(stored("closes", CLOSES))
    days = stored("events", EVENTS).select(*EVENTS.names).distinct()
    now = event_reaction(days.select("ticker", F.col("event_day").alias("event_ts")), closes)
    before = _latest_reactions(stored("reactions", REACTIONS)).withColumnRenamed("reaction_pct", "_before")
    return (days.join(now, EVENTS.names, "left").join(before, EVENTS.names, "left")
            .where(~F.col("reaction_pct").eqNullSafe(F.col("_before"))).select(*REACTIONS.names))


def reaction_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """``ticker, event_day, reaction_pct`` of every event whose reaction is known by now."""
    stored = read_epochs(spark, run_path(table_dir, "reactions"), REACTIONS)
    return _latest_reactions(stored).where("reaction_pct IS NOT NULL")


def compact(spark: SparkSession, table_dir: str) -> None:
    """Merge all epochs of the three tables so far; between two runs of the stream."""
    for name, schema, merge in (("closes", CLOSES, _latest_closes), ("events", EVENTS, lambda rows: rows.select(*EVENTS.names).distinct()),
                                ("reactions", REACTIONS, _latest_reactions)):
        compact_epochs(spark, run_path(table_dir, name), schema, merge)
