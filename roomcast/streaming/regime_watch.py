"""Watch recorded regime states as a stream and emit change records.

Each micro-batch stores its new runs, flags the runs of the markets it touched in order of
their time, and stores only those flags that are new or differ from before.  A run that lands
late thus corrects itself and its successor, and nothing else is written again.  There is no
streaming state to grow: a restart goes on from the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roomcast.operators.regime import normalised_alerts, regime_changes
from roomcast.sources.sinks import run_path
from roomcast.sources.tables import REGIME_SNAPSHOTS
from roomcast.streaming.epochs import compact_epochs, read_epochs, write_epoch

RUNS = T.StructType([REGIME_SNAPSHOTS[c] for c in ("market", "snapshot_id", "snapshot_ts", "gate", "alerts")])
FLAGGED = T.StructType([*RUNS.fields, T.StructField("changed", T.BooleanType()), T.StructField("tag", T.StringType())])


def start(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
          file_glob: str = "regime_snapshots*.parquet",
          max_files_per_trigger: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start the regime watcher over snapshot files landing in ``source_dir``.

    ``table_dir`` gets the recorded ``runs`` and their ``flags``.
    """
    reader = spark.readStream.schema(REGIME_SNAPSHOTS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def update(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        runs = batch.select(*RUNS.names).withColumn("alerts", normalised_alerts(F.col("alerts"))).dropDuplicates(["snapshot_id"])
        write_epoch(runs, run_path(table_dir, "runs"), epoch_id)
        stored = read_epochs(session, run_path(table_dir, "runs"), RUNS).select(*RUNS.names)
        flagged = regime_changes(stored.join(batch.select("market").distinct(), "market", "left_semi"))
        before = _latest(session, table_dir).select("snapshot_id", F.struct("changed", "tag").alias("_before"))
        fresh = (flagged.join(before, "snapshot_id", "left")
                 .where(~F.struct("changed", "tag").eqNullSafe(F.col("_before"))).select(*FLAGGED.names))
        write_epoch(fresh, run_path(table_dir, "flags"), epoch_id)

    writer = (reader.parquet(source_dir).writeStream.foreachBatch(update)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _newest(rows: DataFrame) -> DataFrame:
    """The latest flags of each run."""
    latest = F.max_by(F.struct(*[c for c in FLAGGED.names if c != "snapshot_id"]), "epoch").alias("r")
    return rows.groupBy("snapshot_id").agg(latest).select("snapshot_id", "r.*").select(*FLAGGED.names)


def _latest(spark: SparkSession, table_dir: str) -> DataFrame:
    return _newest(read_epochs(spark, run_path(table_dir, "flags"), FLAGGED))


def change_table(spark: SparkSession, table_dir: str, every_run: bool = False) -> DataFrame:
    """Change records (or every run with ``every_run``), latest emission per run."""
    latest = _latest(spark, table_dir)
    if not every_run:
        latest = latest.where(F.col("changed"))
    return latest.select("market", "snapshot_id", "snapshot_ts", "gate", "alerts", "tag")


def last_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest run of each market, changed or not."""
    run = F.struct("snapshot_ts", "snapshot_id", "gate", "alerts")
    return (_latest(spark, table_dir).groupBy("market").agg(F.max_by(run, F.struct("snapshot_ts", "snapshot_id")).alias("r"))
            .select("market", "r.snapshot_ts", "r.snapshot_id", "r.gate", "r.alerts"))


def compact(spark: SparkSession, table_dir: str) -> None:
    """Merge the stored runs and flags so far, between two runs of the stream, which then goes on as before."""
    compact_epochs(spark, run_path(table_dir, "runs"), RUNS, lambda rows: rows.dropDuplicates(["snapshot_id"]))
    compact_epochs(spark, run_path(table_dir, "flags"), FLAGGED, _newest)
