"""Watch how late the vendor feed loads its closes, week by week.

A week of trade dates counts loads until its deadline, a full week after its Sunday.  Rows are judged by
their own load time, so the counts don't depend on the order of arrival.  The latest load time seen so far
is the feed's clock: once it passes a week's deadline, the week is reported.  A row that turns up
after that corrects the report instead of being dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roomcast.functions.calendar import week_ending
from roomcast.sources.quotes import utc_date
from roomcast.sources.sinks import run_path
from roomcast.sources.tables import QUOTES
from roomcast.streaming.epochs import commit_epoch, compact_epochs, read_epochs, write_epoch

COUNTS = ("n_on_time", "n_late", "n_missed")
# Days from a week's Sunday to the day on which its deadline passes (00:00 UTC).
DEADLINE_DAYS = 8

WEEKS = T.StructType([
    T.StructField("market", T.StringType()),
    T.StructField("week", T.DateType()),
    *[T.StructField(c, T.LongType()) for c in COUNTS],
    T.StructField("clock", T.DateType()),
])


def judged(quotes: DataFrame) -> DataFrame:
    """Vendor rows with their ``week`` and whether they came on time, late or too late (``arrival``)."""
    loaded = utc_date(F.col("loaded_at"))
    week = week_ending("trade_date")
    arrival = (F.when(loaded <= F.col("trade_date"), "n_on_time")
               .when(loaded < F.date_add(week, DEADLINE_DAYS), "n_late").otherwise("n_missed"))
    return quotes.withColumn("week", week).withColumn("arrival", arrival)


def count_loads(rows: DataFrame) -> DataFrame:
    """Counts per market and week of judged rows, with the latest load date among them as ``clock``."""
    return rows.groupBy("market", "week").agg(
        *[F.count(F.when(F.col("arrival") == c, F.lit(1))).alias(c) for c in COUNTS],
        F.max(utc_date(F.col("loaded_at"))).alias("clock"))


def _added_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("market", "week").agg(*[F.sum(c).alias(c) for c in COUNTS], F.max("clock").alias("clock"))


def start(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
          file_glob: str = "quotes*.parquet", max_files_per_trigger: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start counting vendor files that land in ``source_dir``.

    Under ``table_dir`` each micro-batch adds its counts (``weeks``), the rows that came too late
    (``missed``) and new or corrected reports of weeks past their deadline (``reports``).
    """
    reader = spark.readStream.schema(QUOTES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def count(batch: DataFrame, epoch_id: int) -> None:
        session, attempt = batch.sparkSession, uuid.uuid4().hex
        rows = judged(batch)
        write_epoch(count_loads(rows), run_path(table_dir, "weeks"), epoch_id, attempt)
        missed = rows.where("arrival = 'n_missed'").select(*QUOTES.names)
        write_epoch(missed, run_path(table_dir, "missed"), epoch_id, attempt)
        commit_epoch(session, run_path(table_dir, "commits"), epoch_id, attempt)
        known = reported_weeks(session, table_dir)
        fresh = closed_weeks(session, table_dir).exceptAll(known)
        write_epoch(fresh.withColumn("clock", F.lit(None).cast("date")), run_path(table_dir, "reports"), epoch_id)

    writer = (reader.parquet(source_dir).writeStream.foreachBatch(count)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _weeks(spark: SparkSession, table_dir: str) -> DataFrame:
    return _added_up(read_epochs(spark, run_path(table_dir, "weeks"), WEEKS, run_path(table_dir, "commits")))


def weekly_loads(spark: SparkSession, table_dir: str) -> DataFrame:
    """``market, week, n_on_time, n_late, n_missed`` of every week seen so far, its deadline passed or not."""
    return _weeks(spark, table_dir).drop("clock")


def closed_weeks(spark: SparkSession, table_dir: str) -> DataFrame:
    """The weeks whose deadline the feed's clock has passed."""
    weeks = _weeks(spark, table_dir)
    clock = weeks.agg(F.max("clock")).first()[0]
    return weeks.where(F.date_add("week", DEADLINE_DAYS) <= F.lit(clock)).drop("clock")


def reported_weeks(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest report of each week; a week's counts only grow, so the largest is the latest."""
    reports = read_epochs(spark, run_path(table_dir, "reports"), WEEKS)
    return reports.groupBy("market", "week").agg(*[F.max(c).alias(c) for c in COUNTS])


def missed_loads(spark: SparkSession, table_dir: str) -> DataFrame:
    """The vendor rows that came after their week's deadline, repeats included."""
    return read_epochs(spark, run_path(table_dir, "missed"), QUOTES, run_path(table_dir, "commits")).select(*QUOTES.names)


def compact(spark: SparkSession, table_dir: str) -> None:
    """Add up the counts of all epochs so far; between two runs of the stream."""
    compact_epochs(spark, run_path(table_dir, "weeks"), WEEKS, _added_up, run_path(table_dir, "commits"))


# Loads by the time they came, over all vendor rows.
WEEKLY_LOADS_SQL = f"""
WITH q AS (SELECT market, trade_date, CAST(timezone('UTC', loaded_at) AS DATE) AS loaded,
                  CAST(date_trunc('week', trade_date) AS DATE) + 6 AS week FROM quotes)
SELECT market, week, count(*) FILTER (WHERE loaded <= trade_date) AS n_on_time,
       count(*) FILTER (WHERE loaded > trade_date AND loaded < week + {DEADLINE_DAYS}) AS n_late,
       count(*) FILTER (WHERE loaded > trade_date AND loaded >= week + {DEADLINE_DAYS}) AS n_missed
FROM q GROUP BY ALL
"""
