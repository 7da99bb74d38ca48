"""Epoch-folder tables: one folder per micro-batch attempt, merged on read.

A table can be compacted while its stream goes on: the merged rows of all epochs so far
are stored beside the epoch folders, and readers take them and later epochs only.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT = T.StructType([T.StructField("done", T.BooleanType())])


def epoch_path(table_dir: str, epoch_id: int, attempt: str | None = None) -> str:
    """A new folder for one attempt at storing micro-batch ``epoch_id``."""
    return os.path.join(table_dir, f"epoch={int(epoch_id)}", f"attempt={attempt or uuid.uuid4().hex}")


def write_epoch(df: DataFrame, table_dir: str, epoch_id: int, attempt: str | None = None) -> None:
    """Store one micro-batch in a fresh attempt folder; nothing is replaced.

    A batch replayed after a failure stores the same rows again under a new
    attempt.  Every reader merges rows by key with a rule that identical rows
    cannot change (latest load, earliest page, latest emission), so repeated
    or partly written attempts leave the merged table unchanged.  Tables whose
    rows add up instead use :func:`commit_epoch`.
    """
    df.write.parquet(epoch_path(table_dir, epoch_id, attempt))


def commit_epoch(spark: SparkSession, commits_dir: str, epoch_id: int, attempt: str) -> None:
    """Mark an attempt as complete, after all its tables are stored."""
    spark.createDataFrame([(True,)], COMMIT).coalesce(1).write.parquet(epoch_path(commits_dir, epoch_id, attempt))


def _compacted(spark: SparkSession, table_dir: str) -> tuple[int, str | None]:
    """The last epoch held by the newest complete compaction, and its folder."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(table_dir, "_merged", "upto=*", "*", "_SUCCESS"))
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = [os.path.dirname(f.getPath().toString()) for f in found]
    return max([(int(re.search(r"upto=(\d+)", f).group(1)), f) for f in folders], default=(-1, None))


def _stored(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType()),
                                               T.StructField("attempt", T.StringType())])
    try:
        return spark.read.schema(full).parquet(table_dir)
    except Exception as err:  # no batch written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], full)
        raise


def read_epochs(spark: SparkSession, table_dir: str, schema: T.StructType, commits_dir: str | None = None) -> DataFrame:
    """All stored rows with their ``epoch`` and ``attempt`` (empty if none yet).

    Rows from a compaction carry the last epoch it holds.  With ``commits_dir``, exactly one complete attempt of
    each epoch counts, so rows can be added up.
    """
    rows = _stored(spark, table_dir, schema)
    upto, merged = _compacted(spark, table_dir)
    if merged:
        rows = rows.where(F.col("epoch") > upto)
    if commits_dir:
        whole = _stored(spark, commits_dir, COMMIT).groupBy("epoch").agg(F.min("attempt").alias("attempt"))
        rows = rows.join(whole, ["epoch", "attempt"], "left_semi").select(*rows.columns)
    if merged:
        older = spark.read.schema(schema).parquet(merged)
        rows = rows.unionByName(older.select("*", F.lit(upto).cast("long").alias("epoch"), F.lit("merged").alias("attempt")))
    return rows


def compact_epochs(spark: SparkSession, table_dir: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame],
                   commits_dir: str | None = None) -> None:
    """Store the merged rows of all epochs that are surely complete; run it between two runs of the stream.

    ``merge`` is the reader's own rule and returns the columns of ``schema``.  Without commits the last
    epoch may be cut short and come again, so it is left out.  The epoch folders stay; they are no longer
    read, and may be removed by whoever looks after the storage.
    """
    last = _stored(spark, commits_dir or table_dir, T.StructType([])).agg(F.max("epoch")).first()[0]
    upto = -1 if last is None else last if commits_dir else last - 1
    if upto > _compacted(spark, table_dir)[0]:
        rows = read_epochs(spark, table_dir, schema, commits_dir).where(F.col("epoch") <= upto)
        target = os.path.join(table_dir, "_merged", f"upto={upto}", f"run-{uuid.uuid4().hex}")
        merge(rows).select(*schema.names).write.parquet(target)
