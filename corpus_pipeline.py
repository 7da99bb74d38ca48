"""The corpus pipeline: from raw documents to token files, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a table; :func:`run`
writes it and hands it to the next stage.  All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomcast.llm import cotraining, decontaminate, jobs, mixing, simhash
from roomcast.session import new_run_dir
from roomcast.sources.sinks import run_path, write_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic and low-quality documents."""
    return cotraining.keep_good_documents(docs, jobs.table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_bits=4)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    return decontaminate.drop_contaminated(docs, jobs.table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents, some of them several times, so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files and return each document's place in them."""
    return jobs.token_file_digest(docs)


STAGES = [("quality", keep_good), ("near duplicates", drop_copies), ("benchmarks", drop_benchmarks),
          ("mix", mix), ("tokens", write_tokens)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the whole documents table."""
    out = new_run_dir(spark, "corpus")
    docs = jobs.table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, folder), run_path(out, f"stage-{i + 1}"))
    return docs
