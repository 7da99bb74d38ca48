"""Places of all elements of one very long linked list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.session import new_run_dir, ship_package
from roomcast.sources.sinks import run_path, write_table

# What is left of a list is ranked by one task once it has no more elements than this (some 100 MB).
ONE_TASK = 1 << 20


def short_places(item: np.ndarray, following: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Places in a list by pointer jumping; ``step`` is the way from an element to its next."""
    order = np.argsort(item)
    last = following < 0
    to = np.full(len(item) + 1, len(item))
    to[:-1][~last] = order[np.searchsorted(item[order], following[~last])]
    left = np.append(np.where(last, 0, step), 0)
    while (to != len(item)).any():
        left = left + left[to]
        to = to[to]
    return left.max() - left[:-1]


def rank_list(links: DataFrame, one_task: int = ONE_TASK) -> DataFrame:
    """``item, place`` of every element of a linked list; the first has place 0.

    ``links`` has the longs ``item`` (unique, not negative) and ``next`` (-1 for the last one) and
    forms one list; no rows give no places.  While the list is long, every element tosses a coin, and
    those with heads that follow one with tails are taken out by it, a quarter each time.  The rest is ranked
    by one task, and the others come back in reverse order.  Every step joins on unique keys
    and writes its result, so a lost executor costs one step at most.
    """
    spark = links.sparkSession
    ship_package(spark)
    run = new_run_dir(spark, "list")
    left = write_table(links.select("item", "next", F.lit(1).cast("long").alias("step")), run_path(run, "round-0"))
    removed: list[DataFrame] = []
    while left.count() > one_task:
        n = len(removed) + 1

        def heads(item: str) -> Column:
            return F.xxhash64(item, F.lit(n)) % 2 == 0

        takes = (F.col("next") >= 0) & heads("next")
        takers = left.where(~heads("item") & takes).select(F.col("item").alias("by"), F.col("next").alias("item"), F.col("step").alias("gap"))
        met = left.where(heads("item")).join(takers, "item", "left").select(
            F.coalesce("by", "item").alias("item"), "next", (F.col("step") + F.coalesce("gap", F.lit(0))).alias("step"),
            F.when(F.col("by").isNotNull(), F.col("item")).alias("gone"), "gap")
        others = left.where(~heads("item") & ~takes)
        state = write_table(met.unionByName(others, allowMissingColumns=True), run_path(run, f"round-{n}"))
        removed.append(state.where("gone IS NOT NULL").select("gone", "item", "gap"))
        left = state.select("item", "next", "step")

    def rank(batches):
        table = pa.Table.from_batches([b for b in batches if len(b)] or [pa.RecordBatch.from_pylist([], schema)])
        item, following, step = (table[c].to_numpy() for c in ("item", "next", "step"))
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(short_places(item, following, step))], names=["item", "place"])

    schema = pa.schema([("item", pa.int64()), ("next", pa.int64()), ("step", pa.int64())])
    places = write_table(left.repartition(1).mapInArrow(rank, "item long, place long"), run_path(run, "places"))
    for n, gone in reversed(list(enumerate(removed, 1))):
        back = gone.join(places, "item").select(F.col("gone").alias("item"), (F.col("place") + F.col("gap")).alias("place"))
        places = write_table(places.unionByName(back), run_path(run, f"places-{n}"))
    return places
