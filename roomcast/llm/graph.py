"""Connected components of links between long node ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.session import new_run_dir
from roomcast.sources.sinks import run_path, write_table


def spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per node that joins the same nodes as the links a-b do.

    Returns every node that isn't the smallest of its group, with that smallest.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, label[side], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots themselves.

    ``links`` has two long columns.  The root is a group's smallest node.
    Large-star and small-star steps alternate until every group is a star; the
    number of steps grows with the logarithm of a group's width.  Each step
    keeps minima per node only, never a node's list of neighbours, and writes
    its links to the shared folder, so no lineage builds up.
    """
    spark = links.sparkSession
    run = new_run_dir(spark, "components")
    a, b = links.columns
    stars = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root")
    before = None
    for step in range(1000):
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        large = (both.where("root > node").join(lowest, "node")
                 .select(F.col("root").alias("node"), F.col("low").alias("root")))
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(lowest, "node")
                 .select(F.explode(F.array(F.struct("node", F.col("low").alias("root")),
                                           F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("link"))
                 .select("link.*").where("node != root").distinct())
        stars = write_table(small, run_path(run, f"step-{step}"))
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return stars
        before = state
    raise RuntimeError("components did not settle")
