"""What conversations share: a trie of their openings, summed up along an Euler tour."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomcast.llm.list_ranking import ONE_TASK, rank_list
from roomcast.session import new_run_dir, ship_package
from roomcast.sources.sinks import run_path, write_table

WORD = r"[^\x20\x09-\x0D]+"
# Children of one node are lined up in this many groups, so that none has to fit one task.
SIBLING_GROUPS = 4096
# Neighbouring places of the tour that are summed up together.
TOUR_BLOCK = 1 << 16
# Conversation ids written into one piece of a node's list.
LISTED_IDS = 4096


def openings(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, a, b, above_a, above_b, words, ends``: every opening of every conversation.

    The first ``depth`` turns are known by two 64-bit sums a and b (exclusive or of the hashes
    of role, text and place), those without the last turn by above_a and above_b.  words are those
    of the last turn; ends tells that no turn follows.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    slim = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), text, role).alias("y"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y")
    placed = (slim.withColumn("depth", F.row_number().over(order).cast("long"))
              .withColumn("ends", F.lead("depth").over(order).isNull())
              .withColumn("x", F.xxhash64("depth", "x", "y")).withColumn("y", F.xxhash64("y", "depth", "x")))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (placed.withColumn("a", F.bit_xor("x").over(so_far)).withColumn("b", F.bit_xor("y").over(so_far))
            .select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("above_a"),
                    F.col("b").bitwiseXOR(F.col("y")).alias("above_b"), "words", "ends"))


def _id_lists(ended: DataFrame) -> DataFrame:
    """``a, b, ends_sha256`` from ``a, b, conv_id``: SHA-256 of each node's ids, ascending, joined by commas.

    Ids are joined in pieces of bounded length, and pieces pass one by one through the hash.
    """
    pieces = (ended.groupBy("a", "b", F.floor(F.col("conv_id") / LISTED_IDS).alias("piece"))
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")))

    def digest(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if row[:2] == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = row[:2], hashlib.sha256()
                state.update(row[2].encode())
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in done], schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*node, state.hexdigest())))], schema)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    return (pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece").select("a", "b", "ids")
            .mapInArrow(digest, "a long, b long, ends_sha256 string"))


def _linked(nodes: DataFrame, run: str) -> DataFrame:
    """The nodes with ``parent, parent_conv_id, n_children, first_child, sibling``."""
    group = (F.col("node") % SIBLING_GROUPS).alias("group")
    below = nodes.where("depth > 0").select("*", group)
    keys = ["above_a", "above_b", "group"]
    parents = nodes.select(F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("node").alias("parent"),
                           F.col("conv_id").alias("parent_conv_id"))
    groups = below.groupBy(*keys).agg(F.min("node").alias("first"), F.count("*").alias("n"))
    groups = write_table(
        groups.withColumn("later", F.lead("first").over(Window.partitionBy(*keys[:2]).orderBy("group"))).join(parents, keys[:2]),
        run_path(run, "siblings"))
    beside = F.lead("node").over(Window.partitionBy(*keys).orderBy("node"))
    linked = (below.withColumn("beside", beside).join(groups.drop("first", "n"), keys)
              .withColumn("sibling", F.coalesce("beside", "later")))
    children = groups.groupBy(F.col("parent").alias("node")).agg(
        F.sum("n").alias("n_children"), F.min_by("first", "group").alias("first_child"))
    every = linked.drop("group", "beside", "later").unionByName(nodes.where("depth = 0"), allowMissingColumns=True)
    return every.join(children, "node", "left").fillna(0, ["n_children"])


def _subtree_sums(tree: DataFrame, one_task: int) -> DataFrame:
    """``node, n_leaves, saved_tokens`` of every node's subtree, from sums along the Euler tour.

    The tour enters and leaves each node once: arc 2 * node and arc 2 * node + 1.
    """
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    arcs = tree.select(F.explode(F.array(
        F.struct(enter.alias("item"), F.coalesce(F.col("first_child") * 2, leave).alias("next")),
        F.struct(leave.alias("item"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1, F.lit(-1)).alias("next")))).alias("arc"))
    places = rank_list(arcs.select("arc.*"), one_task)
    values = tree.select("node", (F.col("n_children") == 0).cast("long").alias("leaf"),
                         ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    enters = F.col("item") % 2 == 0
    tour = (places.withColumn("node", F.shiftright("item", 1)).join(values, "node")
            .select("node", "place", F.floor(F.col("place") / TOUR_BLOCK).alias("block"), enters.alias("enters"),
                    *[F.when(enters, F.col(c)).otherwise(0).alias(c) for c in ("leaf", "saved")]))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = tour.groupBy("block").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    blocks = blocks.select("block", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("leaf", "saved")])
    inside = Window.partitionBy("block").orderBy("place")
    summed = tour.select("node", "block", "enters", *[F.sum(c).over(inside).alias(f"{c}_inside") for c in ("leaf", "saved")], "leaf", "saved")

    def within(c: str):
        so_far = F.col(f"{c}_before") + F.col(f"{c}_inside")
        return F.sum(F.when(F.col("enters"), F.col(c) - so_far).otherwise(so_far))

    return summed.join(blocks, "block").groupBy("node").agg(within("leaf").alias("n_leaves"), within("saved").alias("saved_tokens"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, one_task: int = ONE_TASK) -> DataFrame:
    """One row per distinct opening of the conversations: the nodes of their prefix trie.

    ``turns`` has ``conv_id, turn, role, text``; a conversation's turns are ordered by turn (null
    first; ties by a hash of role and text, so repeated turns stay side by side).  Rows without a
    conv_id belong to no conversation; a null role or text counts as empty.  ``conversations`` may
    list all conv_ids, for those that have no turns.  Other columns are ignored.

    Columns: ``conv_id`` (smallest one with this opening), ``depth`` (its turns; 0 for the root),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes of the
    subtree, itself included), ``saved_tokens`` (words that needn't be read again when each
    opening of the subtree is read once) and ``ends_sha256`` (SHA-256 of the ids of the
    conversations that end here).  Without conversations there are no rows.

    Texts are hashed before any shuffle, so their length doesn't matter.  Neither the children nor the
    conversations of a node ever have to fit one task.
    """
    spark = turns.sparkSession
    ship_package(spark)
    run = new_run_dir(spark, "trie")
    opened = write_table(openings(turns), run_path(run, "openings"))
    started = opened.where("depth = 1").select("conv_id")
    listed = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct() if conversations is not None else started.limit(0)
    silent = listed.join(started, "conv_id", "left_anti")
    nothing = [F.lit(0).cast("long").alias(c) for c in ("a", "b")]
    inner = opened.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.min(c).alias(c) for c in ("depth", "above_a", "above_b", "words")])
    root = (started.unionByName(silent).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
            .select(*nothing, "conv_id", "n_convs", *[F.lit(0).cast("long").alias(c) for c in ("depth", "above_a", "above_b", "words")]))
    nodes = write_table(inner.unionByName(root).withColumn("node", F.monotonically_increasing_id()), run_path(run, "nodes"))
    tree = write_table(_linked(nodes, run), run_path(run, "tree"))
    ended = opened.where("ends").select("a", "b", "conv_id").unionByName(silent.select(*nothing, "conv_id"))
    return (tree.join(_subtree_sums(tree, one_task), "node").join(_id_lists(ended), ["a", "b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
