"""Mixing sources to target weights by Pareto order sampling, in DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomcast.llm.words import fresh
from roomcast.session import new_run_dir
from roomcast.sources.sinks import run_path, write_table

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
# Ranks are whole numbers of RANK_BITS; each of LEVELS histograms tells LEVEL_BITS more of them.
RANK_BITS, LEVEL_BITS, LEVELS = 48, 12, 3
# More sources than this are joined by shuffle instead of broadcast.
BROADCAST_SOURCES = 50_000


def count_words(text: str):
    """Number of runs of characters other than ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """``source, source_size`` rows with the size each source should have in the mix.

    Sources in code-point order, null last, take the weights in turn and share the
    sum of all sizes.  No target is above most_copies times its source; the
    excess goes to the others by weight.  Sources with the least room for their
    weight fill up first, so one pass in that order settles all targets.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
                .withColumn("room", most_copies * F.col("source_size")))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy(F.lit(1))
    shared = (weighted
              .withColumn("left_size", F.sum("source_size").over(everywhere) - F.coalesce(F.sum("room").over(before), F.lit(0)))
              .withColumn("left_weight", F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("level", F.col("left_size") / F.col("left_weight"))
              .withColumn("full", F.col("room") <= F.col("level") * F.col("weight")))
    # The first source that doesn't fill up sets the level for itself and all after it.
    level = F.min(F.when(~F.col("full"), F.struct(F.col("room") / F.col("weight"), F.col("source").isNull(), "source", "level"))).over(everywhere)["level"]
    return shared.select(*sources.columns, F.when(F.col("full"), F.col("room").cast("double"))
                         .otherwise(level * F.col("weight")).alias("target"))


def _with_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` joined with one row per source, null with null."""
    small = sources.count() <= BROADCAST_SOURCES
    named = sources.withColumnRenamed("source", "_source")
    return rows.join(F.broadcast(named) if small else named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _ranked(rows: DataFrame, plan: DataFrame, most_copies: int) -> DataFrame:
    """``rows`` (``source, u, preference``) with ``whole`` certain copies and the ``rank`` of one more.

    The rank grows with the odds of the uniform u divided by the odds of the
    document's inclusion, from 0 to 2**RANK_BITS; null if it has all copies.
    """
    expected = F.least(F.lit(float(most_copies)), F.col("per_preference") * F.col("preference"))
    joined = _with_sources(rows, plan).withColumn("whole", F.floor(expected + 1e-12))
    # Documents without a chance of their own come last instead of never, so a target can still fill up.
    inclusion = F.greatest(expected - F.col("whole"), F.lit(1e-9))
    odds, against = F.col("u") * (1 - inclusion), (1 - F.col("u")) * inclusion
    rank = F.least(F.floor(odds / (odds + against) * (1 << RANK_BITS)), F.lit((1 << RANK_BITS) - 1))
    return joined.withColumn("rank", F.when(F.col("whole") < most_copies, rank))


def _fill(sized: DataFrame, plan: DataFrame, most_copies: int, run: str) -> DataFrame:
    """``source, up_to``: documents of lower rank fill what certain copies leave of the target.

    A histogram of sizes by the rank's first bits shows in which bucket each source
    reaches its target; the next splits that bucket by further bits.  Each task
    sends one sum per source and bucket.
    """
    ranked = _ranked(sized, plan, most_copies)
    left = F.first("target") - F.sum(F.col("whole") * F.col("size"))
    cut = write_table(ranked.groupBy("source").agg(left.alias("wanted")).withColumn("bucket", F.lit(0).cast("long")),
                      run_path(run, "certain"))
    for level in range(1, LEVELS + 1):
        shift = RANK_BITS - LEVEL_BITS * level
        buckets = (_with_sources(ranked.select("source", "size", "rank"), cut.select("source", "wanted", "bucket"))
                   .where(F.shiftright("rank", shift + LEVEL_BITS) == F.col("bucket"))
                   .groupBy("source", "wanted", F.shiftright("rank", shift).alias("bucket"))
                   .agg(F.sum("size").alias("size")))
        below = F.sum("size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("size")
        last = (buckets.withColumn("below", below).where("below < wanted")
                .groupBy("source").agg(F.max(F.struct("bucket", "size", (F.col("wanted") - F.col("below")).alias("wanted"))).alias("cut")))
        cut = write_table(last.select("source", "cut.*"), run_path(run, f"level-{level}"))
    nearer = (2 * F.col("wanted") > F.col("size")).cast("long")
    return cut.select("source", F.shiftleft(F.col("bucket") + nearer, shift).alias("up_to"))


def _per_preference(levels: DataFrame, targets: DataFrame, most_copies: int) -> DataFrame:
    """``targets`` with the copies to expect for each unit of preference.

    ``levels`` has ``source, preference, size``.  What documents at the limit of most_copies can't
    take goes to the less preferred ones.  The share is worked out for each number of levels at the
    limit; it grows until the right number is reached and falls after that, so the largest counts.
    """
    down = Window.partitionBy("source").orderBy(F.desc("preference"))
    before = F.coalesce(F.sum("size").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.col("size") * F.col("preference")).over(down.rowsBetween(0, Window.unboundedFollowing))
    shares = _with_sources(levels, targets).select("source", F.when(rest > 0, (F.col("target") - most_copies * before) / rest).alias("share"))
    most = shares.groupBy("source").agg(F.coalesce(F.max("share"), F.lit(0.0)).alias("per_preference"))
    return _with_sources(targets, most)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES,
                preference: str | None = None, seed: int = 0, name: str = "mix",
                doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """``docs`` with a struct column: size (words), source_size, target, and copies to take.

    Within a source the expected copies of a document are in proportion to its
    ``preference`` (a column of positive numbers, rounded to sixteenths of a power of two; equal
    if not given, and 1 if null or not positive), up to most_copies.  The whole part is certain; one more copy goes by Pareto order sampling, where documents rank by
    random odds over inclusion odds and the lowest are taken up to the target.
    The random numbers come from a hash of doc_id and text, so reruns agree and
    repeated rows fare alike.  A null source is a source of its own.
    """
    run = new_run_dir(docs.sparkSession, "mix")
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 12) / F.lit(float(1 << 52))
    # Rounded, a source has a bounded number of different preferences.
    liking = F.coalesce(F.pow(F.lit(2.0), F.round(16 * F.log2(F.col(preference).cast("double"))) / 16), F.lit(1.0)) if preference else F.lit(1.0)
    parts = [F.col(source).alias("source"), uniform.alias("u"), liking.alias("preference")]
    sized = write_table(docs.select(*parts, count_words(text).alias("size")), run_path(run, "sizes"))
    levels = write_table(sized.groupBy("source", "preference").agg(F.sum("size").alias("size")), run_path(run, "levels"))
    targets = source_targets(levels.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies)
    plan = write_table(_per_preference(levels, targets, most_copies), run_path(run, "targets"))
    filled = _fill(sized, plan, most_copies, run).withColumnRenamed("source", "_source")
    plan = write_table(plan.join(filled, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"),
                       run_path(run, "plan"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), *parts, count_words(text).alias("size"))
    copies = F.col("whole") + F.coalesce(F.col("rank") < F.col("up_to"), F.lit(False)).cast("long")
    return _ranked(rows, plan, most_copies).select(
        "doc.*", F.struct("size", "source_size", "target", copies.alias("copies")).alias(name))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as many times as :func:`mix_sources` takes it."""
    mix, copy = fresh(docs, "mix"), fresh(docs, "copy")
    mixed = mix_sources(docs, name=mix, **options).where(F.col(f"{mix}.copies") > 0)
    return (mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col(f"{mix}.copies"))).alias(copy))
            .select(*docs.columns))
