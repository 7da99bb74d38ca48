import pytest
from pyspark.sql import functions as F

from roomcast.llm import mixing

from .corpus import ODD, SCHEMA, passage, rows


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share out, cap, and share the excess again until nothing is above its cap."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in capped]
        rest, parts = total - sum(capped.values()), sum(weight[s] for s in free)
        over = {s: most * sizes[s] for s in free if rest * weight[s] / parts > most * sizes[s]}
        if not over:
            return capped | {s: rest * weight[s] / parts for s in free}
        capped |= over


def corpus(spark):
    texts = [passage(i, 5 + i * 7 % 60) for i in range(1500)] + ODD
    source = lambda i: [None, "a", "b", "é", "B", "tiny"][0 if i % 11 == 0 else 1 if i % 3 else 5 if i % 97 == 0 else 2 + i % 3]
    data = rows(texts, source=source)
    return spark.createDataFrame(data + [data[5]] * 3, SCHEMA)


def test_targets_and_taken_words(spark):
    mixed = mixing.mix_sources(corpus(spark)).select("doc_id", "source", "mix.*").collect()
    sizes, taken = {}, {}
    for r in mixed:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        assert 0 <= r.copies <= 3
    want = plain_targets(sizes)
    for r in mixed:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 70 for s in sizes)


def test_reruns_and_repeated_rows_agree(spark):
    first, second = (sorted((r.doc_id, r.mix.copies) for r in mixing.mix_sources(d).collect())
                     for d in (corpus(spark), corpus(spark).repartition(7, "lang", "text")))
    assert first == second
    assert len({c for i, c in first if i == 5}) == 1


def test_preferred_documents_are_taken_in_proportion(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("a few words here").alias("text"),
                                    (F.col("id") % 2).cast("string").alias("source"), (1 + F.col("id") % 3).alias("liking"))
    got = mixing.mix_sources(docs, weights=(1.0, 3.0), preference="liking").where("source = '0'")
    rate = {r.liking: r.rate for r in got.groupBy("liking").agg(F.avg("mix.copies").alias("rate")).collect()}
    assert [rate[i] for i in (1, 2, 3)] == pytest.approx([0.25, 0.5, 0.75], abs=0.05)


def test_what_documents_at_the_limit_cannot_take_goes_to_others(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a few words here").alias("text"),
                                    F.when(F.col("id") < 1000, "0").otherwise("1").alias("source"),
                                    F.when(F.col("id") % 10 == 0, 64.0).otherwise(F.col("id") % 2).alias("liking"))
    # Source 0 should take 2.5 times its size: 3 copies of a tenth, and 2.44 of the others.
    got = mixing.mix_sources(docs, weights=(5.0, 3.0), preference="liking").where("source = '0'")
    rate = {r.liking: (r.rate, r.target) for r in got.groupBy("liking", "mix.target").agg(F.avg("mix.copies").alias("rate")).collect()}
    assert rate[64.0] == (3, 10_000)
    assert [rate[x][0] for x in (0.0, 1.0)] == pytest.approx([2.44, 2.44], abs=0.08)


def test_mix_repeats_rows(spark):
    docs = corpus(spark).withColumnRenamed("lang", "mix")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == mixing.mix_sources(docs, name="copied").agg(F.sum("copied.copies")).first()[0]
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
