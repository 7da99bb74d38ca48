import random

import numpy as np
from pyspark.sql import functions as F

from roomcast.llm import cotraining

from .corpus import ODD, SCHEMA, passage


def test_held_out_accuracy(spark):
    """Bad documents hold made-up bad words, and half of them come from a bad source."""
    rng = random.Random(5)
    data, labels = [], []
    for i in range(3000):
        bad = i % 5 == 0
        words = passage(i, rng.randrange(20, 120)).split()
        if bad:
            words[rng.randrange(len(words))] = rng.choice(["vile", "nasty", "rotten"])
        source = "junkyard" if bad and i % 2 else f"s{i % 7}"
        data.append((i, " ".join(words), "en", source, len(words)))
        if i % 3 != 1:
            labels.append((i, 0 if bad and i % 2 else 1, int(bad and i % 2 == 0)))
    docs = spark.createDataFrame(data + [(None, t, None, None, None) for t in ODD], SCHEMA).withColumnRenamed("lang", "quality")
    marks = spark.createDataFrame(labels + [(None, 1, 0), (7, None, 0)], "doc_id long, quality int, toxic int")
    columns = ("quality", "source", "n_chars")
    classifier = cotraining.train_classifier(docs, marks, metadata=columns)
    scored = cotraining.score_documents(docs, classifier, columns, name="found")
    assert scored.count() == docs.count() and scored.where("found.score IS NULL").count() == 0
    wrong = scored.where("doc_id % 3 = 1").where((F.col("found.score") >= 0.5) == (F.col("doc_id") % 5 == 0)).count()
    assert wrong <= 20  # of 1000


def test_without_labels_all_stay(spark):
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(ODD)], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert cotraining.keep_good_documents(docs, none).count() == len(ODD)
    assert cotraining.keep_good_documents(docs.limit(0), none).count() == 0


def test_one_round_counts_what_the_other_view_is_sure_of(spark):
    """Feature 1 of the text and feature 2 of the metadata speak for good documents, 3 and 4 against."""
    rng = random.Random(2)
    data = [([9] + [x for x in (1, 3) if rng.random() < 0.5], [x for x in (2, 4, 5) if rng.random() < 0.5]) for _ in range(500)]
    weights = [{1: 5.0, 3: -5.0}, {2: 5.0, 4: -5.0}]
    views = []
    for part in weights:
        views.append(cotraining.View(np.zeros(cotraining.FEATURES)))
        views[-1].weights[list(part)] = list(part.values())
    pool = spark.createDataFrame(data * 2, "words array<int>, metadata array<int>").repartition(5)
    got = cotraining.confident_counts(pool, views, sure=0.98)
    for own, counts in enumerate(got):
        rows, features = [0, 0], {}
        for row in data * 2:
            evidence = sum(weights[1 - own].get(x, 0) for x in row[1 - own])
            if evidence:
                rows[evidence > 0] += 1
                for x in row[own]:
                    features[x, int(evidence > 0)] = features.get((x, int(evidence > 0)), 0) + 1
        assert counts.rows.tolist() == rows
        assert {(int(x), int(label)): n for label, x in np.argwhere(counts.features) for n in [counts.features[label, x]]} == features


def test_repeated_labelled_rows_count_once(spark):
    docs = spark.createDataFrame([(i, passage(i % 20, 9), "en", "s", 1) for i in range(40)], SCHEMA)
    marks = spark.createDataFrame([(i, i % 2, 0) for i in range(30)], "doc_id long, quality int, toxic int")
    once, often = (cotraining.train_classifier(d, marks, rounds=0) for d in (docs, docs.union(docs.where("doc_id = 3")).repartition(3)))
    assert once.prior == often.prior and (once.text.weights == often.text.weights).all()
