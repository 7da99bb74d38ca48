"""Quality classifier co-trained on two views of a document: its text, and its page metadata."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomcast.llm.decontaminate import ALPHANUMERIC
from roomcast.llm.words import fresh, split_words, with_text_columns
from roomcast.session import new_run_dir
from roomcast.sources.sinks import run_path, write_table

# Hashed features; the first STATISTICS * LEVELS are levels of character statistics.
FEATURES = 1 << 18
LEVELS = 16
# Groups of signs whose share of a text is a feature.
SIGNS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()", b"!", b"|<>{}[]=_\\/", b"@#$%^&*~+", b"\n", bytes(range(128, 256))]
# Words also count by their first bytes, so that one stem's forms count together.
STEM = 5
STATISTICS = len(SIGNS) + 1

# At most so many labelled documents are drawn to fit the views on; all others take part without labels.
SAMPLE = 8000
# Features that a view weighs at most, and documents that a feature must occur in.
TELLING, LEAST_ROWS = 300, 4
ROUNDS = 3
SURE = 0.98
METADATA = ("lang", "source", "n_chars")
# Columns with each view's features.
VIEWS = ("words", "metadata")


def text_features(texts: pa.Array) -> pa.Array:
    """The distinct features of each text: its words, their stems, and levels of its character statistics."""
    words = split_words(texts, ALPHANUMERIC)
    coded = words.array().dictionary_encode()
    known, reserved = coded.dictionary.to_pylist(), STATISTICS * LEVELS
    own, stem = (np.fromiter(map(xxhash.xxh64_intdigest, part), np.uint64, len(known)) % np.uint64(FEATURES - reserved)
                 for part in (known, [w[:STEM] + b"-" for w in known]))
    order = coded.indices.to_numpy()
    pairs = np.unique(np.concatenate([words.text_of * FEATURES + part.astype(np.int64)[order] + reserved for part in (own, stem)]))
    owner, ids = pairs // FEATURES, pairs % FEATURES
    n = len(texts)
    distinct = np.bincount(owner, minlength=n)
    levels = [np.minimum(distinct / np.maximum(2 * words.counts, 1) * LEVELS, LEVELS - 1).astype(np.int64)]
    raw = np.frombuffer("".join(t or "" for t in texts.to_pylist()).encode(), dtype=np.uint8)
    size = np.maximum(np.diff(words.bounds), 1)
    for signs in SIGNS:
        among = np.zeros(256, dtype=bool)
        among[list(signs)] = True
        share = np.diff(np.concatenate([[0], np.cumsum(among[raw])])[words.bounds]) / size
        levels.append(np.where(share > 0, np.clip(np.log2(share + 1e-9) + LEVELS - 1, 1, LEVELS - 1), 0).astype(np.int64))
    stats = np.stack(levels, axis=1) + LEVELS * np.arange(STATISTICS)
    owner = np.concatenate([np.repeat(np.arange(n), STATISTICS), owner])
    ids = np.concatenate([stats.ravel(), ids])[np.argsort(owner, kind="stable")]
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(distinct + STATISTICS)]), pa.int32()),
                                    pa.array(ids, pa.int32()))


def metadata_features(columns: Sequence[str], types: dict[str, str]):
    """One hashed feature for each column's value; numbers count by their power of two."""
    parts = []
    for i, name in enumerate(columns):
        value = F.col(name)
        if types[name] not in ("string", "boolean"):
            value = F.floor(F.log2(F.abs(value.cast("double")) + 1))
        parts.append(F.pmod(F.xxhash64(F.lit(i), value.cast("string")), F.lit(FEATURES)).cast("int"))
    return F.array(*parts)


@dataclass
class Rows:
    """Feature ids of several documents, one after another; document i starts at at[i]."""

    ids: np.ndarray
    at: np.ndarray

    @classmethod
    def of(cls, lists: Sequence[Sequence[int]]) -> Rows:
        return cls(np.concatenate([np.asarray(x, dtype=np.int64) for x in lists] or [np.empty(0, np.int64)]),
                   np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64))

    def take(self, which: np.ndarray) -> Rows:
        return Rows.of([self.ids[self.at[i]:self.at[i + 1]] for i in which])

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Rows:
        return cls(np.asarray(lists.flatten()).astype(np.int64), np.concatenate([[0], np.cumsum(np.diff(np.asarray(lists.offsets)))]).astype(np.int64))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0.0], np.cumsum(weights[self.ids], dtype=np.float64)])[self.at])


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class View:
    """A logistic model over one view's features, with calibrated log odds."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def log_odds(self, rows: Rows) -> np.ndarray:
        return self.slope * rows.sums(self.weights) + self.offset


def _descend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adaptive gradient descent."""
    x, total = start.copy(), np.full(len(start), 1e-8)
    for _ in range(steps):
        g = gradient(x)
        total += g * g
        x -= rate * g / np.sqrt(total)
    return x


@dataclass
class Counts:
    """How many bad and good documents there are, and how many of each hold each feature."""

    rows: np.ndarray
    features: np.ndarray

    @classmethod
    def none(cls) -> Counts:
        return cls(np.zeros(2), np.zeros((2, FEATURES)))

    def add(self, rows: Rows, good: np.ndarray) -> None:
        """Count ``rows``, of which ``good`` is 1, 0, or -1 for those to leave out."""
        owner = np.repeat(good, np.diff(rows.at))
        for label in (0, 1):
            self.rows[label] += np.count_nonzero(good == label)
            self.features[label] += np.bincount(rows.ids[owner == label], minlength=FEATURES)


def telling_features(counts: Counts, most: int) -> np.ndarray:
    """The features whose share of good documents is least likely to be chance."""
    n = counts.features.sum(axis=0)
    share = np.clip(counts.rows[1] / max(counts.rows.sum(), 1), 1e-3, 1 - 1e-3)
    score = np.abs(counts.features[1] - n * share) / np.sqrt(np.maximum(n, 1) * share * (1 - share))
    best = np.argsort(-score * (n >= LEAST_ROWS), kind="stable")[:most]
    return best[n[best] >= LEAST_ROWS]


def fit_view(rows: Rows, good: np.ndarray, learnt: Counts) -> View:
    """Fit on four fifths of the labelled rows and calibrate on the rest.

    A feature's evidence is its log ratio of good to bad documents, among the labelled ones and
    those ``learnt`` from the other view.  The labelled rows give the weight of all such
    evidence, and how far single features depart from it.
    """
    held = np.arange(len(good)) % 5 == 0
    train, rest = rows.take(np.flatnonzero(~held)), rows.take(np.flatnonzero(held))
    y = good[~held].astype(np.float64)
    counts = Counts(learnt.rows.copy(), learnt.features.copy())
    counts.add(train, good[~held])
    used = telling_features(counts, TELLING)
    bad_share, good_share = (counts.features[:, used] + 0.5) / (counts.rows[:, None] + 1)
    ratio = np.log(good_share / bad_share)
    place = np.full(FEATURES, -1)
    place[used] = np.arange(len(used))
    ids, owner = place[train.ids], np.repeat(np.arange(len(y)), np.diff(train.at))
    ids, owner = ids[ids >= 0], owner[ids >= 0]

    def gradient(w):
        """w has one departure for each feature, then the common weight and the constant."""
        error = sigmoid(np.bincount(owner, weights=(ratio * (w[:-2] + w[-2]))[ids], minlength=len(y)) + w[-1]) - y
        of_feature = ratio * np.bincount(ids, weights=error[owner], minlength=len(used))
        return np.concatenate([of_feature + 0.1 * w[:-2], [of_feature.sum(), error.sum()]])

    w = _descend(gradient, np.zeros(len(used) + 2), 200, 0.3)
    weights = np.zeros(FEATURES)
    weights[used] = ratio * (w[:-2] + w[-2])
    x, y = rest.sums(weights) + w[-1], good[held].astype(np.float64)
    # Two pseudo-rows keep the slope finite when the view parts the rows without error.
    x, y = np.append(x, [x.max(initial=1), x.min(initial=-1)]), np.append(y, [0.5, 0.5])

    def calibrate(p):
        error = sigmoid(p[0] * x + p[1]) - y
        return np.array([(error * x).sum(), error.sum()])

    slope, offset = _descend(calibrate, np.array([1.0, 0.0]), 400, 0.1)
    slope = max(slope, 0.0)
    return View(weights, float(slope), float(slope * w[-1] + offset))


@dataclass
class Classifier:
    """Both views; their evidence adds up, with the prior, which both hold, counted once."""

    text: View
    metadata: View
    prior: float


def confident_counts(pool: DataFrame, views: Sequence[View], sure: float) -> list[Counts]:
    """For each view, counts of the documents in ``pool`` whose label the other view is sure of.

    Every task adds up its documents; at most two numbers a feature and view reach Spark's driver.
    """
    def count(batches):
        found = [Counts.none() for _ in views]
        for batch in batches:
            rows = [Rows.of_lists(batch.column(name)) for name in VIEWS]
            chance = [sigmoid(view.log_odds(r)) for view, r in zip(views, rows)]
            for counts, own, other in zip(found, rows, reversed(chance)):
                counts.add(own, np.where(other >= sure, 1, np.where(other <= 1 - sure, 0, -1)))
        for i, counts in enumerate(found):
            # The number of documents follows the features.
            numbers = np.concatenate([counts.features, counts.rows[:, None]], axis=1).astype(np.int64)
            ids = np.flatnonzero(numbers.any(axis=0))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), i)), pa.array(ids), *map(pa.array, numbers[:, ids])],
                                             names=["view", "id", "bad", "good"])

    summed = (pool.select(*VIEWS).mapInArrow(count, "view long, id long, bad long, good long")
              .groupBy("view", "id").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toArrow())
    view, ids, bad, good = (summed[c].to_numpy() for c in ("view", "id", "bad", "good"))
    out = []
    for i in range(len(views)):
        numbers = np.zeros((2, FEATURES + 1))
        numbers[:, ids[view == i]] = bad[view == i], good[view == i]
        out.append(Counts(numbers[:, -1], numbers[:, :-1]))
    return out


def _with_words(docs: DataFrame) -> DataFrame:
    """``docs`` with the features of their text in its place."""
    return with_text_columns(docs, "text", T.StructType([T.StructField("words", T.ArrayType(T.IntegerType()))]),
                             lambda texts: [text_features(texts)]).drop("text")


def train_classifier(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = METADATA, sample: int = SAMPLE,
                     rounds: int = ROUNDS, sure: float = SURE) -> Classifier:
    """Co-train on at most ``sample`` labelled documents and all others.

    ``labels`` has ``doc_id, quality, toxic``; a document is good if quality is 1 and toxic 0.
    The labelled documents are drawn by a hash of doc_id; of rows that share an id one counts.
    Labels without an id or value take no part.  In each round, what one view is sure of among all
    other documents, null ids and repeated rows included, becomes labels for the other view.
    Without any labels every document scores one half.
    """
    marked = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL")
              .groupBy("doc_id").agg(F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good")))
    run = new_run_dir(docs.sparkSession, "classifier")
    # The sample is bounded, so it can be broadcast.
    chosen = F.broadcast(write_table(marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample), run_path(run, "labels")))
    parts = docs.select("doc_id", "text", metadata_features(metadata, dict(docs.dtypes)).alias("metadata"))
    kept = (_with_words(parts.join(chosen, "doc_id")).groupBy("doc_id", "good")
            .agg(F.min(F.struct(*VIEWS)).alias("row")).orderBy("doc_id").select("good", "row.*").toArrow())
    good = np.array(kept["good"].to_pylist(), dtype=np.int64)
    if not len(good):
        return Classifier(View(np.zeros(FEATURES)), View(np.zeros(FEATURES)), 0.0)
    labelled = [Rows.of_lists(kept[name].combine_chunks()) for name in VIEWS]
    pool = write_table(_with_words(parts.join(chosen, "doc_id", "left_anti").drop("doc_id")), run_path(run, "features"))
    views = [fit_view(rows, good, Counts.none()) for rows in labelled]
    for _ in range(rounds):
        views = [fit_view(rows, good, learnt) for rows, learnt in zip(labelled, confident_counts(pool, views, sure))]
    share = (good.sum() + 1) / (len(good) + 2)
    return Classifier(*views, float(np.log(share / (1 - share))))


def score_documents(docs: DataFrame, classifier: Classifier, metadata: Sequence[str] = METADATA, name: str = "quality") -> DataFrame:
    """``docs`` with a struct column: chance of a good document by text, by metadata, and by both."""
    own, page = fresh(docs, "text_odds"), fresh(docs, "page_odds")

    def evidence(texts):
        return [pa.array(classifier.text.log_odds(Rows.of_lists(text_features(texts))))]

    weights = classifier.metadata.weights
    # At most TELLING features have a weight.
    table = F.create_map(F.lit(-1), F.lit(0.0), *[F.lit(x) for i in np.flatnonzero(weights) for x in (int(i), float(weights[i]))])
    total = F.aggregate(metadata_features(metadata, dict(docs.dtypes)), F.lit(0.0),
                        lambda s, i: s + F.coalesce(F.try_element_at(table, i), F.lit(0.0)))
    scored = with_text_columns(docs, "text", T.StructType([T.StructField(own, T.DoubleType())]), evidence)
    scored = scored.withColumn(page, classifier.metadata.slope * total + classifier.metadata.offset)

    def chance(log_odds):
        return 1 / (1 + F.exp(-log_odds))

    return scored.select(*docs.columns, F.struct(
        chance(F.col(own)).alias("text"), chance(F.col(page)).alias("metadata"),
        chance(F.col(own) + F.col(page) - classifier.prior).alias("score")).alias(name))


def keep_good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without those that a classifier co-trained on them and ``labels`` finds bad."""
    quality = fresh(docs, "quality")
    scored = score_documents(docs, train_classifier(docs, labels), name=quality)
    return scored.where(F.col(f"{quality}.score") >= least).select(*docs.columns)
