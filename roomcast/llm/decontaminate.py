"""Benchmark passages in documents, found with a set of normalised word windows."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomcast.llm.words import Alphabet, fresh, split_words, with_text_columns
from roomcast.session import new_run_dir
from roomcast.sources.sinks import run_path, write_table

# Digits, letters and all bytes of other scripts make words; A-Z count as a-z.
ALPHANUMERIC = Alphabet(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Benchmark text whose windows are broadcast at a time; larger benchmarks take several passes.
BLOCK_BYTES = 4 << 20

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("runs", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


@dataclass
class WindowSet:
    """Benchmark windows as word numbers: items by window, for each window length."""

    vocabulary: pa.Array
    by_length: dict[int, dict[bytes, set[str]]] = field(default_factory=dict)


def window_set(items: list[tuple[str | None, str | None]], window: int) -> WindowSet:
    """All windows of the items; an item with fewer words is one window, one without is none."""
    words = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
    coded = words.array().dictionary_encode()
    out = WindowSet(coded.dictionary)
    ids = coded.indices.to_numpy().astype(np.int32)
    for (item, _), a, b in zip(items, words.first.tolist(), words.first[1:].tolist()):
        length = min(window, b - a)
        table = out.by_length.setdefault(length, {}) if length else {}
        for i in range(a, b - length + 1 if length else a):
            table.setdefault(ids[i:i + length].tobytes(), set()).update([item] if item is not None else [])
    return out


def _find(texts: pa.Array, known: WindowSet) -> list[pa.Array]:
    words = split_words(texts, ALPHANUMERIC)
    ids = pc.fill_null(pc.index_in(words.array(), value_set=known.vocabulary), -1).to_numpy().astype(np.int32)
    text_of, raw = words.text_of, ids.tobytes()
    strange = np.concatenate([[0], np.cumsum(ids < 0)])
    cover = np.zeros(len(ids) + 1, dtype=np.int64)
    items: list[set[str]] = [set() for _ in range(len(texts))]
    for length, table in known.by_length.items():
        if length > len(ids):
            continue
        # Only windows of benchmark words alone, within one text, can be in the set.
        starts = np.flatnonzero(strange[length:] == strange[:len(strange) - length])
        starts = starts[text_of[starts] == text_of[starts + length - 1]]
        for i in starts.tolist():
            hit = table.get(raw[4 * i:4 * (i + length)])
            if hit is not None:
                cover[i] += 1
                cover[i + length] -= 1
                items[text_of[i]] |= hit
    hit = np.cumsum(cover[:-1]) > 0
    edge = np.concatenate([[True], text_of[1:] != text_of[:-1]]) if len(ids) else hit
    begins = np.flatnonzero(hit & (edge | ~np.concatenate([[False], hit[:-1]])))
    ends = np.flatnonzero(hit & (np.concatenate([edge[1:], [True]]) | ~np.concatenate([hit[1:], [False]]))) + 1
    base = words.first[text_of[begins]]
    runs = pa.StructArray.from_arrays([pa.array(begins - base, pa.int64()), pa.array(ends - base, pa.int64())],
                                      names=["start", "end"])
    at = pa.array(np.searchsorted(begins, words.first), pa.int32())
    return [pa.array(words.counts, pa.int64()), pa.ListArray.from_arrays(at, runs),
            pa.array([sorted(x) for x in items], pa.list_(pa.string()))]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13, text: str = "text",
                   name: str = "hits") -> DataFrame:
    """``docs`` with a struct column: n_words, n_hit, runs of hit words, and items found.

    A word is hit if it lies in an occurrence of any window of ``benchmark``
    (``item_id, text``); runs are word positions, end exclusive, in order and
    apart.  items holds the distinct item_ids as sorted strings; windows of items
    without an id count as hits but name no item.  A null text has no words.  Repeated items count once.
    A benchmark beyond BLOCK_BYTES is taken in blocks, each in a pass of its own that writes what it
    finds, so that no task and no pass holds more than one block's windows.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    words, runs, named = (fresh(docs, f.name) for f in FOUND)
    schema = T.StructType([T.StructField(n, f.dataType) for n, f in zip((words, runs, named), FOUND)])

    def scan(texts: DataFrame, part: DataFrame) -> DataFrame:
        known = window_set([tuple(r) for r in part.collect()], window)
        return with_text_columns(texts, text, schema, lambda t: _find(t, known))

    if blocks == 1:
        out = scan(docs, items)
    else:
        # Equal texts have the same hits, so a text's digest finds them again.
        same, run = fresh(docs, "same"), new_run_dir(docs.sparkSession, "benchmark")
        keyed = docs.withColumn(same, F.unhex(F.sha2(F.col(text), 256)))
        found = [write_table(scan(keyed.select(same, text), items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i))
                             .where(F.size(runs) > 0).select(same, runs, named).dropDuplicates([same]), run_path(run, f"block-{i}"))
                 for i in range(blocks)]
        hits = reduce(DataFrame.unionByName, found).groupBy(same).agg(*[F.flatten(F.collect_list(c)).alias(c) for c in (runs, named)])
        out = (keyed.join(hits, same, "left").withColumn(words, F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"))
               .withColumns({c: F.coalesce(c, F.array().cast(schema[c].dataType)) for c in (runs, named)}))
    merged = F.aggregate(F.array_sort(runs), F.expr("array_repeat(struct(0L AS start, 0L AS end), 0)"), _merge)
    found_all = F.struct(F.col(words).alias("n_words"), merged.alias("runs"), F.array_sort(F.array_distinct(named)).alias("items"))
    return (out.select(*[F.col(c) for c in docs.columns], found_all.alias(name))
            .withColumn(name, F.col(name).withField("n_hit", F.aggregate(
                F.col(f"{name}.runs"), F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]))))


def _merge(done, run):
    """Append a run, or lengthen the last one if the two touch."""
    last = F.try_element_at(done, F.lit(-1))
    touches = F.coalesce(last["end"] >= run["start"], F.lit(False))
    longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"))
    return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
        F.concat(done, F.array(run)))


def is_contaminated(hits: str, share: int = 20):
    """At least one word in ``share`` is a benchmark's."""
    return (F.col(f"{hits}.n_hit") > 0) & (share * F.col(f"{hits}.n_hit") >= F.col(f"{hits}.n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, text: str = "text") -> DataFrame:
    """``docs`` without those of which a benchmark makes up a twentieth or more."""
    hits = fresh(docs, "hits")
    return benchmark_hits(docs, benchmark, window, text, hits).where(~is_contaminated(hits)).select(*docs.columns)
