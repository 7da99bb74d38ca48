"""Spelling variants: rare words beside much more frequent ones that differ by one letter."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.llm.fm_index import WordIndex
from roomcast.session import new_run_dir, ship_package
from roomcast.sources.sinks import run_path, write_table

LETTERS = r"[A-Za-zÀ-ÿ]+"
# Words of one index.  Where more words share a half, several indexes hold them.
INDEXED = 30_000
FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())])


def count_words(texts: DataFrame, text: str = "text", letters: str = LETTERS) -> DataFrame:
    """``word, n``: how often each run of letters occurs in all whole texts, with A-Z lower-cased."""
    lower = F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)
    return (texts.select(F.explode(F.regexp_extract_all(lower, F.lit(letters), F.lit(0))).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")))


def _halves(words: DataFrame) -> DataFrame:
    """Each word under its first and last half: ``side, half, shared, word, n``.

    Two words that differ by one letter, the shorter one of m letters, share their first or last m // 2.
    As a word's partner may be shorter by one, words of even length come under two lengths.
    """
    size = F.char_length("word")
    sizes = F.array_distinct(F.array(F.floor((size - 1) / 2), F.floor(size / 2))).cast("array<int>")
    return (words.withColumn("half", F.explode(sizes)).where("half > 0")
            .withColumn("side", F.explode(F.array(F.lit("first"), F.lit("last"))))
            .withColumn("shared", F.when(F.col("side") == "first", F.substr("word", F.lit(1), F.col("half")))
                        .otherwise(F.right("word", F.col("half")))))


def _search(table: pa.Table) -> pa.Table:
    """Near words of every word of one shard, summed up."""
    if len(table) == 1:
        return FOUND.empty_table()
    table = table.take(pc.sort_indices(table["word"].combine_chunks().cast(pa.binary())))
    half, last = table["half"][0].as_py(), table["side"][0].as_py() == "last"
    words = table["word"].combine_chunks()
    sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), dtype="<u4")
    codes = np.unique(letters, return_inverse=True)[1] + 1
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    ends = codes
    if not last:
        # Reversed words, so that the first halves come last.
        ends = codes[np.repeat(offsets[:-1] + offsets[1:], sizes) - 1 - np.arange(len(codes))]
    held = np.flatnonzero(table["indexed"].to_numpy())
    starts = np.concatenate([[0], np.cumsum(sizes[held])])
    index = WordIndex(ends[np.repeat(offsets[held] - starts[:-1], sizes[held]) + np.arange(starts[-1])], starts)
    word, near = index.one_error(ends, offsets, half)
    near = held[near]
    kept = np.minimum(sizes[word], sizes[near]) // 2 == half
    word, near = word[kept], near[kept]
    if last:
        # Words that share their first half too are found there.
        same = np.ones(len(word), dtype=bool)
        for i in range(half):
            same &= codes[offsets[word] + i] == codes[offsets[near] + i]
        word, near = word[~same], near[~same]
    n = table["n"].to_numpy()
    order = np.lexsort((near, -n[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(word) else word
    return pa.table({"word": words.take(pa.array(word[first])), "n_near": pa.array(np.diff(np.append(first, len(word)))),
                     "near": words.take(pa.array(near[first])), "near_n": pa.array(n[near[first]])})


def near_words(words: DataFrame, run: str, indexed: int = INDEXED) -> DataFrame:
    """``word, n_near, near, near_n``: how many words differ from each by one letter, and the most frequent of them.

    ``words`` has distinct ``word`` and ``n``.  A letter may be inserted, deleted or replaced.  Words
    meet only where they share a half, in shards of about ``indexed`` words with an index each;
    words without a near one are left out.
    """
    ship_package(words.sparkSession)
    halves = write_table(_halves(words), run_path(run, "halves"))
    kind = ["side", "half"]
    shards = halves.groupBy(*kind).agg(F.ceil(F.count("*") / indexed).alias("shards"))
    crowded = (halves.groupBy(*kind, "shared").agg(F.ceil(F.count("*") / indexed).alias("parts"))
               .where("parts > 1"))
    # The index of a crowded half is dealt over several shards; all its words are looked up in each.
    placed = (halves.join(shards, kind).join(crowded, [*kind, "shared"], "left").fillna(1, ["parts"])
              .withColumn("home", F.pmod(F.xxhash64("word"), F.col("parts")))
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .select(*kind, F.pmod(F.xxhash64("shared") % F.col("shards") + F.col("part"), F.col("shards")).alias("shard"),
                      "word", "n", (F.col("part") == F.col("home")).alias("indexed")))
    found = placed.groupBy(*kind, "shard").applyInArrow(_search, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n")))


def _roots(forms: DataFrame, run: str) -> DataFrame:
    """``word, root`` from ``word, form``: the last word that the forms lead to.

    Every step doubles how far it looks, and each form is more frequent than its word by a fixed
    factor, so a few steps do.
    """
    roots = write_table(forms.select("word", F.col("form").alias("root")), run_path(run, "roots-0"))
    step = 0
    while True:
        step += 1
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = write_table(roots.select("word", "root").join(further, "root", "left")
                            .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
                            run_path(run, f"roots-{step}"))
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")


def spelling_variants(texts: DataFrame, text: str = "text", min_letters: int = 5, min_count: int = 3,
                      ratio: float = 2.0, indexed: int = INDEXED) -> DataFrame:
    """One row per frequent enough word of the texts: ``word, form, root, n, n_near, form_n``.

    Words are runs of letters with A-Z lower-cased, of at least ``min_letters`` letters and
    ``min_count`` occurrences n in all whole texts (null: none; repeated rows count each
    time).  n_near counts the words that differ by exactly one inserted, deleted or replaced
    letter.  form is the most frequent of them (ties: smallest in code-point order) if it has at
    least ``ratio`` times the occurrences, which must be more than one; else null, as is its form_n.  root is
    where the forms lead in the end, or the word itself.  Other columns are ignored, and an empty table gives no rows.
    Very long texts are read whole, row by row.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms might lead in circles")
    run = new_run_dir(texts.sparkSession, "spelling")
    words = write_table(count_words(texts, text).where((F.char_length("word") >= min_letters) & (F.col("n") >= min_count)),
                        run_path(run, "words"))
    formed = F.col("near_n") >= F.col("n") * ratio
    near = write_table(words.join(near_words(words, run, indexed), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("near")).alias("form"),
        F.when(formed, F.col("near_n")).alias("form_n")), run_path(run, "near"))
    roots = _roots(near.where("form IS NOT NULL"), run)
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
