"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomcast.llm.graph import components, spanning_stars
from roomcast.llm.words import SPACED_LOWER, fresh, split_words, with_text_columns
from roomcast.session import new_run_dir, ship_package
from roomcast.sources.sinks import run_path, write_table

BITS = 64
HASH_SEED = 42
# A bucket with more fingerprints than this is compared block by block.
BLOCK = 1024
# Links held at a time before they are reduced to spanning stars.
HELD_LINKS = 1 << 20


def simhash(texts: pa.Array, shingle: int) -> np.ndarray:
    """The 64-bit fingerprint of each text, as signed longs.

    A bit is set if more than half of the text's word shingles, repeats
    included, have it set in their XXH64.  A text with fewer words has them all
    as its one shingle; a text without words (or null) has fingerprint zero.
    """
    words = split_words(texts, SPACED_LOWER)
    blob, at = words.joined()
    n = np.where(words.counts >= shingle, words.counts - shingle + 1, np.minimum(words.counts, 1))
    owner = np.repeat(np.arange(len(n)), n)
    starts = np.cumsum(n) - n
    a = words.first[owner] + np.arange(len(owner)) - starts[owner]
    b = np.minimum(a + shingle, words.first[owner + 1])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(blob[i:j], HASH_SEED) for i, j in zip(at[a].tolist(), (at[b] - 1).tolist())),
                         dtype="<u8", count=len(owner))
    out = np.zeros(len(n), dtype="<u8")
    if len(owner):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        has = n > 0
        ones = np.add.reduceat(bits, starts[has], axis=0, dtype=np.int64)
        out[has] = np.packbits(2 * ones > n[has, None], axis=1, bitorder="little").view("<u8").ravel()
    return out.view("<i8")


def fingerprints(docs: DataFrame, shingle: int, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of each whole text in a long column."""
    return with_text_columns(docs, text, T.StructType([T.StructField(name, T.LongType())]),
                             lambda texts: [pa.array(simhash(texts, shingle))])


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """Lowest bit and width of max_bits + 1 nearly equal segments of a fingerprint."""
    cuts = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _chain_masks(max_bits: int) -> np.ndarray:
    """Masks of the chain of 1, 2, ... segments on the ring from each segment."""
    parts = [((1 << width) - 1) << low for low, width in _segments(max_bits)]
    return np.array([[sum(parts[(i + j) % len(parts)] for j in range(length + 1))
                      for length in range(len(parts))] for i in range(len(parts))], dtype=np.uint64)


def _bucket_keys(fp: str, max_bits: int):
    """Keys that two fingerprints share if a chain between them keeps its budget.

    With max_bits + 1 segments on a ring, two fingerprints at most max_bits
    apart have a segment from which every chain of k segments differs in at
    most k * max_bits / (max_bits + 1) bits: none in the first segment, at most
    one in the first two.  So the first segment and one half of the second agree.
    """
    parts = _segments(max_bits)

    def bits(low, width):
        return F.shiftrightunsigned(fp, low).bitwiseAND(F.lit((1 << width) - 1))

    keys = []
    for i, (low, width) in enumerate(parts):
        after, room = parts[(i + 1) % len(parts)]
        half = room // 2
        for h, (begin, length) in enumerate(((after, half), (after + half, room - half))):
            place = F.lit((2 * i + h) << 56)
            keys.append(place + F.shiftleft(bits(low, width), length) + bits(begin, length))
    return F.explode(F.array(*keys))


def _chain_links(fps: np.ndarray, group: np.ndarray, start: np.ndarray, max_bits: int):
    """Spanning links of the fingerprints at most max_bits apart within each group.

    Rows of a group are adjacent; start is the segment where its chains begin.
    Pairs are dropped at the first chain over its budget, before all bits count.
    """
    masks = _chain_masks(max_bits)
    budget = [(k + 1) * max_bits // (max_bits + 1) for k in range(max_bits + 1)]
    left, right, held = [], [], 0
    rows = np.arange(len(fps))
    for apart in range(1, len(fps)):
        rows = rows[rows + apart < len(fps)]
        rows = rows[group[rows] == group[rows + apart]]
        if not len(rows):
            break
        pairs = rows
        for k in range(1, max_bits + 1):
            differ = (fps[pairs] ^ fps[pairs + apart]) & masks[start[pairs], k]
            pairs = pairs[np.bitwise_count(differ) <= budget[k]]
        left.append(fps[pairs])
        right.append(fps[pairs + apart])
        held += len(pairs)
        if held > HELD_LINKS:
            a, b = spanning_stars(np.concatenate(left), np.concatenate(right))
            left, right, held = [a], [b], len(a)
    if not held:
        return fps[:0], fps[:0]
    return spanning_stars(np.concatenate(left), np.concatenate(right))


def near_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that join all distinct fingerprints at most ``max_bits`` apart.

    ``fps`` has one long column of distinct fingerprints.  Not every close pair is
    returned, but the links connect exactly the fingerprints that chains of
    close pairs connect.  Buckets over BLOCK fingerprints are dealt out as pairs
    of blocks, so no task holds a whole bucket.
    """
    if not 1 <= max_bits <= 7:
        raise ValueError("max_bits must be from 1 to 7")
    ship_package(fps.sparkSession)
    fp = fps.columns[0]
    keyed = fps.select(_bucket_keys(fp, max_bits).alias("key"), F.col(fp).alias("fp"))
    large = (keyed.groupBy("key").count().where(F.col("count") > BLOCK)
             .select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    mine = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    dealt = (keyed.join(large, "key", "left")
             .select("key", "fp", mine.alias("mine"),
                     F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0)))
                               .otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))).alias("other"))
             .groupBy("key", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))
             .agg(F.collect_list("fp").alias("fps"))
             .where(F.size("fps") > 1).select("key", "fps"))

    def link(batches):
        for batch in batches:
            lists = batch.column("fps")
            values = lists.flatten().to_numpy().view(np.uint64)
            sizes = np.diff(np.asarray(lists.offsets))
            group = np.repeat(np.arange(len(sizes)), sizes)
            start = (batch.column("key").to_numpy() >> 57)[group]
            a, b = _chain_links(values, group, start, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return dealt.mapInArrow(link, "a long, b long")


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint, first`` of all distinct fingerprints of ``doc_id, fingerprint`` rows.

    first holds the doc_id and fingerprint of the group's row with the smallest doc_id.
    """
    absent = F.col("doc_id").isNull().alias("absent")
    distinct = prints.groupBy("fingerprint").agg(F.min(F.struct(absent, "doc_id")).alias("own"))
    roots = components(near_links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = rooted.groupBy("root").agg(F.min(F.struct("own.absent", "own.doc_id", "fingerprint")).alias("first"))
    return rooted.join(first, "root").select("fingerprint", "first")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents belong together if a chain of fingerprints links them, each at
    most ``max_bits`` from the next.  component_id is the group's smallest
    doc_id (null if it has none).  Repeated rows give repeated results, and an
    empty table gives none.
    """
    run = new_run_dir(docs.sparkSession, "simhash")
    prints = fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle)
    prints = write_table(prints.select("doc_id", "fingerprint"), run_path(run, "fingerprints"))
    return prints.join(_groups(prints, max_bits), "fingerprint").select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4,
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest doc_id.

    In a group without any doc_id the row with the smallest fingerprint stays.
    Of repeated rows one stays.
    """
    mark = fresh(docs, "fingerprint")
    run = new_run_dir(docs.sparkSession, "simhash")
    marked = write_table(fingerprints(docs, shingle, text, mark), run_path(run, "documents"))
    prints = marked.select(F.col(doc_id).alias("doc_id"), F.col(mark).alias("fingerprint"))
    first = _groups(prints, max_bits).where("fingerprint = first.fingerprint").select("first.*")
    kept = marked.alias("d").join(first.alias("f"), F.col(f"d.{mark}") == F.col("f.fingerprint"))
    return (kept.where(F.col(f"d.{doc_id}").eqNullSafe(F.col("f.doc_id"))).select("d.*")
            .dropDuplicates([doc_id, mark]).select(*docs.columns))
