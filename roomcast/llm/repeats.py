"""Passages that repeat anywhere in a corpus, found by all of its word windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.llm.words import SPACED, Words, split_words
from roomcast.session import new_run_dir, ship_package
from roomcast.sources.sinks import run_path, write_table

# Neighbouring rows of a file whose windows are sent and answered together.
BLOCK_ROWS = 1024
# Buckets of windows for each shuffle partition.
BUCKETS = 4
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def window_hashes(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and 64-bit hash of every run of ``window`` words within a text."""
    coded = words.array().dictionary_encode()
    known = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    n = len(words)
    starts = np.arange(max(n - window + 1, 0))
    text_of = words.text_of
    starts = starts[text_of[starts] == text_of[starts + window - 1]]
    # Sums of word hash times a power of FACTOR, brought to one power for every start.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(known[coded.indices.to_numpy()] * _powers(int(FACTOR), n), dtype=np.uint64)])
    back = _powers(pow(int(FACTOR), -1, 1 << 64), n + 1)
    found = (sums[starts + window] - sums[starts]) * back[starts]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return starts, found ^ (found >> np.uint64(32))


def _cuts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket, an equal range of hashes, starts in sorted keys."""
    edges = [(i << 64) // buckets for i in range(1, buckets)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(edges, dtype=np.uint64)), [len(keys)]])


def _located(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with each row's file and place in it; rows that aren't from files are written first."""
    def place(df):
        return df.select("doc_id", "text", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return place(docs)
    except AnalysisException:
        return place(write_table(docs.select("doc_id", "text"), run_path(new_run_dir(docs.sparkSession, "repeats"), "documents")))


def remove_repeats(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each document without the words that repeated windows cover.

    ``docs`` has ``doc_id, text`` (null: no words).  A window is ``window`` consecutive words; it
    is repeated if the same words also start elsewhere, in any document, this one included.  kept
    joins the other words by single spaces.

    Rows of a file form blocks.  A block sends the 64-bit hash of each distinct window once,
    cut into buckets; a bucket answers with one bit a hash.  So a passage in every
    document costs no task more than one entry a block.
    """
    spark = docs.sparkSession
    ship_package(spark)
    buckets = BUCKETS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = _located(docs).withColumn("block", F.floor(F.col("row") / BLOCK_ROWS))

    def ask(batches):
        for batch in batches:
            file, block, row = (batch.column(c).to_numpy() for c in ("file", "block", "row"))
            cuts = (np.flatnonzero((np.diff(file) != 0) | (np.diff(row) != 1) | (np.diff(block) != 0)) + 1).tolist()
            for a, b in zip([0, *cuts], [*cuts, len(row)]):
                if a == b:
                    continue
                keys, times = np.unique(window_hashes(split_words(batch.column("text")[a:b], SPACED), window)[1], return_counts=True)
                at = _cuts(keys, buckets)
                used = np.flatnonzero(np.diff(at))
                n = len(used)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, file[a])), pa.array(np.full(n, block[a])), pa.array(np.full(n, row[a])), pa.array(np.full(n, b - a)),
                    pa.array(used), pa.array([keys[at[i]:at[i + 1]].tobytes() for i in used], pa.binary()),
                    pa.array([np.packbits(times[at[i]:at[i + 1]] > 1).tobytes() for i in used], pa.binary())],
                    names=["file", "block", "first", "n", "bucket", "hashes", "often"])

    def answer(batches):
        batches = [b for b in batches if len(b)]
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        hashes = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in table["hashes"]]
        often = [np.unpackbits(np.frombuffer(x.as_buffer(), dtype=np.uint8), count=len(h)) for x, h in zip(table["often"], hashes)]
        _, which = np.unique(np.concatenate(hashes), return_inverse=True)
        total = np.bincount(which, weights=1 + np.concatenate(often))
        repeated = np.split(total[which] > 1, np.cumsum([len(h) for h in hashes])[:-1])
        yield from (table.select(["file", "block", "first", "n", "bucket"])
                    .append_column("often", pa.array([np.packbits(x).tobytes() for x in repeated], pa.binary())).to_batches())

    place = "file long, block long, first long, n long, bucket long"
    asked = rows.select("file", "block", "row", "text").mapInArrow(ask, f"{place}, hashes binary, often binary")
    answers = asked.repartition("bucket").mapInArrow(answer, f"{place}, often binary")

    def cut(texts, replies):
        texts = texts.sort_by("row")
        replies = replies.sort_by([("first", "ascending"), ("bucket", "ascending")]).to_pydict()
        row = texts["row"].to_numpy()
        words = split_words(texts["text"].combine_chunks(), SPACED)
        cover = np.zeros(len(words) + 1, dtype=np.int64)
        for first, n in sorted(set(zip(replies["first"], replies["n"]))):
            # Rows may be missing between pieces, not within one.
            a = int(np.searchsorted(row, first))
            starts, found = window_hashes(split_words(texts["text"].slice(a, n).combine_chunks(), SPACED), window)
            keys, which = np.unique(found, return_inverse=True)
            size = np.diff(_cuts(keys, buckets))
            bits = [np.unpackbits(np.frombuffer(o, dtype=np.uint8), count=size[i])
                    for f, i, o in zip(replies["first"], replies["bucket"], replies["often"]) if f == first]
            starts = starts[np.concatenate(bits)[which] > 0] + words.first[a]
            np.add.at(cover, starts, 1)
            np.add.at(cover, starts + window, -1)
        gone = np.cumsum(cover[:-1]) > 0
        blob, at = words.joined()
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
        kept = []
        for a, b, lost in zip(words.first.tolist(), words.first[1:].tolist(), removed.tolist()):
            # Without removed words the text stays in one piece.
            keep = np.flatnonzero(~gone[a:b]) + a if lost else None
            kept.append(blob[at[a]:at[b]][:-1] if keep is None else b" ".join(blob[at[i]:at[i + 1] - 1] for i in keep))
        return pa.table({"doc_id": texts["doc_id"], "n_words": pa.array(words.counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                         "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (rows.groupBy("file", "block").cogroup(answers.groupBy("file", "block"))
            .applyInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept string"))
