"""Token ids of documents, kept in Huffman-coded block files."""

from __future__ import annotations

import json
import os
import string
from itertools import repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roomcast.llm.huffman import Code, code_lengths, pack, unpack
from roomcast.llm.merges import BYTE_SIGNS, WORD_END, Merges
from roomcast.llm.words import SPACED, split_words, text_slices
from roomcast.session import new_run_dir, ship_package
from roomcast.sources.sinks import run_path

CODE_BITS = 18
BLOCK_TOKENS = 1 << 16
# Words whose ids a Python worker keeps between batches.
CACHED_WORDS = 500_000
# Words encoded at a time, as the tokenizer keeps much besides their ids.
ENCODED_WORDS = 20_000
# Tokenizers that lower-case and have this split pattern cut words of plain signs into runs of letters,
# single digits, and runs of other signs; such pieces can be merged alone.
SPLIT = json.dumps(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Bytes of plain signs: ASCII but for ' and <, and the letters from U+00C0 to U+00FF, which start with C3 in UTF-8.
LATIN = [0xC3, *(b for b in range(0x80, 0xC0) if b not in (0x97, 0xB7))]
LETTER, DIGIT, PLAIN_SIGNS = (np.isin(np.arange(256), signs) for signs in (
    [*string.ascii_letters.encode(), *LATIN], list(string.digits.encode()), [*LATIN, *(b for b in range(33, 127) if chr(b) not in "'<")]))
# More blocks than this get their offsets by a shuffled join instead of a broadcast one.
BROADCAST_BLOCKS = 200_000

_CACHE: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    Right for tokenizers whose pieces never span white space, as their split
    pattern and normaliser treat each word alike wherever it stands.  The ids of
    known words lie one after another in ``flat``, those of word i from at[i] to at[i + 1].
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, int] = {}
        self.flat, self.at = np.empty(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)
        parts = json.loads(self.tokenizer.to_str())
        self.splits_plainly = SPLIT in json.dumps(parts["pre_tokenizer"]) and "Lowercase" in json.dumps(parts["normalizer"])
        self.merges = Merges(parts["model"]) if self.splits_plainly and parts["model"].get("end_of_word_suffix") == WORD_END else None
        if self.merges:
            # In plain words, the bytes of capital letters lie 32 before those of small ones.
            lower = [b + 32 if 65 <= b <= 90 or 0x80 <= b <= 0x9E else b for b in range(256)]
            self.signs, self.last_signs = (np.array([ids.get(BYTE_SIGNS[b], -1) for b in lower]) for ids in (self.merges.inner, self.merges.last))

    def _plain_ids(self, data: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of plain signs, and each id's word, from all their bytes and those bytes' words."""
        letter = LETTER[data]
        cut = np.ones(len(data) + 1, dtype=bool)
        cut[1:-1] = (word[1:] != word[:-1]) | (letter[1:] != letter[:-1]) | DIGIT[data[1:]] | DIGIT[data[:-1]]
        signs = np.where(cut[1:], self.last_signs[data], self.signs[data])
        ids, piece = self.merges.merge(signs, np.cumsum(cut[:-1]) - 1)
        return ids, word[cut[:-1]][piece]

    def _ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all the words, and how many each has."""
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        plain = np.full(len(words), self.merges is not None)
        plain[word[~PLAIN_SIGNS[data]]] = False
        found = []
        if plain.any():
            kept = plain[word]
            found.append(self._plain_ids(data[kept], word[kept]))
        others = np.flatnonzero(~plain)
        for a in range(0, len(others), ENCODED_WORDS):
            part = others[a:a + ENCODED_WORDS]
            texts = [words[i].decode() for i in part.tolist()]
            coded = self.tokenizer.encode("\n".join(texts), add_special_tokens=False)
            begins = np.fromiter(map(itemgetter(0), coded.offsets), dtype=np.int64, count=len(coded.ids))
            ends = np.cumsum([len(t) + 1 for t in texts])
            found.append((np.array(coded.ids, dtype=np.int64), part[np.searchsorted(ends, begins, side="right")]))
        if not found:
            return np.empty(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
        ids, word = (np.concatenate(x) for x in zip(*found))
        return ids[np.argsort(word, kind="stable")].astype(np.uint32), np.bincount(word, minlength=len(words))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids one text after another, each with ``end_id`` at its end, and where each text starts."""
        words = split_words(texts, SPACED)
        coded = words.array().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        place = np.fromiter(map(self.known.get, distinct, repeat(-1)), dtype=np.int64, count=len(distinct))
        new = np.flatnonzero(place < 0)
        fresh = [distinct[i] for i in new.tolist()]
        ids, sizes = self._ids(fresh)
        place[new] = len(self.known) + np.arange(len(new))
        flat = np.concatenate([self.flat, ids, np.array([end_id], dtype=np.uint32)])
        at = np.concatenate([self.at, self.at[-1] + np.cumsum(sizes), [len(flat)]])
        kept = min(len(new), CACHED_WORDS - len(self.known))
        self.known.update(zip(fresh[:kept], range(len(self.known), len(self.known) + kept)))
        self.at = at[:len(self.known) + 1]
        self.flat = flat[:self.at[-1]]
        order = np.insert(place[coded.indices.to_numpy()], words.first[1:], len(at) - 2)
        n = np.diff(at)[order]
        ends = np.cumsum(n)
        ids = flat[np.repeat(at[order] - ends + n, n) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.concatenate([[0], ends[words.first[1:] + np.arange(len(texts))]])


def _encoder(path: str) -> WordEncoder:
    if path not in _CACHE:
        _CACHE[path] = WordEncoder(path)
    return _CACHE[path]


def _tokenised(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """``part, at, doc_id, ids`` in ascending doc_id order: by part, then by at."""
    ship_package(docs.sparkSession)
    tie = F.xxhash64("text")
    ordered = docs.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)

    def encode(batches):
        part, at = TaskContext.get().partitionId(), 0
        encoder = _encoder(path)
        for batch in text_slices(batches, "text", 4 << 20):
            ids, starts = encoder.encode(batch.column("text"), end_id)
            blob = pa.py_buffer(ids.astype("<u4").tobytes())
            column = pa.Array.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(4 * starts), blob])
            n = len(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, part)), pa.array(np.arange(at, at + n)), batch.column("doc_id"),
                 column.cast(pa.binary())], names=["part", "at", "doc_id", "ids"])
            at += n

    return ordered.mapInArrow(encode, "part long, at long, doc_id long, ids binary")


def _counts(ids: DataFrame) -> dict[int, int]:
    """How often each id occurs; as many entries as the vocabulary has at most."""
    def count(batches):
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for blob in batch.column("ids"):
                new = np.bincount(np.frombuffer(blob.as_buffer(), dtype="<u4"))
                if len(new) > len(total):
                    total, new = new, total
                total[:len(new)] += new
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    rows = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    return {r.id: r.n for r in rows}


BLOCK = pa.schema([
    ("part", pa.int64()), ("at", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
    ("checkpoints", pa.list_(pa.int32())), ("bits", pa.binary())])


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode every whole text (null: empty) and write the ids under ``path``.

    ``docs`` has a long ``doc_id`` and ``text``.  Two tables result: ``code`` with the
    code length of each id, and ``blocks`` with independent blocks of documents.  A
    block holds its documents' ids and token counts, one bit stream, and a bit offset
    for every few tokens from which decoding can start.  Blocks by ``part``, then ``at``,
    hold the documents in ascending doc_id order (null first).
    """
    spark = docs.sparkSession
    plain = run_path(new_run_dir(spark, "tokens"), "ids")
    _tokenised(docs.select(F.col("doc_id").cast("long"), "text"), tokenizer, end_id).write.option("compression", "zstd").parquet(plain)
    ids = spark.read.parquet(plain)
    counts = _counts(ids)
    histogram = np.zeros(max(counts, default=0) + 1, dtype=np.int64)
    for i, n in counts.items():
        histogram[i] = n
    code = Code(code_lengths(histogram, CODE_BITS))
    lengths = [(int(i), int(code.lengths[i])) for i in np.flatnonzero(code.lengths)]
    spark.createDataFrame(lengths, "id long, length int").coalesce(1).write.parquet(run_path(path, "code"))

    def blocks(batches):
        codes = code.codes()
        for batch in batches:
            blobs, parts = batch.column("ids"), batch.column("part").to_numpy()
            sizes = pc.binary_length(blobs).to_numpy().astype(np.int64) // 4
            full = np.diff(np.cumsum(sizes) // BLOCK_TOKENS) > 0
            cuts = (np.flatnonzero(full | (np.diff(parts) != 0)) + 1).tolist()
            for a, b in zip([0, *cuts], [*cuts, len(sizes)]):
                tokens = np.frombuffer(b"".join(blobs[a:b].to_pylist()), dtype="<u4")
                bits, at = pack(tokens, codes, code.lengths)
                row = [parts[a], batch.column("at")[a].as_py(), batch.column("doc_id")[a:b].to_pylist(), sizes[a:b], at, bits]
                yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, BLOCK)], schema=BLOCK)

    # Rows of a file keep their order, so every batch is a run of documents in order.
    (ids.mapInArrow(blocks, from_arrow_schema(BLOCK))
     .write.option("compression", "none").parquet(run_path(path, "blocks")))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids``: each document's ids as little-endian unsigned 32-bit integers.

    start counts the ids of all documents before it.
    """
    ship_package(spark)
    blocks = spark.read.parquet(run_path(path, "blocks"))
    lengths = np.zeros(1, dtype=np.uint8)
    for row in spark.read.parquet(run_path(path, "code")).collect():
        if row.id >= len(lengths):
            lengths = np.concatenate([lengths, np.zeros(row.id + 1, dtype=np.uint8)])
        lengths[row.id] = row.length
    code = Code(lengths)
    n = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    sizes = blocks.select("part", "at", n.alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = F.sum("n").over(Window.partitionBy("part").orderBy("at")) - F.col("n")
    starts = (sizes.withColumn("inside", inside).join(parts, "part")
              .select("part", "at", (F.col("before") + F.col("inside")).alias("start")))
    small = blocks.count() <= BROADCAST_BLOCKS
    placed = blocks.join(F.broadcast(starts) if small else starts, ["part", "at"])

    def decode(batches):
        table = code.table()
        for batch in batches:
            for row in batch.to_pylist():
                cuts = np.cumsum([0, *row["sizes"]])
                ids = unpack(row["bits"], np.array(row["checkpoints"], dtype=np.int64), int(cuts[-1]), table, code.width)
                blob = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + cuts[:-1]),
                     pa.array([blob[4 * a:4 * b] for a, b in zip(cuts, cuts[1:])], pa.binary())],
                    names=["doc_id", "start", "ids"])

    return placed.mapInArrow(decode, "doc_id long, start long, ids binary")
