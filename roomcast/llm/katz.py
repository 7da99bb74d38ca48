"""Katz backoff language model over word n-grams of any order.

Documents are kept as blocks of numbered words.  A block asks once for each of its distinct
n-grams, however often they occur, so that common n-grams weigh no more than one entry a block.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.llm.words import SPACED_LOWER, split_words, text_slices
from roomcast.session import new_run_dir, ship_package
from roomcast.sources.sinks import run_path, write_table

# Counts above this are trusted; smaller ones are discounted.
TRUSTED = 5
# The token between texts: no word holds a space.
END = b" "
# Bytes of text in a block, and buckets of n-grams for each shuffle partition.
BLOCK_BYTES = 8 << 20
BUCKETS = 2
PLACE = "block long, level int, bucket int"


def discounts(seen: dict[int, int]) -> dict[int, float]:
    """Good-Turing factor for each count up to TRUSTED, from how many n-grams have each count.

    Where too few n-grams give a factor outside 0 to 1, half an occurrence is taken off instead.
    """
    out = {}
    top = (TRUSTED + 1) * seen.get(TRUSTED + 1, 0) / max(seen.get(1, 0), 1)
    for c in range(1, TRUSTED + 1):
        ratio = (c + 1) * seen.get(c + 1, 0) / (c * max(seen.get(c, 0), 1))
        factor = (ratio - top) / (1 - top) if top < 1 else 0.0
        out[c] = factor if 0 < factor < 1 else (c - 0.5) / c
    return out


def pack(numbers: np.ndarray) -> bytes:
    """Numbers byte by byte, all first bytes first, so that small ones compress well."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def unpack(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).view(kind).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64), dtype=np.uint64)


def _mixed(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of an n-gram from those of its history and its last word."""
    x = (history ^ (history >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + word
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Level:
    """The distinct n-grams of one length in a block, by hash.

    at holds the n-gram that ends at each token (-1: none); history and shorter are its
    places, one level down, without its last and without its first word; times counts its
    occurrences in texts that are not held out.
    """

    keys: np.ndarray
    at: np.ndarray
    times: np.ndarray
    history: np.ndarray
    shorter: np.ndarray


def block_levels(words: np.ndarray, tokens: np.ndarray, counts: np.ndarray, held: np.ndarray, order: int) -> tuple[list[Level], np.ndarray]:
    """The n-grams of a block, one level for each length, and each token's place in its text.

    Every text is an end (place 0), its words, and an end.  No n-gram reaches beyond the first end.
    """
    size = counts + 2
    first = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(first, size)
    learnt = np.repeat(~held, size) & (place > 0)
    by_hash = np.argsort(words)
    rank = np.empty(len(words), dtype=np.int64)
    rank[by_hash] = np.arange(len(words))
    none = np.empty(0, dtype=np.int64)
    levels = [Level(words[by_hash], rank[tokens], np.bincount(tokens[learnt], minlength=len(words))[by_hash], none, none)]
    single = levels[0]
    for k in range(2, order + 1):
        below = levels[-1]
        ends = np.flatnonzero(place >= k - 1)
        hashes = _mixed(below.keys[below.at[ends - 1]], single.keys[single.at[ends]])
        by_hash = np.argsort(hashes)
        hashes, ends = hashes[by_hash], ends[by_hash]
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = hashes[1:] != hashes[:-1]
        which, example = np.cumsum(new) - 1, ends[new]
        at = np.full(len(tokens), -1)
        at[ends] = which
        levels.append(Level(hashes[new], at, np.bincount(which[learnt[ends]], minlength=len(example)), below.at[example - 1], below.at[example]))
    return levels, place


def _read_block(row: dict, order: int) -> tuple[list[Level], np.ndarray]:
    return block_levels(unpack(row["words"], np.uint64), unpack(row["tokens"], np.uint32).astype(np.int64),
                        np.array(row["n_words"], dtype=np.int64), np.array(row["held_out"], dtype=bool), order)


def _blocks(docs: DataFrame, id_type: str) -> DataFrame:
    """Texts as blocks: hashes of the distinct words, most frequent first, and each token's number."""
    def number(batches: Iterator[pa.RecordBatch]):
        part, waiting, size = TaskContext.get().partitionId() << 32, [], 0

        def block(i):
            table = pa.Table.from_batches(waiting).combine_chunks()
            words = split_words(table["text"].combine_chunks(), SPACED_LOWER)
            coded = words.array().dictionary_encode()
            own = [*coded.dictionary.to_pylist(), END]
            codes = np.full(len(words) + 2 * len(table), len(own) - 1)
            codes[np.arange(len(words)) + 2 * words.text_of + 1] = coded.indices.to_numpy()
            often = np.argsort(-np.bincount(codes, minlength=len(own)), kind="stable")
            rank = np.empty(len(own), dtype=np.uint32)
            rank[often] = np.arange(len(own))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, own), np.uint64, len(own))
            one = lambda column, kind: pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), pa.array(column, kind))
            return pa.RecordBatch.from_arrays(
                [pa.array([part + i]), one(table["doc_id"].combine_chunks(), table.schema.field("doc_id").type),
                 one(table["held_out"].combine_chunks(), pa.bool_()), one(words.counts, pa.int32()),
                 pa.array([pack(hashes[often])]), pa.array([pack(rank[codes])])],
                names=["block", "doc_id", "held_out", "n_words", "words", "tokens"])

        i = 0
        for piece in text_slices(batches, "text", BLOCK_BYTES):
            waiting.append(piece)
            size += piece.column("text").nbytes
            if size >= BLOCK_BYTES:
                yield block(i)
                i, waiting, size = i + 1, [], 0
        if waiting:
            yield block(i)

    return docs.mapInArrow(number, f"block long, doc_id array<{id_type}>, held_out array<boolean>, n_words array<int>, words binary, tokens binary")


def _by_bucket(keys: np.ndarray, buckets: int) -> list[tuple[int, slice]]:
    """The buckets, equal ranges of hashes, that sorted keys fall in, and where."""
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], dtype=np.uint64)
    at = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    return [(i, slice(a, b)) for i, (a, b) in enumerate(zip(at, at[1:])) if b > a]


def _rows(block: int, level: int, keys: np.ndarray, values: np.ndarray, buckets: int) -> pa.RecordBatch:
    parts = _by_bucket(keys, buckets)
    n = len(parts)
    return pa.RecordBatch.from_arrays(
        [pa.array([block] * n, pa.int64()), pa.array([level] * n, pa.int32()), pa.array([i for i, _ in parts], pa.int32()),
         pa.array([pack_sorted(keys[s]) for _, s in parts], pa.binary()), pa.array([pack(values[..., s].ravel()) for _, s in parts], pa.binary())],
        names=["block", "level", "bucket", "keys", "given"])


def _merged(table: pa.Table) -> tuple[list[int], np.ndarray, int]:
    """Number of keys of each row, which distinct key each is, and how many there are."""
    keys = [unpack_sorted(k) for k in table["keys"].to_pylist()]
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    return [len(k) for k in keys], which, len(distinct)


def _count(table: pa.Table) -> pa.Table:
    """Answer each block's n-grams with four times their count, plus 2 if others ask too, plus 1 for the first to ask.

    Counts of counts go with the first row: n-grams seen 1 to TRUSTED + 1 times, distinct ones, and occurrences.
    """
    sizes, which, n = _merged(table)
    total = np.bincount(which, np.concatenate([unpack(g, np.uint32) for g in table["given"].to_pylist()]), n).astype(np.uint64)
    first = np.zeros(len(which), dtype=np.uint64)
    first[np.unique(which, return_index=True)[1]] = 1
    reply = total[which] * np.uint64(4) + np.uint64(2) * (np.bincount(which)[which] > 1).astype(np.uint64) + first
    seen = [*np.bincount(np.minimum(total, TRUSTED + 2).astype(np.int64), minlength=TRUSTED + 2)[1:TRUSTED + 2].tolist(),
            int((total > 0).sum()), int(total.sum())]
    return (table.select(["block", "level", "bucket"])
            .append_column("reply", pa.array([pack(r) for r in np.split(reply, np.cumsum(sizes)[:-1])], pa.binary()))
            .append_column("seen", pa.array([seen] + [None] * (len(sizes) - 1), pa.list_(pa.int64()))))


def _weights(kept: np.ndarray, covered: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale of the discounted counts after a history, and the weight of shorter histories.

    Without discounts a history keeps one occurrence for words not seen after it.  One that was never seen leaves all to shorter ones.
    """
    seen = times > 0
    scale = np.minimum(1.0, times * times / (times + 1) / np.where(seen, kept, 1))
    return scale, np.where(seen, (1 - kept * scale / np.maximum(times, 1)) / np.where(seen, 1 - covered, 1), 1.0)


def _weigh(table: pa.Table) -> pa.Table:
    """Answer each block's histories with their scale, and with their weight where the block needs it, from what all blocks gave."""
    sizes, which, n = _merged(table)
    kept, covered, times, needed = np.concatenate([unpack(g, np.float64).reshape(4, -1) for g in table["given"].to_pylist()], axis=1)
    most = np.zeros(n)
    most[which] = times
    scale, weight = _weights(np.bincount(which, kept, n), np.bincount(which, covered, n), most)
    reply = np.stack([scale[which], weight[which] * needed])
    return table.select(["block", "level", "bucket"]).append_column(
        "reply", pa.array([pack(r.ravel()) for r in np.split(reply, np.cumsum(sizes)[:-1], axis=1)], pa.binary()))


class Model:
    """What one block knows of the n-gram model: counts, discounts, and chances by level."""

    def __init__(self, levels: list[Level], replies: pa.Table, seen: dict[int, list[int]]):
        self.levels, self.chances = levels, []
        found = {}
        for row in replies.sort_by([("level", "ascending"), ("bucket", "ascending")]).to_pylist():
            found.setdefault(row["level"], []).append(row["reply"])
        replied = [np.concatenate([np.empty(0, np.uint64), *[unpack(r, np.uint64) for r in found.get(k + 1, [])]]) for k in range(len(levels))]
        self.counts = [(r >> np.uint64(2)).astype(np.int64) for r in replied]
        self.shared, self.first = ([(r & np.uint64(bit)) > 0 for r in replied] for bit in (2, 1))
        distinct, self.total = seen[1][-2:]
        self.chances.append((self.counts[0] + 1) / (self.total + distinct + 1))
        self.factors = [np.array([0.0, *discounts(dict(enumerate(seen[k + 1][:TRUSTED + 1], 1))).values(), 1.0]) for k in range(len(levels))]
        # Weights of the histories of level k are stored under -k.
        for k in range(1, len(levels)):
            if -k not in found and self.asked(k).any():
                break
            self._back_off(k, [unpack(r, np.float64).reshape(2, -1) for r in found.get(-k, [])])

    def asked(self, k: int) -> np.ndarray:
        """Histories whose weights need other blocks."""
        return self.shared[k - 1] & (self.counts[k - 1] > 0)

    def kept(self, k: int) -> np.ndarray:
        """Discounted counts."""
        return self.factors[k][np.minimum(self.counts[k], TRUSTED + 1)] * self.counts[k]

    def sums(self, k: int) -> np.ndarray:
        """For each history: discounted counts of what follows it, and the chances one level down of the same words."""
        level, own = self.levels[k], self.first[k] & (self.counts[k] > 0)
        return np.stack([np.bincount(level.history[own], x[own], len(self.counts[k - 1]))
                         for x in (self.kept(k), self.chances[k - 1][level.shorter])])

    def given(self, k: int) -> np.ndarray:
        """For the histories asked about: both sums, their counts, and whether a word follows that was not seen after them."""
        unseen = np.bincount(self.levels[k].history, self.counts[k] == 0, len(self.counts[k - 1])) > 0
        return np.stack([*self.sums(k), self.counts[k - 1], unseen])[:, self.asked(k)]

    def _back_off(self, k: int, replies: list[np.ndarray]) -> None:
        """Chances of level k: a seen n-gram's own, else the history's weight times the shorter n-gram's."""
        level, times = self.levels[k], self.counts[k - 1]
        weights, asked = np.ones((2, len(times))), self.asked(k)
        weights[:, ~asked] = _weights(*self.sums(k)[:, ~asked], times[~asked])
        if replies:
            weights[:, asked] = np.concatenate(replies, axis=1)
        scale, weight = weights
        self.chances.append(np.where(self.counts[k] > 0, self.kept(k) * (scale / np.maximum(times, 1))[level.history],
                                     weight[level.history] * self.chances[k - 1][level.shorter]))


def score_texts(docs: DataFrame, held_out: Column, order: int = 2) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    The model learns from the rows that are not held out and scores all; repeated rows count
    and are scored each.  Tokens are the words with A-Z lower-cased, and one end for each text
    (null or empty: only the end).  score adds the log10 chances of all tokens after up to
    ``order`` - 1 tokens before them: a seen n-gram has its discounted share, any other the
    history's backoff weight times the chance after the shorter history.  The weights spread
    what the seen n-grams leave, so that all words' chances add up to one after any history.
    After an unseen history the shorter one counts alone.  base_score adds the words' own chances,
    with one added to every count and one class for all unknown words.

    Blocks, counts, weights and scores are written as tables to a new run folder.  A text is
    never split, so a task needs memory for a block or the longest text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    run = new_run_dir(spark, "katz")
    buckets = BUCKETS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    named = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    # Blocks meet their replies several times; stored by bucket, they need no shuffle for it.
    name = os.path.basename(run).replace("-", "_")
    (_blocks(named, id_type).write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").sortBy("block")
     .option("path", run_path(run, "blocks")).saveAsTable(name))
    blocks = spark.table(name)

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                for k, level in enumerate(_read_block(row, order)[0], 1):
                    yield _rows(row["block"], k, level.keys, level.times.astype(np.uint32), buckets)

    asked = f"{PLACE}, keys binary, given binary"
    counts = write_table(blocks.mapInArrow(ask, asked).groupBy("level", "bucket").applyInArrow(_count, f"{PLACE}, reply binary, seen array<long>"),
                         run_path(run, "counts"))
    size = TRUSTED + 3
    seen = {k: [0] * size for k in range(1, order + 1)}
    seen |= {r[0]: list(r[1:]) for r in counts.groupBy("level").agg(*[F.sum(F.col("seen")[i]) for i in range(size)]).collect()}
    replies = [counts.drop("seen")]

    def with_replies(answer, schema):
        known = reduce(DataFrame.unionByName, replies)
        return blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(answer, schema)

    def giver(k):
        def give(block, known):
            row = block.to_pylist()[0]
            model = Model(_read_block(row, k + 1)[0], known, seen)
            return pa.Table.from_batches([_rows(row["block"], -k, model.levels[k - 1].keys[model.asked(k)], model.given(k), buckets)])
        return give

    for k in range(1, order):
        weights = with_replies(giver(k), asked).groupBy("level", "bucket").applyInArrow(_weigh, f"{PLACE}, reply binary")
        replies.append(write_table(weights, run_path(run, f"weights_{k + 1}")))

    def score(block, known):
        row = block.to_pylist()[0]
        levels, place = _read_block(row, order)
        model = Model(levels, known, seen)
        chance = model.chances[0][levels[0].at]
        values = [place > 0, model.counts[0][levels[0].at] > 0, np.log10(chance)]
        for level, own in zip(levels[1:], model.chances[1:]):
            longer = level.at >= 0
            chance[longer] = own[level.at[longer]]
        starts = np.flatnonzero(place == 0)
        tokens, known_tokens, base, full = (np.add.reduceat(np.where(place > 0, v, 0), starts) for v in (*values, np.log10(chance)))
        return pa.table({"doc_id": block["doc_id"].combine_chunks().flatten(), "held_out": block["held_out"].combine_chunks().flatten(),
                         "n_tokens": pa.array(tokens, pa.int64()), "n_known": pa.array(known_tokens, pa.int64()),
                         "train_tokens": pa.array([model.total] * len(starts), pa.int64()), "base_score": base, "score": full})

    scores = write_table(with_replies(score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"),
                         run_path(run, "scores"))
    # Only the name goes; the files stay in the run folder.
    spark.sql(f"DROP TABLE {name}")
    return scores
