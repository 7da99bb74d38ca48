"""Exact top-k inner products with a bit-sliced index of quantised vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomcast.session import new_run_dir, ship_package
from roomcast.sources.sinks import run_path, write_table

INDEX_ROWS = 4096
QUERY_ROWS = 256


def _quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, v`` with whole numbers; vectors that are null, empty or not finite throughout are left out."""
    names = vectors.columns
    x = F.transform(F.col(names[1]), lambda c: c.cast("double"))
    # Only finite numbers give zero when they are taken from themselves.
    finite = F.forall(x, lambda c: F.coalesce(c - c == 0, F.lit(False)))
    return (vectors.select(F.col(names[0]).cast("long").alias("vec_id"), x.alias("x"))
            .where(F.col("vec_id").isNotNull() & (F.size("x") > 0) & finite)
            .select("vec_id", F.transform("x", lambda c: F.floor(scale * c).cast("long")).alias("v")))


def _blocks(quantised: DataFrame, rows: int, columns: str, make) -> DataFrame:
    """``block, size`` and what ``make`` derives from the ids and values of up to ``rows`` vectors of one length."""
    def gather(batches):
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = np.diff(np.asarray(batch.column("v").offsets))
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                for a in range(0, len(part), rows):
                    piece = part.slice(a, rows)
                    values = piece.column("v").flatten().to_numpy().reshape(-1, size)
                    made = make(piece.column("vec_id").to_numpy(), values)
                    yield pa.RecordBatch.from_pydict({"block": pa.array([(task << 32) + number]), "size": pa.array([size])} | made)
                    number += 1
    return quantised.mapInArrow(gather, f"block long, size long, {columns}")


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array([values.ravel()], pa.list_(pa.int64()))


class SliceIndex:
    """Bit slices of some vectors.

    slices[d, s] has bit s of component d, less its lowest value low[d], of
    every row: one bit a row, in words of 64.
    """

    def __init__(self, ids: np.ndarray, low: np.ndarray, slices: bytes):
        self.ids, self.low = ids, low
        self.slices = np.frombuffer(slices, dtype="<u8").reshape(len(low), -1, -(-len(ids) // 64))
        self.depth = self.slices.shape[1]
        self.rows = np.packbits(np.arange(-(-len(ids) // 64) * 64) < len(ids), bitorder="little").view("<u8")

    @staticmethod
    def columns(ids: np.ndarray, values: np.ndarray) -> dict[str, pa.Array]:
        """What the constructor takes, as one row."""
        low = values.min(axis=0)
        above = (values - low).T
        bits = (above[:, None, :] >> np.arange(max(1, int(above.max()).bit_length()))[None, :, None]) & 1
        padded = np.pad(bits.astype(np.uint8), ((0, 0), (0, 0), (0, -len(ids) % 64)))
        return {"ids": _longs(ids), "low": _longs(low),
                "slices": pa.array([np.packbits(padded, axis=2, bitorder="little").tobytes()])}

    def _sums(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bit slices of every row's product with ``query``, lowest first, less a constant.

        Components with negative weight add the complement of their slices instead.
        Slices of equal value are added three at a time: one sum, and one carry of
        twice the value.
        """
        constant = int((query * self.low).sum()) + int(query[query < 0].sum()) * ((1 << self.depth) - 1)
        weight, columns = np.abs(query), {}
        sides = np.where((query < 0)[:, None, None], ~self.slices, self.slices)
        for bit in range(int(weight.max()).bit_length()):
            chosen = sides[(weight >> bit) & 1 == 1]
            for s in range(self.depth if len(chosen) else 0):
                columns.setdefault(bit + s, []).append(chosen[:, s])
        out, value = [], 0
        while columns and value <= max(columns):
            parts = columns.pop(value, [])
            adding = np.concatenate(parts) if parts else np.zeros((1, len(self.rows)), dtype=np.uint64)
            while len(adding) > 1:
                third = max(1, len(adding) // 3)
                x, y = adding[:third], adding[third:2 * third]
                z = adding[2 * third:3 * third] if len(adding) > 2 else np.zeros_like(x)
                half = x ^ y
                columns.setdefault(value + 1, []).append((x & y) | (half & z))
                adding = np.concatenate([half ^ z, adding[3 * third:]])
            out.append(adding[0])
            value += 1
        return out, constant

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` rows with the highest products, ties to smaller ids, without id ``own``."""
        slices, constant = self._sums(query)
        maybe, sure = self.rows.copy(), np.zeros_like(self.rows)
        for i in np.flatnonzero(self.ids == own).tolist():
            maybe[i >> 6] &= ~np.uint64(1 << (i & 63))
        for part in reversed(slices):
            high = maybe & part
            n = int(np.bitwise_count(sure | high).sum())
            if n > k:
                maybe = high
            else:
                sure |= high
                maybe &= ~part
                if n == k:
                    maybe[:] = 0
                    break
        chosen, ties = (np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")) for x in (sure, maybe))
        # What is left at the boundary has one and the same score.
        ties = ties[np.argsort(self.ids[ties], kind="stable")][:k - len(chosen)]
        rows = np.concatenate([chosen, ties])
        scores = np.full(len(rows), constant)
        for s, part in enumerate(slices):
            scores += ((part[rows >> 6] >> (rows & 63).astype(np.uint64)) & np.uint64(1)).astype(np.int64) << s
        return self.ids[rows], scores


def top_k(queries: DataFrame, vectors: DataFrame, k: int, scale: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best among all ``vectors``, fewer if there are fewer.

    Both tables have an id and an array of numbers.  Components x count as floor(scale * x), and
    the score is the integer inner product; ties go to the smaller id.  Rows with a
    query's id are its own and no candidates; repeated queries count once.  Null,
    empty and not wholly finite vectors take no part, nor do null ids; vectors of
    unlike lengths don't meet.  Every block of the index lies in one of as many groups as there are
    shuffle partitions, and each group gets the queries once.  Every meeting of two blocks gives k rows
    a query at most.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    run = new_run_dir(spark, "bit-slices")
    index = write_table(_blocks(_quantised(vectors, scale), INDEX_ROWS, "ids array<long>, low array<long>, slices binary",
                                SliceIndex.columns), run_path(run, "index"))
    asked = _blocks(_quantised(queries, scale).dropDuplicates(["vec_id"]), QUERY_ROWS, "query_ids array<long>, queries array<long>",
                    lambda ids, values: {"query_ids": _longs(ids), "queries": _longs(values)}).drop("block")
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    meetings = (asked.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
                .join(index.withColumn("group", F.pmod(F.xxhash64("block"), F.lit(groups)).cast("int")), ["size", "group"]))

    def search(batches):
        for batch in batches:
            for i in range(len(batch)):
                ids, low, slices, query_ids, queries = (batch.column(c)[i] for c in ("ids", "low", "slices", "query_ids", "queries"))
                block = SliceIndex(ids.values.to_numpy(), low.values.to_numpy(), slices.as_py())
                names = query_ids.values.to_numpy()
                found = [block.best(q, own, k) for q, own in zip(queries.values.to_numpy().reshape(len(names), -1), names)]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(names, [len(f[0]) for f in found])),
                                                  *(pa.array(np.concatenate(c)) for c in zip(*found))],
                                                 names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (meetings.mapInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
