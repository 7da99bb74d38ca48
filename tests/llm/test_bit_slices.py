import math
import random

import pytest

from roomcast.llm import bit_slices


def plain_top(queries, vectors, k, scale):
    def whole(v):
        return v and all(x is not None and math.isfinite(x) for x in v) and [math.floor(scale * x) for x in v]
    out = []
    for q, v in {i: v for i, v in queries if i is not None and whole(v)}.items():
        v = whole(v)
        scores = [(-sum(a * b for a, b in zip(v, whole(w))), i) for i, w in vectors
                  if i is not None and i != q and whole(w) and len(w) == len(v)]
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("k, rows", [(3, 7), (20, 4096)])
def test_matches_all_products(spark, monkeypatch, k, rows):
    monkeypatch.setattr(bit_slices, "INDEX_ROWS", rows)
    rng = random.Random(k)
    vectors = [(i, [rng.gauss(0, 0.2) for _ in range(9)]) for i in range(300)]
    vectors += [(i, [0.1] * 9) for i in range(300, 330)] + [(400, None), (401, []), (402, [1.0, None] * 4), (None, [0.5] * 9),
                (403, [math.nan] * 9), (404, [math.inf] * 9), (405, [0.25, -3.0]), (406, [0.5, 7.0]), (407, [0.0] * 9)]
    queries = [r for r in vectors if r[0] is None or r[0] % 7 == 0] + [vectors[405 - 400 + 330 - 1]]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = bit_slices.top_k(spark.createDataFrame(queries, table.schema), table, k, 64)
    assert sorted(tuple(r) for r in got.collect()) == plain_top(queries, vectors, k, 64)


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert bit_slices.top_k(table, table, 5, 64).collect() == []
