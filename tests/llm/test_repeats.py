import re
from collections import Counter

import pytest

from roomcast.llm import repeats

from .corpus import ODD, SCHEMA, passage, rows


def plain_removal(texts, window):
    lists = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in lists for i in range(len(w) - window + 1))
    out = []
    for w in lists:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


@pytest.mark.parametrize("block", [4, 1024])
def test_matches_plain_count_of_windows(spark, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK_ROWS", block)
    shared = passage(1, 20)
    texts = ODD + [f"{passage(i, i)} {shared} {passage(50 + i, 7)}" for i in range(15)]
    texts += [passage(3, 40), passage(3, 40), "la " * 30, passage(4, 9), passage(4, 10), passage(5, 8) + " " + passage(5, 8), shared]
    docs = spark.createDataFrame(rows(texts), SCHEMA).repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(docs, 9).collect()}
    assert got == dict(enumerate(plain_removal(texts, 9)))


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame(rows([passage(1, 12)]) * 2 + [(None, "a b", None, None, None)], SCHEMA)
    assert sorted(r.n_removed for r in repeats.remove_repeats(docs, 9).collect()) == [0, 12, 12]
    assert repeats.remove_repeats(docs.limit(0), 9).collect() == []


def test_filtered_files_with_missing_rows(spark, tmp_path):
    texts = [f"{passage(i, i % 7)} {passage(i % 5, 12)}" for i in range(40)]
    spark.createDataFrame(rows(texts), SCHEMA).coalesce(1).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs")).where("doc_id % 4 != 1 AND doc_id > 2")
    left = [i for i in range(3, 40) if i % 4 != 1]
    got = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(docs, 9).collect()}
    assert got == dict(zip(left, plain_removal([texts[i] for i in left], 9)))
