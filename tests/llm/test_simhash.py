import random
import re

import numpy as np
import pytest
import xxhash

from roomcast.llm import simhash

from .corpus import ODD, SCHEMA, passage, rows


def plain_fingerprint(text, n=4):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(ids, fps, bits):
    root = list(range(len(fps)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(fps)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= bits:
                root[find(i)] = find(j)
    groups = {}
    for i in range(len(fps)):
        groups.setdefault(find(i), []).append(ids[i])
    return {x: min((y for y in g if y is not None), default=None) for g in groups.values() for x in g}


def sample_texts():
    texts = list(ODD)
    for seed in range(12):
        words = passage(seed, 150).split()
        texts.append(" ".join(words))
        for place in range(5):
            texts.append(" ".join(words[:place * 20] + ["changed"] + words[place * 20 + 1:]))
    return texts + texts[10:14]


def test_groups_match_all_pairs(spark):
    data = rows(sample_texts())
    got = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id)
           for r in simhash.near_duplicate_groups(spark.createDataFrame(data, SCHEMA)).collect()}
    fps = [plain_fingerprint(r[1]) for r in data]
    groups = plain_groups([r[0] for r in data], fps, 4)
    assert got == {r[0]: (fp, groups[r[0]]) for r, fp in zip(data, fps)}


@pytest.mark.parametrize("bits", [1, 3, 4, 6])
def test_links_connect_what_close_pairs_connect(spark, bits, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)  # so that large buckets are dealt out in blocks
    rng = random.Random(bits)
    fps = set()
    for centre in [rng.getrandbits(64) for _ in range(40)]:
        for _ in range(12):
            fps.add(centre)
            for bit in rng.sample(range(64), rng.randrange(1, bits + 2)):
                centre ^= 1 << bit
    fps = sorted(fps)
    signed = np.array(fps, dtype=np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(x,) for x in signed], "fp long"), bits)
    roots = {r.node: r.root for r in simhash.components(links).collect()}
    want = plain_groups(signed, fps, bits)
    assert {x: roots.get(x, x) for x in signed} == want


def test_one_document_of_each_group_stays(spark):
    data = rows(sample_texts()) + rows(["a b c d", "a b c d"], 7) + [(None, "lone text without id", "en", "s", 1)]
    docs = spark.createDataFrame(data, SCHEMA).withColumnRenamed("lang", "fingerprint")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    groups = {r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted(groups, key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicate_groups(docs).collect() == []
    assert simhash.drop_near_duplicates(docs).collect() == []
