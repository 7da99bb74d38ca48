import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from roomcast.llm.fm_index import WordIndex
from roomcast.llm.spelling import spelling_variants

from .corpus import ODD, SCHEMA, rows


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts, min_count=3, ratio=2):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    count = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in count.items() if len(w) >= 5 and c >= min_count}
    close = {w: [u for u in n if near(w, u)] for w in n}
    best = {w: min(close[w], key=lambda u: (-n[u], u), default=None) for w in n}
    form = {w: b if b and n[b] >= ratio * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n[w], len(close[w]), n.get(form[w])) for w in n}


def made_up_texts(seed):
    """Texts of made-up words with many misspellings, and one word that only odd signs part."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abéÀß", k=rng.randint(4, 9))) for _ in range(25)]
    out = []
    for i in range(400):
        w = rng.choice(words[:1 + i % 25])
        at = rng.randrange(len(w))
        out.append(rng.choice([w, w, w.upper(), w[:at] + w[at + 1:], w[:at] + rng.choice("abé") + w[at:], w[:at] + "b" + w[at + 1:]]))
    return [" ".join(out[i:i + 9]) for i in range(0, 400, 9)] + ["prefixed×prefixed÷" * 3, "aaaaaa-aaaaaaa_aaaaaa7aaaaaaa " * 3]


@pytest.mark.parametrize("indexed", [5, 30_000])
def test_matches_a_comparison_of_all_words(spark, indexed):
    texts = ODD * 3 + made_up_texts(indexed)
    docs = spark.createDataFrame(rows(texts), SCHEMA).withColumnRenamed("source", "word").repartition(3)
    got = [tuple(r) for r in spelling_variants(docs, indexed=indexed).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_variants(texts)


def test_forms_lead_to_a_root_over_several_words(spark):
    texts = ["aaaaa " * 3, "aaaab " * 6, "aaabb " * 12, "aabbb " * 24, "abbbb " * 50]
    got = {r.word: r.root for r in spelling_variants(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    assert got == dict.fromkeys(["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb"], "abbbb")


def test_empty_table_and_ratio(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert spelling_variants(docs).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(docs, ratio=1)


def test_index_finds_words_with_one_error_before_an_exact_half():
    rng = random.Random(3)
    for _ in range(60):
        words = sorted({"".join(rng.choices("abc"[:rng.randint(1, 3)], k=rng.choice([5, 6, 7, 30]))) for _ in range(rng.randint(1, 90))})
        codes = np.array([ord(c) - 96 for w in words for c in w])
        offsets = np.cumsum([0] + [len(w) for w in words])
        got = list(zip(*(x.tolist() for x in WordIndex(codes, offsets).one_error(codes, offsets, 2))))
        assert len(got) == len(set(got))
        assert set(got) == {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if a[-2:] == b[-2:] and near(a[:-2], b[:-2])}
