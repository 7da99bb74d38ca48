import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roomcast.llm import katz

from .corpus import ODD, SCHEMA, passage, rows


def plain_model(texts, order):
    """Chance of a word after others, by the definition: seen n-grams, then the backoff to shorter ones."""
    grams = [Counter() for _ in range(order)]
    for tokens in texts:
        line = [" ", *tokens]
        for k in range(order):
            grams[k].update(tuple(line[j - k:j + 1]) for j in range(max(k, 1), len(line)))
    words = grams[0]
    total, size = sum(words.values()), len(words)
    factors = [katz.discounts(Counter(g.values())) for g in grams]
    after = defaultdict(dict)
    for g in grams[1:]:
        for gram, n in g.items():
            after[gram[:-1]][gram[-1]] = n

    def chance(history, word):
        if not history:
            return (words[word,] + 1) / (total + size + 1)
        seen = after.get(history)
        if not seen:
            return chance(history[1:], word)
        n = sum(seen.values())
        kept = {w: c * factors[len(history)].get(c, 1.0) for w, c in seen.items()}
        scale = min(1.0, n * n / (n + 1) / sum(kept.values())) / n
        if word in kept:
            return scale * kept[word]
        return (1 - scale * sum(kept.values())) * chance(history[1:], word) / (1 - sum(chance(history[1:], w) for w in seen))
    return words, chance


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_the_definition(spark, order):
    texts = [passage(i, 30, 40) for i in range(40)] + ODD + ["Same Same same"] * 9
    data = rows(texts) + rows(["w1 w2 again"], 3) * 2 + [(None, "w1 w2 w3", None, None, None)]
    docs = spark.createDataFrame(data, SCHEMA).repartition(5).withColumnRenamed("lang", "block")
    got = katz.score_texts(docs, F.col("doc_id") % 5 == 2, order).collect()
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in r[1] or "")) + [" "] for r in data]
    held = [r[0] is not None and r[0] % 5 == 2 for r in data]
    words, chance = plain_model([t for h, t in zip(held, tokens) if not h], order)
    # All known words and the class of unknown ones add up to one after any history.
    for history in (" ",), ("same",), ("w1",), ("same", "same"), (" ", "w1"):
        if len(history) < order:
            assert sum(chance(history, w) for w, in [*words, ("unknown",)]) == pytest.approx(1)
    want = []
    for r, h, t in zip(data, held, tokens):
        line = [" ", *t]
        want.append((-1 if r[0] is None else r[0], h, len(t), sum((w,) in words for w in t), sum(words.values()),
                     sum(math.log10(chance((), w)) for w in t),
                     sum(math.log10(chance(tuple(line[max(j - order + 1, 0):j]), line[j])) for j in range(1, len(line)))))
    got = sorted((-1 if r.doc_id is None else r.doc_id, *r[1:]) for r in got)
    assert [r[:5] for r in got] == [r[:5] for r in sorted(want)]
    for a, b in zip(got, sorted(want)):
        assert a[5:] == pytest.approx(b[5:])


def test_empty_table(spark):
    assert katz.score_texts(spark.createDataFrame([], SCHEMA), F.lit(False)).collect() == []


def test_texts_without_words_score_their_end(spark):
    docs = spark.createDataFrame(rows([None, "", " "]), SCHEMA)
    got = katz.score_texts(docs, F.lit(False), 3).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in got] == [(1, 1, 3)] * 3
    assert all(10 ** r.base_score == pytest.approx(4 / 5) and r.score < 0 for r in got)
