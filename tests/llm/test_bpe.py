import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from roomcast.llm import bpe
from roomcast.llm.merges import WORD_END, Merges

from .corpus import ODD, SCHEMA, passage, rows

SIGNS = "aabbccde'1 .é"
# Made-up texts that are hard for a tokenizer.
HARD = ["it's we'll ’s <|endoftext|>a<|startoftext|><|endoftext|>", "ab" * 3000, "a" * 999, "ΑΣ ΟΔΥΣΣΕΥΣ İi é",
        "a\x1fb\x85c d\x00", "漢字かな 👨‍👩‍👧", "1234,5.6e-7 <|x|> '''s'", "  　"]


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_same_ids_and_texts_as_the_tokenizer(spark, path):
    rng = random.Random(5)
    texts = ODD + HARD + [passage(i, 40) for i in range(20)] + ["".join(rng.choices(SIGNS, k=200)) for _ in range(60)]
    docs = spark.createDataFrame(rows(texts), SCHEMA).withColumnRenamed("lang", "ids").repartition(3)
    coded = bpe.encode_texts(docs, path)
    assert coded.columns == ["doc_id", "ids", "source", "n_chars", "ids_"]
    model = Tokenizer.from_file(path)
    want = [model.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert {r.doc_id: np.frombuffer(r.ids_, "<u4").tolist() for r in coded.collect()} == dict(enumerate(want))
    back = bpe.decode_ids(coded, path, ids="ids_")
    assert {r.doc_id: r.text for r in back.collect()} == {i: model.decode(ids, skip_special_tokens=False) for i, ids in enumerate(want)}


def test_repeated_rows_unknown_ids_and_empty_tables(spark, path):
    docs = spark.createDataFrame(rows(["same text"]) * 2, SCHEMA)
    assert len({bytes(r.ids) for r in bpe.encode_texts(docs, path).collect()}) == 1
    assert bpe.encode_texts(docs.limit(0), path).collect() == []
    strange = np.array([320, 4_000_000_000, 320], dtype="<u4").tobytes()
    ids = spark.createDataFrame([(1, strange), (2, None)], "doc_id long, ids binary")
    assert {r.doc_id: r.text for r in bpe.decode_ids(ids, path).collect()} == {1: "a</w> a</w>", 2: ""}


def slow_merge(word, vocab, ranks):
    """BPE by its definition: the lowest-ranked pair, leftmost first, one at a time."""
    parts = [*word[:-1], word[-1] + WORD_END]
    while True:
        pairs = [(ranks[p], i) for i, p in enumerate(zip(parts, parts[1:])) if p in ranks]
        if not pairs:
            return [vocab[p] for p in parts]
        i = min(pairs)[1]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]


def test_guesses_are_checked_against_made_up_merges():
    rng = random.Random(2)
    for _ in range(30):
        letters = "abc"
        tokens = [*letters, *[c + WORD_END for c in letters]]
        merges = []
        while len(merges) < 25:
            a, b = rng.choice(tokens), rng.choice(tokens)
            if not a.endswith(WORD_END) and a + b not in tokens:
                merges.append((a, b))
                tokens.append(a + b)
        vocab = {t: i for i, t in enumerate(tokens)}
        model = Merges(json.loads(json.dumps({"vocab": vocab, "merges": merges})))
        words = sorted({"".join(rng.choices(letters, k=rng.randint(1, 14))) for _ in range(200)} | {"a" * n for n in range(1, 9)})
        assert model.encode(words) == [slow_merge(w, vocab, {m: i for i, m in enumerate(merges)}) for w in words]
