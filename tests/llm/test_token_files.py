import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from roomcast.llm import token_files
from roomcast.llm.huffman import Code, code_lengths, pack, unpack

from .corpus import ODD, SCHEMA, passage, rows


def test_round_trip_in_document_order(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD + ["It's <|endoftext|> here, isn't IT? 1234 — “quoted.” é ́x"] + [passage(i, 3000) for i in range(40)]
    data = rows(texts) + rows(["a repeated id"], 3)
    token_files.write_token_files(spark.createDataFrame(data[::-1], SCHEMA).repartition(5), path, 2, str(tmp_path / "t"))
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(path)
    want = sorted((r[0], [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2]) for r in data)
    read = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got]
    assert [i for i, _ in read] == [i for i, _ in want]
    assert sorted(read) == want
    assert [r.start for r in got] == np.cumsum([0, *(len(ids) for _, ids in read)])[:-1].tolist()


def test_empty_table(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), path, 2, str(tmp_path / "t"))
    assert token_files.read_token_files(spark, str(tmp_path / "t")).collect() == []


@pytest.mark.parametrize("most", [6, 9, 18])
def test_codes_are_prefix_free_and_short(most):
    rng = np.random.default_rng(most)
    counts = np.floor(1e6 / np.arange(1, 61) ** 2).astype(np.int64)
    counts[rng.integers(0, 60, 5)] = 0
    lengths = code_lengths(counts, most)
    assert lengths.max() <= most and ((lengths > 0) == (counts > 0)).all()
    assert sum(2.0 ** -int(n) for n in lengths if n) == 1
    share = counts[counts > 0] / counts.sum()
    if most == 18:
        assert (counts * lengths).sum() / counts.sum() < 1 - (share * np.log2(share)).sum()
    code = Code(lengths)
    ids = rng.choice(60, 5000, p=counts / counts.sum()).astype(np.uint32)
    for n in (0, 1, 63, 64, 65, 5000):
        bits, at = pack(ids[:n], code.codes(), lengths)
        assert unpack(bits, at, n, code.table(), code.width).tolist() == ids[:n].tolist()
