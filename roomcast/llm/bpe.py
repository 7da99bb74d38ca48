"""BPE encoding that guesses each word's tokens and merges only where the guess can't hold."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.llm.merges import WORD_END
from roomcast.llm.token_files import WordEncoder
from roomcast.llm.words import fresh, text_slices
from roomcast.session import ship_package

# Words prepared at a time, as the tokenizer keeps much besides their pieces.
PREPARED_WORDS = 20_000
# Pieces whose ids a Python worker keeps.
CACHED_PIECES = 100_000
# Words of plain signs, and their pieces when lower-cased.
PLAIN = re.compile(rb"[!-&(-;=-~]+").fullmatch
PIECES = re.compile(r"[a-z]+|[0-9]|[^a-z0-9]+").findall


class GuessingEncoder(WordEncoder):
    """Encodes distinct words by guessed tokens; see :class:`~roomcast.llm.merges.Merges`.

    For tokenizers with a BPE model with word ends whose pieces never span white space.
    """

    def __init__(self, path: str):
        super().__init__(path)
        parts = json.loads(self.tokenizer.to_str())
        model = parts["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END or not self.merges:
            raise ValueError(f"{path} isn't a BPE tokenizer with word ends that drops white space")
        self.pieces: dict[str, list[int]] = {}
        self.added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None

    def _prepared(self, words: list[str]) -> list[list[str]]:
        """The pieces of words that may hold any signs but added tokens."""
        prepare = self.tokenizer.pre_tokenizer.pre_tokenize_str
        normal = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        out = []
        for a in range(0, len(words), PREPARED_WORDS):
            part = words[a:a + PREPARED_WORDS]
            joined = normal("\n".join(part))
            texts = joined.split(" ")
            if len(texts) != len(part):  # some words hold white space of their own
                out += [[p for p, _ in prepare(normal(w))] for w in part]
                continue
            ends = np.cumsum([len(t) + 1 for t in texts])
            pieces = prepare(joined)
            cuts = np.searchsorted(np.array([at for _, (at, _) in pieces], dtype=np.int64), ends).tolist()
            out += [[p for p, _ in pieces[i:j]] for i, j in zip([0, *cuts], cuts)]
        return out

    def _ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # Each word becomes a list of pieces and of ids of added tokens.
        parts: list[list] = [[]] * len(words)
        others = []
        for i, word in enumerate(words):
            if self.splits_plainly and PLAIN(word):
                parts[i] = PIECES(word.decode().lower())
            else:
                others.append(i)
        texts = [words[i].decode() for i in others]
        special = [i for i, t in enumerate(texts) if self.specials and self.specials.search(t)]
        for i in special:
            parts[others[i]] = [y for x in self.specials.split(texts[i]) if x
                                for y in ([self.added[x]] if x in self.added else self._prepared([x])[0])]
        plain = sorted(set(range(len(texts))) - set(special))
        for i, pieces in zip(plain, self._prepared([texts[i] for i in plain])):
            parts[others[i]] = pieces
        new = list({p for word in parts for p in word if isinstance(p, str) and p not in self.pieces})
        known = dict(zip(new, self.merges.encode(new)))
        ids = [[t for p in word for t in ([p] if isinstance(p, int) else self.pieces.get(p) or known[p])] for word in parts]
        if len(self.pieces) < CACHED_PIECES:
            self.pieces.update(known)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((t for word in ids for t in word), np.uint32, int(sizes.sum())), sizes


_CACHE: dict[str, GuessingEncoder] = {}


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "ids") -> DataFrame:
    """``docs`` with each whole text's token ids in place of the text.

    ids are little-endian unsigned 32-bit integers in one binary value, as the tokenizer file
    gives them without special tokens of its own.  Null counts as an empty text, which has no ids; repeated
    rows each get theirs.  A text of any length is read whole; a worker holds a few megabytes of
    texts, or one longer text.  If another column is already called ``into``, underscores are added.
    """
    ship_package(docs.sparkSession)
    others = [c for c in docs.columns if c != text]
    into = fresh(docs.select(*others), into)
    kept = docs.select(*others, text)

    def run(batches):
        if tokenizer not in _CACHE:
            _CACHE[tokenizer] = GuessingEncoder(tokenizer)
        for part in text_slices(batches, text):
            # Every text gets an end mark, which is dropped again.
            ids, starts = _CACHE[tokenizer].encode(part.column(text), 0)
            ids = np.delete(ids, starts[1:] - 1)
            starts = starts - np.arange(len(starts))
            blob = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(4 * starts), pa.py_buffer(ids.astype("<u4").tobytes())])
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], blob.cast(pa.binary())], names=[*others, into])

    schema = kept.withColumn(text, F.lit(b"")).withColumnRenamed(text, into).schema
    return kept.mapInArrow(run, schema)


def decode_ids(coded: DataFrame, tokenizer: str, ids: str = "ids", into: str = "text") -> DataFrame:
    """``coded`` with the texts that the ids stand for in place of the ids (null: empty).

    For tokenizers without a decoder of their own, whose tokens, word ends included, are joined by spaces.
    Unknown ids are skipped.
    """
    ship_package(coded.sparkSession)
    others = [c for c in coded.columns if c != ids]
    into = fresh(coded.select(*others), into)
    kept = coded.select(*others, ids)

    def run(batches):
        from tokenizers import Tokenizer
        model = Tokenizer.from_file(tokenizer)
        if model.decoder is not None:
            raise ValueError(f"{tokenizer} has a decoder of its own")
        # Each token with the space behind it; one more empty name stands for all unknown ids.
        names = [""] * (max(model.get_vocab().values(), default=-1) + 2)
        for name, i in model.get_vocab().items():
            names[i] = name + " "
        names = pa.array(names, pa.large_string())
        for part in text_slices(batches, ids):
            blobs = pc.fill_null(part.column(ids), b"")
            first = np.concatenate([[0], np.cumsum(pc.binary_length(blobs).to_numpy() // 4, dtype=np.int64)])
            flat = np.minimum(np.frombuffer(b"".join(blobs.to_pylist()), dtype="<u4"), len(names) - 1)
            tokens = names.take(pa.array(flat))
            data = (tokens.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
            cuts = np.frombuffer(tokens.buffers()[1], dtype=np.int64)[first].tolist() if len(tokens) else first.tolist()
            texts = [data[a:b - 1].decode() if b > a else "" for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], names=[*others, into])

    schema = kept.withColumn(ids, F.lit("")).withColumnRenamed(ids, into).schema
    return kept.mapInArrow(run, schema)
