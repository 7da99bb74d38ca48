"""Words of whole text columns, found with array operations on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roomcast.session import ship_package

SLICE_BYTES = 2 << 20


class Alphabet:
    """Which bytes part words, and whether A-Z count as a-z."""

    def __init__(self, separators: bytes, lower: bool = False):
        self.word = np.ones(256, dtype=bool)
        self.word[list(separators)] = False
        self.fold = np.arange(256, dtype=np.uint8)
        if lower:
            self.fold[ord("A"):ord("Z") + 1] += 32


SPACED = Alphabet(b"\t\n\v\f\r ")
SPACED_LOWER = Alphabet(b"\t\n\v\f\r ", lower=True)


@dataclass
class Words:
    """Words of several texts: word i is data[offsets[i]:offsets[i + 1]].

    Text t has the words first[t] to first[t + 1]; begin and end are each
    word's byte positions in the joined texts, of which text t starts at
    bounds[t].
    """

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.begin)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def array(self) -> pa.Array:
        return pa.Array.from_buffers(pa.large_binary(), len(self), [
            None, pa.py_buffer(np.ascontiguousarray(self.offsets, dtype=np.int64)),
            pa.py_buffer(self.data)])

    def joined(self) -> tuple[bytes, np.ndarray]:
        """All words, each followed by one space, and where each word starts."""
        at = self.offsets + np.arange(len(self) + 1)
        out = np.full(at[-1], 32, dtype=np.uint8)
        letters = np.ones(len(out), dtype=bool)
        letters[at[1:] - 1] = False
        out[letters] = self.data
        return out.tobytes(), at


def split_words(texts: pa.Array, alphabet: Alphabet) -> Words:
    """Split every text (null: empty) into its maximal runs of word bytes."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:][:len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    word = alphabet.word[raw]
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    edge = bounds[:-1][bounds[:-1] < len(raw)]
    starts[edge] = word[edge]
    edge = bounds[1:][bounds[1:] > 0] - 1
    ends[edge] = word[edge]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(alphabet.fold[raw[word]], np.concatenate([[0], np.cumsum(end - begin)]),
                 np.searchsorted(begin, bounds), begin, end, bounds)


def text_slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` bytes of text, so memory stays bounded."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def with_text_columns(df: DataFrame, text: str, added: T.StructType,
                      compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``df`` with columns that ``compute`` derives from slices of a text column."""
    ship_package(df.sparkSession)
    schema = T.StructType(df.schema.fields + added.fields)
    names = schema.names

    def run(batches):
        for part in text_slices(batches, text):
            yield pa.RecordBatch.from_arrays([*part.columns, *compute(part.column(text))], names=names)

    return df.mapInArrow(run, schema)


def fresh(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
