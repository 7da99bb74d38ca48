"""Canonical length-limited Huffman codes over token ids, packed and read with array operations."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Tokens between two bit-offset checkpoints; all stretches of a block are decoded side by side.
STRETCH = 64


def code_lengths(counts: np.ndarray, most: int) -> np.ndarray:
    """Best code length of each symbol, at most ``most`` bits (0 for symbols without counts).

    Package-merge: ``most`` times, the lightest items pair up into packages that join
    the symbols again.  A symbol's length is the number of levels at which it is
    among the items that the cheapest solution takes.
    """
    lengths = np.zeros(len(counts), dtype=np.uint8)
    used = np.flatnonzero(counts)
    if len(used) > 1 << most:
        raise ValueError(f"{len(used)} symbols don't fit codes of {most} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    levels, packages = [], np.empty(0)
    for _ in range(most):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(weights))
        items = items[order]
        packages = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for symbols in reversed(levels):
        taken = int(symbols[:take].sum())
        lengths[used[:taken]] += 1
        take = 2 * (take - taken)
    return lengths


@dataclass(frozen=True)
class Code:
    """The canonical code with the given lengths: shorter codes first, then smaller symbols."""

    lengths: np.ndarray

    @property
    def width(self) -> int:
        return int(self.lengths.max(initial=1))

    def codes(self) -> np.ndarray:
        order = np.lexsort((np.arange(len(self.lengths)), self.lengths))
        order = order[self.lengths[order] > 0]
        room = np.left_shift(1, self.width - self.lengths[order].astype(np.int64))
        codes = np.zeros(len(self.lengths), dtype=np.uint64)
        codes[order] = (np.cumsum(room) - room) >> (self.width - self.lengths[order].astype(np.int64))
        return codes

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Symbol and length by the next ``width`` bits."""
        order = np.lexsort((np.arange(len(self.lengths)), self.lengths))
        order = order[self.lengths[order] > 0]
        room = np.left_shift(1, self.width - self.lengths[order].astype(np.int64))
        symbols = np.zeros(1 << self.width, dtype=np.uint32)
        symbols[:room.sum()] = np.repeat(order, room)
        return symbols, self.lengths[symbols].astype(np.int64)


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' codes as one bit stream, and the bit offset of every STRETCH-th id."""
    if not len(ids):
        return b"", np.empty(0, dtype=np.int64)
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    at = ends - size
    word, code = at >> 6, codes[ids]
    room = 64 - (at & 63) - size
    fits = np.where(room >= 0, code << np.maximum(room, 0).astype(np.uint64), code >> np.maximum(-room, 0).astype(np.uint64))
    out = np.zeros((int(ends[-1]) + 63) // 64 + 1, dtype=np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    out[word[first]] = np.bitwise_or.reduceat(fits, first)
    over = room < 0
    out[word[over] + 1] |= code[over] << (64 + room[over]).astype(np.uint64)
    return out.astype(">u8").tobytes()[:(int(ends[-1]) + 7) // 8], at[::STRETCH]


def unpack(payload: bytes, checkpoints: np.ndarray, n: int, table: tuple[np.ndarray, np.ndarray], width: int) -> np.ndarray:
    """The ``n`` ids of a stream, all stretches in step through the decoding table."""
    raw = np.frombuffer(payload + bytes(8), dtype=np.uint8).astype(np.uint64)
    ahead = raw[:-4] << 32 | raw[1:-3] << 24 | raw[2:-2] << 16 | raw[3:-1] << 8 | raw[4:]
    symbols, lengths = table
    at = checkpoints.astype(np.int64)
    out = np.empty((len(at), STRETCH), dtype=np.uint32)
    last = len(ahead) - 1
    mask = np.uint64((1 << width) - 1)
    for i in range(STRETCH):
        bits = (ahead[np.minimum(at >> 3, last)] >> (40 - width - (at & 7)).astype(np.uint64)) & mask
        out[:, i] = symbols[bits]
        at = at + lengths[bits]
    return out.ravel()[:n]
