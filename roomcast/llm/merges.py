"""The merge rules of a BPE model, applied to many words at once."""

from __future__ import annotations

from functools import cached_property
from itertools import chain, repeat

import numpy as np

WORD_END = "</w>"
NEVER = np.iinfo(np.int64).max
# How byte-level models write each byte: visible Latin-1 signs as themselves, the others as U+0100 onwards.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SIGNS = {b: chr(b) for b in VISIBLE} | {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(VISIBLE)))}


class PairTable:
    """Values by non-negative long keys, in a few hash tables: keys that share a slot go on to the next one."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.levels = []
        factor, bits = 0x9E3779B97F4A7C15, 18
        while len(keys):
            slots, first = np.unique(self._slots(keys, factor, bits), return_index=True)
            held, value = np.full(1 << bits, -1), np.full(1 << bits, NEVER)
            held[slots], value[slots] = keys[first], values[first]
            self.levels.append((factor, bits, held, value))
            keys, values = np.delete(keys, first), np.delete(values, first)
            factor, bits = factor * 0xD6E8FEB86659FD93 % (1 << 64), 14

    @staticmethod
    def _slots(keys: np.ndarray, factor: int, bits: int) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(factor)) >> np.uint64(64 - bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The values of ``keys``, NEVER for unknown ones."""
        out = np.full(len(keys), NEVER)
        for factor, bits, held, value in self.levels:
            at = self._slots(keys, factor, bits)
            np.copyto(out, value[at], where=held[at] == keys)
        return out


class Merges:
    """The merge rules of a BPE model whose last piece of a word carries an end mark."""

    def __init__(self, model: dict):
        self.vocab: dict[str, int] = model["vocab"]
        self.size = max(self.vocab.values(), default=0) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rank = {(self.vocab[a], self.vocab[b]): i for i, (a, b) in enumerate(pairs)}
        self.made = np.array([self.vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.inner = {t: i for t, i in self.vocab.items() if not t.endswith(WORD_END)}
        self.last = {t[:-len(WORD_END)]: i for t, i in self.vocab.items() if t.endswith(WORD_END)}
        self.longest = max(map(len, self.inner), default=0)
        keys = np.array([a * self.size + b for a, b in self.rank], dtype=np.int64)
        self.ranks = PairTable(keys, np.arange(len(keys)))

    @cached_property
    def edges(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each token the tokens on its right and on its left edge, outermost first.

        With each comes the rank of the merge that takes it up (never, for the token itself).
        """
        return [self._edge(side) for side in (1, 0)]

    @cached_property
    def sound(self) -> np.ndarray:
        """Which tokens are what merging makes of their own letters."""
        sound = np.zeros(self.size, dtype=bool)
        for tokens, marked in ((self.inner, False), (self.last, True)):
            ids, owner = self.merged(list(tokens), marked)
            whole = np.bincount(owner, minlength=len(tokens))[owner] == 1
            made = np.fromiter(tokens.values(), np.int64, len(tokens))
            sound[ids[whole & (ids == made[owner])]] = True
        return sound

    def merged(self, words: list[str], marked: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Exact tokens of words, all in one row, and each token's word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ids = np.fromiter(map(self.inner.get, chain.from_iterable(words), repeat(-1)), np.int64, int(sizes.sum()))
        if marked:
            full = np.flatnonzero(sizes)
            ids[np.cumsum(sizes)[full] - 1] = [self.last.get(words[i][-1], -1) for i in full.tolist()]
        return self.merge(ids, np.repeat(np.arange(len(words)), sizes))

    def _edge(self, side: int) -> tuple[np.ndarray, np.ndarray]:
        part = np.full(self.size, -1, dtype=np.int64)
        when = np.full(self.size, NEVER)
        for pair, rank in self.rank.items():
            part[self.made[rank]], when[self.made[rank]] = pair[side], rank
        tokens, taken = [np.arange(self.size)], [np.full(self.size, NEVER)]
        while True:
            token = tokens[-1]
            below = np.where(token >= 0, part[token], -1)
            if (below < 0).all():
                return np.stack(tokens), np.stack(taken)
            tokens.append(below)
            taken.append(when[token])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.ranks.get(np.maximum(left * self.size + right, 0))
        ranks[(left < 0) | (right < 0)] = NEVER
        return ranks

    def merge(self, ids: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of many words at once: ``ids`` of word ``owner``, in order.

        In each step every word merges its lowest-ranked pair, at all of the pair's places from the left.
        """
        done = []
        while len(ids):
            rank = np.append(np.where(owner[1:] == owner[:-1], self._ranks(ids[:-1], ids[1:]), NEVER), NEVER)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(ids)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            settled = lowest == NEVER
            done.append((ids[settled], owner[settled]))
            if settled.all():
                break
            ids, owner, hit = ids[~settled], owner[~settled], (rank == lowest)[~settled]
            rank = rank[~settled]
            # Of overlapping places, every second one merges.
            place = np.arange(len(hit))
            opening = hit & ~np.append(False, hit[:-1])
            hit &= (place - np.maximum.accumulate(np.where(opening, place, 0))) % 2 == 0
            ids[hit] = self.made[rank[hit]]
            kept = ~np.append(False, hit[:-1])
            ids, owner = ids[kept], owner[kept]
        if not done:
            return ids, owner
        ids, owner = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return ids[order], owner[order]

    def guess(self, piece: str) -> list[int]:
        """The longest known token at each place, from the left."""
        ids, at, n = [], 0, len(piece)
        while at < n:
            token = self.last.get(piece[at:]) if n - at <= self.longest + 1 else None
            end = n
            if token is None:
                for end in range(min(n - 1, at + self.longest), at, -1):
                    token = self.inner.get(piece[at:end])
                    if token is not None:
                        break
            ids.append(-1 if token is None else token)
            at = max(end, at + 1)
        return ids

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between each two neighbouring tokens alone.

        A merge across the border needs a token on the left one's right edge and one on the
        right one's left edge, and must come before either is taken up on its own side; of
        equal merges the left one comes first.
        """
        (tokens_l, taken_l), (tokens_r, taken_r) = self.edges
        fits = self.sound[left] & self.sound[right]
        rows = np.flatnonzero(fits)
        for i in range(len(tokens_l)):
            rows = rows[tokens_l[i, left[rows]] >= 0]
            inner = rows
            for j in range(len(tokens_r)):
                inner = inner[(tokens_r[j, right[inner]] >= 0) & fits[inner]]
                if not len(inner):
                    break
                rank = self._ranks(tokens_l[i, left[inner]], tokens_r[j, right[inner]])
                broken = (rank < taken_l[i, left[inner]]) & (rank <= taken_r[j, right[inner]])
                fits[inner[broken & (rank < NEVER)]] = False
        return fits

    def encode(self, pieces: list[str]) -> list[list[int]]:
        """Exact tokens of every piece."""
        found = [self.guess(p) for p in pieces]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(found)), sizes)
        wrong = [owner[~self.sound[flat] | (flat < 0)]]
        near = np.flatnonzero((owner[1:] == owner[:-1]) & (flat[1:] >= 0) & (flat[:-1] >= 0))
        pairs, which = np.unique(flat[near] * self.size + flat[near + 1], return_inverse=True)
        wrong.append(owner[near[~self.compatible(pairs // self.size, pairs % self.size)[which]]])
        failing = np.unique(np.concatenate(wrong)).tolist()
        ids, owner = self.merged([pieces[i] for i in failing])
        ids, owner = ids[ids >= 0], owner[ids >= 0]
        cuts = np.searchsorted(owner, np.arange(len(failing) + 1)).tolist()
        ids = ids.tolist()
        for i, a, b in zip(failing, cuts, cuts[1:]):
            found[i] = ids[a:b]
        return found
