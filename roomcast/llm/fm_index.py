"""An FM-index over a delimited list of words, searched for many words at once with one error."""

from __future__ import annotations

import numpy as np

# Words searched for at a time; their unfinished matches take a few hundred bytes each.
LOT = 20_000


class WordIndex:
    """FM-index of ``0 word 0 word 0 ... 0``, where letters are codes from 1.

    Word i is codes[offsets[i]:offsets[i + 1]]; words are distinct.  Matches grow to the left, one
    letter at a time, as ranges of suffix ranks.  For matches that grow to the right, index
    the reversed words.
    """

    def __init__(self, codes: np.ndarray, offsets: np.ndarray):
        sizes = np.diff(offsets)
        n = len(codes) + len(sizes) + 1
        text = np.zeros(n, dtype=np.int64)
        letters = np.ones(n, dtype=bool)
        letters[np.append(0, offsets[1:] + np.arange(1, len(offsets)))] = False
        text[letters] = codes
        self.size = n
        self.delimiters = len(sizes) + 1
        order = self._suffixes(text, int(sizes.max(initial=0)) + 1)
        self.before = text[order - 1]
        # Letters before the suffixes, sorted by letter, then rank: the place of (letter, rank) is the
        # rank of the suffix that starts with that letter.
        self.steps = np.sort(self.before * n + np.arange(n))
        self.word_at = np.cumsum(~letters)[order] - 1

    @staticmethod
    def _suffixes(text: np.ndarray, longest: int) -> np.ndarray:
        """Places in ``text`` by their suffixes up to the next delimiter."""
        n = len(text)
        bits = max(int(text.max(initial=0)).bit_length(), 1)
        seen = max(60 // bits, 1)
        padded = np.append(text, np.zeros(seen, dtype=np.int64))
        rank, open_ = np.zeros(n, dtype=np.int64), np.ones(n, dtype=bool)
        for i in range(seen):
            letter = np.where(open_, padded[i:i + n], 0)
            open_ &= letter > 0
            rank = (rank << bits) | letter
        ends = np.flatnonzero(text == 0)
        left = ends[np.searchsorted(ends, np.arange(n))] - np.arange(n)
        while seen < longest:
            rank = np.unique(rank, return_inverse=True)[1]
            later = np.where(left >= seen, rank[np.minimum(np.arange(n) + seen, n - 1)], 0)
            rank = rank * n + later
            seen *= 2
        return np.argsort(rank, kind="stable")

    def _extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the suffixes that have ``letter`` before those in each range."""
        return np.searchsorted(self.steps, letter * self.size + low), np.searchsorted(self.steps, letter * self.size + high)

    def _branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every way to extend each range by a letter: which range, letter, new range.

        Equal ranges are looked at once, so the work is bounded by the index's size.
        """
        ranges, which = np.unique(low * (self.size + 1) + high, return_inverse=True)
        start, width = ranges // (self.size + 1), ranges % (self.size + 1) - ranges // (self.size + 1)
        total = np.cumsum(width)
        rows = np.repeat(start - total + width, width) + np.arange(total[-1] if len(total) else 0)
        found = np.unique(np.repeat(np.arange(len(ranges)), width) * self.size + self.before[rows])
        owner, letter = found // self.size, found % self.size
        owner, letter = owner[letter > 0], letter[letter > 0]
        low, high = self._extend(letter, start[owner], start[owner] + width[owner])
        first = np.searchsorted(owner, np.arange(len(ranges) + 1))
        count = np.diff(first)[which]
        total = np.cumsum(count)
        picked = np.repeat(first[which] - total + count, count) + np.arange(total[-1] if len(total) else 0)
        return np.repeat(np.arange(len(which)), count), letter[picked], low[picked], high[picked]

    def one_error(self, codes: np.ndarray, offsets: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a searched and an indexed word that differ by one letter left of the last ``half``.

        The last ``half`` letters match exactly; left of them, exactly one letter is inserted, deleted or
        replaced.  Each pair comes once.
        """
        found = [np.zeros((2, 0), dtype=np.int64)]
        for a in range(0, len(offsets) - 1, LOT):
            query, word = self._search(codes, offsets[a:a + LOT + 1], half)
            pairs = np.unique((query + a) * self.delimiters + word)
            found.append(np.stack([pairs // self.delimiters, pairs % self.delimiters]))
        return tuple(np.concatenate(found, axis=1))

    def _search(self, codes: np.ndarray, offsets: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
        begin = offsets[:-1]
        who, at = np.arange(len(begin)), offsets[1:] - 1
        low, high = np.zeros(len(begin), dtype=np.int64), np.full(len(begin), self.delimiters)
        for _ in range(half):
            low, high = self._extend(codes[at], low, high)
            kept = high > low
            who, at, low, high = who[kept], at[kept] - 1, low[kept], high[kept]
        exact = (who, at, low, high)
        failed = tuple(np.zeros(0, dtype=np.int64) for _ in range(4))
        hits = []
        while len(exact[0]) or len(failed[0]):
            # Matches with their error go on exactly, up to the delimiter before a word.
            who, at, low, high = failed
            whole = at < begin[who]
            letter = np.where(whole, 0, codes[at])
            low, high = self._extend(letter, low, high)
            kept = high > low
            done = whole & kept
            # Delimiters come first among the steps, whose remainder is the rank of the suffix behind.
            hits.append((who[done], self.word_at[self.steps[low[done]]]))
            kept &= ~whole
            failed = [(who[kept], at[kept] - 1, low[kept], high[kept])]
            # Matches without one may take it here: a letter more, another letter, or a letter less.
            who, at, low, high = exact
            more = at >= begin[who]
            failed.append((who[more], at[more] - 1, low[more], high[more]))
            owner, letter, low, high = self._branches(low, high)
            who, at = who[owner], at[owner]
            failed.append((who, at, low, high))
            more = at >= begin[who]
            same = more & (codes[at] == letter)
            other = more & ~same
            failed.append((who[other], at[other] - 1, low[other], high[other]))
            exact = (who[same], at[same] - 1, low[same], high[same])
            failed = tuple(np.concatenate(x) for x in zip(*failed))
        return tuple(np.concatenate(x) for x in zip(*hits)) if hits else (who, at)
