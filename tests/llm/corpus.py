"""Small made-up documents for the tests, with odd rows among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def passage(seed: int, words: int, vocabulary: int = 4000) -> str:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(words))


def rows(texts, first_id: int = 0, source=lambda i: f"s{i % 4}"):
    return [(first_id + i, t, "en", source(i), None if t is None else len(t)) for i, t in enumerate(texts)]


ODD = [None, "", " \n\t ", "one", "Two words", "x" * 50_000, "é ü  ß\x0bÑ\x1f\x00  nbsp", "a b c d", "A B\nC D"]
