"""Credentials in text: known forms, and strings of high sliding-window entropy."""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roomcast.llm.words import with_text_columns

# Known forms: kind, pattern, group to measure, and least length of that group.
KNOWN = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
]
# Every match of a pattern has one of these strings in its lower-cased text.
HINTS = {"assign": ("passw", "secret", "token", "apikey", "api_key"), "access": ("akia",), "hex": ("",)}

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
# Character classes, narrowest first: the characters, and the least bits a character in some window.
CLASSES = [
    ("digits", frozenset("0123456789-"), math.inf),
    ("hexadecimal", frozenset("0123456789abcdefABCDEF-"), 3.0),
    ("base64", frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"), 3.6),
]
# Random-looking strings that are no secrets: identifiers in the 8-4-4-4-12 form,
# names made of letters alone, and paths.
ALLOWED = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[A-Za-z]*([-_/=+][A-Za-z]*)*"
                     r"|/?([a-z0-9_-]{1,15}/)+[a-z0-9_-]{0,15}")

ENTROPY_TERM = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]

FOUND = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def hot_range(text: str, least: float) -> tuple[int, int] | None:
    """From the first to the last window with at least ``least`` bits a character.

    The window's counts change by one character in and one out at each step, and
    its entropy is log2(w) - sum(n * log2(n)) / w.
    """
    counts: dict[str, int] = {}
    total, first, last = 0.0, None, 0
    most = (math.log2(WINDOW) - least) * WINDOW + 1e-9
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += ENTROPY_TERM[n + 1] - ENTROPY_TERM[n]
        if i >= WINDOW - 1:
            if total <= most:
                first, last = (i - WINDOW + 1 if first is None else first), i + 1
            old = text[i - WINDOW + 1]
            n = counts[old]
            counts[old] = n - 1
            total += ENTROPY_TERM[n - 1] - ENTROPY_TERM[n]
    return None if first is None else (first, last)


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` by start, then kind: known forms, then entropy finds outside them."""
    lower = text.lower()
    spans = []
    for order, (kind, pattern, group, least) in enumerate(KNOWN):
        if any(hint in lower for hint in HINTS[kind]):
            spans += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text)
                      if m.end(group) - m.start(group) >= least]
    done = 0
    for a, b in [*sorted((start, end) for start, _, _, end in spans), (len(text), len(text))]:
        for m in CANDIDATE.finditer(text, done, a):
            if ALLOWED.fullmatch(m[0]):
                continue
            chars = set(m[0])
            least = next(bits for _, members, bits in CLASSES if chars <= members)
            if hot := hot_range(m[0], least):
                spans.append((m.start() + hot[0], len(KNOWN), "entropy", m.start() + hot[1]))
        done = max(done, b)
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def scan_secrets(docs: DataFrame, text: str = "text", name: str = "secrets") -> DataFrame:
    """``docs`` with an array of the secrets in each whole text (null: none).

    start and end are positions in characters, end exclusive.  The kinds are
    assign, access, hex and entropy.
    """
    def find(texts: pa.Array) -> list[pa.Array]:
        found = [[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t or "")] for t in texts.to_pylist()]
        return [pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))]

    return with_text_columns(docs, text, T.StructType([T.StructField(name, FOUND)]), find)
