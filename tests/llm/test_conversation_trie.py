import hashlib
import random
import re
from collections import defaultdict

import pytest

from roomcast.llm.conversation_trie import conversation_trie
from roomcast.llm.list_ranking import rank_list

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations):
    """Rows of the trie from ``{conv_id: [(role, text), ...]}``, node by node."""
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                 leaves[node], saved[node], hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


# Made-up turns, few enough that conversations often share their openings.
SAID = [("user", "a b"), ("user", " c\td e"), ("assistant", ""), ("assistant", "x" * 30_000), ("", "f"), ("user", "")]


@pytest.mark.parametrize("one_task", [10, 1 << 20])
def test_matches_a_plain_trie(spark, one_task):
    rng = random.Random(one_task)
    conversations = {c * 3000: [rng.choice(SAID) for _ in range(rng.choice([0, 1, 2, 2, 3, 6]))] for c in range(-5, 60)}
    conversations |= {c: [SAID[1]] * 2 for c in range(500, 530)}
    rows = [(c, None if i == 0 else i, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", None)], TURNS).repartition(4)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 500, None]], "conv_id long")
    got = [tuple(r) for r in conversation_trie(turns, ids, one_task=one_task).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_trie(conversations)


def test_one_long_conversation_and_repeated_turns(spark):
    rows = [(7, i // 2, "user", f"t{i // 2}", None) for i in range(600)]
    got = {tuple(r) for r in conversation_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == plain_trie({7: [("user", f"t{i // 2}") for i in range(600)]})


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).collect() == []


@pytest.mark.parametrize("size, one_task", [(30, 1), (300, 60), (300, 1 << 20)])
def test_list_places(spark, size, one_task):
    items = [i * 7 % 1009 for i in range(size)]
    links = spark.createDataFrame(list(zip(items, [*items[1:], -1])), "item long, next long").repartition(3, "item")
    assert {r.item: r.place for r in rank_list(links, one_task).collect()} == {x: i for i, x in enumerate(items)}
