import hashlib
import random
from collections import defaultdict

import pytest

from tickcast.llm import prefix_trie
from tickcast.llm.prefix_trie import prefix_nodes


def plain_nodes(conversations):
    """The same nodes from a dictionary of prefixes; conversations: id -> [(role, text)]."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = lambda n: [m for m in members if len(m) == len(n) + 1 and m[:-1] == n]
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children(node)),
                 sum(not children(n) for n in below), sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.fixture(scope="module")
def conversations():
    """Made up for the test: short texts from a small stock, so that many conversations begin alike."""
    rng = random.Random(3)
    out = {c: [(rng.choice(["user", ""]), rng.choice(["a b", "c", "", "d e f"])) for _ in range(rng.randint(0, 5))] for c in range(60)}
    return out | {c: [("user", "the same words"), ("assistant", "again and again")] for c in range(100, 140)} | {
        200: [("user", f"turn {i}") for i in range(300)], 201: []}


@pytest.fixture(scope="module")
def frames(spark, conversations):
    rows = [(c, None if d == 0 else d, r or None, t or None, 0) for c, turns in conversations.items() for d, (r, t) in enumerate(turns)]
    rows += [(None, 1, "user", "lost", 0)]
    return (spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(5),
            spark.createDataFrame([(c,) for c in conversations], "conv_id long"))


def test_nodes(frames, conversations):
    got = list(map(tuple, prefix_nodes(*frames).collect()))
    assert len(got) == len(set(got)) and set(got) == plain_nodes(conversations)


def test_screening_changes_nothing(frames, conversations, monkeypatch):
    """With every prefix taken for a shared one, the exact grouping alone gives the same nodes."""
    count = prefix_trie.count_min
    monkeypatch.setattr(prefix_trie, "count_min", lambda chain, slots: count(chain, slots) * 0 + 2)
    assert set(map(tuple, prefix_nodes(*frames).collect())) == plain_nodes(conversations)


def test_one_and_no_conversation(spark, frames):
    turns, _ = frames
    one = turns.where("conv_id = 200")
    assert set(map(tuple, prefix_nodes(one).collect())) == plain_nodes({200: [("user", f"turn {i}") for i in range(300)]})
    assert prefix_nodes(turns.where("conv_id < 0")).count() == 0
