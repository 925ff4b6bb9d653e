import random
import re

import pytest

from tickcast.llm.components import connected_components
from tickcast.llm.near_duplicates import near_duplicate_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute_force(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = ({tuple(words[j:j + size]) for j in range(len(words) - size + 1)} or {tuple(words)}) if words else set()
    label = {i: i for i in sets}
    links = [(i, j) for i in sets for j in sets
             if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            low = min(label[i], label[j])
            changed |= label[i] != low or label[j] != low
            label[i] = label[j] = low
    return {i: (len(s), label[i]) for i, s in sets.items()}


def found(frame):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in frame.collect()}


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_equals_brute_force(spark, size, percent):
    rng = random.Random(5)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one\tTWO"), (905, "two one"), (906, "É a b"), (907, "é a b")]
    for base in range(12):
        words = [f"W{rng.randrange(400)}" for _ in range(80)]
        for copy in range(7):
            changed = list(words)
            for _ in range(copy // 2):
                changed[rng.randrange(80)] = f"x{rng.randrange(999)}"
            rows.append((base * 50 + rng.randrange(3) * 7 + copy * 100_000 - 50, " ".join(changed)))
    rows = list(dict(rows).items())
    frame = spark.createDataFrame([(i, t, 1) for i, t in [*rows, (None, "one two")]], "doc_id long, text string, component int")
    assert found(near_duplicate_groups(frame, size, percent)) == brute_force(rows, size, percent)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, 101), (103, 101), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {101: 100, 103: 100}
