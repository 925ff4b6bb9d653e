import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tickcast.llm import contamination
from tickcast.llm.contamination import build_index, contained_items, item_words, match_items, rarity_of, term_numbers, wand

WORDS = [f"w{i}" for i in range(300)]


@pytest.fixture(scope="module")
def items():
    rng = random.Random(1)
    return [(i * 3, " ".join(rng.choices(WORDS, [1 / (k + 1) for k in range(300)], k=rng.randrange(6, 40)))) for i in range(90)]


def index_of(items):
    words = item_words([text for _, text in items])
    return build_index([i for i, _ in items], words, rarity_of(words))


def test_wand_equals_full_scoring(items):
    index = index_of(items)
    rng = random.Random(2)
    for _ in range(150):
        words = rng.sample(WORDS, 40) + rng.choice(items)[1].split()[::2]
        own = [t for t in np.unique(index.terms) if t in set(item_words([" ".join(words)])[0])]
        terms = np.unique(term_numbers(index, np.array(own, np.uint64)))
        scores = np.zeros(len(index.ids))
        for t in terms:
            span = slice(index.first[t], index.first[t + 1])
            scores[index.items[span]] += index.weights[span]
        for limit in (0.3, 0.6):
            got = dict(wand(index, terms, limit))
            assert got == pytest.approx({i: s for i, s in enumerate(scores) if s >= limit})


def test_planted_items_are_found(items):
    index = index_of(items)
    rng = random.Random(3)
    fill = lambda n: " ".join(f"z{rng.randrange(900)}" for _ in range(n))
    texts = [fill(rng.randrange(300)) + " " + text.upper() + "\n" + fill(rng.randrange(300)) for _, text in items]
    got = match_items(index, pa.array([*texts, None, "", fill(500)]), 0.6, 0.5)
    assert all(i in {m["item_id"] for m in found} for (i, _), found in zip(items, got))
    assert got[-3:] == [[], [], []]


def plain_matches(items, text, stride, k1=1.2, b=0.75):
    """Items whose BM25 share in one passage and whose word sequences pass the limits, by scoring each item in full."""
    held_by = Counter(w for own in items.values() for w in set(own))
    mean = sum(map(len, items.values())) / len(items)
    passages = [set(text[i:i + 2 * stride]) for i in range(0, len(text), stride)]
    runs = lambda words, n: {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}
    out = set()
    for i, own in items.items():
        weight = {w: math.log1p((len(items) - held_by[w] + 0.5) / (held_by[w] + 0.5)) * c / (c + k1 * (1 - b + b * len(own) / mean))
                  for w, c in Counter(own).items()}
        score = max((sum(weight[w] for w in p & set(own)) / sum(weight.values()) for p in passages), default=0)
        halves = [own[:len(own) // 2], own[len(own) // 2:]] if len(own) >= 6 else [own]
        n = 3 if len(own) >= 6 else len(own)
        if score >= 0.6 and all(len(runs(h, n) & runs(text, n)) >= 0.5 * len(runs(h, n)) for h in halves):
            out.add(i)
    return out


@pytest.mark.parametrize("items_per_index", [2000, 17])
def test_matches_equal_full_scoring(spark, items, items_per_index, monkeypatch):
    """For items from one word up, whole, cut and mixed into other text; the number of indexes changes nothing."""
    monkeypatch.setattr(contamination, "MAX_ITEMS", items_per_index)
    rng = random.Random(6)
    tests = dict([*items, (901, "q1"), (902, "q1 q2 q3"), (903, "q4 q5 q6 q7 q8"), (904, "w0 w1 w2 w3")])
    words = {i: text.split() for i, text in tests.items()}
    texts = []
    for i in [*tests] * 2:
        own = words[i][:rng.randrange(1, len(words[i]) + 1)] if rng.random() < 0.5 else words[i]
        texts.append([*rng.choices(WORDS, k=rng.randrange(60)), *own, *rng.choices(["q2", "q3", "q5", "x"], k=rng.randrange(40))])
    frame = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "n int, text string")
    table = spark.createDataFrame(list(tests.items()), "item_id long, text string")
    got = {r.n: {m.item_id for m in r.found} for r in frame.select("n", contained_items(table, "text").alias("found")).collect()}
    stride = {i: max(len(words[j]) for j in part) for k in range(0, len(words), items_per_index)
              for part in [sorted(words)[k:k + items_per_index]] for i in part}
    for n, text in enumerate(texts):
        assert got[n] == {i for i in words if i in plain_matches(words, text, max(8, stride[i]))}


def test_half_an_item_is_not_enough(spark, items):
    halves = [(i, " ".join(text.split()[:len(text.split()) // 2])) for i, text in items if len(text.split()) > 20]
    frame = spark.createDataFrame(halves, "item_id long, text string")
    tests = spark.createDataFrame([*items, (None, "null id and a few words more"), (7, None), (8, "")], "item_id long, text string")
    got = frame.select("item_id", contained_items(tests, "text").alias("found")).collect()
    assert not any(m.item_id == r.item_id for r in got for m in r.found)
    assert frame.select(contained_items(tests.limit(0), "text").alias("found")).where("size(found) > 0").count() == 0
