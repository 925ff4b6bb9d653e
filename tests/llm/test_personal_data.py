import re

import numpy as np
import pytest

from tickcast.llm.personal_data import (KINDS, NOTATIONS, is_card, made_up, pattern_spans, personal_spans, regions, sample_texts,
                                        tag_characters, train_on_patterns, written, _symbols)
from tickcast.llm.span_tagger import best_labels, label_scores, loss_and_gradient, new_weights

# All addresses and numbers here are made up for the tests.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
TEXTS = ["a.b@c.de x@y @z.de q@@w.de a@b.c_d@e.f a@b.c@d.e %@-.-", "1.2.3.4.5.6.7.8 300.1.1.1 1.1.1.256 0001.2.3.4 1.2.3",
         "4111 1111 1111 1111, 4111-1111-1111-1112 é 41111111111111110 0000000000000000000", "+1 (375) 555-4393. +49 30 1234567 +1 2 +1+12345678901",
         "", "é" * 30 + " ü@x.de " + "x" * 300 + "@y.com", "9" * 400]


@pytest.mark.parametrize("text", TEXTS)
def test_patterns(text):
    base = pattern_spans(text)
    assert [(a, b) for a, k, b in base if k == 0] == [m.span() for m in EMAIL.finditer(text)]
    assert [(a, b) for a, k, b in base if k == 1] == [m.span() for m in IP.finditer(text) if all(int(x) < 256 for x in m[0].split("."))]


def test_card_and_phone():
    assert written(pattern_spans(TEXTS[2])).startswith("card:0:19") and not is_card("4111-1111-1111-1112")
    assert [k for _, k, _ in pattern_spans(TEXTS[3])].count(3) == 3


def test_long_runs_of_zeros():
    text = "0" * 5000 + "1.2.3.4 " + "0" * 5000 + ".1.2.256"
    assert [(a, b) for a, k, b in pattern_spans(text) if k == 1] == [(0, 5007)]


def test_gradient_and_viterbi():
    rng = np.random.default_rng(1)
    weights = new_weights(4, 3, 2, rng)
    weights["crf"] += rng.normal(size=(3, 3)).astype(np.float32)
    symbols, labels = rng.integers(0, 4, (6, 5)), rng.integers(0, 3, (6, 5))
    _, gradient = loss_and_gradient(weights, symbols, labels)
    for name, value in weights.items():
        place = tuple(rng.integers(0, s) for s in value.shape)
        slope = []
        for shift in (0.01, -0.01):
            moved = weights | {name: value.copy()}
            moved[name][place] += shift
            slope.append(loss_and_gradient(moved, symbols, labels)[0])
        assert gradient[name][place] == pytest.approx((slope[0] - slope[1]) / 0.02, abs=2e-3), name
    scores, best = label_scores(weights, symbols), best_labels(weights, symbols)
    total = lambda path: sum(scores[t, 0, k] for t, k in enumerate(path)) + sum(weights["crf"][a, b] for a, b in zip(path, path[1:]))
    assert total(best[:, 0]) == pytest.approx(max(map(total, np.ndindex(*[3] * 6))), abs=1e-4)


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")


@pytest.fixture(scope="module")
def tagger(documents):
    return train_on_patterns(sample_texts(documents, max_texts=300))


def test_notations_that_patterns_miss(spark, documents, tagger):
    """New values in notations of the training, and some notations it has not seen, inside real texts."""
    rng = np.random.default_rng(12)
    unseen = ["{w}_{w} @ {w}.example", "{b} .{b} .{b} .{b}", "{c:~}", "({d}{d}{d}{d}) {d}{d}{d} {d}{d}{d}"]
    texts = [r.text.split(" ") for r in documents.where("length(text) between 500 and 5000 and doc_id % 7 = 3").orderBy("doc_id").limit(400).collect()]
    rows, truth = [], {}
    for i, words in enumerate(texts):
        kind = i % 4
        value = made_up(unseen[kind] if i % 5 == 0 else rng.choice(NOTATIONS[kind]), rng)
        before = " ".join(words[:rng.integers(len(words))]) + " "
        rows.append((i, before + value + " " + words[-1]))
        truth[i] = f"{KINDS[kind]}:{len(before)}:{len(before) + len(value)}"
    got = {r.id: r.p for r in spark.createDataFrame(rows, "id long, text string").select("id", personal_spans(tagger, "text").alias("p")).collect()}
    by_patterns = sum(truth[i] in p.base_list.split(",") for i, p in got.items())
    hits = sum(truth[i] in p.all_list.split(",") for i, p in got.items())
    assert by_patterns < 20 and hits > 340


def test_regions_leave_out_no_pattern(tagger):
    for text in [*TEXTS, "x" * 200 + " a@b.cd " + "y" * 200]:
        low, high = regions(_symbols(np.frombuffer(text.encode(), np.uint8)), np.array([0, len(text)]))
        assert all(any(x <= a and b <= y or b - a > 40 for x, y in zip(low, high)) for a, _, b in pattern_spans(text))


def test_trained_tagger(spark, documents, tagger):
    held_out = [r.text for r in documents.where("text like '%@%'").orderBy("doc_id").limit(150).collect()]
    right = wrong = missed = 0
    for text in held_out:
        data = np.frombuffer(text.encode(), np.uint8)
        labels, truth = tag_characters(tagger, _symbols(data), np.array([0, len(text)])), np.zeros(len(text), int)
        for a, k, b in pattern_spans(text):
            truth[a:b] = k + 1
        right += ((labels == truth) & (truth > 0)).sum()
        wrong += ((labels != truth) & (labels > 0)).sum()
        missed += ((labels != truth) & (truth > 0)).sum()
    assert right / (right + missed) > 0.9 and right / (right + wrong) > 0.9

    rows = [(1, "the of and call (375) 555-4393 today, thonre and then"), (2, None), (3, ""), (4, "nothing here"), (5, TEXTS[0]), (6, "é +1 (375) 555-4393")]
    got = {r.id: r.p for r in spark.createDataFrame(rows, "id long, text string").select("id", personal_spans(tagger, "text").alias("p")).collect()}
    assert got[1].base_list == "" and got[1].all_list == "phone:16:30"
    assert all(got[i].all_list == "" for i in (2, 3, 4))
    assert got[5].base_list == written(pattern_spans(TEXTS[0])) and got[6].all_list == "phone:2:19"
    assert {s.kind for s in got[5].base} <= set(KINDS)
