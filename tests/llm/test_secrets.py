import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tickcast.llm import secrets, word_labels
from tickcast.llm.text_arrays import text_blocks

# All secrets here are made up for the tests.
PROSE = "The river rose on 12 May 2021 and the town of 4,500 people moved to higher ground. Call 555 0199 or see page 31. "


@pytest.fixture(scope="module")
def field():
    rng = random.Random(2)
    texts = [PROSE * rng.randint(1, 9) + f'token = "{rng.getrandbits(160):040x}" and so on.' for _ in range(150)]
    return secrets.train_on_texts(texts)


def found(field, text):
    block, = text_blocks(pa.array([text]))
    return [text[a:b] for a, _, b in secrets.tagged_spans(field, block).get(0, [])]


def test_notations_that_training_and_patterns_have_not_met(field):
    rng, hits = random.Random(8), 0
    stock = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789"
    for i in range(100):
        value = "".join(rng.choice(stock) for _ in range(rng.randint(20, 36))) + "7"
        text = PROSE + ["door-code: {}", "unlock with {} today", "deploy_key => {}", "cookie={};"][i % 4].format(value) + " " + PROSE
        assert not secrets.pattern_spans(text)
        hits += found(field, text) == [value]
    assert hits >= 90
    assert not found(field, PROSE * 20 + "Flight LH1234567 left at 2021-05-12T10:15:00Z with 1234567890123 parts.")


def test_patterns_against_plain_scans():
    rng = random.Random(1)
    pieces = ["token", "TOKEN", "api_key", "apikey", "pass", "word", "secret", "ſecret", "=", ":", " ", '"', "'", "abc", "12345", "AKIA", "ABCDEFGH",
              "0123456789ab", "é", "/x.y-", "\n", "toKen"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(14))
        assert secrets.pattern_spans(text) == sorted(plain_spans(text))
    assert secrets.pattern_spans("token=token=abcdef")[0] == (0, 0, 18)


def plain_spans(text):
    """The same spans, one character at a time."""
    run = lambda at, chars: next((i for i in range(at, len(text)) if text[i] not in chars), len(text))
    low = "".join(c.lower() if c.isascii() else c for c in text)
    letters = "abcdefghijklmnopqrstuvwxyz"
    value = letters + letters.upper() + "0123456789+/_.=-"

    def assign(at):
        for key in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if low.startswith(key, at):
                i = at + len(key)
                i += text[i:i + 1] in ('"', "'") and i < len(text)
                i = run(i, " ")
                if text[i:i + 1] not in (":", "="):
                    return None
                i = run(i + 1, " ")
                i += text[i:i + 1] in ('"', "'") and i < len(text)
                end = run(i, value)
                return (end, end - i >= 6) if end > i else None

    def access(at):
        end = run(at + 4, letters.upper() + "0123456789")
        return (end, end - at >= 20) if text.startswith("AKIA", at) and end > at + 4 else None

    def hexadecimal(at):
        end = run(at, "0123456789abcdef")
        return (end, end - at >= 24) if end > at else None

    for kind, match in enumerate((assign, access, hexadecimal)):
        at = 0
        while at < len(text):
            hit = match(at)
            if hit and hit[1]:
                yield at, kind, hit[0]
            at = hit[0] if hit else at + 1


def test_labels_against_all_sequences():
    rng = np.random.default_rng(3)
    for _ in range(40):
        field = word_labels.Field({f: rng.normal(size=3) for f in "abcd"}, rng.normal(size=(3, 3)))
        run = [list(rng.choice(list("abcde"), 2)) for _ in range(rng.integers(1, 6))]
        score = lambda labels: sum(field.after[a, b] for a, b in zip((0, *labels), (*labels, 0))) + sum(
            field.features[f][k] for k, word in zip(labels, run) for f in word if f != "e")
        assert tuple(word_labels.best_labels(field, run)) == max(itertools.product(range(3), repeat=len(run)), key=score)


def test_gradient_against_differences():
    rng = np.random.default_rng(4)
    scores, after, labels = rng.normal(size=(3, 3)), rng.normal(size=(3, 3)), [1, 2, 0]

    def likelihood(scores, after):
        path = lambda own: sum(after[a, b] for a, b in zip((0, *own), (*own, 0))) + sum(scores[i, k] for i, k in enumerate(own))
        return path(labels) - np.log(sum(np.exp(path(own)) for own in itertools.product(range(3), repeat=3)))

    for mine, place in zip(word_labels._gradient(scores, after, labels), range(2)):
        for at in np.ndindex(3, 3):
            step = np.zeros((3, 3))
            step[at] = 1e-5
            up, down = ([scores + s, after] if place == 0 else [scores, after + s] for s in (step, -step))
            assert abs((likelihood(*up) - likelihood(*down)) / 2e-5 - mine[at]) < 1e-6


def test_column(spark, field):
    value = "Zq7" * 8
    rows = [(1, None), (2, ""), (3, f"é pwd: {value} end"), (4, "x " * 300_000 + "secret: abc123"), (5, "token = 'abc'"), (6, f"Secret={value}")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.found for r in frame.select("doc_id", secrets.secret_spans(field, "text").alias("found")).collect()}
    assert [got[i].all_list for i in (1, 2, 5)] == ["", "", ""]
    assert got[3].base_list == "" and got[3].all_list == f"other:7:{7 + len(value)}"
    assert got[4].base_list == "assign:600000:600014" == got[4].all_list
    assert got[6].all_list == got[6].base_list == f"assign:0:{7 + len(value)}"
    assert frame.where("doc_id < 0").select(secrets.secret_spans(None, "text")).count() == 0
