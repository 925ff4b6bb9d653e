import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tickcast.llm import string_exchange
from tickcast.llm.repeated_bytes import remove_repeated_bytes, string_packets


def brute_force(rows, width):
    texts = {i: (t or "").encode() for i, t in rows}
    smallest = {}
    for i in sorted(texts):
        for j in range(len(texts[i]) - width + 1):
            smallest.setdefault(texts[i][j:j + width], i)
    out = {}
    for i, own in texts.items():
        gone = bytearray(len(own))
        for j in range(len(own) - width + 1):
            if smallest[own[j:j + width]] < i:
                gone[j:j + width] = b"\1" * width
        spans = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        kept = bytes(b for b, g in zip(own, gone) if not g)
        out[i] = (len(own), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def found(frame):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in frame.collect()}


@pytest.mark.parametrize("width,gram", [(50, 16), (20, 6)])
def test_equals_brute_force(spark, width, gram):
    a = "".join(chr(97 + i * i * 7 % 26) for i in range(300)) + "é" * 40
    b = " ".join(str(i * i) for i in range(90))
    rows = [(5, a), (3, b), (9, b[40:] + a[:90]), (10, None), (11, ""), (12, "x" * 49), (13, "x" * 50), (14, "x" * 200), (2, "x" * 120),
            (20, a), (21, a), (22, a), (23, a[20:90]), (-4, b[100:160]), (30, b[100:155] + "!" + b[155:230] + b[100:151]), (31, "é" * 60)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in [*rows, (None, a)]], "doc_id long, text string, covered string")
    for parts in (1, 5):
        assert found(remove_repeated_bytes(frame.repartition(parts), width, gram)) == brute_force(rows, width)


@pytest.mark.parametrize("often", [1, 100])
def test_common_bytes(spark, monkeypatch, often):
    monkeypatch.setattr(string_exchange, "COMMON_STRINGS", often)
    monkeypatch.setattr(string_exchange, "SEEN_OFTEN", 1)
    rng = random.Random(5)
    rows = [(i, "".join(rng.choices("abc", k=rng.randrange(40)) + ["a passage of all texts"] * (i % 3) + rng.choices("ab", k=30))) for i in range(150)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert found(remove_repeated_bytes(frame, 12, 5)) == brute_force(rows, 12)


def test_common_passage_does_not_fill_one_bucket(spark, monkeypatch):
    monkeypatch.setattr(string_exchange, "COMMON_STRINGS", 200)
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    passage = letters(70)
    frame = spark.createDataFrame([(i, letters(60) + passage + letters(60)) for i in range(3000)], "doc_id long, text string")
    packets = string_packets(frame, frame, 50, 16, 8).groupBy("bucket").agg(F.sum(F.length("strings")))
    assert sum(size or 0 for _, size in packets.collect()) < 100_000


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_corpus(spark, data_root):
    frame = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = [(r.doc_id, r.text) for r in frame.select("doc_id", "text").collect()]
    assert found(remove_repeated_bytes(frame)) == brute_force(rows, 50)
