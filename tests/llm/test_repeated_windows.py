import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tickcast.llm import string_exchange
from tickcast.llm.repeated_windows import remove_repeated_windows, window_packets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, width):
    words = {i: WORD.findall(t or "") for i, t in rows}
    smallest = {}
    for i in sorted(words):
        for j in range(len(words[i]) - width + 1):
            smallest.setdefault(tuple(words[i][j:j + width]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for j in range(len(own) - width + 1):
            if smallest[tuple(own[j:j + width])] < i:
                gone.update(range(j, j + width))
        kept = " ".join(w for j, w in enumerate(own) if j not in gone)
        out[i] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def found(frame):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in frame.collect()}


@pytest.mark.parametrize("width", [13, 4])
def test_equals_brute_force(spark, width):
    a = " ".join(f"w{i * 7 % 31}" for i in range(60))
    b = " ".join(f"v{i}" for i in range(40))
    rows = [(5, a), (3, "x y  z\t" + b), (9, b.replace(" ", "\n ") + " " + a), (10, None), (11, ""), (12, "  \n"),
            (1, "so " * 50), (2, "so " * 14 + "é ü so"), (20, a), (21, a[:40]), (-4, " ".join(f"v{i}" for i in range(10, 30)))]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in [*rows, (None, a)]], "doc_id long, text string, covered string, first int")
    assert found(remove_repeated_windows(frame.repartition(3), width)) == brute_force(rows, width)


@pytest.mark.parametrize("often", [1, 30, 300])
def test_common_words(spark, monkeypatch, often):
    monkeypatch.setattr(string_exchange, "COMMON_STRINGS", often)
    monkeypatch.setattr(string_exchange, "SEEN_OFTEN", 1)
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices("abc", k=rng.randrange(30)) + ["p q r s t u v w"] * (i % 3) + rng.choices("ab", k=20))) for i in range(150)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert found(remove_repeated_windows(frame, 6)) == brute_force(rows, 6)


def test_common_passage_does_not_fill_one_bucket(spark, monkeypatch):
    monkeypatch.setattr(string_exchange, "COMMON_STRINGS", 200)
    rng = random.Random(6)
    words = lambda n: [f"{rng.randrange(10**6)}" for _ in range(n)]
    passage = words(20)
    frame = spark.createDataFrame([(i, " ".join(words(15) + passage + words(15))) for i in range(3000)], "doc_id long, text string")
    packets = window_packets(frame, 13, 3, 8).groupBy("bucket").agg(F.sum(F.length("strings")))
    sizes = [size for _, size in packets.collect()]
    assert max(sizes) < 1.5 * sum(sizes) / 8


def test_empty_table(spark):
    assert remove_repeated_windows(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_corpus(spark, data_root):
    frame = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = [(r.doc_id, r.text) for r in frame.select("doc_id", "text").collect()]
    assert found(remove_repeated_windows(frame)) == brute_force(rows, 13)
