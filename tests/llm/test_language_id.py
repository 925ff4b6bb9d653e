import numpy as np
import pytest
from pyspark.sql import functions as F

from tickcast.llm import jobs
from tickcast.llm.language_id import code_lengths, predict_language, train


def slow_bits(trees, text):
    """The same sum, one byte at a time."""
    total, symbols = np.zeros(len(trees.languages)), [int(trees.codes[b]) for b in text.encode()]
    for i, symbol in enumerate(symbols):
        node = 0
        for depth, before in enumerate(reversed(symbols[max(0, i - len(trees.level) + 2):i]), 1):
            deeper = int(trees.child[node, before])
            if deeper == node:
                break
            node = deeper
        total += trees.bits[node, symbol]
    return total


@pytest.fixture(scope="module")
def trees():
    return train({"xx": ["abab abba " * 30, "ab"], "yy": ["cdcd ddc é " * 30, ""]}, max_contexts=90)


def test_code_lengths(trees):
    texts = ["abba é", "", "zzz cd", "a", "ab" * 40]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    assert np.allclose(code_lengths(trees, data, offsets), [slow_bits(trees, t) for t in texts], atol=1e-3)


def test_probabilities_add_up(trees):
    """Without a letter's code spent twice, the seen symbols of a context use up at most all probability."""
    assert (np.exp2(-trees.bits[:, 1:]).sum(1) <= 1.5).all()


def test_odd_texts(spark, trees):
    frame = spark.createDataFrame([(1, "abab"), (2, None), (3, ""), (4, "12 !?"), (5, "ddc cd"), (6, "ABAB")], "id long, text string")
    got = {r.id: r.p for r in frame.select("id", predict_language(trees, "text").alias("p")).collect()}
    assert [got[i].lang_pred for i in range(1, 7)] == ["xx", "und", "und", "und", "yy", "xx"]
    assert all(0 <= p.score <= 1 for p in got.values()) and got[2].score == 0
    assert frame.select(predict_language(train({}), "text").alias("p")).select("p.*").distinct().collect() == [("und", 0.0)]


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = jobs.language_by_code_length(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    row = got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert row[0] > 0.97 and row[1] > 100
