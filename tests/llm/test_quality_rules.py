import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from tickcast.llm import jobs
from tickcast.llm.quality_rules import COUNTS, judge_quality, text_counts, train_forest
from tickcast.llm.text_arrays import text_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    seen, dup_lines = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup_lines += line in seen
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup_lines, len(covered)]


def test_counts():
    texts = ["a b c\na b c\n\na b c ", None, "", "é# ü|* x\n é# ü|* x", " \n \n", "x " * 60, "one two three one two three four",
             "same\nother\nsame\n", "a b", "\n\nq\nq"]
    got = [row for t in text_blocks(pa.array(texts), 12) for row in text_counts(t)[:, :len(COUNTS)].tolist()]
    assert got == [plain_counts(t) for t in texts]


def test_without_labels(spark):
    frame = spark.createDataFrame([(1, "w " * 60), (2, " ".join(map(str, range(60)))), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert train_forest(frame, labels) is None
    assert [r[0] for r in frame.orderBy("doc_id").select(judge_quality(None, "text").kept).collect()] == [False, True, False]


def test_separates_labelled_texts(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = jobs.quality_verdicts(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("not base_failed")
    kept = {r.quality: r[1] for r in got.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.1
