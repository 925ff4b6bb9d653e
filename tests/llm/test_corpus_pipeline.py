from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline


def test_stages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids, kept = docs.columns, set(), []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        kept.append(len(ids))
        if stage is not corpus_pipeline.write_tokens:
            assert docs.columns == columns
    assert 1000 > kept[0] > kept[1] > kept[2] >= kept[3] == kept[4] > 500


def test_odd_rows(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(1, text, None, None), (2, text, "en", "a"), (3, None, "en", "a"), (4, "", None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1}


def test_repeated_rows_and_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(80)) for name in "abc"]
    rows = [(1, texts[0], None, "s")] * 3 + [(1, texts[1], None, "s"), (2, texts[0], "en", "s"), (3, texts[2], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, texts[0]), (1, texts[1]), (3, texts[2])]
    copies = Counter(corpus_pipeline.mix(spark, docs, "").collect())
    assert copies and max(copies.values()) <= 2


def test_rows_without_id_pass_the_near_duplicate_stage(spark):
    texts = [" ".join(f"{name}{i}" for i in range(80)) for name in "ab"]
    docs = spark.createDataFrame([(None, texts[0]), (None, texts[1]), (5, texts[1])], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, texts[0]), (5, texts[1])}


def test_tokens_keep_the_order_of_the_mix_and_rows_without_id(spark, tmp_path):
    rows = [(None if i % 7 == 0 else 1000 - i, f"word {i}", "en", "s") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").coalesce(1).repartitionByRange(5, "text")
    docs.write.parquet(str(tmp_path / "mix"))
    written = [i for f in sorted((tmp_path / "mix").glob("part-*.parquet")) for i in pq.read_table(f)["doc_id"].to_pylist()]
    tokens = corpus_pipeline.write_tokens(spark, spark.read.parquet(str(tmp_path / "mix")), "")
    assert [r.doc_id for r in tokens.orderBy("start").collect()] == written
