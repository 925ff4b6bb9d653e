"""From raw documents to token files: quality, near duplicates, test items, source mix, tokens."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.contamination import contained_items
from tickcast.llm.jobs import END_ID
from tickcast.llm.mixing import mix_sources, mixed_copies
from tickcast.llm.near_duplicates import near_duplicate_groups
from tickcast.llm.quality_rules import judge_quality, train_forest
from tickcast.llm.token_files import read_token_files, write_token_files
from tickcast.session import checkpoint_root


def distinct_rows(docs: DataFrame) -> DataFrame:
    """The documents with a row_key of their own, as ids can be missing or stand for several texts; a repeated row counts once."""
    rows = docs.withColumn("row_key", F.xxhash64(*docs.columns, *(F.col(c).isNull() for c in docs.columns)))
    n, distinct = rows.agg(F.count("*"), F.count_distinct("row_key")).first()
    return rows if n == distinct else rows.dropDuplicates()


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules or look unusual by them."""
    forest = train_forest(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(judge_quality(forest, "text").kept)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the smallest id of each group of texts that share 80% of their five-word shingles, and one row of it."""
    rows = distinct_rows(docs)
    groups = near_duplicate_groups(rows.select("row_key", "text"), size=5, percent=80, id_column="row_key")
    order = F.struct(F.col("id").isNull(), "id", "row_key")
    first = (groups.join(rows.select("row_key", F.col("doc_id").alias("id")), F.col("doc_id") == F.col("row_key"))
             .groupBy("component_id").agg(F.min(order).alias("first")).select("first.row_key"))
    return rows.join(first, "row_key", "left_semi").select(*docs.columns)


def drop_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item; items under five words, which ordinary texts hold too, say nothing."""
    found = contained_items(spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "text", min_words=5)
    return docs.where(F.size(found) == 0)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and drops documents so that sources reach their target shares."""
    rows = distinct_rows(docs)
    return mixed_copies(rows, mix_sources(rows, id_column="row_key"), "row_key").select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token files in the order of the mix and returns each document's place and checksum in them.

    The mix was written in its order, so a row's place is that of its file and its row in there; rows that come from
    no files stand as they are.
    """
    path = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    place = part * 2**40 + F.col("_metadata.row_index") if docs.inputFiles() else F.monotonically_increasing_id()
    placed = docs.select("doc_id", "text", place.alias("place"))
    write_token_files(placed, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID, order_column="place")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


STAGES = [("quality", keep_good_texts), ("near duplicates", keep_one_of_each_group), ("test items", drop_test_items),
          ("source mix", mix), ("tokens", write_tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each result is written, then read by the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
