"""The corpus jobs: each reads its tables below a folder and returns one row per document, page or match."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm import secrets
from tickcast.llm.contamination import contained_items
from tickcast.llm.language_id import predict_language, train, training_texts
from tickcast.llm.mixing import mix_sources
from tickcast.llm.near_duplicates import near_duplicate_groups
from tickcast.llm.page_text import extract_main_text
from tickcast.llm.personal_data import personal_spans, sample_texts, train_on_patterns
from tickcast.llm.quality_rules import judge_quality, train_forest
from tickcast.llm.repeated_bytes import remove_repeated_bytes
from tickcast.llm.repeated_windows import remove_repeated_windows
from tickcast.llm.token_files import read_token_files, write_token_files
from tickcast.session import checkpoint_root

#: The end-of-document id that the token files use.
END_ID = 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat 13-word sequences of earlier documents, and a digest of the rest."""
    return remove_repeated_windows(_table(spark, data_dir, "documents")).drop("kept_text")


def language_by_code_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a fifth of the documents, by id, is held out of training."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    trees = train(training_texts(documents.where(~held_out)))
    return (documents.select("doc_id", held_out.alias("held_out"), predict_language(trees, "text").alias("found"))
            .select("doc_id", "held_out", "found.*"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), size=3, percent=90)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, weighted 5, 2, 1 in turn."""
    return mix_sources(_table(spark, data_dir, "documents")).drop("source", "finish")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics of each document and whether it is kept."""
    documents = _table(spark, data_dir, "documents")
    forest = train_forest(documents, _table(spark, data_dir, "labels"))
    return documents.select("doc_id", judge_quality(forest, "text").alias("found")).select("doc_id", "found.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item that a document holds, with its retrieval score and the overlap of both halves."""
    found = contained_items(_table(spark, data_dir, "benchmark"), "text")
    return _table(spark, data_dir, "documents").select("doc_id", F.explode(found).alias("found")).select("doc_id", "found.*")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token files of all documents and returns each document's place and checksum as read from them."""
    path = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(_table(spark, data_dir, "documents"), path, tokenizer, END_ID)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each web page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", extract_main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of addresses, card and phone numbers in each document."""
    documents = _table(spark, data_dir, "documents")
    tagger = train_on_patterns(sample_texts(documents))
    count = lambda kind: F.size(F.filter("found.base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return (documents.select("doc_id", personal_spans(tagger, "text").alias("found"))
            .select("doc_id", *map(count, ["email", "ip", "card", "phone"]), F.sha2(F.col("found.base_list").cast("binary"), 256).alias("base_sha256"),
                    F.col("found.all_list").alias("spans")))


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that repeat 50-byte strings of earlier documents, and a digest of the rest."""
    return remove_repeated_bytes(_table(spark, data_dir, "documents")).drop("kept")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of passwords, access keys and other secrets in each document."""
    documents = _table(spark, data_dir, "documents")
    field = secrets.train_on_texts(secrets.sample_texts(documents))
    count = lambda kind: F.size(F.filter("found.base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return (documents.select("doc_id", secrets.secret_spans(field, "text").alias("found"))
            .select("doc_id", *map(count, ["assign", "access", "hex"]), F.sha2(F.col("found.base_list").cast("binary"), 256).alias("base_sha256"),
                    F.col("found.all_list").alias("spans")))
