"""Token ids of documents in compact files, and back.

Ids are replaced by their rank of frequency over the whole corpus, so that most fit in one byte. Ranks are
stored in one to four bytes each; a separate stream of control bytes holds the lengths, four to a byte. Both
streams decode with table lookups over whole arrays.

The files are a Parquet folder: `documents` has a row per document with its control and data bytes, its shard
and its offset in there; `ranks` lists the token id of each rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickcast.llm.text_arrays import KEPT
from tickcast.sources import paths

#: Bytes of token ids in one file, about.
SHARD_BYTES = 16_000_000
#: Words whose ids a Python worker remembers, about 180 bytes each, until it turns to another operator.
REMEMBERED_WORDS = 1_500_000
MARKS = "!#$%&()*+,-./:;<=>?@[]^_`{|}~"
TOKEN_SCHEMA = "doc_id long, place long, ids binary"
FILE_SCHEMA = "shard int, doc_id long, start_in_shard long, n_tokens long, control binary, data binary"
LENGTHS = np.array([[(byte >> (2 * k) & 3) + 1 for k in range(4)] for byte in range(256)], np.uint8)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of ranks below 2**32."""
    ranks = ranks.astype("<u4")
    length = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    used = np.arange(4) < length[:, None]
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[:len(ranks)] = length - 1
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    length = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    out = np.zeros((count, 4), np.uint8)
    out[np.arange(4) < length[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


class WordIds(dict):
    """The token ids of a UTF-8 word, as bytes. Words are coded on first use and remembered.

    This needs a tokenizer whose tokens never span white space and do not depend on it, that lower-cases, and that
    splits letters from marks. Marks at a word's end and capitals are then taken off before a word is looked up.
    """

    def __init__(self, path: str, kind: str) -> None:
        super().__init__()
        self.kind = kind
        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        text = word.decode()
        stem = text.rstrip(MARKS)
        if len(stem) < len(text) and _is_plain(stem[-1:]) and "<|" not in text:
            ids = self[stem.encode()] + self[text[len(stem):].encode()]
        elif text != text.lower() and _is_plain(text):
            ids = self[text.lower().encode()]
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()
        if len(word) < 60:
            self[word] = ids
        return ids


def _is_plain(text: str) -> bool:
    """Whether these are letters that normal forms and lower-casing leave single letters."""
    return text.isalpha() and max(text) < "\u0250" and "\u0130" not in text


def word_ids(path: str, kind: str) -> WordIds:
    """The words that this worker remembers for a tokenizer."""
    if (path, kind) not in KEPT:
        KEPT[path, kind] = WordIds(path, kind)
    return KEPT[path, kind]


def rank_tokens(tokens: DataFrame, size: int) -> np.ndarray:
    """Every token id below size, most frequent in a table with a column of ids first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), _kind(size)), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["token", "times"])

    totals = np.zeros(size, np.int64)
    for token, times in tokens.select("ids").mapInArrow(count, "token long, times long").groupBy("token").agg(F.sum("times")).collect():
        totals[token] = times
    return np.argsort(-totals, kind="stable").astype("<u4")


def _kind(size: int) -> str:
    return "<u2" if size <= 1 << 16 else "<u4"


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text", order_column: str | None = None) -> None:
    """Writes every document's ids and end_id to a folder that must be new.

    Documents stand in ascending order of `order_column`, a number (their id by default), through all files by name;
    null comes first, ties are in any order. A null text has only the end id.
    """
    place = F.coalesce(F.col(order_column or id_column).cast("long"), F.lit(-2**63))
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), place.alias("place"), F.col(text_column).alias("text"))
    size = max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end_id + 1)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = word_ids(tokenizer_path, _kind(size)), np.array([end_id], _kind(size)).tobytes()
        for batch in batches:
            # Words end at ASCII white space alone.
            ids = [b"".join([*map(known.__getitem__, (text.as_py() or b"").split()), end]) for text in batch.column(2).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(ids, pa.binary())], names=["doc_id", "place", "ids"])

    # Texts are tokenized once; ranks need the counts of all of them.
    spark = documents.sparkSession
    texts.mapInArrow(tokenize, TOKEN_SCHEMA).write.option("compression", "zstd").parquet(f"{path}/unranked")
    tokens = spark.read.parquet(f"{path}/unranked")
    token_of_rank = rank_tokens(tokens, size)
    rank_of_token = np.argsort(token_of_rank).astype("<u4")
    shards = max(1, -(-(tokens.agg(F.sum(F.octet_length("ids"))).first()[0] or 0) // SHARD_BYTES))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            starts, sizes, control, data = [], [], [], []
            for own in batch.column(1):
                ranks = rank_of_token[np.frombuffer(own.as_py(), _kind(size))]
                lengths, values = encode_ranks(ranks)
                starts.append(at)
                sizes.append(len(ranks))
                at += len(ranks)
                control.append(lengths)
                data.append(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard] * len(sizes), pa.int32()), batch.column(0), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(control, pa.binary()), pa.array(data, pa.binary())],
                names=["shard", "doc_id", "start_in_shard", "n_tokens", "control", "data"])

    ordered = tokens.repartitionByRange(shards, "place").sortWithinPartitions("place").select("doc_id", "ids")
    ordered.mapInArrow(encode, FILE_SCHEMA).write.parquet(f"{path}/documents")
    paths.remove_made(spark, f"{path}/unranked")
    spark.createDataFrame(list(enumerate(token_of_rank.tolist())), "rank long, token long").coalesce(1).write.parquet(f"{path}/ranks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and the ids as little-endian bytes."""
    token_of_rank = np.array([r[0] for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").select("token").collect()], "<u4")
    rows = spark.read.parquet(f"{path}/documents")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [token_of_rank[decode_ranks(c.as_py(), d.as_py(), n.as_py())].tobytes()
                   for c, d, n in zip(batch.column(4), batch.column(5), batch.column(3))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                 batch.column(0), batch.column(2), pa.array(ids, pa.binary())],
                names=["doc_id", "n_tokens", "ids_crc32", "shard", "start_in_shard", "ids"])

    before = Window.partitionBy(F.lit(0)).orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("size")).select(
        "shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("ahead"))
    decoded = rows.mapInArrow(decode, "doc_id long, n_tokens long, ids_crc32 long, shard int, start_in_shard long, ids binary")
    return decoded.join(shards, "shard").select(
        "doc_id", (F.col("ahead") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids_crc32", "ids")
