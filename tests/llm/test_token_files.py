import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tickcast.llm import token_files
from tickcast.llm.token_files import decode_ranks, encode_ranks, read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("ranks", [[], [0], [255, 256, 65535, 65536, 2**24, 2**32 - 1, 7], list(range(0, 70_000, 13))])
def test_ranks_round_trip(ranks):
    control, data = encode_ranks(np.array(ranks, np.int64))
    assert len(control) == -(-len(ranks) // 4)
    assert decode_ranks(control, data, len(ranks)).tolist() == ranks


def expected(rows):
    tokenizer, at, out = Tokenizer.from_file(TOKENIZER), 0, []
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        out.append((i, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    return out


def found(spark, frame, path):
    write_token_files(frame, path, TOKENIZER, 2)
    return sorted(tuple(r) for r in read_token_files(spark, path).drop("ids").collect())


def test_odd_texts(spark, tmp_path):
    texts = [None, "", "  \n", "It's ... 12.5, été. İI ẞ ABC., a,.", "x y　z\x1cq \u0085 ​", "<|endoftext|> a<|startoftext|>",
             "don't we'll I'm 'tis, THE. ΣΣ Ω", "a" * 500 + "." * 70, "e ́ ̈x", "\U0001f600️ ok, \U0001f600.",
             "THE!! of%%% a.### École, ÑANDÚ*** x<|endoftext|>.. (a) b_c_ d'' e's. 5%, İX. ẞA, ŉ ǅ."]
    rows = [(i * 5 - 9, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([(*r, 3) for r in rows], "doc_id long, text string, shard int")
    assert found(spark, frame.repartition(4), str(tmp_path / "t")) == expected(rows)


def test_rare_characters(spark, tmp_path):
    """Characters that normal forms or lower-casing take apart, beside marks and capitals."""
    rare = [chr(c) for c in (0x130, 0x149, 0x1F0, 0x958, 0x9DC, 0xF43, 0xFB1D, 0xFB35, 0x1E9E, 0x2126, 0x212B, 0x3A3, 0x2F801, 0x1D15E)]
    rows = [(i, f"{c}- a{c}| {c}A! A{c} {c}. x{c}y,") for i, c in enumerate(rare)]
    assert found(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "t")) == expected(rows)


def test_order_of_rows_and_files(spark, tmp_path, monkeypatch):
    """Files by name hold the documents by the order column; an id can be missing or stand for several rows."""
    monkeypatch.setattr(token_files, "SHARD_BYTES", 400)
    rows = [(None if i % 10 == 3 else i % 50, f"w{i} " * 5, (i * 37) % 200) for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, turn int").repartition(7)
    write_token_files(frame, str(tmp_path / "t"), TOKENIZER, 2, order_column="turn")
    files = sorted((tmp_path / "t" / "documents").glob("part-*.parquet"))
    assert len(files) > 3
    stored = [i for f in files for i in pq.read_table(f)["doc_id"].to_pylist()]
    assert stored == [i for i, _, _ in sorted(rows, key=lambda r: r[2])]
    assert [r.doc_id for r in read_token_files(spark, str(tmp_path / "t")).orderBy("start").collect()] == stored


def test_corpus(spark, data_root, tmp_path):
    frame = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = [(r.doc_id, r.text) for r in frame.select("doc_id", "text").collect()]
    assert found(spark, frame, str(tmp_path / "t")) == expected(rows)


def test_empty_table(spark, tmp_path):
    assert found(spark, spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "t")) == []
