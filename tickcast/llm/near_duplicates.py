"""Links texts whose word shingles nearly coincide, and names each group of linked texts.

The hashes of a set's shingles are put in many random orders, each the same for all texts. Two sets of
similarity s have the same first shingle under one order with probability s. Texts are compared only if they
agree on the first shingle under ORDERS_AT_ONCE orders at the same time, in one of several such bundles;
there are so many bundles that a pair at the limit misses all of them with probability LOSS at most.
Candidates are then verified exactly, in blocks of texts, so a large group of copies costs matrix products
in many tasks rather than rows for all of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.llm.components import connected_components
from tickcast.llm.string_exchange import identified
from tickcast.llm.text_arrays import (BYTE_VALUES, LOWERED_VALUES, Texts, find_words, mix, run_hashes, text_blocks,
                                      word_hashes)

ORDERS_AT_ONCE = 6
LOSS = 1e-10
#: Texts of one block; a block pair is verified by one matrix product.
BLOCK_TEXTS = 512
#: Shingles per verification task, about.
TASK_SHINGLES = 1_000_000

SKETCH_SCHEMA = "doc_id long, n_shingles long, digest_a long, digest_b long, bundles array<long>"


def shingle_sets(texts: Texts, size: int, lower: bool = True) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    words = find_words(texts)
    hashes = word_hashes(texts, words, LOWERED_VALUES if lower else BYTE_VALUES)
    grams, out = run_hashes(hashes, size), []
    for a, b in zip(words.first[:-1], words.first[1:]):
        own = grams[a:b - size + 1] if b - a >= size else run_hashes(hashes[a:b], int(b - a)) if b > a else grams[:0]
        own = np.sort(own)
        out.append(own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own)
    return out


def _bundles(similarity: float) -> int:
    agree = similarity ** ORDERS_AT_ONCE
    return 1 if agree >= 1 else math.ceil(math.log(LOSS) / math.log1p(-agree))


def sketch(documents: DataFrame, size: int, similarity: float, id_column: str, text_column: str) -> DataFrame:
    bundles = _bundles(similarity)
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 2**31, bundles * ORDERS_AT_ONCE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    flips = rng.integers(0, 2**32, len(factors), dtype=np.uint32)

    def heads(sets: list[np.ndarray]) -> np.ndarray:
        """Bundle keys of non-empty sets, one row each."""
        tokens = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        first = np.cumsum([0, *map(len, sets[:-1])])
        keys = np.zeros((len(sets), bundles), np.uint64)
        for i, (factor, flip) in enumerate(zip(factors, flips)):
            least = np.minimum.reduceat((tokens ^ flip) * factor, first)
            column = keys[:, i // ORDERS_AT_ONCE]
            column *= np.uint64(0xD6E8FEB86659FD93)
            column += least
            column ^= column >> np.uint64(31)
        return mix(keys + np.arange(bundles, dtype=np.uint64))

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                sets = shingle_sets(texts, size)
                filled = [s for s in sets if len(s)]
                sizes = np.array([len(s) for s in sets], np.int64)
                keys = heads(filled).ravel().view(np.int64) if filled else np.zeros(0, np.int64)
                offsets = np.concatenate(([0], np.cumsum((sizes > 0) * bundles))).astype(np.int32)
                digests = [np.array([mix(s ^ np.uint64(salt)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                           for salt in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, texts.count), pa.array(sizes), *map(pa.array, digests),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys))],
                    names=["doc_id", "n_shingles", "digest_a", "digest_b", "bundles"])

    return documents.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(sketches, SKETCH_SCHEMA)


def linked_within(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is linked among the texts of one block pair: each text and the least of its group."""
    sizes = np.array([len(s) for s in sets], np.int64)
    tokens, seen = np.unique(np.concatenate(sets), return_inverse=True)
    text = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(seen, minlength=len(tokens)) > 1
    column = np.cumsum(shared) - 1
    keep = shared[seen]
    text, column = text[keep], column[seen[keep]]
    common = np.zeros((len(sets), len(sets)), np.float64)
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    step = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, (at, at + step))
        part = np.zeros((len(sets), step), np.float32)
        part[text[a:b], column[a:b] - at] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    linked = 100 * common >= percent * union
    label = ids.copy()
    while True:
        least = np.where(linked, label[None, :], np.iinfo(np.int64).max).min(1)
        if (least == label).all():
            return ids[label < ids], label[label < ids]
        label = least


def near_duplicate_groups(documents: DataFrame, size: int = 3, percent: int = 90, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Names the group of each text: texts link when 100 * common >= percent * all of their distinct shingles.

    A shingle is `size` consecutive words, A-Z lower-cased; a shorter text is one shingle, a text without words
    has none and links with nothing. Returns doc_id, n_shingles and component_id, the smallest id that links
    reach from the document (its own if it has no partner). Nulls count as empty texts, an empty table gives an
    empty result. Ids must be distinct, rows without one are left out, other columns are ignored.
    """
    texts = identified(documents, id_column, text_column)
    sketches = sketch(texts, size, percent / 100, "doc_id", "text").checkpoint()
    same = ["n_shingles", "digest_a", "digest_b"]
    sets = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("leader"))

    keys = (sketches.join(sets.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi")
            .select("doc_id", F.explode("bundles").alias("bundle")))
    centres = keys.groupBy("bundle").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    edges = keys.join(centres, "bundle").where("doc_id > b").select(F.col("doc_id").alias("a"), "b").distinct()
    found = connected_components(edges)
    candidates = found.union(found.select("component", "component").distinct())

    blocks = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (candidates.join(blocks, "component").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.col("node").alias("doc_id"), "component", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")).checkpoint())
    work = dealt.join(sketches, "doc_id").agg(F.sum("n_shingles")).first()[0] or 0
    tasks = max(8, -(-work // TASK_SHINGLES))

    def verify(table: pa.Table) -> pa.Table:
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(table):
            table = table.sort_by([("component", "ascending"), ("low", "ascending"), ("high", "ascending")])
            table = table.combine_chunks()
            key = np.stack([table[c].to_numpy() for c in ("component", "low", "high")])
            cuts = np.flatnonzero(np.concatenate(([True], (key[:, 1:] != key[:, :-1]).any(0), [True])))
            ids = table["doc_id"].to_numpy()
            shingles = [s for texts in text_blocks(table["text"]) for s in shingle_sets(texts, size)]
            for x, y in zip(cuts[:-1], cuts[1:]):
                one, other = linked_within(ids[x:y], shingles[x:y], percent)
                a.append(one)
                b.append(other)
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    links = (texts.join(dealt, "doc_id").withColumn("task", F.pmod(F.xxhash64("component", "low", "high"), F.lit(tasks)))
             .groupBy("task").applyInArrow(verify, "a long, b long"))
    groups = connected_components(links).select(F.col("node").alias("leader"), F.col("component"))
    named = sets.join(groups, "leader", "left").select(*same, F.coalesce("component", "leader").alias("group"))
    return sketches.select("doc_id", *same).join(named, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id"))
