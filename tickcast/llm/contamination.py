"""Finds test items inside training texts: BM25 retrieval with block-max WAND, then a check of the wording.

Each text is cut into overlapping passages, and every passage is a query to an inverted index of the items.
An item's score is the share of its own BM25 weight that the passage's words hold. WAND walks the postings of
the passage's words and skips the items whose best possible score stays under the threshold, first by the
largest weight of each word, then by its largest weight within the block of items at hand.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickcast.llm.text_arrays import LOWERED_VALUES, find_words, run_hashes, text_blocks, word_hashes

MATCH_TYPE = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"
BLOCK_ITEMS = 4
LOOKUP_BITS = 20
#: Items of one index; more items are searched with several indexes in turn, weighted alike.
MAX_ITEMS = 2_000
PART_GRAM = 3


class ItemIndex(NamedTuple):
    """Postings of term t: items[first[t]:first[t + 1]] in rising order, with weights alike.

    block_best[t, b] is the largest weight of t in block b, best[t] the largest of all. parts holds the length of
    each item's word sequences, and the hashes of those of its question and its answer.
    """
    ids: np.ndarray
    terms: np.ndarray
    lookup: np.ndarray
    first: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    best: np.ndarray
    block_best: np.ndarray
    parts: list[tuple[int, np.ndarray, np.ndarray]]
    stride: int


def item_words(texts: list[str | None]) -> list[np.ndarray]:
    """The hashes of each item's words, A-Z lower-cased."""
    out = [np.zeros(0, np.uint64)] * len(texts)
    for block in text_blocks(pa.array(texts, pa.string())):
        words = find_words(block)
        own = word_hashes(block, words, LOWERED_VALUES)
        for i in range(block.count):
            out[block.first + i] = own[words.first[i]:words.first[i + 1]]
    return out


class Rarity(NamedTuple):
    """How rare each word is among all items, and how long items are; every index weighs its items by these."""
    terms: np.ndarray
    rarity: np.ndarray
    mean_size: float


def rarity_of(items: list[np.ndarray]) -> Rarity:
    terms, held_by = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(np.unique, items)]), return_counts=True)
    return Rarity(terms, np.log1p((len(items) - held_by + 0.5) / (held_by + 0.5)), float(np.mean([len(h) for h in items] or [1])))


def build_index(ids: list[int], hashes: list[np.ndarray], corpus: Rarity, k1: float = 1.2, b: float = 0.75) -> ItemIndex:
    """The first half of an item's words is its question, the rest its answer; items too short to part are one of both."""
    sizes = np.array([len(h) for h in hashes], float)
    terms, term = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_inverse=True)
    item = np.repeat(np.arange(len(ids)), sizes.astype(int))
    pair, times = np.unique(term * max(1, len(ids)) + item, return_counts=True)
    term, item = np.divmod(pair, max(1, len(ids)))
    rarity = corpus.rarity[np.searchsorted(corpus.terms, terms)]
    norm = k1 * (1 - b + b * sizes / corpus.mean_size)
    weights = rarity[term] * times * (k1 + 1) / (times + norm[item])
    weights /= np.bincount(item, weights, len(ids))[item]
    block_best = np.zeros((len(terms), len(ids) // BLOCK_ITEMS + 1), np.float32)
    np.maximum.at(block_best, (term, item // BLOCK_ITEMS), weights.astype(np.float32) * np.float32(1.0001))
    lookup = np.full(1 << LOOKUP_BITS, -1, np.int32)
    lookup[terms >> np.uint64(64 - LOOKUP_BITS)] = np.arange(len(terms))  # of terms in one slot the last; see term_numbers

    def parts(h: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
        if len(h) < 2 * PART_GRAM:
            return len(h), (whole := run_hashes(h, len(h))), whole
        return PART_GRAM, *(np.unique(run_hashes(own, PART_GRAM)) for own in (h[:len(h) // 2], h[len(h) // 2:]))

    return ItemIndex(np.array(ids, np.int64), terms, lookup, np.searchsorted(term, np.arange(len(terms) + 1)), item, weights,
                     block_best.max(1, initial=0), block_best, list(map(parts, hashes)), int(sizes.max(initial=8)))


def term_numbers(index: ItemIndex, hashes: np.ndarray) -> np.ndarray:
    """The term of each word hash, -1 for words that no item has."""
    slot = index.lookup[hashes >> np.uint64(64 - LOOKUP_BITS)]
    found = np.where(slot >= 0, slot, 0)
    differs = (slot >= 0) & (index.terms[found] != hashes)
    if differs.any():  # another term shares the slot
        at = np.searchsorted(index.terms, hashes[differs]).clip(max=len(index.terms) - 1)
        slot = slot.copy()
        slot[differs] = np.where(index.terms[at] == hashes[differs], at, -1)
    return slot


def wand(index: ItemIndex, terms: np.ndarray, threshold: float) -> Iterator[tuple[int, float]]:
    """Every item whose weights for the (distinct) terms add up to the threshold, with that sum."""
    cursors = [[int(index.items[index.first[t]]), int(index.first[t]), int(index.first[t + 1]), int(t)] for t in terms]

    def forward(cursor: list[int], item: int) -> None:
        cursor[1] += int(np.searchsorted(index.items[cursor[1]:cursor[2]], item))
        cursor[0] = int(index.items[cursor[1]]) if cursor[1] < cursor[2] else len(index.ids)

    while True:
        cursors = sorted(c for c in cursors if c[0] < len(index.ids))
        most, pivot = 0.0, -1
        for i, cursor in enumerate(cursors):
            most += index.best[cursor[3]]
            if most >= threshold:
                pivot = i
                break
        if pivot < 0:
            return
        item = cursors[pivot][0]
        while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
            pivot += 1
        block, ahead = item // BLOCK_ITEMS, cursors[:pivot + 1]
        if sum(index.block_best[c[3], block] for c in ahead) < threshold:
            after = min((block + 1) * BLOCK_ITEMS, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else len(index.ids))
            for cursor in ahead:
                forward(cursor, after)
        elif ahead[0][0] == item:
            score = sum(index.weights[c[1]] for c in ahead)
            if score >= threshold:
                yield item, float(score)
            for cursor in ahead:
                forward(cursor, item + 1)
        else:
            for cursor in ahead:
                if cursor[0] < item:
                    forward(cursor, item)


def match_items(index: ItemIndex, column: pa.Array, threshold: float, min_overlap: float) -> list[list[dict]]:
    """The items found in each text. Passages are two strides long and start at every stride, so each item fits in one."""
    out: list[list[dict]] = [[] for _ in range(len(column))]
    if not len(index.ids):
        return out
    for texts in text_blocks(column):
        words = find_words(texts)
        hashes = word_hashes(texts, words, LOWERED_VALUES)
        if not len(hashes):
            continue
        strides = -(-np.diff(words.first) // index.stride)
        text = np.repeat(np.arange(texts.count), np.diff(words.first))
        first = np.concatenate(([0], np.cumsum(strides)))
        stretch = first[text] + (np.arange(len(text)) - words.first[text]) // index.stride
        terms = term_numbers(index, hashes)
        known = terms >= 0
        pairs = np.unique(stretch[known] * len(index.terms) + terms[known])
        stretch, terms = np.divmod(pairs, len(index.terms))
        bounds = np.searchsorted(stretch, np.arange(first[-1] + 1))
        # The most that any item of a block can score, for all passages at once.
        most = np.zeros((first[-1] + 1, index.block_best.shape[1]), np.float32)
        filled = np.flatnonzero(np.diff(bounds))
        if len(filled):
            most[filled] = np.add.reduceat(index.block_best[terms], bounds[filled], axis=0)
        owner = np.repeat(np.arange(texts.count), strides)
        joined = np.append(owner[1:] == owner[:-1], False)
        passage = most[:-1] + most[1:] * joined[:, None]
        found: dict[tuple[int, int], float] = {}
        for p in np.flatnonzero((passage >= threshold).any(1)):
            own = np.unique(terms[bounds[p]:bounds[p + 1 + int(joined[p])]])
            for item, score in wand(index, own, threshold):
                key = int(owner[p]), item
                found[key] = max(score, found.get(key, 0.0))
        grams: dict[tuple[int, int], np.ndarray] = {}
        for (t, item), score in sorted(found.items()):
            n, *halves = index.parts[item]
            if (t, n) not in grams:
                grams = {key: g for key, g in grams.items() if key[0] == t} | {
                    (t, n): np.unique(run_hashes(hashes[words.first[t]:words.first[t + 1]], n))}
            overlap = [float(np.isin(part, grams[t, n]).mean()) for part in halves]
            if min(overlap) >= min_overlap:
                out[texts.first + t].append({"item_id": int(index.ids[item]), "score": min(score, 1.0),
                                             "question_overlap": overlap[0], "answer_overlap": overlap[1]})
    return out


def contained_items(items: DataFrame, text: Column | str, threshold: float = 0.6, min_overlap: float = 0.5, min_words: int = 1,
                    item_id_column: str = "item_id", item_text_column: str = "text") -> Column:
    """The test items that a text holds, as an array of item_id, score, question_overlap and answer_overlap.

    An item counts if one passage holds `threshold` of its BM25 weight and the text holds min_overlap of the
    three-word sequences of its question and as much of its answer. An item of under six words counts if the text has
    just these words in a row. A-Z is lower-cased. Null or empty texts hold nothing; items without an id, without
    words or with fewer than min_words are never found.
    """
    rows = items.select(F.col(item_id_column).cast("long").alias("id"), F.col(item_text_column).alias("text")).dropna().distinct().orderBy("id", "text").collect()
    words = [(r.id, own) for r, own in zip(rows, item_words([r.text for r in rows])) if len(own) >= max(1, min_words)]
    corpus, found = rarity_of([own for _, own in words]), []
    for first in range(0, max(1, len(words)), MAX_ITEMS):
        part = words[first:first + MAX_ITEMS]
        index = build_index([i for i, _ in part], [own for _, own in part], corpus)
        found.append(F.arrow_udf(lambda column, index=index: pa.array(
            match_items(index, column, threshold, min_overlap),
            pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()),
                                ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))), MATCH_TYPE)(text))
    return F.concat(*found) if len(found) > 1 else found[0]
