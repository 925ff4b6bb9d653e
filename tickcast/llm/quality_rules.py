"""Quality statistics of texts, and an isolation forest that tells unusual texts by them.

A tree splits a small sample at random values of random statistics. A text that few splits set apart from the
rest is unusual. Its mean path length over all trees is held against a limit fitted on labelled texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickcast.llm.text_arrays import (Texts, find_words, mix, prefix_hashes, run_hashes, span_hashes, text_blocks,
                                      word_hashes)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MORE_COUNTS = ["n_upper", "n_digits", "n_marks", "n_bare_marks", "n_lines", "n_distinct_words"]
RESULT_TYPE = ("struct<" + ", ".join(f"{c}: long" for c in COUNTS)
               + ", base_failed: boolean, path_length: double, kept: boolean>")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _is(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in chars]] = True
    return table


SYMBOLS = _is("#*$%&|<>")
UPPER = _is("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = _is("0123456789")
MARKS = _is("!?;:=/\\_~^+@[]{}()\"'-")
ALNUM = UPPER | DIGITS | _is("abcdefghijklmnopqrstuvwxyz")
ALNUM[128:] = True


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])


def text_counts(texts: Texts) -> np.ndarray:
    """One row per text: COUNTS, then MORE_COUNTS."""
    data, offsets = texts.data, texts.offsets
    words = find_words(texts)
    n_words = np.diff(words.first)
    text = np.repeat(np.arange(texts.count), n_words)
    lengths = _per_text((data & 0xC0) != 0x80, np.stack([words.start, words.end], 1).ravel())[::2] if len(text) else text
    hashes = word_hashes(texts, words)

    def repeats(keys: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key occurs again in its text, and whether it is not the first of its kind there."""
        keys = mix(keys ^ mix(own.astype(np.uint64) + np.uint64(1)))
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
        again[order] = np.concatenate((same, [False])) | np.concatenate(([False], same)) if len(keys) else False
        later[order[1:]] = same
        return again, later

    covered = np.zeros(len(text), bool)
    windows = np.flatnonzero(text[:-2] == text[2:]) if len(text) > 2 else np.zeros(0, np.int64)
    if len(windows):
        hit = windows[repeats(run_hashes(hashes, 3)[windows], text[windows])[0]]
        for k in range(3):
            covered[hit + k] = True

    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    start = start[start < len(data)]
    filled = np.searchsorted(words.start, start) < np.searchsorted(words.start, np.append(start[1:], len(data)))
    start, stop = start[filled], np.append(start[1:], len(data))[filled]
    stop = np.where(data[stop - 1] == 10, stop - 1, stop)
    line_text = np.searchsorted(offsets, start, "right") - 1
    lines = repeats(span_hashes(prefix_hashes(data), start, stop), line_text)[1]

    bare = np.zeros(len(text), bool)
    if len(text):
        bare = _per_text(ALNUM[data], np.stack([words.start, words.end], 1).ravel())[::2] == 0
    by_word = lambda flags: np.bincount(text, flags, texts.count)
    return np.stack([
        n_words, by_word(lengths), _per_text(SYMBOLS[data], offsets), np.bincount(line_text, lines, texts.count), by_word(covered),
        _per_text(UPPER[data], offsets), _per_text(DIGITS[data], offsets), _per_text(MARKS[data], offsets), by_word(bare),
        np.bincount(line_text, minlength=texts.count), by_word(~repeats(hashes, text)[1])], 1).astype(np.int64)


def statistics(counts: np.ndarray) -> np.ndarray:
    """Rates that do not grow with a text's length, one row per text.

    Symbols, capitals and other marks per character, words without a letter or digit, characters per word,
    and distinct words against the square root of the length.
    """
    words, chars, symbols, _, _, upper, _, marks, bare, _, distinct = counts.T.astype(float)
    words, chars = np.maximum(words, 1), np.maximum(chars, 1)
    return np.stack([symbols / chars, upper / chars, marks / chars, bare / words, chars / words,
                     distinct / np.sqrt(words * np.minimum(words, 1000))], 1)


class Forest(NamedTuple):
    """Nodes of all trees; a leaf points to itself and holds its path length. A text is kept from `limit` on."""
    roots: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray
    depth: int
    limit: float


def grow_forest(rows: np.ndarray, trees: int = 300, sample: int = 32, seed: int = 3) -> Forest:
    rng = np.random.default_rng(seed)
    nodes: list[list[float]] = []
    depth = int(np.ceil(np.log2(max(2, sample))))

    def grow(own: np.ndarray, level: int) -> int:
        at, n = len(nodes), len(own)
        usual = 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)
        nodes.append([0, 0.0, at, at, level + usual])
        varied = np.flatnonzero(own.max(0) > own.min(0)) if n > 1 else []
        if level < depth and len(varied):
            k = int(rng.choice(varied))
            value = rng.uniform(own[:, k].min(), own[:, k].max())
            under = own[:, k] <= value
            nodes[at][:4] = [k, value, grow(own[under], level + 1), grow(own[~under], level + 1)]
        return at

    roots = [grow(rows[rng.choice(len(rows), min(sample, len(rows)), replace=False)], 0) for _ in range(trees)]
    feature, value, low, high, length = map(np.array, zip(*nodes))
    return Forest(np.array(roots), feature.astype(np.int64), value, low.astype(np.int64), high.astype(np.int64), length, depth, 0.0)


def path_lengths(forest: Forest, rows: np.ndarray) -> np.ndarray:
    total, every = np.zeros(len(rows)), np.arange(len(rows))
    for root in forest.roots:
        node = np.full(len(rows), root)
        for _ in range(forest.depth):
            node = np.where(rows[every, forest.feature[node]] <= forest.value[node], forest.low[node], forest.high[node])
        total += forest.length[node]
    return total / len(forest.roots)


def fit_limit(lengths: np.ndarray, good: np.ndarray, max_good_lost: float = 0.003) -> float:
    """The path length that rejects most bad texts while it rejects at most that share of the good ones."""
    if not good.any() or good.all():
        return -np.inf
    return float(np.quantile(lengths[good], max_good_lost, method="lower"))


def train_forest(documents: DataFrame, labels: DataFrame, max_labelled: int = 6000, id_column: str = "doc_id",
                 text_column: str = "text") -> Forest | None:
    """Grows the forest on at most about max_labelled labelled texts and fits its limit on them.

    labels: id, quality (1 good, 0 bad; null is ignored). Returns None if no labelled text is found.
    """
    labels = labels.where("quality is not null").select(F.col(id_column).cast("long").alias("labelled"), "quality")
    share = max_labelled / max(1, labels.count())
    drawn = labels.where(F.pmod(F.xxhash64("labelled"), F.lit(1_000_000)) < share * 1_000_000).limit(2 * max_labelled)
    counts = F.arrow_udf(lambda column: pa.array(
        [row for texts in text_blocks(column) for row in text_counts(texts).tolist()], pa.list_(pa.int64())), "array<long>")
    rows = (documents.join(F.broadcast(drawn), F.col(id_column) == F.col("labelled"))
            .select("quality", counts(F.col(text_column)).alias("counts")).collect())
    if not rows:
        return None
    good = np.array([r.quality > 0 for r in rows])
    data = np.array([r.counts for r in rows])
    usable = ~base_failures(data)
    if not usable.any():
        return None
    data, good = statistics(data[usable]), good[usable]
    forest = grow_forest(data)
    return forest._replace(limit=fit_limit(path_lengths(forest, data), good))


def base_failures(counts: np.ndarray) -> np.ndarray:
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])


def judge_quality(forest: Forest | None, text: Column | str) -> Column:
    """struct of COUNTS, base_failed, path_length and kept for a text column.

    A text fails the base rules with fewer than 50 words, or if over half of its words lie in three-word
    sequences that it repeats. Others are kept unless the forest finds them unusual; without a forest all are.
    A null text counts as empty.
    """
    def judge(column: pa.Array) -> pa.Array:
        parts = [text_counts(texts) for texts in text_blocks(column)]
        counts = np.concatenate([np.zeros((0, len(COUNTS) + len(MORE_COUNTS)), np.int64), *parts])
        failed = base_failures(counts)
        lengths = path_lengths(forest, statistics(counts)) if forest else np.zeros(len(counts))
        kept = ~failed & (lengths >= (forest.limit if forest else -np.inf))
        return pa.StructArray.from_arrays([*map(pa.array, counts.T[:len(COUNTS)].copy()), pa.array(failed), pa.array(lengths), pa.array(kept)],
                                          [*COUNTS, "base_failed", "path_length", "kept"])

    return F.arrow_udf(judge, RESULT_TYPE)(text)
