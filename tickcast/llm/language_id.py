"""Language identification by the code length of a text under one compression model per language.

Prediction by partial matching: a byte is coded in the longest known context of the bytes before it. If it
never followed that context in a language, an escape is paid for and the next shorter context is tried. All
languages share one tree of contexts; its counts are frozen after training, so the code length of each byte
is a table entry per language, and the language with the shortest total wins.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickcast.llm.text_arrays import text_blocks

UNKNOWN = "und"
RESULT_TYPE = "struct<lang_pred: string, score: double>"
PIECE = 1_000_000


class ContextTrees(NamedTuple):
    """Nodes are ordered by depth, node 0 is the empty context; level[d] is the first node of depth d.

    codes maps bytes to symbols (0: never seen), child[node, s] is the context longer by the earlier byte s
    (the node itself if there is none), bits[node, s] the code lengths of s, one per language.
    """
    languages: list[str]
    codes: np.ndarray
    level: np.ndarray
    child: np.ndarray
    bits: np.ndarray


def _contexts(symbols: np.ndarray, depth: int) -> np.ndarray:
    """The `depth` symbols before each position as one number, the nearest in the low bits."""
    out = np.zeros(len(symbols), np.int64)
    for k in range(1, depth + 1):
        out[k:] |= symbols[:-k].astype(np.int64) << (8 * (k - 1))
    return out


def train(texts: dict[str, list[str]], depth: int = 4, max_contexts: int = 12_000) -> ContextTrees:
    """Freezes the counts of the most frequent contexts of up to `depth` bytes."""
    languages = sorted(texts)
    raw = [np.frombuffer(b"".join(bytes(depth) + t.encode() for t in texts[x]), np.uint8) for x in languages]
    codes = np.zeros(256, np.uint8)
    seen = np.setdiff1d(np.unique(np.concatenate(raw)), [0, *range(65, 91)]) if raw else np.zeros(0, int)
    seen = seen[:255]
    codes[seen] = np.arange(1, len(seen) + 1)
    codes[65:91] = codes[97:123]
    symbols = [codes[r] for r in raw]
    width = len(seen) + 1

    found = []
    for d in range(1, depth + 1):
        keys, counts = np.unique(np.concatenate([_contexts(s, d) for s in symbols] or [np.zeros(0, np.int64)]), return_counts=True)
        whole = keys >> (8 * (d - 1)) > 0  # contexts that reach beyond a text's start end in symbol 0
        for k in range(d - 1):
            whole &= (keys >> (8 * k)) & 255 > 0
        found.append(np.stack([-counts[whole], np.full(whole.sum(), d), keys[whole]]))
    every = np.concatenate(found, 1)
    every = every[:, np.lexsort(every[::-1])][:, :max_contexts]  # a context never outranks its shorter ones
    every = every[:, np.lexsort((every[2], every[1]))]
    level = np.searchsorted(every[1], np.arange(1, depth + 2)) + 1
    level = np.concatenate(([0], level))

    nodes = every.shape[1] + 1
    child = np.repeat(np.arange(nodes, dtype=np.int32)[:, None], width, 1)
    parent = np.zeros(nodes, np.int64)
    for d in range(1, depth + 1):
        own = np.arange(level[d], level[d + 1])
        keys = every[2][own - 1]
        if d > 1:
            shorter = every[2][level[d - 1] - 1:level[d] - 1]
            parent[own] = level[d - 1] + np.searchsorted(shorter, keys & ((1 << (8 * (d - 1))) - 1))
        child[parent[own], keys >> (8 * (d - 1))] = own

    bits = np.zeros((nodes, width, len(languages)), np.float32)
    for i, s in enumerate(symbols):
        counts = np.zeros((nodes, width), np.int64)
        node = np.zeros(len(s), np.int64)
        np.add.at(counts, (node, s), 1)
        for d in range(1, depth + 1):
            before = np.concatenate((np.zeros(d, np.uint8), s[:-d]))
            deeper = np.where(node >= level[d - 1], child[node, before], node)
            moved = deeper >= level[d]
            np.add.at(counts, (deeper[moved], s[moved]), 1)
            node = deeper
        total, kinds = counts.sum(1), (counts > 0).sum(1)
        with np.errstate(divide="ignore", invalid="ignore"):
            seen_bits = np.log2(total + kinds)[:, None] - np.log2(counts)
            escape = np.where(total > 0, np.log2(total + kinds) - np.log2(kinds), 0)
        for d in range(depth + 1):
            own = slice(level[d], level[d + 1])
            shorter = bits[parent[own], :, i] if d else np.float32(8)
            bits[own, :, i] = np.where(counts[own] > 0, seen_bits[own], escape[own, None] + shorter)
    return ContextTrees(languages, codes, level, child, bits)


def code_lengths(trees: ContextTrees, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bits of each text (data[offsets[i]:offsets[i + 1]]) under each language."""
    width, depth = trees.child.shape[1], len(trees.level) - 2
    child, bits = trees.child.ravel(), trees.bits.reshape(-1, len(trees.languages))
    out = np.zeros((len(offsets) - 1, len(trees.languages)))
    for at in range(0, len(data), PIECE):
        to = min(len(data), at + PIECE)
        symbols = trees.codes[data[max(0, at - depth):to]]
        symbols = np.concatenate((np.zeros(depth - min(at, depth), np.uint8), symbols)).astype(np.int32)
        first = offsets[(offsets > at - depth) & (offsets < to)]
        node = np.zeros(to - at, np.int32)
        for d in range(1, depth + 1):
            before = symbols[depth - d:len(symbols) - d]
            if len(first):
                before = before.copy()
                for k in range(d):
                    edge = first + k - at
                    before[edge[(edge >= 0) & (edge < to - at)]] = 0
            node = np.where(node >= trees.level[d - 1], child[node * width + before], node)
        sums = np.zeros((to - at + 1, bits.shape[1]))
        np.cumsum(bits[node * width + symbols[depth:]], axis=0, out=sums[1:])
        touched = slice(max(0, int(np.searchsorted(offsets, at, "right")) - 1), int(np.searchsorted(offsets, to)))
        out[touched] += (sums[np.clip(offsets[1:][touched] - at, 0, to - at)]
                         - sums[np.clip(offsets[:-1][touched] - at, 0, to - at)])
    return out


def training_texts(documents: DataFrame, per_language: int = 400, sample_chars: int = 4000, id_column: str = "doc_id",
                   text_column: str = "text", language_column: str = "lang") -> dict[str, list[str]]:
    """About per_language texts of each language, spread by a hash of their ids, and sample_chars of each."""
    rows = documents.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(language_column).count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))])
    drawn = F.pmod(F.xxhash64(F.col(id_column).cast("long")), F.lit(1_000_000)) < share[F.col(language_column)] * 1_000_000
    out: dict[str, list[str]] = {}
    for language, text in rows.where(drawn).select(language_column, F.substring(text_column, 1, sample_chars)).toLocalIterator():
        out.setdefault(language, []).append(text)
    return out


def predict_language(trees: ContextTrees, text: Column | str) -> Column:
    """struct(lang_pred, score) for a text column.

    `score` is the share of the winner's probability among the languages, each taken as equally likely before.
    A null text, one without a letter, or trees without languages give `und` with score 0.
    """
    def predict(column: pa.Array) -> pa.Array:
        letters = pc.fill_null(pc.match_substring_regex(column.cast(pa.large_string()), r"\p{L}"), False)
        known = letters.to_numpy(zero_copy_only=False) & bool(trees.languages)
        best, score = np.zeros(len(column), np.int64), np.zeros(len(column))
        for texts in text_blocks(column) if trees.languages else ():
            bits = code_lengths(trees, texts.data, texts.offsets)
            own = slice(texts.first, texts.first + texts.count)
            best[own] = bits.argmin(1)
            score[own] = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
        names = pa.array([*trees.languages, UNKNOWN]).take(pa.array(np.where(known, best, len(trees.languages))))
        return pa.StructArray.from_arrays([names, pa.array(np.where(known, score, 0.0))], ["lang_pred", "score"])

    return F.arrow_udf(predict, RESULT_TYPE)(text)
