"""Removes word sequences that an earlier document already has.

A window is `width` consecutive words of one text. Each window is filed under its minimiser, the `gram` words
of it whose hash is least; words that are common in the texts come last. Consecutive windows with the same
minimiser travel as one packed string to the bucket of that minimiser, so equal windows always meet; there a
sort of all windows finds the smallest document of each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickcast.llm.string_exchange import (BY_WINDOW, COVERED_SCHEMA, PACKET_SCHEMA, Packets, bucket_count, common_grams,
                                          covered_marks, covered_ranges, identified, is_common, same_spans,
                                          unpack_strings, with_covered)
from tickcast.llm.text_arrays import (IS_SPACE, Texts, Words, cut_blocks, find_words, run_hashes, sliding_min, span_hashes,
                                      prefix_hashes, text_blocks)

KEPT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def single_spaced(texts: Texts) -> Texts:
    """The same words, each followed by one space unless its text ends there."""
    space = IS_SPACE[texts.data]
    keep = ~space
    keep[1:] |= space[1:] & ~space[:-1]
    first = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    keep[first[space[first]]] = False
    offsets = np.concatenate(([0], np.cumsum(keep)))[texts.offsets]
    return Texts(texts.first, np.where(space, np.uint8(32), texts.data)[keep], offsets)


def minimiser_runs(grams: np.ndarray, valid: np.ndarray, span: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window of each run with one minimiser, and where that minimiser lies.

    Window i holds grams i to i + span - 1; the upper half of a gram's hash ranks it, the leftmost wins ties.
    Common grams rank behind all others.
    """
    ranked = ((grams >> np.uint64(1)) & np.uint64(0x7FFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    ranked |= common.astype(np.uint64) << np.uint64(63)
    least = (sliding_min(ranked, span) & np.uint64(0xFFFFFFFF)).astype(np.int64)[:len(valid)]
    least = np.where(valid, least, -1)
    first = np.flatnonzero(np.diff(least, prepend=-2))
    last = np.concatenate((first[1:], [len(least)])) - 1
    real = least[first] >= 0
    return first[real], last[real], least[first[real]]


def _window_starts(words: Words, width: int) -> np.ndarray:
    """For each word that can start a window, whether the window stays within one text."""
    n = len(words.start) - width + 1
    if n <= 0:
        return np.zeros(0, bool)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    return text[:n] == text[width - 1:]


def _windows(width: int, strings: Texts) -> tuple[np.ndarray, ...]:
    """String, first word in it, start and end of each window."""
    words = find_words(strings)
    window = np.flatnonzero(_window_starts(words, width))
    string = np.searchsorted(words.first, window, "right") - 1
    return string, window - words.first[string], words.start[window], words.end[window + width - 1]


def window_packets(texts: DataFrame, width: int, gram: int, buckets: int) -> DataFrame:
    """The windows of all texts (doc_id, text), dealt to buckets so that equal windows meet."""
    def word_grams(block: Texts) -> np.ndarray:
        words = find_words(block)
        return run_hashes(span_hashes(prefix_hashes(block.data), words.start, words.end), gram)

    common = common_grams(texts, buckets, word_grams)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packets = Packets(width, buckets, partial(_windows, width))
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in map(single_spaced, text_blocks(batch.column(1))):
                words = find_words(texts)
                valid = _window_starts(words, width)
                if not valid.any():
                    continue
                sums = prefix_hashes(texts.data)
                grams = run_hashes(span_hashes(sums, words.start, words.end), gram)
                first, last, least = minimiser_runs(grams, valid, width - gram + 1, often := is_common(grams, common))
                text = np.searchsorted(words.first, first, "right") - 1
                start, end = words.start[first], words.end[last + width - 1]
                packets.add(texts.data, start, end - start, span_hashes(sums, start, end), ids[texts.first + text],
                            first - words.first[text], last - first + width,
                            np.where(often[least], BY_WINDOW, ((grams[least] & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(np.int64)))
                if packets.full():
                    yield from packets.send()
        yield from packets.send()

    return texts.mapInArrow(pack, PACKET_SCHEMA)


def remove_repeated_windows(documents: DataFrame, width: int = 13, gram: int = 3, id_column: str = "doc_id",
                            text_column: str = "text") -> DataFrame:
    """Drops each word covered by a window that also starts in a document with a smaller id.

    Returns one row per document: doc_id, n_words, n_removed, kept_sha256 (of the kept words joined by one
    space) and kept_text. Windows are judged on the input. A null or empty text has no words; a text with
    fewer than `width` words loses none; an empty table gives an empty result. Ids must be distinct, rows
    without one are left out, other columns are ignored.
    """
    buckets = bucket_count(documents, text_column)

    def sort_windows(table: pa.Table) -> pa.Table:
        doc_id, position, offsets, data = unpack_strings(table)
        # String, word in its text, start, length and hash of each window, a block of strings at a time.
        parts = [tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),)]
        for block in cut_blocks(data, offsets):
            words = find_words(block)
            window = np.flatnonzero(_window_starts(words, width))
            if len(window):
                string = np.searchsorted(words.first, window, "right") - 1
                hashes = run_hashes(span_hashes(prefix_hashes(block.data), words.start, words.end), width)[window]
                start = words.start[window]
                parts.append((block.first + string, position[block.first + string] + window - words.first[string],
                              offsets[block.first] + start, words.end[window + width - 1] - start, hashes))
        string, word, start, length, hashes = map(np.concatenate, zip(*parts))
        repeated = smallest_first(data, start, length, hashes, doc_id[string])
        word, string = word[repeated], string[repeated]
        first, last = run_bounds(word, string)
        return covered_ranges(table, doc_id[string[first]], word[first], word[last] + width)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in map(single_spaced, text_blocks(batch.column(1))):
                words = find_words(texts)
                to = texts.first + texts.count
                gone = covered_marks(batch.column(2), texts.first, to, words.first, len(words.start))
                marks = np.zeros(len(texts.data) + 1, np.int8)
                marks[words.start[gone]] = 1
                after = np.append(words.start[1:], len(texts.data))
                marks[after[gone]] -= 1
                left = np.cumsum(marks[:-1], dtype=np.int8) == 0
                offsets = np.concatenate(([0], np.cumsum(left)))[texts.offsets]
                whole = texts.data[left].tobytes()
                kept = [whole[a:b].removesuffix(b" ") for a, b in zip(offsets[:-1], offsets[1:])]
                removed = np.concatenate(([0], np.cumsum(gone)))[words.first]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(texts.first, texts.count), pa.array(np.diff(words.first), pa.int64()),
                    pa.array(np.diff(removed), pa.int64()), pa.array([hashlib.sha256(x).hexdigest() for x in kept]),
                    pa.array(kept, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    texts = identified(documents, id_column, text_column)
    covered = window_packets(texts, width, gram, buckets).groupBy("bucket").applyInArrow(sort_windows, COVERED_SCHEMA)
    return with_covered(documents, covered, id_column, text_column).mapInArrow(keep, KEPT_SCHEMA)


def run_bounds(window: np.ndarray, string: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of consecutive windows in one string begins and ends."""
    if not len(window):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.flatnonzero(np.concatenate(([True], (np.diff(window) != 1) | (np.diff(string) != 0))))
    return first, np.append(first[1:], len(window)) - 1


def smallest_first(data: np.ndarray, start: np.ndarray, length: np.ndarray, hashes: np.ndarray,
                   doc_id: np.ndarray) -> np.ndarray:
    """Whether an equal span exists for a smaller document, for each span. Spans equal in hash are compared."""
    order = np.lexsort((doc_id, hashes))
    new = np.concatenate(([True], np.diff(hashes[order]) != 0))
    owner = np.empty(len(order), np.int64)
    owner[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.flatnonzero(doc_id > doc_id[owner])
    same = length[later] == length[owner[later]]
    same[same] = same_spans(data, start[later[same]], start[owner[later[same]]], length[later[same]])
    found = np.zeros(len(order), bool)
    found[later[same]] = True
    for i in later[~same]:  # two different spans with one 64-bit hash
        rivals = np.flatnonzero((hashes == hashes[i]) & (doc_id < doc_id[i]) & (length == length[i]))
        found[i] = same_spans(data, np.full(len(rivals), start[i]), start[rivals], length[rivals]).any()
    return found
