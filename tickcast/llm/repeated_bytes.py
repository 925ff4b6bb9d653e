"""Removes byte strings that an earlier document already has, found in the suffix order of shards.

First, each text's strings of `width` bytes are represented by the `gram` bytes in them whose hash is least. A
string can only repeat if its gram does, and few grams occur in two documents. Only the strings around those are
then dealt to shards by their gram, so equal strings meet; grams that are common in the texts are the last choice. Each shard is put in suffix order with common-prefix
lengths; equal strings stand together there, and the smallest document of each keeps its copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.llm.repeated_windows import run_bounds, minimiser_runs
from tickcast.llm.string_exchange import (BY_WINDOW, COVERED_SCHEMA, PACKET_SCHEMA, Packets, bucket_count, common_grams,
                                          covered_marks, covered_ranges, had_before, identified, is_common,
                                          unpack_strings)
from tickcast.llm.suffix_order import suffix_order
from tickcast.llm.text_arrays import Texts, prefix_hashes, ranges, span_hashes, text_blocks

KEPT_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
GRAM_SCHEMA = "bucket int, packet binary"
SHARED_SCHEMA = "doc_id long, grams binary"
#: Grams that a task gathers before it sends them, and how many string buckets one bucket of grams stands for.
GRAM_SET = 4_000_000
GRAM_BUCKET_SHARE = 16


def _grams(gram: int, texts: Texts) -> np.ndarray:
    starts = np.arange(max(0, len(texts.data) - gram + 1))
    return span_hashes(prefix_hashes(texts.data), starts, starts + gram)


def _windows(width: int, strings: Texts) -> tuple[np.ndarray, ...]:
    """String, first byte in it, start and end of each window; no string is shorter than width."""
    count = np.diff(strings.offsets) - width + 1
    string, start = np.repeat(np.arange(len(count)), count), ranges(strings.offsets[:-1], count)
    return string, start - strings.offsets[string], start, start + width


def _runs(texts: Texts, width: int, gram: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, first and last string start of each run with one least gram, and the hash of that gram."""
    n = len(texts.data) - width + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    grams = _grams(gram, texts)
    valid = np.ones(n, bool)
    for k in range(1, width):  # strings that reach into the next text
        edge = texts.offsets[1:-1] - k
        valid[edge[(edge >= 0) & (edge < n)]] = False
    first, last, least = minimiser_runs(grams, valid, width - gram + 1, is_common(grams, common))
    return np.searchsorted(texts.offsets, first, "right") - 1, first, last, grams[least]


def _shared_grams(documents: DataFrame, width: int, gram: int, buckets: int, common: np.ndarray) -> DataFrame:
    """doc_id and, as 32-bit numbers, the grams that it shares with another document."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in text_blocks(batch.column(1)):
                text, _, _, grams = _runs(texts, width, gram, common)
                parts.append((ids[texts.first + text], grams))
                size += len(grams)
                if size > GRAM_SET:
                    yield from packets(parts)
                    parts, size = [], 0
        if size:
            yield from packets(parts)

    def packets(parts: list) -> Iterator[pa.RecordBatch]:
        """Of the documents with one gram, the smallest and one more speak for it; the rest is settled here."""
        doc_id, grams = map(np.concatenate, zip(*parts))
        order = np.lexsort((doc_id, grams))
        doc_id, grams = doc_id[order], grams[order]
        fresh = np.concatenate(([True], (grams[1:] != grams[:-1]) | (doc_id[1:] != doc_id[:-1])))
        doc_id, grams = doc_id[fresh], grams[fresh]
        start = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
        place = np.arange(len(grams)) - np.repeat(start, np.diff(np.append(start, len(grams))))
        bucket = ((grams >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        # Documents beyond the second go to buckets of their own choice, marked as settled.
        settled = place >= 2
        bucket = np.where(settled, doc_id % buckets, bucket)
        order = np.lexsort((doc_id, settled, bucket))
        doc_id, short, settled, bucket = doc_id[order], grams[order].astype(np.uint32), settled[order], bucket[order]
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
        pack = zstandard.ZstdCompressor(level=1).compress
        rows = [pack(np.array([b - a, settled[a:b].sum()]).tobytes() + np.diff(doc_id[a:b], prepend=0).tobytes() + short[a:b].tobytes())
                for a, b in zip(cuts[:-1], cuts[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(bucket[cuts[:-1]], pa.int32()), pa.array(rows, pa.binary())], names=["bucket", "packet"])

    def find(table: pa.Table) -> pa.Table:
        docs, grams, settled = [], [], []
        for packet in table["packet"].to_pylist():
            raw = zstandard.ZstdDecompressor().decompress(packet)
            n, done = np.frombuffer(raw, np.int64, 2)
            docs.append(np.cumsum(np.frombuffer(raw, np.int64, n, 16)))
            grams.append(np.frombuffer(raw, np.uint32, n, 16 + 8 * n))
            settled.append(np.arange(n) >= n - done)
        doc_id, short, settled = map(np.concatenate, (docs, grams, settled))
        open_, = np.nonzero(~settled)
        order = open_[np.lexsort((doc_id[open_], short[open_]))]
        start = np.flatnonzero(np.diff(short[order].astype(np.int64), prepend=-1))
        several = np.maximum.reduceat(doc_id[order], start) > np.minimum.reduceat(doc_id[order], start) if len(order) else start
        shared = np.concatenate((order[np.repeat(several, np.diff(np.append(start, len(order))))] if len(order) else order,
                                 np.flatnonzero(settled)))
        shared = shared[np.argsort(doc_id[shared], kind="stable")]
        cuts = np.flatnonzero(np.diff(doc_id[shared], prepend=np.iinfo(np.int64).min, append=np.iinfo(np.int64).max)) if len(shared) else []
        return pa.table({"doc_id": pa.array(doc_id[shared][cuts[:-1]] if len(shared) else [], pa.int64()),
                         "grams": pa.array([short[shared[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})

    return documents.mapInArrow(gather, GRAM_SCHEMA).groupBy("bucket").applyInArrow(find, SHARED_SCHEMA)


def string_packets(texts: DataFrame, placed: DataFrame, width: int, gram: int, buckets: int) -> DataFrame:
    """The strings of all texts that may repeat, dealt to buckets so that equal ones meet; placed: texts by doc_id."""
    common = common_grams(texts, buckets, partial(_grams, gram))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packets = Packets(width, buckets, partial(_windows, width))
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            shared = [np.frombuffer(b"".join(x), np.uint32) for x in batch.column(2).to_pylist()]
            for block in text_blocks(batch.column(1)):
                text, first, last, grams = _runs(block, width, gram, common)
                own = np.concatenate([np.zeros(0, np.int64), *(
                    a + np.flatnonzero(np.isin(grams[a:b].astype(np.uint32), shared[block.first + i]))
                    for i, (a, b) in enumerate(_slices(text, block.count)) if b > a)]).astype(np.int64)
                text, first, last, grams = text[own], first[own], last[own], grams[own]
                packets.add(block.data, first, last - first + width, span_hashes(prefix_hashes(block.data), first, last + width),
                            ids[block.first + text], first - block.offsets[text], last - first + width,
                            np.where(is_common(grams, common), BY_WINDOW, ((grams >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)))
                if packets.full():
                    yield from packets.send()
        yield from packets.send()

    shared = (_shared_grams(texts, width, gram, max(6, buckets // GRAM_BUCKET_SHARE), common)
              .groupBy("doc_id").agg(F.collect_list("grams").alias("grams")))
    return placed.join(shared, "doc_id").select("doc_id", "text", "grams").mapInArrow(pack, PACKET_SCHEMA)


def remove_repeated_bytes(documents: DataFrame, width: int = 50, gram: int = 16, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Drops each UTF-8 byte covered by a string of `width` bytes that also starts in a document with a smaller id.

    Returns one row per document: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and the
    kept bytes. Strings are judged on the input and never cross documents. A null text counts as empty, a text
    shorter than `width` loses nothing, an empty table gives an empty result. Ids must be distinct, rows without
    one are left out, other columns are ignored.
    """
    buckets = bucket_count(documents, text_column)
    texts = identified(documents, id_column, text_column)

    def sort_suffixes(table: pa.Table) -> pa.Table:
        doc_id, position, offsets, data = unpack_strings(table)
        if not len(doc_id):
            return covered_ranges(table, *[np.zeros(0, np.int64)] * 3)
        # What the packets of several tasks have in common is settled first, so that each string is sorted once.
        sizes = np.diff(offsets)
        done = had_before(data, offsets[:-1], sizes, span_hashes(prefix_hashes(data), offsets[:-1], offsets[1:]), doc_id)
        settled = doc_id[done], position[done], position[done] + sizes[done]
        left = np.ones(len(sizes), bool)
        left[done] = False
        data, doc_id, position, sizes = data[np.repeat(left, sizes)], doc_id[left], position[left], sizes[left]
        string = np.repeat(np.arange(len(sizes)), sizes + 1)
        ends = np.cumsum(sizes + 1) - 1
        text = np.ones(len(string), np.int16)  # a 1 ends each string
        inside = np.ones(len(string), bool)
        inside[ends] = False
        text[inside] = data.astype(np.int16) + 2
        repeated = np.zeros(len(string), bool)
        for at, owner in equal_strings(text, width, doc_id[string]):
            repeated[at] = (doc_id[string[at]] > owner) & (ends[string[at]] - at >= width)
        found = np.flatnonzero(repeated)
        first, last = (found[at] for at in run_bounds(found, string[found]))
        own = string[first]
        shift = position[own] - (ends[own] - sizes[own])
        found = doc_id[own], first + shift, last + width + shift
        return covered_ranges(table, *map(np.concatenate, zip(found, settled)))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                gone = covered_marks(batch.column(2), block.first, block.first + block.count, block.offsets[:-1], len(block.data))
                counts = np.concatenate(([0], np.cumsum(gone)))[block.offsets]
                begins = gone & ~np.concatenate(([False], gone[:-1]))
                edge = block.offsets[:-1][np.diff(block.offsets) > 0]
                begins[edge] = gone[edge]
                spans = np.concatenate(([0], np.cumsum(begins)))[block.offsets]
                left, bounds = block.data[~gone].tobytes(), block.offsets - counts
                kept = [left[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, block.count), *(pa.array(np.diff(x), pa.int64()) for x in (block.offsets, counts, spans)),
                    pa.array([hashlib.sha256(x).hexdigest() for x in kept]), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    placed = texts.repartition("doc_id")  # read twice, shuffled once
    covered = (string_packets(texts, placed, width, gram, buckets)
               .groupBy("bucket").applyInArrow(sort_suffixes, COVERED_SCHEMA)
               .groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("covered")))
    return placed.join(covered, "doc_id", "left").select("doc_id", "text", "covered").mapInArrow(keep, KEPT_SCHEMA)


def _slices(text: np.ndarray, count: int) -> zip:
    bounds = np.searchsorted(text, np.arange(count + 1)).tolist()
    return zip(bounds[:-1], bounds[1:])


def equal_strings(text: np.ndarray, width: int, doc_id: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions whose next `width` characters occur more than once, with the smallest document of each such string."""
    position, new = np.zeros(0, np.int64), np.zeros(0, bool)  # of the string that may go on in the next piece
    for more, common in suffix_order(text, width):
        common, more = common[more < len(text)], more[more < len(text)]  # without the end of the text itself
        position, new = np.concatenate((position, more)), np.concatenate((new, common < width))
        if not len(new):
            continue
        new[0] = True
        last = int(np.flatnonzero(new)[-1])
        yield from _owners(position[:last], np.flatnonzero(new[:last]), doc_id)
        position, new = position[last:], new[last:]
    yield from _owners(position, np.flatnonzero(new), doc_id)


def _owners(position: np.ndarray, starts: np.ndarray, doc_id: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if len(position) > 1:
        sizes = np.diff(np.append(starts, len(position)))
        many = np.repeat(sizes > 1, sizes)
        owner = np.repeat(np.minimum.reduceat(doc_id[position], starts), sizes)
        yield position[many], owner[many]
