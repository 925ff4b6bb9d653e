"""Ships many short strings to buckets as compressed packets, one row per packet instead of one per string.

Equal strings of one packet travel once, for the smallest document that has them; where a larger document
has the same string, that is settled on the spot and reported as a covered range. A passage that stands in a
third of all documents therefore reaches its bucket a few times per task, not once per document.

Strings are filed under a gram in them. A gram of a very common passage would draw the differing strings around
that passage into one bucket, so a sample of the texts tells which grams are common, and those are the last choice.
Strings that have only common grams are sent window by window, each filed under all of its bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.llm.text_arrays import Texts, prefix_hashes, ranges, span_hashes, text_blocks

PACKET_SCHEMA = "bucket int, strings binary, covered binary"
PACKET_FIELDS = pa.schema([("bucket", pa.int32()), ("strings", pa.binary()), ("covered", pa.binary())])
COVERED_SCHEMA = "doc_id long, first long, last long"
COVERED_FIELDS = pa.schema([("doc_id", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])
#: Raw string bytes that a task gathers before it sends packets.
PACKET_SET_BYTES = 24_000_000
#: Text bytes per bucket, so that a bucket's strings (about four times as much) fit in a task.
TEXT_BYTES_PER_BUCKET = 4_000_000
#: A gram is common if about so many strings could be filed under it, and it was met SEEN_OFTEN times in the sample.
COMMON_STRINGS = 5_000
SEEN_OFTEN = 16
#: Text bytes of the sample, about, and the most characters of one text in it.
SAMPLE_BYTES = 8_000_000
SAMPLE_CHARACTERS = 50_000
GRAM_SLOT_BITS = 22
#: The bucket of strings that are to be sent window by window.
BY_WINDOW = -1


def bucket_count(documents: DataFrame, text_column: str) -> int:
    total = documents.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    return max(8, -(-total // TEXT_BYTES_PER_BUCKET))


def identified(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """doc_id and text of the rows that have an id."""
    return documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).where("doc_id is not null")


def common_grams(texts: DataFrame, buckets: int, grams: Callable[[Texts], np.ndarray]) -> np.ndarray:
    """The slots of common grams, see `is_common`. Rare grams that share a slot with them count as common too."""
    share = max(1, buckets * TEXT_BYTES_PER_BUCKET // SAMPLE_BYTES)
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).select(F.left("text", F.lit(SAMPLE_CHARACTERS)).alias("text"))
    seen = np.zeros(1 << GRAM_SLOT_BITS, np.int64)
    for block in text_blocks(sample.toArrow()["text"]):
        seen += np.bincount(_slots(grams(block)), minlength=len(seen))
    return np.flatnonzero(seen >= max(SEEN_OFTEN, COMMON_STRINGS // share))


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - GRAM_SLOT_BITS)).astype(np.int64)


def is_common(grams: np.ndarray, common: np.ndarray) -> np.ndarray:
    return np.isin(_slots(grams), common, kind="table") if len(common) else np.zeros(len(grams), bool)


def _encode(columns: list[np.ndarray]) -> bytes:
    head = np.array([len(c.view(np.uint8)) for c in columns], np.int64)
    return zstandard.ZstdCompressor(level=3).compress(b"".join([head.tobytes(), *(c.tobytes() for c in columns)]))


def _decode(packet: bytes, kinds: tuple) -> list[np.ndarray]:
    raw = zstandard.ZstdDecompressor().decompress(packet)
    at, out = 8 * len(kinds), []
    for size, kind in zip(np.frombuffer(raw, np.int64, len(kinds)), kinds):
        out.append(np.frombuffer(raw[at:at + size], kind))
        at += int(size)
    return out


STRING_KINDS = (np.int64, np.int64, np.int32, np.uint8)
COVERED_KINDS = (np.int64, np.int64, np.int64)


def same_spans(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether data[a:a + length] equals data[b:b + length], for each pair."""
    same = np.ones(len(a), bool)
    step = max(1, 4_000_000 // max(1, int(length.mean()) if len(length) else 1))
    for i in range(0, len(a), step):
        size = length[i:i + step]
        differs = data[ranges(a[i:i + step], size)] != data[ranges(b[i:i + step], size)]
        if differs.any():
            same[i + np.unique(np.repeat(np.arange(len(size)), size)[differs])] = False
    return same


def had_before(data: np.ndarray, start: np.ndarray, length: np.ndarray, hashes: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Numbers of the strings that a smaller document among these has too, compared byte by byte.

    Of different strings with one hash only those equal to the smallest document's are found.
    """
    order = np.lexsort((doc_id, hashes))
    new = np.concatenate(([True], hashes[order][1:] != hashes[order][:-1]))
    owner = np.empty(len(order), np.int64)
    owner[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.flatnonzero((doc_id > doc_id[owner]) & (length == length[owner]))
    return later[same_spans(data, start[later], start[owner[later]], length[later])]


class Packets:
    """Gathers strings (with document, position, extent and bucket) and yields packets of them.

    A string covers `extent` units (words or bytes) from `position` on in its document. Strings for the bucket
    BY_WINDOW are cut into windows of `width` units, which go to `buckets` buckets by their bytes. `windows` gives
    the string, the unit in it, the start and the end of each window.
    """

    def __init__(self, width: int, buckets: int, windows: Callable[[Texts], tuple[np.ndarray, ...]]) -> None:
        self.width, self.buckets, self.windows = width, buckets, windows
        self.parts: list[tuple] = []
        self.size = 0

    def add(self, data, start, length, hashes, doc_id, position, extent, bucket) -> None:
        self.parts.append((data[ranges(start, length)], length, hashes, doc_id, position, extent, bucket))
        self.size += int(length.sum())

    def full(self) -> bool:
        return self.size >= PACKET_SET_BYTES

    def send(self) -> Iterator[pa.RecordBatch]:
        if not self.parts:
            return
        strings = tuple(map(np.concatenate, zip(*self.parts)))
        self.parts, self.size = [], 0
        whole = strings[-1] != BY_WINDOW
        yield from self._pack(*_chosen(strings, whole))
        if not whole.all():
            data, length, hashes, doc_id, position, extent, _ = strings = _chosen(strings, ~whole)
            covered = had_before(data, np.cumsum(length) - length, length, hashes, doc_id)
            left = np.ones(len(length), bool)
            left[covered] = False
            settled = doc_id[covered], position[covered], position[covered] + extent[covered]
            yield from self._pack(*self._cut(*_chosen(strings, left)), settled)

    def _cut(self, data, length, hashes, doc_id, position, extent, bucket) -> tuple[np.ndarray, ...]:
        string, unit, start, end = self.windows(Texts(0, data, np.concatenate(([0], np.cumsum(length)))))
        hashes = span_hashes(prefix_hashes(data), start, end)
        return (data[ranges(start, end - start)], end - start, hashes, doc_id[string], position[string] + unit,
                np.full(len(start), self.width), (hashes % np.uint64(self.buckets)).astype(np.int64))

    @staticmethod
    def _pack(data, length, hashes, doc_id, position, extent, bucket, settled: tuple = ()) -> Iterator[pa.RecordBatch]:
        if not len(length):
            return
        start = np.cumsum(length) - length
        covered = had_before(data, start, length, hashes, doc_id)
        sent = np.ones(len(length), bool)
        sent[covered] = False
        sent = np.flatnonzero(sent)
        sent = sent[np.argsort(bucket[sent], kind="stable")]
        cuts = np.flatnonzero(np.diff(bucket[sent], prepend=-1, append=-1))
        rows = {"bucket": [], "strings": [], "covered": []}
        for a, b in zip(cuts[:-1], cuts[1:]):
            own = sent[a:b]
            rows["bucket"].append(int(bucket[own[0]]))
            rows["strings"].append(_encode([doc_id[own], position[own], length[own].astype(np.int32),
                                            data[ranges(start[own], length[own])]]))
            rows["covered"].append(None)
        found = doc_id[covered], position[covered], position[covered] + extent[covered]
        found = tuple(map(np.concatenate, zip(found, settled))) if settled else found
        if len(found[0]):
            rows["bucket"].append(int(bucket[len(found[0]) % len(bucket)]))
            rows["strings"].append(None)
            rows["covered"].append(_encode(list(found)))
        yield pa.RecordBatch.from_pydict(rows, PACKET_FIELDS)


def _chosen(strings: tuple[np.ndarray, ...], chosen: np.ndarray) -> tuple[np.ndarray, ...]:
    if chosen.all():
        return strings
    return strings[0][np.repeat(chosen, strings[1])], *(column[chosen] for column in strings[1:])


def unpack_strings(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Documents, positions, offsets and bytes of all strings of a bucket."""
    parts = [_decode(x, STRING_KINDS) for x in table["strings"].to_pylist() if x is not None]
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, np.uint8)
    doc_id, position, length, data = map(np.concatenate, zip(*parts))
    return doc_id, position, np.concatenate(([0], np.cumsum(length, dtype=np.int64))), data


def covered_ranges(table: pa.Table, doc_id: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.Table:
    """The ranges found in a bucket, with those that its packets had settled before."""
    parts = [(doc_id, first, last), *(_decode(x, COVERED_KINDS) for x in table["covered"].to_pylist() if x is not None)]
    return pa.Table.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*parts)], schema=COVERED_FIELDS)


def with_covered(documents: DataFrame, covered: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """id, text and `covered`, the list of each text's covered ranges (null if none)."""
    by_document = covered.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("covered"))
    return identified(documents, id_column, text_column).join(by_document, "doc_id", "left")


def covered_marks(column: pa.Array, at: int, to: int, base: np.ndarray, size: int) -> np.ndarray:
    """True for each of `size` units that a range of rows at to to covers; base: each row's first unit."""
    rows = column.slice(at, to - at)
    marks = np.zeros(size + 1, np.int64)
    if rows.null_count < len(rows):
        pairs = rows.flatten()
        row = np.repeat(np.arange(to - at), np.diff(_list_offsets(rows)))
        np.add.at(marks, pairs.field("first").to_numpy(zero_copy_only=False) + base[row], 1)
        np.add.at(marks, pairs.field("last").to_numpy(zero_copy_only=False) + base[row], -1)
    return np.cumsum(marks[:size]) > 0


def _list_offsets(rows: pa.ListArray) -> np.ndarray:
    lengths = rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.concatenate(([0], np.cumsum(lengths)))
