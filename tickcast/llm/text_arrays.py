"""Texts of an Arrow batch as NumPy arrays: bytes, word bounds and hashes without a Python step per word.

Every helper works on a `Texts` block: the bytes of several texts end to end and their offsets. Blocks are
cut so that the arrays built from them stay small; only a single very long text makes a larger block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000
#: Odd multipliers of the rolling hashes; any odd constants do.
BYTE_FACTOR = np.uint64(0x9E3779B97F4A7C15)
WORD_FACTOR = np.uint64(0xD6E8FEB86659FD93)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
LOWERED_VALUES = BYTE_VALUES.copy()
LOWERED_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]


class Texts(NamedTuple):
    """Texts `first` to `first + len(offsets) - 2` of a batch; text i spans data[offsets[i]:offsets[i + 1]]."""
    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def count(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Word i spans data[start[i]:end[i]]; the words of text t are first[t] to first[t + 1] - 1."""
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


#: What a Python worker keeps from one task of an operator to the next. Operators that read blocks of texts need the
#: memory themselves, so they drop it.
KEPT: dict = {}


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Blocks of whole texts of about block_bytes; a null text counts as empty."""
    KEPT.clear()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    yield from cut_blocks(np.frombuffer(column.buffers()[2] or b"", np.uint8), offsets, block_bytes)


def cut_blocks(data: np.ndarray, offsets: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Blocks of whole texts, where text i spans data[offsets[i]:offsets[i + 1]]."""
    at, count = 0, len(offsets) - 1
    while at < count:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        to = min(to, count)
        yield Texts(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit hashes over the whole word."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(32)
    return values


def find_words(texts: Texts) -> Words:
    """Maximal runs of bytes other than space and 0x09 to 0x0D, never across texts."""
    n = len(texts.data)
    starts_text = np.zeros(n + 1, bool)
    starts_text[texts.offsets] = True
    inside = np.zeros(n + 2, bool)
    np.logical_not(IS_SPACE[texts.data], out=inside[1:n + 1])
    here, before = inside[1:n + 1], inside[:n]
    start = np.flatnonzero(here & (~before | starts_text[:n]))
    end = np.flatnonzero(here & (~inside[2:] | starts_text[1:])) + 1
    return Words(start, end, np.searchsorted(start, texts.offsets))


def _powers(factor: int, steps: int) -> np.ndarray:
    out = np.full(steps, factor, np.uint64)
    out[0] = 1
    return np.cumprod(out)


#: Powers of BYTE_FACTOR and of its inverse modulo 2**64 up to POWER_STEP; those of larger exponents are products of two.
POWER_STEP = 1 << 16
_UP, _DOWN = int(BYTE_FACTOR), pow(int(BYTE_FACTOR), -1, 2**64)
_FIRST_UP, _FIRST_DOWN = _powers(_UP, POWER_STEP), _powers(_DOWN, POWER_STEP)


def prefix_hashes(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Running sums from which `span_hashes` reads the hash of any span of data."""
    sums = np.zeros(len(data) + 1, np.uint64)
    step_up = np.uint64(pow(_UP, POWER_STEP, 2**64))
    ahead = np.uint64(1)
    with np.errstate(over="ignore"):
        for at in range(0, len(data), POWER_STEP):
            own = values[data[at:at + POWER_STEP]]
            own *= _FIRST_UP[:len(own)] * ahead
            sums[at + 1:at + 1 + len(own)] = own
            ahead *= step_up
    return np.cumsum(sums, out=sums)


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, wherever the span lies."""
    out = sums[end] - sums[start]
    out *= _FIRST_DOWN[start % POWER_STEP]
    if len(sums) > POWER_STEP:
        out *= _powers(pow(_DOWN, POWER_STEP, 2**64), len(sums) // POWER_STEP + 1)[start // POWER_STEP]
    return mix(out)


def word_hashes(texts: Texts, words: Words, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    return span_hashes(prefix_hashes(texts.data, values), words.start, words.end)


def run_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of every k consecutive entries: len(hashes) - k + 1 values, none if there are fewer than k."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, k):
        out *= WORD_FACTOR
        out += hashes[i:i + n]
    return mix(out)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for length[0] values, then the same for each further range."""
    total = int(length.sum())
    if total == 0:
        return np.zeros(0, np.int64)
    shift = np.repeat(start - np.concatenate(([0], np.cumsum(length)[:-1])), length)
    return np.arange(total, dtype=np.int64) + shift
