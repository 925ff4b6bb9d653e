"""Suffix order with common-prefix lengths by induced sorting, with queues that move to disk as they grow.

A suffix is of type S if it is smaller than the one behind it, else of type L. Once a sample of S suffixes
(those behind an L) is in order, one pass upwards over the characters derives the order of all L suffixes from
it, and one pass downwards that of all S suffixes: taking suffixes in order, each puts the suffix in front of it
into the queue of that one's first character. The common-prefix length of two neighbours in a queue is one more
than the least length met between their successors, so the queues carry it along.

Prefixes are compared up to `depth` characters. That is enough to find equal strings of that length, and keeps
the induced order exact up to the same depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from tempfile import TemporaryFile

import numpy as np

#: Bytes that the queues of one pass hold in memory; what is beyond goes to an unnamed scratch file.
QUEUE_BYTES = 128_000_000
#: Suffixes that are taken from a queue at a time.
STEP = 400_000


class SuffixQueues:
    """A first-in-first-out queue of (position, common) tuples for each first character.

    Reading the queues by character makes them one priority queue, ordered by character and arrival.
    """

    def __init__(self, characters: int, memory: int = QUEUE_BYTES) -> None:
        self.queues: list[list] = [[] for _ in range(characters)]
        self.memory, self.held, self.file = memory, 0, None

    def put(self, character: int, position: np.ndarray, common: np.ndarray) -> None:
        self.queues[character].append((position, common))
        self.held += position.nbytes + common.nbytes
        if self.held > self.memory:
            self._move_out()

    def _move_out(self) -> None:
        self.file = self.file or TemporaryFile()
        self.file.seek(0, 2)
        for queue in self.queues:
            for i, part in enumerate(queue):
                if isinstance(part[0], np.ndarray):
                    at = self.file.tell()
                    self.file.write(part[0].tobytes())
                    self.file.write(part[1].tobytes())
                    queue[i] = (at, len(part[0]))
        self.held = 0

    def take(self, character: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Empties a queue in steps; what is put in meanwhile comes last."""
        queue = self.queues[character]
        while queue:
            parts, size = [], 0
            while queue and size < STEP:
                position, common = queue.pop(0)
                if not isinstance(position, np.ndarray):
                    self.file.seek(position)
                    raw = self.file.read(9 * common)
                    position, common = np.frombuffer(raw[:8 * common], np.int64), np.frombuffer(raw[8 * common:], np.uint8)
                else:
                    self.held -= position.nbytes + common.nbytes
                parts.append((position, common))
                size += len(position)
            yield tuple(map(np.concatenate, zip(*parts))) if len(parts) > 1 else parts[0]

    def close(self) -> None:
        if self.file:
            self.file.close()


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is of type S; the text ends in a character that is smaller than all others."""
    change = np.flatnonzero(np.diff(text)) + 1
    starts = np.concatenate(([0], change))
    rises = np.append(text[starts[1:]] > text[starts[:-1]], True)
    return np.repeat(rises, np.diff(np.append(starts, len(text))))


def _sorted_sample(text: np.ndarray, sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The sample in suffix order up to depth, and the common length of each with the one before.

    Eight characters at a time: only suffixes that are still tied go on to the next eight.
    """
    padded = np.concatenate((np.minimum(text, 255).astype(np.uint8), np.zeros(depth + 16, np.uint8)))
    order, common = sample.copy(), np.zeros(len(sample), np.int64)
    tied = np.ones(len(sample), bool)  # with the one before it, so far
    tied[:1] = False
    group = np.zeros(len(sample), np.int64)
    places = np.arange(len(sample))
    for at in range(0, depth, 8):
        if not len(places):
            break
        own = order[places]
        key = np.zeros(len(own), np.uint64)
        for k in range(8):
            key = (key << np.uint64(8)) | padded[own + at + k]
        by = np.lexsort((key, group))
        own, key = own[by], key[by]
        order[places] = own
        same_group = np.concatenate(([False], group[1:] == group[:-1]))
        differs = np.concatenate(([np.uint64(0)], key[1:] ^ key[:-1]))
        equal = np.full(len(own), 8)
        for k in range(8):
            equal = np.where((equal == 8) & ((differs >> np.uint64(56 - 8 * k)) & np.uint64(255) > 0), k, equal)
        common[places[same_group]] += equal[same_group]
        still = same_group & (equal == 8)
        group = np.cumsum(~still)
        keep = still | np.append(still[1:], False)
        places, group = places[keep], group[keep]
    return order, np.minimum(common, depth).astype(np.uint8)


class _Induction:
    """One pass: takes suffixes in order and queues the suffixes in front of them."""

    def __init__(self, text: np.ndarray, wanted: np.ndarray, characters: int, depth: int) -> None:
        self.text, self.wanted, self.depth = text, wanted, depth
        self.queues = SuffixQueues(characters)
        self.least = np.zeros(characters, np.uint8)  # common length met since the last suffix was queued there

    def pass_on(self, position: np.ndarray, common: np.ndarray) -> None:
        """common: of each suffix with the one taken before it."""
        source = np.flatnonzero((position > 0) & self.wanted[position - 1])
        before = position[source] - 1
        target = self.text[before]
        by = np.argsort(target, kind="stable")
        source, before, target = source[by], before[by], target[by]
        new = np.flatnonzero(np.diff(target, prepend=-1))
        levels = [common]
        while 2 ** len(levels) <= len(common):
            half = 2 ** (len(levels) - 1)
            levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))

        first = np.concatenate(([0], source[:-1] + 1)) if len(source) else source
        first[new] = 0
        least = self._range_min(levels, first, source + 1)
        chars = target[new]
        least[new] = np.minimum(least[new], self.least[chars])
        value = np.minimum(least, self.depth - 1) + np.uint8(1)
        ends = np.append(new[1:], len(source))
        self.least = np.minimum(self.least, common.min())
        if len(new):
            last = source[ends - 1] + 1
            after = np.full(len(new), self.depth, np.uint8)
            open_end = last < len(common)
            after[open_end] = self._range_min(levels, last[open_end], np.full(open_end.sum(), len(common)))
            self.least[chars] = after
        for character, a, b in zip(chars.tolist(), new.tolist(), ends.tolist()):
            self.queues.put(character, before[a:b], value[a:b])

    @staticmethod
    def _range_min(levels: list[np.ndarray], first: np.ndarray, end: np.ndarray) -> np.ndarray:
        out = np.zeros(len(first), np.uint8)
        level = np.frexp((end - first).astype(float))[1] - 1
        for k in np.unique(level).tolist():
            own = level == k
            out[own] = np.minimum(levels[k][first[own]], levels[k][end[own] - 2 ** k])
        return out


def _common(text: np.ndarray, a: int, b: int, depth: int) -> int:
    x, y = text[a:a + depth], text[b:b + depth]
    n = min(len(x), len(y))
    return int(np.argmax(np.append(x[:n] != y[:n], True)))


def suffix_order(text: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All suffixes of a text from the largest to the smallest, in pieces.

    Each piece has the positions and the common-prefix length (up to depth) of each suffix with the one before.
    The text is an array of numbers from 1 to 257; the order is exact up to depth characters.
    """
    text = np.append(text, 0).astype(np.int16)
    characters = int(text.max()) + 1
    rises = _smaller_than_next(text)
    sample = np.flatnonzero(rises[1:] & ~rises[:-1]) + 1
    sample, common = _sorted_sample(text, sample, depth)
    bounds = np.searchsorted(text[sample], np.arange(characters + 1))

    up = _Induction(text, ~rises, characters, depth)
    sorted_l = SuffixQueues(characters)
    previous = -1
    try:
        for c in range(characters):
            for i, (position, shared) in enumerate(up.queues.take(c)):
                shared = shared.copy()
                if i == 0:
                    shared[0] = 0
                sorted_l.put(c, position, shared)
                up.pass_on(position, shared)
                previous = int(position[-1])
            a, b = bounds[c], bounds[c + 1]
            if a < b:
                shared = common[a:b].copy()
                shared[0] = _common(text, previous, int(sample[a]), depth) if previous >= 0 else 0
                up.pass_on(sample[a:b], shared)
                previous = int(sample[b - 1])
        down = _Induction(text, rises, characters, depth)
        try:
            previous = -1
            for c in range(characters - 1, -1, -1):
                if c == 0:
                    down.queues.put(0, np.array([len(text) - 1]), np.zeros(1, np.uint8))
                for i, (position, shared) in enumerate(down.queues.take(c)):
                    shared = shared.copy()
                    if i == 0:
                        shared[0] = 0
                    yield position, shared
                    down.pass_on(position, shared)
                    previous = int(position[-1])
                parts = list(sorted_l.take(c))
                for k in range(len(parts) - 1, -1, -1):
                    position, shared = parts[k][0][::-1], np.concatenate(([0], parts[k][1][:0:-1])).astype(np.uint8)
                    shared[0] = _common(text, previous, int(position[0]), depth) if previous >= 0 else 0
                    yield position, shared
                    down.pass_on(position, shared)
                    previous = int(position[-1])
        finally:
            down.queues.close()
    finally:
        up.queues.close()
        sorted_l.close()
