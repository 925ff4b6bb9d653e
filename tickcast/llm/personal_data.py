"""Personal data in texts: patterns find the regular cases, a trained tagger adds what is written otherwise."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickcast.llm.samples import sampled_texts
from tickcast.llm.span_tagger import Weights, best_path, label_scores, train_tagger
from tickcast.llm.text_arrays import ranges, text_blocks

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[int, int, int]  # start, kind, end

_BEFORE_AT = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Symbols of the tagger: 0 outside a text, digits, letters, white space and all else as one each, these by themselves.
_OWN_SYMBOLS = "@.+-()_%:/="
SYMBOL = np.full(256, 5, np.uint8)
SYMBOL[[*range(48, 58)]] = 1
SYMBOL[[*range(65, 91), *range(97, 123), *range(0xC3, 0xF5)]] = 2
SYMBOL[[32, *range(9, 14)]] = 3
SYMBOL[[ord(c) for c in _OWN_SYMBOLS]] = np.arange(6, 6 + len(_OWN_SYMBOLS))
SYMBOLS = 6 + len(_OWN_SYMBOLS)

#: Characters of a window; each starts half a window after the last, so every character is read in two contexts.
WINDOW = 64
#: The tagger reads only near an @ sign, or where so many digits stand within so many characters.
LEAST_DIGITS, WITHIN = 4, 16
AROUND = 24


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if c in "0123456789"]


def _is_byte(digits: str) -> bool:
    """Whether the number is at most 255, however many zeros come first."""
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) <= 255


def passes_luhn(digits: list[int]) -> bool:
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def is_card(text: str) -> bool:
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, leftmost first for each kind, sorted by start and kind."""
    out, after = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in _BEFORE_AT:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            out.append((start, 0, found.end()))
            after = found.end()
        at = text.find("@", max(at + 1, after))
    out += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(_is_byte(p) for p in m[0].split("."))]
    out += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if is_card(m[0])]
    out += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(out)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


def _symbols(data: np.ndarray) -> np.ndarray:
    """One symbol per character of UTF-8 bytes."""
    return SYMBOL[data[(data & 0xC0) != 0x80]]


def regions(symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character and end of each stretch in which a span can be, never across texts."""
    digits = np.concatenate(([0], np.cumsum(symbols == 1)))
    at = np.arange(len(symbols))
    dense = digits[np.minimum(at + WITHIN, len(symbols))] - digits[at] >= LEAST_DIGITS
    centres = np.flatnonzero((symbols == SYMBOL[64]) | (dense & (symbols == 1)))
    if not len(centres):
        return centres, centres
    text = np.searchsorted(offsets, centres, "right") - 1
    low, high = np.maximum(centres - AROUND, offsets[text]), np.minimum(centres + WITHIN + AROUND, offsets[text + 1])
    new = np.concatenate(([True], (low[1:] > high[:-1]) | (text[1:] != text[:-1])))
    return low[new], high[np.append(np.flatnonzero(new)[1:], len(centres)) - 1]


def _windows(symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows of each region, time first, and the place of each of their characters (-1 outside the region)."""
    half = WINDOW // 2
    count = -(-(high - low) // half) + 1
    region = np.repeat(np.arange(len(low)), count)
    at = low[region] + (ranges(np.zeros(len(low), np.int64), count) - 1) * half + np.arange(WINDOW)[:, None]
    at = np.where((at >= low[region]) & (at < high[region]), at, -1)
    return np.where(at >= 0, symbols[at], 0), at


def tag_characters(tagger: Weights, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The label of every character: 0, or a kind's place in KINDS plus 1.

    The label scores of overlapping windows are averaged, those in the middle of a window counting most, and one
    best sequence is then found for each whole region: no span is cut where windows meet.
    """
    out = np.zeros(len(symbols), np.int8)
    low, high = regions(symbols, offsets)
    if not len(low):
        return out
    kinds = len(tagger["bias"])
    total, weight = np.zeros((len(symbols) + 1, kinds), np.float32), np.zeros(len(symbols) + 1, np.float32)
    trust = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32)
    for first in range(0, len(low), 2000):
        windows, at = _windows(symbols, low[first:first + 2000], high[first:first + 2000])
        scores = label_scores(tagger, windows) * trust[:, None, None]
        for half in (slice(0, WINDOW // 2), slice(WINDOW // 2, WINDOW)):  # within a half, places occur once
            total[at[half]] += scores[half]
            weight[at[half]] += trust[half, None]
    # Regions of like length are decoded side by side; padding favours label 0 and comes last.
    length = high - low
    group = np.ceil(np.log2(length)).astype(int)
    for size in np.unique(group):
        own = np.flatnonzero(group == size)
        at = low[own] + np.arange(length[own].max())[:, None]
        inside = at < high[own]
        at = np.where(inside, at, len(symbols))
        scores = total[at] / np.maximum(weight[at], 1)[:, :, None]
        scores[~inside] = [0] + [-1e4] * (kinds - 1)
        out[at[inside]] = best_path(scores, tagger["crf"])[inside]
    return out


#: Ways to write the kinds of personal data that the patterns miss, and harmless numbers; both are made up for training.
#: {d} is a digit, {b} a number up to 255, {w} a word, {c} a card number whose groups the notation parts.
NOTATIONS = [["{w}.{w} @ {w}.example", "{w}@ {w} . example", "{w}{d}{d} @{w}.example.com"],
             ["{b} . {b} . {b} . {b}", "{b}:{b}:{b}:{b}", "{b}[.]{b}[.]{b}[.]{b}"],
             ["{c:.}", "{c:/}", "{c:_}"],
             ["({d}{d}{d}) {d}{d}{d}-{d}{d}{d}{d}", "0{d}{d} {d}{d}{d}{d} {d}{d}{d}{d}", "{d}{d}{d}-{d}{d}{d}-{d}{d}{d}{d}", "00{d}{d} {d}{d}{d} {d}{d}{d}{d}{d}{d}"]]
HARMLESS = ["{d}{d}.{d}{d}.20{d}{d} {d}{d}:{d}{d}", "20{d}{d}-0{d}-1{d}", "{d}{d}{d}{d}{d}{d}{d}{d}{d}{d}{d}{d}{d}", "pages {d}{d}{d}-{d}{d}{d}", "{d},{d}{d}{d},{d}{d}{d}",
            "v{d}.{d}{d}.{d}", "@{w}", "{d}{d}{d}{d}{d}{d}{d}", "{d}{d} {d}{d} {d}{d}", "No. {d}{d}{d}{d}/{d}{d}"]


def made_up(notation: str, rng: np.random.Generator) -> str:
    def fill(match: re.Match) -> str:
        kind = match[0][1]
        if kind == "c":
            digits = rng.integers(0, 10, 15).tolist()
            digits.append(next(d for d in range(10) if passes_luhn([*digits, d])))
            return match[0][3].join("".join(map(str, digits[i:i + 4])) for i in range(0, 16, 4))
        return "".join(rng.choice(list("abdeiknorstu"), 6)) if kind == "w" else str(rng.integers(10 if kind == "d" else 256))

    return re.sub(r"{[^}]*}", fill, notation)


def train_on_patterns(texts: list[str], max_windows: int = 3000, seed: int = 9) -> Weights | None:
    """Trains the tagger on what the patterns find in texts and on made-up notations that they miss, put between the words.

    Returns None without texts.
    """
    rng = np.random.default_rng(seed)
    with_spans, without = [], []
    for text in texts:
        pieces, labels = [], []

        def add(piece: str, kind: int = 0) -> None:
            pieces.append(piece)
            labels.append(np.full(len(piece), kind, np.int8))

        at = 0
        for place in np.sort(rng.integers(0, len(text) + 1, 5)):
            place = max(at, text.find(" ", place) + 1 or len(text))
            add(text[at:place])
            for start, kind, end in pattern_spans(text[at:place]):
                labels[-1][start:end] = kind + 1
            kind = int(rng.integers(-2, len(KINDS)))
            add(made_up(rng.choice(NOTATIONS[kind] if kind >= 0 else HARMLESS), rng), max(0, kind + 1))
            add(" ")
            at = place
        symbols = _symbols(np.frombuffer("".join(pieces).encode(), np.uint8))
        own = np.concatenate(labels)
        windows, at = _windows(symbols, *regions(symbols, np.array([0, len(symbols)])))
        own = np.where(at >= 0, own[at], 0)
        for n in range(windows.shape[1]):
            (with_spans if own[:, n].any() else without).append((windows[:, n], own[:, n]))
    if not with_spans:
        return None
    pick = lambda rows, n: [rows[i] for i in rng.permutation(len(rows))[:n]]
    rows = pick(with_spans, max_windows * 2 // 3) + pick(without, max_windows // 3)
    return train_tagger(*(np.stack(x, 1).astype(np.int64) for x in zip(*rows)), SYMBOLS, len(KINDS) + 1)


def believable(kind: int, text: str) -> bool:
    """Whether a span that only the tagger found can be of its kind."""
    digits = _digits(text)
    if kind == 0:
        return bool(re.fullmatch(r"[^\s@]+ ?@ ?[^\s@]+( ?\. ?[^\s@]+)+", text))
    if kind == 1:
        parts = re.findall(r"[0-9]+", text)
        return len(parts) == 4 and all(map(_is_byte, parts))
    if kind == 2:
        return is_card(text)
    return 9 <= len(digits) <= 15 and len(text) <= 2 * len(digits) and any(c in "() -." for c in text)


def sample_texts(documents: DataFrame, text_column: str = "text", max_texts: int = 400, max_characters: int = 20_000) -> list[str]:
    """Up to max_texts whole texts of at most max_characters for training, half of them with an @ sign."""
    return [text for has_at in (True, False) for text in sampled_texts(
        documents, max_texts // 2, text_column, F.contains(F.col(text_column), F.lit("@")) == has_at, max_characters)]


RESULT_TYPE = "struct<base: array<struct<kind: string, first: long, last: long>>, base_list: string, all_list: string>"


def personal_spans(tagger: Weights | None, text: Column | str) -> Column:
    """struct(base, base_list, all_list) for a text column.

    `base` holds the spans of the patterns, in code points with an exclusive end; base_list is their text form
    kind:start:end, comma-joined by start and kind; all_list also has the spans that the tagger adds. Those
    never touch a span of the patterns. A null text counts as empty and has none.
    """
    def find(column: pa.Array) -> pa.Array:
        rows = []
        for texts in text_blocks(column, 400_000):
            lead = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))[texts.offsets]
            telling = np.concatenate(([0], np.cumsum((SYMBOL[texts.data] == 1) | (texts.data == 64))))[texts.offsets]
            added: dict[int, list[Span]] = {}
            if tagger and len(texts.data):
                labels = tag_characters(tagger, _symbols(texts.data), lead)
                edge = np.diff(labels, prepend=0) != 0
                edge[lead[:-1][lead[:-1] < len(labels)]] = True
                starts = np.flatnonzero(edge)
                ends = np.append(starts[1:], len(labels))
                real = labels[starts] > 0
                for a, b in zip(starts[real].tolist(), ends[real].tolist()):
                    own = int(np.searchsorted(lead, a, "right")) - 1
                    added.setdefault(own, []).append((a - int(lead[own]), int(labels[a]) - 1, b - int(lead[own])))
            whole = texts.data.tobytes()
            for i in range(texts.count):
                if telling[i] == telling[i + 1] and i not in added:
                    rows.append(([], "", ""))
                    continue
                own = whole[texts.offsets[i]:texts.offsets[i + 1]].decode()
                base = pattern_spans(own)
                more = []
                for a, kind, b in added.get(i, ()):
                    inner = own[a:b].strip()
                    a += len(own[a:b]) - len(own[a:b].lstrip())
                    b = a + len(inner)
                    if believable(kind, inner) and not any(a < y and x < b for x, _, y in base):
                        more.append((a, kind, b))
                rows.append(([{"kind": KINDS[k], "first": a, "last": b} for a, k, b in base], written(base), written(base + more)))
        base, base_list, all_list = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays([
            pa.array(base, pa.list_(pa.struct([("kind", pa.string()), ("first", pa.int64()), ("last", pa.int64())]))),
            pa.array(base_list, pa.string()), pa.array(all_list, pa.string())], ["base", "base_list", "all_list"])

    return F.arrow_udf(find, RESULT_TYPE)(text)
