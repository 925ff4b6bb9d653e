"""Secrets in texts: patterns find the usual notations, a trained random field adds those written otherwise."""

from __future__ import annotations

import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickcast.llm.samples import sampled_texts
from tickcast.llm.text_arrays import Texts, find_words, text_blocks
from tickcast.llm.word_labels import Field, Run, best_labels, train_field

#: What the patterns find, and what only the field finds.
KINDS = ["assign", "access", "hex", "other"]
Span = tuple[int, int, int]  # start, kind, end

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Texts with none of these have no span of the patterns; the field trains on some that have one.
MAY_MATCH = r"(?i)password|passwd|secret|token|api_?key|AKIA|[0-9a-f]{24}"
_MAY_MATCH = re.compile(MAY_MATCH.encode())

OUTSIDE, BEGIN, INSIDE = range(3)
#: A word can be (part of) a secret if it has so many bytes and a digit, or a capital after a small letter.
LEAST_BYTES = 8
_CUTS = re.compile(r"""["'`<>(){}\[\],;:=@|]+""")
_SHAPE = str.maketrans(string.ascii_lowercase + string.ascii_uppercase + string.digits, "a" * 26 + "A" * 26 + "0" * 10)
_REPEATS = re.compile(r"(.)\1+")
_LETTERS = re.compile(r"[^a-z]+")


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, leftmost first for each kind, sorted by start and kind."""
    return sorted([(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
                  + [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
                  + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)])


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


def _core(word: str) -> tuple[int, int]:
    """The part of a word that may be the secret: the longest between quotes, brackets and signs of assignment."""
    parts, at = [], 0
    for cut in _CUTS.finditer(word):
        parts.append((at, cut.start()))
        at = cut.end()
    start, end = max([*parts, (at, len(word))], key=lambda p: p[1] - p[0])
    while end > start + 1 and word[end - 1] in ".!?":
        end -= 1
    return start, end


def _features(words: list[str], i: int, density: int) -> list[str]:
    """Shape of word i, the words beside it, and how dense the text is in digits and signs."""
    word = words[i]
    start, end = _core(word)
    core = word[start:end]
    shape = _REPEATS.sub(r"\1", core.translate(_SHAPE))
    size = min(len(core) // 4, 10)
    near = {d: _LETTERS.sub("", words[i + d].lower())[:12] if 0 <= i + d < len(words) else "-" for d in (-2, -1, 1)}
    turns = min(len(shape), 9)
    out = ["", f"size {size}", f"shape {shape[:8]}", f"kinds {''.join(sorted(set(shape)))[:6]}", f"turns {turns} {size}",
           f"spread {8 * len(set(core)) // max(1, len(core))} {size}", f"lead {word[start - 1] if start else ''}",
           f"own {_LETTERS.sub('', word[:start].lower())}", f"file {density}", f"file {density} {turns}"]
    if i:
        out.append(f"sign {words[i - 1][-1] if not words[i - 1][-1].isalnum() else ''}")
    return out + [f"near {d} {w}" for d, w in near.items()]


def _possible_runs(texts: Texts) -> list[tuple[int, int, int, int]]:
    """(text, first word, last word + 1, density) of each run of words that can be secrets, with words counted in the block."""
    words, data = find_words(texts), texts.data
    digit = (data >= 48) & (data <= 57)
    small, capital = (data >= 97) & (data <= 122), (data >= 65) & (data <= 90)
    telling = digit.copy()
    telling[1:] |= capital[1:] & small[:-1]
    sums = np.concatenate(([0], np.cumsum(telling)))
    can = (sums[words.end] > sums[words.start]) & (words.end - words.start >= LEAST_BYTES)
    chosen = np.flatnonzero(can)
    if not len(chosen):
        return []
    text = np.searchsorted(words.first, chosen, "right") - 1
    new = np.concatenate(([True], (np.diff(chosen) > 1) | (np.diff(text) > 0)))
    first, last = chosen[new], chosen[np.append(np.flatnonzero(new)[1:], len(chosen)) - 1] + 1
    signs = np.concatenate(([0], np.cumsum((data < 128) & (data > 32) & ~small & ~capital)))[texts.offsets]
    share = np.diff(signs) * 16 // np.maximum(1, np.diff(texts.offsets))
    return list(zip(text[new].tolist(), first.tolist(), last.tolist(), np.minimum(share, 4)[text[new]].tolist()))


def _runs(texts: Texts) -> list[tuple[int, Run, list[tuple[int, int]]]]:
    """Text, features and core (in characters of the text) of the words of each run."""
    found = _possible_runs(texts)
    if not found:
        return []
    words, data = find_words(texts), texts.data.tobytes()
    lead = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))
    out = []
    for text, first, last, density in found:
        low, high = max(first - 2, int(words.first[text])), min(last + 1, int(words.first[text + 1]))
        near = [data[a:b].decode() for a, b in zip(words.start[low:high].tolist(), words.end[low:high].tolist())]
        start = (lead[words.start[first:last]] - lead[texts.offsets[text]]).tolist()
        cores = [_core(near[i - low]) for i in range(first, last)]
        out.append((text, [_features(near, i - low, density) for i in range(first, last)], [(s + a, s + b) for s, (a, b) in zip(start, cores)]))
    return out


def tagged_spans(field: Field, texts: Texts) -> dict[int, list[Span]]:
    """The secrets that the field finds in each text, from the first character of a begin to the last of what is inside."""
    out: dict[int, list[Span]] = {}
    for text, run, cores in _runs(texts):
        for label, (a, b) in zip(best_labels(field, run), cores):
            own = out.setdefault(text, [])
            if label == BEGIN:
                own.append((a, len(KINDS) - 1, b))
            elif label == INSIDE:
                own[-1] = (own[-1][0], len(KINDS) - 1, b)
    return out


# --- training --------------------------------------------------------------------

#: Notations that the patterns miss, and harmless ones that look alike; both are made up and put into texts for training.
SECRET_NOTATIONS = ["pwd: {}", "passphrase {}", "Authorization: Bearer {}", 'auth = "{}"', "private_key='{}'", "credentials: {}",
                    "login admin {}", "pin={}", "client key {}", "export KEY={}", '"signature": "{}",']
HARMLESS_NOTATIONS = ["order {n}-{n}", "version {d}.{d}.{d}-rc{d}", "IMG_{n}_{n}.jpg", "20{d}{d}-0{d}-1{d}T1{d}:2{d}:3{d}Z", "ISBN 978-{d}-{n}-{d}",
                      "part no. AB-{n}", "https://site{d}.example/page/{n}", "invoice {n}{n}", "+49 {n} {n}", "JavaScript{d}", "{n},{n}.{d}{d} EUR",
                      "id={n}", "room B{n}", "user{n}@mail.example", "{n}{n}{n}{n}", "code XK{n}{d}{d}"]


def _made_up_secret(rng: np.random.Generator) -> str:
    letters = string.ascii_letters + string.digits
    stock, least, most = [(letters, 16, 44), (letters + "+/", 24, 60), ("0123456789ABCDEF", 24, 64), (letters + "!$%^&*#", 9, 16),
                          (string.ascii_lowercase + string.digits, 16, 40)][rng.integers(5)]
    draw = lambda n: "".join(rng.choice(list(stock), n)) + str(rng.integers(10))
    lines = rng.integers(2, 4) if most == 60 and rng.random() < 0.5 else 1
    return ["", "", "ghp_", "sk-"][rng.integers(4)] + "\n".join(draw(rng.integers(least, most)) for _ in range(lines))


def _harmless(rng: np.random.Generator) -> str:
    notation = HARMLESS_NOTATIONS[rng.integers(len(HARMLESS_NOTATIONS))]
    return re.sub("{[nd]}", lambda m: str(rng.integers(100, 99999) if m[0] == "{n}" else rng.integers(10)), notation)


def with_made_up_secrets(text: str, rng: np.random.Generator, each: int = 3) -> tuple[str, list[tuple[int, int]]]:
    """The text with secrets and harmless look-alikes put between its words, and where the secrets are."""
    words = re.findall(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", text)
    more = [True] * each + [False] * each
    out, spans, size = [], [], 0
    places = np.sort(rng.integers(0, len(words) + 1, len(more)))
    for secret, at, before in zip(rng.permutation(more), places, [0, *places]):
        kept = "".join(words[before:at]) + " "
        out.append(kept)
        size += len(kept)
        piece = _harmless(rng)
        if secret:
            value = _made_up_secret(rng)
            notation = SECRET_NOTATIONS[rng.integers(len(SECRET_NOTATIONS))]
            start = size + notation.index("{")
            spans.append((start, start + len(value)))
            piece = notation.replace("{}", value)
        out.append(piece + " ")
        size += len(piece) + 1
    return "".join(out) + "".join(words[places[-1]:]), spans


def train_on_texts(texts: list[str], seed: int = 13) -> Field | None:
    """Trains the field on what the patterns find in texts and on made-up secrets put into them; None without texts."""
    rng = np.random.default_rng(seed)
    runs, labels = [], []
    for text in texts:
        text, spans = with_made_up_secrets(text, rng)
        spans += [(a, b) for a, _, b in pattern_spans(text)]
        for block in text_blocks(pa.array([text])):
            for _, run, cores in _runs(block):
                owner = [next((i for i, (x, y) in enumerate(spans) if a < y and x < b), None) for a, b in cores]
                labels.append([OUTSIDE if o is None else INSIDE if i and owner[i - 1] == o else BEGIN for i, o in enumerate(owner)])
                runs.append(run)
    return train_field(runs, labels) if runs else None


def sample_texts(documents: DataFrame, text_column: str = "text", max_texts: int = 600, max_characters: int = 20_000) -> list[str]:
    """Up to max_texts whole texts of at most max_characters for training, half of them with something that the patterns look for."""
    return [text for having in (F.col(text_column).rlike(MAY_MATCH), None)
            for text in sampled_texts(documents, max_texts // 2, text_column, having, max_characters)]


RESULT_TYPE = "struct<base: array<struct<kind: string, first: long, last: long>>, base_list: string, all_list: string>"


def secret_spans(field: Field | None, text: Column | str) -> Column:
    """struct(base, base_list, all_list) for a text column.

    `base` holds the spans of the patterns, in code points with an exclusive end; base_list is their text form
    kind:start:end, comma-joined by start and kind; all_list also has the spans that only the field finds, as kind
    `other`. Those never touch a span of the patterns. A null text counts as empty and has none.
    """
    def find(column: pa.Array) -> pa.Array:
        rows = []
        for texts in text_blocks(column):
            tagged = tagged_spans(field, texts) if field else {}
            whole = texts.data.tobytes()
            for i, (a, b) in enumerate(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())):
                base = pattern_spans(whole[a:b].decode()) if _MAY_MATCH.search(whole, a, b) else []
                more = [(x, k, y) for x, k, y in tagged.get(i, ()) if not any(x < q and p < y for p, _, q in base)]
                rows.append(([{"kind": KINDS[k], "first": x, "last": y} for x, k, y in base], written(base), written(base + more)))
        base, base_list, all_list = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays([
            pa.array(base, pa.list_(pa.struct([("kind", pa.string()), ("first", pa.int64()), ("last", pa.int64())]))),
            pa.array(base_list, pa.string()), pa.array(all_list, pa.string())], ["base", "base_list", "all_list"])

    return F.arrow_udf(find, RESULT_TYPE)(text)
