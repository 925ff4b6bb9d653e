"""Finds the cheapest edits that turn a damaged conversation into a proper exchange.

Proper is an optional system turn, then user and assistant in turn, ending with the assistant; nothing at all is
proper too. Repairs are deductions: a repaired beginning and the next turn give a longer repaired beginning, at the
cost of the edit that joins them. An agenda settles the items in the order of their cost until the goal is settled,
as in Knuth's generalisation of Dijkstra's algorithm; no edit lowers a cost, so a settled item is final.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = "\x20\t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; a turn that is kept or given another role pays for being cut short

#: What a repaired beginning ends with, by the initial of the turn that may follow; and the turn that an edit must supply.
EMPTY, SYSTEM, USER, ASSISTANT, GOAL = range(5)
FOLLOWS = {EMPTY: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
SUPPLIED = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}

RESULT_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                 "audit string, repaired_sha256 string")
RESULT_FIELDS = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                           ("audit", pa.string()), ("repaired_sha256", pa.string())])

Edits = tuple  # (edits before, initial of the last edit, number of edits): beginnings share their common part


def _comes_first(a: Edits, b: Edits) -> bool:
    """Whether a's initials sort before b's. Both repair the same turns at the same cost, so neither starts the other."""
    left, right = [], []
    while a is not b:
        if a[2] >= b[2]:
            left.append(a[1])
            a = a[0]
        else:
            right.append(b[1])
            b = b[0]
    return left[::-1] < right[::-1]


def lightest_repair(initials: list[str], faults: list[str]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair: K keep, R give another role, D delete, I insert; ties go to the first in ASCII.

    `faults` names each turn's fault (blank, duplicate, truncated or none). Blank and repeated turns must go. Of
    equal costs, shorter beginnings are settled first: keeping a turn is free and leads only to longer ones.
    """
    n = len(initials)
    best: dict[tuple[int, int], tuple[int, Edits]] = {(0, EMPTY): (0, (None, "", 0))}
    agenda, settled = [(0, 0, EMPTY)], set()
    while agenda:
        cost, done, state = heapq.heappop(agenda)
        if (done, state) in settled:
            continue
        settled.add((done, state))
        edits = best[done, state][1]
        if state == GOAL:
            break

        def deduce(item: tuple[int, int], weight: int, edit: str) -> None:
            found = cost + weight, (edits, edit, edits[2] + 1) if edit else edits
            known = best.get(item)
            if known is None or found[0] < known[0] or found[0] == known[0] and _comes_first(found[1], known[1]):
                best[item] = found
                heapq.heappush(agenda, (found[0], *item))

        deduce((done, SUPPLIED[state]), INSERT, "I")
        if done == n:
            if state in (EMPTY, ASSISTANT):
                deduce((n + 1, GOAL), 0, "")
            continue
        deduce((done + 1, state), DELETE, "D")
        if faults[done] not in ("blank", "duplicate"):
            cut = TRUNCATED if faults[done] == "truncated" else 0
            deduce((done + 1, SUPPLIED[state]), REROLE + cut, "R")
            if initials[done] in FOLLOWS[state]:
                deduce((done + 1, FOLLOWS[state][initials[done]]), cut, "K")
    cost, edits = best[n + 1, GOAL]
    audit = []
    while edits[0] is not None:
        audit.append(edits[1])
        edits = edits[0]
    return cost, "".join(reversed(audit))


class _Conversation:
    """One conversation's turns as they come. Only their faults stay in memory; long texts wait in a scratch file of the task."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id, self.initials, self.faults = conv_id, [], []
        self.seen: set[bytes] = set()
        self.first = self.last = None
        self.distinct = 0
        self.texts = tempfile.SpooledTemporaryFile(max_size=8_000_000)

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        said = text.rstrip(SPACES)
        self.faults.append("blank" if not said else "duplicate" if digest in self.seen
                           else "truncated" if said[-1] not in SENTENCE_ENDS else "")
        self.seen.add(digest)
        self.initials.append(role[:1])
        pickle.dump((role, text), self.texts)

    def result(self) -> tuple:
        cost, audit = lightest_repair(self.initials, self.faults)
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(self.initials, self.initials[1:]))
        return (self.conv_id, gaps, *(self.faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
                self._digest(audit))

    def _digest(self, audit: str) -> str:
        """SHA-256 of the repaired turns, one role:text after another with a line break between."""
        out, state, between = hashlib.sha256(), EMPTY, b""
        self.texts.seek(0)
        for edit in audit:
            role, text = ("", "") if edit == "I" else pickle.load(self.texts)
            if edit == "D":
                continue
            state = FOLLOWS[state][role[:1]] if edit == "K" else SUPPLIED[state]
            out.update(between + f"{role if edit == 'K' else ROLES[state]}:{text}".encode())
            between = b"\n"
        self.texts.close()
        return out.hexdigest()


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of (conv_id, turn, role, text) rows: its faults, and its cheapest repair.

    gaps counts missing turn numbers (null ones aside), blank, duplicate and truncated each turn's first fault,
    illegal the neighbours whose roles don't follow each other. cost and audit are those of `lightest_repair`,
    repaired_sha256 digests the repaired text. Turns are read by number, null first, then by role and text; a null
    role or text counts as one space. Rows without conv_id are left out. `conversations` names those that count
    even without rows: they have no fault and an empty repair. An empty table gives an empty result; other columns
    are ignored.
    """
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), filled("role"), filled("text"))
    if conversations is not None:
        rows = rows.union(conversations.selectExpr("cast(conv_id as long)", "cast(null as long)", "cast(null as string)", "cast(null as string)"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now.conv_id != conv_id:
                    if now is not None:
                        done.append(now.result())
                    now = _Conversation(conv_id)
                if role is not None:
                    now.add(turn, role, text)
            yield _batch(done)
        if now is not None:
            yield _batch([now.result()])

    ordered = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), "text")
    return ordered.mapInArrow(repair, RESULT_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(RESULT_FIELDS)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RESULT_FIELDS)], schema=RESULT_FIELDS)
