import hashlib
import random
import re

import pytest

from tickcast.llm.conversation_repair import lightest_repair, repair_conversations

NAMES = {"u": "user", "a": "assistant"}


def every_repair(initials, faults, limit):
    """All edits of at most this cost, by trying each: (cost, audit, role initials)."""
    open_ends = [(0, 0, "", "")]
    while open_ends:
        at, cost, audit, roles = open_ends.pop()
        if cost > limit:
            continue
        if at == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            yield cost, audit, roles
        open_ends += [(at, cost + 5, audit + "I", roles + r) for r in "ua"]
        if at < len(initials):
            open_ends.append((at + 1, cost + 2, audit + "D", roles))
            if faults[at] not in ("blank", "duplicate"):
                cut = 5 * (faults[at] == "truncated")
                open_ends.append((at + 1, cost + cut, audit + "K", roles + initials[at]))
                open_ends += [(at + 1, cost + cut + 1, audit + "R", roles + r) for r in "ua"]


def test_repairs_are_the_cheapest_and_first():
    rng = random.Random(4)
    for _ in range(300):
        initials = [rng.choice("suau ") for _ in range(rng.randint(0, 5))]
        faults = [rng.choice(["", "", "", "blank", "duplicate", "truncated"]) for _ in initials]
        assert lightest_repair(initials, faults) == min(every_repair(initials, faults, 2 * len(initials)))[:2]


def test_long_conversation():
    n = 20_000
    cost, audit = lightest_repair(list("ua" * n), ["truncated" if i % 1000 == 7 else "" for i in range(2 * n)])
    assert len(audit) >= 2 * n and 0 < cost <= 5 * 2 * n // 1000


@pytest.fixture(scope="module")
def repaired(spark):
    # Turns made up for the test: faults of every kind, nulls, numbers that repeat or are missing.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
            (2, 5, "user", "Why?"), (2, 9, "user", "Why?"), (2, 9, "assistant", "Because"), (2, None, "user", None),
            (3, 1, None, "Who?"), (3, 2, "assistant", "Me."), (None, 1, "user", "Lost."),
            (5, 1, "user", "x" * 100_000 + "."), (5, 2, "user", "So.")]
    turns = spark.createDataFrame([(*r, 1.0) for r in rows], "conv_id long, turn long, role string, text string, cost double")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5)], "conv_id long")
    return {r.conv_id: r for r in repair_conversations(turns, ids).collect()}


def test_rows(repaired):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(repaired) == {1, 2, 3, 4, 5}
    assert repaired[1][1:] == (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hi!\nassistant:Hello."))
    # in order: the null turn, turn 5, then turn 9 by role; deleting all is cheapest
    assert repaired[2][1:] == (3, 1, 1, 1, 1, 8, "DDDD", sha(""))
    assert repaired[3][1:8] == (0, 0, 0, 0, 1, 1, "RK")
    assert repaired[3].repaired_sha256 == sha("user:Who?\nassistant:Me.")
    assert repaired[4][1:] == (0, 0, 0, 0, 0, 0, "", sha(""))
    assert repaired[5][1:8] == (0, 0, 0, 0, 1, 1, "KR")
    assert repaired[5].repaired_sha256 == sha("user:" + "x" * 100_000 + ".\nassistant:So.")


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
