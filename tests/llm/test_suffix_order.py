import random

import numpy as np
import pytest

from tickcast.llm import suffix_order as module
from tickcast.llm.suffix_order import suffix_order


@pytest.mark.parametrize("memory,step", [(10**9, 400_000), (2_000, 50)])
def test_order_and_common_lengths(monkeypatch, memory, step):
    monkeypatch.setattr(module.SuffixQueues.__init__, "__defaults__", (memory,))
    monkeypatch.setattr(module, "STEP", step)
    rng = random.Random(8)
    for depth in (3, 8, 50):
        for trial in range(25):
            letters = rng.choice(["ab", "abcd", "a", "the quick"])
            text = "".join(rng.choices(letters, k=rng.randrange(0, 400)))
            text += text[:rng.randrange(200)] + "a" * rng.choice([0, 70]) + rng.choice(["", "é\n" * 30]) + text[-90:]
            data = np.frombuffer(text.encode(), np.uint8).astype(np.int64) + 2
            pieces = list(suffix_order(data, depth))
            position = np.concatenate([p for p, _ in pieces])
            common = np.concatenate([c for _, c in pieces])
            raw = text.encode()
            assert sorted(position.tolist()) == list(range(len(raw) + 1))
            heads = [raw[p:p + depth] for p in position]
            assert heads == sorted(heads, reverse=True)
            for a, b, c in zip(heads, heads[1:], common[1:]):
                same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
                assert c == same
