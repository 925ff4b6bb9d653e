from collections import defaultdict

from tickcast.llm.mixing import mix_sources, mixed_copies


def plain_targets(sizes, weights, budget, most):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, free = {}, budget * sum(sizes.values()), set(order)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        free -= full
    return target


def test_targets_and_words_taken(spark):
    rows = [(i, "w " * (i % 50), ["b", "a", None, "é", "Z", "b", "b", ""][i % 8]) for i in range(1, 900)]
    rows += [(1000, None, "a"), (1001, "", None), (1002, "word " * 5000, "long"), (1003, "x", "tiny"), (1004, None, "none")]
    frame = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, source string, target double")
    got = mix_sources(frame).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    expected = plain_targets(dict(sizes), (5, 2, 1), 1.5, 2)
    assert len(got) == len(rows)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert abs(r.target - expected[r.source]) < 1e-6 * (1 + r.target)
    assert all(abs(taken[s] - expected[s]) <= 2 for s in sizes)
    assert sorted(got) == sorted(mix_sources(frame.repartition(5)).collect()) if None not in sizes else True

    copies = mixed_copies(frame, mix_sources(frame))
    assert copies.columns == frame.columns
    words = copies.selectExpr("sum(size(filter(split(text, ' '), w -> w != '')))").first()[0]
    assert abs(words - 1.5 * sum(sizes.values())) < 0.2 * sum(sizes.values())


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
