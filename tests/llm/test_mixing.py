"""Source targets against repeated resharing, and how near the mix comes to them."""

from __future__ import annotations

import random
from collections import defaultdict

from mercato.llm.mixing import mixed_documents, mixing_plan


def reshared(sizes, weights, most=3):
    """Targets by the plain procedure: cap, share the excess by weight, repeat."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in sizes if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in sizes}
        over = {s for s in sizes if target[s] > most * sizes[s] + 1e-9}
        if not over:
            return target
        full |= over


def test_plan(documents):
    rng = random.Random(3)
    names = ["b", "a", None, "", "é", "z", "Z"]
    rows = [(k, " ".join(["w"] * rng.randint(0, 9)), None, rng.choices(names, [1, 30, 2, 9, 300, 4, 50])[0]) for k in range(4000)]
    rows += [(5000, None, None, "a"), (5001, "\x0b one word\t", None, "a")]
    source = {r[0]: r[3] for r in rows}
    plan = mixing_plan(documents(rows)).collect()
    sizes = defaultdict(int)
    taken = defaultdict(int)
    for r in plan:
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        assert r["taken"] <= 3 * r["size"]
    expected = reshared(sizes, (5, 2, 1))
    assert any(abs(expected[s] - 3 * sizes[s]) < 1e-6 for s in sizes)  # some source is at its limit
    for r in plan:
        own = source[r["doc_id"]]
        assert r["source_size"] == sizes[own] and abs(r["target"] - expected[own]) < 1e-6 * expected[own]
        assert abs(taken[own] - expected[own]) <= 9
    assert {r["doc_id"]: r["size"] for r in plan if r["doc_id"] >= 5000} == {5000: 0, 5001: 1}
    assert sorted(plan) == sorted(mixing_plan(documents(rows[::-1])).collect())


def test_mix_interleaves_and_repeats(documents):
    docs = documents([(k, "w " * 10, None, "ab"[k % 10 == 0]) for k in range(400)] + [(None, "w", None, "a"), (900, None, None, "a")])
    docs = docs.withColumnRenamed("n_chars", "size")  # clashes with a working column
    mix = mixed_documents(docs).collect()
    taken = {r["doc_id"]: r["taken"] for r in mixing_plan(docs).collect()}
    words = defaultdict(int)
    for r in mix:
        words[r["doc_id"]] += len(r["text"].split())
    assert dict(words) == {d: n for d, n in taken.items() if n}
    times = [r["virtual_finish"] for r in mix]
    assert times == sorted(times) and max(times) < 1.1
    assert mixed_documents(documents([])).collect() == [] and mixing_plan(documents([])).collect() == []
