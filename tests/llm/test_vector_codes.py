"""Vector codes against a direct computation that compares every part with every entry."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from mercato.llm import vector_codes
from mercato.llm.vector_codes import compressed_vectors, nearest_entries, pivot_distances, spread_pivots

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def direct_codes(rows, parts, entries, rounds):
    kept = sorted((i, [math.floor(1024 * x) for x in v], lab) for i, v, lab in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = {i: [v[p * size:(p + 1) * size] for p in range(parts)] for i, v, _ in kept}
    books = [[cut[i][p] for i, *_ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for own in cut.values():
                members[nearest(own[p], book)[1]].append(own[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, book)]
    found = {i: [nearest(own[p], books[p]) for p in range(parts)] for i, own in cut.items()}
    errors = {i: sum(d for d, _ in f) for i, f in found.items()}
    by_label = {}
    for i, _, lab in kept:
        by_label[lab] = by_label.get(lab, 0) + errors[i]
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    return {i: ("".join(f"{n:02x}" for _, n in found[i]), errors[i], by_label[lab], digest) for i, _, lab in kept}


def test_codes_equal_a_direct_computation(spark):
    rng = np.random.default_rng(1)
    rows = [(int(i), [float(np.float32(x)) for x in rng.normal(size=8) / 3], int(i) % 3 or None) for i in rng.permutation(150) * 7]
    rows += [(2000 + k, rows[k][1], 1) for k in range(20)]  # repeated vectors tie
    odd = [(1, None, 1), (2, [1.0, None] * 4, 1), (3, [float("nan")] * 8, 2), (4, [float("-inf")] * 8, None)]
    table = spark.createDataFrame([(*r, "kept out") for r in rows + odd], SCHEMA)
    found = compressed_vectors(table, entries=16)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == direct_codes(rows + odd, 4, 16, 4)


def test_pruned_search_finds_the_nearest_entry(monkeypatch):
    rng = np.random.default_rng(2)
    entries, points = rng.integers(-40, 40, (60, 3)), rng.integers(-40, 40, (500, 3))
    entries[31] = entries[30]
    pivots = spread_pivots(entries)
    tried = []
    exact = vector_codes.squared_distances
    monkeypatch.setattr(vector_codes, "squared_distances", lambda a, b: tried.append(len(a)) or exact(a, b))
    known = pivot_distances(points, pivots)
    tried.clear()
    numbers, distances = nearest_entries(points, known, entries, pivots)
    every = exact(points[:, None], entries[None])
    assert (numbers == every.argmin(axis=1)).all() and (distances == every.min(axis=1)).all()
    assert sum(tried) < every.size / 4  # most entries are ruled out


def test_odd_tables(spark):
    assert compressed_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    assert compressed_vectors(spark.createDataFrame([(1, None, 1, "")], SCHEMA)).collect() == []
    mixed = [(1, [0.5], None, ""), (1, [0.5], None, ""), (None, [1.0, 2.0, 3.0, 4.0, 5.0], 1, ""), (2, [], 1, ""), (3, [3e38], 7, "")]
    found = compressed_vectors(spark.createDataFrame(mixed, SCHEMA)).collect()
    assert len(found) == 5 and all(r["error"] == 0 for r in found)
    with pytest.raises(ValueError):
        compressed_vectors(spark.createDataFrame([], SCHEMA), entries=300)
