"""Nearest records by pivots against a comparison with every record."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from mercato.operators.text import search_effort, similarity_search

VECTORS = "store_id string, product_id string, date date, embedding array<float>"


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_answers_are_exact(spark, spread):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    made = [(("big", "small")[n % 40 == 0], f"p{n % 90}", dt.date(2026, 1, 1 + n // 90), (centres[n % 12] + spread * rng.normal(size=8)).astype(np.float32).tolist())
            for n in range(1200)]
    made += [(*made[k][:3], made[k][3]) for k in range(5)] + [("big", "twin", dt.date(2026, 2, 1), made[7][3]), ("big", "none", dt.date(2026, 2, 1), None)]
    asked = [(n, ("big", "small", "tiny", "unknown")[n % 4], (centres[n % 12] + spread * rng.normal(size=8)).astype(np.float32).tolist()) for n in range(24)]
    asked.append((99, "big", made[7][3]))
    made.append(("tiny", "only", dt.date(2026, 3, 1), [0.0] * 8))
    queries, vectors = spark.createDataFrame(asked, "query_id long, store_id string, embedding array<float>"), spark.createDataFrame(made, VECTORS)
    expected = {}
    for query, store, own in asked:
        known = {(p, d, tuple(v)) for s, p, d, v in made if s == store and v is not None}
        ranked = sorted((float(np.sqrt(((np.array(own, float) - np.array(v, float)) ** 2).sum())), p, d) for p, d, v in known)[:5]
        expected |= {(query, rank): (p, d, pytest.approx(away)) for rank, (away, p, d) in enumerate(ranked, 1)}
    found = {(r["query_id"], r["rank"]): (r["product_id"], r["date"], r["distance"]) for r in similarity_search(queries, vectors).collect()}
    assert found == expected
    effort = {r["query_id"]: (r["compared"], r["records"]) for r in search_effort(queries, vectors).collect()}
    assert effort[3] == (0, 0) and all(compared <= records for compared, records in effort.values())
    if spread < 0.1:
        assert all(effort[n][0] < effort[n][1] / 3 for n in range(0, 24, 4))  # most records are ruled out


def test_no_vectors(spark):
    queries = spark.createDataFrame([(1, "s", [1.0])], "query_id long, store_id string, embedding array<float>")
    assert similarity_search(queries, spark.createDataFrame([], VECTORS)).collect() == []
