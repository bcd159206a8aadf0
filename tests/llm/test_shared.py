"""Joins with keys that many rows share."""

from __future__ import annotations

from mercato.llm.shared import join_facts


def test_busy_and_rare_keys_join_alike(spark):
    rows = [(0, "busy", k) for k in range(2000)] + [(k, "rare", k) for k in range(3000)] + [(7, "rare", 7), (None, "rare", 0)]
    facts = {k: k * 2 for k in range(0, 3000, 7)}
    joined = join_facts(spark.createDataFrame(rows, "a long, b string, c long"),
                        spark.createDataFrame([(k, "rare", v) for k, v in facts.items()] + [(0, "busy", -1)], "a long, b string, d long"),
                        ["a", "b"])
    expected = [(a, b, c, -1 if b == "busy" else facts[a]) for a, b, c in rows if b == "busy" or a in facts]
    assert sorted((r["a"], r["b"], r["c"], r["d"]) for r in joined.collect()) == sorted(expected)
    assert join_facts(joined.select("a", "b").limit(0), joined.select("a", "b", "d").limit(0), ["a", "b"]).collect() == []
