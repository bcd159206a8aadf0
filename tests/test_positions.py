"""Positions, pages and medians of groups that are spread over many tasks, against plain Python."""

from __future__ import annotations

import random
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from mercato.operators import metrics, positions
from mercato.operators.positions import exact_medians, list_medians, page_bounds, with_running_total


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    return [(rng.choice("aaaaaab"), n, rng.randrange(5)) for n in range(400)]


@pytest.mark.parametrize("one_task_rows", [10, 1000])
def test_running_totals_and_pages(spark, rows, one_task_rows):
    table = spark.createDataFrame([*rows, (None, 1, 1)], "store string, n int, amount int").repartition(7)
    expected = {}
    for store in "ab":
        total = 0
        for place, (_, n, amount) in enumerate(sorted((r for r in rows if r[0] == store), key=lambda r: -r[1]), 1):
            total += amount
            expected[n] = (place, total)
    order = [F.desc("n")]
    placed = with_running_total(table, ["store"], order, one_task_rows=one_task_rows)
    assert placed.columns == ["store", "n", "amount", "position"]
    assert {r["n"]: r["position"] for r in placed.collect()} == {n: place for n, (place, _) in expected.items()}
    summed = with_running_total(table, ["store"], order, F.col("amount"), "total", one_task_rows=one_task_rows)
    assert {r["n"]: r["total"] for r in summed.collect()} == {n: total for n, (_, total) in expected.items()}
    page = with_running_total(table, ["store"], order, within=(41, 60), one_task_rows=one_task_rows)
    assert {r["n"] for r in page.collect()} == {n for n, (place, _) in expected.items() if 41 <= place <= 60}


@pytest.mark.parametrize("one_task_rows", [5, 1000])
def test_medians_are_exact(spark, one_task_rows):
    rng = random.Random(6)
    base = Decimal("12345678901234567.01")
    values = {"hot": [base + Decimal(rng.randrange(300)) / 100 for _ in range(501)], "even": [Decimal(n) for n in (1, 2, 4, 100)],
              "ties": [Decimal(3)] * 9 + [Decimal(5)], "one": [Decimal("-7.5")]}
    table = spark.createDataFrame([(k, v) for k, own in values.items() for v in own] + [("none", None)], "name string, value decimal(38,10)")
    found = {r["name"]: r["median"] for r in exact_medians(table, ["name"], one_task_rows).collect()}
    assert found == {name: median(own) for name, own in values.items()}


def test_deep_pages_of_a_large_store(spark, monkeypatch):
    days = spark.range(3000).selectExpr(
        "'s' as store_id", "date_add(date'2025-01-01', cast(id % 500 as int)) as date", "concat('p', id) as product_id", "'n' as product_name",
        "'c' as category", "id as quantity_sold", "id as revenue", "id as cost", "id as stock_level")
    whole = metrics.sales_page(days, 12, 50).collect()
    monkeypatch.setattr(positions.with_running_total, "__defaults__", (None, "position", None, 100))
    assert sorted(metrics.sales_page(days, 12, 50).collect()) == sorted(whole) and len(whole) == 50
    assert {r["position"] for r in whole} == set(range(551, 601)) and whole[0]["total_rows"] == 3000


def test_page_bounds():
    assert page_bounds(3, 20, 50) == (41, 60) and page_bounds(1, 500, 50) == (1, 50)
    with pytest.raises(ValueError):
        page_bounds(0, 10, 50)


def test_medians_from_lists_are_the_exact_ones(spark):
    rows = [("a", "3"), ("a", "1.5"), ("a", None), ("b", "7"), ("b", "-2"), ("b", "7"), ("c", None), ("d", "1" + "0" * 27), ("e", "0.0000000001"), ("e", "0")]
    table = spark.createDataFrame(rows, "name string, value string").selectExpr("name", "cast(value as decimal(38,10)) as value")
    exact = {r["name"]: r["median"] for r in exact_medians(table, ["name"]).collect()}
    listed = {r["name"]: r["value"] for r in list_medians(table, ["name"], ["value"]).collect()}
    assert listed == exact | {"c": None} and listed["a"] == Decimal("2.25")
