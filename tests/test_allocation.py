"""Stock allocation of best-sellers, spread over many tasks, against the request-by-request fold."""

from __future__ import annotations

import random

import pytest

from mercato.operators import orders
from mercato.operators.allocation import stock_in_rounds


def step_through(requests):
    """(accepted, stock after) of each request, one by one."""
    left, result = {}, {}
    for product, seq, quantity, stock in sorted(requests, key=lambda r: r[1]):
        stock = left.setdefault(product, stock)
        left[product] = stock - quantity if quantity <= stock else stock
        result[seq] = (quantity <= stock, left[product])
    return result


@pytest.mark.parametrize("rounds, one_task_rows", [(12, 1000), (2, 40), (0, 1000)])
def test_rounds_give_the_same_answers_as_steps(spark, rounds, one_task_rows):
    rng = random.Random(8)
    requests = [("hot", n, rng.choice([1, 2, 3, 50, 400]), 3000) for n in range(300)]
    requests += [("large first", 1000 + n, 60 - n, 100) for n in range(50)] + [("none", 2000, 1, 0), ("all", 2001, 5, 5)]
    # Every large request misses by a little, and one piece fits after it.
    requests += [("slow", 3000 + n, 1 if n % 2 == 0 else 40 - n // 2, 40) for n in range(60)]
    table = spark.createDataFrame(requests, "product_id string, seq long, quantity long, stock0 long").repartition(5)
    found = stock_in_rounds(table, rounds, one_task_rows)
    assert {r["seq"]: (r["accepted"], r["stock_after"]) for r in found.collect()} == step_through(requests)


def test_best_sellers_and_others_together(spark):
    requests = spark.range(400).selectExpr(
        "id as seq", "concat('o', id) as order_id", "if(id % 4 = 0, concat('p', id % 40), 'best') as product_id", "id % 7 as quantity")
    products = requests.select("product_id").distinct().selectExpr(
        "product_id", "'s' as owner_id", "'S' as store_name", "'n' as product_name", "'c' as category", "1.0 as price", "90L as stock")
    spread = orders.allocate_stock(requests, products, busy_requests=100)
    assert sorted(spread.collect()) == sorted(orders.allocate_stock(requests, products).collect())
