"""The ledger of uploads and orders, restocking and backtests on small made-up series."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercato.operators import  orders
from mercato.plans import assist

START = dt.datetime(2026, 3, 1)
SALES = ("store_id string, product_id string, date date, product_name string, category string, quantity_sold long, revenue decimal(18,2), "
         "cost decimal(18,2), stock_level long")


def test_ledger_equals_a_walk_in_time(spark):
    rng = random.Random(3)
    day = START.date()
    uploads, own, outcomes, events = [], [], [], []
    for n in range(120):
        key, at = ("s", f"p{rng.randrange(12)}", day), START + dt.timedelta(hours=rng.randrange(40))
        quantity, money = rng.randrange(1, 9), Decimal(rng.randrange(100))
        if n % 2:
            has = rng.random() < 0.5
            values = (f"name{n}", f"cat{n}" if has else None, money if has else None, n if has else None)
            uploads.append((*key, *values, quantity, money, f"f{n:03}", n, at, has, has, has))
            events.append(((at, 0, f"f{n:03}", n), key, values, has, quantity, money))
        elif n % 4:
            values = (f"name{n}", f"cat{n}", money, n)
            own.append((f"o{n}", *key, *values, quantity, money, n))
            outcomes.append((f"o{n}", "injected", f"d{n}", at, "s", key[1], quantity, money, START))
            events.append(((at, 1, "", n), key, values, None, quantity, money))
        else:
            outcomes.append((f"o{n}", "injected", "external", at, "s", key[1], quantity, money, START))
            events.append(((at, 1, "", n), key, None, None, quantity, money))
    table = {}
    for _, key, values, has, quantity, money in sorted(events, key=lambda e: e[0]):
        row = table.setdefault(key, [None, None, None, None, 0, Decimal(0)])
        if has is not None:
            row[0] = values[0]
            if has:
                row[1:4] = values[1:]
            row[4:] = quantity, money
        else:
            if values:
                row[:4] = values
            row[4:] = row[4] + quantity, row[5] + money
    keys, text = "store_id string, product_id string, date date", "product_name string, category string, cost decimal(18,2), stock_level long"
    got = orders.sales_ledger(
        spark.createDataFrame(uploads, f"{keys}, {text}, quantity_sold long, revenue decimal(18,2), file_id string, line_no long, uploaded_at timestamp, "
                                       "has_category boolean, has_cost boolean, has_stock_level boolean"),
        spark.createDataFrame(own, f"order_id string, {keys}, {text}, quantity_sold long, revenue decimal(38,2), decided_seq long"),
        spark.createDataFrame(outcomes, "order_id string, outcome string, dataset_id string, decided_at timestamp, owner_id string, product_id string, "
                                        "quantity long, total_price decimal(38,2), ordered_at timestamp")).collect()
    assert {tuple(r)[:3]: [r["product_name"], r["category"], r["cost"], r["stock_level"], r["quantity_sold"], r["revenue"]] for r in got} == table


def series(spark, rows):
    return spark.createDataFrame([("s", p, START.date() + dt.timedelta(days=n), p.upper(), "c", q, Decimal(q or 0), None, stock)
                                  for p, n, q, stock in rows], SALES)


def test_ledger_merges_upload_lines_once(spark):
    merged = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(store):
        merged.add(1)
        return store

    uploads = spark.range(10, numPartitions=1).selectExpr(
        "'s' as store_id", "concat('p', id % 3) as product_id", "date'2026-01-01' as date", "'Tea' as product_name", "'Drinks' as category",
        "1.5BD as cost", "9L as stock_level", "2L as quantity_sold", "3BD as revenue", "'f' as file_id", "id as line_no",
        "timestamp'2026-01-01 08:00:00' as uploaded_at", "true as has_category", "true as has_cost", "true as has_stock_level")
    own = spark.createDataFrame([], "order_id string, store_id string, product_id string, date date, product_name string, category string, "
                                    "cost decimal(18,2), stock_level long, quantity_sold long, revenue decimal(38,2), decided_seq long")
    outcomes = spark.sql("select 'o' order_id, 'injected' outcome, 'external' dataset_id, timestamp'2026-01-01 09:00:00' decided_at, 's' owner_id, "
                         "'p0' product_id, 4L quantity, 5BD total_price, timestamp'2026-01-01 07:00:00' ordered_at")
    ledger = orders.sales_ledger(uploads.withColumn("store_id", counted.asNondeterministic()("store_id")), own, outcomes)
    assert sorted((r.product_id, r.quantity_sold) for r in ledger.collect()) == [("p0", 6), ("p1", 2), ("p2", 2)]
    assert merged.value == 10


def test_store_reports_build_the_sales_table_once(spark, root):
    for report in (assist.store_signal_report, assist.context_digests):
        assert not any("sales_upload_rows" in file for file in report(spark, root).inputFiles())
