"""The order stream against the batch order book, over several starts and with events delivered again."""

from __future__ import annotations

import pickle
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from mercato.operators import orders
from mercato.streaming import order_book
from tests.oracle import rows_of_spark

COLUMNS = ("seq", "order_id", "outcome", "owner_id", "price_per_unit", "total_price", "dataset_id", "decided_seq", "decided_at")


@pytest.fixture(scope="module")
def tables(spark):
    products = spark.createDataFrame([("tea", "ann", 2, 10), ("jam", "bob", 3, 4)], "product_id string, owner_id string, price int, stock long").selectExpr(
        "product_id", "owner_id", "'Shop' as store_name", "product_id as product_name", "'food' as category", "cast(price as decimal(18,2)) as price", "stock")
    files = spark.createDataFrame([("f1", "ann", "sales"), ("f2", "bob", "sales"), ("f3", "ann", "catalog")], "file_id string, owner_id string, kind string")
    requests = [(1, "a", "tea", 6), (2, "b", "tea", 7), (3, "c", "tea", 4), (5, "a", "tea", 6), (6, "d", "jam", 5), (7, "e", "jam", 0),
                (8, "f", "gum", 1), (10, "g", "tea", 5), (13, "h", "jam", 4), (20, "i", "tea", 1), (21, "d", "jam", 1)]
    decisions = [(4, "a", "bob", "reject", None), (9, "a", "ann", " Reject ", None), (11, "a", "ann", "inject", "f1"), (12, "c", "ann", "inject", "f2"),
                 (14, "c", "ann", "INJECT", "f1"), (15, "h", "bob", "inject", "external"), (16, "g", "ann", "cancel", None),
                 (17, "i", "ann", "reject", None), (18, "z", "ann", "reject", None), (22, "b", "ann", "reject", None), (23, "g", "ann", "inject", "f3")]
    clock = "cast(seq * 40000 + 1.7e9 as timestamp)"
    requests = spark.createDataFrame(requests, "seq long, order_id string, product_id string, quantity long").selectExpr(
        "*", "'u' as user_id", "null as user_email", f"{clock} as ordered_at")
    decisions = spark.createDataFrame(decisions, "seq long, order_id string, owner_id string, decision string, dataset_id string").selectExpr(
        "*", f"{clock} as decided_at")
    return requests, decisions, products, files


def test_stream_equals_the_batch_order_book(spark, tables, scratch_dir):
    requests, decisions, products, files = tables
    events = order_book.events_of(requests, decisions)
    # Parts of the stream; the last ones repeat events that were applied before.
    for part in ("seq <= 9", "seq between 10 and 14", "seq in (4, 9, 11, 14)", "seq > 12"):
        events.where(part).write.mode("append").parquet(f"{scratch_dir}/arrivals")
        order_book.start_order_stream(spark, f"{scratch_dir}/arrivals", products, files, scratch_dir, f"{scratch_dir}/checkpoint").awaitTermination()
    outcomes, stock = orders.order_lifecycle(requests, decisions, products, files)
    found = order_book.order_outcomes(spark, scratch_dir)
    assert rows_of_spark(found.select(*COLUMNS)) == rows_of_spark(outcomes.select(*COLUMNS))
    assert {r["order_id"]: r["outcome"] for r in found.where("seq < 20 and seq <> 5").collect()} == {
        "a": "rejected", "b": "insufficient_stock", "c": "injected", "d": "insufficient_stock", "e": "bad_quantity", "f": "unknown_product",
        "g": "pending", "h": "injected"}
    left = order_book.current_products(spark, scratch_dir, products)
    assert {r["product_id"]: r["stock"] for r in left.collect()} == {r["product_id"]: r["stock"] for r in stock.where("product_id <> 'gum'").collect()}

    sales = spark.createDataFrame([("bob", "jam", 3, 5)], "store_id string, product_id string, quantity_sold long, revenue int").selectExpr(
        "store_id", "product_id", "(select max(d) from values (date'2020-01-01') as t(d)) as date", "'Jam' as product_name", "'food' as category",
        "quantity_sold", "cast(revenue as decimal(18,2)) as revenue", "cast(null as decimal(18,2)) as cost", "1L as stock_level")
    day = requests.where("order_id = 'h'").select(F.to_date("ordered_at")).first()[0]
    sales = sales.withColumn("date", F.lit(day))
    booked = {r["product_id"]: (r["quantity_sold"], float(r["revenue"]), r["stock_level"])
              for r in order_book.daily_sales(spark, scratch_dir, sales, products, files).collect()}
    assert booked == {"jam": (7, 17.0, 1), "tea": (4, 8.0, 0 + 10 - 4 - 5 - 1)}


class CountedState(dict):
    """A map state in memory that counts its calls."""

    calls = 0

    def getValue(self, key):
        self.calls += 1
        return self.get(key)

    def containsKey(self, key):
        self.calls += 1
        return key in self

    def updateValue(self, key, value):
        self.calls += 1
        self[key] = value

    def removeKey(self, key):
        self.calls += 1
        del self[key]


class CountedStates(dict):
    def getMapState(self, name, key_schema, value_schema):
        return self.setdefault(name, CountedState())


def _entries(state: CountedState) -> dict:
    return {key: value for part, in state.values() for key, value in pickle.loads(part).items()}


def _events(first_seq: int, *events) -> pd.DataFrame:
    rows = [dict.fromkeys(order_book._names(order_book.KNOWN_SCHEMA)) | {"seq": first_seq + k, "event": kind, "order_id": order, "product_id": product,
            "quantity": 1, "stock0": 100, "owner_id": "ann", "price_per_unit": Decimal(2), "decision": "inject"}
            for k, (kind, order, product) in enumerate(events)]
    return pd.DataFrame(rows)


def test_one_call_serves_many_products_and_settled_orders_stay_out_of_the_state():
    ledger, states = order_book.ProductLedger(), CountedStates()
    ledger.init(states)
    day = [(kind, f"o{k}", f"p{k % 3}") for k in range(50) for kind in ("request", "decision")]
    found, = ledger.handleInputRows((0,), iter([_events(1, *day, ("request", "open", "p0"))]), None)
    assert found["outcome"].tolist() == ["pending", "injected"] * 50 + ["pending"]
    assert set(_entries(states["undecided"])) == {"open"} and _entries(states["stock"]) == {"p0": 82, "p1": 83, "p2": 84}
    assert states["stock"].calls == 6  # one reading and one update a product, however many events
    found, = ledger.handleInputRows((0,), iter([_events(200, ("decision", "open", "p0"), ("decision", "open", "p0"))]), None)
    assert found["outcome"].tolist() == ["injected"] and not states["undecided"]


def test_calls_to_the_state_do_not_grow_with_orders_and_products():
    firsts, ledger, states = order_book.FirstRequests(), order_book.ProductLedger(), CountedStates()
    firsts.init(states)
    ledger.init(states)
    for day in range(2):
        events = _events(1 + 5000 * day, *[("request", f"o{day}-{k}", f"p{k}") for k in range(2000)], ("request", "o0-7", "p7"))
        routed, = firsts.handleInputRows((0,), iter([events]), None)
        found, = ledger.handleInputRows((0,), iter([routed]), None)
        assert found["outcome"].tolist() == ["pending"] * 2000 + ["duplicate"]
    assert {name: len(_entries(state)) for name, state in states.items()} == {"first": 4000, "stock": 2000, "undecided": 4000}
    assert all(state.calls <= 4 * order_book.STATE_PARTS for state in states.values())
