"""Catalog parsing, edits and search, vendor offers, and the assistant's texts on worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from mercato.operators import orders, text, vendor
from tests.test_orders import DAY, PRODUCTS, REQUESTS

FILES = "file_id string, owner_id string, kind string, dataset_name string, header string, uploaded_at timestamp"


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame(
        [("p1", "s1", "S1", "Green Tea", "Drinks", Decimal("5.00"), Decimal("2.00"), 10, "", "", DAY, DAY),
         ("p2", "s1", "S1", "green tea", "Drinks", Decimal("6.00"), Decimal("2.00"), 0, "", "", DAY + dt.timedelta(1), DAY),
         ("p3", "s2", "S2", "Jam (red)", "FOOD", Decimal("3.00"), Decimal("1.00"), 4, "", "", DAY + dt.timedelta(1), DAY)], PRODUCTS)


@pytest.fixture(scope="module")
def uploads(spark):
    files = [("c1", "s1", "catalog", "one", " Item ,MRP,Rate,qty,COGS, Type", DAY), ("c2", "s2", "catalog", "two", "name,stock", DAY)]
    lines = [("c1", 2, [" Green TEA ", "1,200.505", "9", "12.7", "", ""]), ("c1", 3, ["Salt", "x", "9", "1", "1", "Food"]),
             ("c1", 4, ["Salt", "2", "9", "-3", "1.5"]), ("c1", 5, [" ", "2"]), ("c1", 6, ["salt", "3", "", "many", "0", "Food"]),
             ("c1", 7, ["SALT", "4", "", "5", "0", "Spices"]), ("c2", 2, ["Jam", "4"])]
    return spark.createDataFrame(lines, "file_id string, line_no long, cells array<string>"), spark.createDataFrame(files, FILES)


def test_vendor_catalog(spark):
    clean = spark.createDataFrame(
        [("f1", 2, "Tea", "Drinks", 2, Decimal(10), Decimal(4), 7), ("f1", 3, "Tea", "Drinks", 0, Decimal(6), None, None), ("f1", 4, "Tea", None, 1, Decimal(1), None, 1),
         ("f2", 2, "TEA", "Drinks", 4, Decimal(8), Decimal(12), None), ("f3", 2, "tea", "Drinks", 1, Decimal(9), Decimal(3), 0)],
        "file_id string, line_no long, product_name string, category string, quantity_sold long, revenue decimal(18,2), cost decimal(18,2), stock_level long")
    files = spark.createDataFrame([("f1", "s1", DAY, True), ("f2", "s1", DAY + dt.timedelta(1), False), ("f3", "s2", DAY, True)],
                                  "file_id string, owner_id string, uploaded_at timestamp, has_stock_level boolean")
    costs = {(r["file_id"], r["line_no"]): (r["unit_price"], r["unit_cost"]) for r in vendor.derive_unit_economics(clean).collect()}
    assert costs["f1", 2] == (5.0, 4.0) and costs["f1", 3] == (6.0, None) and costs["f2", 2] == (2.0, 3.0)
    snapshot = vendor.catalog_snapshot(clean, files)
    assert {tuple(r) for r in snapshot.collect()} == {
        ("f1", "Tea", "Drinks", 5.5, 4.0, 7), ("f2", "TEA", "Drinks", 2.0, 3.0, 1), ("f3", "tea", "Drinks", 9.0, 3.0, 0)}
    offers = vendor.sync_vendor_catalog(snapshot, files)
    assert {tuple(r) for r in offers.collect()} == {("s1", "tea", 2.0, 3.0, 1), ("s2", "tea", 9.0, 3.0, 0)}
    market = vendor.vendor_offers(offers).first()
    assert (market["master_name"], market["vendor_count"], market["min_price"]) == ("tea", 1, 2.0)


def test_baskets_bookings_and_legacy_orders(spark, products):
    requests = spark.createDataFrame([(1, "a", "u", None, "p1", 2, DAY), (2, "b", "u", None, "p1", 3, DAY), (3, "c", None, " U@x ", "p3", 1, DAY), (4, "d", "u", None, "p3", 0, DAY)], REQUESTS)
    baskets = {r["buyer"]: (r["distinct_products"], r["units"], r["value"]) for r in orders.basket_totals(requests, products).collect()}
    assert baskets == {"u": (1, 5, Decimal("25.00")), "u@x": (1, 1, Decimal("3.00"))}
    booked = {r["product_id"]: (r["quantity_sold"], r["cost"], r["stock_level"])
              for r in vendor.vendor_orders_to_sales(orders.allocate_stock(requests, products), requests, products).collect()}
    assert booked == {"p1": (3, Decimal("6.00"), 5), "p3": (1, Decimal("1.00"), 3)}
    legacy = spark.createDataFrame([("o1", "s1", "u", None, "v9", None, Decimal(0), Decimal(7), None, "injected", None, DAY), ("o2", "s1", "u", "p1", None, 2, Decimal(9), None, "pending", None, DAY, None)],
                                   "order_id string, owner_id string, user_id string, product_id string, vendor_product_id string, quantity long, total_price decimal(38,2), "
                                   "total_amount decimal(38,2), outcome string, status string, ordered_at timestamp, created_at timestamp")
    got = {r["order_id"]: (r["product_id"], r["quantity"], r["total"], r["status"], r["ordered_at"]) for r in orders.normalize_orders(legacy, requests).collect()}
    assert got == {"o1": ("v9", 1, Decimal("7.00"), "Confirmed", DAY), "o2": ("p1", 2, Decimal("9.00"), "Pending", DAY)}


def test_insights(spark):
    # Replies made up for the test.
    replies = ['```json\n[{"title": "b", "priority": "low"}, {"title": "a", "priority": "Critical"}, {"title": "c"}]\n```', "[not json", "no list", "[]"]
    messages = spark.createDataFrame([("s", str(n), "assistant", r, DAY) for n, r in enumerate(replies)] + [("s", "u", "user", replies[0], DAY)],
                                     "store_id string, session_id string, role string, content string, sent_at timestamp")
    got = [(r["session_id"], r["rank"], r["title"], r["unreadable"]) for r in text.parse_insights(messages).orderBy("session_id", "rank").collect()]
    assert got == [("0", 1, "a", False), ("0", 2, "b", False), ("0", 3, "c", False), ("1", 1, None, True)]


def test_digests_and_signals(spark, products):
    sales = spark.createDataFrame([("s1", "p1", dt.date(2026, 1, n), "Green Tea", "Drinks", n, Decimal(n), None, 3) for n in (1, 2, 3)],
                                  "store_id string, product_id string, date date, product_name string, category string, quantity_sold long, revenue decimal(18,2), cost decimal(18,2), stock_level long")
    alerts = spark.createDataFrame([("s1", "p1", dt.date(2026, 1, 3), "critical", DAY, False)],
                                   "store_id string, product_id string, date date, severity string, detected_at timestamp, acknowledged boolean")
    alerts = alerts.selectExpr("*", "'Tea' product_name", "'m' message", "1.0D deviation_percent")
    outcomes = spark.createDataFrame([("pending", "s1", DAY)], "outcome string, owner_id string, ordered_at timestamp")
    digests = {(r["store_id"], r["topic"]): r["digest"] for r in text.context_digests(sales, products, alerts, outcomes).collect()}
    assert digests["s1", "inventory"] == "Inventory: 2 products, 10 units in stock, 2 below 20 units."
    assert "revenue 6.00 over 6 units and 1 products" in digests["s1", "sales"]
    assert digests["s1", "alerts"].startswith("Alerts: 1 critical") and "Jam (red) (FOOD) at 3.00" in digests[None, "marketplace"]
    report = text.store_signal_report(sales, alerts).first()
    assert (report["store_id"], report["has_forecast"], report["has_alerts"], len(report["forecast"])) == ("s1", True, True, 1)
    assert report["summary"]["total_units"] == 6 and report["low_stock"][0]["stock_level"] == 3
