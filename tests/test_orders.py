"""The order book on worked cases, as one job and as a stream with repeated deliveries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from mercato.operators import chat, orders
from mercato.operators.merge import SALES_COLUMNS
from mercato.streaming import order_book

DAY = dt.datetime(2026, 3, 1, 12)
PRODUCTS = ("product_id string, owner_id string, store_name string, product_name string, category string, price decimal(18,2), "
            "cost decimal(18,2), stock long, description string, image_url string, created_at timestamp, updated_at timestamp")
REQUESTS = "seq long, order_id string, user_id string, user_email string, product_id string, quantity long, ordered_at timestamp"
DECISIONS = "seq long, order_id string, owner_id string, decision string, dataset_id string, decided_at timestamp"
FILES = "file_id string, owner_id string, kind string"


@pytest.fixture(scope="module")
def book(spark):
    """Ten units of tea by store s1 and two jams by s2; requests and decisions interleave by seq."""
    products = [("tea", "s1", "S1", "Tea", "Drinks", Decimal("5.00"), Decimal("2.00"), 10, "", "", DAY, DAY),
                ("jam", "s2", "S2", "Jam", "Food", Decimal("3.33"), Decimal("1.00"), 2, "", "", DAY, DAY)]
    requests = [(1, "o1", "u1", None, "tea", 6), (2, "o2", "u2", "A@x.com", "tea", 6), (3, "o1", "u1", None, "tea", 6), (4, "o4", "u1", None, "gone", 1),
                (5, "o5", "u1", None, "jam", 0), (8, "o8", None, "a@x.com ", "tea", 5), (9, "o9", "u2", None, "jam", 2), (14, "o14", "u3", None, "tea", 1)]
    decisions = [(6, "o1", "s2", "reject", None), (7, "o1", "s1", " Reject ", None), (10, "o1", "s1", "inject", "f1"), (11, "o8", "s1", "INJECT", "f2"),
                 (12, "o8", "s1", "inject", "f1"), (13, "o9", "s2", "inject", "external"), (15, "o2", "s1", "inject", "f1"), (0, "o14", "s1", "reject", None)]
    return (spark.createDataFrame([(*r, DAY + dt.timedelta(days=r[0])) for r in requests], REQUESTS),
            spark.createDataFrame([(*d, DAY + dt.timedelta(days=30 + d[0])) for d in decisions], DECISIONS),
            spark.createDataFrame(products, PRODUCTS),
            spark.createDataFrame([("f1", "s1", "sales"), ("f2", "s2", "sales")], FILES))


# seq: outcome, owner, total, dataset, deciding seq
OUTCOMES = {1: ("rejected", "s1", Decimal("30.00"), None, 7), 2: ("insufficient_stock", None, None, None, None),
            3: ("duplicate", None, None, None, None), 4: ("unknown_product", None, None, None, None), 5: ("bad_quantity", None, None, None, None),
            8: ("injected", "s1", Decimal("25.00"), "f1", 12), 9: ("injected", "s2", Decimal("6.66"), "external", 13),
            14: ("pending", "s1", Decimal("5.00"), None, None)}


def outcomes_of(df):
    return {r["seq"]: (r["outcome"], r["owner_id"], r["total_price"], r["dataset_id"], r["decided_seq"]) for r in df.collect()}


def test_lifecycle(book):
    requests, decisions, products, files = book
    outcomes, stock = orders.order_lifecycle(requests, decisions, products, files)
    assert outcomes_of(outcomes) == OUTCOMES
    assert {r["product_id"]: r["stock"] for r in stock.collect()} == {"tea": 4, "jam": 0}


def test_allocation_then_decisions(book):
    """Without returns in between, the second tea order still fails and the third finds four units."""
    requests, decisions, products, files = book
    status = {r["order_id"]: r["status"] for r in orders.resolve_orders(requests, decisions, products, files).collect()}
    assert status == {"o1": "rejected", "o9": "injected", "o14": "pending"}
    restored = {r["product_id"]: (r["stock"], r["returned"]) for r in orders.restore_stock(requests, decisions, products, files).collect()}
    assert restored == {"tea": (9, 6), "jam": (0, 0)}


def test_bookings_and_histories(spark, book):
    requests, decisions, products, files = book
    outcomes, stock = orders.order_lifecycle(requests, decisions, products, files)
    booked = orders.orders_to_sales(outcomes, stock, products, files)
    row = booked.first()
    approved = (DAY + dt.timedelta(days=42)).date()
    assert booked.count() == 1
    assert (row["order_id"], row["date"], row["cost"], row["stock_level"]) == ("o8", approved, Decimal("3.00"), 4)
    sales = spark.createDataFrame(
        [("s1", "tea", approved, "Old", "X", 3, Decimal("15.00"), None, None)],
        "store_id string, product_id string, date date, product_name string, category string, quantity_sold long, revenue decimal(18,2), cost decimal(18,2), stock_level long")
    added = orders.increment_sales(sales, booked).first()
    assert tuple(added[c] for c in SALES_COLUMNS) == ("s1", "tea", approved, "Tea", "Drinks", 8, Decimal("40.00"), Decimal("3.00"), 4)
    outside = orders.inject_external(sales, outcomes).first()
    assert (outside["product_id"], outside["quantity_sold"], outside["product_name"]) == ("jam", 2, None)
    pending = orders.pending_orders(outcomes).first()
    assert (pending["owner_id"], pending["order_id"], pending["pending_count"]) == ("s1", "o14", 1)
    history = {(r["owner_id"], r["position"]): r["order_id"] for r in orders.order_history(outcomes).collect()}
    assert history == {("s1", 1): "o14", ("s1", 2): "o8", ("s1", 3): "o1", ("s2", 1): "o9"}
    recent = {(r["buyer"], r["order_id"]) for r in orders.buyer_recent_orders(outcomes, requests).collect()}
    assert recent == {("u1", "o1"), ("u2", "o8"), ("u2", "o9"), ("u3", "o14")}
    placed = orders.recent_activity(sales, orders.placed_orders(requests, products), products).where("kind = 'order'").collect()
    assert {(r["store_id"], r["position"], r["product_id"]) for r in placed} == {("s1", 1, "tea"), ("s1", 2, "tea"), ("s2", 1, "jam")}


def test_events_delivered_again_change_nothing(spark, book, scratch_dir):
    requests, decisions, products, files = book
    events = order_book.events_of(requests, decisions)
    for batch in (events.where("seq <= 8"), events.where("seq between 5 and 12"), events, events.where("seq <= 15").union(events)):
        batch.write.mode("append").parquet(f"{scratch_dir}/arrivals")
        order_book.start_order_stream(spark, f"{scratch_dir}/arrivals", products, files, scratch_dir, f"{scratch_dir}/checkpoint").awaitTermination()
    assert outcomes_of(order_book.order_outcomes(spark, scratch_dir)) == OUTCOMES
    assert {r["product_id"]: r["stock"] for r in order_book.current_products(spark, scratch_dir, products).collect()} == {"tea": 4, "jam": 0}


def test_action_tags(spark, book):
    # Replies made up for the test.
    replies = {
        "Sure [UPDATE_STOCK: Velvet tea , -5] done": ("update_stock", "Velvet tea", None, -5, None, False, "Sure  done"),
        "[PLACE_ORDER: PRD-1, two]": ("place_order", None, "PRD-1", None, None, True, ""),
        "[PLACE_ORDER: PRD-1, 2] ok": ("place_order", None, "PRD-1", None, 2, False, "ok"),
        "[ADD_PRODUCT: a, b] [ADD_PRODUCT: Jam, 1.5, x, Food, fine]": ("add_product", "Jam", None, None, None, True, "[ADD_PRODUCT: a, b]"),
        "[UPDATE_STOCK: x": None, "no tag [here]": None}
    rows = [("buyer", f"s{n}", "assistant", text, DAY, (None,)) for n, text in enumerate(replies)]
    rows += [("s1", "own", "assistant", "[PLACE_ORDER: PRD-1, 2]", DAY, (None,)), ("buyer", "u", "user", "[PLACE_ORDER: PRD-1, 2]", DAY, (None,))]
    messages = spark.createDataFrame(rows, "store_id string, session_id string, role string, content string, sent_at timestamp, metadata struct<intent: string>")
    got = {r["session_id"]: (r["action"], r["name"], r["product_id"], r["change"], r["quantity"], r["action_error"], r["remaining"])
           for r in chat.extract_actions(messages, book[2]).collect()}
    assert got == {f"s{n}": want for n, want in enumerate(replies.values()) if want}
