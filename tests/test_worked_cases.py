"""Small hand-built cases with known answers, one per rule of the library.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from mercato.operators import  chat, features, merge, orders, quality

UPLOAD_SCHEMA = ("file_id string, owner_id string, kind string, dataset_name string, file_path string, "
                 "header string, encoding string, byte_size long, uploaded_at timestamp")
LINE_SCHEMA = ("file_id string, line_no long, date string, product_id string, product_name string, "
               "quantity_sold string, revenue string, store_id string, category string, cost string, "
               "stock_level string")
HEADER = "date,product_id,product_name,quantity_sold,revenue,store_id"


def _upload(spark, file_id="f1", header=HEADER, at="2026-01-10 00:00:00"):
    return spark.createDataFrame([(file_id, "store-a", "sales", "d", f"uploads/{file_id}.csv", header, "utf-8", 10,
                                   dt.datetime.fromisoformat(at))], UPLOAD_SCHEMA)


def _dirty_lines(spark):
    rows = [
        (2, "2026-01-03", " A ", "Tea", "2", "20.00"),
        (3, "2026-01-04", "A", "Tea", None, "30.00"),
        (4, "2026-01-04", "A", "Tea", "5", None),
        (5, "04/01/2026", "A", "Tea", "9", "90.00"),
        (6, "2026-01-05", None, "Tea", "7", "70.00"),
    ]
    return spark.createDataFrame([("f1", n, d, p, nm, q, r, "S1", None, None, None) for n, d, p, nm, q, r in rows],
                                 LINE_SCHEMA)


def test_strict_validation_rejects_one_bad_date(spark):
    checks = quality.validate_sales_files(_upload(spark), _dirty_lines(spark)).collect()
    assert [(r.check_name, r.column_name, r.bad_count) for r in checks] == [("bad_date", "date", 1)]


def test_missing_column_is_the_only_check(spark):
    up = _upload(spark, header="date,product_id,product_name,quantity_sold,Revenue,store_id")
    rows = quality.validate_sales_files(up, _dirty_lines(spark)).collect()
    assert [(r.check_name, r.column_name) for r in rows] == [("missing_column", "revenue")]


def test_lenient_cleaning_imputes_medians_and_reports(spark):
    clean = {r.line_no: r for r in quality.clean_sales_rows(_upload(spark), _dirty_lines(spark)).collect()}
    assert sorted(clean) == [2, 3, 4]
    assert clean[2].product_id == "A"
    assert clean[3].quantity_sold == 3            # median 3.5, truncated
    assert clean[4].revenue == Decimal("25.00")   # median of 20 and 30
    report = quality.cleaning_report(_upload(spark), _dirty_lines(spark)).collect()[0]
    assert (report.rows_before, report.rows_after, report.nulls_imputed, report.invalid_rows_dropped,
            report.invalid_dates_dropped) == (5, 3, 2, 1, 1)


def test_last_wins_and_sum_modes(spark):
    rows = quality.cleaned_files(_upload(spark), _dirty_lines(spark), only_accepted=False)
    last = {r.date.isoformat(): r.quantity_sold for r in merge.merge_last_wins(rows).collect()}
    assert last == {"2026-01-03": 2, "2026-01-04": 5}
    summed = {r.date.isoformat(): r.quantity_sold for r in merge.merge_last_wins(merge.sum_within_file(rows)).collect()}
    assert summed == {"2026-01-03": 2, "2026-01-04": 8}


def test_absent_columns_keep_earlier_values(spark):
    first = _upload(spark, "f1", HEADER + ",category", "2026-01-10 00:00:00")
    second = _upload(spark, "f2", HEADER, "2026-01-11 00:00:00")
    lines = spark.createDataFrame([
        ("f1", 2, "2026-01-03", "A", "Tea", "2", "20", "x", "Drinks", None, None),
        ("f2", 2, "2026-01-03", "A", "Tea", "4", "40", "x", None, None, None),
    ], LINE_SCHEMA)
    rows = quality.cleaned_files(first.unionByName(second), lines, only_accepted=False)
    (r,) = merge.merge_last_wins(rows).collect()
    assert (r.quantity_sold, r.category) == (4, "Drinks")


def test_calendar_flags(spark):
    days = ["2026-01-01", "2026-01-03", "2026-01-04", "2026-03-02", "2026-07-01", "2026-10-24"]
    df = spark.createDataFrame([("s", "p", dt.date.fromisoformat(d)) for d in days], "store_id string, product_id string, date date")
    got = [(r.is_weekend, r.is_holiday, r.season_encoded) for r in features.calendar_features(df).orderBy("date").collect()]
    assert got == [(0, 1, 0), (1, 0, 0), (1, 1, 0), (0, 0, 1), (0, 0, 2), (1, 1, 3)]
    no_sundays = features.calendar_features(df, sundays=False).where(F.col("date") == "2026-01-04").first()
    assert (no_sundays.is_weekend, no_sundays.is_holiday) == (1, 0)


def _series(spark, quantities, stock=None):
    start = dt.date(2026, 2, 2)
    rows = [("s", "p", start + dt.timedelta(days=i), "Tea", None, q, Decimal(q), None, stock)
            for i, q in enumerate(quantities)]
    return spark.createDataFrame(rows, "store_id string, product_id string, date date, product_name string, "
                                       "category string, quantity_sold long, revenue decimal(18,2), "
                                       "cost decimal(18,2), stock_level long")


def _simulate(stock, events):
    """Brute-force reference of the stock fold."""
    accepted, returnable, out = {}, set(), {}
    for seq, kind, order, qty, will_return in sorted(events):
        if kind == "R":
            ok = stock >= qty
            if ok:
                stock -= qty
                if will_return:
                    returnable.add(order)
            accepted[seq] = ok
        elif order in returnable:
            returnable.discard(order)
            stock += qty
        out[seq] = stock
    return accepted, out


def test_stock_fold_matches_brute_force(spark):
    simple = spark.createDataFrame([("p", s, "R", f"o{s}", q, 10, False) for s, q in ((1, 6), (2, 7), (3, 4))],
                                   "product_id string, seq long, kind string, order_id string, quantity long, "
                                   "stock0 long, will_return boolean")
    got = {r.seq: (r.accepted, r.stock_after) for r in orders.stock_fold(simple).collect()}
    assert got == {1: (True, 4), 2: (False, 4), 3: (True, 0)}
    rnd = random.Random(7)
    rows, expected = [], {}
    for product in range(6):
        start = rnd.randint(0, 30)
        events, seq = [], 0
        for i in range(40):
            seq += rnd.randint(1, 3)
            q = rnd.randint(1, 9)
            will = rnd.random() < 0.3
            events.append((seq, "R", f"{product}-{i}", q, will))
            if will:
                events.append((seq + 100 + rnd.randint(0, 50) * 2 + 1, "X", f"{product}-{i}", q, False))
        acc, after = _simulate(start, events)
        for seq_, kind, order, q, will in events:
            rows.append((f"p{product}", seq_, kind, order, q, start, will))
            expected[(f"p{product}", seq_)] = (acc.get(seq_, None), after[seq_])
    df = spark.createDataFrame(rows, "product_id string, seq long, kind string, order_id string, quantity long, "
                                     "stock0 long, will_return boolean").repartition(3)
    for r in orders.stock_fold(df).collect():
        want_acc, want_after = expected[(r.product_id, r.seq)]
        assert r.stock_after == want_after
        if r.kind == "R":
            assert r.accepted == want_acc


def test_extract_update_stock_tag(spark):
    messages = spark.createDataFrame(
        [("store-a", "s1", "assistant", "[UPDATE_STOCK: tea, -5] Done", dt.datetime(2026, 1, 1))],
        "store_id string, session_id string, role string, content string, sent_at timestamp")
    products = spark.createDataFrame([("store-a",)], "owner_id string")
    r = chat.extract_actions(messages, products).first()
    assert (r.action, r.name, r.change, r.remaining, r.action_error) == ("update_stock", "tea", -5, "Done", False)
