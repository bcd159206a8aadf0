"""Cleaning of very large, very precise and overlong numbers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mercato.operators.quality import SALES_COLUMNS, clean_sales_rows, column_medians, file_checks, sales_lines, validate_sales_files
from mercato.plans.lake import unregistered_files
from mercato.plans.sales import build_current_sales

FILES = ("file_id string, owner_id string, kind string, dataset_name string, file_path string, header string, encoding string, "
         "byte_size long, uploaded_at timestamp")
LINES = "file_id string, line_no long, " + ", ".join(f"{c} string" for c in SALES_COLUMNS)


def tables(spark, **files):
    """One sales upload for each name, from (quantity, revenue) cells."""
    header = ",".join(SALES_COLUMNS)
    uploads = [(f, "store", "sales", f, f"/{f}.csv", header, "utf-8", 1, dt.datetime(2026, 1, 1)) for f in files]
    lines = [(f, n + 2, "2026-01-05", f"p{n}", f"Product {n}", quantity, revenue, "s", "c", None, None)
             for f, cells in files.items() for n, (quantity, revenue) in enumerate(cells)]
    return spark.createDataFrame(uploads, FILES), spark.createDataFrame(lines, LINES)


def test_median_of_any_size_is_exact(spark):
    files, lines = tables(
        spark, large=[("1", "10000000000000"), ("1", "20000000000000"), ("1", "10"), ("1", None)],
        even=[("1", "10.01"), ("1", "10.02"), ("1", ""), ("3", "0.5"), ("NA", "99")],
        fine=[("1", "0.00000012"), ("1", None)])
    got = {(r["file_id"], r["line_no"]): r for r in clean_sales_rows(files, lines).collect()}
    assert got["large", 5]["revenue"] == Decimal("10000000000000.00")
    assert got["even", 4]["revenue"] == Decimal("10.02")  # 10.015 is rounded away from zero
    assert got["even", 6]["quantity_sold"] == 1
    annotated = sales_lines(files, lines)
    medians = {r["file_id"]: r["_median_revenue"] for r in column_medians(annotated, file_checks(files, annotated)).collect()}
    assert medians["fine"] == Decimal("0.0000001200")


def test_medians_keep_all_digits(spark):
    files, lines = tables(spark, long=[("1", "1234567890123456.78"), ("1", "1234567890123456.78"), ("1", None)],
                          close=[("1", "9007199254740993.01"), ("1", "9007199254740993.02"), ("1", "9007199254740993.03"), ("1", "NA")])
    got = {(r["file_id"], r["line_no"]): r["revenue"] for r in clean_sales_rows(files, lines).collect()}
    assert got["long", 4] == Decimal("1234567890123456.78") and got["close", 5] == Decimal("9007199254740993.02")


def test_numbers_of_any_length_are_numbers(spark):
    endless = "1" * 40
    files, lines = tables(spark, f=[("1", endless), ("2", "-" + endless), ("3", "5"), ("", "7"), ("5", "")])
    assert validate_sales_files(files, lines).count() == 0
    got = {r["line_no"]: (r["quantity_sold"], r["revenue"]) for r in clean_sales_rows(files, lines).collect()}
    assert got == {2: (1, None), 3: (2, None), 4: (3, Decimal("5.00")), 5: (2, Decimal("7.00")), 6: (5, Decimal("6.00"))}


def test_numbers_too_large_for_their_column_become_null(spark):
    files, lines = tables(spark, f=[("99999999999999999999", "1"), ("2", "99999999999999999999.5"), ("-3.9", "1.005")])
    got = {r["product_id"]: (r["quantity_sold"], r["revenue"]) for r in build_current_sales(files, lines).collect()}
    assert got == {"p0": (None, Decimal("1.00")), "p1": (2, None), "p2": (-3, Decimal("1.01"))}


def test_row_counts_belong_to_owner_and_path(spark):
    storage = spark.createDataFrame([("a", "/x.csv"), ("b", "/x.csv"), ("a", "/known.csv")], "owner_id string, file_path string")
    counts = spark.createDataFrame([("a", "/x.csv", 3), ("b", "/x.csv", 5)], "owner_id string, file_path string, row_count long")
    new = unregistered_files(storage, storage.where("file_path = '/known.csv'"), counts)
    assert sorted(map(tuple, new.collect())) == [("a", "/x.csv", 3), ("b", "/x.csv", 5)]


def test_medians_of_small_and_large_files_agree(spark):
    files = spark.createDataFrame([(f, "ann", "sales", "date,product_id,product_name,quantity_sold,revenue,store_id") for f in ("few", "many")],
                                  "file_id string, owner_id string, kind string, header string").selectExpr(
        "*", "timestamp'2026-01-01' as uploaded_at", "file_id as file_path", "file_id as dataset_name")
    lines = spark.range(12).selectExpr(
        "if(id < 4, 'few', 'many') as file_id", "id as line_no", "'2026-01-01' as date", "'p' as product_id", "'Tea' as product_name",
        "if(id % 4 = 0, '', cast(id as string)) as quantity_sold", "'2' as revenue", "'ann' as store_id", "null as category", "null as cost", "null as stock_level")
    annotated = sales_lines(files, lines)
    checks = file_checks(files, annotated)
    found = [{r["file_id"]: (r["_median_quantity_sold"], r["_median_revenue"]) for r in column_medians(annotated, checks, limit).collect()} for limit in (0, 5, 100)]
    assert found[0] == found[1] == found[2] == {"few": (2, None), "many": (8, None)}
