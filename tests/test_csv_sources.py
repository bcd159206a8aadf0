"""Reading raw sales CSV files with differing headers.

The files are made up for the test.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from mercato.sources.csv_files import list_csv_files, read_sales_csv


def test_files_with_different_headers_keep_their_columns(spark, scratch_dir):
    base = os.path.join(scratch_dir, "uploads", "store-a")
    os.makedirs(base)
    with open(os.path.join(base, "one.csv"), "w") as f:
        f.write("date,product_id,product_name,quantity_sold,revenue,store_id\n"
                "2026-01-03, A ,Tea,2,20.00,S1\n2026-01-04,B,\"Jam, sweet\",3,30,S1\n")
    with open(os.path.join(base, "two.csv"), "w") as f:
        f.write("notes,date,revenue,product_id,product_name,quantity_sold,store_id,category\n"
                "x,2026-01-05,9.5,C,Rice,1,,Grocery\n")
    def owner(p):
        return F.regexp_extract(p, r"/uploads/([^/]+)/", 1)

    files, lines = read_sales_csv(spark, os.path.join(scratch_dir, "uploads"), owner)
    got = {(r.product_id, r.line_no): (r.product_name, r.revenue, r.category) for r in lines.collect()}
    assert got == {(" A ", 2): ("Tea", "20.00", None), ("B", 3): ("Jam, sweet", "30", None),
                   ("C", 2): ("Rice", "9.5", "Grocery")}
    assert {r.owner_id for r in files.collect()} == {"store-a"}
    assert list_csv_files(spark, os.path.join(scratch_dir, "uploads"), owner).count() == 2


def test_catalog_files_in_two_encodings(spark, scratch_dir):
    utf = os.path.join(scratch_dir, "a.csv")
    latin = os.path.join(scratch_dir, "b.csv")
    with open(utf, "w", encoding="utf-8-sig") as f:
        f.write("Product Name,MRP\nCrème,\"1,200\"\nTea,5\n")
    with open(latin, "w", encoding="latin-1") as f:
        f.write("item,rate\nJalapeño,3\n")
    from mercato.sources.csv_files import read_catalog_csv
    files = spark.createDataFrame([("f1", "file://" + utf, "utf-8-sig"), ("f2", "file://" + latin, "latin-1")],
                                  "file_id string, file_path string, encoding string")
    got = {(r.file_id, r.line_no): list(r.cells) for r in read_catalog_csv(spark, files).collect()}
    assert got == {("f1", 2): ["Crème", "1,200"], ("f1", 3): ["Tea", "5"], ("f2", 2): ["Jalapeño", "3"]}
