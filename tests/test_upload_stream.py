"""Uploaded files on their way into the stream of uploads."""

from __future__ import annotations

import datetime as dt

from mercato.streaming.uploads import UPLOAD_SCHEMA, apply_uploads, quarantine, sales_table, with_lines


def test_files_meet_their_lines_without_sorting_these(spark):
    files = spark.createDataFrame([("f1", "ann"), ("f2", "bob")], "file_id string, owner_id string")
    lines = spark.createDataFrame([("f1", 1), ("f1", 2), ("f3", 1)], "file_id string, line_no long")
    rows = with_lines(files, lines)
    assert sorted((r["file_id"], r["owner_id"], r["line_no"] or 0) for r in rows.collect()) == [("f1", "ann", 1), ("f1", "ann", 2), ("f2", "bob", 0)]
    assert "BroadcastHashJoin" in rows._jdf.queryExecution().toString()


def test_a_batch_reads_what_arrived_twice_only(spark, scratch_dir):
    reads = spark.sparkContext.accumulator(0)

    def arriving(row):
        reads.add(1)
        return row

    header = "date,product_id,product_name,quantity_sold,revenue,store_id"
    at = dt.datetime(2026, 3, 1)
    whole = ("f1", "ann", "sales", "d", "p", header, "utf-8", 1, at)
    wrong = ("f2", "bob", "sales", "d", "p", "date,product_id", "utf-8", 1, at)
    rows = [(*whole, 1, "2026-03-01", "p1", "Tea", "2", "3.50", "s", None, None, None),
            (*whole, 2, "2026-03-01", "p1", "Tea", None, "4", "s", None, None, None),
            (*whole, 2, "2026-03-01", "p1", "Tea", None, "4", "s", None, None, None),
            (*wrong, 1, "2026-03-01", "p1", None, None, None, None, None, None, None),
            ("f3", *whole[1:], *[None] * 10)]
    apply_uploads(spark.createDataFrame(spark.sparkContext.parallelize(rows, 1).map(arriving), UPLOAD_SCHEMA), scratch_dir, 0)
    assert reads.value == 2 * len(rows)
    (sale,) = sales_table(spark, scratch_dir).current().collect()
    assert (sale["store_id"], sale["product_id"], sale["quantity_sold"], str(sale["revenue"])) == ("ann", "p1", 2, "4.00")
    assert {r["file_id"] for r in quarantine(spark, scratch_dir).current().collect()} == {"f2"}
