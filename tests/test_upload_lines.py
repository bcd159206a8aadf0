"""Lines of sales uploads: how they meet their files, and in which order they merge."""

from __future__ import annotations

import datetime as dt

from mercato.operators.merge import merge_last_wins, sum_within_file
from mercato.operators.quality import SALES_COLUMNS, cleaned_files, sales_lines, spread_once, upload_places

HEADER = "date,product_id,product_name,quantity_sold,revenue,store_id"
FILES = "file_id string, owner_id string, kind string, dataset_name string, file_path string, header string, uploaded_at timestamp"
LINES = "file_id string, line_no long, " + ", ".join(f"{c} string" for c in SALES_COLUMNS)


def _files(spark, *times):
    return spark.createDataFrame([(f, "ann", "sales", "d", "p", HEADER, at) for f, at in times], FILES)


def _lines(spark, *lines):
    return spark.createDataFrame([(f, n, "2026-03-01", "p1", "Tea", quantity, "1", "s", None, None, None) for f, n, quantity in lines], LINES)


def test_lines_are_not_shuffled_to_meet_files_beyond_sparks_own_limit(spark):
    files = _files(spark, ("f1", None), ("f2", None), ("f2", None))
    lines = _lines(spark, ("f1", 1, "1"), ("f2", 1, None), (None, 1, "1"), ("f9", 1, "1"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        known = sales_lines(files, lines)
        plan = known._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(r["file_id"] for r in known.collect()) == ["f1", "f2", "f2"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_lines_of_few_files_are_dealt_out_once(spark):
    lines = _lines(spark, ("f1", 1, "1"), ("f1", 1, "1"), (None, None, None)).coalesce(1)
    dealt = spread_once(lines)
    assert "Exchange" not in dealt._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, dealt.collect())) == sorted(map(str, lines.collect()))
    assert spread_once(lines.limit(0)).count() == 0


def test_files_merge_by_time_then_id_and_those_without_time_first(spark):
    early, late = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    files = _files(spark, ("f1", late), ("f4", early), ("f3", early), ("f5", None))
    assert [r["file_id"] for r in upload_places(files).orderBy("upload_place").collect()] == ["f5", "f3", "f4", "f1"]
    rows = cleaned_files(files, _lines(spark, ("f1", 1, "1"), ("f1", 2, "2"), ("f4", 1, "8"), ("f5", 1, "9")), only_accepted=True)
    assert [r["quantity_sold"] for r in merge_last_wins(rows).collect()] == [2]
    assert [r["quantity_sold"] for r in merge_last_wins(sum_within_file(rows)).collect()] == [3]
