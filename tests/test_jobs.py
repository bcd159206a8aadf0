"""Jobs that save tables: what they write, and that running again adds nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from mercato.operators.merge import KEY, SALES_COLUMNS
from mercato.plans import jobs, lake, sales
from mercato.plans.jobs import Run
from mercato.sources.tables import Tables
from tests.conftest import data_root
from tests.oracle import rows_of_spark


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, data_root("sf0.001"))


@pytest.fixture(scope="module")
def current(spark, tables, tmp_path_factory):
    """The sales table, built once."""
    path = str(tmp_path_factory.mktemp("sales") / "table")
    sales.build_current_sales(tables.upload_files, tables.sales_upload_rows).write.parquet(path)
    return spark.read.parquet(path)


def runs(spark, folder):
    return Run(spark, folder, "run1"), Run(spark, folder, "run2", "run1")


def read(spark, folder, table, run_id="run1"):
    return spark.read.parquet(os.path.join(folder, table, run_id))


def test_orders_are_booked_once(spark, tables, current, scratch_dir):
    first, second = runs(spark, scratch_dir)
    injected = jobs.save_order_book(first, tables, current).where("outcome = 'injected'").count()
    assert injected == read(spark, scratch_dir, "booked_orders").count() > 0
    after = read(spark, scratch_dir, "sales")
    assert after.where("is_weekend is null or season_encoded is null").count() == 0
    added = after.agg(F.sum("quantity_sold")).first()[0] - current.agg(F.sum("quantity_sold")).first()[0]
    orders = read(spark, scratch_dir, "orders").where("outcome = 'injected'")
    assert added == orders.agg(F.sum("quantity")).first()[0]
    jobs.save_order_book(second, tables, current)
    assert rows_of_spark(read(spark, scratch_dir, "sales", "run2")) == rows_of_spark(after)
    stock = {r["product_id"]: r["stock"] for r in read(spark, scratch_dir, "order_stock").collect()}
    products = {r["product_id"]: r["stock"] for r in read(spark, scratch_dir, "products").collect()}
    assert stock and all(products[p] == n for p, n in stock.items()) and len(products) == tables.products.count()


def test_alerts_of_scanned_stores_are_replaced(spark, tables, current, scratch_dir):
    first, second = runs(spark, scratch_dir)
    some = current.select("store_id").distinct().orderBy("store_id").limit(2)
    stored = tables.alert_history
    report = jobs.save_alerts(first, current.join(some, "store_id", "left_semi"), stored, "2026-12-31 00:00:00").collect()
    saved = read(spark, scratch_dir, "alerts")
    others = stored.join(some, "store_id", "left_anti")
    assert rows_of_spark(saved.join(some, "store_id", "left_anti")) == rows_of_spark(others)
    new = saved.join(some, "store_id", "left_semi")
    assert new.count() == sum(r["total_alerts"] for r in report) > 0
    assert new.select("detected_at", "acknowledged").distinct().count() == 1


def test_catalog_jobs_save_and_export(spark, tables, scratch_dir):
    first, second = runs(spark, scratch_dir)
    report = jobs.save_catalog_import(first, tables)
    products = read(spark, scratch_dir, "products")
    assert products.count() == tables.products.count() + report.agg(F.sum("created")).first()[0]
    exported = spark.read.option("header", True).csv(os.path.join(scratch_dir, "catalog_csv", "run1"))
    changed = {r["owner_id"] for r in report.where("created + updated > 0").collect()}
    assert {r["owner"] for r in exported.select("owner").distinct().collect()} == changed
    statuses = jobs.save_catalog_changes(second, tables).collect()
    assert len(statuses) == tables.catalog_changes.count()
    assert read(spark, scratch_dir, "products", "run2").count() != products.count()


def test_vendor_catalog_counts_new_entries_only(spark, scratch_dir):
    offers = spark.createDataFrame([("s1", "tea", 1.0), ("s2", "tea", 2.0)], "owner_id string, master_name string, price double")
    first, second = runs(spark, scratch_dir)
    assert jobs.save_vendor_catalog(first, offers) == {"masters": 1, "offers": 2}
    more = spark.createDataFrame([("s1", "tea", 3.0), ("s1", "jam", 1.0)], offers.schema)
    assert jobs.save_vendor_catalog(second, more) == {"masters": 1, "offers": 1}
    saved = {(r[0], r[1]): r[2] for r in read(spark, scratch_dir, "offers", "run2").select(*offers.columns).collect()}
    assert saved == {("s1", "tea"): 3.0, ("s2", "tea"): 2.0, ("s1", "jam"): 1.0}


def test_raw_files_become_layers(spark, scratch_dir):
    # A small upload made up for the test.
    os.makedirs(os.path.join(scratch_dir, "in"))
    with open(os.path.join(scratch_dir, "in", "a.csv"), "w") as f:
        f.write("date,product_id,product_name,quantity_sold,revenue,store_id\n2026-01-03,A,Tea,2,20,S\n2026-01-04,,Jam,3,30,S\nlately,C,Rice,1,5,S\n")
    run, _ = runs(spark, os.path.join(scratch_dir, "out"))
    assert jobs.save_lake_layers(run, os.path.join(scratch_dir, "in"), "store-9") == {"raw": 3, "staged": 1, "curated": 1}
    row = read(spark, os.path.join(scratch_dir, "out"), "curated").first()
    assert (row["store_id"], row["product_id"], row["is_weekend"]) == ("store-9", "A", 1)


def test_upload_run_changes_uploading_stores_only(spark, tables, scratch_dir):
    accepted = lake.upload_report(tables.upload_files, tables.sales_upload_rows).where("status = 'accepted'")
    uploads = tables.upload_files.join(accepted, "file_id").orderBy(F.desc("uploaded_at")).limit(3).collect()
    files = tables.upload_files.where(F.col("owner_id").isin([r["owner_id"] for r in uploads]) & (F.col("kind") == "sales"))
    lines = tables.sales_upload_rows.join(files, "file_id", "left_semi")
    run, _ = runs(spark, scratch_dir)
    since = f"{uploads[-1]['uploaded_at']}Z"
    report = {r["store_id"]: r for r in jobs.save_upload_and_retrain(run, files, lines, tables.alert_history, since).collect()}
    changed = [s for s, r in report.items() if r["files_accepted"]]
    assert changed and all(r["alerts_cleared"] == r["series_trained"] == 0 for r in report.values() if not r["files_accepted"])
    alerts = read(spark, scratch_dir, "alerts")
    assert alerts.where(F.col("store_id").isin(changed)).count() == 0
    assert alerts.count() + sum(r["alerts_cleared"] for r in report.values()) == tables.alert_history.count()
    models_saved = read(spark, scratch_dir, "forecast_models")
    assert models_saved.count() == sum(r["series_trained"] for r in report.values())
    assert rows_of_spark(read(spark, scratch_dir, "sales").select(*SALES_COLUMNS)) == rows_of_spark(sales.build_current_sales(files, lines))
    assert read(spark, scratch_dir, "sales").select(*KEY).distinct().count() == sum(
        r["sales_rows"] for r in lake.retrain_report(files, lines, read(spark, scratch_dir, "sales"), alerts).collect())


def test_index_purge_and_chat(spark, current, tables, scratch_dir):
    first, second = runs(spark, scratch_dir)
    rows = [("s1", "p", "red tea"), ("s2", "p", "green tea")]
    texts = spark.createDataFrame(rows, "store_id string, product_id string, text string").withColumn("date", F.current_date())
    jobs.save_search_index(first, texts)
    index = jobs.save_search_index(second, texts.where("store_id = 's1'").withColumn("text", F.lit("new")))
    assert {(r["store_id"], r["text"]) for r in index.collect()} == {("s1", "new"), ("s2", "green tea")}
    stores = current.select("store_id").distinct().limit(1)
    kept = {"sales": current, "alerts": tables.alert_history}
    assert jobs.save_purged(first, kept, stores, confirm=False).count() == 0 and not os.path.exists(os.path.join(scratch_dir, "sales"))
    gone = jobs.save_purged(first, kept, stores, confirm=True).first()
    assert read(spark, scratch_dir, "sales").count() == current.count() - gone["sales_rows_removed"] < current.count()
    sessions = tables.chat_messages.select("store_id", "session_id").distinct().limit(2)
    removed = jobs.save_chat_log_without(first, tables.chat_messages, sessions).agg(F.sum("removed")).first()[0]
    assert read(spark, scratch_dir, "chat_messages").count() == tables.chat_messages.count() - removed
