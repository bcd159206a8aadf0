"""Jobs that save their results.

Every run writes its tables into new folders, ``<root>/<table>/<run_id>``, and
names the run that it builds on.  Nothing that was there before is changed or
removed, so a failed run is simply started again under a new id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.calendar import with_calendar
from mercato.operators import catalog, chat, merge, models, orders, quality, text
from mercato.operators.features import anomaly_features
from mercato.plans import lake, sales
from mercato.plans.models import coverage, detection, detection_report, forecast_training_frame, replace_alerts
from mercato.sources.csv_files import read_sales_csv
from mercato.sources.tables import Tables


@dataclass
class Run:
    """One run's place among the saved tables."""

    spark: SparkSession
    root: str
    run_id: str
    previous_run: str | None = None

    def save(self, table: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write a table of this run and return it as written."""
        path = f"{self.root.rstrip('/')}/{table}/{self.run_id}"
        writer = df.write.mode("errorifexists")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def previous(self, table: str, first: DataFrame) -> DataFrame:
        """The table as the run before left it, or ``first`` if there is none."""
        if self.previous_run is None:
            return first
        return self.spark.read.schema(first.schema).parquet(f"{self.root.rstrip('/')}/{table}/{self.previous_run}")


def replace_stores(stored: DataFrame, fresh: DataFrame, stores: DataFrame) -> DataFrame:
    """``stored`` with the rows of the given stores replaced by ``fresh``."""
    return stored.join(stores.select("store_id"), "store_id", "left_anti").unionByName(fresh.select(*stored.columns))


# ---- sales ----------------------------------------------------------------------------------

def save_sales_uploads(run: Run, upload_files: DataFrame, sales_upload_rows: DataFrame) -> DataFrame:
    """Validate every upload, quarantine rejected files, save the merged sales table with calendar flags.

    Returns the report a file.  The table is built from all accepted files,
    so a run over the same files saves the same table.
    """
    failed = run.save("quarantine", quality.validate_sales_files(upload_files, sales_upload_rows))
    run.save("sales", with_calendar(sales.build_current_sales(upload_files, sales_upload_rows), "date"))
    report = lake.upload_report(upload_files, sales_upload_rows)
    return report.join(failed.select("file_id").distinct().withColumn("quarantined", F.lit(True)), "file_id", "left").fillna(False)


def save_lake_layers(run: Run, path: str, store_id: str) -> dict[str, int]:
    """The lake job for one store's CSV files under ``path``: staged and curated layers, and their row counts."""
    files, lines = read_sales_csv(run.spark, path, lambda _: F.lit(store_id))
    raw = run.save("raw", lines)
    staged = run.save("staged", quality.clean_sales_light(files, raw), "store_id")
    curated = run.save("curated", with_calendar(staged, "date", sundays=False), "store_id")
    return {"raw": raw.count(), "staged": staged.count(), "curated": curated.count()}


def save_refreshed_layers(run: Run, current: DataFrame, stores: DataFrame) -> None:
    """Save the layers of the given stores (store_id) anew from the current sales table, others as they were."""
    rows = current.select(*merge.SALES_COLUMNS)
    staged = run.save("staged", replace_stores(run.previous("staged", rows.limit(0)), rows.join(stores, "store_id", "left_semi"), stores), "store_id")
    run.save("curated", with_calendar(staged, "date", with_day_of_week=True), "store_id")


def save_purged(run: Run, tables: dict[str, DataFrame], stores: DataFrame, confirm: bool) -> DataFrame:
    """Save ``tables`` (sales, alerts and models, each with store_id) without the given stores.

    Returns the removed rows a store.  Without ``confirm`` nothing is saved.
    """
    report = lake.purge_counts(tables["sales"], tables["alerts"], stores, confirm)
    if confirm:
        for name, table in tables.items():
            run.save(name, table.join(stores, "store_id", "left_anti"))
    return report


# ---- orders -----------------------------------------------------------------------------------

def save_order_book(run: Run, tables: Tables, current: DataFrame) -> DataFrame:
    """Process all order requests and decisions; save orders, product stock and sales.

    ``current`` is the sales table of the first run.  Later runs add only
    orders that no earlier run has booked, so running again adds nothing.
    Returns the orders with their outcomes.
    """
    outcomes, stock = orders.order_lifecycle(tables.order_requests, tables.order_decisions, tables.products, tables.upload_files)
    outcomes = run.save("orders", outcomes)
    stock = run.save("order_stock", stock)
    left = stock.withColumnRenamed("stock", "left")
    run.save("products", tables.products.join(left, "product_id", "left").withColumn("stock", F.coalesce("left", "stock")).drop("left"))

    booked = run.previous("booked_orders", outcomes.select("order_id").limit(0))
    new = outcomes.where("outcome = 'injected'").join(booked, "order_id", "left_anti")
    base = run.previous("sales", with_calendar(current.withColumn("revenue", F.col("revenue").cast("decimal(38,2)")), "date"))
    touched = orders.daily_sales_after_orders(base, orders.orders_to_sales(new, stock, tables.products, tables.upload_files), new)
    run.save("sales", base.join(touched, list(merge.KEY), "left_anti").unionByName(with_calendar(touched, "date").select(*base.columns)))
    run.save("booked_orders", booked.unionByName(new.select("order_id")))
    return outcomes


def append_sales_csv(order_sales: DataFrame, datasets_root: str) -> None:
    """Append approved order sales to each dataset's CSV folder in the fixed column order."""
    rows = orders.sales_csv_rows(order_sales)
    rows.write.mode("append").option("header", True).partitionBy("dataset_id").csv(datasets_root)


# ---- catalog --------------------------------------------------------------------------------------

def export_catalog_csv(run: Run, products: DataFrame) -> None:
    """Write one headed CSV folder for each owner in ``products``."""
    rows = catalog.export_rows(products).withColumn("owner", F.col("owner_id"))
    rows.write.mode("errorifexists").option("header", True).partitionBy("owner").csv(f"{run.root.rstrip('/')}/catalog_csv/{run.run_id}")


def save_catalog_import(run: Run, tables: Tables, mode: str = "upsert") -> DataFrame:
    """Import all catalog files; save the products and the report, and export the changed owners' catalogs."""
    report, products = catalog.import_catalog(tables.catalog_upload_rows, tables.upload_files, run.previous("products", tables.products), mode)
    report, products = run.save("catalog_reports", report), run.save("products", products)
    export_catalog_csv(run, products.join(report.where("created + updated > 0"), "owner_id", "left_semi"))
    return report


def save_catalog_changes(run: Run, tables: Tables) -> DataFrame:
    """Apply owners' edits; save the products and each edit's status, and export the changed owners' catalogs."""
    statuses, products = catalog.apply_catalog_changes(tables.catalog_changes, run.previous("products", tables.products))
    statuses, products = run.save("catalog_statuses", statuses), run.save("products", products)
    applied = tables.catalog_changes.join(statuses.where("status = 'applied'"), "seq", "left_semi")
    export_catalog_csv(run, products.join(applied, "owner_id", "left_semi"))
    return statuses


def save_vendor_catalog(run: Run, offers: DataFrame) -> dict[str, int]:
    """Save the master products and the stores' offers; returns how many of each are new."""
    masters = offers.select("master_name").distinct()
    counts = {}
    for name, fresh, key in (("masters", masters, ["master_name"]), ("offers", offers, ["owner_id", "master_name"])):
        before = run.previous(name, fresh.limit(0))
        counts[name] = fresh.join(before, key, "left_anti").count()
        run.save(name, before.join(fresh, key, "left_anti").unionByName(fresh))
    return counts


# ---- models and alerts --------------------------------------------------------------------------------

def save_models(run: Run, current: DataFrame, stores: DataFrame | None = None) -> DataFrame:
    """Train and save the forecast and anomaly models of all stores, or of the given ones; others' stay.

    Returns the series with models, read from what was saved.
    """
    rows = current if stores is None else current.join(stores, "store_id", "left_semi")
    trained = current.select("store_id").distinct() if stores is None else stores
    saved = []
    for name, fitted in (("forecast_models", models.fit_forecast_models(forecast_training_frame(rows))),
                         ("anomaly_models", models.fit_anomaly_models(anomaly_features(rows)))):
        saved.append(run.save(name, replace_stores(run.previous(name, fitted.limit(0)), fitted, trained)))
    return coverage(rows, *saved)


def save_alerts(run: Run, current: DataFrame, stored_alerts: DataFrame, detected_at: str, anomaly_models: DataFrame | None = None) -> DataFrame:
    """Detect anomalies and replace the alerts of every scanned store; other stores keep theirs.

    Returns the counts a store, taken from the saved alerts.
    """
    found, scanned = detection(current, anomaly_models)
    before = run.previous("alerts", stored_alerts)
    saved = run.save("alerts", replace_alerts(before, found, scanned.select("store_id"), detected_at))
    return detection_report(scanned, saved)


def save_upload_and_retrain(run: Run, upload_files: DataFrame, sales_upload_rows: DataFrame, stored_alerts: DataFrame,
                            since: str | None = None) -> DataFrame:
    """The whole upload run: merge, clear alerts, register, refresh layers and retrain the uploading stores.

    Only stores with an accepted new file change.  Returns ``lake.retrain_report``.
    """
    save_sales_uploads(run, upload_files, sales_upload_rows)
    current = run.spark.read.parquet(f"{run.root.rstrip('/')}/sales/{run.run_id}")
    alerts = run.previous("alerts", stored_alerts)
    report = run.save("upload_reports", lake.retrain_report(upload_files, sales_upload_rows, current, alerts, since))
    changed = report.where("files_accepted > 0").select("store_id")
    run.save("alerts", alerts.join(changed, "store_id", "left_anti"))
    accepted = lake.upload_report(upload_files, sales_upload_rows).where("status = 'accepted'")
    run.save("datasets", lake.dataset_registry(upload_files.join(accepted, "file_id", "left_semi"), sales_upload_rows))
    save_refreshed_layers(run, current, changed)
    save_models(run, current, changed)
    return report


# ---- search and chat ---------------------------------------------------------------------------------

def save_search_index(run: Run, texts: DataFrame, encoder=None) -> DataFrame:
    """Embed the records of every store in ``texts`` and replace those stores' part of the saved index."""
    index = text.build_sales_index(texts, encoder)
    return run.save("search_index", replace_stores(run.previous("search_index", index.limit(0)), index, texts.select("store_id").distinct()))


def save_chat_log_without(run: Run, messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Save the chat log without whole sessions (store_id, session_id); returns the removed messages a session."""
    counts, left = chat.delete_chat_sessions(run.previous("chat_messages", messages), sessions)
    run.save("chat_messages", left)
    return counts
