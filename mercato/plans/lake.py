"""Lake, registry and vendor jobs over the stored tables.

The query functions return DataFrames; ``mercato.plans.jobs`` holds the
writers that put their results into the raw, staged and curated layers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.calendar import with_calendar
from mercato.operators import orders, quality, vendor
from mercato.plans.sales import CLEAN_SALES_ROWS_SQL, DEFAULT_AS_OF, SALES_LINES_CTES, alerts_of, sales_of
from mercato.sources.tables import Tables


def upload_report(upload_files: DataFrame, sales_upload_rows: DataFrame) -> DataFrame:
    """Per sales file: accepted or rejected, and the cleaning counters of accepted files."""
    j = quality.file_checks(upload_files, quality.sales_lines(upload_files, sales_upload_rows))
    acc = F.col("accepted")
    return j.select("file_id", F.col("owner_id").alias("store_id"),
                    F.when(acc, "accepted").otherwise("rejected").alias("status"),
                    F.col("rows").cast("long").alias("rows_before"),
                    *[F.when(acc, F.col(c)).cast("long").alias(c) for c in ("rows_after", "nulls_imputed",
                                                                            "invalid_rows_dropped")])


def retrain_report(upload_files: DataFrame, sales_upload_rows: DataFrame, current: DataFrame, stored_alerts: DataFrame,
                   since: str | None = None) -> DataFrame:
    """What an upload run changes for each store with a sales file uploaded at or after ``since`` (default: any).

    ``current`` is the sales table after the run.  A store with an accepted
    file loses its stored alerts and gets models for its series of two rows
    or more; one whose files were all rejected keeps everything.
    """
    new = upload_files.where("kind = 'sales'")
    if since is not None:
        new = new.where(F.col("uploaded_at") >= F.lit(since).cast("timestamp"))
    status = upload_report(upload_files, sales_upload_rows).join(new, "file_id", "left_semi")
    files = status.groupBy("store_id").agg(F.count_if(F.col("status") == "accepted").alias("files_accepted"),
                                           F.count_if(F.col("status") == "rejected").alias("files_rejected"))
    series = current.groupBy("store_id", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    held = series.groupBy("store_id").agg(F.sum("_n").alias("sales_rows"), F.count_if(F.col("_n") >= 2).alias("_series"))
    alerts = stored_alerts.groupBy("store_id").agg(F.count(F.lit(1)).alias("_alerts"))
    joined = files.join(held, "store_id", "left").join(alerts, "store_id", "left").fillna(0)
    changed = F.col("files_accepted") > 0
    return joined.select("store_id", "files_accepted", "files_rejected", "sales_rows",
                         F.when(changed, F.col("_alerts")).otherwise(0).alias("alerts_cleared"),
                         F.when(changed, F.col("_series")).otherwise(0).alias("series_trained"))


def upload_and_retrain(spark: SparkSession, root: str, since: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return retrain_report(t.upload_files, t.sales_upload_rows, sales_of(spark, root), t.alert_history, since)


def load_sales_upload(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return upload_report(t.upload_files, t.sales_upload_rows)


def staged_rows(upload_files: DataFrame, sales_upload_rows: DataFrame) -> DataFrame:
    """The lake job's staged layer: light cleaning plus calendar flags (Sundays not holidays)."""
    light = quality.clean_sales_light(upload_files, sales_upload_rows)
    return with_calendar(light, "date", sundays=False)


def run_sales_etl(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return staged_rows(t.upload_files, t.sales_upload_rows)


def dataset_registry(upload_files: DataFrame, sales_upload_rows: DataFrame) -> DataFrame:
    """One entry per owner and sales file path, from its latest upload."""
    files = upload_files.where(F.col("kind") == "sales")
    counts = (sales_upload_rows.select("file_id", "line_no").distinct().groupBy("file_id")
              .agg(F.count(F.lit(1)).alias("row_count")))
    latest = files.groupBy("owner_id", "file_path").agg(
        F.max_by(F.struct("file_id", "dataset_name"), F.struct("uploaded_at", "file_id")).alias("l"),
        F.min("uploaded_at").alias("registered_at"), F.max("uploaded_at").alias("last_updated"))
    return (latest.select("owner_id", "file_path", F.col("l.file_id").alias("dataset_id"),
                          F.col("l.dataset_name").alias("dataset_name"), "registered_at", "last_updated")
            .join(counts.withColumnRenamed("file_id", "dataset_id"), "dataset_id", "left")
            .select("owner_id", "file_path", "dataset_id", "dataset_name",
                    F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"), "registered_at",
                    "last_updated"))


def register_datasets(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dataset_registry(t.upload_files, t.sales_upload_rows)


def unregistered_files(storage: DataFrame, registry: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Sales CSV paths in storage that the registry lacks, with their row counts (0 if unreadable).

    ``storage``: owner_id, file_path of every CSV found; catalog exports
    named ``products.csv`` are skipped.  ``line_counts``: owner_id, file_path
    and row_count; two owners may use the same path.
    """
    found = storage.where(~F.col("file_path").endswith("/products.csv"))
    new = found.join(registry.select("owner_id", "file_path"), ["owner_id", "file_path"], "left_anti")
    return (new.join(line_counts, ["owner_id", "file_path"], "left")
            .select("owner_id", "file_path", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))


def discover_datasets(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Paths uploaded after ``as_of`` that a registry built before it does not list yet."""
    t = Tables(spark, root)
    cut = F.lit(as_of).cast("timestamp")
    files = t.upload_files.where(F.col("kind") == "sales")
    registry = dataset_registry(files.where(F.col("uploaded_at") < cut), t.sales_upload_rows)
    storage = files.select("owner_id", "file_path").distinct()
    per_path = (files.groupBy("owner_id", "file_path")
                .agg(F.max_by("file_id", F.struct("uploaded_at", "file_id")).alias("file_id")))
    counts = (t.sales_upload_rows.select("file_id", "line_no").distinct().groupBy("file_id")
              .agg(F.count(F.lit(1)).alias("row_count")))
    line_counts = per_path.join(counts, "file_id", "left").select("owner_id", "file_path", "row_count")
    return unregistered_files(storage, registry, line_counts)


def purge_counts(sales: DataFrame, stored_alerts: DataFrame, stores: DataFrame, confirm: bool) -> DataFrame:
    """Rows each given store holds in sales and alerts (what a confirmed purge removes)."""
    if not confirm:
        return stores.select("store_id", F.lit(0).cast("long").alias("sales_rows_removed"),
                             F.lit(0).cast("long").alias("alerts_removed")).limit(0)
    s = sales.groupBy("store_id").agg(F.count(F.lit(1)).alias("sales_rows_removed"))
    a = stored_alerts.groupBy("store_id").agg(F.count(F.lit(1)).alias("alerts_removed"))
    return (stores.distinct().join(s, "store_id", "left").join(a, "store_id", "left")
            .select("store_id", F.coalesce("sales_rows_removed", F.lit(0)).cast("long").alias("sales_rows_removed"),
                    F.coalesce("alerts_removed", F.lit(0)).cast("long").alias("alerts_removed")))


def purge_store(spark: SparkSession, root: str, stores: list[str] | None = None, confirm: bool = True) -> DataFrame:
    """Purge counts for the given stores (default: every store holding sales or alerts)."""
    sales, al = sales_of(spark, root), alerts_of(spark, root)
    if stores is None:
        wanted = sales.select("store_id").unionByName(al.select("store_id")).distinct()
    else:
        wanted = spark.createDataFrame([(s,) for s in stores], "store_id string")
    return purge_counts(sales, al, wanted, confirm)


# ---- vendor catalog ------------------------------------------------------------------------

def _clean_and_files(spark: SparkSession, root: str):
    t = Tables(spark, root)
    clean = quality.clean_sales_rows(t.upload_files, t.sales_upload_rows)
    files = quality.sales_files(t.upload_files)
    return clean, files


def derive_unit_economics(spark: SparkSession, root: str) -> DataFrame:
    clean, _ = _clean_and_files(spark, root)
    return vendor.derive_unit_economics(clean)


def snapshots_of(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    clean, files = _clean_and_files(spark, root)
    return vendor.catalog_snapshot(clean, files), files


def catalog_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return snapshots_of(spark, root)[0]


def sync_vendor_catalog(spark: SparkSession, root: str) -> DataFrame:
    snap, files = snapshots_of(spark, root)
    return vendor.sync_vendor_catalog(snap, files)


def vendor_offers(spark: SparkSession, root: str) -> DataFrame:
    return vendor.vendor_offers(sync_vendor_catalog(spark, root))


def vendor_orders_to_sales(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    alloc = orders.allocate_stock(t.order_requests, t.products)
    return vendor.vendor_orders_to_sales(alloc, t.order_requests, t.products)


# ---- reference SQL (DuckDB) over the same tables ----------------------------------------

LOAD_SALES_UPLOAD_SQL = SALES_LINES_CTES + r""",
counters AS (
  SELECT f.file_id, f.owner_id,
    count(p.line_no) AS rows_before,
    count(p.line_no) FILTER (WHERE p.d IS NOT NULL AND NOT p.blank_product_id AND NOT p.blank_product_name) AS rows_after,
    count(p.line_no) FILTER (WHERE p.d IS NOT NULL AND (p.blank_product_id OR p.blank_product_name)) AS invalid_rows_dropped,
    CAST(coalesce(sum(CASE WHEN p.d IS NOT NULL AND NOT p.blank_product_id AND NOT p.blank_product_name THEN
      CAST(p.has_quantity_sold AND p.n_quantity_sold IS NULL AS INT) + CAST(p.has_revenue AND p.n_revenue IS NULL AS INT)
      + CAST(p.has_cost AND p.n_cost IS NULL AS INT) + CAST(p.has_stock_level AND p.n_stock_level IS NULL AS INT)
      ELSE 0 END), 0) AS BIGINT) AS nulls_imputed
  FROM files f LEFT JOIN p USING (file_id)
  GROUP BY f.file_id, f.owner_id
)
SELECT c.file_id, c.owner_id AS store_id,
  CASE WHEN a.file_id IS NOT NULL THEN 'accepted' ELSE 'rejected' END AS status,
  c.rows_before,
  CASE WHEN a.file_id IS NOT NULL THEN c.rows_after END AS rows_after,
  CASE WHEN a.file_id IS NOT NULL THEN c.nulls_imputed END AS nulls_imputed,
  CASE WHEN a.file_id IS NOT NULL THEN c.invalid_rows_dropped END AS invalid_rows_dropped
FROM counters c LEFT JOIN acc a USING (file_id)
"""

REGISTER_DATASETS_SQL = """
WITH files AS (SELECT * FROM upload_files WHERE kind = 'sales'),
counts AS (SELECT file_id, count(DISTINCT line_no) AS row_count FROM sales_upload_rows GROUP BY file_id),
latest AS (
  SELECT owner_id, file_path, arg_max(file_id, (uploaded_at, file_id)) AS dataset_id,
         arg_max(dataset_name, (uploaded_at, file_id)) AS dataset_name,
         min(uploaded_at) AS registered_at, max(uploaded_at) AS last_updated
  FROM files GROUP BY owner_id, file_path)
SELECT l.owner_id, l.file_path, l.dataset_id, l.dataset_name, CAST(coalesce(c.row_count, 0) AS BIGINT) AS row_count,
       l.registered_at, l.last_updated
FROM latest l LEFT JOIN counts c ON c.file_id = l.dataset_id
"""

RUN_SALES_ETL_SQL = SALES_LINES_CTES + r""",
light AS (
  SELECT file_id, line_no, owner_id AS store_id,
    CASE WHEN regexp_full_match(s_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(s_date AS DATE) END AS date,
    s_product_id AS product_id, s_product_name AS product_name,
    CASE WHEN blank_category THEN NULL ELSE s_category END AS category,
    CASE WHEN regexp_full_match(s_quantity_sold, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(s_quantity_sold AS DOUBLE) END AS quantity_sold,
    CASE WHEN regexp_full_match(s_revenue, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(s_revenue AS DOUBLE) END AS revenue,
    CASE WHEN regexp_full_match(s_cost, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(s_cost AS DOUBLE) END AS cost,
    CASE WHEN regexp_full_match(s_stock_level, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(s_stock_level AS DOUBLE) END AS stock_level
  FROM p WHERE NOT blank_product_id AND NOT blank_product_name)
SELECT *,
  CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INT) AS is_weekend,
  CAST(CASE WHEN date IN (DATE '2026-01-01', DATE '2026-10-24', DATE '2026-12-25') THEN 1 ELSE 0 END AS INT) AS is_holiday,
  CAST(CASE WHEN month(date) IN (12, 1, 2) THEN 0 WHEN month(date) BETWEEN 3 AND 6 THEN 1
            WHEN month(date) BETWEEN 7 AND 9 THEN 2 ELSE 3 END AS INT) AS season_encoded
FROM light WHERE date IS NOT NULL
"""

DERIVE_UNIT_ECONOMICS_SQL = r"""
WITH clean AS (""" + CLEAN_SALES_ROWS_SQL + r"""),
x AS (
  SELECT file_id, line_no, CAST(cost AS DOUBLE) AS c,
    CASE WHEN quantity_sold = 0 THEN 1.0 ELSE CAST(quantity_sold AS DOUBLE) END AS qty,
    coalesce(CAST(revenue AS DOUBLE), 0.0) / CASE WHEN quantity_sold = 0 THEN 1.0 ELSE CAST(quantity_sold AS DOUBLE) END
      AS unit_price
  FROM clean),
m AS (SELECT file_id, max(c) AS max_cost, max(unit_price) AS max_price FROM x GROUP BY file_id)
SELECT x.file_id, x.line_no, x.unit_price,
  CASE WHEN x.c IS NULL THEN NULL WHEN coalesce(m.max_cost < 1.2 * m.max_price, false) THEN x.c ELSE x.c / x.qty END
    AS unit_cost
FROM x JOIN m USING (file_id)
"""
