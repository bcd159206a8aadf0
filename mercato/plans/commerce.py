"""Catalog and order jobs over the stored tables.

Each function takes a session and the root folder of the tables and returns a
lazy DataFrame.  Jobs that also persist results (next snapshots, exports)
live in ``mercato.plans.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import catalog, orders
from mercato.plans.sales import accepted_clean_rows, sales_of
from mercato.sources.tables import Tables


def lifecycle_of(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, root)
    return orders.order_lifecycle(t.order_requests, t.order_decisions, t.products, t.upload_files)


# ---- catalog -----------------------------------------------------------------------

def resolve_catalog_columns(spark: SparkSession, root: str) -> DataFrame:
    return catalog.resolve_catalog_columns(Tables(spark, root).upload_files)


def parse_catalog_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.parse_catalog_rows(t.catalog_upload_rows, t.upload_files)


def import_catalog_upload(spark: SparkSession, root: str, mode: str = "upsert") -> DataFrame:
    t = Tables(spark, root)
    report, _ = catalog.import_catalog(t.catalog_upload_rows, t.upload_files, t.products, mode)
    return report.drop("errors")


def apply_catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    statuses, _ = catalog.apply_catalog_changes(t.catalog_changes, t.products)
    return statuses


def adjust_stock(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.adjust_stock(t.stock_adjustments, t.products)


def search_catalog(spark: SparkSession, root: str, pattern: str | None = None, category: str | None = None,
                   owner: str | None = None, page: int = 1, limit: int = 20) -> DataFrame:
    return catalog.search_catalog(Tables(spark, root).products, pattern, category, owner, page, limit)


def catalog_categories(spark: SparkSession, root: str) -> DataFrame:
    return catalog.catalog_categories(Tables(spark, root).products)


def inventory_status(spark: SparkSession, root: str, threshold: int = 20) -> DataFrame:
    return catalog.inventory_status(Tables(spark, root).products, threshold)


def export_catalog_csv(spark: SparkSession, root: str) -> DataFrame:
    return catalog.export_rows(Tables(spark, root).products)


# ---- orders ---------------------------------------------------------------------------

def price_orders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.price_orders(t.order_requests, t.products)


def allocate_stock(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.allocate_stock(t.order_requests, t.products)


def resolve_orders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.resolve_orders(t.order_requests, t.order_decisions, t.products, t.upload_files)


def restore_stock(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.restore_stock(t.order_requests, t.order_decisions, t.products, t.upload_files)


def order_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    outcomes, _ = lifecycle_of(spark, root)
    return outcomes.select(*orders.LIFECYCLE_COLUMNS)


def order_sales_of(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    outcomes, final_stock = lifecycle_of(spark, root)
    return orders.orders_to_sales(outcomes, final_stock, t.products, t.upload_files)


def orders_to_sales(spark: SparkSession, root: str) -> DataFrame:
    return order_sales_of(spark, root).drop("decided_seq")


def sales_ledger(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    outcomes, stock = lifecycle_of(spark, root)
    booked = orders.orders_to_sales(outcomes, stock, t.products, t.upload_files)
    return orders.sales_ledger(accepted_clean_rows(t.upload_files, t.sales_upload_rows), booked, outcomes)


def increment_sales(spark: SparkSession, root: str) -> DataFrame:
    return orders.increment_sales(sales_of(spark, root), order_sales_of(spark, root))


def inject_external_orders(spark: SparkSession, root: str) -> DataFrame:
    outcomes, _ = lifecycle_of(spark, root)
    return orders.inject_external(sales_of(spark, root), outcomes)


def append_sales_csv(spark: SparkSession, root: str) -> DataFrame:
    return orders.sales_csv_rows(order_sales_of(spark, root))


def pending_orders(spark: SparkSession, root: str) -> DataFrame:
    return orders.pending_orders(lifecycle_of(spark, root)[0])


def order_history(spark: SparkSession, root: str, page: int = 1, limit: int = 50) -> DataFrame:
    return orders.order_history(lifecycle_of(spark, root)[0], page, limit)


def buyer_order_history(spark: SparkSession, root: str, page: int = 1, limit: int = 20) -> DataFrame:
    return orders.buyer_order_history(lifecycle_of(spark, root)[0], page, limit)


def buyer_recent_orders(spark: SparkSession, root: str) -> DataFrame:
    return orders.buyer_recent_orders(lifecycle_of(spark, root)[0], Tables(spark, root).order_requests)


def recent_activity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.recent_activity(sales_of(spark, root), orders.placed_orders(t.order_requests, t.products), t.products)


def basket_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.basket_totals(t.order_requests, t.products)


def normalize_orders(spark: SparkSession, root: str) -> DataFrame:
    outcomes, _ = lifecycle_of(spark, root)
    return orders.normalize_orders(outcomes.where(F.col("owner_id").isNotNull()), Tables(spark, root).order_requests)


def stream_daily_sales_batch(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the daily-sales stream: every injected order added once to current sales."""
    t = Tables(spark, root)
    outcomes, final_stock = lifecycle_of(spark, root)
    sales = sales_of(spark, root)
    own = orders.orders_to_sales(outcomes, final_stock, t.products, t.upload_files)
    return orders.daily_sales_after_orders(sales, own, outcomes)


def inventory_ledger(spark: SparkSession, root: str) -> DataFrame:
    from mercato.operators import ledger
    t = Tables(spark, root)
    return ledger.inventory_ledger(t.catalog_changes, t.stock_adjustments, t.order_requests, t.order_decisions,
                                   t.products, t.upload_files)


# ---- reference SQL (DuckDB) over the same tables ----------------------------------------

PRICE_ORDERS_SQL = """
SELECT r.seq, r.order_id,
  CASE WHEN p.product_id IS NULL THEN 'unknown_product' WHEN r.quantity < 1 THEN 'bad_quantity' END AS reject_reason,
  p.owner_id, p.store_name, p.product_name, p.category, p.price AS price_per_unit,
  CASE WHEN p.product_id IS NOT NULL AND r.quantity >= 1 THEN CAST(p.price * r.quantity AS DECIMAL(38,2)) END
    AS total_price
FROM order_requests r LEFT JOIN products p USING (product_id)
"""

CATALOG_CATEGORIES_SQL = "SELECT DISTINCT category FROM products"

INVENTORY_STATUS_SQL = """
SELECT product_id, owner_id, product_name, stock, stock < 20 AS low,
  CASE WHEN stock = 0 THEN 'out' WHEN stock < 10 THEN 'low' ELSE 'ok' END AS band
FROM products
"""

ALLOCATE_STOCK_SQL = """
WITH RECURSIVE firsts AS (
  SELECT order_id, min(seq) AS first_seq FROM order_requests GROUP BY order_id
), cands AS (
  SELECT r.seq, r.product_id, r.quantity, p.stock AS stock0,
         row_number() OVER (PARTITION BY r.product_id ORDER BY r.seq) AS k
  FROM order_requests r JOIN products p USING (product_id) JOIN firsts f ON f.order_id = r.order_id AND f.first_seq = r.seq
  WHERE r.quantity >= 1
), walk AS (
  SELECT product_id, k, seq, stock0 >= quantity AS accepted,
         CASE WHEN stock0 >= quantity THEN stock0 - quantity ELSE stock0 END AS stock_after
  FROM cands WHERE k = 1
  UNION ALL
  SELECT c.product_id, c.k, c.seq, w.stock_after >= c.quantity,
         CASE WHEN w.stock_after >= c.quantity THEN w.stock_after - c.quantity ELSE w.stock_after END
  FROM walk w JOIN cands c ON c.product_id = w.product_id AND c.k = w.k + 1
)
SELECT seq, product_id, accepted, CAST(stock_after AS BIGINT) AS stock_after FROM walk
"""

ADJUST_STOCK_SQL = """
WITH RECURSIVE targets AS (
  SELECT owner_id, lower(product_name) AS key, min(product_id) AS product_id FROM products GROUP BY ALL
), adj AS (
  SELECT t.product_id, a.seq, a.change,
         row_number() OVER (PARTITION BY t.product_id ORDER BY a.seq) AS k
  FROM stock_adjustments a
  JOIN targets t ON t.owner_id = a.owner_id
   AND t.key = lower(regexp_replace(a.product_name, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'))
), walk AS (
  SELECT a.product_id, a.k, greatest(0, p.stock + a.change) AS stock FROM adj a JOIN products p USING (product_id)
  WHERE a.k = 1
  UNION ALL
  SELECT a.product_id, a.k, greatest(0, w.stock + a.change) FROM walk w JOIN adj a ON a.product_id = w.product_id
   AND a.k = w.k + 1
)
SELECT w.product_id, p.owner_id, CAST(w.stock AS BIGINT) AS stock, CAST(w.k AS BIGINT) AS adjustments_applied
FROM walk w JOIN products p USING (product_id)
WHERE w.k = (SELECT max(k) FROM adj x WHERE x.product_id = w.product_id)
"""

RESOLVE_CATALOG_COLUMNS_SQL = """
WITH pos AS (
  SELECT file_id, CAST(p.i AS INT) AS position,
         regexp_replace(string_split(header, ',')[p.i], '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS header_name
  FROM upload_files CROSS JOIN LATERAL (SELECT unnest(range(1, len(string_split(header, ',')) + 1)) AS i) p
  WHERE kind = 'catalog'
), mapped AS (
  SELECT *, CASE
    WHEN lower(header_name) IN ('product_name', 'name', 'product', 'product name', 'item', 'item name') THEN 'product_name'
    WHEN lower(header_name) IN ('price', 'unit price', 'selling price', 'mrp', 'rate') THEN 'price'
    WHEN lower(header_name) IN ('category', 'cat', 'type') THEN 'category'
    WHEN lower(header_name) IN ('cost', 'cogs', 'unit cost', 'purchase price') THEN 'cost'
    WHEN lower(header_name) IN ('stock', 'qty', 'quantity', 'inventory', 'stock quantity') THEN 'stock'
    WHEN lower(header_name) IN ('description', 'desc', 'details') THEN 'description'
    WHEN lower(header_name) IN ('image_url', 'image', 'img', 'photo', 'img url') THEN 'image_url'
  END AS f FROM pos
), firsts AS (
  SELECT *, CASE WHEN f IS NOT NULL AND row_number() OVER (PARTITION BY file_id, f ORDER BY position) = 1 THEN f END
         AS field
  FROM mapped
)
SELECT file_id, position, header_name, field,
       bool_or(field = 'product_name') OVER (PARTITION BY file_id) AND bool_or(field = 'price') OVER (PARTITION BY file_id)
         AS usable
FROM firsts
"""
