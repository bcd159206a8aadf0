"""Sales jobs: from raw upload lines to the merged sales table and its reports.

Every function here takes a session and the root folder of the stored tables
and returns a lazy DataFrame; nothing is collected.  ``build_current_sales`` is
the shared entry: strict validation picks the accepted files, lenient
cleaning fills and normalises their lines, and the last-wins merge collapses
them to one row per store, product and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.calendar import with_calendar
from mercato.operators import features, merge, metrics, quality
from mercato.session import stored
from mercato.sources.tables import Tables


def accepted_clean_rows(upload_files: DataFrame, sales_upload_rows: DataFrame) -> DataFrame:
    """Cleaned lines of the files that pass strict validation, with merge columns."""
    return quality.cleaned_files(upload_files, sales_upload_rows, only_accepted=True)


def build_current_sales(upload_files: DataFrame, sales_upload_rows: DataFrame) -> DataFrame:
    return merge.merge_last_wins(accepted_clean_rows(upload_files, sales_upload_rows))


def sales_of(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return build_current_sales(t.upload_files, t.sales_upload_rows)


def alerts_of(spark: SparkSession, root: str) -> DataFrame:
    """Stored alerts, one row per store, product and day (copies collapse)."""
    return Tables(spark, root).alert_history.dropDuplicates(["store_id", "product_id", "date"])


# ---- queries over raw uploads -------------------------------------------------

def current_sales(spark: SparkSession, root: str) -> DataFrame:
    """The merged sales table after every accepted upload, one row per store, product and day."""
    return sales_of(spark, root)


def validate_sales_files(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.validate_sales_files(t.upload_files, t.sales_upload_rows)


def clean_sales_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.clean_sales_rows(t.upload_files, t.sales_upload_rows)


def cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.cleaning_report(t.upload_files, t.sales_upload_rows)


def sum_duplicate_sales(spark: SparkSession, root: str) -> DataFrame:
    """Merge mode where same-day repeats within a file add up before files replace keys."""
    t = Tables(spark, root)
    rows = accepted_clean_rows(t.upload_files, t.sales_upload_rows)
    return merge.merge_last_wins(merge.sum_within_file(rows))


DEFAULT_AS_OF = "2026-07-01T00:00:00Z"  # an instant, independent of the session time zone


def upsert_sales(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Uploads at or after ``as_of`` merged onto the table built from earlier ones, with actions."""
    t = Tables(spark, root)
    cut = F.lit(as_of).cast("timestamp")
    rows = accepted_clean_rows(t.upload_files, t.sales_upload_rows)
    before = merge.merge_last_wins(rows.where(F.col("uploaded_at") < cut))
    new_rows = rows.where(F.col("uploaded_at") >= cut)
    _, touched = merge.upsert_with_actions(before, new_rows)
    return touched


# ---- calendar and series features ----------------------------------------------

def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return features.calendar_features(sales_of(spark, root))


def rolling_stats(spark: SparkSession, root: str) -> DataFrame:
    return features.rolling_stats(sales_of(spark, root))


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    return features.lag_features(sales_of(spark, root))


def anomaly_features(spark: SparkSession, root: str) -> DataFrame:
    return features.anomaly_features(sales_of(spark, root))


def forecast_frame(spark: SparkSession, root: str) -> DataFrame:
    return features.forecast_frame(sales_of(spark, root))


def future_calendar(spark: SparkSession, root: str, days: int = 14) -> DataFrame:
    return features.future_calendar(sales_of(spark, root), days)


def refresh_sales_layers(spark: SparkSession, root: str, stores: list[str] | None = None) -> DataFrame:
    """Sales rows of the given stores (default all) with calendar flags, as the refreshed layers hold them."""
    sales = sales_of(spark, root)
    if stores is not None:
        sales = sales.where(F.col("store_id").isin(*stores))
    return with_calendar(sales, "date", with_day_of_week=True)


# ---- dashboard metrics ------------------------------------------------------------

def sales_by_date(spark: SparkSession, root: str) -> DataFrame:
    return metrics.sales_by_date(sales_of(spark, root))


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    return metrics.sales_by_category(sales_of(spark, root))


def top_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return metrics.top_products(sales_of(spark, root), k)


def bottom_products(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return metrics.bottom_products(sales_of(spark, root), k)


def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.sales_summary(sales_of(spark, root))


def low_stock_history(spark: SparkSession, root: str, threshold: int = 20, n: int = 5) -> DataFrame:
    return metrics.low_stock_history(sales_of(spark, root), threshold, n)


def distinct_products(spark: SparkSession, root: str) -> DataFrame:
    return metrics.distinct_products(sales_of(spark, root))


def sales_page(spark: SparkSession, root: str, page: int = 1, limit: int = 50) -> DataFrame:
    return metrics.sales_page(sales_of(spark, root), page, limit)


def store_kpis(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return metrics.store_kpis(stored(sales_of(spark, root), "sales"), t.products, alerts_of(spark, root))


def approx_store_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    return metrics.approx_store_distinct_products(sales_of(spark, root))


def approx_quantity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return metrics.approx_quantity_quantiles(sales_of(spark, root))


def product_directory(spark: SparkSession, root: str) -> DataFrame:
    return metrics.product_directory(sales_of(spark, root), Tables(spark, root).products)


# ---- reference SQL (DuckDB) over the same tables -------------------------------------
# Each statement states a query's result independently of the Spark code; the
# tests run them on small tables and compare.

SALES_LINES_CTES = r"""
WITH files AS (
  SELECT file_id, owner_id, uploaded_at,
         list_transform(string_split(header, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS names
  FROM upload_files WHERE kind = 'sales'
),
raw AS (
  SELECT DISTINCT file_id, line_no, date, product_id, product_name, quantity_sold, revenue, store_id,
         category, cost, stock_level
  FROM sales_upload_rows
),
t AS (
  SELECT r.file_id, r.line_no, f.owner_id, f.uploaded_at, f.names,
    list_contains(f.names, 'category') AS has_category,
    list_contains(f.names, 'cost') AS has_cost,
    list_contains(f.names, 'stock_level') AS has_stock_level,
    list_contains(f.names, 'quantity_sold') AS has_quantity_sold,
    list_contains(f.names, 'revenue') AS has_revenue,
    CASE WHEN list_contains(f.names, 'date') THEN regexp_replace(r.date, '^\s+|\s+$', '', 'g') END AS s_date,
    CASE WHEN list_contains(f.names, 'product_id') THEN regexp_replace(r.product_id, '^\s+|\s+$', '', 'g') END AS s_product_id,
    CASE WHEN list_contains(f.names, 'product_name') THEN regexp_replace(r.product_name, '^\s+|\s+$', '', 'g') END AS s_product_name,
    CASE WHEN list_contains(f.names, 'store_id') THEN regexp_replace(r.store_id, '^\s+|\s+$', '', 'g') END AS s_store_id,
    CASE WHEN list_contains(f.names, 'category') THEN regexp_replace(r.category, '^\s+|\s+$', '', 'g') END AS s_category,
    CASE WHEN list_contains(f.names, 'quantity_sold') THEN regexp_replace(r.quantity_sold, '^\s+|\s+$', '', 'g') END AS s_quantity_sold,
    CASE WHEN list_contains(f.names, 'revenue') THEN regexp_replace(r.revenue, '^\s+|\s+$', '', 'g') END AS s_revenue,
    CASE WHEN list_contains(f.names, 'cost') THEN regexp_replace(r.cost, '^\s+|\s+$', '', 'g') END AS s_cost,
    CASE WHEN list_contains(f.names, 'stock_level') THEN regexp_replace(r.stock_level, '^\s+|\s+$', '', 'g') END AS s_stock_level
  FROM raw r JOIN files f USING (file_id)
),
b AS (
  SELECT *,
    coalesce(s_date IN ('', 'NA', 'N/A', 'null', 'NaN'), true) AS blank_date,
    coalesce(s_product_id IN ('', 'NA', 'N/A', 'null', 'NaN'), true) AS blank_product_id,
    coalesce(s_product_name IN ('', 'NA', 'N/A', 'null', 'NaN'), true) AS blank_product_name,
    coalesce(s_store_id IN ('', 'NA', 'N/A', 'null', 'NaN'), true) AS blank_store_id,
    coalesce(s_category IN ('', 'NA', 'N/A', 'null', 'NaN'), true) AS blank_category,
    coalesce(s_quantity_sold IN ('', 'NA', 'N/A', 'null', 'NaN'), true) AS blank_quantity_sold,
    coalesce(s_revenue IN ('', 'NA', 'N/A', 'null', 'NaN'), true) AS blank_revenue,
    coalesce(s_cost IN ('', 'NA', 'N/A', 'null', 'NaN'), true) AS blank_cost,
    coalesce(s_stock_level IN ('', 'NA', 'N/A', 'null', 'NaN'), true) AS blank_stock_level
  FROM t
),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(s_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN try_cast(printf('%04d-%02d-%02d', CAST(split_part(s_date, '-', 1) AS INT),
                              CAST(split_part(s_date, '-', 2) AS INT), CAST(split_part(s_date, '-', 3) AS INT)) AS DATE)
    END AS d,
    CASE WHEN regexp_full_match(s_quantity_sold, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(s_quantity_sold AS DECIMAL(38,10)) END AS n_quantity_sold,
    CASE WHEN regexp_full_match(s_revenue, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(s_revenue AS DECIMAL(38,10)) END AS n_revenue,
    CASE WHEN regexp_full_match(s_cost, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(s_cost AS DECIMAL(38,10)) END AS n_cost,
    CASE WHEN regexp_full_match(s_stock_level, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(s_stock_level AS DECIMAL(38,10)) END AS n_stock_level
  FROM b
),
chk AS (
  SELECT f.file_id,
    list_has_all(f.names, ['date', 'product_id', 'product_name', 'quantity_sold', 'revenue', 'store_id']) AS has_all,
    count(p.line_no) AS n_rows,
    count(p.line_no) FILTER (WHERE NOT p.blank_date) AS nb_date,
    count(p.line_no) FILTER (WHERE NOT p.blank_product_id) AS nb_product_id,
    count(p.line_no) FILTER (WHERE NOT p.blank_product_name) AS nb_product_name,
    count(p.line_no) FILTER (WHERE NOT p.blank_quantity_sold) AS nb_quantity_sold,
    count(p.line_no) FILTER (WHERE NOT p.blank_revenue) AS nb_revenue,
    count(p.line_no) FILTER (WHERE NOT p.blank_store_id) AS nb_store_id,
    count(p.line_no) FILTER (WHERE NOT p.blank_quantity_sold AND p.n_quantity_sold IS NULL) AS nn_q,
    count(p.line_no) FILTER (WHERE NOT p.blank_revenue AND p.n_revenue IS NULL) AS nn_r,
    count(p.line_no) FILTER (WHERE NOT p.blank_cost AND p.n_cost IS NULL) AS nn_c,
    count(p.line_no) FILTER (WHERE NOT p.blank_stock_level AND p.n_stock_level IS NULL) AS nn_s,
    count(p.line_no) FILTER (WHERE p.d IS NULL) AS bad_dates
  FROM files f LEFT JOIN p USING (file_id)
  GROUP BY f.file_id, f.names
),
acc AS (
  SELECT file_id FROM chk
  WHERE has_all AND nn_q = 0 AND nn_r = 0 AND nn_c = 0 AND nn_s = 0 AND bad_dates = 0
    AND (n_rows = 0 OR (nb_date > 0 AND nb_product_id > 0 AND nb_product_name > 0 AND nb_quantity_sold > 0
                        AND nb_revenue > 0 AND nb_store_id > 0))
)
"""

ACCEPTED_CLEAN_CTES = SALES_LINES_CTES + r""",
kept AS (
  SELECT * FROM p
  WHERE file_id IN (SELECT file_id FROM acc) AND d IS NOT NULL AND NOT blank_product_id AND NOT blank_product_name
),
lists AS (
  SELECT file_id,
    list_sort(list(n_quantity_sold) FILTER (WHERE n_quantity_sold IS NOT NULL)) AS lq,
    list_sort(list(n_revenue) FILTER (WHERE n_revenue IS NOT NULL)) AS lr,
    list_sort(list(n_cost) FILTER (WHERE n_cost IS NOT NULL)) AS lc,
    list_sort(list(n_stock_level) FILTER (WHERE n_stock_level IS NOT NULL)) AS ls
  FROM kept GROUP BY file_id
),
med AS (
  SELECT file_id,
    CASE WHEN len(lq) > 0 THEN (lq[(len(lq) + 1) // 2] + lq[len(lq) // 2 + 1]) * 0.5 END AS mq,
    CASE WHEN len(lr) > 0 THEN (lr[(len(lr) + 1) // 2] + lr[len(lr) // 2 + 1]) * 0.5 END AS mr,
    CASE WHEN len(lc) > 0 THEN (lc[(len(lc) + 1) // 2] + lc[len(lc) // 2 + 1]) * 0.5 END AS mc,
    CASE WHEN len(ls) > 0 THEN (ls[(len(ls) + 1) // 2] + ls[len(ls) // 2 + 1]) * 0.5 END AS ms
  FROM lists
),
clean AS (
  SELECT k.file_id, k.line_no, k.uploaded_at, k.owner_id AS store_id, k.s_product_id AS product_id, k.d AS date,
    k.s_product_name AS product_name,
    CASE WHEN k.blank_category THEN NULL ELSE k.s_category END AS category,
    CASE WHEN k.has_quantity_sold THEN CAST(trunc(coalesce(k.n_quantity_sold, m.mq)) AS BIGINT) END AS quantity_sold,
    CASE WHEN k.has_revenue THEN CAST(round(coalesce(k.n_revenue, m.mr), 2) AS DECIMAL(18,2)) END AS revenue,
    CASE WHEN k.has_cost THEN CAST(round(coalesce(k.n_cost, m.mc), 2) AS DECIMAL(18,2)) END AS cost,
    CASE WHEN k.has_stock_level THEN CAST(trunc(coalesce(k.n_stock_level, m.ms)) AS BIGINT) END AS stock_level,
    k.has_category, k.has_cost, k.has_stock_level
  FROM kept k JOIN med m USING (file_id)
)
"""

CURRENT_SALES_SQL = ACCEPTED_CLEAN_CTES + r"""
SELECT store_id, product_id, date,
  last(product_name ORDER BY uploaded_at, file_id, line_no) AS product_name,
  last(category ORDER BY uploaded_at, file_id, line_no) FILTER (WHERE has_category) AS category,
  last(quantity_sold ORDER BY uploaded_at, file_id, line_no) AS quantity_sold,
  last(revenue ORDER BY uploaded_at, file_id, line_no) AS revenue,
  last(cost ORDER BY uploaded_at, file_id, line_no) FILTER (WHERE has_cost) AS cost,
  last(stock_level ORDER BY uploaded_at, file_id, line_no) FILTER (WHERE has_stock_level) AS stock_level
FROM clean
GROUP BY store_id, product_id, date
"""


def over_current_sales(select_sql: str) -> str:
    """Wrap a SELECT over ``current_sales`` with the DuckDB statement of that table."""
    return f"WITH current_sales AS ({CURRENT_SALES_SQL})\n{select_sql}"


TOP_PRODUCTS_SQL = over_current_sales("""
, totals AS (
  SELECT store_id, product_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity_sold) AS BIGINT) AS units,
         arg_min(product_name, date) AS product_name
  FROM current_sales GROUP BY store_id, product_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY revenue DESC, product_id) AS INT) AS rank FROM totals
)
SELECT store_id, rank, product_id, product_name, revenue, units FROM ranked WHERE rank <= 10
""")

SALES_BY_CATEGORY_SQL = over_current_sales("""
, agg AS (
  SELECT store_id, CASE WHEN category IS NULL OR category = '' THEN 'Unknown' ELSE category END AS category,
         CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity_sold) AS BIGINT) AS units
  FROM current_sales GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY revenue DESC, category) AS INT) AS rank FROM agg
""")

SALES_SUMMARY_SQL = over_current_sales("""
SELECT store_id, min(date) AS first_date, max(date) AS last_date, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(quantity_sold) AS BIGINT) AS total_units, count(DISTINCT product_id) AS distinct_products
FROM current_sales GROUP BY store_id
""")

ROLLING_STATS_SQL = over_current_sales("""
SELECT store_id, product_id, date,
  avg(quantity_sold) OVER w AS rolling_mean,
  coalesce(stddev_samp(quantity_sold) OVER w, 0) AS rolling_std
FROM current_sales
WINDOW w AS (PARTITION BY store_id, product_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
""")

SALES_BY_DATE_SQL = over_current_sales("""
SELECT store_id, date, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity_sold) AS BIGINT) AS units
FROM current_sales GROUP BY store_id, date
""")

DISTINCT_PRODUCTS_SQL = over_current_sales("""
SELECT DISTINCT store_id, product_id FROM current_sales
""")

BOTTOM_PRODUCTS_SQL = over_current_sales("""
, totals AS (
  SELECT store_id, product_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity_sold) AS BIGINT) AS units,
         arg_min(product_name, date) AS product_name
  FROM current_sales GROUP BY store_id, product_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY revenue, product_id) AS INT) AS rank FROM totals
)
SELECT store_id, rank, product_id, product_name, revenue, units FROM ranked WHERE rank <= 5
""")

LOW_STOCK_HISTORY_SQL = over_current_sales("""
, firsts AS (
  SELECT store_id, product_id, arg_min(date, date) AS date, arg_min(product_name, date) AS product_name,
         arg_min(stock_level, date) AS stock_level, arg_min(quantity_sold, date) AS quantity_sold
  FROM current_sales WHERE stock_level < 20 GROUP BY store_id, product_id
)
SELECT store_id, product_id, date, product_name, stock_level, quantity_sold FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY product_id) AS rn FROM firsts) WHERE rn <= 5
""")

SALES_PAGE_SQL = over_current_sales("""
SELECT store_id, position, date, product_id, product_name, category, quantity_sold, revenue, cost, stock_level,
       total_rows
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY date DESC, product_id) AS BIGINT) AS position,
         count(*) OVER (PARTITION BY store_id) AS total_rows
  FROM current_sales)
WHERE position <= 50
""")

CALENDAR_FEATURES_SQL = over_current_sales("""
SELECT store_id, product_id, date,
  CAST(isodow(date) - 1 AS INT) AS day_of_week,
  CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INT) AS is_weekend,
  CAST(CASE WHEN date IN (DATE '2026-01-01', DATE '2026-10-24', DATE '2026-12-25') OR isodow(date) = 7
       THEN 1 ELSE 0 END AS INT) AS is_holiday,
  CAST(CASE WHEN month(date) IN (12, 1, 2) THEN 0 WHEN month(date) BETWEEN 3 AND 6 THEN 1
            WHEN month(date) BETWEEN 7 AND 9 THEN 2 ELSE 3 END AS INT) AS season_encoded
FROM current_sales
""")

LAG_FEATURES_SQL = over_current_sales("""
SELECT store_id, product_id, date,
  CAST(coalesce(lag(quantity_sold, 1) OVER w, 0) AS BIGINT) AS lag_1,
  CAST(coalesce(lag(quantity_sold, 7) OVER w, 0) AS BIGINT) AS lag_7
FROM current_sales
WINDOW w AS (PARTITION BY store_id, product_id ORDER BY date)
""")

STORE_KPIS_SQL = over_current_sales("""
, stores AS (SELECT store_id FROM current_sales UNION SELECT owner_id FROM products),
totals AS (
  SELECT store_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue, CAST(sum(quantity_sold) AS BIGINT) AS total_units,
         count(*) AS record_count, count(DISTINCT product_id) AS distinct_products
  FROM current_sales GROUP BY store_id),
cats AS (
  SELECT store_id, CASE WHEN category IS NULL OR category = '' THEN 'Unknown' ELSE category END AS category,
         sum(revenue) AS rev
  FROM current_sales GROUP BY ALL),
top AS (
  SELECT store_id, category AS top_category FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY rev DESC, category) AS rn FROM cats) WHERE rn = 1),
cat_size AS (SELECT owner_id AS store_id, count(*) AS catalog_size FROM products GROUP BY owner_id),
open_alerts AS (
  SELECT store_id, count(*) AS open_alerts FROM (SELECT DISTINCT * FROM alert_history) WHERE NOT acknowledged
  GROUP BY store_id)
SELECT s.store_id, coalesce(total_revenue, 0) AS total_revenue, coalesce(total_units, 0) AS total_units,
       coalesce(record_count, 0) AS record_count, coalesce(record_count, 0) AS order_count,
       coalesce(distinct_products, 0) AS distinct_products, coalesce(catalog_size, 0) AS catalog_size,
       coalesce(open_alerts, 0) AS open_alerts, coalesce(top_category, 'N/A') AS top_category
FROM stores s LEFT JOIN totals USING (store_id) LEFT JOIN top USING (store_id) LEFT JOIN cat_size USING (store_id)
LEFT JOIN open_alerts USING (store_id)
""")

VALIDATE_SALES_FILES_SQL = SALES_LINES_CTES + r""",
missing AS (
  SELECT file_id, 'missing_column' AS check_name, c AS column_name, CAST(1 AS BIGINT) AS bad_count
  FROM (SELECT file_id, unnest(list_filter(['date', 'product_id', 'product_name', 'quantity_sold', 'revenue',
                                            'store_id'], lambda c: NOT list_contains(names, c))) AS c FROM files)
),
other AS (
  SELECT file_id, 'empty_column' AS check_name, 'date' AS column_name, CASE WHEN n_rows > 0 AND nb_date = 0 THEN n_rows ELSE 0 END AS bad_count FROM chk WHERE has_all
  UNION ALL SELECT file_id, 'empty_column', 'product_id', CASE WHEN n_rows > 0 AND nb_product_id = 0 THEN n_rows ELSE 0 END FROM chk WHERE has_all
  UNION ALL SELECT file_id, 'empty_column', 'product_name', CASE WHEN n_rows > 0 AND nb_product_name = 0 THEN n_rows ELSE 0 END FROM chk WHERE has_all
  UNION ALL SELECT file_id, 'empty_column', 'quantity_sold', CASE WHEN n_rows > 0 AND nb_quantity_sold = 0 THEN n_rows ELSE 0 END FROM chk WHERE has_all
  UNION ALL SELECT file_id, 'empty_column', 'revenue', CASE WHEN n_rows > 0 AND nb_revenue = 0 THEN n_rows ELSE 0 END FROM chk WHERE has_all
  UNION ALL SELECT file_id, 'empty_column', 'store_id', CASE WHEN n_rows > 0 AND nb_store_id = 0 THEN n_rows ELSE 0 END FROM chk WHERE has_all
  UNION ALL SELECT file_id, 'non_numeric', 'quantity_sold', nn_q FROM chk WHERE has_all
  UNION ALL SELECT file_id, 'non_numeric', 'revenue', nn_r FROM chk WHERE has_all
  UNION ALL SELECT file_id, 'non_numeric', 'cost', nn_c FROM chk WHERE has_all
  UNION ALL SELECT file_id, 'non_numeric', 'stock_level', nn_s FROM chk WHERE has_all
  UNION ALL SELECT file_id, 'bad_date', 'date', bad_dates FROM chk WHERE has_all
)
SELECT * FROM missing
UNION ALL SELECT file_id, check_name, column_name, CAST(bad_count AS BIGINT) FROM other WHERE bad_count > 0
"""

CLEANING_REPORT_SQL = SALES_LINES_CTES + r"""
SELECT f.file_id,
  count(p.line_no) AS rows_before,
  count(p.line_no) FILTER (WHERE p.d IS NULL) AS invalid_dates_dropped,
  count(p.line_no) FILTER (WHERE p.d IS NOT NULL AND (p.blank_product_id OR p.blank_product_name)) AS invalid_rows_dropped,
  CAST(coalesce(sum(CASE WHEN p.d IS NOT NULL AND NOT p.blank_product_id AND NOT p.blank_product_name THEN
    CAST(p.has_quantity_sold AND p.n_quantity_sold IS NULL AS INT) + CAST(p.has_revenue AND p.n_revenue IS NULL AS INT)
    + CAST(p.has_cost AND p.n_cost IS NULL AS INT) + CAST(p.has_stock_level AND p.n_stock_level IS NULL AS INT)
    ELSE 0 END), 0) AS BIGINT) AS nulls_imputed,
  CAST(0 AS BIGINT) AS duplicates_removed,
  count(p.line_no) FILTER (WHERE p.d IS NOT NULL AND NOT p.blank_product_id AND NOT p.blank_product_name) AS rows_after
FROM files f LEFT JOIN p USING (file_id)
GROUP BY f.file_id
"""

FORECAST_FRAME_SQL = over_current_sales("""
SELECT store_id, product_id, date AS ds, CASE WHEN quantity_sold < 0 THEN 0.0 ELSE CAST(quantity_sold AS DOUBLE) END AS y,
  CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INT) AS is_weekend,
  CAST(CASE WHEN date IN (DATE '2026-01-01', DATE '2026-10-24', DATE '2026-12-25') OR isodow(date) = 7
       THEN 1 ELSE 0 END AS INT) AS is_holiday,
  CAST(CASE WHEN month(date) IN (12, 1, 2) THEN 0 WHEN month(date) BETWEEN 3 AND 6 THEN 1
            WHEN month(date) BETWEEN 7 AND 9 THEN 2 ELSE 3 END AS INT) AS season_encoded
FROM current_sales
""")

SUM_DUPLICATE_SALES_SQL = ACCEPTED_CLEAN_CTES + r""",
per_file AS (
  SELECT file_id, uploaded_at, store_id, product_id, date, has_category, has_cost, has_stock_level,
    max(line_no) AS line_no, sum(quantity_sold) AS quantity_sold, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
    arg_max_null(product_name, line_no) AS product_name, arg_max_null(category, line_no) AS category,
    arg_max_null(cost, line_no) AS cost, arg_max_null(stock_level, line_no) AS stock_level
  FROM clean GROUP BY ALL
)
SELECT store_id, product_id, date,
  last(product_name ORDER BY uploaded_at, file_id, line_no) AS product_name,
  last(category ORDER BY uploaded_at, file_id, line_no) FILTER (WHERE has_category) AS category,
  last(quantity_sold ORDER BY uploaded_at, file_id, line_no) AS quantity_sold,
  last(revenue ORDER BY uploaded_at, file_id, line_no) AS revenue,
  last(cost ORDER BY uploaded_at, file_id, line_no) FILTER (WHERE has_cost) AS cost,
  last(stock_level ORDER BY uploaded_at, file_id, line_no) FILTER (WHERE has_stock_level) AS stock_level
FROM per_file
GROUP BY store_id, product_id, date
"""

PRODUCT_DIRECTORY_SQL = over_current_sales("""
, counts AS (
  SELECT store_id, product_id, count(*) AS sales_rows, arg_min(product_name, date) AS sales_name
  FROM current_sales GROUP BY store_id, product_id),
cat AS (SELECT owner_id AS store_id, product_id, product_name FROM products),
cands AS (
  SELECT c.store_id, c.product_name, c.product_id, 'catalog' AS source, CAST(coalesce(n.sales_rows, 0) AS BIGINT) AS sales_rows
  FROM cat c LEFT JOIN counts n USING (store_id, product_id)
  UNION ALL
  SELECT n.store_id, n.sales_name, n.product_id, 'sales', n.sales_rows
  FROM counts n WHERE NOT EXISTS (SELECT 1 FROM cat c WHERE c.store_id = n.store_id AND c.product_id = n.product_id))
SELECT store_id, product_name, product_id, source, sales_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id, product_name
                               ORDER BY sales_rows DESC, CASE WHEN source = 'catalog' THEN 0 ELSE 1 END, product_id) AS rn
  FROM cands) WHERE rn = 1
""")

_BEFORE_CUTOFF_SQL = CURRENT_SALES_SQL.replace(
    "FROM upload_files WHERE kind = 'sales'",
    "FROM upload_files WHERE kind = 'sales' AND uploaded_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'")

UPSERT_SALES_SQL = f"""
WITH before AS ({_BEFORE_CUTOFF_SQL}),
after AS ({CURRENT_SALES_SQL}),
touched AS ({ACCEPTED_CLEAN_CTES}
  SELECT DISTINCT store_id, product_id, date FROM clean WHERE uploaded_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00')
SELECT a.store_id, a.product_id, a.date,
  CASE WHEN b.store_id IS NULL THEN 'insert'
       WHEN a.product_name IS NOT DISTINCT FROM b.product_name AND a.category IS NOT DISTINCT FROM b.category
        AND a.quantity_sold IS NOT DISTINCT FROM b.quantity_sold AND a.revenue IS NOT DISTINCT FROM b.revenue
        AND a.cost IS NOT DISTINCT FROM b.cost AND a.stock_level IS NOT DISTINCT FROM b.stock_level THEN 'unchanged'
       ELSE 'update' END AS action,
  a.product_name, a.category, a.quantity_sold, a.revenue, a.cost, a.stock_level
FROM after a JOIN touched t USING (store_id, product_id, date)
LEFT JOIN before b USING (store_id, product_id, date)
"""

# Lenient cleaning keeps lines of every file, accepted or not.
_ALL_CLEAN_CTES = ACCEPTED_CLEAN_CTES.replace(
    "WHERE file_id IN (SELECT file_id FROM acc) AND d IS NOT NULL", "WHERE d IS NOT NULL")

CLEAN_SALES_ROWS_SQL = _ALL_CLEAN_CTES + r"""
SELECT file_id, line_no, store_id, product_id, date, product_name, category, quantity_sold, revenue, cost, stock_level
FROM clean
"""

ANOMALY_FEATURES_SQL = over_current_sales("""
SELECT store_id, product_id, date, product_name, stock_level,
  CAST(quantity_sold AS DOUBLE) AS quantity_sold, CAST(revenue AS DOUBLE) AS revenue,
  avg(quantity_sold) OVER w7 AS rolling_mean, coalesce(stddev_samp(quantity_sold) OVER w7, 0) AS rolling_std,
  CAST(coalesce(lag(quantity_sold, 1) OVER w, 0) AS DOUBLE) AS lag_1,
  CAST(coalesce(lag(quantity_sold, 7) OVER w, 0) AS DOUBLE) AS lag_7,
  CAST(isodow(date) - 1 AS INT) AS day_of_week,
  CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INT) AS is_weekend,
  CAST(CASE WHEN date IN (DATE '2026-01-01', DATE '2026-10-24', DATE '2026-12-25') OR isodow(date) = 7
       THEN 1 ELSE 0 END AS INT) AS is_holiday,
  CAST(CASE WHEN month(date) IN (12, 1, 2) THEN 0 WHEN month(date) BETWEEN 3 AND 6 THEN 1
            WHEN month(date) BETWEEN 7 AND 9 THEN 2 ELSE 3 END AS INT) AS season_encoded
FROM current_sales
WINDOW w AS (PARTITION BY store_id, product_id ORDER BY date),
       w7 AS (PARTITION BY store_id, product_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
""")

FUTURE_CALENDAR_SQL = over_current_sales("""
, last AS (SELECT store_id, product_id, max(date) AS last_date FROM current_sales GROUP BY ALL),
days AS (SELECT store_id, product_id, CAST(last_date + CAST(r.i AS INT) AS DATE) AS date FROM last
         CROSS JOIN range(1, 15) r(i))
SELECT store_id, product_id, date,
  CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INT) AS is_weekend,
  CAST(CASE WHEN date IN (DATE '2026-01-01', DATE '2026-10-24', DATE '2026-12-25') OR isodow(date) = 7
       THEN 1 ELSE 0 END AS INT) AS is_holiday,
  CAST(CASE WHEN month(date) IN (12, 1, 2) THEN 0 WHEN month(date) BETWEEN 3 AND 6 THEN 1
            WHEN month(date) BETWEEN 7 AND 9 THEN 2 ELSE 3 END AS INT) AS season_encoded
FROM days
""")
