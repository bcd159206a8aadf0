"""Dashboard aggregates over the sales table: totals, rankings, pages.

Every ranking is computed on pre-aggregated rows (per product or category),
never on raw sales lines, and ranks are filtered right after the window so
Spark can apply a per-partition top-k before the shuffle.  Ties always end in
a key column so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.positions import page_bounds, with_running_total
from mercato.session import stored

MONEY_SUM = "decimal(38,2)"


def _sum_money(c: str) -> F.Column:
    return F.sum(c).cast(MONEY_SUM)


def _sum_units(c: str = "quantity_sold") -> F.Column:
    return F.sum(c).cast("long")


def sales_by_date(sales: DataFrame) -> DataFrame:
    return sales.groupBy("store_id", "date").agg(_sum_money("revenue").alias("revenue"),
                                                 _sum_units().alias("units"))


def category_label(col: str = "category") -> F.Column:
    """Null or empty categories report as 'Unknown'."""
    return F.when(F.col(col).isNull() | (F.col(col) == ""), F.lit("Unknown")).otherwise(F.col(col))


def sales_by_category(sales: DataFrame) -> DataFrame:
    agg = sales.groupBy("store_id", category_label().alias("category")).agg(
        _sum_money("revenue").alias("revenue"), _sum_units().alias("units"))
    w = Window.partitionBy("store_id").orderBy(F.col("revenue").desc(), F.col("category").asc())
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def product_totals(sales: DataFrame) -> DataFrame:
    """Revenue, units and the first-seen name per product of each store."""
    return sales.groupBy("store_id", "product_id").agg(
        _sum_money("revenue").alias("revenue"), _sum_units().alias("units"),
        F.min_by("product_name", "date").alias("product_name"))


def _ranked_products(sales: DataFrame, k: int, descending: bool) -> DataFrame:
    totals = product_totals(sales)
    rev = F.col("revenue").desc() if descending else F.col("revenue").asc()
    w = Window.partitionBy("store_id").orderBy(rev, F.col("product_id").asc())
    return (totals.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("store_id", "rank", "product_id", "product_name", "revenue", "units"))


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    return _ranked_products(sales, k, descending=True)


def bottom_products(sales: DataFrame, k: int = 5) -> DataFrame:
    return _ranked_products(sales, k, descending=False)


def sales_summary(sales: DataFrame) -> DataFrame:
    return sales.groupBy("store_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        _sum_money("revenue").alias("total_revenue"), _sum_units().alias("total_units"),
        F.countDistinct("product_id").alias("distinct_products"))


def low_stock_history(sales: DataFrame, threshold: int = 20, n: int = 5) -> DataFrame:
    first = (sales.where(F.col("stock_level") < threshold)
             .groupBy("store_id", "product_id")
             .agg(F.min_by(F.struct("date", "product_name", "stock_level", "quantity_sold"), "date").alias("r")))
    w = Window.partitionBy("store_id").orderBy("product_id")
    return (first.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
            .select("store_id", "product_id", "r.date", "r.product_name", "r.stock_level", "r.quantity_sold"))


def distinct_products(sales: DataFrame) -> DataFrame:
    return sales.select("store_id", "product_id").distinct()


def sales_page(sales: DataFrame, page: int = 1, limit: int = 50) -> DataFrame:
    """One page of each store's sales, newest first, with the store's number of rows."""
    sales = stored(sales, "sales")
    totals = sales.groupBy("store_id").agg(F.count(F.lit(1)).alias("total_rows"))
    ranked = with_running_total(sales, ["store_id"], [F.desc("date"), F.asc("product_id")], within=page_bounds(page, limit, 200))
    return ranked.join(totals, "store_id").select(
        "store_id", "position", "date", "product_id", "product_name", "category", "quantity_sold", "revenue",
        "cost", "stock_level", "total_rows")


def store_kpis(sales: DataFrame, products: DataFrame, alerts: DataFrame) -> DataFrame:
    """Headline figures per store that has sales or owns catalog products."""
    totals = sales.groupBy("store_id").agg(
        _sum_money("revenue").alias("total_revenue"), _sum_units().alias("total_units"),
        F.count(F.lit(1)).alias("record_count"), F.countDistinct("product_id").alias("distinct_products"))
    by_cat = sales.groupBy("store_id", category_label().alias("category")).agg(_sum_money("revenue").alias("rev"))
    top_cat = by_cat.groupBy("store_id").agg(
        F.min_by("category", F.struct((-F.col("rev")).alias("neg"), F.col("category"))).alias("top_category"))
    catalog = products.groupBy(F.col("owner_id").alias("store_id")).agg(F.count(F.lit(1)).alias("catalog_size"))
    open_alerts = (alerts.where(~F.col("acknowledged")).groupBy("store_id")
                   .agg(F.count(F.lit(1)).alias("open_alerts")))
    stores = sales.select("store_id").unionByName(products.select(F.col("owner_id").alias("store_id"))).distinct()
    out = (stores.join(totals, "store_id", "left").join(top_cat, "store_id", "left")
           .join(catalog, "store_id", "left").join(open_alerts, "store_id", "left"))
    return out.select(
        "store_id",
        F.coalesce("total_revenue", F.lit(0).cast(MONEY_SUM)).alias("total_revenue"),
        F.coalesce("total_units", F.lit(0).cast("long")).alias("total_units"),
        F.coalesce("record_count", F.lit(0).cast("long")).alias("record_count"),
        F.coalesce("record_count", F.lit(0).cast("long")).alias("order_count"),
        F.coalesce("distinct_products", F.lit(0).cast("long")).alias("distinct_products"),
        F.coalesce("catalog_size", F.lit(0).cast("long")).alias("catalog_size"),
        F.coalesce("open_alerts", F.lit(0).cast("long")).alias("open_alerts"),
        F.coalesce("top_category", F.lit("N/A")).alias("top_category"))


def approx_store_distinct_products(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct products per store and month."""
    return sales.groupBy("store_id", F.trunc("date", "month").alias("month")).agg(
        F.approx_count_distinct("product_id", rsd).alias("approx_products"))


def approx_quantity_quantiles(sales: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Greenwald-Khanna estimates of the median and 95th percentile quantity per series."""
    q = F.percentile_approx(F.col("quantity_sold").cast("double"), [0.5, 0.95], accuracy)
    return sales.groupBy("store_id", "product_id").agg(q.alias("q")).select(
        "store_id", "product_id", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q95"))


def product_directory(sales: DataFrame, products: DataFrame) -> DataFrame:
    """One product per exact name per store: catalog products plus ids seen only in sales."""
    counts = sales.groupBy("store_id", "product_id").agg(
        F.count(F.lit(1)).alias("sales_rows"), F.min_by("product_name", "date").alias("sales_name"))
    catalog = products.select(F.col("owner_id").alias("store_id"), "product_id", "product_name")
    from_catalog = (catalog.join(counts.select("store_id", "product_id", "sales_rows"),
                                 ["store_id", "product_id"], "left")
                    .select("store_id", "product_name", "product_id", F.lit("catalog").alias("source"),
                            F.coalesce("sales_rows", F.lit(0)).cast("long").alias("sales_rows")))
    from_sales = (counts.join(catalog, ["store_id", "product_id"], "left_anti")
                  .select("store_id", F.col("sales_name").alias("product_name"), "product_id",
                          F.lit("sales").alias("source"), F.col("sales_rows").cast("long")))
    cands = from_catalog.unionByName(from_sales)
    w = Window.partitionBy("store_id", "product_name").orderBy(
        F.col("sales_rows").desc(), F.when(F.col("source") == "catalog", 0).otherwise(1), F.col("product_id"))
    return (cands.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
            .select("store_id", "product_name", "product_id", "source", "sales_rows"))
