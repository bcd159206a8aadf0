"""Cross-store vendor catalog derived from sales uploads.

Each cleaned sales upload is summarised into a product snapshot (unit price,
unit cost and last known stock per name and category); snapshots of all
stores give one master product per case-insensitive name and each store's
current offer for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions import cells


def with_unit_economics(clean: DataFrame) -> DataFrame:
    """Cleaned lines with unit_price and unit_cost; per file, cost is per unit or a line total."""
    q = F.col("quantity_sold").cast("double")
    qty = F.when(q == 0, F.lit(1.0)).otherwise(q)
    unit_price = F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)) / qty
    x = clean.withColumn("unit_price", unit_price).withColumn("_cost", F.col("cost").cast("double")) \
        .withColumn("_qty", qty)
    per_file = x.groupBy("file_id").agg(F.max("_cost").alias("_max_cost"), F.max("unit_price").alias("_max_price"))
    per_unit = F.coalesce(F.col("_max_cost") < F.lit(1.2) * F.col("_max_price"), F.lit(False))
    unit_cost = F.when(F.col("_cost").isNull(), F.lit(None).cast("double")).when(per_unit, F.col("_cost")) \
        .otherwise(F.col("_cost") / F.col("_qty"))
    return x.join(per_file, "file_id").select(*clean.columns, "unit_price", unit_cost.alias("unit_cost"))


def derive_unit_economics(clean: DataFrame) -> DataFrame:
    return with_unit_economics(clean).select("file_id", "line_no", "unit_price", "unit_cost")


def catalog_snapshot(clean: DataFrame, files: DataFrame) -> DataFrame:
    """Per file, name and category: mean unit price and cost, and last known stock.

    ``files`` carries ``file_id`` and ``has_stock_level``; a file without a
    stock column reports the group's row count as stock.
    """
    x = (with_unit_economics(clean)
         .where(F.col("product_name").isNotNull() & F.col("category").isNotNull())
         .join(files.select("file_id", "has_stock_level"), "file_id"))
    agg = x.groupBy("file_id", "product_name", "category").agg(
        F.avg("unit_price").alias("avg_price"), F.avg("unit_cost").alias("avg_cost"),
        F.max_by("stock_level", F.when(F.col("stock_level").isNotNull(), F.col("line_no"))).alias("_last_stock"),
        F.count(F.lit(1)).alias("_rows"), F.first("has_stock_level").alias("_has_stock"))
    stock = F.when(F.col("_has_stock"), F.col("_last_stock")).otherwise(F.col("_rows")).cast("long")
    return agg.select("file_id", "product_name", "category", "avg_price", "avg_cost", stock.alias("stock"))


def sync_vendor_catalog(snapshot: DataFrame, files: DataFrame) -> DataFrame:
    """Each store's current offer per master product (lower-cased name)."""
    x = (snapshot.join(files.select("file_id", "owner_id", "uploaded_at"), "file_id")
         .withColumn("master_name", F.lower("product_name")))
    w = Window.partitionBy("owner_id", "master_name").orderBy(
        F.col("uploaded_at").desc(), F.col("file_id").desc(), F.col("category").asc(), F.col("product_name").asc())
    return (x.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("owner_id", "master_name", F.col("avg_price").alias("price"), F.col("avg_cost").alias("cost"),
                    "stock"))


def vendor_offers(offers: DataFrame) -> DataFrame:
    """Each master product with its in-stock offers cheapest first, vendor count and lowest price."""
    in_stock = F.col("stock") > 0
    offer = F.struct(F.col("price"), F.col("owner_id"), F.col("stock"))
    agg = offers.groupBy("master_name").agg(
        F.count_if(in_stock).alias("vendor_count"), F.min(F.when(in_stock, F.col("price"))).alias("min_price"),
        F.sort_array(F.collect_list(F.when(in_stock, offer))).alias("_offers"))
    return agg.select("master_name", "vendor_count", "min_price",
                      F.transform("_offers", lambda o: F.struct(o["owner_id"].alias("owner_id"),
                                                                o["price"].alias("price"),
                                                                o["stock"].alias("stock"))).alias("offers"))


def vendor_orders_to_sales(allocation: DataFrame, requests: DataFrame, products: DataFrame) -> DataFrame:
    """Legacy bookings: accepted orders go straight into sales on their order day.

    Revenue is price times quantity, cost is the **total** cost of the line
    and stock is the stock left after the sale; a later order of the same
    store, product and day overwrites the earlier row.
    """
    acc = allocation.where(F.col("accepted")).select("seq", "stock_after")
    x = (requests.join(acc, "seq")
         .join(products.select("product_id", "owner_id", "product_name", "category", "price", "cost"), "product_id"))
    row = F.struct(
        F.col("product_name"), F.col("category"), F.col("quantity").cast("long").alias("quantity_sold"),
        (F.col("price") * F.col("quantity")).cast("decimal(38,2)").alias("revenue"),
        cells.round_money(F.col("cost") * F.col("quantity")).alias("cost"),
        F.col("stock_after").cast("long").alias("stock_level"))
    last = x.groupBy(F.col("owner_id").alias("store_id"), "product_id",
                     cells.utc_date("ordered_at").alias("date")).agg(F.max_by(row, "seq").alias("r"))
    return last.select("store_id", "product_id", "date", "r.*")
