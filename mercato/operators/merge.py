"""Keyed merges of cleaned sales lines into the sales table.

Plain Parquet tables have no MERGE, so every merge here returns the next
snapshot of the table as a DataFrame; writers put it in a new folder and never
overwrite the snapshot they read.

``merge_last_wins`` is the upload merge: lines apply in upload order
(``upload_place``, which follows ``uploaded_at`` and ``file_id``, then
``line_no``) and the last line of a
``(store_id, product_id, date)`` key wins, except that a column absent from a
file's header keeps the earlier value.  It is one aggregation with ``max_by``
on an ordering struct: each task collapses its own lines before the shuffle,
and the rest is sorted by key within tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("store_id", "product_id", "date")
SALES_COLUMNS = ("store_id", "product_id", "date", "product_name", "category", "quantity_sold", "revenue",
                 "cost", "stock_level")
OPTIONAL = ("category", "cost", "stock_level")


def merge_last_wins(rows: DataFrame) -> DataFrame:
    """Collapse rows to one per key, last in upload order winning.

    ``rows`` carries the sales columns plus ``upload_place``, ``line_no`` and
    ``has_category``, ``has_cost``, ``has_stock_level``; an optional ``_tier``
    column ranks whole groups (0 = an earlier snapshot).
    """
    order = F.struct(*[c for c in ("_tier", "upload_place", "line_no") if c in rows.columns])
    merged = rows.groupBy(*KEY).agg(
        F.max_by(F.struct("product_name", "quantity_sold", "revenue"), order).alias("_last"),
        *[F.max_by(c, F.when(F.col(f"has_{c}"), order)).alias(c) for c in OPTIONAL],
    )
    return merged.select(*KEY, "_last.product_name", "category", "_last.quantity_sold", "_last.revenue",
                         "cost", "stock_level").select(*SALES_COLUMNS)


def snapshot_as_rows(sales: DataFrame) -> DataFrame:
    """A stored sales snapshot shaped as merge input that sorts before any upload."""
    return sales.select(*SALES_COLUMNS).withColumns({
        "_tier": F.lit(0),
        "uploaded_at": F.lit(None).cast("timestamp"),
        "upload_place": F.lit(None).cast("long"),
        "file_id": F.lit(None).cast("string"),
        "line_no": F.lit(None).cast("long"),
        **{f"has_{c}": F.lit(True) for c in OPTIONAL},
    })


def sum_within_file(rows: DataFrame) -> DataFrame:
    """Add up same-day repeats of a key within one file.

    Quantity and revenue are summed; the other columns come from the file's
    last such line, which also gives the group its place in upload order.
    """
    grouped = rows.groupBy("file_id", *KEY, "has_category", "has_cost", "has_stock_level").agg(
        F.sum("quantity_sold").alias("quantity_sold"),
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
        F.max_by(F.struct("product_name", "category", "cost", "stock_level"), "line_no").alias("_last"),
        F.max("upload_place").alias("upload_place"),
        F.max("line_no").alias("line_no"),
    )
    return grouped.select("file_id", "upload_place", "line_no", *KEY, "_last.product_name", "_last.category",
                          "quantity_sold", "revenue", "_last.cost", "_last.stock_level",
                          "has_category", "has_cost", "has_stock_level")


def upsert_with_actions(before: DataFrame, new_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge ``new_rows`` onto the ``before`` snapshot.

    Returns ``(after, touched)``: the next snapshot, and one row per key the new
    rows touch with ``action`` = insert, update (any column differs, nulls equal)
    or unchanged, carrying the after values.
    """
    touched_keys = new_rows.select(*KEY).distinct()
    before_rows = snapshot_as_rows(before)
    after = merge_last_wins(before_rows.unionByName(new_rows.withColumn("_tier", F.lit(1)),
                                                    allowMissingColumns=True))
    b = before.select(*KEY, *[F.col(c).alias(f"_b_{c}") for c in SALES_COLUMNS if c not in KEY],
                      F.lit(True).alias("_existed"))
    same = F.lit(True)
    for c in SALES_COLUMNS:
        if c not in KEY:
            same = same & F.col(c).eqNullSafe(F.col(f"_b_{c}"))
    touched = (after.join(touched_keys, list(KEY), "left_semi")
               .join(b, list(KEY), "left")
               .withColumn("action", F.when(F.col("_existed").isNull(), "insert")
                           .when(same, "unchanged").otherwise("update"))
               .select(*KEY, "action", *[c for c in SALES_COLUMNS if c not in KEY]))
    return after, touched


def add_to_sales(sales: DataFrame, additions: DataFrame, overwrite_descriptive: bool) -> DataFrame:
    """Add quantities and revenue of ``additions`` onto ``sales`` per key.

    ``additions`` holds one row per key with ``quantity_sold`` and ``revenue``
    to add and, when ``overwrite_descriptive``, the new ``product_name``,
    ``category``, ``cost`` and ``stock_level``.  Returns only the touched keys
    with their resulting values; existing rows keep their descriptive columns
    unless ``overwrite_descriptive``, new rows take the additions' (or null).
    """
    a = additions.select(*KEY, F.col("quantity_sold").alias("_add_q"), F.col("revenue").alias("_add_r"),
                         *[F.col(c).alias(f"_new_{c}") for c in ("product_name", "category", "cost", "stock_level")])
    joined = a.join(sales.select(*SALES_COLUMNS), list(KEY), "left")
    out = {
        "quantity_sold": (F.coalesce(F.col("quantity_sold"), F.lit(0)) + F.col("_add_q")).cast("long"),
        "revenue": (F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(38,2)") + F.col("_add_r")).cast("decimal(38,2)"),
    }
    for c in ("product_name", "category", "cost", "stock_level"):
        out[c] = F.col(f"_new_{c}") if overwrite_descriptive else F.col(c)
    return joined.withColumns(out).select(*SALES_COLUMNS)
