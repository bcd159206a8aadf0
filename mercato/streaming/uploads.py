"""Sales uploads and catalog edits as streams.

Each stream keeps its table current with one set of changed rows a
micro-batch, so the cost of a batch follows what arrives in it, and a batch
that runs again after a restart is not applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import catalog, merge, quality
from mercato.session import stored
from mercato.streaming.changes import ChangeTable

FILE_SCHEMA = ("file_id string, owner_id string, kind string, dataset_name string, file_path string, header string, encoding string, "
               "byte_size long, uploaded_at timestamp")
# One row for each data line, with its file's record.
UPLOAD_SCHEMA = f"{FILE_SCHEMA}, line_no long, " + ", ".join(f"{c} string" for c in quality.SALES_COLUMNS)
SALES_SCHEMA = ("store_id string, product_id string, date date, product_name string, category string, "
                "quantity_sold long, revenue decimal(18,2), cost decimal(18,2), stock_level long")
CHANGE_SCHEMA = ("seq long, op string, owner_id string, product_id string, product_name string, "
                 "category string, price decimal(18,2), cost decimal(18,2), stock long, description string, "
                 "image_url string, changed_at timestamp")
PRODUCT_SCHEMA = ("product_id string, owner_id string, store_name string, product_name string, category string, price decimal(18,2), "
                  "cost decimal(18,2), stock long, description string, image_url string, created_at timestamp, updated_at timestamp")
STATUS_SCHEMA = "seq long, status string, product_id string"


def _start(spark: SparkSession, schema: str, arrivals: str, checkpoint: str, apply):
    source = spark.readStream.schema(schema).parquet(arrivals)
    return source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply).trigger(availableNow=True).start()


def with_lines(files: DataFrame, sales_upload_rows: DataFrame) -> DataFrame:
    """Uploaded files with their lines, as the stream takes them; a file without lines is one row.

    Lines stay where they are unless the files are too many to send to all machines.
    """
    known = F.broadcast(files) if files.count() <= quality.BROADCAST_FILES else files
    empty = files.join(sales_upload_rows.select("file_id").distinct(), "file_id", "left_anti")
    return sales_upload_rows.join(known, "file_id").unionByName(empty, allowMissingColumns=True)


def sales_table(spark: SparkSession, folder: str) -> ChangeTable:
    return ChangeTable(spark, f"{folder}/sales", SALES_SCHEMA, merge.KEY)


def quarantine(spark: SparkSession, folder: str) -> ChangeTable:
    """Failed checks of rejected files."""
    return ChangeTable(spark, f"{folder}/quarantine", "file_id string, check_name string, column_name string, bad_count long",
                       ("file_id", "check_name", "column_name"))


def apply_uploads(arrived: DataFrame, folder: str, batch: int) -> None:
    """Validate, clean and merge the files of one micro-batch; whole files arrive together.

    Files, their checks and the cleaned lines are each worked out once and stored, since several steps read them.
    """
    spark = arrived.sparkSession
    files = stored(arrived.select(*[c.split()[0] for c in FILE_SCHEMA.split(", ")]).dropDuplicates(["file_id"]), "arrived-files")
    lines = quality.spread_once(arrived.where("line_no is not null"))
    checks = stored(quality.file_checks(files, quality.sales_lines(files, lines)), "file-checks")
    quarantine(spark, folder).write(quality.validate_sales_files(files, lines, checks), batch)
    rows = stored(quality.cleaned_files(files, lines, only_accepted=True, checks=checks), "arrived-sales")
    table = sales_table(spark, folder)
    before = table.current(batch).join(rows.select(*merge.KEY).distinct(), list(merge.KEY), "left_semi")
    table.write(merge.merge_last_wins(merge.snapshot_as_rows(before).unionByName(rows.withColumn("_tier", F.lit(1)))), batch)


def start_upload_stream(spark: SparkSession, arrivals: str, folder: str, checkpoint: str):
    """Merge the uploads that have arrived since the last start into the sales table."""
    return _start(spark, UPLOAD_SCHEMA, arrivals, checkpoint, lambda arrived, batch: apply_uploads(arrived, folder, batch))


def product_table(spark: SparkSession, folder: str) -> ChangeTable:
    return ChangeTable(spark, f"{folder}/products", PRODUCT_SCHEMA, ("product_id",))


def change_statuses(spark: SparkSession, folder: str) -> ChangeTable:
    return ChangeTable(spark, f"{folder}/statuses", STATUS_SCHEMA, ("seq",))


def apply_changes(arrived: DataFrame, products: DataFrame, folder: str, batch: int) -> None:
    """Apply one micro-batch of owners' edits to the products table, which starts as ``products``."""
    spark = arrived.sparkSession
    known = change_statuses(spark, folder)
    new = arrived.join(known.changes(batch).select("seq"), "seq", "left_anti").dropDuplicates(["seq"])
    table = product_table(spark, folder)
    statuses, after = catalog.apply_catalog_changes(new, table.current(batch, first=products))
    touched = statuses.where("status = 'applied'").select("product_id").distinct()
    changed = after.join(touched, "product_id", "left_semi")
    table.write(changed, batch, removed=touched.join(changed, "product_id", "left_anti"))
    known.write(statuses, batch)


def start_catalog_stream(spark: SparkSession, arrivals: str, products: DataFrame, folder: str, checkpoint: str):
    """Apply the edits that have arrived since the last start."""
    return _start(spark, CHANGE_SCHEMA, arrivals, checkpoint, lambda arrived, batch: apply_changes(arrived, products, folder, batch))
