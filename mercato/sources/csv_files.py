"""Reading raw CSV uploads from storage into the upload tables' shapes.

Spark binds the columns of a multi-file CSV read by position, so files are
grouped by their header line and each group is read with its own header;
only file metadata (paths and header lines) reaches the driver, never data.  Cells stay text; typing is the cleaning operators' job.

Line numbers follow the file: the header is line 1, the first data line 2.
They are computed without a window over a whole file: rows are counted per
(file, split) — a split is at most ``spark.sql.files.maxPartitionBytes`` —
and the counts are summed over earlier splits of the same file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.operators.quality import SALES_COLUMNS


def _file_id(path: F.Column) -> F.Column:
    return F.concat(F.lit("upl-"), F.upper(F.sha2(path, 256)))


def header_lines(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """First line of every CSV file under ``path``, with the file's size and modification time."""
    text = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", True).text(path)
    rows = text.select(F.col("_metadata.file_path").alias("file_path"),
                       F.col("_metadata.file_block_start").alias("_block"),
                       F.monotonically_increasing_id().alias("_id"), "value",
                       F.col("_metadata.file_size").alias("byte_size"),
                       F.col("_metadata.file_modification_time").alias("uploaded_at"))
    return rows.groupBy("file_path").agg(
        F.min_by("value", F.struct("_block", "_id")).alias("header"), F.first("byte_size").alias("byte_size"),
        F.first("uploaded_at").alias("uploaded_at"))


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``line_no`` (2 = first data line) from the scan order of each file's splits."""
    w_in = Window.partitionBy("file_path", "_block").orderBy("_id")
    rows = rows.withColumn("_k", F.row_number().over(w_in))
    per_block = rows.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    w_blocks = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.withColumn("_before", F.coalesce(F.sum("_n").over(w_blocks), F.lit(0)))
    return (rows.join(offsets.select("file_path", "_block", "_before"), ["file_path", "_block"])
            .withColumn("line_no", (F.col("_before") + F.col("_k") + 1).cast("long"))
            .drop("_k", "_before"))


def read_sales_csv(spark: SparkSession, path: str, owner_of: Callable[[F.Column], F.Column],
                   glob: str = "*.csv") -> tuple[DataFrame, DataFrame]:
    """Read every sales CSV under ``path`` as (upload_files, sales_upload_rows) shaped frames.

    ``owner_of`` maps the file path column to the uploading store's id.
    Known column names are taken as they are in the header; unknown columns
    are dropped, and columns a header lacks stay null.
    """
    heads = header_lines(spark, path, glob)
    files = heads.select(_file_id(F.col("file_path")).alias("file_id"), owner_of(F.col("file_path")).alias("owner_id"),
                         F.lit("sales").alias("kind"),
                         F.regexp_extract("file_path", r"([^/]*)\.csv$", 1).alias("dataset_name"), "file_path",
                         "header", F.lit("utf-8").alias("encoding"), "byte_size", "uploaded_at")
    by_header: dict[str, list[str]] = {}
    for r in heads.select("header", "file_path").collect():
        by_header.setdefault(r.header, []).append(r.file_path)
    parts = []
    for header, paths in by_header.items():
        names = [n.strip() for n in header.split(",")]
        data = (spark.read.option("header", True).option("escape", '"').csv(paths)
                .select("*", F.col("_metadata.file_path").alias("file_path"),
                        F.col("_metadata.file_block_start").alias("_block"),
                        F.monotonically_increasing_id().alias("_id")))
        raw_cols = [c for c in data.columns if c not in ("file_path", "_block", "_id")]
        keep = {raw: name for raw, name in zip(raw_cols, names) if name in SALES_COLUMNS}
        part = data.select("file_path", "_block", "_id", *[F.col(f"`{raw}`").alias(name) for raw, name in keep.items()])
        parts.append(part)
    if not parts:
        return files, spark.createDataFrame([], "file_id string, line_no long, " +
                                            ", ".join(f"{c} string" for c in SALES_COLUMNS))
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p, allowMissingColumns=True)
    for c in SALES_COLUMNS:
        if c not in lines.columns:
            lines = lines.withColumn(c, F.lit(None).cast("string"))
    lines = _numbered(lines).select(_file_id(F.col("file_path")).alias("file_id"), "line_no", *SALES_COLUMNS)
    return files, lines


def list_csv_files(spark: SparkSession, path: str, owner_of: Callable[[F.Column], F.Column],
                   glob: str = "*.csv") -> DataFrame:
    """Every CSV file under ``path`` (path, owner, size), without reading file contents."""
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True)
               .load(path).select("path", "length"))
    return listing.select(owner_of(F.col("path")).alias("owner_id"), F.col("path").alias("file_path"),
                          F.col("length").alias("byte_size"))


def _qualified(spark: SparkSession, path: str) -> str:
    """A path as Spark reports it in file metadata (scheme and authority filled in)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return str(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString())


def read_catalog_csv(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Lines of catalog CSV files as (file_id, line_no, cells) in header order.

    ``files``: file_id, file_path, encoding ('utf-8', 'utf-8-sig' or
    'latin-1') of every catalog upload.  Files are read in groups of equal
    encoding and header width; a UTF-8 byte-order mark is dropped from the
    first header name.  Short lines give fewer cells.
    """
    spark_encoding = {"utf-8": "UTF-8", "utf-8-sig": "UTF-8", "latin-1": "ISO-8859-1"}
    groups: dict[str, list[tuple[str, str]]] = {}
    for r in files.select("file_id", "file_path", "encoding").collect():
        groups.setdefault(spark_encoding.get(r.encoding, "UTF-8"), []).append((r.file_id, _qualified(spark, r.file_path)))
    parts = []
    for encoding, members in groups.items():
        ids = spark.createDataFrame(members, "file_id string, file_path string")
        # as many columns as the longest line has commas, and one more
        commas = spark.read.text([p for _, p in members]).agg(F.max(F.length(F.regexp_replace("value", "[^,]", "")))).first()[0]
        width = (commas or 0) + 1
        schema = ", ".join(f"c{i} string" for i in range(width))
        rows = (spark.read.schema(schema).option("encoding", encoding).option("escape", '"')
                .option("nullValue", "\u0000").option("emptyValue", "").csv([p for _, p in members])
                .select("*", F.col("_metadata.file_path").alias("file_path"),
                        F.col("_metadata.file_block_start").alias("_block"),
                        F.monotonically_increasing_id().alias("_id")))
        # the header is read as line 1 here; data lines start at 2
        numbered = _numbered(rows).withColumn("line_no", F.col("line_no") - 1)
        # cells present on the line, in header order (a short line has trailing nulls)
        cells = F.filter(F.array(*[F.col(f"c{i}") for i in range(width)]), lambda c: c.isNotNull())
        parts.append(numbered.where(F.col("line_no") >= 2).join(ids, "file_path")
                     .select("file_id", "line_no", cells.alias("cells")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
