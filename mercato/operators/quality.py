"""Validation and cleaning of raw sales uploads.

A sales upload is a CSV file whose lines arrive as text cells, one row per
data line, next to a table of files that holds each file's header line.  The
operators here

* check every file strictly (``validate_sales_files``) and decide which files
  are accepted,
* clean every line leniently (``clean_sales_rows``): drop unusable lines,
  coerce numbers, fill blanks with the exact median of the file's column,
  truncate counts, round money and trim texts,
* count what cleaning did per file (``cleaning_report``),
* and give the light cleaning of the batch lake job (``clean_sales_light``).

Per-file checks are plain aggregations keyed by ``file_id`` (partial aggregation
before the shuffle); they are joined back to the lines, and the per-file side is
broadcast only up to a checked number of files.  Medians are computed only for
columns that have something to fill, by ``positions.exact_medians``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions import cells
from mercato.operators.positions import exact_medians, list_medians
from mercato.session import spread, stored

SALES_REQUIRED = ("date", "product_id", "product_name", "quantity_sold", "revenue", "store_id")
SALES_OPTIONAL = ("category", "cost", "stock_level")
SALES_COLUMNS = SALES_REQUIRED + SALES_OPTIONAL
SALES_NUMERIC = ("quantity_sold", "revenue", "cost", "stock_level")
COUNT_COLUMNS = ("quantity_sold", "stock_level")
MONEY_COLUMNS = ("revenue", "cost")


def sales_files(upload_files: DataFrame) -> DataFrame:
    """Sales uploads with one ``has_<column>`` flag per known column of their header."""
    names = cells.header_names("header")
    return (upload_files.where(F.col("kind") == "sales")
            .select("file_id", "owner_id", "uploaded_at", "file_path", "dataset_name", "header")
            .withColumn("_names", names)
            .withColumns({f"has_{c}": F.array_contains("_names", c) for c in SALES_COLUMNS})
            .drop("_names"))


def sales_lines(upload_files: DataFrame, sales_upload_rows: DataFrame) -> DataFrame:
    """Every data line of a sales file with parsed cells and its file's header flags.

    File and line number identify a line.  A cell of a column the header lacks
    is treated as absent even if present.  Lines stay where they are read
    unless the files are too many to send to all machines.
    """
    files = sales_files(upload_files)
    if upload_files.count() <= BROADCAST_FILES:
        files = F.broadcast(files)
    joined = spread(sales_upload_rows.select("file_id", "line_no", *SALES_COLUMNS)).join(files, "file_id")
    # Strip every cell once; flags and values below derive from the stripped text.
    stripped = joined.select(
        "file_id", "line_no", "owner_id", "uploaded_at", *[f"has_{c}" for c in SALES_COLUMNS],
        *[F.when(F.col(f"has_{c}"), cells.strip(c)).alias(f"_s_{c}") for c in SALES_COLUMNS])
    parsed = {"_date": cells.stripped_ymd(F.col("_s_date"))}
    for c in SALES_COLUMNS:
        parsed[f"_blank_{c}"] = cells.stripped_is_blank(F.col(f"_s_{c}"))
    for c in SALES_NUMERIC:
        parsed[f"_plain_{c}"] = cells.stripped_is_number(F.col(f"_s_{c}"))
        parsed[f"_num_{c}"] = cells.stripped_number(F.col(f"_s_{c}"))
    parsed = stripped.withColumns(parsed)
    flags = {}
    for c in SALES_NUMERIC:
        # a non-blank cell that is not a plain number
        flags[f"_bad_{c}"] = ~F.col(f"_blank_{c}") & ~F.col(f"_plain_{c}")
        # a cell of a header column that cleaning has to fill
        flags[f"_fill_{c}"] = F.col(f"has_{c}") & ~F.col(f"_plain_{c}")
    flags["_date_ok"] = F.col("_date").isNotNull()
    flags["_keys_ok"] = ~F.col("_blank_product_id") & ~F.col("_blank_product_name")
    return parsed.withColumns(flags)


def spread_once(sales_upload_rows: DataFrame) -> DataFrame:
    """Lines to be read several times; those that come in too few files for all cores are dealt out once and stored."""
    rows = sales_upload_rows.select("file_id", "line_no", *SALES_COLUMNS)
    dealt = spread(rows)
    return rows if dealt is rows else stored(dealt, "upload-lines")


# The per-file table goes to all machines for up to this many files (some 20 MB), else both sides are shuffled.
BROADCAST_FILES = 200_000
KEPT = "_date_ok AND _keys_ok"
# Stands for plain numbers with too many digits when values are put in order.
OVERSIZE = Decimal(10) ** 27


# Files of up to so many lines have their medians computed from lists of their values.
LISTED_LINES = 100_000


def column_medians(lines: DataFrame, checks: DataFrame, listed_lines: int = LISTED_LINES) -> DataFrame:
    """Medians of a file's numeric columns over its kept lines: file_id and _median_<column>.

    ``checks`` (see ``file_checks``) names the files and which of their columns
    have cells to fill; other medians are not computed.
    """
    needs = checks.select("file_id", "rows", *[F.col(f"fills_{c}").alias(f"_needs_{c}") for c in SALES_NUMERIC]).where(
        " OR ".join(f"_needs_{c} > 0" for c in SALES_NUMERIC))
    known = lines.where(KEPT).join(needs, "file_id").select("file_id", "rows", *[F.when(F.col(f"_needs_{c}") > 0, F.coalesce(
        F.col(f"_num_{c}"), F.when(F.col(f"_plain_{c}"), F.when(F.col(f"_s_{c}").startswith("-"), -OVERSIZE).otherwise(OVERSIZE))
    ).cast(cells.WIDE_DECIMAL)).alias(f"_median_{c}") for c in SALES_NUMERIC])
    names = [f"_median_{c}" for c in SALES_NUMERIC]
    listed = list_medians(known.where(F.col("rows") <= listed_lines), ["file_id"], names)
    if checks.where(F.col("rows") > listed_lines).isEmpty():
        return listed
    named = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in names])
    values = known.where(F.col("rows") > listed_lines).select("file_id", F.inline(named)).dropna()
    return listed.unionByName(exact_medians(values, ["file_id", "column_name"]).groupBy("file_id").agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("median"))).alias(c) for c in names]))


def file_checks(upload_files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per sales file: its failed strict checks, cleaning counters and cells to fill by column.

    Everything is one aggregation keyed by file (partial aggregation before the
    shuffle).
    """
    counts = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(~F.col(f"_blank_{c}")).alias(f"nonblank_{c}") for c in SALES_REQUIRED],
        *[F.count_if(F.col(f"_bad_{c}")).alias(f"nonnumeric_{c}") for c in SALES_NUMERIC],
        F.count_if(~F.col("_date_ok")).alias("bad_dates"),
        *_line_counters(),
        *[F.count_if(F.expr(KEPT) & F.col(f"_fill_{c}")).alias(f"fills_{c}") for c in SALES_NUMERIC],
    )
    files = sales_files(upload_files)
    checked = files.join(counts, "file_id", "left").fillna(0, subset=["rows", *COUNTERS])
    missing = F.filter(F.array(*[F.lit(c) for c in SALES_REQUIRED]),
                       lambda name: ~F.array_contains(cells.header_names("header"), name))
    checked = checked.withColumn("missing_columns", missing)
    problems = []
    for c in SALES_REQUIRED:
        problems.append(F.struct(F.lit("empty_column").alias("check_name"), F.lit(c).alias("column_name"),
                                 F.when((F.col("rows") > 0) & (F.coalesce(F.col(f"nonblank_{c}"), F.lit(0)) == 0),
                                        F.col("rows")).otherwise(0).cast("long").alias("bad_count")))
    for c in SALES_NUMERIC:
        problems.append(F.struct(F.lit("non_numeric").alias("check_name"), F.lit(c).alias("column_name"),
                                 F.when(F.col(f"has_{c}"), F.coalesce(F.col(f"nonnumeric_{c}"), F.lit(0)))
                                 .otherwise(0).cast("long").alias("bad_count")))
    problems.append(F.struct(F.lit("bad_date").alias("check_name"), F.lit("date").alias("column_name"),
                             F.coalesce(F.col("bad_dates"), F.lit(0)).cast("long").alias("bad_count")))
    missing_rows = F.transform("missing_columns", lambda name: F.struct(
        F.lit("missing_column").alias("check_name"), name.alias("column_name"), F.lit(1).cast("long").alias("bad_count")))
    failed = F.when(F.size("missing_columns") > 0, missing_rows).otherwise(
        F.filter(F.array(*problems), lambda p: p["bad_count"] > 0))
    return (checked.withColumn("failed_checks", failed)
            .withColumn("accepted", F.size("failed_checks") == 0)
            .select("file_id", "owner_id", "uploaded_at", "file_path", "dataset_name", "rows",
                    "accepted", "failed_checks", *COUNTERS, *[f"fills_{c}" for c in SALES_NUMERIC]))


def validate_sales_files(upload_files: DataFrame, sales_upload_rows: DataFrame, checks: DataFrame | None = None) -> DataFrame:
    """One row per failed strict check: file, check, column and offending count.

    ``checks`` are the files' ``file_checks``, if they are known already.
    """
    if checks is None:
        checks = file_checks(upload_files, sales_lines(upload_files, sales_upload_rows))
    return (checks.select("file_id", F.explode("failed_checks").alias("f"))
            .select("file_id", "f.check_name", "f.column_name", "f.bad_count"))


def clean_lines(lines: DataFrame, medians: DataFrame) -> DataFrame:
    """Lenient cleaning of annotated lines (see ``sales_lines``) of the files in ``medians`` (see ``column_medians``).

    Keeps lines with a real date and non-blank product id and name.  Blank or
    non-numeric cells take the file's median over its kept lines; counts are
    truncated toward zero and money rounded half away from zero to cents.
    A number too large for its column becomes null.  The result keeps the
    file's upload order and header flags for merging.
    """
    filled = lines.where(F.col("_date_ok") & F.col("_keys_ok")).join(medians, "file_id")

    def number_of(c: str) -> Column:
        return F.when(F.col(f"_plain_{c}"), F.col(f"_num_{c}")).otherwise(F.col(f"_median_{c}"))

    out = {}
    for c in COUNT_COLUMNS:
        out[c] = F.when(F.col(f"has_{c}"), cells.truncate_long(number_of(c)))
    for c in MONEY_COLUMNS:
        out[c] = F.when(F.col(f"has_{c}"), cells.round_money(number_of(c)))
    out["product_id"] = F.col("_s_product_id")
    out["product_name"] = F.col("_s_product_name")
    out["category"] = F.when(~F.col("_blank_category"), F.col("_s_category"))
    out["date"] = F.col("_date")
    out["store_id"] = F.col("owner_id")
    out["_imputed"] = sum((F.col(f"_fill_{c}").cast("int") for c in SALES_NUMERIC), F.lit(0))
    return filled.withColumns(out)


CLEAN_COLUMNS = ("file_id", "line_no", "store_id", "product_id", "date", "product_name", "category",
                 "quantity_sold", "revenue", "cost", "stock_level")
MERGE_COLUMNS = CLEAN_COLUMNS + ("uploaded_at", "upload_place", "has_category", "has_cost", "has_stock_level")


def upload_places(files: DataFrame) -> DataFrame:
    """Each file's place in upload order: one number, so that merges need not carry its time and id with every value."""
    return files.select("file_id", "uploaded_at").orderBy("uploaded_at", "file_id").select(
        "file_id", F.monotonically_increasing_id().alias("upload_place"))


def cleaned_files(upload_files: DataFrame, sales_upload_rows: DataFrame, only_accepted: bool,
                  checks: DataFrame | None = None) -> DataFrame:
    """Cleaned lines of all sales files, or of those that pass every strict check, with MERGE_COLUMNS.

    ``checks`` are the files' stored ``file_checks``, if they are known already.
    """
    sales_upload_rows = spread_once(sales_upload_rows)
    lines = sales_lines(upload_files, sales_upload_rows)
    if checks is None:
        checks = stored(file_checks(upload_files, lines), "file-checks")
    if only_accepted:
        checks = checks.where(F.col("accepted"))
        # lines of rejected files are not parsed again
        lines = sales_lines(upload_files.join(checks, "file_id", "left_semi"), sales_upload_rows)
    few = upload_files.count() <= BROADCAST_FILES
    medians = column_medians(lines, F.broadcast(checks) if few else checks)
    medians = stored(upload_places(checks).join(medians, "file_id", "left"), "file-medians")
    return clean_lines(lines, F.broadcast(medians) if few else medians).select(*MERGE_COLUMNS)


def clean_sales_rows(upload_files: DataFrame, sales_upload_rows: DataFrame) -> DataFrame:
    """Every kept line of every sales file, cleaned; same-day repeats all stay."""
    return cleaned_files(upload_files, sales_upload_rows, only_accepted=False).select(*CLEAN_COLUMNS)


COUNTERS = ("rows_before", "invalid_dates_dropped", "invalid_rows_dropped", "nulls_imputed", "rows_after")


def _line_counters() -> list:
    """Per-file counts of what lenient cleaning drops and fills, in the order of COUNTERS."""
    kept = F.col("_date_ok") & F.col("_keys_ok")
    imputed = sum((F.col(f"_fill_{c}").cast("int") for c in SALES_NUMERIC), F.lit(0))
    counts = (F.count(F.lit(1)), F.count_if(~F.col("_date_ok")), F.count_if(F.col("_date_ok") & ~F.col("_keys_ok")),
              F.sum(F.when(kept, imputed).otherwise(0)).cast("long"), F.count_if(kept))
    return [count.alias(name) for name, count in zip(COUNTERS, counts)]


def cleaning_report(upload_files: DataFrame, sales_upload_rows: DataFrame) -> DataFrame:
    """One row per sales file with lenient cleaning's counters."""
    checks = file_checks(upload_files, sales_lines(upload_files, sales_upload_rows))
    return checks.select("file_id", *COUNTERS[:-1], F.lit(0).cast("long").alias("duplicates_removed"), "rows_after")


def clean_sales_light(upload_files: DataFrame, sales_upload_rows: DataFrame) -> DataFrame:
    """Light cleaning of the batch lake job: no validation gate, no imputation.

    Texts are trimmed, numbers become doubles (null when blank or not a plain
    number, never rounded), and lines whose date is not a real date written
    exactly ``yyyy-MM-dd`` or whose product id or name is blank are dropped.
    """
    files = sales_files(upload_files)
    lines = (sales_upload_rows.select("file_id", "line_no", *SALES_COLUMNS).join(files, "file_id")
             .withColumns({c: F.when(F.col(f"has_{c}"), F.col(c)) for c in SALES_COLUMNS}))
    keep = (~cells.is_blank("product_id") & ~cells.is_blank("product_name")
            & cells.parse_ymd("date", strict=True).isNotNull())
    out = lines.where(keep).select(
        "file_id", "line_no", F.col("owner_id").alias("store_id"),
        cells.parse_ymd("date", strict=True).alias("date"),
        cells.strip("product_id").alias("product_id"),
        cells.strip("product_name").alias("product_name"),
        cells.nonblank_text("category").alias("category"),
        *[cells.to_double(c).alias(c) for c in SALES_NUMERIC])
    return out
