"""Order within groups of any size: running totals, pages and medians.

A window over a whole group puts that group into one task.  Here, rows of
large groups are range-sorted over many tasks first; the totals of these
slices then say how much of its group lies before each slice, and only a
slice has to be ordered in one place.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions import cells
from mercato.session import stored

# Groups of up to so many rows are ordered by one task each.
ONE_TASK_ROWS = 1_000_000


def with_running_total(rows: DataFrame, group: list[str], order: list[Column], weight: Column | None = None,
                       name: str = "position", within: tuple[int, int] | None = None,
                       one_task_rows: int = ONE_TASK_ROWS) -> DataFrame:
    """``rows`` with the total ``weight`` (by default, the number) of the rows of its group up to each row.

    ``order`` must leave no ties, or which of them comes first is open.  With
    ``within``, only rows whose total lies between the two values are kept,
    and slices without any are not ordered at all.  ``rows`` should be cheap
    to read again; rows without a group are left out.
    """
    weight = F.lit(1) if weight is None else weight

    def kept(totals: DataFrame) -> DataFrame:
        return totals if within is None else totals.where(F.col(name).between(*within))

    largest = rows.groupBy(*group).count().agg(F.max("count")).first()[0] or 0
    if largest <= one_task_rows:
        so_far = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        known = rows.dropna(subset=group)
        return kept(known.withColumn(name, F.sum(weight).over(so_far).cast("long")))
    slices = stored(rows.dropna(subset=group).repartitionByRange(*group, *order).withColumn("_slice", F.spark_partition_id()), "slices")
    totals = slices.groupBy(*group, "_slice").agg(F.sum(weight).alias("_total"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_before", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
    if within is not None:
        offsets = offsets.where((F.col("_before") < within[1]) & (F.col("_before") + F.col("_total") >= within[0]))
    so_far = Window.partitionBy("_slice", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = slices.join(offsets.drop("_total"), [*group, "_slice"])
    return kept(placed.withColumn(name, (F.col("_before") + F.sum(weight).over(so_far)).cast("long"))).drop("_slice", "_before")


def page_bounds(page: int, limit: int, max_limit: int) -> tuple[int, int]:
    """The first and last position on a page, of at most ``max_limit`` rows."""
    if page < 1:
        raise ValueError("page starts at 1")
    limit = max(1, min(int(limit), max_limit))
    return (page - 1) * limit + 1, page * limit


def _middle(low: Column, high: Column) -> Column:
    """The mean of a median's two middle values."""
    low, high = (c.try_cast("decimal(36,10)") for c in (low, high))
    return ((low + high) * F.lit(Decimal("0.5"))).cast(cells.WIDE_DECIMAL)


def list_medians(values: DataFrame, group: list[str], columns: list[str]) -> DataFrame:
    """One row for each group with the exact median of each column, for groups whose values fit in memory.

    Medians are those of ``exact_medians``; a column without values has null.
    """
    lists = values.groupBy(*group).agg(*[F.sort_array(F.collect_list(c)).alias(c) for c in columns])
    return lists.select(*group, *[
        _middle(F.get(c, F.floor((F.size(c) - 1) / 2).cast("int")), F.get(c, F.floor(F.size(c) / 2).cast("int"))).alias(c) for c in columns])


def exact_medians(values: DataFrame, group: list[str], one_task_rows: int = ONE_TASK_ROWS) -> DataFrame:
    """One row for each group of ``values`` (the group's columns and value) with its exact median.

    The median is the mean of the two middle values.  Equal values are counted
    first, so that a group is as large as it has different ones.  Null values
    count nowhere, and a group without others has no row.  Values have up to
    26 digits before the point and 10 after it; a larger median is null.
    """
    counts = stored(values.dropna(subset=["value"]).groupBy(*group, "value").count(), "value-counts")
    sizes = counts.groupBy(*group).agg(F.sum("count").alias("_size"))
    running = with_running_total(counts, group, [F.col("value")], F.col("count"), "_last", one_task_rows=one_task_rows)

    def value_at(place: Column) -> Column:
        return F.max(F.when((F.col("_last") - F.col("count") < place) & (place <= F.col("_last")), F.col("value")).cast("decimal(38,10)"))

    middle = running.join(sizes, group).groupBy(*group).agg(
        value_at(F.ceil(F.col("_size") / 2)).alias("_low"), value_at(F.floor(F.col("_size") / 2) + 1).alias("_high"))
    return middle.select(*group, _middle(F.col("_low"), F.col("_high")).alias("median"))
