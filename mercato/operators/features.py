"""Per-series features: calendar flags, rolling statistics, lags, model frames.

A series is one product of one store, ``(store_id, product_id)``, ordered by
date; days without sales are absent, never zero-filled.  Windows partition by
the series, so a store with many products spreads over many tasks and one
series (at most a few hundred rows a year) bounds the work of a window group.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.calendar import DEFAULT_HOLIDAYS, with_calendar
from mercato.session import python_tasks

SERIES = ("store_id", "product_id")
HORIZONS = (7, 14, 30)


def series_window() -> Window:
    return Window.partitionBy(*SERIES).orderBy("date")


def calendar_features(sales: DataFrame, holidays: Iterable[str] = DEFAULT_HOLIDAYS, sundays: bool = True) -> DataFrame:
    return with_calendar(sales.select("store_id", "product_id", "date"), "date", holidays, sundays,
                         with_day_of_week=True)


def rolling_stats(sales: DataFrame, rows: int = 7) -> DataFrame:
    """Mean and sample deviation of quantity over the current and ``rows - 1`` preceding rows."""
    w = series_window().rowsBetween(-(rows - 1), 0)
    q = F.col("quantity_sold").cast("double")
    return sales.select("store_id", "product_id", "date",
                        F.avg(q).over(w).alias("rolling_mean"),
                        F.coalesce(F.stddev_samp(q).over(w), F.lit(0.0)).alias("rolling_std"))


def lag_features(sales: DataFrame) -> DataFrame:
    w = series_window()
    q = F.col("quantity_sold").cast("long")
    return sales.select("store_id", "product_id", "date",
                        F.coalesce(F.lag(q, 1).over(w), F.lit(0)).cast("long").alias("lag_1"),
                        F.coalesce(F.lag(q, 7).over(w), F.lit(0)).cast("long").alias("lag_7"))


FEATURE_COLUMNS = ("quantity_sold", "revenue", "rolling_mean", "rolling_std", "lag_1", "lag_7",
                   "day_of_week", "is_weekend", "is_holiday", "season_encoded")


def anomaly_features(sales: DataFrame) -> DataFrame:
    """The ten model features per sales row, computed in one windowed pass.

    Rows with a null feature are left out after the windows are computed, so
    they still count as neighbours of other rows.

    Series are dealt out for the models here: Spark leaves out a later
    repartition by the same columns, and would pack them into a few tasks.
    """
    sales = sales.repartition(python_tasks(sales.sparkSession), *SERIES)
    w = series_window()
    w7 = w.rowsBetween(-6, 0)
    q = F.col("quantity_sold").cast("double")
    out = sales.select(
        "store_id", "product_id", "date", "product_name", "stock_level",
        q.alias("quantity_sold"), F.col("revenue").cast("double").alias("revenue"),
        F.avg(q).over(w7).alias("rolling_mean"),
        F.coalesce(F.stddev_samp(q).over(w7), F.lit(0.0)).alias("rolling_std"),
        F.coalesce(F.lag(q, 1).over(w), F.lit(0.0)).alias("lag_1"),
        F.coalesce(F.lag(q, 7).over(w), F.lit(0.0)).alias("lag_7"),
    )
    out = with_calendar(out, "date", with_day_of_week=True)
    return out.dropna(subset=list(FEATURE_COLUMNS))


def forecast_frame(sales: DataFrame) -> DataFrame:
    """``ds``, ``y`` (negatives clipped to 0) and the three calendar regressors per sales row."""
    q = F.col("quantity_sold").cast("double")
    out = sales.select("store_id", "product_id", F.col("date").alias("ds"),
                       F.when(q < 0, F.lit(0.0)).otherwise(q).alias("y"))
    return with_calendar(out, "ds")


def check_horizon(days: int) -> int:
    if days not in HORIZONS:
        raise ValueError(f"days must be one of {HORIZONS}, got {days!r}")
    return days


def future_calendar(sales: DataFrame, days: int = 14) -> DataFrame:
    """The ``days`` dates after each series' last sale, with calendar flags."""
    check_horizon(days)
    last = sales.groupBy(*SERIES).agg(F.max("date").alias("last_date"))
    out = last.select(*SERIES, F.explode(F.sequence(F.lit(1), F.lit(days))).alias("step"), "last_date") \
        .select(*SERIES, F.date_add("last_date", F.col("step")).alias("date"))
    return with_calendar(out, "date")
