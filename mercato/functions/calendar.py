"""Calendar flags used as model regressors and dashboard filters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Public holidays flagged by default (New Year, a festival day, Christmas 2026).
DEFAULT_HOLIDAYS = ("2026-01-01", "2026-10-24", "2026-12-25")


def day_of_week(date: Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(date).cast("int")


def weekend_flag(date: Column) -> Column:
    return (F.weekday(date) >= 5).cast("int")


def holiday_flag(date: Column, holidays: Iterable[str] = DEFAULT_HOLIDAYS, sundays: bool = True) -> Column:
    days = [F.lit(dt.date.fromisoformat(d)) for d in holidays]
    flag = date.isin(*days) if days else F.lit(False)
    if sundays:
        flag = flag | (F.weekday(date) == 6)
    return flag.cast("int")


def season_code(date: Column) -> Column:
    """0 winter (Dec-Feb), 1 summer (Mar-Jun), 2 monsoon (Jul-Sep), 3 festive (Oct-Nov)."""
    m = F.month(date)
    return (F.when(m.isin(12, 1, 2), 0).when(m.between(3, 6), 1)
            .when(m.between(7, 9), 2).otherwise(3)).cast("int")


def with_calendar(df: DataFrame, date_col: str = "date", holidays: Iterable[str] = DEFAULT_HOLIDAYS,
                  sundays: bool = True, with_day_of_week: bool = False) -> DataFrame:
    d = F.col(date_col)
    cols = {}
    if with_day_of_week:
        cols["day_of_week"] = day_of_week(d)
    cols["is_weekend"] = weekend_flag(d)
    cols["is_holiday"] = holiday_flag(d, holidays, sundays)
    cols["season_encoded"] = season_code(d)
    return df.withColumns(cols)
