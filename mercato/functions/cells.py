"""Column expressions for raw text cells: blanks, numbers, dates, money.

Raw uploads arrive as text.  These helpers turn a text column into typed
values with built-in Spark expressions only, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that count as missing besides empty and white space.
MISSING_MARKERS = ["NA", "N/A", "null", "NaN"]

# A plain signed decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A year-month-day date with a four-digit year and one- or two-digit month and day.
LOOSE_YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# The same with exactly two-digit month and day.
STRICT_YMD = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Wide enough for any realistic quantity or amount while keeping exact arithmetic.
WIDE_DECIMAL = "decimal(38,10)"
MONEY = "decimal(18,2)"


# Characters removed from both ends of a cell: space, tab, newline, carriage
# return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def strip(col: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and newlines included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def is_blank(col: Column | str) -> Column:
    """True for null, empty, white space or a missing-value marker."""
    return stripped_is_blank(strip(col))


def stripped_is_blank(s: Column) -> Column:
    """``is_blank`` for a column that is already stripped."""
    return F.coalesce(s.isin("", *MISSING_MARKERS), F.lit(True))


def stripped_is_number(s: Column) -> Column:
    """Whether a stripped cell is a plain number, however many digits it has."""
    return F.coalesce(s.rlike(PLAIN_NUMBER), F.lit(False))


def stripped_number(s: Column) -> Column:
    """``to_number`` for a column that is already stripped."""
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast(WIDE_DECIMAL))


def stripped_ymd(s: Column, strict: bool = False) -> Column:
    """``parse_ymd`` for a column that is already stripped."""
    # The pattern admits only year-month-day text, which Spark's date cast
    # reads with one- or two-digit month and day; impossible dates give null.
    return F.when(s.rlike(STRICT_YMD if strict else LOOSE_YMD), s.try_cast("date"))


def nonblank_text(col: Column | str) -> Column:
    """Stripped text, or null when the cell is blank."""
    return F.when(~is_blank(col), strip(col))


def is_plain_number(col: Column | str) -> Column:
    return F.coalesce(strip(col).rlike(PLAIN_NUMBER), F.lit(False))


def to_number(col: Column | str) -> Column:
    """Exact decimal value of a plain number cell, else null."""
    return F.when(is_plain_number(col), strip(col).try_cast(WIDE_DECIMAL))


def to_double(col: Column | str) -> Column:
    return F.when(is_plain_number(col), strip(col).try_cast("double"))


def parse_ymd(col: Column | str, strict: bool = False) -> Column:
    """A real calendar date written year-month-day, else null.

    ``strict`` requires two-digit month and day (``yyyy-MM-dd``)."""
    s = strip(col)
    pattern = STRICT_YMD if strict else LOOSE_YMD
    return F.when(s.rlike(pattern), s.try_cast("date"))


def round_money(col: Column) -> Column:
    """Round half away from zero to cents, as decimal(18,2); null if it does not fit."""
    return F.round(col.try_cast(WIDE_DECIMAL), 2).try_cast(MONEY)


def round_half_up(col: Column, places: int) -> Column:
    """Round a double half away from zero to ``places`` decimals, as a double."""
    return F.round(col.cast(WIDE_DECIMAL), places).cast("double")


def truncate_long(col: Column) -> Column:
    """Truncate toward zero to a long; null if it does not fit."""
    return col.try_cast(WIDE_DECIMAL).try_cast("long")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def header_names(header: Column | str) -> Column:
    """A CSV header line split on commas, each name stripped."""
    h = F.col(header) if isinstance(header, str) else header
    return F.transform(F.split(h, ","), lambda x: F.btrim(x, F.lit(WHITESPACE)))
