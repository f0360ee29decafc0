"""Column expressions shared by the cleansing rules, the reports and the checks.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Integer division truncated toward zero; NULL for a zero or NULL divisor."""
    return F.call_function("div", col(numerator), F.nullif(col(denominator), F.lit(0)))


def int_avg(c: ColumnOrName) -> Column:
    """Aggregate: integer mean (sum of non-NULL values div their count)."""
    value = col(c).cast("long")
    return int_div(F.sum(value), F.count(value))


def year_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Calendar years between two dates, counting year boundaries only."""
    return F.year(col(end)) - F.year(col(start))


def month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Calendar months between two dates, counting month boundaries only.

    31 January to 1 February is one month.
    """
    return 12 * (F.year(col(end)) - F.year(col(start))) + F.month(col(end)) - F.month(col(start))


def hundredths(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator / denominator * 100, rounded half away from zero, as an exact long.

    Computed on 38-digit decimals so the quotient is exact; NULL for a zero or
    NULL denominator.
    """
    n = col(numerator).cast("decimal(38,0)")
    d = col(denominator).cast("decimal(38,0)")
    magnitude = F.call_function(
        "div", F.lit(200) * F.abs(n) + F.abs(d), F.nullif(F.lit(2) * F.abs(d), F.lit(0)))
    return (F.signum(n) * F.signum(d)).cast("long") * magnitude


def ratio2(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator / denominator rounded to 2 decimals, halves away from zero.

    The rounding is done on the exact quotient of the two integers, so it does
    not depend on binary floating point; the result is a double.
    """
    return (hundredths(numerator, denominator) / F.lit(100.0)).cast("double")


def percent_text(hundredths_value: ColumnOrName) -> Column:
    """A value in hundredths as text with no trailing zeros or point: 1250 -> '12.5'."""
    fixed = (col(hundredths_value).cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)")
    without_zeros = F.regexp_replace(fixed.cast("string"), r"0+$", "")
    return F.regexp_replace(without_zeros, r"\.$", "")


def join_key(c: ColumnOrName) -> Column:
    """Business-key form for matching: trailing spaces dropped, upper case."""
    return F.upper(F.rtrim(col(c)))


def full_name(first: ColumnOrName, last: ColumnOrName, sep: str = " ") -> Column:
    """first + sep + last, a NULL part read as empty text."""
    return F.concat_ws("", col(first), F.lit(sep), col(last))


def as_date(value: dt.date | str | Column | None) -> Column:
    """A date literal from a date, an ISO string or a column; None is today."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)
