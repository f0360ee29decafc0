"""Reusable cleansing steps, each a DataFrame-to-DataFrame or column function.

None of them shuffles except :func:`latest_per_key`, which aggregates with a
map-side partial aggregate, and :func:`next_start_minus_one`, a window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import as_date, int_div
from ledgerline.operators.keys import next_within

# Code labels of the cleansed layer.
MARITAL_STATUS_LABELS = {"S": "Single", "F": "Married"}
CRM_GENDER_LABELS = {"M": "Male", "F": "Female"}
PRODUCT_LINE_LABELS = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER_LABELS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
COUNTRY_NAMES = {"DE": "Germany", "US": "United States", "USA": "United States"}
UNKNOWN = "N/A"


def latest_per_key(df: DataFrame, keys: Sequence[str], newest: str,
                   ties: Sequence[str], drop_null_keys: bool = True) -> DataFrame:
    """Keep one row per key: the newest by ``newest``; a NULL date loses to any date.

    Ties on the date go to the row that sorts first on ``ties`` (ascending,
    NULL first).  Implemented as ``min`` over a struct whose first fields
    encode "dated, newest first", so it is an ordinary hash aggregate with a
    map-side partial step: a key holding a large share of the rows is reduced
    on every map task before the shuffle and never lands whole in one task.
    """
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    others = [c for c in df.columns if c not in keys]
    order = F.struct(
        F.col(newest).isNull().alias("_undated"),
        (-F.unix_date(F.col(newest))).alias("_age"),
        *[F.col(c) for c in ties],
        *[F.col(c) for c in others if c not in ties],
    ).alias("_pick")
    picked = df.groupBy(*keys).agg(F.min(order).alias("_pick"))
    return picked.select(*keys, *[F.col("_pick")[c].alias(c) for c in others]).select(df.columns)


def trim_spaces(c: str | Column) -> Column:
    """Leading and trailing U+0020 spaces removed; tabs and inner spaces kept."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: trim_spaces(c) for c in cols})


def code_label(c: str | Column, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Closed mapping on the trimmed, upper-cased code; unknown or NULL gives default."""
    code = F.upper(trim_spaces(c))
    expr = None
    for key, label in mapping.items():
        cond = code == F.lit(key)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def country_name(c: str | Column, mapping: Mapping[str, str] = COUNTRY_NAMES,
                 default: str = UNKNOWN) -> Column:
    """Open mapping: known codes expand, NULL or blank is the default, the rest pass trimmed."""
    text = trim_spaces(c)
    expr = F.when(text.isNull() | (text == F.lit("")), F.lit(default))
    for key, label in mapping.items():
        expr = expr.when(F.upper(text) == F.lit(key), F.lit(label))
    return expr.otherwise(text)


def category_code(raw_key: str | Column) -> Column:
    """Characters 1-5 of a raw product key with '-' turned into '_'."""
    c = F.col(raw_key) if isinstance(raw_key, str) else raw_key
    return F.translate(F.substring(c, 1, 5), "-", "_")


def product_number(raw_key: str | Column) -> Column:
    """The raw product key from character 7 to its end."""
    c = F.col(raw_key) if isinstance(raw_key, str) else raw_key
    return F.substr(c, F.lit(7))


def split_composite_key(df: DataFrame, col: str = "prd_key") -> DataFrame:
    """Split the raw product key into ``cat_id`` and ``prd_key``."""
    return df.withColumns({"cat_id": category_code(col), "prd_key": product_number(col)})


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    return df.fillna(dict(defaults))


def next_start_minus_one(df: DataFrame, keys: Sequence[str], start: str,
                         order: Sequence[str], name: str = "_next_start_minus_one") -> DataFrame:
    """Add ``name``: the next version's start minus one day within ``keys``
    (ordered by ``start`` then ``order``), NULL for the last version.

    Uses :func:`ledgerline.operators.keys.next_within`, which splits large keys
    over several tasks.
    """
    with_next = next_within(df, keys, [start, *order], start, "_next_start")
    return with_next.withColumn(name, F.date_sub(F.col("_next_start"), 1)).drop("_next_start")


def parse_int_date(c: str | Column) -> Column:
    """A yyyymmdd integer to a date; 0, negative, not 8 digits or impossible gives NULL.

    Year, month and day come from integer division and ``try_make_timestamp_ntz``
    rejects impossible dates (such as 20130231) with NULL: no text is built or
    parsed per row, and the expression stays small enough for generated code
    even when a filter refers to several parsed dates.
    """
    value = F.col(c) if isinstance(c, str) else c
    parts = (int_div(value, F.lit(10000)).cast("int"),
             (int_div(value, F.lit(100)) % 100).cast("int"),
             (value % 100).cast("int"))
    midnight = F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0), F.lit(0))
    return F.when(value.between(10000101, 99991231), midnight.cast("date"))


def parse_int_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: parse_int_date(c) for c in cols})


def repaired_sales(sales: str, quantity: str, price: str) -> Column:
    """Line amount: quantity x |price| when the amount is missing, not positive or
    differs from it, else the amount.

    Without a quantity or price there is nothing to compare with: a positive amount
    stays, any other becomes NULL.
    """
    s = F.col(sales).cast("long")
    expected = F.col(quantity).cast("long") * F.abs(F.col(price).cast("long"))
    bad = s.isNull() | (s <= 0) | (s != expected)
    return F.when(bad, expected).otherwise(s)


def repaired_price(sales: str, quantity: str, price: str) -> Column:
    """Unit price: the raw amount div quantity when the price is missing or not positive."""
    p = F.col(price).cast("long")
    derived = int_div(F.col(sales).cast("long"), F.col(quantity).cast("long"))
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p)


def repair_sales(df: DataFrame, sales: str = "sls_sales", quantity: str = "sls_quantity",
                 price: str = "sls_price") -> DataFrame:
    """Recompute a bad amount and a bad price; both rules read the raw values."""
    return df.withColumns({
        sales: repaired_sales(sales, quantity, price),
        price: repaired_price(sales, quantity, price),
    })


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Remove one leading ``prefix`` (case ignored); other values are unchanged."""
    value = F.col(c) if isinstance(c, str) else c
    return F.when(F.upper(value).startswith(prefix.upper()),
                  F.substr(value, F.lit(len(prefix) + 1))).otherwise(value)


def remove_all(c: str | Column, text: str) -> Column:
    value = F.col(c) if isinstance(c, str) else c
    return F.replace(value, F.lit(text), F.lit(""))


def null_future_dates(c: str, now: dt.date | str | Column | None = None) -> Column:
    """A date after ``now`` becomes NULL; very old dates stay."""
    return F.when(F.col(c) <= as_date(now), F.col(c))


# DataFrame-level forms of the steps above, for composing with ``DataFrame.transform``.

def dedup_latest(df: DataFrame, keys: Sequence[str], order_by: str,
                 ties: Sequence[str] = ()) -> DataFrame:
    """Newest row per key by ``order_by`` (NULL loses), NULL keys dropped."""
    return latest_per_key(df, keys, order_by, ties)


def standardize_codes(df: DataFrame, col: str, mapping: Mapping[str, str],
                      default: str = UNKNOWN) -> DataFrame:
    """Replace a code column by its label (closed mapping on the trimmed upper-cased code)."""
    return df.withColumn(col, code_label(col, mapping, default))


def standardize_country(df: DataFrame, col: str,
                        mapping: Mapping[str, str] = COUNTRY_NAMES) -> DataFrame:
    """Replace a country column by its expanded name (open mapping)."""
    return df.withColumn(col, country_name(col, mapping))


def derive_validity(df: DataFrame, keys: Sequence[str], start: str, end: str = "prd_end_dt",
                    order: Sequence[str] = ("prd_id",)) -> DataFrame:
    """Set ``end`` to the day before the next version's ``start`` within ``keys``."""
    return (next_start_minus_one(df, keys, start, order, "_end").drop(end)
            .withColumnRenamed("_end", end).select(df.columns))


def normalize_keys(df: DataFrame, col: str, strip: str | None = None,
                   remove: str | None = None) -> DataFrame:
    """Align ids: strip one leading prefix (case ignored) and/or remove a text everywhere."""
    value = F.col(col)
    if strip:
        value = strip_prefix(value, strip)
    if remove:
        value = remove_all(value, remove)
    return df.withColumn(col, value)


def parse_int_date_strict(c: str | Column) -> Column:
    """Like :func:`parse_int_date`, but an eight-digit value that is not a real
    calendar date fails the query instead of becoming NULL."""
    value = F.col(c) if isinstance(c, str) else c
    parsed = parse_int_date(value)
    impossible = value.between(10000101, 99991231) & parsed.isNull()
    return F.when(impossible, F.raise_error(
        F.concat(F.lit("impossible yyyymmdd date: "), value.cast("string")))).otherwise(parsed)
