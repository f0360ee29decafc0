"""Data-quality checks and profiles.

A check returns the offending rows (empty means it passes); a profile returns
distinct values to review.  Anti-joins compare business keys ignoring case and
trailing spaces, never report a NULL probe, and are not silenced by NULLs
among the reference keys (unlike ``NOT IN``).  Reference keys are reduced to
their distinct values first, so a hot key costs one row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import as_date, join_key
from ledgerline.operators.aggregates import beside_lines
from ledgerline.operators.cleansing import (
    category_code,
    parse_int_date,
    product_number,
    strip_prefix,
)
from ledgerline.operators.gold import (
    current_product_rows,
    customer_rows,
    resolve_master,
)


def missing_from(probe: DataFrame, probe_key: Column, reference_keys: DataFrame,
                 null_aware: bool = False) -> DataFrame:
    """Rows of ``probe`` whose non-NULL key matches no reference key.

    ``reference_keys`` has one column of already normalized keys.  With
    ``null_aware`` the result follows SQL's ``NOT IN`` instead: nothing is
    reported once a reference key is NULL, and every row (NULL probes too)
    when there are no reference keys.  Both facts come from scalar subqueries
    over the reference keys, so no row is paired with the whole reference set.
    """
    keys = reference_keys.toDF("_ref")
    refs = keys.where(F.col("_ref").isNotNull()).distinct()
    probed = probe.withColumn("_probe", probe_key)
    if not null_aware:
        probed = probed.where(F.col("_probe").isNotNull())
    anti = probed.join(refs, F.col("_probe") == F.col("_ref"), "left_anti")
    if null_aware:
        total = keys.select(F.count(F.lit(1))).scalar()
        nulls = keys.select(F.count_if(F.col("_ref").isNull())).scalar()
        anti = anti.where((total == 0) | ((nulls == 0) & F.col("_probe").isNotNull()))
    return anti.drop("_probe")


def check_primary_key(df: DataFrame, keys: Sequence[str] = ("prd_id",)) -> DataFrame:
    """Key values (NULL one value) occurring more than once, or NULL keys."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    any_null = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 \
        else F.col(keys[0]).isNull()
    return counts.where((F.col("row_count") > 1) | any_null)


def check_whitespace(df: DataFrame, col: str = "prd_nm", trailing: bool = False) -> DataFrame:
    """Rows whose text starts (or, with ``trailing``, also ends) with a space."""
    cond = F.col(col).startswith(" ")
    if trailing:
        cond = cond | F.col(col).endswith(" ")
    return df.where(cond)


def profile_domain(columns: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Distinct values of several columns as (column_name, value) rows.

    ``columns`` holds (label, frame, column) triples.
    """
    parts = [df.select(F.lit(label).alias("column_name"), F.col(c).cast("string").alias("value"))
             .distinct() for label, df, c in columns]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def check_non_negative(df: DataFrame, col: str = "prd_cost") -> DataFrame:
    """Rows whose number is NULL or negative."""
    return df.where(F.col(col).isNull() | (F.col(col) < 0))


def check_validity_order(df: DataFrame, start: str = "prd_start_dt",
                         end: str = "prd_end_dt") -> DataFrame:
    """Rows whose end date falls before their start date."""
    return df.where(F.col(end) < F.col(start))


RAW_PRODUCT_OUTPUT = ("prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line",
                      "prd_start_dt", "prd_end_dt")


def check_unknown_category(products: DataFrame, categories: DataFrame,
                           null_aware: bool = False) -> DataFrame:
    """Raw product rows whose derived category code has no category row."""
    probe = products.withColumn("cat_id", category_code("prd_key"))
    bad = missing_from(probe, join_key("cat_id"), categories.select(join_key("id")),
                       null_aware)
    return bad.select("prd_id", "prd_key", "cat_id", "prd_nm", "prd_cost", "prd_line",
                      "prd_start_dt", "prd_end_dt")


def check_unsold_products(products: DataFrame, sales: DataFrame,
                          null_aware: bool = False) -> DataFrame:
    """Raw product versions whose product number never appears in the sales feed."""
    probe = products.withColumns({"cat_id": category_code("prd_key"),
                                  "prd_key": product_number("prd_key")})
    bad = missing_from(probe, join_key("prd_key"), sales.select(join_key("sls_prd_key")),
                       null_aware)
    return bad.select(*RAW_PRODUCT_OUTPUT)


PREVIEW_KEYS = ("AC-HE-HL-U509-R", "AC-HE-HL-U509")


def preview_validity(products: DataFrame, keys: Sequence[str] = PREVIEW_KEYS) -> DataFrame:
    """Raw and derived end dates side by side for chosen raw product keys."""
    chosen = products.where(F.col("prd_key").isin(list(keys)))
    w = Window.partitionBy("prd_key").orderBy(
        *[F.col(c).asc_nulls_first() for c in
          ("prd_start_dt", "prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")])
    return chosen.select(
        "prd_id", category_code("prd_key").alias("cat_id"),
        product_number("prd_key").alias("prd_key"), "prd_nm", "prd_cost", "prd_line",
        "prd_start_dt", "prd_end_dt",
        (F.lead("prd_start_dt").over(w) - F.expr("INTERVAL 1 DAY")).alias("prd_end_dt_test"))


def check_sales_product(sales: DataFrame, products: DataFrame,
                        null_aware: bool = False) -> DataFrame:
    """Raw sales lines whose product number matches no cleansed product version."""
    return missing_from(sales, join_key("sls_prd_key"), products.select(join_key("prd_key")),
                        null_aware)


def check_sales_customer(sales: DataFrame, customers: DataFrame,
                         null_aware: bool = False) -> DataFrame:
    """Raw sales lines whose customer id matches no cleansed customer."""
    return missing_from(sales, F.col("sls_cust_id"), customers.select("cst_id"),
                        null_aware)


INT_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def _int_dates(sales: DataFrame, cols: Sequence[str]) -> DataFrame:
    long = sales.select(*cols).unpivot([], list(cols), "date_column", "value")
    return long.where(F.col("value").isNotNull())


def bad_int_date_format(value: Column) -> Column:
    return (value <= 0) | (F.length(value.cast("string")) != 8)


def outside_int_date_range(value: Column, lo: int = 19900612, hi: int = 20261015) -> Column:
    return (value < lo) | (value > hi)


def order_out_of_sequence(order: Column, ship: Column, due: Column) -> Column:
    return (order >= ship) | (order >= due)


def inconsistent_amounts(s: Column, q: Column, p: Column) -> Column:
    product = q.cast("long") * p.cast("long")
    return (s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0)
            | (s.cast("long") != product))


def check_int_date_format(sales: DataFrame, cols: Sequence[str] = INT_DATE_COLUMNS) -> DataFrame:
    """Integer dates that are zero, negative or not eight digits; 0 shows as NULL."""
    long = _int_dates(sales, cols)
    bad = bad_int_date_format(F.col("value"))
    return long.where(bad).select(
        "date_column", F.nullif(F.col("value"), F.lit(0)).cast("int").alias("bad_value"))


def check_int_date_range(sales: DataFrame, cols: Sequence[str] = INT_DATE_COLUMNS,
                         lo: int = 19900612, hi: int = 20261015) -> DataFrame:
    """Integer dates outside [lo, hi], compared as numbers; 0 shows as NULL."""
    long = _int_dates(sales, cols)
    return long.where(outside_int_date_range(F.col("value"), lo, hi)).select(
        "date_column", F.nullif(F.col("value"), F.lit(0)).cast("int").alias("bad_value"))


def check_order_sequence(sales: DataFrame) -> DataFrame:
    """Cleansed lines whose order date is on or after the ship or due date."""
    return sales.where(order_out_of_sequence(
        F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")))


def check_sales_consistency(sales: DataFrame) -> DataFrame:
    """Distinct raw (amount, quantity, price) triples breaking amount = quantity x price
    or holding a missing or non-positive value."""
    bad = inconsistent_amounts(*(F.col(c) for c in ("sls_sales", "sls_quantity", "sls_price")))
    return sales.where(bad).select("sls_sales", "sls_quantity", "sls_price").distinct()


def lines_without_match(sales: DataFrame, key: Column, reference: DataFrame, reference_key: Column) -> DataFrame:
    """How many lines have a non-NULL ``key`` that ``reference`` lacks, in the column ``violations``.

    Lines are counted per key before the lookup, so only keys and counts are shuffled.
    """
    per_key = (sales.select(key.alias("_key")).where(F.col("_key").isNotNull())
               .groupBy("_key").agg(F.count(F.lit(1)).alias("_lines")))
    known = reference.select(reference_key.alias("_known"))
    return (per_key.join(known, F.col("_key") == F.col("_known"), "left_anti")
            .agg(F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("violations")))


def sales_line_check_counts(sales: DataFrame, products: DataFrame,
                            customers: DataFrame) -> DataFrame:
    """Violation counts of five checks over raw sales lines.

    Equal to counting the rows of :func:`check_int_date_format`,
    :func:`check_int_date_range`, :func:`check_order_sequence` (on the
    cleansed dates), :func:`check_sales_product`
    and :func:`check_sales_customer`.  The three date checks are one aggregate over
    a single scan, which shuffles nothing but its counts; the two key lookups read
    one column each (see :func:`lines_without_match`), so no line travels with its dates.
    :func:`check_sales_consistency` counts distinct amounts and has a scan of its own too.
    Returns ``(check_name, violations)`` rows.
    """
    def per_column(pred) -> Column:
        return sum((F.col(c).isNotNull() & pred(F.col(c))).cast("long") for c in INT_DATE_COLUMNS)

    dates = [parse_int_date(c) for c in INT_DATE_COLUMNS]
    counts = sales.agg(
        F.sum(per_column(bad_int_date_format)).alias("check_int_date_format"),
        F.sum(per_column(outside_int_date_range)).alias("check_int_date_range"),
        F.count_if(order_out_of_sequence(*dates)).alias("check_order_sequence"),
    )
    names = counts.columns
    counts = counts.select([F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in names])
    out = counts.unpivot([], names, "check_name", "violations")
    for name, found in (
            ("check_sales_product", lines_without_match(sales, join_key("sls_prd_key"), products, join_key("prd_key"))),
            ("check_sales_customer", lines_without_match(sales, F.col("sls_cust_id"), customers, F.col("cst_id")))):
        out = out.unionByName(found.select(F.lit(name).alias("check_name"), "violations"))
    return out


def check_demographics_customer(demographics: DataFrame, customers: DataFrame,
                                null_aware: bool = False) -> DataFrame:
    """Raw ERP demographic rows whose aligned id matches no cleansed customer number."""
    probe = demographics.withColumn("cid", strip_prefix("cid", "NAS"))
    bad = missing_from(probe, join_key("cid"), customers.select(join_key("cst_key")),
                       null_aware)
    return bad.select("cid", "bdate", "gen")


def check_birthdate_range(demographics: DataFrame, now: dt.date | str | Column | None = None,
                          lo: dt.date | str = "1926-01-01") -> DataFrame:
    """Raw birth dates before ``lo`` or after ``now``, sorted."""
    b = F.col("bdate")
    return (demographics.where((b < as_date(lo)) | (b > as_date(now))).select("bdate")
            .orderBy("bdate"))


def check_customer_fanout(customers: DataFrame, demographics: DataFrame,
                          locations: DataFrame) -> DataFrame:
    """Customer ids that the ERP joins of the customer dimension repeat."""
    rows = customer_rows(customers, demographics, locations)
    return (rows.groupBy("cst_id").agg(F.count(F.lit(1)).alias("duplicate_count"))
            .where(F.col("duplicate_count") > 1))


def check_product_fanout(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product numbers occurring more than once among current versions after the
    category join."""
    rows = current_product_rows(products, categories)
    return (rows.groupBy("prd_key").agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def profile_gender_sources(customers: DataFrame, demographics: DataFrame,
                           locations: DataFrame) -> DataFrame:
    """Distinct (CRM gender, ERP gender, resolved gender) triples."""
    rows = customer_rows(customers, demographics, locations)
    return rows.select("cst_gndr", "gen",
                       resolve_master(F.col("cst_gndr"), F.col("gen")).alias("new_gen")).distinct()


def profile_version_counts(products: DataFrame) -> DataFrame:
    """Distinct (category code, versions per product) pairs."""
    counts = products.groupBy("cat_id", "prd_key").agg(F.count(F.lit(1)).alias("version_count"))
    return counts.select("cat_id", "version_count").distinct()


def unmatched_keys(fact: DataFrame, dimension: DataFrame, key: str, found: str) -> DataFrame:
    """The non-NULL keys of ``fact`` that match no dimension row, in the column ``found``."""
    used = fact.select(F.col(key).alias(found)).where(F.col(found).isNotNull()).distinct()
    return beside_lines(used.join(dimension, F.col(found) == dimension[key], "left_anti"))


def check_fact_integrity(fact: DataFrame, cust: DataFrame, prod: DataFrame) -> DataFrame:
    """Fact rows whose customer or product key is NULL or matches no dimension row.

    Only the distinct keys meet the dimensions; the few unmatched ones then come to the lines.
    """
    joined = (fact.join(unmatched_keys(fact, cust, "customer_key", "_ck"), F.col("customer_key") == F.col("_ck"), "left")
              .join(unmatched_keys(fact, prod, "product_key", "_pk"), F.col("product_key") == F.col("_pk"), "left"))
    return joined.where(F.col("customer_key").isNull() | F.col("product_key").isNull()
                        | F.col("_ck").isNotNull() | F.col("_pk").isNotNull()).select(*fact.columns)


def scorecard(checks: dict[str, Callable[[], DataFrame]],
              counted: Sequence[DataFrame] = ()) -> DataFrame:
    """One row per check: its violation count and whether it passed.

    ``checks`` build offending-row frames that are counted here; ``counted``
    are frames already holding ``(check_name, violations)`` rows.  Everything
    is unioned into one plan, so a single action runs every check over the
    same input frames.
    """
    parts = [build().agg(F.count(F.lit(1)).alias("violations"))
             .select(F.lit(name).alias("check_name"), "violations")
             for name, build in checks.items()]
    parts += [df.select("check_name", F.col("violations").cast("long")) for df in counted]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("check_name", "violations",
                      (F.col("violations") == 0).alias("passed"))


def column_inventory(df: DataFrame) -> DataFrame:
    """Name, 1-based position, SQL type and NULL count of every column of ``df``.

    All NULL counts come from one aggregate over the table; the schema supplies
    names and types.
    """
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}")
                      for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(f.name).alias("column_name"),
                        F.lit(i + 1).cast("int").alias("ordinal_position"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"n{i}").cast("long").alias("null_count"))
               for i, f in enumerate(fields)]
    return counts.select(F.inline(F.array(*entries)))
