"""The six cleansed (silver) tables, each built from one raw table.

Only :func:`silver_customers` (one aggregate) and :func:`silver_products` (one
window over product versions) shuffle; the other four are map-only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.cleansing import (
    CRM_GENDER_LABELS,
    ERP_GENDER_LABELS,
    MARITAL_STATUS_LABELS,
    PRODUCT_LINE_LABELS,
    category_code,
    code_label,
    country_name,
    latest_per_key,
    next_start_minus_one,
    null_future_dates,
    parse_int_date,
    product_number,
    remove_all,
    repaired_price,
    repaired_sales,
    strip_prefix,
    trim_spaces,
)

SILVER_TABLES = ("silver_customers", "silver_products", "silver_sales",
                 "silver_demographics", "silver_locations", "silver_categories")


CUSTOMER_TIES = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")


def latest_customer_rows(crm_cust_info: DataFrame) -> DataFrame:
    """The raw row kept for each customer id (see :func:`silver_customers`).

    The choice is a ``min`` per id, so it is associative and idempotent:
    choosing among earlier winners and new rows gives the same winner as
    choosing among all rows at once.
    """
    return latest_per_key(crm_cust_info, keys=["cst_id"], newest="cst_create_date",
                          ties=list(CUSTOMER_TIES))


def cleanse_customers(latest: DataFrame, *extra: Column | str) -> DataFrame:
    """Silver columns of kept raw customer rows, followed by any ``extra`` columns."""
    return latest.select(
        F.col("cst_id").cast("long").alias("cst_id"),
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        code_label("cst_marital_status", MARITAL_STATUS_LABELS).alias("cst_marital_status"),
        code_label("cst_gndr", CRM_GENDER_LABELS).alias("cst_gndr"),
        "cst_create_date",
        *extra,
    )


def silver_customers(crm_cust_info: DataFrame) -> DataFrame:
    """Newest row per customer id, trimmed names and standard code labels.

    Rows without an id are dropped.  A NULL create date loses to any date; ties
    go to the row that sorts first on the raw key, names and codes.
    """
    return cleanse_customers(latest_customer_rows(crm_cust_info))


def silver_products(crm_prd_info: DataFrame) -> DataFrame:
    """Every product version with its key split, cost filled, line labelled and
    validity derived: a version ends the day before the next version of the same
    raw key starts (ordered by start, then version id); the last stays open."""
    start = F.col("prd_start_dt").cast("date")
    ranked = next_start_minus_one(
        crm_prd_info.withColumn("_start", start), ["prd_key"], "_start",
        ["prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"], "_end")
    return ranked.select(
        F.col("prd_id").cast("long").alias("prd_id"),
        category_code("prd_key").alias("cat_id"),
        product_number("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost").cast("long"), F.lit(0).cast("long")).alias("prd_cost"),
        code_label("prd_line", PRODUCT_LINE_LABELS).alias("prd_line"),
        F.col("_start").alias("prd_start_dt"),
        F.col("_end").alias("prd_end_dt"),
    )


def silver_sales(crm_sales_details: DataFrame) -> DataFrame:
    """Order lines with real dates and repaired amounts and prices; no line is dropped."""
    return crm_sales_details.select(
        "sls_ord_num",
        "sls_prd_key",
        F.col("sls_cust_id").cast("long").alias("sls_cust_id"),
        parse_int_date("sls_order_dt").alias("sls_order_dt"),
        parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_int_date("sls_due_dt").alias("sls_due_dt"),
        repaired_sales("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        F.col("sls_quantity").cast("int").alias("sls_quantity"),
        repaired_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    )


def silver_demographics(erp_cust_az12: DataFrame,
                        now: dt.date | str | Column | None = None) -> DataFrame:
    """ERP demographics with ids aligned to the CRM (one leading 'NAS' removed),
    future birth dates dropped and gender labelled; not deduplicated."""
    return erp_cust_az12.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_future_dates("bdate", now).alias("bdate"),
        code_label("gen", ERP_GENDER_LABELS).alias("gen"),
    )


def silver_locations(erp_loc_a101: DataFrame) -> DataFrame:
    """ERP locations with every '-' removed from the id and country codes expanded."""
    return erp_loc_a101.select(
        remove_all("cid", "-").alias("cid"),
        country_name("cntry").alias("cntry"),
    )


def silver_categories(erp_px_cat_g1v2: DataFrame) -> DataFrame:
    """The category feed, unchanged."""
    return erp_px_cat_g1v2.select("id", "cat", "subcat", "maintenance")


#: The raw table of each silver table.
SILVER_SOURCES = {
    "silver_customers": "crm_cust_info",
    "silver_products": "crm_prd_info",
    "silver_sales": "crm_sales_details",
    "silver_demographics": "erp_cust_az12",
    "silver_locations": "erp_loc_a101",
    "silver_categories": "erp_px_cat_g1v2",
}

_BUILDERS = {
    "silver_customers": silver_customers,
    "silver_products": silver_products,
    "silver_sales": silver_sales,
    "silver_locations": silver_locations,
    "silver_categories": silver_categories,
}


def silver_table(name: str, raw: DataFrame,
                 now: dt.date | str | Column | None = None) -> DataFrame:
    """The silver table ``name`` from its raw table (see ``SILVER_SOURCES``)."""
    if name == "silver_demographics":
        return silver_demographics(raw, now)
    return _BUILDERS[name](raw)


class SilverTables(Mapping):
    """The six silver tables of the six raw tables, each built when first asked for."""

    def __init__(self, raw: Mapping[str, DataFrame], now: dt.date | str | Column | None = None):
        self._raw, self._now = raw, now
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = silver_table(name, self._raw[SILVER_SOURCES[name]], self._now)
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SILVER_SOURCES)

    def __len__(self) -> int:
        return len(SILVER_SOURCES)
