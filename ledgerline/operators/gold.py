"""The gold star schema: customer and product dimensions and the sales fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import join_key
from ledgerline.operators.cleansing import UNKNOWN
from ledgerline.operators.keys import assign_surrogate_key

DIM_CUSTOMERS_COLUMNS = ("customer_key", "customer_id", "customer_number", "first_name",
                         "last_name", "country", "marital_status", "gender", "birthdate",
                         "create_date")
DIM_PRODUCTS_COLUMNS = ("product_key", "product_id", "product_number", "product_name",
                        "category_id", "category", "subcategory", "maintenance", "cost",
                        "product_line", "start_date")
FACT_SALES_COLUMNS = ("order_number", "product_key", "customer_key", "order_date",
                      "shipping_date", "due_date", "sales_amount", "quantity", "price")


def resolve_master(primary: Column, fallback: Column, unknown: str = UNKNOWN) -> Column:
    """The primary value unless it is the unknown label; then the fallback; then unknown."""
    return F.when(primary != F.lit(unknown), primary).otherwise(
        F.coalesce(fallback, F.lit(unknown)))


def customer_rows(customers: DataFrame, demographics: DataFrame,
                  locations: DataFrame) -> DataFrame:
    """Silver customers left-joined to both ERP tables, before numbering.

    Keys match ignoring case and trailing spaces.  Several ERP matches repeat
    the customer; none leaves NULLs.  Output keeps the silver column names plus
    ``gen``, ``bdate`` and ``cntry`` of the matches.
    """
    c = customers.withColumn("_ck", join_key("cst_key"))
    d = demographics.select(join_key("cid").alias("_ck"), "bdate", "gen")
    loc = locations.select(join_key("cid").alias("_ck"), "cntry")
    return c.join(d, "_ck", "left").join(loc, "_ck", "left").drop("_ck")


def customer_attributes(customers: DataFrame, demographics: DataFrame,
                        locations: DataFrame) -> DataFrame:
    """The rows of the customer dimension without their surrogate key."""
    return customer_rows(customers, demographics, locations).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        resolve_master(F.col("cst_gndr"), F.col("gen")).alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame,
                  locations: DataFrame) -> DataFrame:
    """Customer dimension with a dense surrogate key ordered by customer id."""
    rows = customer_attributes(customers, demographics, locations)
    order = ["customer_id", "customer_number", "first_name", "last_name", "marital_status",
             "create_date", "gender", "birthdate", "country"]
    return assign_surrogate_key(rows, order, "customer_key").select(*DIM_CUSTOMERS_COLUMNS)


def current_versions(products: DataFrame) -> DataFrame:
    """Latest version per (cat_id, prd_key) by start date, ties to the higher id.

    NULL keys form groups of their own.  ``max`` over a struct led by the start
    date is a hash aggregate with a map-side partial step, so a product with
    very many versions is reduced before the shuffle.
    """
    rest = ["prd_start_dt", "prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]
    picked = products.groupBy("cat_id", "prd_key").agg(
        F.max(F.struct(*[F.col(c) for c in rest])).alias("_v"))
    return picked.select(*[F.col("_v")[c].alias(c) if c in rest else F.col(c)
                           for c in products.columns])


def current_product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions left-joined to their categories, before numbering."""
    current = current_versions(products)
    cats = categories.select(F.col("id").alias("cat_id"), "cat", "subcat", "maintenance")
    return current.join(cats, "cat_id", "left")


def product_attributes(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The rows of the product dimension without their surrogate key."""
    return current_product_rows(products, categories).select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension with a dense surrogate key ordered by start date and number."""
    rows = product_attributes(products, categories)
    order = ["start_date", "product_number", "product_id", "product_name", "category_id",
             "category", "subcategory", "maintenance", "cost", "product_line"]
    return assign_surrogate_key(rows, order, "product_key").select(*DIM_PRODUCTS_COLUMNS)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales lines with natural keys swapped for the dimensions' surrogate keys.

    Products match on the product number ignoring case and trailing spaces,
    always the current version whatever the order date; customers match on the
    id.  Unmatched lines keep a NULL key, several matches repeat the line.  The
    joins carry no hint: Spark broadcasts a dimension by its measured size, and
    adaptive execution splits the partitions of hot keys in a shuffle join.
    """
    prod = products.where(F.col("product_number").isNotNull()).select(
        join_key("product_number").alias("_pk"), "product_key")
    cust = customers.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("_ck"), "customer_key")
    lines = sales.withColumn("_pk", join_key("sls_prd_key"))
    joined = (
        lines.join(prod, "_pk", "left")
        .join(cust, F.col("sls_cust_id") == F.col("_ck"), "left")
    )
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )
