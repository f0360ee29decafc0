"""Exploration queries over the gold tables: distinct values, ranges, totals,
grouped counts and top-k rankings.

Joins of the fact with a dimension aggregate the fact by the surrogate key
first; surrogate keys are unique, so the join then touches one row per key
instead of one row per sales line, and the hot keys of the fact are reduced by
map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import as_date, full_name, int_avg, month_diff, year_diff


def distinct_countries(cust: DataFrame) -> DataFrame:
    """Distinct countries of the customer dimension, NULL included."""
    return cust.select("country").distinct()


def distinct_categories(prod: DataFrame) -> DataFrame:
    """Distinct categories of the product dimension, NULL included."""
    return prod.select("category").distinct()


def product_hierarchy(prod: DataFrame) -> DataFrame:
    """Distinct (category, subcategory, product name), sorted, NULL first."""
    cols = ["category", "subcategory", "product_name"]
    return prod.select(*cols).distinct().orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def order_date_range(fact: DataFrame) -> DataFrame:
    """First and last order date and the span in calendar years and months."""
    bounds = fact.agg(F.min("order_date").alias("first_order_date"),
                      F.max("order_date").alias("last_order_date"))
    return bounds.select(
        "first_order_date", "last_order_date",
        year_diff("first_order_date", "last_order_date").alias("years_of_sale"),
        month_diff("first_order_date", "last_order_date").alias("months_of_sale"))


def customer_age_range(cust: DataFrame, now: dt.date | str | Column | None = None) -> DataFrame:
    """Earliest and latest birth dates and the lowest and highest age at ``now``."""
    age = year_diff(F.col("birthdate"), as_date(now))
    return cust.agg(
        F.min("birthdate").alias("oldest_birthdate"),
        F.min(age).alias("youngest_customer_age"),
        F.max("birthdate").alias("youngest_birthdate"),
        F.max(age).alias("oldest_customer_age"))


def total_sales(fact: DataFrame) -> DataFrame:
    return fact.agg(F.sum("sales_amount").cast("long").alias("total_sales"))


def total_items_sold(fact: DataFrame) -> DataFrame:
    return fact.agg(F.sum("quantity").cast("long").alias("total_items_sold"))


def average_price(fact: DataFrame) -> DataFrame:
    """Unweighted integer mean of the line price."""
    return fact.agg(int_avg("price").alias("average_price"))


def order_counts(fact: DataFrame) -> DataFrame:
    """Lines with an order number, and distinct order numbers."""
    return fact.agg(F.count("order_number").alias("total_orders"),
                    F.count_distinct("order_number").alias("distinct_orders"))


def product_counts(prod: DataFrame) -> DataFrame:
    return prod.agg(F.count("product_key").alias("total_products"),
                    F.count_distinct("product_key").alias("distinct_products"))


def customer_counts(cust: DataFrame) -> DataFrame:
    return cust.agg(F.count("customer_key").alias("total_customers"),
                    F.count_distinct("customer_key").alias("distinct_customers"))


def ordering_customers(fact: DataFrame, cust: DataFrame) -> DataFrame:
    """Number of dimension customers with at least one sale (a semi-join)."""
    buyers = fact.select("customer_key").where(F.col("customer_key").isNotNull()).distinct()
    return (cust.join(buyers, "customer_key", "left_semi")
            .agg(F.count_distinct("customer_key").alias("customers_with_orders")))


def key_metrics(fact: DataFrame, cust: DataFrame, prod: DataFrame) -> DataFrame:
    """Ten headline measures as (measure_name, measure_value) rows.

    One aggregate per table (three scans in all), each turned into rows with
    ``unpivot``.
    """
    fact_row = fact.agg(
        F.sum("sales_amount").cast("long").alias("Total Sales"),
        F.sum("quantity").cast("long").alias("Total Number Of Items Sold"),
        int_avg("price").alias("Average Selling Price"),
        F.count("order_number").alias("Total Number Of Orders"),
        F.count_distinct("order_number").alias("Total Orders Without Duplicates"),
        F.count_distinct("customer_key").alias("Total Customers Who Placed Order"),
    )
    prod_row = prod.agg(F.count("product_key").alias("Total Products"),
                        F.count_distinct("product_key").alias("Total Products Distinct"))
    cust_row = cust.agg(F.count("customer_key").alias("Total Number Of Customers"),
                        F.count_distinct("customer_key").alias(
                            "Total Number Of Distinct Customers"))

    def rows(df: DataFrame) -> DataFrame:
        df = df.select([F.col(f"`{c}`").cast("long").alias(c) for c in df.columns])
        return df.unpivot([], df.columns, "measure_name", "measure_value")

    order = ["Total Sales", "Total Number Of Items Sold", "Average Selling Price",
             "Total Number Of Orders", "Total Orders Without Duplicates", "Total Products",
             "Total Products Distinct", "Total Number Of Customers",
             "Total Number Of Distinct Customers", "Total Customers Who Placed Order"]
    position = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("measure_name"))
    return (rows(fact_row).unionByName(rows(prod_row)).unionByName(rows(cust_row))
            .orderBy(position).select("measure_name", "measure_value"))


def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
            .orderBy(F.col(name).desc(), F.col(key).asc_nulls_first()))


def customers_by_country(cust: DataFrame) -> DataFrame:
    """Dimension rows per country, largest first."""
    return _count_by(cust, "country", "total_customers")


def customers_by_gender(cust: DataFrame) -> DataFrame:
    """Dimension rows per resolved gender, largest first."""
    return _count_by(cust, "gender", "total_customers")


def products_by_category(prod: DataFrame) -> DataFrame:
    """Current products per category, largest first."""
    return _count_by(prod, "category", "total_products")


def average_cost_by_category(prod: DataFrame) -> DataFrame:
    """Integer mean cost per category, highest first."""
    return (prod.groupBy("category").agg(int_avg("cost").alias("average_cost"))
            .orderBy(F.col("average_cost").desc_nulls_last(), F.col("category").asc_nulls_first()))


def sales_by_product_key(fact: DataFrame, measure: str = "sales_amount",
                         name: str = "revenue") -> DataFrame:
    """Sum of a measure per product key (NULL key one group)."""
    return fact.groupBy("product_key").agg(F.sum(measure).cast("long").alias(name))


def sales_by_customer_key(fact: DataFrame, measure: str = "sales_amount",
                          name: str = "revenue") -> DataFrame:
    """Sum of a measure per customer key (NULL key one group)."""
    return fact.groupBy("customer_key").agg(F.sum(measure).cast("long").alias(name))


def revenue_by_category(fact: DataFrame, prod: DataFrame) -> DataFrame:
    """Revenue per category starting from the product dimension, highest first.

    An unsold category shows NULL; sales without a product do not count.
    """
    per_key = sales_by_product_key(fact.where(F.col("product_key").isNotNull()))
    joined = prod.select("product_key", "category").join(per_key, "product_key", "left")
    return (joined.groupBy("category")
            .agg(F.sum("revenue").cast("long").alias("total_revenue_generated"))
            .orderBy(F.col("total_revenue_generated").desc_nulls_last(),
                     F.col("category").asc_nulls_first()))


def category_sales_lines(fact: DataFrame, prod: DataFrame,
                         category: str = "Components") -> DataFrame:
    """Every sales line of one category with all fact and product columns."""
    chosen = prod.where(F.col("category") == F.lit(category))
    prod_cols = [c for c in prod.columns if c != "product_key"]
    return fact.join(chosen, "product_key", "inner").select(*fact.columns, *prod_cols)


def revenue_by_customer(fact: DataFrame, cust: DataFrame) -> DataFrame:
    """Revenue of every dimension customer, lowest first; NULL without sales."""
    per_key = sales_by_customer_key(fact.where(F.col("customer_key").isNotNull()),
                                    name="revenue_by_customer")
    return (cust.select("customer_key", full_name("first_name", "last_name", "")
                        .alias("customer_name"))
            .join(per_key, "customer_key", "left")
            .orderBy(F.col("revenue_by_customer").asc_nulls_first(),
                     F.col("customer_key").asc_nulls_first()))


def items_by_country(fact: DataFrame, cust: DataFrame) -> DataFrame:
    """Units sold per customer country starting from the dimension, lowest first."""
    per_key = sales_by_customer_key(fact.where(F.col("customer_key").isNotNull()),
                                    measure="quantity", name="items")
    return (cust.select("customer_key", "country").join(per_key, "customer_key", "left")
            .groupBy("country").agg(F.sum("items").cast("long").alias("number_of_items_sold"))
            .orderBy(F.col("number_of_items_sold").asc_nulls_first(),
                     F.col("country").asc_nulls_first()))


def revenue_by_product_name(fact: DataFrame, prod: DataFrame) -> DataFrame:
    """Revenue per product name as stored; sales without a product form a NULL group."""
    per_key = sales_by_product_key(fact)
    names = prod.select("product_key", "product_name")
    return (per_key.join(names, "product_key", "left")
            .groupBy("product_name").agg(F.sum("revenue").cast("long").alias("revenue_generated")))


def top_products(fact: DataFrame, prod: DataFrame, n: int = 5) -> DataFrame:
    """The n product names with the highest revenue, ranked 1..n."""
    order = [F.col("revenue_generated").desc_nulls_last(), F.col("product_name").asc_nulls_first()]
    top = revenue_by_product_name(fact, prod).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int")
                      .alias("product_ranking"), "product_name", "revenue_generated")


def bottom_products(fact: DataFrame, prod: DataFrame, n: int = 5) -> DataFrame:
    """The n product names with the lowest revenue among those sold."""
    order = [F.col("revenue_generated").asc_nulls_first(), F.col("product_name").asc_nulls_first()]
    return revenue_by_product_name(fact, prod).orderBy(*order).limit(n)


def top_customers(fact: DataFrame, n: int = 10) -> DataFrame:
    """The n customer keys with the highest revenue; the NULL key competes."""
    order = [F.col("revenue_generated").desc_nulls_last(), F.col("customer_key").asc_nulls_first()]
    return sales_by_customer_key(fact, name="revenue_generated").orderBy(*order).limit(n)


def fewest_order_customers(fact: DataFrame, n: int = 3) -> DataFrame:
    """The n customer keys with the fewest distinct orders, ranked 1..n."""
    counts = fact.groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("number_of_orders"))
    order = [F.col("number_of_orders").asc(), F.col("customer_key").asc_nulls_first()]
    low = counts.orderBy(*order).limit(n)
    return low.select("customer_key", "number_of_orders",
                      F.row_number().over(Window.orderBy(*order)).cast("int")
                      .alias("order_based_ranking"))
