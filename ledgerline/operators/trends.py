"""Change over time, cumulative measures, shares and segments.

Every window here runs over an already aggregated result (one row per month,
year, product name or category), never over raw sales lines, so no window
gathers unaggregated rows in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import full_name, hundredths, int_div, join_key, month_diff, percent_text, ratio2
from ledgerline.operators.aggregates import beside_lines
from ledgerline.operators.explore import sales_by_product_key


def dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_date").isNotNull())


def _period_totals(fact: DataFrame, period: Column, name: str) -> DataFrame:
    return (dated(fact).groupBy(period.alias(name)).agg(
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.sum("quantity").cast("long").alias("total_quantity"))
        .orderBy(name))


def sales_by_year(fact: DataFrame) -> DataFrame:
    """Sales, distinct buying customers and units per year of dated lines."""
    return _period_totals(fact, F.year("order_date"), "year")


def sales_by_month(fact: DataFrame) -> DataFrame:
    """Sales, distinct buying customers and units per month (first day) of dated lines."""
    return _period_totals(fact, F.trunc("order_date", "month"), "order_date")


def _in_range(first: dt.date, stop: dt.date) -> Column:
    # A plain date range, so Parquet min/max statistics can skip row groups.
    return (F.col("order_date") >= F.lit(first)) & (F.col("order_date") < F.lit(stop))


def year_coverage(fact: DataFrame, year: int = 2014) -> DataFrame:
    """First and last order date, month span and sales within one calendar year."""
    rows = fact.where(_in_range(dt.date(year, 1, 1), dt.date(year + 1, 1, 1)))
    agg = rows.agg(F.min("order_date").alias("first_order_date"),
                   F.max("order_date").alias("last_order_date"),
                   F.sum("sales_amount").cast("long").alias("total_sales"))
    return agg.select("first_order_date", "last_order_date",
                      month_diff("first_order_date", "last_order_date").alias("months_of_sale"),
                      "total_sales")


def month_coverage(fact: DataFrame, year: int = 2013, month: int = 1) -> DataFrame:
    """First and last order date and sales within one calendar month."""
    first = dt.date(year, month, 1)
    stop = dt.date(year + (month == 12), month % 12 + 1, 1)
    return fact.where(_in_range(first, stop)).agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("sales_amount").cast("long").alias("total_sales"))


def month_across_years(fact: DataFrame, month: int = 1) -> DataFrame:
    """One calendar month's sales in each year that has it."""
    return (fact.where(F.month("order_date") == F.lit(month))
            .groupBy(F.year("order_date").alias("year"))
            .agg(F.sum("sales_amount").cast("long").alias("total_sales"))
            .orderBy("year"))


NO_PREVIOUS = "N/A - No Previous Year Data"


def growth_text(current: Column, previous: Column) -> Column:
    """'Increase By: <pct> %' or 'Decrease By: <pct> %' against the previous value."""
    change = F.abs(current - previous).cast("decimal(38,0)") * 100
    pct = percent_text(hundredths(change, previous))
    return (F.when(previous.isNull() | (previous == 0), F.lit(NO_PREVIOUS))
            .when(current >= previous, F.concat(F.lit("Increase By: "), pct, F.lit(" %")))
            .otherwise(F.concat(F.lit("Decrease By: "), pct, F.lit(" %"))))


def same_month_growth(fact: DataFrame) -> DataFrame:
    """Sales and customer change against the same month of the previous year with data."""
    monthly = dated(fact).groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month_of_year")
    ).agg(F.sum("sales_amount").cast("long").alias("total_sales"),
          F.count_distinct("customer_key").alias("number_of_customers"))
    w = Window.partitionBy("month_of_year").orderBy("year")
    prev_sales = F.lag("total_sales").over(w)
    prev_customers = F.lag("number_of_customers").over(w)
    return monthly.select(
        "year", "month_of_year", "total_sales", "number_of_customers",
        growth_text(F.col("total_sales"), prev_sales).alias("sales_growth_trend"),
        growth_text(F.col("number_of_customers"), prev_customers).alias("customer_growth_trend"),
    ).orderBy("year", "month_of_year")


YEAR_START_MARK = "YRT_Satrts_Here"


def running_sales(fact: DataFrame, reset: str = "month") -> DataFrame:
    """Monthly sales with a running total, a resetting total and a January marker.

    ``reset='month'`` restarts the second total every month (so it equals the
    month's sales); ``reset='year'`` gives a year-to-date total.
    """
    monthly = (dated(fact).groupBy(F.trunc("order_date", "month").alias("month_year_combo"))
               .agg(F.sum("sales_amount").cast("long").alias("total_sales")))
    upto = (Window.unboundedPreceding, Window.currentRow)
    overall = Window.orderBy("month_year_combo").rowsBetween(*upto)
    reset_key = F.col("month_year_combo") if reset == "month" else F.year("month_year_combo")
    within = Window.partitionBy(reset_key).orderBy("month_year_combo").rowsBetween(*upto)
    return monthly.select(
        "month_year_combo", "total_sales",
        F.sum("total_sales").over(overall).cast("long").alias("running_total"),
        F.sum("total_sales").over(within).cast("long").alias("yearly_running_total"),
        F.when(F.month("month_year_combo") == 1, F.lit(YEAR_START_MARK)).otherwise(F.lit(""))
        .alias("check_point"),
    ).orderBy("month_year_combo")


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each month's new buyers who order again, by months since their first order.

    The lines are reduced to the set of ordering months of each customer, which is
    bounded by the calendar, before cohorts are counted.
    """
    month = F.trunc("order_date", "month")
    customers = dated(fact).where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.min(month).alias("cohort_month"), F.collect_set(month).alias("_months"))
    active = (customers.select("cohort_month", F.explode("_months").alias("_month"))
              .groupBy("cohort_month", month_diff("cohort_month", "_month").alias("months_since_first"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    # Every customer is active in the first month, so that row holds the size.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_since_first", "cohort_size", "active_customers",
        ratio2(F.col("active_customers") * 100, "cohort_size").alias("retention_percent"))


def sales_margin(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Yearly margin by category, each line costed with the product version of its order date.

    The arguments are silver tables.  Of several versions valid on a day the one that
    started last counts.  Lines without a version, an amount or a quantity are in no sum;
    they are counted in ``lines_without_margin``.  Lines are summed by product and day
    before they meet the versions, so a product with many lines is no hot key.
    """
    whole = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    days = (sales.where(F.col("sls_order_dt").isNotNull())
            .groupBy(join_key("sls_prd_key").alias("_product"), F.col("sls_order_dt").alias("_day"))
            .agg(F.count(F.lit(1)).alias("_lines"), F.count_if(whole).alias("_whole"),
                 F.coalesce(F.sum(F.when(whole, F.col("sls_sales"))), F.lit(0)).alias("_sales"),
                 F.coalesce(F.sum(F.when(whole, F.col("sls_quantity"))), F.lit(0)).alias("_quantity")))
    names = categories.groupBy(join_key("id").alias("_id")).agg(F.min("cat").alias("category"))
    versions = products.select(
        join_key("prd_key").alias("_key"), "prd_start_dt", "prd_end_dt",
        F.struct((-F.unix_date("prd_start_dt")).alias("age"), F.col("prd_id").isNull().alias("unnumbered"),
                 (-F.col("prd_id")).alias("number"), "cat_id", "prd_cost").alias("_version"))
    valid = ((F.col("_product") == F.col("_key")) & (F.col("prd_start_dt") <= F.col("_day"))
             & (F.col("prd_end_dt").isNull() | (F.col("_day") <= F.col("prd_end_dt"))))
    totals = ["_lines", "_whole", "_sales", "_quantity"]
    costed = (days.join(versions, valid, "left").groupBy("_product", "_day")
              .agg(F.min("_version").alias("_version"), *[F.first(c).alias(c) for c in totals])
              .join(names, join_key(F.col("_version.cat_id")) == F.col("_id"), "left"))
    known = F.col("_version").isNotNull()

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(known, value)), F.lit(0)).cast("long")

    yearly = costed.groupBy(F.year("_day").alias("order_year"), "category").agg(
        total(F.col("_sales")).alias("total_sales"),
        total(F.col("_quantity") * F.col("_version.prd_cost")).alias("total_cost"),
        F.sum(F.col("_lines") - F.when(known, F.col("_whole")).otherwise(0)).alias("lines_without_margin"))
    margin = F.col("total_sales") - F.col("total_cost")
    return yearly.select("order_year", "category", "total_sales", "total_cost", margin.alias("margin"),
                         ratio2(margin * 100, "total_sales").alias("margin_percent"), "lines_without_margin")


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products in common orders, and how much more often than chance (``lift``).

    ``lines`` are raw sales lines.  A product counts once per order.
    """
    items = lines.where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull()).select(
        F.col("sls_ord_num").alias("_order"), join_key("sls_prd_key").alias("_product")).distinct()
    pairs = (items.withColumnRenamed("_product", "product_a")
             .join(items.withColumnRenamed("_product", "product_b"), "_order")
             .where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    orders = items.groupBy("_product").agg(F.count(F.lit(1)).alias("_orders"))
    everyone = items.agg(F.count_distinct("_order")).scalar()
    for side in ("a", "b"):
        pairs = pairs.join(orders.select(F.col("_product").alias(f"product_{side}"),
                                         F.col("_orders").alias(f"orders_{side}")), f"product_{side}")
    return pairs.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * everyone
         / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def product_yearly_performance(fact: DataFrame, prod: DataFrame) -> DataFrame:
    """Yearly sales per product name against the name's mean year and previous year."""
    per_key_year = dated(fact).groupBy(
        "product_key", F.year("order_date").alias("order_year")
    ).agg(F.sum("sales_amount").cast("long").alias("sales"))
    yearly = (per_key_year.join(prod.select("product_key", "product_name"), "product_key", "left")
              .groupBy("order_year", "product_name")
              .agg(F.sum("sales").cast("long").alias("current_sales")))
    by_name = Window.partitionBy("product_name")
    avg_sales = int_div(F.sum("current_sales").over(by_name), F.count("current_sales").over(by_name))
    prev = F.lag("current_sales").over(by_name.orderBy("order_year"))
    out = yearly.select("order_year", "product_name", "current_sales",
                        avg_sales.alias("avg_sales"), prev.alias("previous_year_sales"))
    diff_avg = F.col("current_sales") - F.col("avg_sales")
    diff_py = F.col("current_sales") - F.col("previous_year_sales")
    return out.select(
        "order_year", "product_name", "current_sales", "avg_sales",
        diff_avg.alias("diff_avg"),
        F.when(diff_avg > 0, "Above Average").when(diff_avg < 0, "Below Average")
        .otherwise("Average").alias("change_description"),
        "previous_year_sales",
        diff_py.alias("diff_py"),
        F.when(diff_py > 0, "Sales Increase").when(diff_py < 0, "Sales Decrease")
        .otherwise("No Growth").alias("sales_growth_trend"),
    ).orderBy(F.col("product_name").asc_nulls_first(), "order_year")


def category_share(fact: DataFrame, prod: DataFrame) -> DataFrame:
    """Each category's sales (fact on the left, undated lines included), the grand
    total and the percentage share to 2 places, largest share first."""
    per_key = sales_by_product_key(fact)
    per_cat = (per_key.join(prod.select("product_key", "category"), "product_key", "left")
               .groupBy("category").agg(F.sum("revenue").cast("long").alias("total_sales")))
    # The grand total is a scalar subquery: one aggregate, no window over all categories.
    grand = per_cat.select(F.sum("total_sales").cast("long")).scalar()
    out = per_cat.select("category", "total_sales", grand.alias("total_sales_across_categories"))
    return out.select(
        "*", ratio2(F.col("total_sales").cast("decimal(38,0)") * 100,
               "total_sales_across_categories")
        .alias("category_share_of_total")
    ).orderBy(F.col("category_share_of_total").desc_nulls_last(),
              F.col("category").asc_nulls_first())


def product_cost_range(prod: DataFrame) -> DataFrame:
    """Highest and lowest cost among current products."""
    return prod.agg(F.max("cost").alias("maximum_product_cost"),
                    F.min("cost").alias("minimum_product_cost"))


def cost_band(cost: Column, bounds: Sequence[int] = (100, 500, 1000)) -> Column:
    """Band label: below the first bound, then inclusive ranges, then above the last."""
    low, mid, high = bounds
    return (F.when(cost < low, F.lit(f"Below {low}"))
            .when(cost.between(low, mid), F.lit(f"{low}-{mid}"))
            .when((cost > mid) & (cost <= high), F.lit(f"{mid}-{high}"))
            .otherwise(F.lit(f"Above {high}")))


def cost_segments(prod: DataFrame, bounds: Sequence[int] = (100, 500, 1000)) -> DataFrame:
    """Current products per cost band, largest band first."""
    return (prod.groupBy(cost_band(F.col("cost"), bounds).alias("cost_range"))
            .agg(F.count("product_key").alias("total_products_in_range"))
            .orderBy(F.col("total_products_in_range").desc(), "cost_range"))


def customer_segments(fact: DataFrame, cust: DataFrame, spend: int = 5000,
                      months: int = 12) -> DataFrame:
    """One row per customer key of the fact labelled VIP, Regular or New, with
    the size of its segment (NULL-key sales form one row that is not counted)."""
    per_key = fact.groupBy("customer_key").agg(
        F.sum("sales_amount").cast("long").alias("purchase_till_date"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    names = cust.select("customer_key",
                        full_name("first_name", "last_name").alias("customer_full_name"))
    span = month_diff("first_order_date", "last_order_date")
    label = (F.when((span >= months) & (F.col("purchase_till_date") > spend), F.lit("VIP"))
             .when((span >= months) & (F.col("purchase_till_date") <= spend), F.lit("Regular"))
             .otherwise(F.lit("New")))
    labelled = per_key.join(names, "customer_key", "left").select(
        "customer_key",
        F.coalesce("customer_full_name", F.lit(" ")).alias("customer_full_name"),
        "purchase_till_date", "first_order_date", "last_order_date",
        label.alias("customer_spending_behaviour"))
    sizes = (labelled.groupBy("customer_spending_behaviour")
             .agg(F.count("customer_key").alias("num_cust_each_category")))
    # At most three labels: a broadcast of proven size.
    return (labelled.join(F.broadcast(sizes), "customer_spending_behaviour", "left")
            .select("customer_key", "customer_full_name", "purchase_till_date",
                    "first_order_date", "last_order_date", "customer_spending_behaviour",
                    "num_cust_each_category")
            .orderBy(F.col("customer_spending_behaviour").desc(),
                     F.col("purchase_till_date").desc_nulls_last(),
                     F.col("customer_key").asc_nulls_first()))


def sales_cube(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, units and distinct buying customers by year, country and category, with all subtotals.

    ``all_years``, ``all_countries`` and ``all_categories`` tell subtotals from groups whose
    value is NULL.  All subtotals are made per customer first, where the customer's rows lie
    together already.  A customer is then one row in each group, so distinct customers are
    counted by adding rows, and no list of them is kept or shuffled for any group.
    """
    totals = [F.sum(c).cast("long").alias(c) for c in ("total_sales", "total_quantity")]
    by, flags = ("order_year", "country", "category"), ("all_years", "all_countries", "all_categories")
    lines = dated(fact).select("customer_key", "product_key", F.year("order_date").alias("order_year"),
                               F.col("sales_amount").alias("total_sales"), F.col("quantity").alias("total_quantity"))
    bought = lines.join(beside_lines(products.select("product_key", "category")), "product_key", "left").groupBy(
        "customer_key", "order_year", "category").agg(*totals)
    named = bought.join(customers.select("customer_key", "country"), "customer_key", "left")
    subtotals = F.inline(F.array(*[F.struct(*[F.lit(whole).alias(flag) for whole, flag in zip(choice, flags)])
                                   for choice in product((False, True), repeat=len(by))]))
    each = named.select("*", subtotals).groupBy(
        "customer_key", *flags, *[F.when(~F.col(flag), F.col(c)).alias(c) for c, flag in zip(by, flags)]).agg(*totals)
    return each.groupBy(*by, *flags).agg(*totals, F.count("customer_key").alias("total_customers"))


def trailing_spend(lines: DataFrame, days: int = 365) -> DataFrame:
    """What each customer spent on every day with an order, and over the ``days`` days ending then.

    ``lines`` are cleansed order lines; missing amounts count as 0. Lines are summed per day
    first, so the window of even the largest customer holds one row per calendar day.
    """
    daily = lines.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull()).groupBy(
        F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("order_date")).agg(
        F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("long").alias("day_sales"))
    past = Window.partitionBy("customer_id").orderBy(F.unix_date("order_date")).rangeBetween(1 - days, 0)
    return daily.withColumn("trailing_sales", F.sum("day_sales").over(past))
