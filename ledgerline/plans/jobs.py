"""Ready-to-run jobs over a folder of raw tables.

Each job takes a session and the folder holding the six raw tables as Parquet
(``crm_cust_info.parquet`` and so on), builds (or reuses) the warehouse of that
folder and returns the job's result as a DataFrame.  Parameters keep the
defaults of the underlying operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import streaming
from ledgerline.operators import estimates, events, explore, json_profile, models, quality, reports, trends, versions
from ledgerline.operators.silver import silver_sales as silver_lines
from ledgerline.plans.warehouse import open_warehouse
from ledgerline.session import scratch_path
from ledgerline.sources.raw import read_raw_table


def _wh(spark: SparkSession, folder: str):
    return open_warehouse(spark, folder)


# Silver and gold tables -------------------------------------------------------

def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).silver["silver_customers"]


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).silver["silver_products"]


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).silver["silver_sales"]


def silver_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).silver["silver_demographics"]


def silver_locations(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).silver["silver_locations"]


def silver_categories(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).silver["silver_categories"]


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_customers


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_products


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).fact_sales


# Exploration ------------------------------------------------------------------

def distinct_countries(spark: SparkSession, folder: str) -> DataFrame:
    return explore.distinct_countries(_wh(spark, folder).dim_customers)


def distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    return explore.distinct_categories(_wh(spark, folder).dim_products)


def product_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    return explore.product_hierarchy(_wh(spark, folder).dim_products)


def order_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return explore.order_date_range(_wh(spark, folder).fact_sales)


def customer_age_range(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return explore.customer_age_range(wh.dim_customers, wh.now)


def total_sales(spark: SparkSession, folder: str) -> DataFrame:
    return explore.total_sales(_wh(spark, folder).fact_sales)


def total_items_sold(spark: SparkSession, folder: str) -> DataFrame:
    return explore.total_items_sold(_wh(spark, folder).fact_sales)


def average_price(spark: SparkSession, folder: str) -> DataFrame:
    return explore.average_price(_wh(spark, folder).fact_sales)


def order_counts(spark: SparkSession, folder: str) -> DataFrame:
    return explore.order_counts(_wh(spark, folder).fact_sales)


def product_counts(spark: SparkSession, folder: str) -> DataFrame:
    return explore.product_counts(_wh(spark, folder).dim_products)


def customer_counts(spark: SparkSession, folder: str) -> DataFrame:
    return explore.customer_counts(_wh(spark, folder).dim_customers)


def ordering_customers(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return explore.ordering_customers(wh.fact_sales, wh.dim_customers)


def key_metrics(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return explore.key_metrics(wh.fact_sales, wh.dim_customers, wh.dim_products)


def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return explore.customers_by_country(_wh(spark, folder).dim_customers)


def customers_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return explore.customers_by_gender(_wh(spark, folder).dim_customers)


def products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return explore.products_by_category(_wh(spark, folder).dim_products)


def average_cost_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return explore.average_cost_by_category(_wh(spark, folder).dim_products)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return explore.revenue_by_category(wh.fact_sales, wh.dim_products)


def category_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return explore.category_sales_lines(wh.fact_sales, wh.dim_products)


def revenue_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return explore.revenue_by_customer(wh.fact_sales, wh.dim_customers)


def items_by_country(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return explore.items_by_country(wh.fact_sales, wh.dim_customers)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return explore.top_products(wh.fact_sales, wh.dim_products)


def bottom_products(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return explore.bottom_products(wh.fact_sales, wh.dim_products)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return explore.top_customers(_wh(spark, folder).fact_sales)


def fewest_order_customers(spark: SparkSession, folder: str) -> DataFrame:
    return explore.fewest_order_customers(_wh(spark, folder).fact_sales)


# Trends and segments -----------------------------------------------------------

def sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return trends.sales_by_year(_wh(spark, folder).fact_sales)


def year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return trends.year_coverage(_wh(spark, folder).fact_sales)


def month_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return trends.month_coverage(_wh(spark, folder).fact_sales)


def month_across_years(spark: SparkSession, folder: str) -> DataFrame:
    return trends.month_across_years(_wh(spark, folder).fact_sales)


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return trends.sales_by_month(_wh(spark, folder).fact_sales)


def same_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    return trends.same_month_growth(_wh(spark, folder).fact_sales)


def year_to_date_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales with a running total that starts again every January."""
    return trends.running_sales(_wh(spark, folder).fact_sales, reset="year")


def running_sales(spark: SparkSession, folder: str) -> DataFrame:
    return trends.running_sales(_wh(spark, folder).fact_sales)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's new buyers who order again in later months."""
    return trends.cohort_retention(_wh(spark, folder).fact_sales)


def sales_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly margin by category at the cost valid on each order date."""
    silver = _wh(spark, folder).silver
    return trends.sales_margin(silver["silver_sales"], silver["silver_products"], silver["silver_categories"])


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that customers buy in the same order."""
    return trends.products_bought_together(_raw(spark, folder, "crm_sales_details"))


def product_yearly_performance(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return trends.product_yearly_performance(wh.fact_sales, wh.dim_products)


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return trends.category_share(wh.fact_sales, wh.dim_products)


def product_cost_range(spark: SparkSession, folder: str) -> DataFrame:
    return trends.product_cost_range(_wh(spark, folder).dim_products)


def cost_segments(spark: SparkSession, folder: str) -> DataFrame:
    return trends.cost_segments(_wh(spark, folder).dim_products)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return trends.customer_segments(wh.fact_sales, wh.dim_customers)


# Reports ----------------------------------------------------------------------

def customer_report(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.customer_report(wh.fact_sales, wh.dim_customers)


def product_report(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.product_report(wh.fact_sales, wh.dim_products)


def high_value_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.high_value_customers(_wh(spark, folder).fact_sales)


def favourite_product(spark: SparkSession, folder: str) -> DataFrame:
    fact = _wh(spark, folder).fact_sales
    return reports.favourite_product(fact, reports.high_value_customers(fact))


def order_cadence(spark: SparkSession, folder: str) -> DataFrame:
    fact = _wh(spark, folder).fact_sales
    return reports.order_cadence(fact, reports.high_value_customers(fact))


def customer_report_new_tier(spark: SparkSession, folder: str) -> DataFrame:
    """The customer report with customers of short tenure labelled New."""
    wh = _wh(spark, folder)
    return reports.customer_report(wh.fact_sales, wh.dim_customers, short_tenure_label="New")


def unknown_age_report(spark: SparkSession, folder: str) -> DataFrame:
    """The customer report with a label of its own for customers of unknown age."""
    wh = _wh(spark, folder)
    return reports.customer_report(wh.fact_sales, wh.dim_customers, unknown_age_label="N/A")


def high_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Spending percentile of each high-value customer among all buyers."""
    return reports.high_value_percentiles(_wh(spark, folder).fact_sales)


def customer_health_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the high-value customers in each health status."""
    return reports.health_shares(customer_health(spark, folder))


def customer_health(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.customer_health(wh.fact_sales, wh.dim_customers, wh.dim_products)


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rfm_scores(_wh(spark, folder).fact_sales)


# Data quality -----------------------------------------------------------------

def _raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return _wh(spark, folder).raw[table]


def _silver(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return _wh(spark, folder).silver[table]


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_primary_key(_silver(spark, folder, "silver_products"), ["prd_id"])


def check_order_number_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales lines whose order number starts with a space, which splits an order in two."""
    return quality.check_whitespace(_raw(spark, folder, "crm_sales_details"), "sls_ord_num")


def check_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_whitespace(_raw(spark, folder, "crm_prd_info"), "prd_nm")


def profile_domain(spark: SparkSession, folder: str) -> DataFrame:
    return quality.profile_domain([
        ("prd_line", _silver(spark, folder, "silver_products"), "prd_line"),
        ("gen", _raw(spark, folder, "erp_cust_az12"), "gen"),
    ])


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_non_negative(_silver(spark, folder, "silver_products"), "prd_cost")


def check_validity_order(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_validity_order(_silver(spark, folder, "silver_products"))


def check_unknown_category(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unknown_category(_raw(spark, folder, "crm_prd_info"),
                                          _raw(spark, folder, "erp_px_cat_g1v2"))


def check_unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unsold_products(_raw(spark, folder, "crm_prd_info"),
                                         _raw(spark, folder, "crm_sales_details"))


def preview_validity(spark: SparkSession, folder: str) -> DataFrame:
    return quality.preview_validity(_raw(spark, folder, "crm_prd_info"))


def check_sales_product(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_sales_product(_raw(spark, folder, "crm_sales_details"),
                                       _silver(spark, folder, "silver_products"))


def check_sales_customer(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_sales_customer(_raw(spark, folder, "crm_sales_details"),
                                        _silver(spark, folder, "silver_customers"))


def check_int_date_format(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_int_date_format(_raw(spark, folder, "crm_sales_details"))


def check_int_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_int_date_range(_raw(spark, folder, "crm_sales_details"))


def check_order_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_order_sequence(_silver(spark, folder, "silver_sales"))


def check_sales_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_sales_consistency(_raw(spark, folder, "crm_sales_details"))


def check_demographics_customer(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_demographics_customer(_raw(spark, folder, "erp_cust_az12"),
                                               _silver(spark, folder, "silver_customers"))


def check_birthdate_range(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.check_birthdate_range(wh.raw["erp_cust_az12"], wh.now)


def check_customer_fanout(spark: SparkSession, folder: str) -> DataFrame:
    s = _wh(spark, folder).silver
    return quality.check_customer_fanout(s["silver_customers"], s["silver_demographics"],
                                         s["silver_locations"])


def check_product_fanout(spark: SparkSession, folder: str) -> DataFrame:
    s = _wh(spark, folder).silver
    return quality.check_product_fanout(s["silver_products"], s["silver_categories"])


def profile_gender_sources(spark: SparkSession, folder: str) -> DataFrame:
    s = _wh(spark, folder).silver
    return quality.profile_gender_sources(s["silver_customers"], s["silver_demographics"],
                                          s["silver_locations"])


def profile_version_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.profile_version_counts(_silver(spark, folder, "silver_products"))


def check_fact_integrity(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.check_fact_integrity(wh.fact_sales, wh.dim_customers, wh.dim_products)


def check_version_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    return versions.check_version_overlaps(_raw(spark, folder, "crm_prd_info"))


#: The checks of the quality scorecard, in report order.
SCORECARD_CHECKS = (
    "check_primary_key", "check_whitespace", "check_non_negative", "check_validity_order",
    "check_unknown_category", "check_unsold_products", "check_sales_product",
    "check_sales_customer", "check_int_date_format", "check_int_date_range",
    "check_order_sequence", "check_sales_consistency", "check_demographics_customer",
    "check_birthdate_range", "check_customer_fanout", "check_product_fanout",
    "check_fact_integrity",
)


#: Checks over raw sales lines whose counts come from one fused pass.
SALES_LINE_CHECKS = ("check_int_date_format", "check_int_date_range", "check_order_sequence",
                     "check_sales_product", "check_sales_customer")


def quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Every data-quality check over one warehouse snapshot, counted in one job.

    Five checks over raw sales lines are counted without shuffling the lines;
    the others are counted from their offending rows.
    """
    wh = _wh(spark, folder)
    jobs_here = globals()
    fused = quality.sales_line_check_counts(
        wh.raw["crm_sales_details"], wh.silver["silver_products"], wh.silver["silver_customers"])
    card = quality.scorecard({name: (lambda n=name: jobs_here[n](spark, folder))
                              for name in SCORECARD_CHECKS if name not in SALES_LINE_CHECKS},
                             [fused])
    order = F.array_position(F.array(*[F.lit(n) for n in SCORECARD_CHECKS]), F.col("check_name"))
    return card.orderBy(order)


def column_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Column profile of the customer dimension."""
    return quality.column_inventory(_wh(spark, folder).dim_customers)


# Streaming --------------------------------------------------------------------

#: A pattern, so that it stands for a single file as well as for a folder of part files.
RAW_SALES_FILES = "crm_sales_details.parque[t]"


def stream_sales_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """The raw sales file of ``folder`` read as a stream into a silver sales sink."""
    sink = scratch_path(spark, "stream-silver-sales")
    streaming.run_sales_to_silver(
        streaming.read_sales_stream(spark, f"{folder}/{RAW_SALES_FILES}"), sink,
        scratch_path(spark, "stream-silver-sales-checkpoint"))
    return spark.read.parquet(sink)


def stream_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals kept up to date from the raw sales file read as a stream."""
    sink = scratch_path(spark, "stream-monthly-sales")
    streaming.run_monthly_sales(
        streaming.read_sales_stream(spark, f"{folder}/{RAW_SALES_FILES}"), sink,
        scratch_path(spark, "stream-monthly-sales-checkpoint"))
    return streaming.read_monthly_sales(spark, sink)


def stream_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of every user, kept up to date from the events read as a stream."""
    tables = scratch_path(spark, "stream-user-sessions")
    schema = spark.read.parquet(f"{folder}/events.parquet").schema
    streaming.run_user_sessions(spark.readStream.schema(schema).parquet(f"{folder}/events.parque[t]"), tables,
                                scratch_path(spark, "stream-user-sessions-checkpoint"))
    return streaming.read_user_sessions(spark, tables)


def stream_silent_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Silences of web shop customers, from their order lines read as a stream."""
    tables = scratch_path(spark, "stream-silent-customers")
    streaming.run_silent_customers(
        streaming.read_sales_stream(spark, f"{folder}/crm_web_sales.parque[t]"), tables,
        scratch_path(spark, "stream-silent-customers-checkpoint"))
    return streaming.read_silences(spark, tables)


# Events and loyalty ---------------------------------------------------------------

def last_step_before_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """What each user did last before every purchase."""
    return events.last_step_before_purchase(spark.read.parquet(f"{folder}/events.parquet"))


def event_property_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fields, types and counts of the JSON properties of all events."""
    return json_profile.json_profile(spark.read.parquet(f"{folder}/events.parquet"), "props")


def trailing_year_spend(spark: SparkSession, folder: str) -> DataFrame:
    """What each customer had spent over the past year at every order."""
    return trends.trailing_spend(_wh(spark, folder).silver["silver_sales"])


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by year, country and category with all subtotals."""
    wh = _wh(spark, folder)
    return trends.sales_cube(wh.fact_sales, wh.dim_customers, wh.dim_products)


# Estimates and models -----------------------------------------------------------

def approx_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_customers_by_month(_wh(spark, folder).fact_sales)


def approx_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_spend_quantiles(_wh(spark, folder).fact_sales)


def customer_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    return models.customer_kmeans_segments(_wh(spark, folder).fact_sales)


def churn_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.churn_risk_model(_wh(spark, folder).fact_sales)


def churn_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Churn risk of every web shop customer at a past date, beside what they then did."""
    lines = read_raw_table(spark, folder, "crm_web_sales", like="crm_sales_details")
    return models.churn_backtest(silver_lines(lines))


def monthly_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.monthly_sales_forecast(_wh(spark, folder).fact_sales)
