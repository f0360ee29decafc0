"""Aggregates and joins over many lines agree with brute force and keep the lines in place."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re

import pytest

from ledgerline.operators import quality, reports, trends
from ledgerline.operators.aggregates import aggregate_with_counts
from ledgerline.plans.warehouse import sales_by_customer

FACT = ("order_number string, product_key long, customer_key long, order_date date, "
        "sales_amount long, quantity long")
CUSTOMERS = "customer_key long, customer_id long, first_name string, last_name string, birthdate date"
PRODUCTS = "product_key long, product_name string, category string, subcategory string, cost int"


@pytest.fixture(scope="module")
def rows():
    """Made-up lines with NULLs, repeated orders and keys that match no dimension row."""
    pick = random.Random(5)
    return [(pick.choice([None, *[f"SO{i}" for i in range(90)]]), pick.choice([None, *range(1, 9)]),
             pick.choice([None, *range(1, 40)]), pick.choice([None, dt.date(2012, 5, 1), dt.date(2013, 1, 9), dt.date(2013, 11, 2)]),
             pick.choice([None, 5, 7000]), pick.choice([None, 1, 3])) for _ in range(600)]


@pytest.fixture()
def no_small_tables(spark):
    """Joins as they are when no table is small enough for the session's broadcast limit."""
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {name: spark.conf.get(name, None) for name in names}
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def test_distinct_counts_beside_measures(spark, rows):
    from pyspark.sql import functions as F

    got = aggregate_with_counts(spark.createDataFrame(rows, FACT), "customer_key", {"sales": F.sum("sales_amount")},
                                {"orders": "order_number", "products": "product_key"}, null_key=True)
    expected = {key: (total(r[4] for r in rows if r[2] == key), len({r[0] for r in rows if r[2] == key} - {None}),
                      len({r[1] for r in rows if r[2] == key} - {None})) for key in {r[2] for r in rows}}
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == expected


def test_customer_report_does_not_copy_the_lines(spark, rows):
    customers = spark.createDataFrame([(i, i, "A", "B", None) for i in range(1, 30)], CUSTOMERS)
    assert "Expand" not in plan(reports.customer_report(spark.createDataFrame(rows, FACT), customers))


def test_product_report_does_not_copy_the_lines(spark, rows):
    products = spark.createDataFrame([(i, "P", "C", "S", 3) for i in range(1, 7)], PRODUCTS)
    report = reports.product_report(spark.createDataFrame(rows, FACT), products)
    assert "Expand" not in plan(report)
    assert report.count() == len({r[1] for r in rows if r[3]})


def test_customer_health_counts_orders_without_their_measures(spark, rows):
    customers = spark.createDataFrame([(i, i, "A", "B", None) for i in range(1, 30)], CUSTOMERS)
    products = spark.createDataFrame([(i, "P", "C", "S", 3) for i in range(1, 7)], PRODUCTS)
    health = reports.customer_health(spark.createDataFrame(rows, FACT), customers, products)
    assert health.count() > 0
    assert not re.search(r"keys=\[[^\]]*order_number[^\]]*\], functions=\[[^\]]", plan(health))


def test_sales_cube_counts_customers_without_lists(spark, rows):
    countries = {i: (None, "France", "Canada")[i % 3] for i in range(1, 30)}
    categories = {i: (None, "Bikes")[i % 2] for i in range(1, 7)}
    cube = trends.sales_cube(spark.createDataFrame(rows, FACT),
                             spark.createDataFrame([*countries.items()], "customer_key long, country string"),
                             spark.createDataFrame([*categories.items()], "product_key long, category string"))
    groups = {}
    for _, product, customer, day, sales, units in rows:
        if day:
            values = (day.year, countries.get(customer), categories.get(product))
            for whole in itertools.product((False, True), repeat=3):
                key = (*[None if w else v for w, v in zip(whole, values)], *whole)
                groups.setdefault(key, []).append((sales, units, customer))
    expected = {key: (total(g[0] for g in group), total(g[1] for g in group), len({g[2] for g in group} - {None}))
                for key, group in groups.items()}
    got = cube.collect()
    assert len(got) == len(expected) and {tuple(r[:6]): tuple(r[6:]) for r in got} == expected
    assert "Expand" not in plan(cube)


def test_integrity_check_leaves_the_lines_in_place(spark, rows, no_small_tables):
    customers = spark.range(1, 30).withColumnRenamed("id", "customer_key")
    products = spark.range(1, 7).withColumnRenamed("id", "product_key")
    found = quality.check_fact_integrity(spark.createDataFrame(rows, FACT), customers, products)
    bad = [r for r in rows if r[2] not in range(1, 30) or r[1] not in range(1, 7)]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, bad))
    assert not re.search(r"SortMergeJoin.*LeftOuter", plan(found))


def test_products_come_to_the_lines_at_any_broadcast_limit(spark, no_small_tables):
    lines = spark.range(0, 1000, 1, 1).selectExpr(
        "concat('SO', id) sls_ord_num", "concat('P', id % 50) sls_prd_key", "id % 70 sls_cust_id",
        "date'2013-01-01' sls_order_dt", "date'2013-01-02' sls_ship_dt", "date'2013-01-03' sls_due_dt",
        "id sls_sales", "1 sls_quantity", "id sls_price")
    fact = sales_by_customer(lines, spark.range(50).selectExpr("concat('P', id) product_number", "id + 1 product_key"),
                             spark.range(60).selectExpr("id customer_id", "id + 1 customer_key"))
    assert fact.count() == 1000
    assert plan(fact).count("SortMergeJoin") == 1


def some_return(rows):
    """The lines, of which only customers with an even key have any after 2012."""
    return [r for r in rows if r[2] and (r[2] % 2 == 0 or r[3] and r[3].year == 2012)]
