"""Checks fire on dirty rows, and the fused scorecard counts equal the checks."""

from __future__ import annotations

import datetime as dt

from ledgerline.operators import quality, silver
from ledgerline.plans import jobs
from ledgerline.sources.schemas import RAW_SCHEMAS


def test_non_negative_fires_on_negative_cost(spark):
    rows = [(1, "BI-MT-P1", "Bike", -5, "M", dt.datetime(2012, 1, 1), None),
            (2, "BI-MT-P2", "Bike", None, "M", dt.datetime(2012, 1, 1), None),
            (3, "BI-MT-P3", "Bike", 0, "M", dt.datetime(2012, 1, 1), None)]
    products = silver.silver_products(spark.createDataFrame(rows, RAW_SCHEMAS["crm_prd_info"]))
    assert [r.prd_id for r in quality.check_non_negative(products).collect()] == [1]


def test_fused_sales_counts_equal_each_check(spark, odd):
    counts = {r.check_name: r.violations for r in jobs.quality_scorecard(spark, odd).collect()}
    assert list(counts) == list(jobs.SCORECARD_CHECKS)
    for name in jobs.SALES_LINE_CHECKS:
        assert counts[name] == getattr(jobs, name)(spark, odd).count() > 0, name
    firing = [n for n, v in counts.items() if v > 0]
    assert set(jobs.SCORECARD_CHECKS) - set(firing) <= {"check_non_negative"}


def test_null_aware_matches_not_in(spark):
    import duckdb
    from pyspark.sql import functions as F

    probes = [("a",), ("b",), (None,), ("c",)]
    for refs in ([("a",), (None,)], [("a",)], []):
        pdf = spark.createDataFrame(probes, "k string")
        rdf = spark.createDataFrame(refs, "r string")
        got = sorted((r.k or "") for r in quality.missing_from(
            pdf, F.col("k"), rdf, null_aware=True).collect())
        con = duckdb.connect()
        con.execute("CREATE TABLE p(k VARCHAR); CREATE TABLE r(r VARCHAR)")
        con.executemany("INSERT INTO p VALUES (?)", probes)
        if refs:
            con.executemany("INSERT INTO r VALUES (?)", refs)
        want = sorted((k or "") for (k,) in con.execute(
            "SELECT k FROM p WHERE k NOT IN (SELECT r FROM r)").fetchall())
        assert got == want, refs
        default = sorted(r.k for r in quality.missing_from(pdf, F.col("k"), rdf).collect())
        assert default == sorted({"a", "b", "c"} - {x for (x,) in refs})


def test_fanout_checks_and_doubled_fact_lines(spark):
    from ledgerline.operators import gold

    d = dt.date
    customers = spark.createDataFrame(
        [(1, "CU1", "A", "B", "Single", "Male", d(2020, 1, 1)),
         (2, "CU2", "C", "D", "Single", "N/A", d(2020, 1, 1))],
        "cst_id long, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date")
    demographics = spark.createDataFrame([("CU2", d(1980, 1, 1), "Female")],
                                         "cid string, bdate date, gen string")
    locations = spark.createDataFrame([("CU1", "Germany"), ("cu1 ", "France"), ("CU2", "Spain")],
                                      "cid string, cntry string")
    fan = {r.cst_id: r.duplicate_count for r in
           quality.check_customer_fanout(customers, demographics, locations).collect()}
    assert fan == {1: 2}

    products = spark.createDataFrame(
        [(10, "BI_MT", "P1", "Bike", 5, "Road", d(2011, 1, 1), None),
         (11, "BI_RD", "P1", "Bike", 5, "Road", d(2011, 1, 1), None),
         (12, "AC_HE", "P2", "Helmet", 1, "N/A", d(2011, 1, 1), None)],
        "prd_id long, cat_id string, prd_key string, prd_nm string, prd_cost long, "
        "prd_line string, prd_start_dt date, prd_end_dt date")
    categories = spark.createDataFrame([("BI_MT", "Bikes", "Mountain", "Yes"),
                                        ("BI_RD", "Bikes", "Road", "Yes"),
                                        ("AC_HE", "Accessories", "Helmets", "No")],
                                       "id string, cat string, subcat string, maintenance string")
    assert {r.prd_key: r.row_count for r in
            quality.check_product_fanout(products, categories).collect()} == {"P1": 2}

    dim_c = gold.dim_customers(customers, demographics, locations)
    dim_p = gold.dim_products(products, categories)
    assert dim_c.count() == 3 and dim_p.count() == 3
    assert {r.customer_id: r.gender for r in dim_c.collect()} == {1: "Male", 2: "Female"}
    sales = silver.silver_sales(spark.createDataFrame(
        [("SO1", "P1", 1, 20120105, 20120110, 20120115, 10, 1, 10)], RAW_SCHEMAS["crm_sales_details"]))
    # One line, two product rows and two customer rows: four fact rows.
    assert gold.fact_sales(sales, dim_p, dim_c).count() == 4


def test_preview_validity_of_two_keys(spark):
    # Made-up versions of the two default keys and of a third one that isn't listed.
    day = dt.datetime
    rows = [(3, "AC-HE-HL-U509", day(2013, 7, 1), None), (1, "AC-HE-HL-U509", day(2011, 7, 1), day(2007, 12, 28)),
            (2, "AC-HE-HL-U509", day(2012, 7, 1), day(2008, 12, 27)), (4, "AC-HE-HL-U509-R", day(2012, 3, 1), None),
            (5, "AC-HE-HL-U509-R", day(2012, 3, 1), None), (6, "AC-HE-HL-U510", day(2012, 1, 1), None)]
    products = spark.createDataFrame(rows, "prd_id int, prd_key string, prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")
    products = products.selectExpr("*", "'Helmet' prd_nm", "12 prd_cost", "'S' prd_line")
    got = {r.prd_id: (r.cat_id, r.prd_key, r.prd_end_dt_test) for r in quality.preview_validity(products).collect()}
    assert got == {1: ("AC_HE", "HL-U509", day(2012, 6, 30)), 2: ("AC_HE", "HL-U509", day(2013, 6, 30)),
                   3: ("AC_HE", "HL-U509", None), 4: ("AC_HE", "HL-U509-R", day(2012, 2, 29)),
                   5: ("AC_HE", "HL-U509-R", None)}


def test_sales_lines_are_counted_without_shuffling_them(spark):
    schema = RAW_SCHEMAS["crm_sales_details"]
    rows = [("SO1", "P-1", 1, 20130101, 20130105, 20130108, 5, 1, 5)] * 3 + [
        ("SO2", "p-1 ", None, 0, 20130105, 20130108, 5, 1, 5),
        ("SO3", "P-9", 7, 20130110, 20130105, 20130108, 5, 1, 5),
        ("SO3", "P-9", 7, 2013, None, 20130108, 5, 1, 5),
        ("SO4", None, 8, None, None, None, 5, 1, 5)]
    sales = spark.createDataFrame(rows, schema)
    products = spark.createDataFrame([("P-1",), ("P-1",), (None,)], "prd_key string")
    customers = spark.createDataFrame([(1,), (1,), (None,)], "cst_id long")
    counts = quality.sales_line_check_counts(sales, products, customers)
    assert {r.check_name: r.violations for r in counts.collect()} == {
        "check_int_date_format": quality.check_int_date_format(sales).count(),
        "check_int_date_range": quality.check_int_date_range(sales).count(),
        "check_order_sequence": 1, "check_sales_product": 2, "check_sales_customer": 3}
    shuffled = [line for line in counts._jdf.queryExecution().executedPlan().toString().splitlines()
                if "Exchange hashpartitioning" in line]
    assert not any("sls_" in line for line in shuffled)
    empty = quality.sales_line_check_counts(sales.limit(0), products, customers)
    assert {r.violations for r in empty.collect()} == {0}
