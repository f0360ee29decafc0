"""Physical-plan properties of the jobs: no Python UDF, no cartesian product,
column pruning and filter pushdown at the scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import explore, trends
from ledgerline.operators.sql import reference_sql_names
from ledgerline.plans import jobs
from ledgerline.plans.warehouse import open_warehouse


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", reference_sql_names())
def test_no_python_udf_or_cartesian_product(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_scan_prunes_columns_and_pushes_date_filter(spark, sf0001):
    wh = open_warehouse(spark, sf0001)
    text = plan_text(trends.year_coverage(wh.fact_sales, 2013))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in text
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "ReadSchema: struct<order_date:date,sales_amount:bigint>" in scan


def test_fact_is_aggregated_before_joining_a_dimension(spark, sf0001):
    wh = open_warehouse(spark, sf0001)
    df = explore.revenue_by_category(wh.fact_sales, wh.dim_products)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.index("Join LeftOuter")
    assert "Aggregate [product_key" in text[join_at:]


def test_views_publish_gold_and_reports(spark, sf0001):
    names = open_warehouse(spark, sf0001).publish_views(prefix="v_")
    assert "v_report_customers" in names and "v_fact_sales" in names
    keys = spark.sql("SELECT count(*), count(DISTINCT customer_key) FROM v_report_customers").first()
    assert keys[0] == keys[1] == spark.table("v_dim_customers").count()


def test_command_line_runs_a_job(spark, sf0001, capsys):
    from ledgerline.__main__ import job_names, main

    names = job_names()
    assert {"customer_health", "quality_scorecard", "fact_sales"} <= set(names)
    assert main(["run", "top_products", sf0001, "--show", "3"]) == 0
    assert "product_ranking" in capsys.readouterr().out


def test_fact_join_splits_a_hot_product(spark):
    from collections import Counter

    from ledgerline.operators import gold

    # Made-up lines, half of them of one product.
    lines = spark.range(0, 40_000, 1, 8).selectExpr(
        "concat('SO', id) sls_ord_num", "if(id % 2 = 0, 'HOT', concat('P', id % 500)) sls_prd_key",
        "id % 700 sls_cust_id", "date'2013-01-01' sls_order_dt", "date'2013-01-02' sls_ship_dt",
        "date'2013-01-03' sls_due_dt", "id sls_sales", "1 sls_quantity", "id sls_price")
    products = lines.select(F.col("sls_prd_key").alias("product_number")).distinct().withColumn(
        "product_key", F.xxhash64("product_number"))
    customers = spark.range(600).selectExpr("id customer_id", "id + 1 customer_key")
    fact = gold.fact_sales(lines, products, customers)
    expected = Counter(map(tuple, fact.collect()))
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    for name, value in limits.items():
        spark.conf.set(name, value)
    try:
        shuffled = gold.fact_sales(lines, products, customers)
        assert Counter(map(tuple, shuffled.collect())) == expected
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in limits:
            spark.conf.unset(name)
    assert "SortMergeJoin(skew=true)" in plan and "BroadcastHashJoin" not in plan


def test_sales_lines_are_shuffled_once(spark):
    from ledgerline.plans.warehouse import sales_by_customer

    lines = spark.range(0, 1000, 1, 1).selectExpr(
        "concat('SO', id) sls_ord_num", "concat('P', id % 50) sls_prd_key", "id % 70 sls_cust_id",
        "date'2013-01-01' sls_order_dt", "date'2013-01-02' sls_ship_dt", "date'2013-01-03' sls_due_dt",
        "id sls_sales", "1 sls_quantity", "id sls_price")
    products = spark.range(50).selectExpr("concat('P', id) product_number", "id + 1 product_key")
    customers = spark.range(60).selectExpr("id customer_id", "id + 1 customer_key")
    fact = sales_by_customer(lines, products, customers)
    assert fact.count() == 1000 and fact.where("customer_key IS NULL").count() == 140
    plan = fact._jdf.queryExecution().executedPlan().toString()
    # One exchange of the lines and one of the customers; the products are broadcast.
    assert plan.count("Exchange hashpartitioning") == 2 and plan.count("SortMergeJoin") == 1


def test_a_changed_raw_table_is_read_again(spark, sf0001, tmp_path):
    from ledgerline.plans import jobs
    from ledgerline.sources.schemas import RAW_TABLES

    folder = str(tmp_path)
    for table in RAW_TABLES:
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    first = jobs.total_sales(spark, folder).first()[0]
    assert open_warehouse(spark, folder) is open_warehouse(spark, folder)
    spark.read.parquet(f"{sf0001}/crm_sales_details.parquet").write.mode("append").parquet(
        f"{folder}/crm_sales_details.parquet")
    assert jobs.total_sales(spark, folder).first()[0] == 2 * first


def test_stored_tables_are_compressed_well(spark):
    from ledgerline.plans.warehouse import materialize

    stored = materialize(spark.range(10), "numbers")
    assert stored.count() == 10 and all(f.endswith(".zstd.parquet") for f in stored.inputFiles())
