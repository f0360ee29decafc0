"""Feeds, streams and loads hold for every way of reading; added report queries."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import reports
from ledgerline.plans import jobs, loads
from ledgerline.sources.csv_feeds import csv_ingest


def test_bad_field_fails_any_read(spark, tmp_path):
    (tmp_path / "good.csv").write_text("id,n\na,1\nb,\n")
    (tmp_path / "bad.csv").write_text("id,n\na,1\nb,abc\n")  # a made-up damaged number
    good, bad = (csv_ingest(spark, str(tmp_path / f"{name}.csv"), "id string, n int") for name in ("good", "bad"))
    assert good.count() == 2 and [r.n for r in good.collect()] == [1, None]
    for read in (bad.count, bad.select("id").collect, bad.collect):
        with pytest.raises(Exception, match="abc|MALFORMED"):
            read()


def test_streams_read_a_table_of_part_files(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/crm_sales_details.parquet")
    raw.repartition(3).write.parquet(str(tmp_path / "crm_sales_details.parquet"))
    for job in (jobs.stream_sales_to_silver, jobs.stream_monthly_sales):
        one, parts = (Counter(map(tuple, job(spark, folder).collect())) for folder in (sf0001, str(tmp_path)))
        assert one and one == parts


def test_load_time_is_stamped_as_given(spark):
    now = dt.datetime(2024, 3, 10, 12, 0, 0, 5)
    assert loads._stamp(spark.range(1), now).first().dwh_create_date == now
    plan = loads._stamp(spark.range(1), now)._jdf.queryExecution().analyzed().toString()
    assert "2024-03-10 12:00:00.000005" in plan  # a text, which no host time zone shifts


def test_percentiles_and_shares(spark):
    sales = [(k, 100 * (k // 2), dt.date(2013, 1, 1), "o", 1) for k in range(1, 101)] + [(None, 9000, None, "o", 1)]
    fact = spark.createDataFrame(sales, "customer_key bigint, sales_amount int, order_date date, order_number string, quantity int")
    found = {r.customer_key: r.spend_percentile for r in reports.high_value_percentiles(fact, 4000).collect()}
    spent = {k: amount for k, amount, *_ in sales if k}
    assert found == {k: 1 + sum(v < amount for v in spent.values()) for k, amount in spent.items() if amount >= 4000}
    health = spark.createDataFrame([("At Risk",)] * 2 + [("Churned",)], "customer_health_status string")
    assert {tuple(r) for r in reports.health_shares(health).collect()} == {("At Risk", 2, 66.67), ("Churned", 1, 33.33)}


def test_year_to_date_starts_again_in_january(spark, sf0001):
    rows = sorted(jobs.year_to_date_sales(spark, sf0001).collect())
    total, year = 0, None
    for row in rows:
        total = row.total_sales + (total if row.month_year_combo.year == year else 0)
        year = row.month_year_combo.year
        assert row.yearly_running_total == total


def test_new_and_unknown_labels_change_only_their_column(spark, sf0001):
    plain = {r.customer_key: r.asDict() for r in jobs.customer_report(spark, sf0001).collect()}
    for job, column, label in ((jobs.customer_report_new_tier, "customer_range", "New"), (jobs.unknown_age_report, "age_segment", "N/A")):
        for row in job(spark, sf0001).collect():
            before = plain[row.customer_key]
            assert row.asDict() == before | {column: row[column]}
            assert row[column] in (before[column], label)
            if column == "age_segment":
                assert (row[column] == label) == (row.age_in_years is None)


def test_order_numbers_with_leading_spaces(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/crm_sales_details.parquet")
    assert jobs.check_order_number_spaces(spark, sf0001).count() == raw.where(F.col("sls_ord_num").like(" %")).count() > 0
