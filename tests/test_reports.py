"""Edge rows of the churn-risk report, built in the test."""

from __future__ import annotations

import datetime as dt

from ledgerline.operators import reports

AS_OF = dt.date(2014, 2, 1)


def test_health_bands_and_missing_cadence(spark):
    rows, cust = [], []
    # Customers 1-5 order every 20 days (cadence 20) and last ordered 22, 25, 32, 50, 51 days ago.
    for key, days_since in zip(range(1, 6), (22, 25, 32, 50, 51)):
        last = AS_OF - dt.timedelta(days_since)
        for i in range(3):
            rows.append((f"SO{key}-{i}", key, 10 * key, last - dt.timedelta(20 * i), 2000))
        cust.append((key, "First", f"Last{key}"))
    # Customer 6: one order of 4000.  Customer 7: two orders of 2000 on one day.
    rows.append(("SO6", 6, 60, AS_OF - dt.timedelta(5), 4000))
    rows += [("SO7a", 7, 70, AS_OF - dt.timedelta(5), 2000), ("SO7b", 7, 70, AS_OF - dt.timedelta(5), 2000)]
    cust += [(6, None, "Six"), (7, "Seven", None)]
    fact = spark.createDataFrame(rows, "order_number string, customer_key long, product_key long, "
                                       "order_date date, sales_amount long")
    dim_c = spark.createDataFrame(cust, "customer_key long, first_name string, last_name string")
    dim_p = spark.createDataFrame([(10 * k, f"P{k}") for k in range(1, 8)],
                                  "product_key long, product_name string")
    out = {r.customer_key: r for r in reports.customer_health(fact, dim_c, dim_p, 4000, AS_OF).collect()}
    assert [out[k].gone_past_aod for k in range(1, 6)] == [10, 25, 60, 150, 155]
    assert [out[k].customer_health_status for k in range(1, 6)] == [
        "Active/Loyal", "Healthy", "At Risk", "Lapsed", "Churned"]
    assert out[6].average_order_duration is None and out[6].customer_health_status == "Churned"
    assert out[7].average_order_duration == 0.0 and out[7].gone_past_aod is None
    assert out[7].customer_health_status == "Churned"
    assert out[6].customer_name == " Six" and out[7].customer_name == "Seven "
    assert all(r.product_sale_percentage == 100.0 for r in out.values())


def test_tiers_segments_and_yearly_mean(spark):
    from pyspark.sql import functions as F

    from ledgerline.operators import trends

    d = dt.date
    # (span in months, spend) of (12, 5001), (12, 5000), (11, 9000); customer 4 never buys.
    rows = [("A1", 1, 1, d(2012, 1, 5), 1), ("A2", 1, 1, d(2013, 1, 5), 5000),
            ("B1", 2, 2, d(2012, 1, 5), 1), ("B2", 2, 2, d(2013, 1, 5), 4999),
            ("C1", 3, 3, d(2012, 1, 5), 4500), ("C2", 3, 3, d(2012, 12, 5), 4500)]
    fact = spark.createDataFrame(rows, "order_number string, customer_key long, product_key long, "
                                       "order_date date, sales_amount long").withColumn(
        "quantity", F.lit(1))
    cust = spark.createDataFrame([(k, k, "F", "L", d(1990, 1, 1)) for k in range(1, 5)],
                                 "customer_key long, customer_id long, first_name string, "
                                 "last_name string, birthdate date")
    seg = {r.customer_key: r.customer_spending_behaviour
           for r in trends.customer_segments(fact, cust).collect()}
    assert seg == {1: "VIP", 2: "Regular", 3: "New"}
    report = {r.customer_key: r for r in reports.customer_report(fact, cust).collect()}
    assert [report[k].customer_range for k in (1, 2, 3)] == ["VIP", "Regular", "Regular"]
    assert report[4].age_in_years is None and report[4].customer_range is None
    assert report[4].age_segment == "50 and Above" and report[1].age_segment == "20-29"
    new = {r.customer_key: r.customer_range for r in
           reports.customer_report(fact, cust, short_tenure_label="New").collect()}
    assert [new[k] for k in (1, 2, 3, 4)] == ["VIP", "Regular", "New", None]

    prod = spark.createDataFrame([(k, f"P{k}", "c", "s", 1) for k in range(1, 5)],
                                 "product_key long, product_name string, category string, "
                                 "subcategory string, cost long")
    sales = spark.createDataFrame([(f"S{k}", 9, k, d(2013, 1, 1), amount, 1) for k, amount in
                                   zip(range(1, 5), (10000, 10001, 50000, 50001))],
                                  "order_number string, customer_key long, product_key long, "
                                  "order_date date, sales_amount long, quantity int")
    segments = {r.product_key: r.product_segment for r in reports.product_report(sales, prod).collect()}
    assert [segments[k] for k in range(1, 5)] == ["Low Performer", "Mid Performer",
                                                  "Mid Performer", "High Performer"]

    yearly = spark.createDataFrame([("Y1", 9, 1, d(2012, 3, 1), 1), ("Y2", 9, 1, d(2013, 3, 1), 2)],
                                   "order_number string, customer_key long, product_key long, "
                                   "order_date date, sales_amount long")
    perf = trends.product_yearly_performance(yearly, prod).collect()
    assert [(r.avg_sales, r.change_description, r.sales_growth_trend) for r in perf] == [
        (1, "Average", "No Growth"), (1, "Above Average", "Sales Increase")]
