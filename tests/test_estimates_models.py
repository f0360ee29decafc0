"""Approximate aggregates against exact answers, models on held-out or known data."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import estimates
from ledgerline.plans.warehouse import open_warehouse


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_customers_within_two_percent(spark, data_root, dataset):
    fact = open_warehouse(spark, f"{data_root}/{dataset}").fact_sales
    approx = {r.order_month: r.approx_customers
              for r in estimates.approx_customers_by_month(fact).collect()}
    exact = {r.m: r.n for r in fact.where(F.col("order_date").isNotNull())
             .groupBy(F.trunc("order_date", "month").alias("m"))
             .agg(F.count_distinct("customer_key").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.02 * n, (month, approx[month], n)


def test_spend_quantiles_rank_error(spark, sf001):
    fact = open_warehouse(spark, sf001).fact_sales
    spend = sorted(r.spend for r in estimates.customer_spend(fact).collect())
    n = len(spend)
    got = estimates.approx_spend_quantiles(fact).collect()
    assert [r.quantile for r in got] == list(estimates.SPEND_QUANTILES)
    for r in got:
        below = sum(1 for s in spend if s < r.spend_value)
        at_most = sum(1 for s in spend if s <= r.spend_value)
        assert below <= r.quantile * n + 0.01 * n
        assert at_most >= r.quantile * n - 0.01 * n
        assert r.spend_value in spend


def made_up_fact(spark, customers=600, seed=5):
    # Made-up history: frequent, recent buyers keep ordering; the rest stop early.
    rng = random.Random(seed)
    rows, start = [], dt.date(2012, 1, 1)
    for c in range(customers):
        loyal = rng.random() < 0.5
        gap = rng.randint(10, 40) if loyal else rng.randint(60, 120)
        stop = 720 if loyal else rng.randint(150, 400)
        day, n = rng.randint(0, 30), 0
        while day < stop:
            rows.append((f"SO{c}-{n}", c, start + dt.timedelta(day), rng.randint(5, 200), 1))
            day, n = day + gap, n + 1
    return spark.createDataFrame(rows, "order_number string, customer_key long, order_date date, "
                                       "sales_amount long, product_key long")
