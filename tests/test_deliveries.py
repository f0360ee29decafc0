"""A warehouse fed delivery by delivery equals one built from all rows at once."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.deliveries import DeliveredWarehouse, keep_keys
from ledgerline.plans.manifest import Manifest
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.raw import read_raw_tables
from ledgerline.sources.schemas import RAW_SCHEMAS


def multiset(df):
    return Counter(map(tuple, df.collect()))


def full_build(spark, raw):
    whole = Warehouse(spark, raw)
    return whole.fact_sales.join(whole.dim_customers.select("customer_key", "customer_id"), "customer_key", "left").join(
        whole.dim_products.select("product_key", "product_number"), "product_key", "left").select(
        "order_number", "customer_id", "product_number", "order_date", "sales_amount", "quantity", "price")


def keys(stored, name, key):
    return {tuple(v for k, v in r.asDict().items() if k != key): r[key] for r in stored.table(name).collect()}


def made_up(spark, table, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


def test_odd_tables_in_any_split(spark, odd, tmp_path):
    raw = read_raw_tables(spark, odd)
    stored = DeliveredWarehouse(spark, str(tmp_path / "wh"))
    parts = [{t: df.where(F.pmod(F.xxhash64(*df.columns), F.lit(3)) == i) for t, df in raw.items()} for i in range(3)]
    assert [stored.apply(f"part {i}", parts[i]) for i in (2, 0, 0, 1)] == [True, True, False, True]
    assert multiset(stored.sales_lines()) == multiset(full_build(spark, raw))


def test_late_customers_and_products_fill_earlier_lines(spark, tmp_path, monkeypatch):
    stored = DeliveredWarehouse(spark, str(tmp_path / "wh"))
    sale = ("SO1", "P1", 1, 20120105, 20120110, 20120115, 200, 2, 100)
    other = ("SO2", "P2", 2, 20130105, 20130110, 20130115, 30, 1, 30)
    customer = lambda i, name, day=1: (i, f"CU{i}", name, "Lee", "S", "F", dt.date(2012, 1, day))
    product = lambda i, number: (i, f"BI-MT-{number}", f"Bike {i}", 100, "M", dt.datetime(2011, 1, 1), None)
    sales, people, goods = "crm_sales_details", "crm_cust_info", "crm_prd_info"
    with pytest.raises(LookupError):
        stored.table("fact_sales")
    assert stored.apply("first", {sales: made_up(spark, sales, [sale, sale, other]), people: made_up(spark, people, [customer(2, "Bo")]),
                                  goods: made_up(spark, goods, [product(2, "P2")])})
    names = lambda: sorted((r.order_number, r.customer_id, r.product_number) for r in stored.sales_lines().collect())
    assert sorted(map(str, names())) == sorted(map(str, [("SO1", None, None)] * 2 + [("SO2", 2, "P2")]))
    before, months = keys(stored, "dim_customers", "customer_key"), {e.part: e.path for e in stored.manifest.entries() if e.table_name == "fact_sales"}

    second = {people: made_up(spark, people, [customer(1, "Ann")]), goods: made_up(spark, goods, [product(1, "P1")])}

    def stopped(*args):
        raise OSError("made-up stop before the last step")

    monkeypatch.setattr(Manifest, "replace", stopped)
    with pytest.raises(OSError):
        stored.apply("second", second)
    monkeypatch.undo()
    assert keys(stored, "dim_customers", "customer_key") == before
    assert stored.apply("second", second) and not stored.apply("second", second)
    assert names() == [("SO1", 1, "P1")] * 2 + [("SO2", 2, "P2")]
    after = keys(stored, "dim_customers", "customer_key")
    assert before.items() <= after.items() and len(set(after.values())) == 2
    # Only the month of the late customer's lines was made again.
    now = {e.part: e.path for e in stored.manifest.entries() if e.table_name == "fact_sales"}
    assert now["2013-01"] == months["2013-01"] and now["2012-01"] != months["2012-01"]

    # A newer version takes over the key, so no line has to change; equal rows in a new delivery count.
    assert stored.apply("third", {people: made_up(spark, people, [customer(1, "Anna", 2)]), sales: made_up(spark, sales, [other])})
    renamed = {r.first_name: r.customer_key for r in stored.table("dim_customers").collect()}
    assert renamed["Anna"] == next(k for row, k in after.items() if "Ann" in row)
    assert names() == [("SO1", 1, "P1")] * 2 + [("SO2", 2, "P2")] * 2
    assert {e.part: e.path for e in stored.manifest.entries() if e.table_name == "fact_sales"}["2012-01"] == now["2012-01"]


def test_keys_of_repeated_and_vanished_rows(spark):
    table = lambda rows, names: spark.createDataFrame(rows, names)
    old = table([(1, 7, "a"), (2, 7, "a"), (3, 7, "b"), (4, 8, None), (9, 6, "x")], "k bigint, id bigint, v string")
    new = table([(7, "a"), (7, "c"), (7, "a"), (8, None), (8, "n"), (5, "z")], "id bigint, v string")
    out = sorted((r.k, r.id, r.v) for r in keep_keys(new, old, "k", ["id"]).collect())
    assert out[:4] == [(1, 7, "a"), (2, 7, "a"), (3, 7, "c"), (4, 8, None)]
    assert [r[0] for r in out[4:]] == [10, 11] and {r[1:] for r in out[4:]} == {(8, "n"), (5, "z")}


def test_an_empty_delivery(spark, tmp_path):
    stored = DeliveredWarehouse(spark, str(tmp_path / "wh"))
    assert stored.apply("nothing", {}) and stored.sales_lines().count() == 0


def test_lines_stay_in_place_for_their_products(spark, tmp_path):
    stored = DeliveredWarehouse(spark, str(tmp_path / "wh"))
    lines = [(f"SO{i}", f"P{i % 3}", i % 5, 20120105, 20120110, 20120115, 200, 2, 100) for i in range(30)]
    goods = [(i, f"BI-MT-P{i}", f"Bike {i}", 100, "M", dt.datetime(2011, 1, 1), None) for i in range(3)]
    people = [(i, f"CU{i}", "Ann", "Lee", "S", "F", dt.date(2012, 1, 1)) for i in range(5)]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert stored.apply("first", {"crm_sales_details": made_up(spark, "crm_sales_details", lines),
                                      "crm_cust_info": made_up(spark, "crm_cust_info", people),
                                      "crm_prd_info": made_up(spark, "crm_prd_info", goods)})
        found = stored.sales_lines()
        assert sorted(r.product_number for r in found.collect()) == sorted(f"P{i % 3}" for i in range(30))
        plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("BroadcastHashJoin") == 1 and plan.count("SortMergeJoin") == 1
