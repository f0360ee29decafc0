"""Warehouse loads from CSV feeds written by the test: round trip, failed loads
keep the previous tables, audit rows, repeatable refresh."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ledgerline.plans import loads
from ledgerline.sources.schemas import FEED_FILES

# Small made-up feeds, one header line each, fields in table order.
FEEDS = {
    "crm_cust_info": ["cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date",
                      "1,CU01, Ann ,Lee,S,F,2020-01-01",
                      "1,CU01,Ann,Lee,M,F,2019-01-01",
                      "2,CU02,Bo,\"Quote\",,M,",
                      ",CU09,NoId,X,S,M,2020-01-01"],
    "crm_prd_info": ["prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
                     "10,BI-MT-P1,Bike,100,M,2011-01-01 00:00:00,",
                     "11,BI-MT-P1,Bike,120,M,2012-01-01 00:00:00,2011-05-01 00:00:00",
                     "12,AC-HE-P2,Helmet,,R ,2011-06-01 00:00:00,"],
    "crm_sales_details": ["sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price",
                          "SO1,P1,1,20120105,20120110,20120115,200,2,100",
                          " SO2,P2 ,2,0,20120110,20120115,,1,30",
                          "SO3,P9,7,20130231,,20500101,50,2,0"],
    "erp_cust_az12": ["cid,bdate,gen", "NASCU01,1980-02-03,female", "CU02,2999-01-01,M"],
    "erp_loc_a101": ["cid,cntry", "CU-01,DE", "CU-02, USA "],
    "erp_px_cat_g1v2": ["id,cat,subcat,maintenance", "BI_MT,Bikes,Mountain,Yes", "AC_HE,Accessories,Helmets,No"],
}


def write_feeds(folder: str, overrides: dict[str, list[str]] | None = None) -> str:
    for table, lines in {**FEEDS, **(overrides or {})}.items():
        path = os.path.join(folder, FEED_FILES[table])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    return folder


@pytest.fixture()
def layout(tmp_path):
    return loads.WarehouseLayout(str(tmp_path / "wh"), prefix=f"t{tmp_path.name[-6:]}_".replace("-", "_"))


def test_bronze_round_trip_and_failed_load_keeps_tables(spark, tmp_path, layout):
    good = write_feeds(str(tmp_path / "good"))
    counts = {r.table_name: r.row_count for r in loads.load_bronze(spark, good, layout).collect()}
    assert counts == {t: len(lines) - 1 for t, lines in FEEDS.items()}
    sales = spark.table(layout.table("bronze", "crm_sales_details"))
    assert all(f.endswith(".zstd.parquet") for f in sales.inputFiles())
    rows = {r.sls_ord_num: r for r in sales.collect()}
    assert " SO2" in rows and rows[" SO2"].sls_prd_key == "P2 " and rows[" SO2"].sls_sales is None
    cust = {(r.cst_id, r.cst_firstname, r.cst_lastname) for r in
            spark.table(layout.table("bronze", "crm_cust_info")).collect()}
    assert (1, " Ann ", "Lee") in cust and (2, "Bo", '"Quote"') in cust

    bad = write_feeds(str(tmp_path / "bad"), {
        "crm_prd_info": FEEDS["crm_prd_info"][:1] + ["x1,BI-MT-P1,Bike,100,M,2011-01-01 00:00:00,"],
        "crm_cust_info": FEEDS["crm_cust_info"][:2]})
    with pytest.raises(loads.LoadError):
        loads.load_bronze(spark, bad, layout, run_id="failed-run")
    # Every bronze table keeps its previous contents, including the one read before the failure.
    assert spark.table(layout.table("bronze", "crm_cust_info")).count() == 4
    assert spark.table(layout.table("bronze", "crm_prd_info")).count() == 3
    audit = {r.table_name: r for r in loads.read_audit(spark, layout, "failed-run").collect()}
    assert set(audit) == {"crm_cust_info", "crm_prd_info"}
    assert audit["crm_cust_info"].status == "ok" and audit["crm_prd_info"].status == "failed"
    assert audit["crm_prd_info"].row_count is None and audit["crm_prd_info"].error


def test_refresh_is_repeatable(spark, tmp_path, layout):
    feeds = write_feeds(str(tmp_path / "feeds"))
    now = dt.datetime(2014, 3, 1, 12, 0, 0)
    first = sorted(tuple(r) for r in loads.warehouse_refresh(spark, feeds, layout, now).collect())
    snapshot = {t: sorted(map(tuple, spark.table(layout.table("gold", t)).collect()))
                for t in loads.GOLD_TABLES}
    second = sorted(tuple(r) for r in loads.warehouse_refresh(spark, feeds, layout, now).collect())
    assert first == second and len(first) == 17
    for t in loads.GOLD_TABLES:
        assert sorted(map(tuple, spark.table(layout.table("gold", t)).collect())) == snapshot[t]
    stamps = spark.table(layout.table("silver", "silver_sales")).select("dwh_create_date").distinct()
    assert [r[0] for r in stamps.collect()] == [now]
    spark.range(3).createOrReplaceTempView("scratch_view_of_the_session")
    spark.sql(f"CREATE OR REPLACE VIEW {layout.table('gold', 'big_orders')} AS "
              f"SELECT * FROM {layout.table('gold', 'fact_sales')} WHERE sales_amount > 100")
    inventory = {(r.layer, r.table_name): r.row_count
                 for r in loads.table_inventory(spark, layout).collect()}
    kinds = {r.table_name: r.table_type for r in loads.table_inventory(spark, layout).collect()}
    assert kinds.pop("big_orders") == "view" and set(kinds.values()) == {"table"}
    assert ("gold", "big_orders") in inventory and ("gold", "scratch_view_of_the_session") not in inventory
    del inventory[("gold", "big_orders")]
    assert len(inventory) == 17 and inventory[("silver", "silver_customers")] == 2
    audit = loads.read_audit(spark, layout).groupBy("status").count().collect()
    assert {r.status: r["count"] for r in audit} == {"ok": 34}


def gold_rows(spark, layout):
    return tuple(tuple(sorted(map(str, spark.table(layout.table("gold", t)).collect()))) for t in loads.GOLD_TABLES)


def test_readers_see_all_old_or_all_new_gold_tables(spark, tmp_path, layout, monkeypatch):
    loads.warehouse_refresh(spark, write_feeds(str(tmp_path / "feeds")), layout, dt.datetime(2014, 3, 1))
    old, seen, looking = gold_rows(spark, layout), [], []
    pinned = loads.read_gold(spark, layout)

    def between(kind, name):
        step = getattr(kind, name)

        def watched(*args, **kwargs):
            if looking:
                return step(*args, **kwargs)
            looking.append(True)
            seen.append(gold_rows(spark, layout))
            looking.clear()
            out = step(*args, **kwargs)
            looking.append(True)
            seen.append(gold_rows(spark, layout))
            looking.clear()
            return out

        monkeypatch.setattr(kind, name, watched)

    # Other customers, products and sales: each of the five tables changes.
    changed = write_feeds(str(tmp_path / "changed"), {
        "crm_cust_info": FEEDS["crm_cust_info"][:1] + ["1,CU01,Zoe,Lee,S,F,2021-01-01"],
        "crm_prd_info": FEEDS["crm_prd_info"][:1] + ["10,BI-MT-P1,Trike,100,M,2011-01-01 00:00:00,"]})
    loads.load_bronze(spark, changed, layout)
    loads.load_silver(spark, layout, dt.datetime(2014, 3, 1))
    between(type(spark), "sql")
    between(type(spark.range(0).write), "parquet")
    loads.publish_gold(spark, layout)
    monkeypatch.undo()
    new = gold_rows(spark, layout)
    assert all(a != b for a, b in zip(old, new))
    assert set(seen) == {old, new} and seen == sorted(seen, key=lambda s: s == new)
    assert tuple(tuple(sorted(map(str, pinned[t].collect()))) for t in loads.GOLD_TABLES) == old


def test_a_failed_publication_keeps_the_gold_tables(spark, tmp_path, layout, monkeypatch):
    loads.warehouse_refresh(spark, write_feeds(str(tmp_path / "feeds")), layout, dt.datetime(2014, 3, 1))
    before = gold_rows(spark, layout)

    def failing(*args):
        raise OSError("made-up failure of the file system")

    monkeypatch.setattr(loads.Manifest, "replace", failing)
    with pytest.raises(OSError):
        loads.publish_gold(spark, layout)
    monkeypatch.undo()
    monkeypatch.setattr(loads.reports, "product_report", failing)
    with pytest.raises(loads.LoadError):
        loads.publish_gold(spark, layout)
    assert gold_rows(spark, layout) == before


def test_an_unreadable_bronze_table_is_audited(spark, tmp_path, layout):
    loads.load_bronze(spark, write_feeds(str(tmp_path / "feeds")), layout)
    spark.sql(f"DROP TABLE {layout.table('bronze', 'crm_prd_info')}")
    with pytest.raises(loads.LoadError):
        loads.load_silver(spark, layout, run_id="no-products")
    audit = {r.table_name: r.status for r in loads.read_audit(spark, layout, "no-products").collect()}
    assert audit == {"silver_customers": "ok", "silver_products": "failed"}


def test_customer_batches_merge_into_the_loaded_table(spark, tmp_path, layout):
    now = dt.datetime(2014, 3, 1, 12, 0, 0)
    header, *rows = FEEDS["crm_cust_info"]
    later = ["1,CU01,Al,Lee,S,F,2020-01-01",  # the same date as the stored row: ties go by raw name
             "2,CU02,Bo,Dated,M,F,2013-01-01", "3,CU03,New,One,S,M,2013-01-01"]
    oldest = ["3,CU03,Old,One,S,M,2012-01-01", "2,CU02,Bo,Undated,S,M,"]
    loads.load_bronze(spark, write_feeds(str(tmp_path / "all"), {"crm_cust_info": [header, *rows, *later, *oldest]}), layout)
    table, name = layout.table("silver", "silver_customers"), layout.table("bronze", "crm_cust_info")
    loads.load_silver(spark, layout, now)
    expected, columns = sorted(map(tuple, spark.table(table).collect())), spark.table(table).columns
    batches = {}
    for label, part in (("later", later), ("oldest", oldest), ("first", rows)):
        loads.load_bronze(spark, write_feeds(str(tmp_path / label), {"crm_cust_info": [header, *part]}), layout)
        batches[label] = spark.createDataFrame(spark.table(name).collect(), spark.table(name).schema)
    loads.load_silver(spark, layout, now)
    assert sorted(map(tuple, spark.table(table).collect())) != expected
    for label in ("later", "later", "oldest", "first"):
        loads.upsert_silver_customers(spark, layout, batches[label], now)
    assert sorted(map(tuple, spark.table(table).collect())) == expected
    assert spark.table(table).columns == columns == [
        "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date", "dwh_create_date"]
