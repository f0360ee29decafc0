"""Edge rows for the cleansing, integration and report rules, built in the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import hundredths, month_diff, percent_text, ratio2
from ledgerline.operators import cleansing, gold, silver, trends
from ledgerline.sources.schemas import RAW_SCHEMAS

D = dt.date


def raw(spark, table, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


@pytest.mark.parametrize("s,q,p,want_s,want_p", [
    (20, 2, 10, 20, 10),      # clean
    (None, 2, 10, 20, 10),    # missing amount
    (-20, 2, 10, 20, 10),     # negative amount
    (25, 2, 10, 20, 10),      # inconsistent amount
    (20, 2, -10, 20, 10),     # negative price
    (25, 2, None, 25, 12),    # nothing to compare with: a positive amount stays
    (25, None, 10, 25, 10),
    (25, None, None, 25, None),
    (0, 2, None, None, 0),    # no other amount does
    (None, None, 10, None, 10),
    (-7, 2, None, None, -3),  # division truncates toward zero
    (None, 2, -10, 20, None),  # the price rule reads the raw amount
    (50, 2, 0, 0, 25),        # the two rules disagree
    (20, 0, None, 20, None),  # zero quantity
])
def test_sales_repair(spark, s, q, p, want_s, want_p):
    df = raw(spark, "crm_sales_details", [("SO1", "P1", 1, 20130101, 20130108, 20130113, s, q, p)])
    row = silver.silver_sales(df).first()
    assert (row.sls_sales, row.sls_price) == (want_s, want_p)


def test_int_dates(spark):
    values = [20130228, 0, 5489, None, 20130231, -2013010, 201301011]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = [r[0] for r in df.select(cleansing.parse_int_date("v")).collect()]
    assert got == [D(2013, 2, 28), None, None, None, None, None, None]


def test_latest_customer_row(spark):
    rows = [
        (1, "CU1", "Old", "A", "S", "M", D(2020, 1, 1)),
        (1, "CU1", " New ", "A", "S", "M", D(2021, 1, 1)),
        (1, "CU1", "Undated", "A", "S", "M", None),
        (None, "CU9", "NoId", "B", "S", "M", D(2022, 1, 1)),
        (2, "CU2", "B", "x", None, None, D(2021, 5, 5)),
        (2, "CU2", "A", "x", None, None, D(2021, 5, 5)),
        (3, "CU3", "OnlyUndated", "y", None, None, None),
    ]
    out = {r.cst_id: r for r in silver.silver_customers(raw(spark, "crm_cust_info", rows)).collect()}
    assert sorted(out) == [1, 2, 3]
    assert out[1].cst_firstname == "New"
    assert out[2].cst_firstname == "A"
    assert out[3].cst_firstname == "OnlyUndated"


@pytest.mark.parametrize("code,label", [(" s ", "Single"), ("F", "Married"), ("M", "N/A"),
                                        (None, "N/A"), ("Single", "N/A")])
def test_marital_codes(spark, code, label):
    df = spark.createDataFrame([(code,)], "c string")
    assert df.select(cleansing.code_label("c", cleansing.MARITAL_STATUS_LABELS)).first()[0] == label


@pytest.mark.parametrize("raw_value,name", [("DE", "Germany"), (" USA ", "United States"),
                                            ("us", "United States"), (" ", "N/A"), (None, "N/A"),
                                            (" France", "France"), ("\tDE", "\tDE")])
def test_country_names(spark, raw_value, name):
    df = spark.createDataFrame([(raw_value,)], "c string")
    assert df.select(cleansing.country_name("c")).first()[0] == name


def test_split_key_and_validity(spark):
    rows = [
        (1, "AC-HE-HL-U509-R", "Helmet", None, " r", dt.datetime(2011, 7, 1), None),
        (2, "AC-HE-HL-U509-R", "Helmet", 10, "m", dt.datetime(2012, 7, 1), None),
        (3, "BI-MT-X1", "Bike", 5, "X", dt.datetime(2012, 7, 1), None),
        (4, "BI-MT-X1", "Bike", 6, "T", dt.datetime(2012, 7, 1), None),
    ]
    out = {r.prd_id: r for r in silver.silver_products(raw(spark, "crm_prd_info", rows)).collect()}
    assert (out[1].cat_id, out[1].prd_key) == ("AC_HE", "HL-U509-R")
    assert out[1].prd_end_dt == D(2012, 6, 30) and out[2].prd_end_dt is None
    assert out[1].prd_cost == 0 and out[1].prd_line == "Road" and out[2].prd_line == "Mountain"
    # Two versions starting on one day: the first ends the day before it starts.
    assert out[3].prd_end_dt == D(2012, 6, 30) and out[4].prd_end_dt is None
    assert out[3].prd_line == "N/A" and out[4].prd_line == "Touring"


def test_id_alignment(spark):
    demo = raw(spark, "erp_cust_az12", [("NASCU01", D(1990, 1, 1), " male "),
                                        ("nasCU02", D(2999, 1, 1), "F"),
                                        ("NAS-CU03", None, None), ("CU04", None, "x")])
    got = [tuple(r) for r in silver.silver_demographics(demo, D(2020, 1, 1)).collect()]
    assert got == [("CU01", D(1990, 1, 1), "Male"), ("CU02", None, "Female"),
                   ("-CU03", None, "N/A"), ("CU04", None, "N/A")]
    loc = raw(spark, "erp_loc_a101", [("CU-0-1", "DE")])
    assert silver.silver_locations(loc).first().cid == "CU01"


def test_gender_resolution(spark):
    df = spark.createDataFrame([("Male", "Female"), ("N/A", "Female"), ("N/A", None)], "p string, f string")
    got = [r[0] for r in df.select(gold.resolve_master(F.col("p"), F.col("f"))).collect()]
    assert got == ["Male", "Female", "N/A"]


def test_growth_text(spark):
    df = spark.createDataFrame([(100, None), (200, 100), (200, 200), (175, 200), (1, 3)],
                               "cur long, prev long")
    got = [r[0] for r in df.select(trends.growth_text(F.col("cur"), F.col("prev"))).collect()]
    assert got == ["N/A - No Previous Year Data", "Increase By: 100 %", "Increase By: 0 %",
                   "Decrease By: 12.5 %", "Decrease By: 66.67 %"]


def test_exact_rounding(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (1, -8), (2, 3), (5, 0), (None, 3), (1005, 1000)],
                               "n long, d long")
    got = [r[0] for r in df.select(ratio2("n", "d")).collect()]
    assert got == [0.13, -0.13, -0.13, 0.67, None, None, 1.01]
    text = df.select(percent_text(hundredths(F.col("n") * 100, F.col("d")))).collect()
    assert text[0][0] == "12.5"


def test_month_boundaries(spark):
    df = spark.createDataFrame([(D(2013, 1, 31), D(2013, 2, 1)), (D(2012, 12, 31), D(2014, 1, 1))],
                               "a date, b date")
    assert [r[0] for r in df.select(month_diff("a", "b")).collect()] == [1, 13]


@pytest.mark.parametrize("cost,band", [(99, "Below 100"), (100, "100-500"), (500, "100-500"),
                                       (501, "500-1000"), (1000, "500-1000"), (1001, "Above 1000"),
                                       (None, "Above 1000")])
def test_cost_bands(spark, cost, band):
    df = spark.createDataFrame([(cost,)], "c long")
    assert df.select(trends.cost_band(F.col("c"))).first()[0] == band


def test_dataframe_level_steps(spark):
    df = spark.createDataFrame([(1, "NAS-CU-1", " m ", D(2020, 1, 1)), (1, "x", "f", D(2021, 1, 1)),
                                (None, "y", "m", D(2022, 1, 1))],
                               "id int, cid string, g string, d date")
    out = (df.transform(lambda d: cleansing.dedup_latest(d, ["id"], "d"))
           .transform(lambda d: cleansing.standardize_codes(d, "g", cleansing.CRM_GENDER_LABELS)))
    assert [(r.id, r.cid, r.g) for r in out.collect()] == [(1, "x", "Female")]
    keys = cleansing.normalize_keys(df, "cid", strip="NAS", remove="-")
    assert [r.cid for r in keys.collect()] == ["CU1", "x", "y"]
    countries = cleansing.standardize_country(
        spark.createDataFrame([(" de",), ("",)], "c string"), "c")
    assert [r.c for r in countries.collect()] == ["Germany", "N/A"]


def test_strict_dates_fail_on_impossible_values(spark):
    ok = spark.createDataFrame([(20130228,), (0,), (None,)], "v int")
    assert [r[0] for r in ok.select(cleansing.parse_int_date_strict("v")).collect()] == \
        [D(2013, 2, 28), None, None]
    bad = spark.createDataFrame([(20130231,)], "v int")
    with pytest.raises(Exception, match="impossible yyyymmdd date"):
        bad.select(cleansing.parse_int_date_strict("v")).collect()


def test_age_bands(spark):
    from ledgerline.operators.reports import age_band
    df = spark.createDataFrame([(19,), (20,), (49,), (50,), (None,)], "a int")
    assert [r[0] for r in df.select(age_band(F.col("a"))).collect()] == \
        ["Below 20", "20-29", "40-49", "50 and Above", "50 and Above"]
    assert df.select(age_band(F.col("a"), "Unknown")).collect()[-1][0] == "Unknown"
