"""Declared schemas of the six raw feeds.

Schemas are fixed, never inferred.  Columns bind by position, both in the CSV
feeds and in the Parquet copies of the raw tables.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

#: Raw (bronze) table name -> DDL schema, columns in feed order.
RAW_SCHEMAS: dict[str, str] = {
    "crm_cust_info": (
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE"),
    "crm_prd_info": (
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ"),
    "crm_sales_details": (
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
        "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT"),
    "erp_cust_az12": "cid STRING, bdate DATE, gen STRING",
    "erp_loc_a101": "cid STRING, cntry STRING",
    "erp_px_cat_g1v2": "id STRING, cat STRING, subcat STRING, maintenance STRING",
}

#: Raw table name -> feed file, relative to the folder holding the feeds.
FEED_FILES: dict[str, str] = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_cust_az12": "source_erp/CUST_AZ12.csv",
    "erp_loc_a101": "source_erp/LOC_A101.csv",
    "erp_px_cat_g1v2": "source_erp/PX_CAT_G1V2.csv",
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def raw_schema(table: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[table])
