"""Sources: declared raw schemas, Parquet readers and CSV feed scans."""

from ledgerline.sources.csv_feeds import csv_ingest, read_feed
from ledgerline.sources.raw import read_raw_table, read_raw_tables
from ledgerline.sources.schemas import FEED_FILES, RAW_SCHEMAS, RAW_TABLES, raw_schema

__all__ = [
    "FEED_FILES",
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "csv_ingest",
    "raw_schema",
    "read_feed",
    "read_raw_table",
    "read_raw_tables",
]
