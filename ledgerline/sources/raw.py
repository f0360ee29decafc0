"""Readers for the raw tables stored as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.schemas import RAW_TABLES, raw_schema


def read_raw_table(spark: SparkSession, folder: str, table: str,
                   like: str | None = None) -> DataFrame:
    """One raw table from ``<folder>/<table>.parquet``, cast to its declared schema
    or to that of the table named by ``like``.

    Columns are selected by name and cast to the declared types so that a
    narrower stored type (for example a 32-bit id) still yields the declared
    schema.  Parquet column pruning and filter pushdown keep working because the
    casts sit above the scan.
    """
    df = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    schema = raw_schema(like or table)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All six raw tables of a folder, keyed by table name."""
    return {t: read_raw_table(spark, folder, t) for t in RAW_TABLES}
