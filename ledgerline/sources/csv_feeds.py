"""Typed, positional CSV scans of the raw feeds."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.sources.schemas import FEED_FILES, raw_schema


def csv_ingest(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read comma-separated feed files with a declared schema.

    The first line of every file is a header and is skipped; columns bind by
    position, never by header name.  An empty field is NULL.  Quotes, spaces,
    tabs and case inside a field are data.  A field that cannot be converted
    to its declared type fails the whole read instead of being nulled, also when
    only some of the columns, or none, are asked for.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("mode", "FAILFAST")
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("multiLine", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd[ HH:mm:ss]")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
    # Always true, but it needs every field, so none escapes its conversion.
    every_field = F.xxhash64(*[F.col(f"`{name}`") for name in schema.names])
    return rows.where(every_field >= F.lit(-2**63))


def read_feed(spark: SparkSession, feed_folder: str, table: str) -> DataFrame:
    """The feed of one raw table, read from its conventional file under a folder."""
    return csv_ingest(spark, os.path.join(feed_folder, FEED_FILES[table]), raw_schema(table))
