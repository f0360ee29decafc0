"""Streaming jobs over arriving order lines.

Both jobs read Parquet files of raw order lines as a file stream, cleanse each
line exactly as the batch silver layer does and keep their progress in a
checkpoint folder, so a stopped job restarted on the same checkpoint continues
where it stopped without losing or repeating lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.silver import silver_sales
from ledgerline.sources.schemas import raw_schema

SILVER_SALES_COLUMNS = ("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt",
                        "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price")


def read_sales_stream(spark: SparkSession, source: str, pattern: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw order lines arriving as Parquet files under ``source``.

    ``pattern`` restricts the files (for example one table's file in a folder
    of several tables); files are taken oldest first.
    """
    reader = spark.readStream.schema(raw_schema("crm_sales_details")).option(
        "latestFirst", "false")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run_sales_to_silver(stream: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = True) -> None:
    """Cleanse each arriving line and append it to the silver sales files at ``sink``.

    The file sink records every committed micro-batch in its own log, so a
    batch interrupted before its commit is rewritten once on restart and never
    appears twice.  Lines are never dropped for lateness: the job keeps no
    state and has no watermark.
    """
    query = (silver_sales(stream).select(*SILVER_SALES_COLUMNS)
             .writeStream.format("parquet")
             .option("path", sink)
             .option("checkpointLocation", checkpoint)
             .outputMode("append"))
    query = query.trigger(availableNow=True) if available_now else query
    query.start().awaitTermination()


def monthly_totals(stream: DataFrame) -> DataFrame:
    """Running totals per order month of cleansed, dated lines."""
    clean = silver_sales(stream).where(F.col("sls_order_dt").isNotNull())
    return clean.groupBy(F.trunc("sls_order_dt", "month").alias("order_month")).agg(
        F.sum("sls_sales").cast("long").alias("total_sales"),
        F.sum("sls_quantity").cast("long").alias("total_quantity"),
        F.count(F.lit(1)).alias("order_lines"))


def run_monthly_sales(stream: DataFrame, sink: str, checkpoint: str,
                      available_now: bool = True) -> None:
    """Keep monthly totals up to date at ``sink`` as lines arrive.

    The state holds one row per month, so it grows with the number of months,
    not with the number of lines, and needs no watermark: a back-dated line
    updates its month however old.  Each micro-batch writes the complete
    result under its batch id; a replayed batch overwrites its own folder.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}"))

    query = (monthly_totals(stream).writeStream
             .foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint)
             .outputMode("complete"))
    query = query.trigger(availableNow=True) if available_now else query
    query.start().awaitTermination()


def read_monthly_sales(spark: SparkSession, sink: str) -> DataFrame:
    """The latest complete monthly totals written by :func:`run_monthly_sales`."""
    batches = spark.read.parquet(sink)
    latest = batches.select(F.max("batch_id")).scalar()
    return (batches.where(F.col("batch_id") == latest)
            .select("order_month", "total_sales", "total_quantity", "order_lines"))
