"""Streaming jobs restarted from their checkpoints end with the batch result."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from ledgerline import streaming
from ledgerline.operators.silver import silver_sales
from ledgerline.sources.schemas import RAW_SCHEMAS


def made_up_lines(start: int, n: int, month_offset: int = 0):
    # Made-up order lines; a few repeat exactly and a few are damaged.
    rows = []
    for i in range(start, start + n):
        day = dt.date(2012, 1 + (i + month_offset) % 12, 1 + i % 28)
        order_dt = int(day.strftime("%Y%m%d")) if i % 17 else 0
        rows.append((f"SO{i // 3}", f"P{i % 5}", i % 11, order_dt, order_dt + 5, order_dt + 9,
                     None if i % 13 == 0 else 10 * (i % 4 + 1), i % 4 + 1, 10))
    return rows + rows[:2]


def write_files(spark, folder, batches):
    for i, rows in enumerate(batches):
        (spark.createDataFrame(rows, RAW_SCHEMAS["crm_sales_details"]).coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"part{i:03d}")))


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_restart_appends_every_line_once(spark, tmp_path):
    source = str(tmp_path / "in")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    early = [made_up_lines(0, 40), made_up_lines(40, 40)]
    late = [made_up_lines(80, 40), made_up_lines(120, 30, month_offset=5)]
    write_files(spark, source + "/a", early)
    streaming.run_sales_to_silver(
        streaming.read_sales_stream(spark, source + "/*/*", max_files_per_trigger=1), sink, ckpt)
    first = spark.read.parquet(sink).count()
    write_files(spark, source + "/b", late)
    streaming.run_sales_to_silver(
        streaming.read_sales_stream(spark, source + "/*/*", max_files_per_trigger=1), sink, ckpt)
    # A rerun with nothing new writes nothing.
    streaming.run_sales_to_silver(
        streaming.read_sales_stream(spark, source + "/*/*", max_files_per_trigger=1), sink, ckpt)
    every = [r for batch in early + late for r in batch]
    expected = silver_sales(spark.createDataFrame(every, RAW_SCHEMAS["crm_sales_details"]))
    got = spark.read.parquet(sink)
    assert first == sum(len(b) for b in early)
    assert multiset(got.select(*expected.columns)) == multiset(expected)


def test_monthly_totals_count_late_lines(spark, tmp_path):
    source = str(tmp_path / "in")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    early = [made_up_lines(0, 50)]
    late = [made_up_lines(50, 20, month_offset=7)]
    write_files(spark, source + "/a", early)
    streaming.run_monthly_sales(streaming.read_sales_stream(spark, source + "/*/*"), sink, ckpt)
    write_files(spark, source + "/b", late)
    streaming.run_monthly_sales(streaming.read_sales_stream(spark, source + "/*/*"), sink, ckpt)
    every = [r for batch in early + late for r in batch]
    clean = silver_sales(spark.createDataFrame(every, RAW_SCHEMAS["crm_sales_details"]))
    expected = (clean.where(F.col("sls_order_dt").isNotNull())
                .groupBy(F.trunc("sls_order_dt", "month").alias("order_month"))
                .agg(F.sum("sls_sales").cast("long"), F.sum("sls_quantity").cast("long"),
                     F.count(F.lit(1))))
    assert multiset(streaming.read_monthly_sales(spark, sink)) == multiset(expected)
