"""What changed between two full deliveries of a table, and how to apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Copies of one row that are written out from a single array.
COPIES_AT_ONCE = 1 << 16


def change_feed(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows with more copies in ``new`` ('insert') or in ``old`` ('delete'), and how many more.

    Rows are equal when all columns are, NULL included. Copies are counted with a sign in
    one aggregate over both deliveries, so neither is sorted. The rows are shuffled first:
    few of them repeat within one task's input, so counting there would only fill the
    memory with a large delivery and spill it.
    """
    signed = new.withColumn("copies", F.lit(1)).unionByName(old.withColumn("copies", F.lit(-1)))
    net = signed.repartition(*new.columns).groupBy(*new.columns).agg(F.sum("copies").alias("copies")).where(F.col("copies") != 0)
    return net.select(*new.columns, F.when(F.col("copies") > 0, "insert").otherwise("delete").alias("change_type"),
                      F.abs("copies").alias("copies"))


def apply_changes(old: DataFrame, feed: DataFrame) -> DataFrame:
    """The delivery that ``feed`` leads to from ``old``, every row as often as it belongs there."""
    sign = F.when(F.col("change_type") == "insert", F.col("copies")).otherwise(-F.col("copies"))
    counted = old.withColumn("copies", F.lit(1).cast("long")).unionByName(
        feed.select(*old.columns, sign.alias("copies")))
    left = counted.groupBy(*old.columns).agg(F.sum("copies").alias("copies")).where(F.col("copies") > 0)
    runs = left.withColumn("start", F.explode(F.sequence(F.lit(1).cast("long"), "copies", F.lit(COPIES_AT_ONCE).cast("long"))))
    end = F.least(F.col("copies"), F.col("start") + COPIES_AT_ONCE - 1)
    return runs.select(*old.columns, F.explode(F.sequence("start", end)).alias("copy")).drop("copy")
