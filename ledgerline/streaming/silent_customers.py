"""Alerts about customers who have stopped ordering, raised while order lines arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.silver import silver_sales
from ledgerline.streaming.steps import PROGRESS, Previous, last_batch, read_steps, run_steps

SILENCE_DAYS = 90


def silences(order_days: Column, today: Column, days: int) -> Column:
    """The silences within sorted order days that have lasted ``days`` by ``today``."""
    def silence(day: Column, i: Column) -> Column:
        return F.struct(day.alias("last_order_date"), F.date_add(day, days).alias("alert_date"),
                        F.get(order_days, i + 1).alias("returned_date"))

    def lasted(found: Column) -> Column:
        back = found["returned_date"]
        return (back.isNull() | (back > found["alert_date"])) & (found["alert_date"] <= today)

    return F.filter(F.transform(order_days, silence), lasted)


def run_silent_customers(stream: DataFrame, folder: str, checkpoint: str, days: int = SILENCE_DAYS,
                         available_now: bool = True) -> None:
    """Raise an alert under ``folder`` for each customer without an order for ``days`` days.

    Today is the latest order date that has arrived. ``alerts`` gets what each batch changes:
    a silence is 'raised' when its last day has come and 'withdrawn' when a late order line
    breaks it. ``order_days`` holds one row per customer with the distinct days of their
    orders, which the calendar bounds; each batch rewrites it, so a trigger of hours or days
    suits a large shop. Lines without customer or order date are left out.
    """
    def step(batch: DataFrame, previous: Previous) -> dict[str, DataFrame]:
        lines = silver_sales(batch).select(F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("day"))
        arrived = lines.dropna().distinct()
        today = arrived.agg(F.max("day").alias("today"))
        fresh = arrived.groupBy("customer_id").agg(F.sort_array(F.collect_set("day")).alias("order_days"))
        state = fresh.withColumn("days_before", F.array().cast("array<date>"))
        before = None
        if previous:
            before = previous(PROGRESS).first().today
            today = today.unionByName(previous(PROGRESS)).agg(F.max("today").alias("today"))
            old = previous("order_days").withColumnRenamed("order_days", "days_before")
            none = F.array().cast("array<date>")
            state = old.join(fresh, "customer_id", "full").select(
                "customer_id", F.coalesce("days_before", none).alias("days_before"),
                F.array_sort(F.array_union(F.coalesce("days_before", none), F.coalesce("order_days", none)))
                .alias("order_days"))
        now = F.lit(today.first().today).cast("date")

        def begun(order_days: str, at: Column) -> Column:
            return F.transform(silences(F.col(order_days), at, days), lambda s: s.dropFields("returned_date"))

        both = state.select("customer_id", begun("order_days", now).alias("now"),
                            begun("days_before", F.lit(before).cast("date")).alias("before"))
        changes = [both.select("customer_id", F.inline(F.array_except(a, b))).withColumn("change", F.lit(change))
                   for a, b, change in (("now", "before", "raised"), ("before", "now", "withdrawn"))]
        return {"order_days": state.select("customer_id", "order_days"),
                "alerts": changes[0].unionByName(changes[1]), PROGRESS: today}

    run_steps(stream, folder, checkpoint, step, available_now)


def read_silences(spark: SparkSession, folder: str, days: int = SILENCE_DAYS) -> DataFrame:
    """Every silence that stands after the latest batch, with the day of the customer's return."""
    state = read_steps(spark, folder, "order_days").where(F.col("batch_id") == last_batch(spark, folder))
    today = read_steps(spark, folder, PROGRESS).agg(F.max("today")).first()[0]
    return state.select("customer_id", F.inline(silences(F.col("order_days"), F.lit(today).cast("date"), days)))
