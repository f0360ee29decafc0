"""What web shop users do: questions about the order of their events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.keys import last_before

PURCHASE = "purchase"


def last_step_before_purchase(events: DataFrame, purchase: str = PURCHASE) -> DataFrame:
    """Each purchase with the latest earlier event of another type by the same user.

    An event at the very time of the purchase isn't earlier. Of several at the latest
    time the one with the highest id counts, then the type that sorts last. The step is
    NULL if there is none, or if the purchase has no user or time.
    """
    bought = F.col("event_type") == purchase
    step = F.struct("event_id", "event_type", "ts")
    rows = events.where(F.col("event_type").isNotNull()).select(
        "event_id", "user_id", "ts", "event_type", F.when(~bought, step).alias("step"), (~bought).alias("is_step"))
    known = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    # At equal times purchases sort first, so no step of that time stands before them.
    found = last_before(rows.where(known), ["user_id"], ["ts", "is_step", "event_id", "event_type"], "step", "before")
    unknown = rows.where(~known).withColumn("before", F.lit(None).cast(rows.schema["step"].dataType))
    return found.unionByName(unknown).where(bought).select(
        "event_id", "user_id", F.col("ts").alias("purchase_ts"), F.col("before.event_id").alias("step_event_id"),
        F.col("before.event_type").alias("step_type"), F.col("before.ts").alias("step_ts"))
