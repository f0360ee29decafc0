"""Approximate aggregates for very large sales facts.

Both use mergeable sketches that Spark computes with partial aggregation:
every map task summarizes its rows into a small fixed-size buffer, and only
the buffers are shuffled, whatever the skew of the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the distinct-count sketch: a HyperLogLog sketch with 2**16 buckets
#: has a relative standard error of about 0.4 %, so a 2 % bound is about five
#: standard errors.  Small counts are kept exactly in the sketch's list mode.
SKETCH_LG_K = 16

SPEND_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)

#: Accuracy of the quantile sketch: the rank error is at most N / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_customers_by_month(fact: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct buying customers per month of dated sales lines.

    Each map task folds its lines into one HyperLogLog sketch per month; the
    sketches, not the customer keys, are shuffled and merged, so the cost of
    the exchange does not grow with the number of customers.
    """
    sketch = F.hll_sketch_agg(F.col("customer_key"), lg_k)
    return (fact.where(F.col("order_date").isNotNull())
            .groupBy(F.trunc("order_date", "month").alias("order_month"))
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_customers"))
            .orderBy("order_month"))


def customer_spend(fact: DataFrame) -> DataFrame:
    """Lifetime spend per non-NULL customer key (0 when every amount is NULL)."""
    return (fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key")
            .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("spend")))


def approx_spend_quantiles(fact: DataFrame, quantiles: Sequence[float] = SPEND_QUANTILES,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of customer lifetime spend, one row per quantile.

    Each value is a spend of some customer whose rank is within N / accuracy
    of the requested rank.
    """
    qs = [float(q) for q in quantiles]
    values = customer_spend(fact).agg(
        F.percentile_approx("spend", qs, accuracy).alias("values"))
    return values.select(F.posexplode("values").alias("i", "spend_value")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("quantile"),
        F.col("spend_value").cast("long").alias("spend_value"))
