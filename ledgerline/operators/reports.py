"""Customer and product reports and the churn-risk (customer health) report.

Each report aggregates the fact once per key and joins the small aggregated
result to the dimension, instead of joining every sales line first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import (
    as_date,
    full_name,
    hundredths,
    int_div,
    month_diff,
    ratio2,
    year_diff,
)
from ledgerline.operators.aggregates import aggregate_with_counts
from ledgerline.session import checkpoint_root


def age_band(age: Column, unknown_label: str | None = None) -> Column:
    """Age band; a NULL age falls in the oldest band unless ``unknown_label`` is given."""
    bands = [(age < 20, "Below 20"), (age.between(20, 29), "20-29"),
             (age.between(30, 39), "30-39"), (age.between(40, 49), "40-49")]
    if unknown_label is not None:
        bands.insert(0, (age.isNull(), unknown_label))
    expr = F.when(bands[0][0], F.lit(bands[0][1]))
    for cond, label in bands[1:]:
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("50 and Above"))


def customer_report(fact: DataFrame, cust: DataFrame, as_of: dt.date | str = "2014-01-28",
                    age_as_of: dt.date | str = "2012-01-28", vip_spend: int = 5000,
                    vip_months: int = 12, short_tenure_label: str | None = None,
                    unknown_age_label: str | None = None) -> DataFrame:
    """One row per dimension customer: age band, orders, lifespan, recency, tier,
    order value and monthly spend.  Measures are NULL for a customer without
    sales; undated sales count.

    ``short_tenure_label`` (for example ``'New'``) labels customers below
    ``vip_months`` of lifespan, and those of unknown lifespan or spending, instead
    of calling them Regular;
    ``unknown_age_label`` labels an unknown age instead of the oldest band.
    """
    as_of_c, age_c = as_date(as_of), as_date(age_as_of)
    per_key = aggregate_with_counts(fact.where(F.col("customer_key").isNotNull()), "customer_key", {
        "_lines": F.count(F.lit(1)),
        # All lines without an order number count as one more order.
        "_unnumbered": F.max(F.col("order_number").isNull().cast("int")),
        "_first": F.min("order_date"),
        "date_of_last_order": F.max("order_date"),
        "total_lifetime_sales": F.sum("sales_amount").cast("long"),
        "total_quantity": F.sum("quantity").cast("long"),
    }, {"total_orders": "order_number", "total_products": "product_key"})
    joined = cust.select("customer_key", "customer_id", "first_name", "last_name",
                         "birthdate").join(per_key, "customer_key", "left")
    has_sales = F.col("_lines").isNotNull()
    age = F.when(has_sales, year_diff(F.col("birthdate"), age_c))
    lifespan = month_diff("_first", "date_of_last_order")
    tier = F.when((lifespan >= vip_months) & (F.col("total_lifetime_sales") > vip_spend), "VIP")
    if short_tenure_label is not None:
        regular = (lifespan >= vip_months) & (F.col("total_lifetime_sales") <= vip_spend)
        tier = tier.when(regular, "Regular").otherwise(short_tenure_label)
    else:
        tier = tier.otherwise("Regular")
    return joined.select(
        "customer_key",
        "customer_id",
        full_name("first_name", "last_name").alias("customer_full_name"),
        age.cast("int").alias("age_in_years"),
        age_band(age, unknown_age_label).alias("age_segment"),
        "total_orders",
        "date_of_last_order",
        lifespan.cast("int").alias("customer_lifespan"),
        month_diff(F.col("date_of_last_order"), as_of_c).cast("int").alias("recency"),
        "total_lifetime_sales",
        "total_quantity",
        "total_products",
        F.when(has_sales, tier).alias("customer_range"),
        int_div("total_lifetime_sales", F.col("total_orders") + F.col("_unnumbered"))
        .alias("average_order_value"),
        ratio2("total_lifetime_sales", month_diff(F.col("_first"), as_of_c))
        .alias("average_monthly_spend"),
    )


def product_segment(sales: Column) -> Column:
    return (F.when(sales > 50000, F.lit("High Performer"))
            .when(sales > 10000, F.lit("Mid Performer"))
            .otherwise(F.lit("Low Performer")))


def product_report(fact: DataFrame, prod: DataFrame,
                   as_of: dt.date | str = "2014-01-28") -> DataFrame:
    """One row per product key among dated sales (unmatched sales form one NULL
    row): segment, reach, lifespan, recency and three averages."""
    as_of_c = as_date(as_of)
    per_key = aggregate_with_counts(fact.where(F.col("order_date").isNotNull()), "product_key", {
        "total_sales": F.sum("sales_amount").cast("long"),
        "total_quantity": F.sum("quantity").cast("long"),
        "_first": F.min("order_date"),
        "last_sales_date": F.max("order_date"),
    }, {"total_customers": "customer_key", "_orders": "order_number"}, null_key=True)
    joined = per_key.join(prod.select("product_key", "product_name", "category", "subcategory",
                                      "cost"), "product_key", "left")
    lifespan = month_diff(F.col("_first"), as_of_c)
    return joined.select(
        "product_key", "product_name", "category", "subcategory",
        F.col("cost").alias("average_cost"),
        "total_sales",
        product_segment(F.col("total_sales")).alias("product_segment"),
        "total_quantity", "total_customers", "last_sales_date",
        lifespan.cast("int").alias("lifespan"),
        month_diff(F.col("last_sales_date"), as_of_c).cast("int").alias("recency"),
        ratio2("total_sales", "total_quantity").alias("average_selling_price"),
        ratio2("total_sales", "_orders").alias("average_order_revenue"),
        ratio2(F.col("total_sales"), lifespan).alias("average_monthly_revenue"),
    )


def high_value_customers(fact: DataFrame, min_sales: int = 4000,
                         as_of: dt.date | str = "2014-02-01") -> DataFrame:
    """Customer keys (NULL one group) whose sales reach ``min_sales``, with days
    from their last order to ``as_of``.  ``as_of`` does not filter sales."""
    per_key = fact.groupBy("customer_key").agg(
        F.sum("sales_amount").cast("long").alias("total_customer_sales"),
        F.max("order_date").alias("_last"))
    return per_key.where(F.col("total_customer_sales") >= min_sales).select(
        "customer_key", "total_customer_sales",
        F.datediff(as_date(as_of), F.col("_last")).cast("int").alias("days_since_last_order"))


def high_value_percentiles(fact: DataFrame, min_sales: int = 4000) -> DataFrame:
    """Spending percentile, 1 to 100, of each high-value customer among all buying customers.

    It is one more than the hundredths of buyers who spent strictly less, so equal
    spending gives equal percentiles.
    """
    buyers = fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("total_customer_sales"))
    ranked = count_strictly_below(buyers, "total_customer_sales", "_less")
    percentile = 1 + F.floor(100 * F.col("_less") / buyers.agg(F.count("*")).scalar())
    return ranked.where(F.col("total_customer_sales") >= min_sales).select(
        "customer_key", "total_customer_sales", percentile.cast("int").alias("spend_percentile"))


def health_shares(health: DataFrame) -> DataFrame:
    """Customers in each health status and their share of all, in percent."""
    counts = health.groupBy("customer_health_status").agg(F.count("*").alias("customers"))
    everyone = F.sum("customers").over(Window.partitionBy())
    return counts.select("customer_health_status", "customers",
                         F.round(100 * F.col("customers") / everyone, 2).alias("customer_share"))


def favourite_product(fact: DataFrame, high_value: DataFrame) -> DataFrame:
    """Each high-value customer's product with the largest rounded share of spend.

    The fact is reduced to one row per (customer, product) before it meets the
    high-value customers, so a customer with a huge number of lines is
    pre-aggregated on the map side.  The pick per customer is a ``min`` over a
    struct (highest share, then smallest product key, NULL first), another
    partial aggregate rather than a window.
    """
    per_pair = (fact.where(F.col("customer_key").isNotNull())
                .groupBy("customer_key", "product_key")
                .agg(F.sum("sales_amount").cast("long").alias("_product_sales")))
    totals = high_value.where(F.col("customer_key").isNotNull()).select(
        "customer_key", "total_customer_sales")
    share = hundredths(F.col("_product_sales").cast("decimal(38,0)") * 100,
                       F.col("total_customer_sales"))
    scored = per_pair.join(totals, "customer_key", "inner").select(
        "customer_key", "product_key", share.alias("_share"))
    best = scored.groupBy("customer_key").agg(F.min(F.struct(
        F.col("_share").isNull().alias("_no_share"),
        (-F.col("_share")).alias("_neg_share"),
        F.col("product_key"))).alias("_best"))
    return best.select(
        "customer_key",
        F.col("_best.product_key").alias("product_key"),
        (-F.col("_best._neg_share") / F.lit(100.0)).cast("double").alias(
            "product_sale_percentage"))


def order_cadence(fact: DataFrame, high_value: DataFrame) -> DataFrame:
    """Mean days between consecutive orders of each high-value customer.

    The gaps between consecutive order dates telescope to the last minus the
    first date, so no per-customer sort is needed: ``n`` is the number of
    distinct (order number, order date) pairs, NULLs included, and the mean is
    (last - first) / (n - 1); NULL for a single order.
    """
    keys = high_value.where(F.col("customer_key").isNotNull()).select("customer_key")
    per_key = fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.count_distinct(F.struct("order_number", "order_date")).alias("_n"),
        F.coalesce(F.datediff(F.max("order_date"), F.min("order_date")), F.lit(0)).alias("_days"))
    return per_key.join(keys, "customer_key", "left_semi").select(
        "customer_key", ratio2("_days", F.col("_n") - 1).alias("average_order_duration"))


def health_status(gone_past: Column) -> Column:
    return (F.when(gone_past.between(-10000, 10), F.lit("Active/Loyal"))
            .when(gone_past.between(11, 25), F.lit("Healthy"))
            .when(gone_past.between(26, 60), F.lit("At Risk"))
            .when(gone_past.between(61, 150), F.lit("Lapsed"))
            .otherwise(F.lit("Churned")))


def customer_health(fact: DataFrame, cust: DataFrame, prod: DataFrame, min_sales: int = 4000,
                    as_of: dt.date | str = "2014-02-01") -> DataFrame:
    """Churn-risk report: how far each high-value customer is past their usual
    order cadence, banded, with their favourite product.

    One row per customer holds the spend, the last order date and the
    cadence together (the same measures as :func:`high_value_customers` and
    :func:`order_cadence`); one aggregate per (customer, product) yields the
    favourite.  The joins then start from the small high-value result.
    """
    per_key = aggregate_with_counts(fact.where(F.col("customer_key").isNotNull()), "customer_key", {
        "total_customer_sales": F.sum("sales_amount").cast("long"),
        "_last": F.max("order_date"),
        "_first": F.min("order_date"),
    }, {"_n": F.struct("order_number", "order_date")})
    hv = per_key.where(F.col("total_customer_sales") >= min_sales).select(
        "customer_key", "total_customer_sales",
        F.datediff(as_date(as_of), F.col("_last")).cast("int").alias("days_since_last_order"),
        ratio2(F.coalesce(F.datediff(F.col("_last"), F.col("_first")), F.lit(0)), F.col("_n") - 1)
        .alias("average_order_duration"))
    fav = favourite_product(fact, hv)
    names = cust.select("customer_key",
                        full_name("first_name", "last_name").alias("customer_name"))
    products = prod.select("product_key", F.col("product_name").alias("customer_fav_product"))
    aod = F.col("average_order_duration")
    gone = F.when(aod != 0, F.floor((F.col("days_since_last_order") - aod) / aod * 100))
    joined = hv.join(names, "customer_key").join(fav, "customer_key").join(products, "product_key")
    return joined.select(
        "customer_key", "customer_name", "product_key", "customer_fav_product",
        "product_sale_percentage", "days_since_last_order", "average_order_duration",
        gone.cast("long").alias("gone_past_aod"),
        health_status(gone).alias("customer_health_status"),
    ).orderBy(F.col("gone_past_aod").desc_nulls_last(), F.col("customer_key"))


def values_below(df: DataFrame, values: Sequence[Column],
                 num_partitions: int | None = None) -> DataFrame:
    """``(_m, _v, _c, _w)`` for each distinct non-NULL value of each integral measure.

    ``_m`` is the position of the measure in ``values``, ``_c`` the number of rows with
    the value ``_v`` and ``_w`` the number of rows with a smaller one.  The counted
    values are range-partitioned and frozen with a checkpoint; each partition's total
    per measure becomes an offset (a few rows per partition, broadcast) and a running
    sum inside each partition completes the count.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    pairs = F.array(*[F.struct(F.lit(i).alias("_m"), v.cast("long").alias("_v"))
                      for i, v in enumerate(values)])
    counts = (df.select(F.inline(pairs)).where(F.col("_v").isNotNull())
              .groupBy("_m", "_v").agg(F.count(F.lit(1)).alias("_c")))
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = counts.persist()
    ranged = (source.repartitionByRange(n, F.col("_m"), F.col("_v"))
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    source.unpersist()
    earlier = Window.partitionBy("_m").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_m", "_part").agg(F.sum("_c").alias("_t"))
               .select("_m", "_part", F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_o")))
    inside = Window.partitionBy("_part", "_m").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(offsets), ["_m", "_part"])
            .select("_m", "_v", "_c", (F.col("_o") + F.coalesce(F.sum("_c").over(inside), F.lit(0)))
                    .cast("long").alias("_w")))


def count_strictly_below(df: DataFrame, value: str, name: str,
                         num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the number of rows of ``df`` whose integral ``value`` is strictly
    smaller.  Equal values get equal counts; NULL values get NULL."""
    below = values_below(df, [F.col(value)], num_partitions).select("_v", F.col("_w").alias(name))
    return df.join(below, F.col(value).cast("long") == F.col("_v"), "left").drop("_v")


def fifth_limits(df: DataFrame, values: Sequence[Column]) -> DataFrame:
    """One row with ``limits``: for each measure the least values with one, two, three
    and four fifths of the rows below them; NULL where no value has so many."""
    below = values_below(df, values)
    totals = below.groupBy("_m").agg(F.sum("_c").alias("_n"))
    each = below.join(F.broadcast(totals), "_m").groupBy("_m").agg(F.array(*[
        F.min(F.when(5 * F.col("_w") >= k * F.col("_n"), F.col("_v"))) for k in range(1, 5)])
        .alias("_l"))
    return each.agg(F.array(*[F.first(F.when(F.col("_m") == i, F.col("_l")), ignorenulls=True)
                              for i in range(len(values))]).alias("limits"))


def rfm_scores(fact: DataFrame, as_of: dt.date | str = "2014-02-01") -> DataFrame:
    """Score every buying customer 1-5 on recency, frequency and monetary value.

    Customers are the non-NULL keys with at least one dated sale.  A score is
    ``1 + floor(5 * w / N)`` where ``w`` counts the customers strictly worse on
    that measure (a longer time since the last order, fewer orders, less spend)
    and ``N`` all scored customers; ``rfm_cell`` joins the three digits.  Twelve limits,
    four for each measure, decide the scores, so no customer is joined to its rank.
    """
    per_key = (fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.max("order_date").alias("_last"),
        F.count_distinct("order_number").alias("frequency"),
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("monetary"))
        .where(F.col("_last").isNotNull())
        .select("customer_key",
                F.datediff(as_date(as_of), F.col("_last")).cast("int").alias("recency_days"),
                "frequency", "monetary"))
    # Worse recency is a larger gap, so its negative grows with the score like the others.
    measures = [-F.col("recency_days"), F.col("frequency"), F.col("monetary")]
    limits = fifth_limits(per_key, measures).scalar()

    def score(i: int) -> Column:
        return F.lit(1) + sum(F.coalesce((measures[i] >= limits[i][k]).cast("int"), F.lit(0))
                              for k in range(4))

    scored = per_key.select("customer_key", "recency_days", "frequency", "monetary",
                            score(0).alias("r_score"), score(1).alias("f_score"),
                            score(2).alias("m_score"))
    return scored.withColumn("rfm_cell", F.concat(
        F.col("r_score").cast("string"), F.col("f_score").cast("string"),
        F.col("m_score").cast("string")))
