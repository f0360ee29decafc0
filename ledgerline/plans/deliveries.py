"""A stored warehouse that is brought up to date with each delivery of the raw feeds.

Deliveries may split the rows of the feeds in any way; the warehouse always ends where a full
load of all rows together would end.

- The five small feeds are kept raw, and their silver tables and the dimensions are made anew
  from all rows seen.
- Order lines are cleansed once, when they arrive, and never written again.
- Surrogate keys are kept: a dimension row that a delivery doesn't change has the same key as
  before, and a changed row takes over a key of the same customer or product.
- The fact is stored by order month. Only months with new lines, and those with earlier lines
  whose customer or product got other keys, are made again.

All of this becomes current in one step, the replacement of a manifest that also lists the
deliveries applied so far. So a delivery counts once, however often it is applied, and a run
that stops midway leaves the warehouse as it was. There is one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import join_key
from ledgerline.operators import gold
from ledgerline.operators.aggregates import beside_lines
from ledgerline.operators.keys import assign_surrogate_key
from ledgerline.operators.silver import SILVER_SOURCES, silver_sales, silver_table
from ledgerline.plans.manifest import Entry, Manifest
from ledgerline.plans.warehouse import COMPRESSION
from ledgerline.sources.schemas import raw_schema

SALES = "crm_sales_details"
#: The raw feeds that are kept as they came.
KEPT_RAW = tuple(t for t in SILVER_SOURCES.values() if t != SALES)
APPLIED = "applied_delivery"


def _month(order_date: str) -> Column:
    return F.coalesce(F.date_format(order_date, "yyyy-MM"), F.lit("none")).alias("order_month")


def keep_keys(rows: DataFrame, before: DataFrame | None, key: str, natural: Sequence[str]) -> DataFrame:
    """Number the rows of a dimension, keeping the keys that ``before`` gave them.

    A row equal to an earlier one keeps its key, equal rows one key each. Other rows take the
    free keys of the same ``natural`` key. The rest continue the numbering; keys that are left
    over stay unused.
    """
    columns = [c for c in rows.columns if c != key]
    order = [*natural, *(c for c in columns if c not in natural)]
    if before is None:
        return assign_surrogate_key(rows, order, key)

    def matched(new: DataFrame, old: DataFrame, by: Sequence[str], ranked: Sequence[str]) -> DataFrame:
        """``new`` with the key of the old row that has the same values and place, or NULL."""
        place = Window.partitionBy(*by).orderBy(*ranked)
        numbered = new.withColumns({"_same": F.struct(*by), "_place": F.row_number().over(place)})
        free = old.select(F.struct(*by).alias("_same"), F.col(key), F.row_number().over(
            Window.partitionBy(*by).orderBy(key)).alias("_place"))
        return numbered.join(free, ["_same", "_place"], "left").select(*columns, key).checkpoint()

    equal = matched(rows.select(*columns), before, columns, columns[:1])
    free = before.join(equal.select(key), key, "left_anti")
    changed = matched(equal.where(F.col(key).isNull()).drop(key), free, natural, order)
    highest = before.agg(F.coalesce(F.max(key), F.lit(0)).alias("highest"))
    added = assign_surrogate_key(changed.where(F.col(key).isNull()).drop(key), order, key).crossJoin(
        F.broadcast(highest)).withColumn(key, F.col(key) + F.col("highest"))
    names = [key, *columns]
    return equal.where(F.col(key).isNotNull()).select(names).unionByName(
        changed.where(F.col(key).isNotNull()).select(names)).unionByName(added.select(names))


def _rekeyed(before: DataFrame | None, after: DataFrame, key: str, natural: Column) -> DataFrame:
    """Natural keys whose set of surrogate keys is no longer the same."""
    new = after.select(natural.alias("_natural"), key)
    if before is None:
        return new.select("_natural").distinct()
    old = before.select(natural.alias("_natural"), key)
    return new.exceptAll(old).unionByName(old.exceptAll(new)).select("_natural").where("_natural IS NOT NULL").distinct()


class DeliveredWarehouse:
    """The stored tables under ``root``, a shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.manifest = Manifest(spark, os.path.join(root, "manifest"))
        self.manifest.create()

    def _paths(self, name: str, entries: Sequence[Entry] | None = None) -> list[str]:
        return [e.path for e in (self.manifest.entries() if entries is None else entries) if e.table_name == name]

    def table(self, name: str) -> DataFrame:
        """A silver table, ``dim_customers``, ``dim_products`` or ``fact_sales`` as it is now."""
        paths = self._paths(name)
        if not paths:
            raise LookupError(f"no delivery has been applied, so there is no table {name}")
        if name == "silver_sales":
            return self._lines(paths).drop("order_month", "delivery")
        return self.spark.read.parquet(*paths)

    def _lines(self, paths: Sequence[str]) -> DataFrame:
        """Cleansed order lines of some deliveries, with their month."""
        fields = silver_sales(self.spark.createDataFrame([], raw_schema(SALES))).schema.fields
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
        return self.spark.read.schema(f"{schema}, delivery string, order_month string").option(
            "basePath", os.path.join(self.root, "silver_sales")).parquet(*paths)

    def apply(self, delivery: str, feeds: Mapping[str, DataFrame], now: dt.date | None = None) -> bool:
        """Add a delivery, named by ``delivery``; False if it was applied before.

        ``feeds`` holds the new rows by raw table name; a table without new rows may be missing.
        ``now`` limits birth dates as in a full load.
        """
        entries = self.manifest.entries()
        if any(e.table_name == APPLIED and e.part == delivery for e in entries):
            return False
        attempt = uuid.uuid4().hex[:12]
        unchanged = [e for e in entries if e.table_name in (APPLIED, "silver_sales", *KEPT_RAW)]
        added = [Entry(APPLIED, delivery, "")]

        def stored(name: str, rows: DataFrame) -> DataFrame:
            path = os.path.join(self.root, name, f"delivery={attempt}")
            rows.write.option("compression", COMPRESSION).parquet(path)
            added.append(Entry(name, attempt, path))
            return self.spark.read.parquet(path)

        silver = {}
        for name, source in SILVER_SOURCES.items():
            if source == SALES:
                continue
            columns = [f.name for f in raw_schema(source).fields]
            if source in feeds:
                stored(source, feeds[source].select(*columns))
            paths = self._paths(source, [*unchanged, *added])
            raw = self.spark.read.parquet(*paths) if paths else self.spark.createDataFrame([], raw_schema(source))
            silver[name] = stored(name, silver_table(name, raw, now))

        def dimension(name: str, rows: DataFrame, key: str, natural: Sequence[str]) -> tuple[DataFrame | None, DataFrame]:
            paths = self._paths(name, entries)
            before = self.spark.read.parquet(*paths) if paths else None
            return before, stored(name, keep_keys(rows, before, key, natural))

        old_customers, customers = dimension("dim_customers", gold.customer_attributes(
            silver["silver_customers"], silver["silver_demographics"], silver["silver_locations"]), "customer_key", ["customer_id"])
        old_products, products = dimension("dim_products", gold.product_attributes(
            silver["silver_products"], silver["silver_categories"]), "product_key", ["product_number", "category_id"])

        earlier = self._paths("silver_sales", entries)
        months: set[str] = set()
        if SALES in feeds:
            path = os.path.join(self.root, "silver_sales", f"delivery={attempt}")
            silver_sales(feeds[SALES]).withColumn("order_month", _month("sls_order_dt")).write.partitionBy("order_month").option(
                "compression", COMPRESSION).parquet(path)
            added.append(Entry("silver_sales", attempt, path))
            months |= {r.order_month for r in self._lines([path]).select("order_month").distinct().collect()}
        if earlier:
            lines = self._lines(earlier)
            for rekeyed, natural in (
                    (_rekeyed(old_customers, customers, "customer_key", F.col("customer_id")), F.col("sls_cust_id")),
                    (_rekeyed(old_products, products, "product_key", join_key("product_number")), join_key("sls_prd_key"))):
                touched = lines.select("order_month", natural.alias("_natural")).join(rekeyed, "_natural", "left_semi")
                months |= {r.order_month for r in touched.select("order_month").distinct().collect()}

        facts = [e for e in entries if e.table_name == "fact_sales" and e.part not in months]
        if months or not entries:
            lines = self._paths("silver_sales", [*unchanged, *added])
            chosen = (self._lines(lines).where(F.col("order_month").isin(*months)).drop("order_month", "delivery") if months
                      else silver_sales(self.spark.createDataFrame([], raw_schema(SALES))))
            # The products come to the lines, which then move only to meet their customers.
            fact = gold.fact_sales(chosen, beside_lines(products.select("product_number", "product_key")), customers)
            path = os.path.join(self.root, "fact_sales", f"delivery={attempt}")
            if months:
                fact.withColumn("order_month", _month("order_date")).repartition("order_month", F.pmod(
                    F.xxhash64("order_number", "product_key"), F.lit(8))).write.partitionBy("order_month").option(
                        "compression", COMPRESSION).parquet(path)
                facts += [Entry("fact_sales", month, os.path.join(path, f"order_month={month}")) for month in sorted(months)]
            else:
                fact.write.parquet(path)
                facts.append(Entry("fact_sales", "empty", path))
        self.manifest.replace([*unchanged, *added, *facts])
        return True

    def sales_lines(self) -> DataFrame:
        """The stored fact with the customer ids and product numbers its keys stand for."""
        return self.table("fact_sales").join(
            self.table("dim_customers").select("customer_key", "customer_id"), "customer_key", "left").join(
            beside_lines(self.table("dim_products").select("product_key", "product_number")), "product_key", "left").select(
            "order_number", "customer_id", "product_number", "order_date", "sales_amount", "quantity", "price")
