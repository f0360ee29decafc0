"""A warehouse built from one folder of raw tables: silver frames and a
materialized gold star schema.

The dimensions and the fact are written once to the shared checkpoint folder
as Parquet and read back, the way a load publishes gold: every query then scans
columnar, prunable files with real size statistics, the surrogate keys are
frozen for all of them, and a lost executor recomputes from those files rather
than from the raw feeds.
"""

from __future__ import annotations

import datetime as dt
import os
import threading
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import gold as gold_ops
from ledgerline.operators.aggregates import beside_lines
from ledgerline.operators.silver import SilverTables
from ledgerline.session import scratch_path, session_id
from ledgerline.sources.raw import read_raw_tables
from ledgerline.sources.schemas import RAW_TABLES


def sales_by_customer(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The sales fact, dealt over the shuffle partitions while its lines meet their customers.

    The written table then has even files, whatever files its source had, with the lines
    of a customer together.  The hint keeps this join a shuffle join at any size, so
    lines move once: a broadcast would need a second step to spread them.  The products
    come to the lines, however low the session's limit for broadcasts is.
    """
    return gold_ops.fact_sales(sales, beside_lines(products.select("product_number", "product_key")),
                               customers.hint("merge"))


#: Codec of the stored tables. Sales lines take about a quarter less room than with Spark's default.
COMPRESSION = "zstd"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.parquet(path)


class Warehouse:
    """Silver and gold tables derived from a dict of raw tables.

    ``now`` is the load date used by the silver rules (future birth dates);
    None means the current date of the session.
    """

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame],
                 now: dt.date | str | None = None, materialize_gold: bool = True):
        self.spark = spark
        self.raw = raw
        self.now = now
        self.materialize_gold = materialize_gold

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str,
                    now: dt.date | str | None = None) -> Warehouse:
        return cls(spark, read_raw_tables(spark, folder), now)

    def _keep(self, df: DataFrame, purpose: str) -> DataFrame:
        return materialize(df, purpose) if self.materialize_gold else df

    @cached_property
    def silver(self) -> SilverTables:
        return SilverTables(self.raw, self.now)

    @cached_property
    def dim_customers(self) -> DataFrame:
        s = self.silver
        return self._keep(gold_ops.dim_customers(
            s["silver_customers"], s["silver_demographics"], s["silver_locations"]),
            "dim_customers")

    @cached_property
    def dim_products(self) -> DataFrame:
        s = self.silver
        return self._keep(gold_ops.dim_products(s["silver_products"], s["silver_categories"]),
                          "dim_products")

    def build_dimensions(self) -> None:
        """Materialize both dimensions; they are independent, so as two concurrent jobs."""
        with ThreadPoolExecutor(max_workers=2) as pool:
            for future in [pool.submit(lambda: self.dim_customers),
                           pool.submit(lambda: self.dim_products)]:
                future.result()

    @cached_property
    def fact_sales(self) -> DataFrame:
        self.build_dimensions()
        build = sales_by_customer if self.materialize_gold else gold_ops.fact_sales
        return self._keep(build(self.silver["silver_sales"], self.dim_products, self.dim_customers), "fact_sales")

    def gold(self) -> dict[str, DataFrame]:
        return {"dim_customers": self.dim_customers, "dim_products": self.dim_products,
                "fact_sales": self.fact_sales}

    def publish_views(self, prefix: str = "") -> list[str]:
        """Register the silver and gold tables and the two reports as temporary views.

        The gold tables are the materialized ones; the reports stay views over
        them, computed when read.  Returns the view names.
        """
        from ledgerline.operators import reports

        frames = {**self.silver, **self.gold(),
                  "report_customers": reports.customer_report(self.fact_sales, self.dim_customers),
                  "report_products": reports.product_report(self.fact_sales, self.dim_products)}
        for name, df in frames.items():
            df.createOrReplaceTempView(f"{prefix}{name}")
        return [f"{prefix}{name}" for name in frames]


_OPEN: dict[tuple, tuple[tuple, Warehouse]] = {}
_LOCK = threading.Lock()


def source_state(spark: SparkSession, folder: str) -> tuple:
    """(files, bytes, last change) of the raw tables; only file listings are read."""
    paths = [os.path.join(folder, f"{table}.parquet") for table in RAW_TABLES]
    return tuple(spark.read.format("binaryFile").load(paths).agg(
        F.count("*"), F.sum("length"), F.max("modificationTime")).first())


def open_warehouse(spark: SparkSession, folder: str,
                   now: dt.date | str | None = None) -> Warehouse:
    """The warehouse of a raw-table folder, built once per session, folder and date.

    Later calls in the same session reuse the materialized gold tables, as
    queries against a published warehouse do, until a file of the folder changes.
    """
    day = str(now) if now is not None else dt.date.today().isoformat()
    key = (session_id(spark), folder, day)
    state = source_state(spark, folder)
    with _LOCK:
        built_from, wh = _OPEN.get(key, (None, None))
        if built_from != state:
            wh = Warehouse.from_folder(spark, folder, now)
            _OPEN[key] = state, wh
        return wh


def forget_warehouses() -> None:
    """Drop the memo of built warehouses (the files stay in the checkpoint folder)."""
    with _LOCK:
        _OPEN.clear()
