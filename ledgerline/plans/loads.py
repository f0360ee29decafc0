"""Loading and publishing the warehouse layers as named tables.

Every table is written to a fresh, versioned folder first; only when all
tables of a step have been written do they become current.  For bronze and
silver the catalog entries are switched to the new folders, a metadata change
per table.  The five gold tables are views of the version that one manifest
names, so they change together in a single step.  A failed or interrupted step
leaves the previous tables complete and visible, and a rerun with the same
input writes the same rows again under a new version.  Each attempted table
gets an audit row, appended to an audit table before any error is raised.

Old versions are not removed by these jobs; retention of superseded folders
is left to the operators of the warehouse.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import gold as gold_ops
from ledgerline.operators import reports
from ledgerline.plans.manifest import Entry, Manifest
from ledgerline.plans.warehouse import COMPRESSION, sales_by_customer
from ledgerline.operators.silver import (
    SILVER_SOURCES,
    SILVER_TABLES,
    cleanse_customers,
    latest_customer_rows,
    silver_table,
)
from ledgerline.sources.csv_feeds import read_feed
from ledgerline.sources.raw import read_raw_table
from ledgerline.sources.schemas import RAW_TABLES, raw_schema

LAYERS = ("bronze", "silver", "gold")
GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales", "report_customers",
               "report_products")
#: Stored beside the silver customers but not a column of the table: the raw row kept for each id.
CUSTOMER_SOURCE = "source_row"
AUDIT_SCHEMA = ("run_id string, layer string, table_name string, row_count bigint, "
                "seconds double, status string, error string")


class LoadError(RuntimeError):
    """A load step failed; the previous tables of that step are still in place."""


@dataclass(frozen=True)
class WarehouseLayout:
    """Where the warehouse lives: a shared root folder and the catalog namespaces.

    Layer ``bronze`` is the namespace ``<prefix>bronze`` with its data under
    ``<root>/bronze``; the audit table lives in ``<prefix>audit``.
    """

    root: str
    prefix: str = ""

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.namespace(layer)}.{name}"

    def version_path(self, layer: str, name: str, run_id: str) -> str:
        return os.path.join(self.root, layer, name, f"version={run_id}")

    def gold_manifest(self) -> str:
        return os.path.join(self.root, "gold_manifest")

    def audit_table(self) -> str:
        return self.table("audit", "load_audit")


def new_run_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def ensure_namespaces(spark: SparkSession, layout: WarehouseLayout) -> None:
    """Create the layer and audit namespaces if they are missing."""
    for layer in (*LAYERS, "audit"):
        location = os.path.join(layout.root, layer)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layout.namespace(layer)} "
                  f"LOCATION '{location}'")


def _write_version(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet to a new folder and return the rows written."""
    observed = Observation()
    df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option(
        "compression", COMPRESSION).parquet(path)
    return int(observed.get["rows"])


def _switch(spark: SparkSession, table: str, path: str) -> None:
    """Point a catalog table at a written folder, creating the table if needed."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        columns = spark.read.parquet(path).drop(CUSTOMER_SOURCE).schema
        spark.catalog.createTable(table, path, "parquet", columns)


def _location(spark: SparkSession, table: str) -> str | None:
    """The folder a catalog table points at, None if there is no such table."""
    if not spark.catalog.tableExists(table):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return rows.first().data_type


def _switch_together(spark: SparkSession, tables: Sequence[tuple[str, str]]) -> None:
    """Point all tables at their new folders; if one fails, the earlier ones go back."""
    before = {table: _location(spark, table) for table, _ in tables}
    done: list[str] = []
    try:
        for table, path in tables:
            _switch(spark, table, path)
            done.append(table)
    except Exception as exc:
        for table in reversed(done):
            if before[table] is None:
                spark.sql(f"DROP TABLE {table}")  # created above; its files stay
            else:
                _switch(spark, table, before[table])
        raise LoadError(f"{tables[len(done)][0]} could not be published") from exc


def _append_audit(spark: SparkSession, layout: WarehouseLayout, rows: list[tuple]) -> None:
    audit = layout.audit_table()
    df = spark.createDataFrame(rows, AUDIT_SCHEMA)
    if spark.catalog.tableExists(audit):
        df.write.insertInto(audit)
    else:
        df.write.format("parquet").option(
            "path", os.path.join(layout.root, "audit", "load_audit")).saveAsTable(audit)


def _publish_version(spark: SparkSession, layout: WarehouseLayout, run_id: str) -> None:
    """Make the gold tables of a run the current ones, all five at once.

    Each table is a view of its folder that reads only the version named last in the
    manifest.  The first publication creates the views, which are empty until the manifest
    names a version.
    """
    manifest = Manifest(spark, layout.gold_manifest())
    manifest.create()
    for name in GOLD_TABLES:
        if not spark.catalog.tableExists(layout.table("gold", name)):
            columns = spark.read.parquet(layout.version_path("gold", name, run_id)).columns
            folder = os.path.dirname(layout.version_path("gold", name, run_id))
            spark.sql(f"CREATE VIEW {layout.table('gold', name)} AS SELECT {', '.join(columns)} FROM parquet.`{folder}` "
                      f"WHERE version = (SELECT max_by(path, sequence) FROM parquet.`{manifest.folder}`)")
    manifest.replace([Entry("gold", "", run_id)])


def read_gold(spark: SparkSession, layout: WarehouseLayout) -> dict[str, DataFrame]:
    """The five gold tables of the current version, for queries over several of them.

    The version is looked up once, so all five stay those of one publication while new
    ones are published.
    """
    version = Manifest(spark, layout.gold_manifest()).entries()[0].path
    return {name: spark.read.parquet(layout.version_path("gold", name, version)) for name in GOLD_TABLES}


def write_layer(spark: SparkSession, layout: WarehouseLayout, layer: str,
                builders: Sequence[tuple[str, Callable[[], DataFrame]]],
                run_id: str) -> DataFrame:
    """Write the tables of one layer in order, then publish them together.

    On the first failure the remaining tables are not attempted, nothing of
    this step is published, the audit rows are stored and :class:`LoadError`
    is raised.  Returns ``(table_name, row_count)`` rows.
    """
    ensure_namespaces(spark, layout)
    written: list[tuple[str, str, int]] = []
    audit: list[tuple] = []
    failure: Exception | None = None
    for name, build in builders:
        path = layout.version_path(layer, name, run_id)
        started = time.monotonic()
        try:
            rows = _write_version(build(), path)
        except Exception as exc:  # recorded in the audit table, then raised below
            audit.append((run_id, layer, name, None, time.monotonic() - started, "failed",
                          f"{type(exc).__name__}: {exc}"[:4000]))
            failure = exc
            break
        audit.append((run_id, layer, name, rows, time.monotonic() - started, "ok", None))
        written.append((name, path, rows))
    _append_audit(spark, layout, audit)
    if failure is not None:
        raise LoadError(f"{layer} load failed at {audit[-1][2]}") from failure
    if layer == "gold":
        _publish_version(spark, layout, run_id)
    else:
        _switch_together(spark, [(layout.table(layer, name), path) for name, path, _ in written])
    return spark.createDataFrame([(n, r) for n, _, r in written],
                                 "table_name string, row_count bigint")


def load_bronze(spark: SparkSession, source: str, layout: WarehouseLayout,
                source_format: str = "csv", run_id: str | None = None) -> DataFrame:
    """Replace the six raw tables with the contents of their feeds.

    ``source`` is a folder of CSV feeds (``source_crm/cust_info.csv`` and so
    on) or, with ``source_format='parquet'``, of ``<table>.parquet`` copies.
    A feed that cannot be read with its declared schema fails the load and
    keeps every previous bronze table.
    """
    run_id = run_id or new_run_id()
    reader = (read_feed if source_format == "csv" else read_raw_table)
    builders = [(t, (lambda t=t: reader(spark, source, t))) for t in RAW_TABLES]
    return write_layer(spark, layout, "bronze", builders, run_id)


def _stamp(df: DataFrame, now: dt.datetime) -> DataFrame:
    return df.withColumn("dwh_create_date", F.lit(now.isoformat(" ")).cast("timestamp_ntz"))


def _stored_customers(crm_cust_info: DataFrame) -> DataFrame:
    """Silver customers and the raw row kept for each id, which later merges compare with."""
    kept = F.struct(*[f.name for f in raw_schema("crm_cust_info").fields]).alias(CUSTOMER_SOURCE)
    return cleanse_customers(latest_customer_rows(crm_cust_info), kept)


def load_silver(spark: SparkSession, layout: WarehouseLayout, now: dt.datetime | None = None,
                run_id: str | None = None) -> DataFrame:
    """Rebuild the six silver tables from the bronze tables and stamp the load time."""
    run_id = run_id or new_run_id()
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def build(name: str) -> DataFrame:
        # Bronze is read here, so that a table that can't be read is audited.
        raw = spark.table(layout.table("bronze", SILVER_SOURCES[name]))
        if name == "silver_customers":
            return _stamp(_stored_customers(raw), now)
        return _stamp(silver_table(name, raw, now.date()), now)

    builders = [(t, (lambda t=t: build(t))) for t in SILVER_TABLES]
    return write_layer(spark, layout, "silver", builders, run_id)


def publish_gold(spark: SparkSession, layout: WarehouseLayout,
                 run_id: str | None = None) -> DataFrame:
    """Build the star schema and the two reports from one snapshot of silver.

    The dimensions are written first and the fact and reports are computed
    from the written dimensions, so all five share the same surrogate keys.
    All five become current in one step, after all five are written.
    """
    run_id = run_id or new_run_id()
    silver = {t: spark.table(layout.table("silver", t)).drop("dwh_create_date")
              for t in SILVER_TABLES}
    paths = {t: layout.version_path("gold", t, run_id) for t in GOLD_TABLES}

    def written(name: str) -> DataFrame:
        return spark.read.parquet(paths[name])

    builders = [
        ("dim_customers", lambda: gold_ops.dim_customers(
            silver["silver_customers"], silver["silver_demographics"], silver["silver_locations"])),
        ("dim_products", lambda: gold_ops.dim_products(
            silver["silver_products"], silver["silver_categories"])),
        ("fact_sales", lambda: sales_by_customer(
            silver["silver_sales"], written("dim_products"), written("dim_customers"))),
        ("report_customers", lambda: reports.customer_report(
            written("fact_sales"), written("dim_customers"))),
        ("report_products", lambda: reports.product_report(
            written("fact_sales"), written("dim_products"))),
    ]
    return write_layer(spark, layout, "gold", builders, run_id)


def warehouse_refresh(spark: SparkSession, source: str, layout: WarehouseLayout,
                      now: dt.datetime | None = None, source_format: str = "csv") -> DataFrame:
    """Bronze, silver and gold in order; a rerun after a stop gives the same tables.

    Returns ``(layer, table_name, row_count)`` for the 17 written tables.
    """
    run_id = new_run_id()
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    steps = [
        ("bronze", lambda: load_bronze(spark, source, layout, source_format, run_id)),
        ("silver", lambda: load_silver(spark, layout, now, run_id)),
        ("gold", lambda: publish_gold(spark, layout, run_id)),
    ]
    parts = [step().collect() for _, step in steps]
    rows = [(layer, r.table_name, r.row_count) for (layer, _), part in zip(steps, parts)
            for r in part]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def read_audit(spark: SparkSession, layout: WarehouseLayout,
               run_id: str | None = None) -> DataFrame:
    """The audit rows of all runs, or of one run."""
    audit = spark.table(layout.audit_table())
    return audit.where(F.col("run_id") == run_id) if run_id else audit


def table_inventory(spark: SparkSession, layout: WarehouseLayout) -> DataFrame:
    """Every table and view of the three layers with its row count.

    The catalog listing is metadata; the counts run as one union of
    aggregates, so a single job counts every table.  The published gold tables
    are listed as tables, although the catalog reads them through views.
    """
    parts = []
    for layer in LAYERS:
        namespace = layout.namespace(layer)
        if not spark.catalog.databaseExists(namespace):
            continue
        for t in spark.catalog.listTables(namespace):
            if t.isTemporary:
                # Session views are listed with every namespace but belong to none.
                continue
            published = layer == "gold" and t.name.lower() in GOLD_TABLES
            kind = "view" if (t.tableType or "").upper() == "VIEW" and not published else "table"
            parts.append(spark.table(f"{namespace}.{t.name}").agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(layer).alias("layer"), F.lit(t.name.lower()).alias("table_name"),
                                 F.lit(kind).alias("table_type"), "row_count"))
    if not parts:
        return spark.createDataFrame([], "layer string, table_name string, table_type string, "
                                         "row_count bigint")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def upsert_silver_customers(spark: SparkSession, layout: WarehouseLayout, batch: DataFrame,
                            now: dt.datetime | None = None,
                            run_id: str | None = None) -> DataFrame:
    """Merge a batch of raw customer rows into the stored silver customers.

    The table may come from :func:`load_silver` or from an earlier merge; without
    one the batch is the first.  Its folder also holds the raw row that won for each
    id, because the tie rule reads raw values.  The merge picks per id among these
    winners and the batch's rows with the same rule as a full build, so after any
    sequence of batches the table equals a full rebuild over all rows seen; merging
    a batch twice changes nothing.  The new table is written to a fresh version and
    switched in only when complete, so a rerun of an interrupted merge is safe.
    """
    run_id = run_id or new_run_id()
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    table = layout.table("silver", "silver_customers")

    def merged() -> DataFrame:
        rows = batch.select(*[f.name for f in raw_schema("crm_cust_info").fields])
        folder = _location(spark, table)
        if folder is not None:
            rows = rows.unionByName(spark.read.parquet(folder).select(f"{CUSTOMER_SOURCE}.*"))
        return _stamp(_stored_customers(rows), now)

    return write_layer(spark, layout, "silver", [("silver_customers", merged)], run_id)
