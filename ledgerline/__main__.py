"""Command line: run one job over a folder of raw tables, or refresh a warehouse.

    python -m ledgerline jobs
    python -m ledgerline run customer_health /data/raw --show 20
    python -m ledgerline run customer_report /data/raw --output /data/out/customer_report
    python -m ledgerline refresh /landing/feeds /warehouse

On a cluster, submit the same module with spark-submit; the session it finds
is used as is.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def job_names() -> list[str]:
    from ledgerline.plans import jobs

    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters) == ["spark", "folder"])


def session() -> SparkSession:
    """The submitted session (master and settings from spark-submit), else a local one."""
    from ledgerline.session import DEFAULT_CONF

    builder = SparkSession.builder.appName("ledgerline")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of raw Parquet tables")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    run.add_argument("--output", help="write the result as Parquet to this path")
    refresh = sub.add_parser("refresh", help="load bronze, silver and gold from CSV feeds")
    refresh.add_argument("feeds")
    refresh.add_argument("root")
    refresh.add_argument("--prefix", default="")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        print("\n".join(job_names()))
        return 0
    spark = session()
    if args.command == "run":
        from ledgerline.plans import jobs

        if args.job not in job_names():
            parser.error(f"unknown job {args.job}; see 'python -m ledgerline jobs'")
        df = getattr(jobs, args.job)(spark, args.folder)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        if args.show:
            df.show(args.show, truncate=False)
        return 0
    from ledgerline.plans import loads

    layout = loads.WarehouseLayout(args.root, args.prefix)
    loads.warehouse_refresh(spark, args.feeds, layout).show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
