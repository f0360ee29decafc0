"""Reference SQL (DuckDB dialect) stating what each query returns.

``warehouse_tables.sql`` defines the silver and gold tables as a WITH list over
the six raw tables; each ``<query>.sql`` continues that list (a leading comma
adds more CTEs) and ends with the query's SELECT; ``{name}`` in it stands for the
complete statement of another query.  The statements are written
in the plain form (global numbering, ``lead`` gaps, separate aggregates) so
that they check the distributed rewrites of the Spark jobs independently.
Query files live beside the code of their query: here for the batch
operators, in :mod:`ledgerline.streaming` for the streaming jobs.
"""

from __future__ import annotations

import re
from importlib import resources

BASE = "warehouse_tables"
PACKAGES = (__name__, "ledgerline.streaming")


def _files(package: str):
    return [p for p in resources.files(package).iterdir() if p.name.endswith(".sql")]


def _read(name: str) -> str:
    for package in PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise KeyError(f"no reference SQL named {name}")


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    names = {p.name[:-4] for package in PACKAGES for p in _files(package)}
    names.discard(BASE)
    return sorted(names)


def reference_sql(name: str) -> str:
    """The complete statement for one query: the warehouse tables, then its body."""
    body = re.sub(r"\{(\w+)\}", lambda other: reference_sql(other[1]), _read(name).strip())
    return _read(BASE).rstrip() + "\n" + body + "\n"


def warehouse_tables_sql() -> str:
    """The WITH list defining the silver and gold tables, for statements of one's own."""
    return _read(BASE).rstrip() + "\n"
