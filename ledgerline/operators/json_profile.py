"""Which fields a column of JSON texts holds, with their types and counts."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Paths and types that a task counts before it passes the counts on.
HELD_COUNTS = 100_000
PROFILE_COLUMNS = "path string, json_type string, row_count bigint"


def _reject(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


#: Objects become tuples of (name, value), so that repeated names stay; numbers aren't converted.
_parse = json.JSONDecoder(object_pairs_hook=tuple, parse_int=lambda _: 0, parse_float=lambda _: 0,
                          parse_constant=_reject).decode


def _escaped(name: str) -> str:
    plain = name.replace("~", "~0").replace("/", "~1").replace("*", "~2")
    return plain.encode("utf-8", "backslashreplace").decode()


def fields_of(text: str | None) -> set[tuple[str | None, str]]:
    """The (path, type) pairs of one text; (None, 'missing') or (None, 'broken') if it has none."""
    if text is None:
        return {(None, "missing")}
    try:
        waiting = [("", _parse(text))]
    except (ValueError, RecursionError):
        return {(None, "broken")}
    found = set()
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, tuple):
            kind = "object"
            waiting += [(f"{path}/{_escaped(name)}", inner) for name, inner in value]
        elif isinstance(value, list):
            kind = "array"
            waiting += [(path + "/*", inner) for inner in value]
        else:
            kind = {str: "string", bool: "boolean", int: "number", type(None): "null"}[type(value)]
        found.add((path, kind))
    return found


def json_profile(table: DataFrame, column: str) -> DataFrame:
    """Rows per path and JSON type of ``column``; a row counts once for each.

    The path of the whole value is ''; a field adds '/' and its name, any list element
    '/*'. In names '~', '/' and '*' are written '~0', '~1' and '~2'. Under a NULL path,
    'missing' counts NULLs and 'broken' texts that aren't one JSON value; texts nested
    thousands of levels deep, beyond what the parser follows, count as broken too. Each task
    adds up its own counts first, so only a few rows are shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            paths, kinds = zip(*counts)
            return pa.record_batch([pa.array(paths, pa.string()), pa.array(kinds, pa.string()),
                                    pa.array(counts.values(), pa.int64())], names=["path", "json_type", "row_count"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(fields_of(text.as_py()))
                if len(counts) >= HELD_COUNTS:
                    yield counted()
                    counts.clear()
        if counts:
            yield counted()

    return table.select(column).mapInArrow(count, PROFILE_COLUMNS).groupBy("path", "json_type").agg(
        F.sum("row_count").alias("row_count"))
