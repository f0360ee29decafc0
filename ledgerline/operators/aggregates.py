"""Aggregates that stay small per task on very large tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Up to so many rows a table of keys is sent to every executor, a few hundred MB at most.
FEW_ROWS = 2_000_000


def beside_lines(keys: DataFrame) -> DataFrame:
    """``keys``, marked to be broadcast when it has few rows.

    The many lines it is joined to then stay where they are.  A larger table is left to
    Spark, which shuffles both sides and splits the partitions of hot keys.
    """
    return F.broadcast(keys) if keys.count() <= FEW_ROWS else keys


def aggregate_with_counts(df: DataFrame, key: str, measures: Mapping[str, Column],
                          distinct: Mapping[str, str | Column], null_key: bool = False) -> DataFrame:
    """``measures`` of each ``key`` and the distinct non-NULL values of the ``distinct`` columns.

    A distinct count beside other measures makes Spark shuffle the measures once for each
    value counted, and several of them copy every row.  Here each column is reduced to its
    distinct pairs with the key on its own, and only one row per key is joined.
    ``null_key`` says that the key may be NULL, which is then a group too.
    """
    out = df.groupBy(key).agg(*[value.alias(name) for name, value in measures.items()])
    same_key = F.col(key).eqNullSafe(F.col("_key")) if null_key else F.col(key) == F.col("_key")
    for name, column in distinct.items():
        value = F.col(column) if isinstance(column, str) else column
        counts = df.select(F.col(key).alias("_key"), value.alias("_value")).distinct().groupBy("_key").agg(
            F.count("_value").alias(name))
        out = out.join(counts, same_key).drop("_key")
    return out
