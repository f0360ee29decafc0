"""Dense, ordered surrogate keys without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

def assign_surrogate_key(df: DataFrame, order_by: Sequence[str], name: str,
                         num_partitions: int | None = None) -> DataFrame:
    """Number the rows 1..N in ``order_by`` order (ascending, NULL first).

    A global ``row_number()`` would move every row into one task, so the rows are range-partitioned on the full sort key, sorted within each
    partition and written once to the shared checkpoint folder, which freezes
    the sampled range boundaries and each row's position.  Each partition's row
    count becomes an offset (one small row per partition, broadcast back), and a
    row's key is its partition's offset plus its position inside the partition.
    The checkpoint also makes the keys survive a lost executor: a recomputation
    reads the frozen rows instead of re-sampling the boundaries.
    """
    spark = df.sparkSession
    order = [F.col(c).asc_nulls_first() for c in order_by]
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The range partitioner samples its input in one job and the checkpoint
    # reads it in another; keeping the input cached between them computes it
    # once.  The cache is only a shortcut: the input is deterministic.
    source = df.persist()
    ranged = (
        source.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    source.unpersist()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    )
    position = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .select((F.col("_offset") + position + 1).cast("long").alias(name), *df.columns)
    )


def next_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                name: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: ``value`` of the next row with the same ``keys`` in ``order``
    (ascending, NULL first); NULL for the last row of a key.  NULL keys form a
    key of their own.

    A window partitioned by the keys would put a key holding a large share of
    the rows into one task, so the rows are range-partitioned on keys and order (which
    splits a large key over several partitions) and frozen with a checkpoint;
    ``lead`` runs within (partition, key), and the last row of a key in a
    partition takes the first value of that key in the next partition.  The
    table of first values has one row per key and partition.
    """
    order_cols = [F.col(c).asc_nulls_first() for c in order]
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = df.persist()
    ranged = (source.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys],
                                        *order_cols)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    source.unpersist()
    firsts = ranged.groupBy("_part", *keys).agg(
        F.min(F.struct(*[F.col(c) for c in order], F.col(value).alias("_value"))).alias("_first"))
    following = firsts.select(
        F.col("_part").alias("_p"), *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.lead(F.col("_first._value")).over(Window.partitionBy(*keys).orderBy("_part"))
        .alias("_next_part"))
    inside = Window.partitionBy("_part", *keys).orderBy(*order_cols)
    rows = ranged.withColumns({name: F.lead(value).over(inside),
                               "_last_here": F.lead(F.lit(True)).over(inside).isNull()})
    match = F.col("_part") == F.col("_p")
    for i, k in enumerate(keys):
        match = match & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    joined = rows.join(following, match, "left")
    value_after = F.when(F.col("_last_here"), F.col("_next_part")).otherwise(F.col(name))
    return joined.select(*df.columns, value_after.alias(name))


def last_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                name: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` of an earlier row with the same ``keys``
    in ``order`` (ascending, NULL first), however far back; NULL if there is none.

    Rows are range-partitioned on keys and order, as in :func:`next_within`, so a large
    key is spread over several tasks. Each partition passes on the last value of a key
    to those that follow: one small row per key and partition.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c).asc_nulls_first() for c in order]
    source = df.persist()
    ranged = (source.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys], *order_cols)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    source.unpersist()
    lasts = ranged.groupBy("_part", *keys).agg(F.max(F.when(F.col(value).isNotNull(), F.struct(
        *[F.col(c) for c in order], F.col(value).alias("_value")))).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select(F.col("_part").alias("_p"), *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                           F.last("_last._value", ignorenulls=True).over(earlier).alias("_carried"))
    inside = Window.partitionBy("_part", *keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    match = F.col("_part") == F.col("_p")
    for i, k in enumerate(keys):
        match = match & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    return ranged.withColumn(name, F.last(value, ignorenulls=True).over(inside)).join(carried, match, "left").select(
        *df.columns, F.coalesce(F.col(name), F.col("_carried")).alias(name))
