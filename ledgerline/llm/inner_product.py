"""Exact search for the largest inner products, longest vectors first.

Vectors are sorted by length and cut into blocks. A rotation by the singular vectors
of all rows moves most of each product into the first coordinates, so a partial sum
plus the Cauchy-Schwarz bound on the rest rules out most pairs; only the others are
multiplied in full, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Vectors in one block of candidates and of queries; coordinates of the partial sums.
CANDIDATE_BLOCK, QUERY_BLOCK, STEP, HEAD = 8192, 1024, 512, 16
_BLOCK = "part int, first boolean, ids binary, vectors binary"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = np.zeros((len(column), width), np.int64)
    lengths = np.diff(column.offsets.to_numpy())
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return rows


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all rows as columns, from the sum of their outer products."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch.column(0), width).astype(float)
            total += rows.T @ rows
        yield pa.record_batch([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["cell", "value"])

    cells = vectors.select("vector").mapInArrow(products, "cell bigint, value double").groupBy("cell").agg(
        F.sum("value").alias("value")).toArrow()
    gram = np.zeros(width * width)
    gram[cells.column("cell").to_numpy()] = cells.column("value").to_numpy()
    return np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1]


def _blocks(vectors: DataFrame, width: int, size: int, parts: int) -> DataFrame:
    """Rows in their given order as packed blocks; ``first`` marks the very first one."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = 0
        for ids, rows, partition in _rebatched(batches, width, size):
            yield pa.record_batch(
                [pa.array([(partition + count) % parts], pa.int32()), pa.array([partition + count == 0]),
                 pa.array([ids.tobytes()], pa.binary()), pa.array([rows.tobytes()], pa.binary())],
                names=["part", "first", "ids", "vectors"])
            count += 1

    return vectors.select("id", "vector", F.spark_partition_id().alias("at")).mapInArrow(packed, _BLOCK)


def _rebatched(batches: Iterator[pa.RecordBatch], width: int, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    ids, rows, partition = np.zeros(0, np.int64), np.zeros((0, width), np.int64), 0
    for batch in batches:
        if not batch.num_rows:
            continue
        partition = batch.column(2)[0].as_py()
        ids = np.concatenate([ids, batch.column(0).to_numpy()])
        rows = np.concatenate([rows, _matrix(batch.column(1), width)])
        while len(ids) >= size:
            yield ids[:size], rows[:size], partition
            ids, rows = ids[size:], rows[size:]
    if len(ids):
        yield ids, rows, partition


def best(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int,
         rotation: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, row id, score) of the k best rows for each query.

    ``least`` is a score per query that k rows are known to reach; rows below it may be
    missing. Equal scores go to the smaller id.
    """
    turned_queries, turned = queries @ rotation, rows @ rotation
    lengths = np.linalg.norm(rows, axis=1)
    order = np.argsort(-lengths, kind="stable")
    rows, row_ids, turned, lengths = rows[order], row_ids[order], turned[order], lengths[order]
    query_lengths = np.linalg.norm(queries, axis=1)
    query_rest = np.linalg.norm(turned_queries[:, HEAD:], axis=1)
    rest = np.linalg.norm(turned[:, HEAD:], axis=1)
    least = least.astype(float).copy()
    kept = [np.zeros(0, np.int64)] * 3
    for start in range(0, len(rows), STEP):
        part = slice(start, start + STEP)
        slack = 1e-9 * query_lengths * lengths[start] + 1e-6
        active = np.flatnonzero(query_lengths * lengths[start] + slack >= least)
        if not len(active):
            break  # every later vector is shorter still
        bound = turned_queries[active, :HEAD] @ turned[part, :HEAD].T
        bound += query_rest[active, None] * rest[None, part]
        query, row = np.nonzero(bound + slack[active, None] >= least[active, None])
        query, row = active[query], row + start
        other = query_ids[query] != row_ids[row]
        query, row = query[other], row[other]
        scores = np.einsum("ij,ij->i", queries[query], rows[row])
        kept = [np.concatenate(pair) for pair in zip(kept, (query, row_ids[row], scores))]
        order = np.lexsort([kept[1], -kept[2], kept[0]])
        kept = [column[order] for column in kept]
        first = np.searchsorted(kept[0], np.arange(len(queries)))
        rank = np.arange(len(kept[0])) - first[kept[0]]
        full = rank == k - 1
        least[kept[0][full]] = np.maximum(least[kept[0][full]], kept[2][full])
        kept = [column[rank < k] for column in kept]
    return kept[0], kept[1], kept[2]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query.

    Both tables have ``id`` and ``vector`` (array of bigint). Returns query_id, rank
    from 1, vec_id, score; ties go to the smaller id and a query never finds its own id.
    Rows without id or vector, or with a null in the vector, take no part; of several
    vectors under one id the greatest in array order counts; shorter vectors are filled
    up with zeros. Products must fit in 64 bits.

    Queries meet the candidates in packed blocks: every query block is sent once to each
    of the session's shuffle partitions, never row by row. The longest vectors are
    searched first and give each query a score to beat.
    """
    spark = vectors.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def clean(table: DataFrame) -> DataFrame:
        usable = F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull)
        return table.select(F.col("id").cast("bigint"), F.col("vector").cast("array<bigint>")).where(usable).groupBy(
            "id").agg(F.max("vector").alias("vector"))

    vectors, queries = clean(vectors), clean(queries)
    width = max(1, vectors.agg(F.max(F.size("vector"))).first()[0] or 1, queries.agg(F.max(F.size("vector"))).first()[0] or 1)
    rotation = spark.sparkContext.broadcast(_rotation(vectors, width))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = _blocks(vectors.repartitionByRange(parts, length.desc()).sortWithinPartitions(length.desc()),
                   width, CANDIDATE_BLOCK, parts)
    asked = _blocks(queries, width, QUERY_BLOCK, parts).select(
        F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))

    def found_in(row: dict, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        names = np.frombuffer(row["query_ids"], np.int64)
        return names, *best(
            np.frombuffer(row["queries"], np.int64).reshape(-1, width), names,
            np.frombuffer(row["vectors"], np.int64).reshape(-1, width), np.frombuffer(row["ids"], np.int64),
            k, rotation.value, least)

    def seeded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            least = np.full(len(row["query_ids"]) // 8, -np.inf)
            if row["vectors"]:
                _, query, _, score = found_in(row, least)
                lowest = np.full(len(least), np.inf)
                np.minimum.at(lowest, query, score)
                enough = np.bincount(query, minlength=len(least)) == k
                least = np.where(enough, lowest, -np.inf)
            columns = (row["query_ids"], row["queries"], least.tobytes())
            yield pa.record_batch([pa.array([c], pa.binary()) for c in columns], names=["query_ids", "queries", "least"])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            names, query, found, score = found_in(row, np.frombuffer(row["least"], np.float64))
            yield pa.record_batch([pa.array(names[query]), pa.array(found), pa.array(score)],
                                  names=["query_id", "vec_id", "score"])

    # One block at most, so its size is bounded by CANDIDATE_BLOCK.
    longest = rows.where("first").select("first", "ids", "vectors")
    asked = asked.withColumn("first", F.lit(True)).join(F.broadcast(longest), "first", "left").select(
        "query_ids", "queries", "ids", "vectors").mapInArrow(seeded, "query_ids binary, queries binary, least binary")
    pairs = asked.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")).join(
        rows.select("part", "ids", "vectors"), "part")
    found = pairs.select("query_ids", "queries", "least", "ids", "vectors").mapInArrow(
        searched, "query_id bigint, vec_id bigint, score bigint")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
