"""Documents in blocks that put questions to a sharded corpus-wide table.

Some operators need, at every byte, a fact about the whole corpus. The table of those
facts grows with the corpus, so it is never sent to every task. Instead each block of
about ``BLOCK_BYTES`` of text lists the distinct keys it contains; the keys travel to
the shards of the table, packed in arrays, and only their answers come back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import mix

BLOCK_BYTES = 12 << 20

ASKED = "kind int, shard int, block bigint, keys binary, counts binary"
ANSWERED = "block bigint, kind int, keys binary, values binary"


def in_blocks(documents: DataFrame, key: Column, text: Column, block_bytes: int = BLOCK_BYTES, **more: Column) -> DataFrame:
    """(id, text, block) and further columns, rows of a block lying in one partition.

    The number of blocks follows the amount of text, so a block stays small at any size.
    """
    rows = documents.select(key.cast("bigint").alias("id"), text.alias("text"), *[c.alias(n) for n, c in more.items()])
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    count = max(parts, size // block_bytes + 1)
    return rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(count))).repartition(parts, "block")


def asked(kind: int, block: int, shards: int, keys: np.ndarray, counts: np.ndarray, by: np.ndarray) -> pa.RecordBatch:
    """Ascending keys with their counts, one row for each shard; ``by`` picks the shard."""
    shard = (mix(by) % np.uint64(shards)).astype(np.uint32 if shards > 65535 else np.uint16)
    order = np.argsort(shard, kind="stable")
    shard, keys, counts = shard[order], keys[order], counts[order].astype(np.uint32)
    bounds = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1], [True]])) if len(shard) else [0]
    parts = list(zip(bounds, bounds[1:]))
    return pa.record_batch(
        [pa.array([kind] * len(parts), pa.int32()), pa.array([int(shard[a]) for a, _ in parts], pa.int32()),
         pa.array([block] * len(parts), pa.int64()), pa.array([keys[a:b].tobytes() for a, b in parts], pa.binary()),
         pa.array([counts[a:b].tobytes() for a, b in parts], pa.binary())],
        names=["kind", "shard", "block", "keys", "counts"])


def table_of(batches: list[pa.RecordBatch]) -> pa.Table:
    return pa.Table.from_batches(batches)


def merged(group: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The keys of each block, and all distinct keys with their summed counts."""
    asked_keys = [np.frombuffer(k.as_py(), np.uint64) for k in group.column("keys")]
    keys = np.concatenate(asked_keys)
    counts = np.concatenate([np.frombuffer(c.as_py(), np.uint32) for c in group.column("counts")])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return asked_keys, keys[first], np.add.reduceat(counts.astype(np.int64), first)


def answers(group: pa.Table, asked_keys: list[np.ndarray], keys: np.ndarray, values: np.ndarray) -> pa.Table:
    """Each block's keys with their values."""
    return pa.table({
        "block": group.column("block"), "kind": group.column("kind"),
        "keys": group.column("keys"),
        "values": pa.array([values[np.searchsorted(keys, own)].tobytes() for own in asked_keys], pa.binary())})


def lookup(answered: pa.Table, kind: int, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The answers to one block as ascending keys with their values."""
    rows = [r for r in answered.to_pylist() if r["kind"] == kind]
    if not rows:
        return np.zeros(0, np.uint64), np.zeros(0, dtype)
    keys = np.concatenate([np.frombuffer(r["keys"], np.uint64) for r in rows])
    values = np.concatenate([np.frombuffer(r["values"], dtype) for r in rows])
    order = np.argsort(keys)
    return keys[order], values[order]


class Tally:
    """Counts of keys that arrive in many arrays, merged as they pile up."""

    def __init__(self, least: int = 1 << 21):
        self.held: list[tuple[np.ndarray, np.ndarray]] = []
        self.size, self.least = 0, least

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.held.append((keys, counts))
        self.size += len(keys)
        if self.size > self.least:
            keys, counts = self.total()
            self.held, self.size, self.least = [(keys, counts)], len(keys), max(self.least, 2 * len(keys))

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        from ledgerline.llm.text import counted

        if not self.held:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        return counted(*[np.concatenate(column) for column in zip(*self.held)])
