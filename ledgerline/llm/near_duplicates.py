"""Near-duplicate documents by b-bit min-hashing.

Bands of min-hash values bring similar documents into common buckets; buckets that
share documents form a cluster. Within a cluster, two retained bits per min-hash,
packed into four words, estimate the similarity of a pair by counting bits, corrected
for values that agree by chance; the pairs left are confirmed on their full shingle
sets. Equal sets are handled as one document throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.shingles import MinHasher, shingle_sets
from ledgerline.llm.text import mix
from ledgerline.session import checkpoint_root

#: Min-hash values per band; chance that a pair at the threshold shares no band.
BAND_ROWS, MISS = 5, 1e-6
#: Min-hash values of which two bits each are kept in a signature of 256 bits.
SIGNATURE = 128
#: Documents of one cluster that a task compares at a time.
CHUNK = 4096

_PAIR_BITS = np.uint64(0x5555555555555555)


def band_count(percent: int) -> int:
    """Bands needed so that a pair at the threshold is missed with chance ``MISS`` at most."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS))


def signatures(least: np.ndarray) -> np.ndarray:
    """Bits 11 and 12 of the first 128 min-hashes of each row, in four 64-bit words."""
    bits = (least[:, :SIGNATURE] >> np.uint32(11) & np.uint32(3)).astype(np.uint64).reshape(-1, 4, 32)
    return np.bitwise_or.reduce(bits << np.arange(0, 64, 2, dtype=np.uint64), axis=2)


def estimated(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of one signature to many; a quarter of unequal values agree by chance."""
    differ = one ^ many
    unequal = np.bitwise_count((differ | differ >> np.uint64(1)) & _PAIR_BITS).sum(axis=1)
    return 1 - unequal / SIGNATURE / 0.75


def row_key(key: Column, text: Column) -> Column:
    """Tells rows apart that share an id."""
    return F.xxhash64(key.cast("bigint"), text)


def features(documents: DataFrame, key: Column, text: Column, size: int, percent: int) -> DataFrame:
    """(id, row, n_shingles, set_key, bands) of each document; ``set_key`` names the shingle set."""
    bands = band_count(percent)
    hasher = MinHasher(bands * BAND_ROWS)
    salt = np.arange(bands, dtype=np.uint64)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, rows = [], [], []
            for codes in shingle_sets(batch.column(1), size):
                sizes.append(len(codes))
                keys.append(_set_key(codes))
                values = hasher(codes).astype(np.uint64).reshape(bands, BAND_ROWS) if len(codes) else codes
                band = salt if len(codes) else codes
                for column in values.T if len(codes) else ():
                    band = mix(band * np.uint64(0x9E3779B97F4A7C15) + column)
                rows.append(band.view(np.int64))
            yield pa.record_batch(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(rows, pa.list_(pa.int64()))],
                names=["id", "row", "n_shingles", "set_key", "bands"])

    return documents.select(key.cast("bigint").alias("id"), text.alias("text"), row_key(key, text).alias("row")).mapInArrow(
        hashed, "id bigint, row bigint, n_shingles bigint, set_key binary, bands array<bigint>")


def _set_key(codes: np.ndarray) -> bytes:
    """128 bits that name a shingle set."""
    return np.array([codes.sum(dtype=np.uint64), mix(codes * np.uint64(0xA0761D6478BD642F)).sum(dtype=np.uint64)]).tobytes()


def linked_groups(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(id, smallest id it is linked with, over any number of steps) within the given documents.

    Each document is compared once with all those that no group has reached yet: first by
    signature, then, where that leaves a doubt, on the full sets.
    """
    hasher = MinHasher(SIGNATURE, seed=11)
    marks = signatures(np.array([hasher(codes) for codes in sets]))
    sizes = np.array([len(codes) for codes in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(flat, np.cumsum(sizes)[:-1])
    inside = np.zeros(int(flat.max()) + 1, bool)
    # Five standard deviations below the threshold, so that chance drops no link.
    share = percent / 100
    agree = 0.25 + 0.75 * share
    floor = share - 5 * math.sqrt(agree * (1 - agree) / SIGNATURE) / 0.75
    order = np.argsort(ids, kind="stable")
    root = np.full(len(ids), -1)
    left = order
    while len(left):
        first, left = left[0], left[1:]
        root[first] = first
        reached = [first]
        while reached and len(left):
            one = reached.pop()
            close = (estimated(marks[one], marks[left]) >= floor) & (
                100 * np.minimum(sizes[left], sizes[one]) >= percent * np.maximum(sizes[left], sizes[one]))
            candidates = np.flatnonzero(close)
            if not len(candidates):
                continue
            inside[parts[one]] = True
            members = left[candidates]
            starts = np.cumsum(sizes[members]) - sizes[members]
            common = np.add.reduceat(inside[np.concatenate([parts[m] for m in members])], starts, dtype=np.int64)
            inside[parts[one]] = False
            linked = candidates[100 * common >= percent * (sizes[members] + sizes[one] - common)]
            root[left[linked]] = first
            reached += left[linked].tolist()
            left = np.delete(left, linked)
    return ids, ids[root]


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text",
                          size: int = 5, percent: int = 80) -> DataFrame:
    """(id, row, n_shingles, component) for every document, ``row`` being its ``row_key``.

    Documents are linked if their sets of ``size``-word shingles have ``percent`` hundredths
    of their union in common; a component holds all documents reachable over links and is
    named by its smallest id. Documents without words, and those without id, are linked
    with nothing; their component is their own id. Every row is returned, repeats included.

    A cluster larger than ``CHUNK`` is compared chunk by chunk in separate tasks, each of
    which returns one row per document, so neither memory nor output depends on its size.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    found = features(documents, F.col(key), F.col(text), size, percent).checkpoint()
    sets = found.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("bands").alias("bands"))
    banded = sets.select("id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("id").alias("v"), F.max("id").alias("last")).where("v <> last")
    edges = banded.join(buckets, "band").select(F.col("id").alias("u"), "v").distinct()
    clusters = connected_components(edges).checkpoint()

    # Shingle sets are made again for the clustered documents only, instead of keeping all.
    counts = clusters.groupBy("component").agg(F.count("*").alias("n")).select(
        F.col("component"), F.ceil(F.col("n") / CHUNK).cast("int").alias("chunks"))
    members = clusters.join(counts, "component").withColumn(
        "chunk", F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int"))
    texts = documents.select(F.col(key).cast("bigint").alias("node"), F.col(text).alias("text")).join(members, "node")

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [codes.tobytes() for codes in shingle_sets(batch.column(0), size)]
            yield pa.record_batch([*batch.columns[1:], pa.array(codes, pa.binary())], names=["node", "component", "chunks", "chunk", "codes"])

    # A chunk meets every other chunk of its cluster once; a single chunk meets itself.
    other = F.explode(F.when(F.col("chunks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: c != F.col("chunk")))).alias("other")
    pieces = texts.select("text", "node", "component", "chunks", "chunk").mapInArrow(
        shingled, "node bigint, component bigint, chunks int, chunk int, codes binary").select(
        "node", "component", "chunk", "codes", other).select(
        "node", "component", F.least("chunk", "other").alias("a"), F.greatest("chunk", "other").alias("b"), "codes")

    def compared(group: pa.Table) -> pa.Table:
        ids, roots = linked_groups(
            group.column("node").to_numpy(), [np.frombuffer(c.as_py(), np.uint64) for c in group.column("codes")], percent)
        return pa.table({"u": ids, "v": roots})

    links = pieces.where("length(codes) > 0").groupBy("component", "a", "b").applyInArrow(compared, "u bigint, v bigint")
    groups = connected_components(links)
    named = sets.select("set_key", "id").join(groups, F.col("id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "id").alias("component"))
    return found.select("id", "row", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "id", "row", "n_shingles", F.when(F.col("n_shingles") > 0, F.when(F.col("id").isNotNull(), F.col("component"))).otherwise(
            F.col("id")).alias("component"))
