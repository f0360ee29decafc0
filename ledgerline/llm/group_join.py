"""All documents with similar word shingles, by a matrix of shingles and document groups.

Similar documents are put into groups, and each group keeps the union of its members'
shingles. What a document shares with that union bounds what it can share with any member,
so only groups that may hold a partner are opened and compared set by set.

The matrix holds each document's first shingles, about three tenths, in an order that every
document uses: the common ones come last. Two similar documents share at least a tenth among
these, so no link is lost, and a passage that many documents hold brings together only those
that consist of little else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.blocks import Tally
from ledgerline.llm.components import connected_components
from ledgerline.llm.shingles import shingle_sets
from ledgerline.llm.text import counted, mix
from ledgerline.session import checkpoint_root, scratch_path

#: Shingles with a code below this are counted, two fifths of all; enough for the first fifth of a set.
COUNTED = 2**64 * 2 // 5
#: A shingle is common if more than one document in this many holds it. So there are at most
#: this many times two fifths of the mean set size, whatever the number of documents.
COMMON = 10_000
#: Shingles, repeats included, that a group holds; a longer document is a group of its own.
GROUP = 200_000
#: Documents that look into one copy of a group.
QUERIES = 1000
#: Counts that a task holds before it passes them on.
HELD = 1 << 22

#: Remainders of row keys that tell which texts to read again; beyond some tens of millions of
#: these texts the bits no longer save work, but never lose a text.
BITS = 1 << 26

_HALF = np.uint64(32)


def need(count: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a set of this size shares with any similar set, at least."""
    return -(-count * percent // 100)


def met(count: int, percent: int) -> int:
    """Shingles that two similar sets have in common among their first ones, at least.

    At most ``count - need`` of a set's shingles come before the first common one. So a set that
    brings ``1 + count // 10`` more meets that many of them, or as many as the smaller set brings.
    """
    return 1 + need(count, percent) // 10


def similar(common: np.ndarray, one: np.ndarray | int, other: np.ndarray | int, percent: int) -> np.ndarray:
    return 100 * common >= percent * (one + other - common)


def common_among(codes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Which of the counted shingles of an ascending set are common."""
    short = (codes[:np.searchsorted(codes, np.uint64(COUNTED))] >> _HALF).astype(np.uint32)
    if not len(common):
        return np.zeros(len(short), bool)
    return common[np.minimum(np.searchsorted(common, short), len(common) - 1)] == short


def first_shingles(codes: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """The shingles of an ascending set that stand for it in the matrix, common ones last."""
    last = common_among(codes, common)
    low = codes[:len(last)]
    codes = np.concatenate([low[~last], codes[len(last):], low[last]])
    return codes[:len(codes) - need(len(codes), percent) + 1 + len(codes) // 10]


def label(codes: np.ndarray, common: np.ndarray) -> int:
    """What similar sets mostly agree on: the lowest common shingle, or else the lowest."""
    found = np.flatnonzero(common_among(codes, common))
    return int(codes[found[0] if len(found) else 0].view(np.int64)) if len(codes) else 0


def _dealt(keys: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """Shares of ascending 32-bit values, by range."""
    edges = np.searchsorted(keys, np.arange(shards + 1, dtype=np.float64) * (2**32 / shards))
    return ((i, slice(a, b)) for i, (a, b) in enumerate(zip(edges, edges[1:])) if b > a)


def common_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """The upper halves of the codes of common shingles, ascending, counted over all texts."""
    shards = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limit = texts.count() // COMMON

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed_on() -> pa.RecordBatch:
            keys, counts = tally.total()
            # Spread evenly over 32 bits again, as only low codes are counted.
            parts = list(_dealt(keys.astype(np.float64) * (2**64 / COUNTED), shards))
            return pa.record_batch([pa.array([i for i, _ in parts], pa.int32()),
                                    pa.array([keys[s].astype(np.uint32).tobytes() for _, s in parts], pa.binary()),
                                    pa.array([counts[s].astype(np.uint32).tobytes() for _, s in parts], pa.binary())],
                                   names=["shard", "keys", "counts"])

        tally = Tally()
        for batch in batches:
            for codes in shingle_sets(batch.column(0), size):
                low = codes[:np.searchsorted(codes, np.uint64(COUNTED))] >> _HALF
                tally.add(low, np.ones(len(low), np.int64))
                if tally.size > HELD:
                    yield passed_on()
                    tally = Tally()
        yield passed_on()

    def add_up(group: pa.Table) -> pa.Table:
        tally = Tally()
        for keys, counts in zip(group.column("keys"), group.column("counts")):
            tally.add(np.frombuffer(keys.as_py(), np.uint32).astype(np.uint64), np.frombuffer(counts.as_py(), np.uint32))
        keys, counts = tally.total()
        return pa.table({"keys": pa.array([keys[counts > limit].astype(np.uint32).tobytes()], pa.binary())})

    found = texts.mapInArrow(count, "shard int, keys binary, counts binary").groupBy("shard").applyInArrow(add_up, "keys binary")
    return np.sort(np.concatenate([np.zeros(0, np.uint32), *(np.frombuffer(r.keys, np.uint32) for r in found.collect())]))


def _set_key(codes: np.ndarray) -> bytes:
    """128 bits that name a set."""
    return np.array([codes.sum(dtype=np.uint64), mix(codes * np.uint64(0xA0761D6478BD642F)).sum(dtype=np.uint64)]).tobytes()


def _met(count: str, percent: int) -> Column:
    """``met`` of a column."""
    return F.expr(f"1 + (({count} * {percent} + 99) div 100) div 10")


def sharing_marks(sets: DataFrame) -> DataFrame:
    """(mark, shared): how many of its first shingles a set has in common with the first of others."""
    shards = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # First shingles have low codes; an odd factor spreads them over all shards.
            heads = [np.frombuffer(h.as_py(), np.uint32) * np.uint32(0x9E3779B1) for h in batch.column(1)]
            marks = np.repeat(batch.column(0).to_numpy().astype(np.uint64), [len(h) for h in heads])
            rows = np.unique(np.concatenate([*heads, np.zeros(0, np.uint32)]).astype(np.uint64) << _HALF | marks)
            parts = list(_dealt(rows >> _HALF, shards))
            yield pa.record_batch([pa.array([i for i, _ in parts], pa.int32()), pa.array([rows[s].tobytes() for _, s in parts], pa.binary())],
                                  names=["shard", "rows"])

    def shared(group: pa.Table) -> pa.Table:
        rows = np.unique(np.concatenate([np.frombuffer(r.as_py(), np.uint64) for r in group.column("rows")]))
        same = rows[1:] >> _HALF == rows[:-1] >> _HALF
        marks = rows[np.append(same, False) | np.insert(same, 0, False)] & np.uint64(2**32 - 1)
        marks, number = counted(marks)
        parts = list(_dealt(marks, shards))
        return pa.table({"shard": pa.array([i for i, _ in parts], pa.int32()), "marks": pa.array([marks[s].tobytes() for _, s in parts], pa.binary()),
                         "numbers": pa.array([number[s].astype(np.uint32).tobytes() for _, s in parts], pa.binary())})

    def add_up(group: pa.Table) -> pa.Table:
        marks, number = counted(*(np.concatenate([np.frombuffer(r.as_py(), kind) for r in group.column(name)])
                                  for name, kind in (("marks", np.uint64), ("numbers", np.uint32))))
        return pa.table({"mark": marks.astype(np.int64), "shared": number})

    return sets.select("mark", "head").mapInArrow(deal, "shard int, rows binary").groupBy("shard").applyInArrow(
        shared, "shard int, marks binary, numbers binary").groupBy("shard").applyInArrow(add_up, "mark bigint, shared bigint")


def bitmap(rows: DataFrame, column: str) -> np.ndarray:
    """One bit for each of ``BITS`` remainders that occur; of a fixed size, however many rows."""
    place = F.pmod(column, F.lit(BITS)) + 1
    found = rows.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(BITS, bool)
    for bucket, bits in found.collect():
        start = (bucket - 1) * 8 * len(bits)
        out[start:start + 8 * len(bits)] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
    return np.packbits(out, bitorder="little")


def leaders(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest node that it is linked with, over any number of steps."""
    sizes = np.array([len(codes) for codes in sets])
    distinct, flat = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(flat, np.cumsum(sizes)[:-1])
    inside = np.zeros(len(distinct), bool)
    root, left = np.zeros(len(nodes), np.int64), np.argsort(nodes, kind="stable")
    while len(left):
        first, left = left[0], left[1:]
        root[first], reached = first, [first]
        while reached and len(left):
            one = reached.pop()
            inside[parts[one]] = True
            members = np.concatenate([parts[i] for i in left])
            common = np.add.reduceat(inside[members], np.cumsum(sizes[left]) - sizes[left], dtype=np.int64)
            inside[parts[one]] = False
            linked = similar(common, sizes[one], sizes[left], percent)
            root[left[linked]] = first
            reached += left[linked].tolist()
            left = left[~linked]
    return nodes[root]


def partners(members: list[np.ndarray], clusters: np.ndarray, queries: list[np.ndarray], percent: int) -> tuple[list[int], list[int]]:
    """(query, member) for one similar member of each cluster, as positions."""
    sizes = np.array([len(codes) for codes in members])
    flat, owner = np.concatenate(members), np.repeat(np.arange(len(members)), sizes)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    out: tuple[list[int], list[int]] = ([], [])
    for i, codes in enumerate(queries):
        low, high = np.searchsorted(flat, codes), np.searchsorted(flat, codes, "right")
        times = (high - low)[high > low]
        if len(times) < need(len(codes), percent):
            continue  # the union has too little of it, and so has each member
        at = np.arange(times.sum()) + np.repeat(low[high > low] - np.cumsum(times) + times, times)
        common = np.bincount(owner[at], minlength=len(members))
        found = np.flatnonzero(similar(common, len(codes), sizes, percent))
        found = found[np.unique(clusters[found], return_index=True)[1]]
        out[0].extend([i] * len(found))
        out[1].extend(found.tolist())
    return out


def _sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(codes.as_py(), np.uint64) for codes in column]


def _part(node: str, parts: str) -> Column:
    return F.pmod(F.xxhash64(node), F.col(parts)).cast("int")


def placed(sets: DataFrame) -> DataFrame:
    """The sets, without their codes, and their group: those with the same label, in parts of bounded size."""
    sets = sets.select("node", "n_shingles", "label")
    labels = sets.groupBy("label").agg(F.ceil(F.sum("n_shingles") / GROUP).cast("int").alias("parts"), F.min("node").alias("first"),
                                       F.count("*").alias("sets"))
    return sets.join(labels, "label").withColumn("part", _part("node", "parts"))


def linked_inside(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """(node, component) over the links within groups.

    The smallest set of a label takes part in each of its groups and so connects them.
    """
    everywhere = F.when(F.col("node") == F.col("first"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
    dealt = groups.where("sets > 1").select("label", F.explode(everywhere).alias("part"), "node").join(sets.select("node", "codes"), "node")

    def link(group: pa.Table) -> pa.Table:
        nodes = group.column("node").to_numpy()
        return pa.table({"u": nodes, "v": leaders(nodes, _sets(group.column("codes")), percent)})

    return connected_components(dealt.groupBy("label", "part").applyInArrow(link, "u bigint, v bigint"))


def linked_across(sets: DataFrame, groups: DataFrame, clusters: DataFrame, common: np.ndarray, percent: int) -> DataFrame:
    """(u, v) so that similar sets of different groups belong to linked clusters.

    A cluster too large for one group has groups of its own, which its members needn't open.
    """
    shared = sets.sparkSession.sparkContext.broadcast(common)
    named = groups.join(clusters, "node", "left").withColumn("cluster", F.coalesce("component", "node"))
    large = named.groupBy("cluster").agg(F.sum("n_shingles").alias("held")).where(F.col("held") > GROUP).select(
        "cluster", F.col("cluster").alias("only"))
    grouped = named.join(large, "cluster", "left").select(
        "node", "cluster", "only", F.xxhash64("label", "part", "only").alias("grp"), _met("n_shingles", percent).alias("least")).join(
        sets.select("node", "codes"), "node").checkpoint()

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [first_shingles(codes, shared.value, percent) for codes in _sets(batch.column(5))]
            each = pa.array(np.repeat(np.arange(len(rows)), [len(r) for r in rows]))
            yield pa.record_batch([*(c.take(each) for c in batch.columns[:5]), pa.array(np.concatenate(rows).view(np.int64))],
                                  names=["node", "cluster", "only", "grp", "least", "shingle"])

    matrix = grouped.mapInArrow(heads, "node bigint, cluster bigint, only bigint, grp bigint, least bigint, shingle bigint")
    # A shingle within one group or one cluster opens nothing.
    apart = matrix.groupBy("shingle").agg(*[f("grp") for f in (F.min, F.max)], *[f("cluster") for f in (F.min, F.max)]).toDF(
        "shingle", "a", "b", "c", "d").where("a < b AND c < d").select("shingle")
    matrix = matrix.join(apart, "shingle").checkpoint()
    unions = matrix.select("shingle", F.col("grp").alias("of"), F.col("only").alias("of_only")).distinct()
    opened = matrix.join(unions, "shingle").where("grp < of AND NOT cluster <=> of_only").groupBy("node", "of").agg(
        F.count("*").alias("common"), F.first("least").alias("least")).where("common >= least").select("node", "of").checkpoint()

    # Many queries of one group are dealt over several tasks, each with a copy of the group.
    slices = opened.groupBy("of").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("copies"))
    queries = opened.join(slices, "of").withColumn("slice", _part("node", "copies")).join(
        grouped.select("node", "codes"), "node").select("of", "slice", "node", "codes")
    members = grouped.join(slices.toDF("grp", "copies"), "grp").select(
        "grp", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"), F.col("node").alias("member"),
        F.col("cluster").alias("member_cluster"), F.col("codes").alias("member_codes"))

    def open_group(asking: pa.Table, group: pa.Table) -> pa.Table:
        found = ([], []) if not len(asking) or not len(group) else partners(
            _sets(group.column("member_codes")), group.column("member_cluster").to_numpy(), _sets(asking.column("codes")), percent)
        return pa.table({"u": asking.column("node").take(pa.array(found[0], pa.int64())),
                         "v": group.column("member").take(pa.array(found[1], pa.int64()))})

    return queries.groupBy("of", "slice").cogroup(members.groupBy("grp", "copy")).applyInArrow(open_group, "u bigint, v bigint")


def similar_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component) for every document.

    Documents are linked if their sets of ``size``-word shingles have ``percent`` hundredths of
    their union in common; a component holds all that are reachable over links and is named by
    its smallest id. Every link counts, none is left to chance. Documents without words (null,
    empty, white space) have no shingles; they, and those without id, are linked with nothing,
    and their component is their own id. Repeated rows are all returned.

    A text is read whole in one task. Equal sets are compared once. Groups are bounded by their
    shingles, so copies and near copies of any number are dealt over tasks.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    rows = documents.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    common = common_shingles(rows.select("text"), size)
    shared = spark.sparkContext.broadcast(common)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, heads = [], [], []
            for codes in shingle_sets(batch.column(2), size):
                sizes.append(len(codes))
                keys.append(_set_key(codes))
                heads.append((first_shingles(codes, shared.value, percent) >> _HALF).astype(np.uint32).tobytes() if len(codes) else b"")
            marks = np.frombuffer(b"".join(keys), np.uint64)[::2] >> _HALF
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                                   pa.array(marks.astype(np.int64)), pa.array(heads, pa.binary())],
                                  names=["id", "row", "n_shingles", "set_key", "mark", "head"])

    row = F.xxhash64("id", "text")
    path = scratch_path(spark, "shingle-sets")
    rows.select("id", row.alias("row"), "text").mapInArrow(
        describe, "id bigint, row bigint, n_shingles bigint, set_key binary, mark bigint, head binary").write.parquet(path)
    found = spark.read.parquet(path)

    linkable = found.where("n_shingles > 0 AND id IS NOT NULL")
    near = linkable.join(sharing_marks(linkable), "mark").where(F.col("shared") >= _met("n_shingles", percent)).groupBy("set_key").agg(F.min(F.struct("id", "row")).alias("first")).select(
        "set_key", F.col("first.id").alias("node"), F.col("first.row").alias("row")).checkpoint()

    wanted = spark.sparkContext.broadcast(bitmap(near, "row"))

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(0).to_numpy() % BITS
            batch = batch.filter(pa.array(wanted.value[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0))
            sets = list(shingle_sets(batch.column(1), size))
            yield pa.record_batch([batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array([label(s, shared.value) for s in sets], pa.int64()),
                                   pa.array([s.tobytes() for s in sets], pa.binary())],
                                  names=["row", "n_shingles", "label", "codes"])

    sets = rows.select(row.alias("row"), "text").mapInArrow(
        shingled, "row bigint, n_shingles bigint, label bigint, codes binary").join(near.select("node", "row"), "row").dropDuplicates(
        ["row"]).select("node", "n_shingles", "label", "codes").checkpoint()
    groups = placed(sets).checkpoint()
    clusters = linked_inside(sets, groups, percent).checkpoint()
    links = linked_across(sets, groups, clusters, common, percent)
    components = connected_components(clusters.select(F.col("node").alias("u"), F.col("component").alias("v")).union(links))
    named = near.join(components, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    # Equal sets that share nothing with others were never looked at.
    alone = linkable.join(near, "set_key", "left_anti").groupBy("set_key").agg(F.min("id").alias("component"))
    return found.select("id", "n_shingles", "set_key").join(named.union(alone), "set_key", "left").select(
        "id", "n_shingles", F.when(F.col("id").isNotNull() & (F.col("n_shingles") > 0), F.col("component")).otherwise(
            F.col("id")).alias("component"))
