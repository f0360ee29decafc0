"""Packing token sequences into fixed-length training rows.

Each document is cut, without loss, into pieces of at most ``length`` ids. Full
pieces are rows by themselves; the rest are placed longest first into the row
with the least room that still fits (best fit decreasing). A segment tree over
the possible amounts of room finds that row in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Row, SparkSession

from ledgerline.llm.bpe import SPLIT_PATTERN, read_ranks, share_vocabulary

#: Ids that one packing group may hold; a task packs a longer partition in several groups.
GROUP_IDS = 1 << 21

PACKED_COLUMNS = ("token_ids binary, position_ids binary, n_tokens int, segment_lengths array<int>, "
                  "cumulative_lengths array<int>, doc_ids array<bigint>, doc_offsets array<bigint>")


class RoomIndex:
    """Open rows by their room, with a segment tree that says which rooms occur."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.any = bytearray(2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def _mark(self, room: int, value: int) -> None:
        node = room + self.size
        self.any[node] = value
        while node > 1:
            node >>= 1
            value = self.any[2 * node] | self.any[2 * node + 1]
            if self.any[node] == value:
                return
            self.any[node] = value

    def add(self, room: int, row: int) -> None:
        if room > 0:
            if not self.rows[room]:
                self._mark(room, 1)
            self.rows[room].append(row)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, row) with the least room of at least ``need``."""
        node = need + self.size
        if not self.any[node]:
            while node > 1 and (node & 1 or not self.any[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node + (not self.any[2 * node])
        room = node - self.size
        row = self.rows[room].pop()
        if not self.rows[room]:
            self._mark(room, 0)
        return room, row


def best_fit(lengths: list[int], length: int) -> list[list[int]]:
    """Rows of piece numbers; pieces are placed longest first, ties in given order."""
    rows: list[list[int]] = []
    rooms = RoomIndex(length)
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, row = rooms.take(lengths[piece]) or (length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        rooms.add(room - lengths[piece], row)
    return rows


@lru_cache(maxsize=1)
def _encoding(file_name: str):
    from tiktoken import Encoding

    ranks = {token: i for i, token in enumerate(read_ranks(SparkFiles.get(file_name)))}
    return Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def text_encoder(spark: SparkSession, rank_file: str) -> Callable[[str], bytes]:
    """A function for tasks that gives the ids of a whole text as little-endian 32-bit integers.

    Strings that look like special tokens are ordinary text.
    """
    name = share_vocabulary(spark, rank_file)
    return lambda text: _encoding(name).encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()


def pack_group(docs: list[tuple[int | None, bytes]], length: int, pad: int = 0) -> pa.RecordBatch:
    """Pack the (doc_id, little-endian 32-bit ids) of one group."""
    pieces = [(doc, start // 4, ids[start:start + 4 * length])
              for doc, ids in docs for start in range(0, len(ids), 4 * length)]
    columns: list[list] = [[] for _ in range(7)]
    for row in best_fit([len(p[2]) // 4 for p in pieces], length):
        members = [pieces[i] for i in row]
        sizes = [len(ids) // 4 for _, _, ids in members]
        ends = np.cumsum([0, *sizes])
        padding = length - int(ends[-1])
        positions = np.zeros(length, "<u4")
        positions[:ends[-1]] = np.arange(ends[-1]) - np.repeat(ends[:-1], sizes)
        values = (b"".join(ids for _, _, ids in members) + np.full(padding, pad, "<u4").tobytes(),
                  positions.tobytes(), sum(sizes), sizes, ends.tolist(), [doc for doc, _, _ in members],
                  [start for _, start, _ in members])
        for column, value in zip(columns, values):
            column.append(value)
    kinds = (pa.binary(), pa.binary(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()),
             pa.list_(pa.int64()), pa.list_(pa.int64()))
    names = [part.split()[0] for part in PACKED_COLUMNS.split(", ")]
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def pack(documents: DataFrame, length: int = 2048, pad: int = 0,
         encode: Callable[[str], bytes] | None = None) -> DataFrame:
    """Pack (doc_id, token ids as binary) into rows of ``length`` ids; with ``encode``,
    the second column holds texts, which it turns into ids.

    Each partition is packed on its own, in groups of ``GROUP_IDS``, so no shuffle
    is needed and at most the last rows of a group have room left, filled with ``pad``.
    ``token_ids`` and ``position_ids`` hold ``length`` little-endian 32-bit integers; positions
    start again at every entry of ``cumulative_lengths`` and are 0 in the padding. ``doc_offsets``
    says where in its document a segment begins, so documents can be put together again. Null
    and empty documents take no room; repeated documents are packed each time.
    """
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = [], 0
        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                content = value.as_py()
                ids = (encode(content) if encode and content else content) or b""
                group.append((doc, ids))
                held += len(ids) // 4
                if held >= GROUP_IDS:
                    yield pack_group(group, length, pad)
                    group, held = [], 0
        if group:
            yield pack_group(group, length, pad)

    return documents.mapInArrow(pack_partition, PACKED_COLUMNS)


def id_matrix(rows: list[Row]) -> tuple[np.ndarray, np.ndarray]:
    """Packed rows as a matrix of padded ids and one of positions."""
    return tuple(np.array([np.frombuffer(row[name], "<u4") for row in rows]) for name in ("token_ids", "position_ids"))
