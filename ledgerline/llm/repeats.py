"""Removal of long byte strings that occur earlier in the corpus.

A byte goes if a string of ``WINDOW`` bytes around it also starts earlier. Every such
string has an anchor: the short string in it with the smallest hash, so equal strings
have equal anchors. Only the suffixes at anchors that occur more than once are sorted:
each block of documents sorts its own and front-codes the run; a shard merges the runs
of all blocks, keeping the lengths of common prefixes, and these tell which windows
around an anchor are equal.

An anchor in very many places would fill its shard. Its windows are dealt to the shards
one by one instead, by their own hash, each block sending only the earliest place of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import blocks
from ledgerline.llm.suffix_merge import front_coded, front_decoded, merge_runs
from ledgerline.llm.text import counted, mix, prefix_hashes, runs, span_hashes

#: Length of the repeated strings, and of the anchors in them.
WINDOW, ANCHOR = 100, 32
#: An anchor starts at one of this many positions of its window.
REACH = WINDOW - ANCHOR + 1
#: Places in the corpus above which the windows of an anchor are dealt out one by one.
COMMON = 1 << 16
_RUN = ("shard int, block bigint, shared binary, rest binary, before binary, about binary, windows binary, done binary")
#: Where an anchor stands (row, document, position), the windows it serves, counted by how
#: far before the anchor they start.
_ABOUT = np.dtype([("row", "<i8"), ("id", "<i8"), ("at", "<i4"), ("least", "<i4"), ("most", "<i4")])
#: A window of a common anchor: its hash and where it starts.
_PLACED = np.dtype([("key", "<u8"), ("id", "<i8"), ("at", "<i4"), ("row", "<i8")])
_SPAN = np.dtype([("row", "<i8"), ("start", "<i4"), ("end", "<i4")])


def anchors(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and position of each anchor, and the first and last window start it serves."""
    count = len(data) - WINDOW + 1
    if count <= 0:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    sums = prefix_hashes(data)
    places = np.arange(len(data) - ANCHOR + 1)
    hashes = span_hashes(sums, places, places + ANCHOR)
    # The position in the low half makes the leftmost of equal hashes the least.
    least = (hashes >> np.uint64(32) << np.uint64(32)) | places.astype(np.uint64)
    span = 1
    while 2 * span <= REACH:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < REACH:
        least = np.minimum(least[:len(least) - (REACH - span)], least[REACH - span:])
    chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    lengths = np.diff(offsets)
    inside = np.repeat(offsets[1:], lengths)[:count] - np.arange(count) >= WINDOW
    starts = np.flatnonzero(inside)
    chosen = chosen[starts]
    if not len(starts):
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    first = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1])]))
    last = np.append(first[1:], len(starts)) - 1
    return hashes[chosen[first]], chosen[first], starts[first], starts[last]


def earlier_windows(about: np.ndarray, shared: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The farthest and nearest window start before each anchor that occurs earlier; -1 if none does.

    Anchors come sorted by the text after them, ``shared`` being common prefixes with the
    one before; ``before`` holds the text in front, nearest byte first.
    """
    farthest, nearest = np.full(len(about), -1), np.full(len(about), -1)
    if not len(about):
        return farthest, nearest
    front = np.full(len(about), 0x9E3779B97F4A7C15, np.uint64)
    order = np.lexsort([about["at"], about["id"]])
    place = np.empty(len(about), np.int64)  # the same for equal (document, position)
    changed = (np.diff(about["id"][order]) != 0) | (np.diff(about["at"][order]) != 0)
    place[order] = np.cumsum(np.concatenate([[0], changed]))
    for distance in range(REACH):
        if distance:
            front = mix(front * np.uint64(0xD6E8FEB86659FD93) + before[:, distance - 1] + np.uint64(1))
        same_after = np.cumsum(shared < WINDOW - distance).astype(np.uint64)
        own = np.flatnonzero((about["least"] <= distance) & (distance <= about["most"]))
        if not len(own):
            continue
        window = mix(front[own] ^ mix(same_after[own]))
        by_window = np.argsort(window, kind="stable")
        ordered = window[by_window]
        group = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        earliest = np.repeat(np.minimum.reduceat(place[own][by_window], group), np.diff(np.append(group, len(own))))
        later = own[by_window[place[own][by_window] > earliest]]
        nearest[later] = np.where(nearest[later] < 0, distance, nearest[later])
        farthest[later] = distance
    return farthest, nearest


def _spans(about: np.ndarray, farthest: np.ndarray, nearest: np.ndarray) -> np.ndarray:
    """What the windows cover; all contain their anchor, so together they have no gap."""
    found = farthest >= 0
    about, out = about[found], np.zeros(int(found.sum()), _SPAN)
    out["row"], out["start"], out["end"] = about["row"], about["at"] - farthest[found], about["at"] - nearest[found] + WINDOW
    return joined(out)


def joined(spans: np.ndarray) -> np.ndarray:
    """Overlapping and touching spans of a row put together, in order."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort([spans["start"], spans["row"]])]
    row = np.cumsum(np.concatenate([[0], spans["row"][1:] != spans["row"][:-1]])) << 32
    reached = np.maximum.accumulate(row + spans["end"])
    first = np.flatnonzero(np.concatenate([[True], row[1:] + spans["start"][1:] > reached[:-1]]))
    out = spans[first].copy()
    out["end"] = (reached - row)[np.append(first[1:], len(spans)) - 1]
    return out


def placed_windows(offsets: np.ndarray, data: np.ndarray, first: np.ndarray, last: np.ndarray,
                   ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The windows that start from each ``first`` to its ``last``; ids and rows are those of the texts."""
    count = last - first + 1
    starts = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    text = np.searchsorted(offsets, starts, "right") - 1
    out = np.zeros(len(starts), _PLACED)
    out["key"] = span_hashes(prefix_hashes(data), starts, starts + WINDOW)
    out["id"], out["at"], out["row"] = ids[text], starts - offsets[text], rows[text]
    return out


def earliest_places(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows at the earliest place of each key, by key, and the spans of the later ones."""
    if not len(windows):
        return windows, np.zeros(0, _SPAN)
    windows = windows[np.lexsort([windows[name] for name in ("row", "at", "id", "key")])]
    windows = windows[np.concatenate([[True], windows[1:] != windows[:-1]])]
    first = np.concatenate([[True], windows["key"][1:] != windows["key"][:-1]])
    later = _later(windows, windows[first])
    return windows[~later], _window_spans(windows[later])


def _later(windows: np.ndarray, earliest: np.ndarray) -> np.ndarray:
    least = earliest[np.searchsorted(earliest["key"], windows["key"])]
    return (windows["id"] != least["id"]) | (windows["at"] != least["at"])


def _window_spans(windows: np.ndarray) -> np.ndarray:
    out = np.zeros(len(windows), _SPAN)
    out["row"], out["start"], out["end"] = windows["row"], windows["at"], windows["at"] + WINDOW
    return joined(out)


def _among(hashes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Positions of the hashes that occur in the ascending keys."""
    if not len(keys):
        return np.zeros(0, np.int64)
    return np.flatnonzero(keys[np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)] == hashes)


def sorted_runs(group: pa.Table, repeated: np.ndarray, common: np.ndarray, shards: int) -> pa.Table:
    """The front-coded suffix runs and the windows of common anchors of one block, for each shard.

    Of anchors whose windows are equal throughout only the earliest is sent on; the windows
    of the others are known to be repeats.
    """
    keys, after, before, about = ([np.zeros(0, np.uint64)], [np.zeros((0, WINDOW), np.uint8)],
                                  [np.zeros((0, REACH - 1), np.uint8)], [np.zeros(0, _ABOUT)])
    windows, done = [np.zeros(0, _PLACED)], [np.zeros(0, _SPAN)]
    for row, offsets, data in runs(group.column("text")):
        hashes, at, first, last = anchors(offsets, data)
        own = _among(hashes, common)
        if len(own):
            here = slice(row, row + len(offsets) - 1)
            found, later = earliest_places(placed_windows(
                offsets, data, first[own], last[own], group.column("order").to_numpy()[here], group.column("row").to_numpy()[here]))
            windows.append(found)
            done.append(later)
        own = _among(hashes, repeated)
        if not len(own):
            continue
        hashes, at, first, last = hashes[own], at[own], first[own], last[own]
        text = np.searchsorted(offsets, at, "right") - 1
        items = np.zeros(len(own), _ABOUT)
        items["row"] = group.column("row").to_numpy()[row + text]
        items["id"] = group.column("order").to_numpy()[row + text]
        items["at"], items["least"], items["most"] = at - offsets[text], at - last, at - first
        padded = np.concatenate([np.zeros(REACH, np.uint8), data, np.zeros(WINDOW, np.uint8)])
        ahead = padded[REACH + at[:, None] + np.arange(WINDOW)]
        ahead[np.arange(WINDOW) >= (WINDOW - items["least"])[:, None]] = 0
        behind = padded[REACH - 1 + at[:, None] - np.arange(REACH - 1)]
        behind[np.arange(REACH - 1) >= items["most"][:, None]] = 0
        for held, value in zip((keys, after, before, about), (hashes, ahead, behind, items)):
            held.append(value)
    block = group.column("block")[0].as_py()
    names = [part.split()[0] for part in _RUN.split(", ")]
    windows, later = earliest_places(np.concatenate(windows))
    done.append(later)
    keys, after, before, about = map(np.concatenate, (keys, after, before, about))
    whole = np.hstack([after, before, about["least"][:, None].astype(np.uint8), about["most"][:, None].astype(np.uint8)])
    order = _by_bytes(whole, about)
    keys, after, before, about, whole = keys[order], after[order], before[order], about[order], whole[order]
    later = np.zeros(len(whole), bool)
    later[1:] = (whole[1:] == whole[:-1]).all(axis=1)
    leader = np.maximum.accumulate(np.where(later, 0, np.arange(len(later))))
    # A repeated row of the table is at the same place as its leader, which is not earlier.
    later &= (about["id"] != about["id"][leader]) | (about["at"] != about["at"][leader])
    done = joined(np.concatenate([*done, _spans(about, np.where(later, about["most"], -1), np.where(later, about["least"], -1))]))
    keys, after, before, about = keys[~later], after[~later], before[~later], about[~later]
    shard = (mix(keys) % np.uint64(shards)).astype(np.int64)
    window_shard = (mix(windows["key"]) % np.uint64(shards)).astype(np.int64)
    columns: list[list] = [[] for _ in names]
    for number in np.unique(np.concatenate([shard, window_shard])):
        own = np.flatnonzero(shard == number)
        shared, rest = front_coded(after[own])
        for column, value in zip(columns, (int(number), block, shared.astype(np.uint8).tobytes(), rest.tobytes(),
                                           before[own].tobytes(), about[own].tobytes(), windows[window_shard == number].tobytes(),
                                           done.tobytes())):
            column.append(value)
        done = done[:0]  # goes with the first shard only
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), *[pa.binary()] * 6))], names=names)


def _by_bytes(whole: np.ndarray, about: np.ndarray) -> np.ndarray:
    """Order by the bytes of each row, then by document and position."""
    place = np.lexsort([about["at"], about["id"]])
    rows = np.ascontiguousarray(whole[place])
    return place[np.argsort(rows.view(f"S{rows.shape[1]}").ravel(), kind="stable")]


def merged_spans(group: pa.Table) -> pa.Table:
    """Merge the runs of one shard and return the repeated spans of each block."""
    rows = group.to_pylist()
    parts = []
    for row in rows:
        shared = np.frombuffer(row["shared"], np.uint8).astype(np.int64)
        parts.append((front_decoded(shared, np.frombuffer(row["rest"], np.uint8), WINDOW), shared.tolist()))
    run, index, shared = (np.array(part, np.int64) for part in merge_runs(parts))
    base = np.cumsum([0, *[len(p[1]) for p in parts]])
    order = base[run] + index
    about = np.concatenate([np.frombuffer(row["about"], _ABOUT) for row in rows])[order]
    before = np.concatenate([np.frombuffer(row["before"], np.uint8).reshape(-1, REACH - 1) for row in rows])[order]
    farthest, nearest = earlier_windows(about, shared, before)
    windows = [np.frombuffer(row["windows"], _PLACED) for row in rows]
    earliest, _ = earliest_places(np.concatenate(windows))
    return pa.table({
        "block": group.column("block"),
        "spans": pa.array([joined(np.concatenate([_spans(about[run == i], farthest[run == i], nearest[run == i]),
                                                  _window_spans(windows[i][_later(windows[i], earliest)]),
                                                  np.frombuffer(row["done"], _SPAN)])).tobytes()
                           for i, row in enumerate(rows)], pa.binary())})


def cut_texts(group: pa.Table, found: pa.Table) -> pa.Table:
    """The texts of one block without their repeated spans."""
    spans = joined(np.concatenate([np.zeros(0, _SPAN), *[np.frombuffer(s.as_py(), _SPAN) for s in found.column("spans")]]))
    keys = group.column("row").to_numpy()
    low, high = np.searchsorted(spans["row"], keys), np.searchsorted(spans["row"], keys, "right")
    kept, starts, ends, sizes = [], [], [], []
    for text, a, b in zip(group.column("text"), low, high):
        data = (text.as_py() or "").encode()
        own = spans[a:b]
        edges = [0, *np.column_stack([own["start"], own["end"]]).ravel().tolist(), len(data)]
        kept.append(b"".join(data[s:e] for s, e in zip(edges[::2], edges[1::2])))
        starts.append(own["start"])
        ends.append(own["end"])
        sizes.append(len(data))
    return pa.table([group.column("id"), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()),
                     pa.array(starts, pa.list_(pa.int32())), pa.array(ends, pa.list_(pa.int32()))],
                    names=["id", "n_bytes", "kept", "starts", "ends"])


def remove_repeats(documents: DataFrame, key: Column, text: Column) -> DataFrame:
    """(id, n_bytes, kept, starts, ends): the UTF-8 bytes of each text that aren't repeats.

    ``starts`` and ``ends`` are the removed spans. A string is earlier in the document with
    the smaller id, or further ahead in the same one; documents without id come last. Null
    counts as empty. Rows that repeat an id and text are at one place, so none of them is
    earlier than another. Strings never reach over the end of a document, and they are
    judged on the texts as given, so ``kept`` may end in the middle of a character.
    """
    spark = documents.sparkSession
    shards, most = int(spark.conf.get("spark.sql.shuffle.partitions")), COMMON
    texts = blocks.in_blocks(documents, key, text, row=F.xxhash64(key.cast("bigint"), text),
                             order=F.coalesce(key.cast("bigint"), F.lit(2**63 - 1)))

    def ask(group: pa.Table) -> pa.Table:
        tally = blocks.Tally()
        for _, offsets, data in runs(group.column("text")):
            tally.add(*counted(anchors(offsets, data)[0]))
        keys, number = tally.total()
        return blocks.table_of([blocks.asked(0, group.column("block")[0].as_py(), shards, keys, number, keys)])

    def answer(group: pa.Table) -> pa.Table:
        asked_keys, keys, counts = blocks.merged(group)
        parts = {"keys": keys[(counts > 1) & (counts <= most)], "common": keys[counts > most]}
        return pa.table({"block": group.column("block")} | {
            name: pa.array([k[np.isin(k, part, assume_unique=True)].tobytes() for k in asked_keys], pa.binary())
            for name, part in parts.items()})

    def sort(group: pa.Table, answered: pa.Table) -> pa.Table:
        repeated, common = (np.sort(np.concatenate([np.zeros(0, np.uint64), *[np.frombuffer(k.as_py(), np.uint64) for k in answered.column(name)]]))
                            for name in ("keys", "common"))
        return sorted_runs(group, repeated, common, shards)

    by_block = texts.groupBy("block")
    repeated = by_block.applyInArrow(ask, blocks.ASKED).groupBy("shard").applyInArrow(answer, "block bigint, keys binary, common binary")
    suffixes = by_block.cogroup(repeated.groupBy("block")).applyInArrow(sort, _RUN)
    spans = suffixes.groupBy("shard").applyInArrow(merged_spans, "block bigint, spans binary")
    return by_block.cogroup(spans.groupBy("block")).applyInArrow(
        cut_texts, "id bigint, n_bytes bigint, kept binary, starts array<int>, ends array<int>")
