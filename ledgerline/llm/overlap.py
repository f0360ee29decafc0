"""Benchmark passages in documents: Wu-Manber search for many word windows at once.

The patterns are the windows of ``window`` consecutive words of the test items; an
item with fewer words is one shorter window. A shift table over the last two words
at a position says how far the search may jump; where it may not jump, the bucket
of that word pair names the windows that can end there, and their words are
compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import LOWER, byte_class, mix, prefix_hashes, runs, span_hashes, spans_of

WINDOW = 13
#: Words are ASCII letters and digits and every non-ASCII character.
WORD_BYTES = byte_class(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
#: Benchmark text that one pass over the documents searches for; its tables take some fifty times as much.
PASS_BYTES = 1 << 20
#: Document text that a task holds while it loads the tables of one pass after another.
HELD_BYTES = 32 << 20
#: Words that one lane of the search covers.
LANE = 128

RESULT = "struct<n_words:bigint,hit_words:array<int>,items:array<string>>"


class Words:
    """The words of a run of texts, with the hash of any of them on request."""

    def __init__(self, offsets: np.ndarray, data: np.ndarray):
        self.data = LOWER[data]
        self.starts, self.ends = spans_of(WORD_BYTES[self.data], offsets)
        self.first = np.searchsorted(self.starts, offsets)  # of each text, then the end
        self.sums = prefix_hashes(self.data)

    def codes(self, words: np.ndarray) -> np.ndarray:
        return span_hashes(self.sums, self.starts[words], self.ends[words])

    def text(self, word: int, count: int) -> bytes:
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(
            self.starts[word:word + count], self.ends[word:word + count]))


class WindowTable:
    """Search tables for windows that all have ``length`` words."""

    def __init__(self, length: int, windows: dict[bytes, tuple[np.ndarray, set[str]]]):
        self.length, self.block = length, min(2, length)
        self.texts = list(windows)
        self.items = [sorted(items) for _, items in windows.values()]
        codes = np.array([codes for codes, _ in windows.values()], np.uint64).reshape(-1, length)
        self.bits = np.uint64(64 - max(12, (len(codes) * length * 8).bit_length()))
        self.shift = np.full(1 << (64 - int(self.bits)), length - self.block + 1, np.min_scalar_type(length))
        for end in range(self.block, length + 1):
            np.minimum.at(self.shift, self._slot(self._pair(codes, end)), length - end)
        suffix = self._pair(codes, length)
        order = np.argsort(suffix, kind="stable")
        self.suffix, self.order, self.codes = suffix[order], order, codes

    def _pair(self, codes: np.ndarray, end: int) -> np.ndarray:
        last = codes[:, end - 1]
        return last if self.block == 1 else mix(last * np.uint64(3) + codes[:, end - 2])

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs >> self.bits).astype(np.int64)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and pattern number of every occurrence within one text."""
        ends = self._ends(words)
        pairs = self._pair_at(words, ends)
        low, high = np.searchsorted(self.suffix, pairs), np.searchsorted(self.suffix, pairs, "right")
        count = high - low
        starts = np.repeat(ends - self.length + 1, count)
        steps = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        pattern = self.order[np.repeat(low, count) + steps]
        for i in range(self.length):
            same = words.codes(starts + i) == self.codes[pattern, i]
            starts, pattern = starts[same], pattern[same]
        exact = [words.text(s, self.length) == self.texts[p] for s, p in zip(starts, pattern)]
        exact = np.array(exact, bool)
        return starts[exact], pattern[exact]

    def _pair_at(self, words: Words, ends: np.ndarray) -> np.ndarray:
        last = words.codes(ends)
        return last if self.block == 1 else mix(last * np.uint64(3) + words.codes(ends - 1))

    def _ends(self, words: Words) -> np.ndarray:
        """Last words of possible windows, found by jumping through all lanes at once."""
        first = words.first[:-1] + self.length - 1
        lanes = np.maximum(0, -(-(words.first[1:] - first) // LANE))
        within = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = np.repeat(first, lanes) + LANE * within
        stop = np.minimum(at + LANE, np.repeat(words.first[1:], lanes))
        found = []
        while len(at):
            jump = self.shift[self._slot(self._pair_at(words, at))]
            found.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            more = at < stop
            at, stop = at[more], stop[more]
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def window_tables(items: list[tuple[object, str | None]], window: int) -> list[WindowTable]:
    """Search tables for all windows of the items; equal windows share an entry."""
    by_length: dict[int, dict[bytes, tuple[np.ndarray, set[str]]]] = {}
    for row, offsets, data in runs(pa.array([text for _, text in items], pa.large_string())):
        words = Words(offsets, data)
        codes = words.codes(np.arange(len(words.starts)))
        for (item, _), low, high in zip(items[row:], words.first, words.first[1:]):
            length = min(window, high - low)
            for start in range(low, high - length + 1) if length else ():
                entry = by_length.setdefault(length, {}).setdefault(
                    words.text(start, length), (codes[start:start + length], set()))
                if item is not None:
                    entry[1].add(str(item))
    return [WindowTable(int(length), windows) for length, windows in sorted(by_length.items())]


def search(texts: pa.Array, tables: list[WindowTable]) -> pa.Array:
    """Number of words, positions of hit words and names of found items for each text."""
    n_words, hit_words, items = [], [], []
    for _, offsets, data in runs(texts):
        words = Words(offsets, data)
        hit = np.zeros(len(words.starts) + 1, np.int32)
        names: list[set[str]] = [set() for _ in offsets[1:]]
        for table in tables:
            starts, pattern = table.find(words)
            np.add.at(hit, starts, 1)
            np.add.at(hit, starts + table.length, -1)
            inside = np.searchsorted(words.first, starts, "right") - 1
            for text, p in set(zip(inside.tolist(), pattern.tolist())):
                names[text].update(table.items[p])
        hits = np.flatnonzero(np.cumsum(hit[:-1]))
        bounds = np.searchsorted(hits, words.first)
        for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
            hit_words.append(hits[low:high] - words.first[i])
        n_words += np.diff(words.first).tolist()
        items += [sorted(found) for found in names]
    return pa.StructArray.from_arrays(
        [pa.array(n_words, pa.int64()), pa.array(hit_words, pa.list_(pa.int32())),
         pa.array(items, pa.list_(pa.string()))], ["n_words", "hit_words", "items"])


def together(one: pa.Array, other: pa.Array) -> pa.Array:
    """What two searches of the same texts found."""
    columns = [one.field("n_words")]
    for name in ("hit_words", "items"):
        pairs = zip(one.field(name).to_pylist(), other.field(name).to_pylist())
        columns.append(pa.array([sorted({*a, *b}) if b else a for a, b in pairs], one.field(name).type))
    return pa.StructArray.from_arrays(columns, ["n_words", "hit_words", "items"])


def gathered(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same texts in arrays of about ``HELD_BYTES``."""
    held, size = [], 0
    for texts in batches:
        held.append(texts)
        size += texts.nbytes
        if size >= HELD_BYTES:
            yield pa.concat_arrays(held)
            held, size = [], 0
    if held:
        yield pa.concat_arrays(held)


def passes(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[object, str | None]]]:
    """The test items in lists of about ``PASS_BYTES``, so tables in a task stay bounded."""
    held, size = [], 0
    for row in benchmark.select(F.col(item), F.col(text)).toLocalIterator():
        held.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= PASS_BYTES:
            yield held
            held, size = [], 0
    yield held


def benchmark_overlap(text: Column, benchmark: DataFrame, item: str = "item_id",
                      item_text: str = "text", window: int = WINDOW) -> Column:
    """What each text shares with the test items, as a struct.

    ``n_words``; ``hit_words``, the positions of words inside any occurrence of a
    window; ``items``, the ids of items with occurring windows, sorted as strings.
    Null and empty texts have no words. Items without words match nothing; repeated
    items count once by id, and an item without id marks words but is not named.
    """
    context = benchmark.sparkSession.sparkContext

    parts = [context.broadcast(window_tables(items, window)) for items in passes(benchmark, item, item_text)]

    def loaded(part: Broadcast) -> list[WindowTable]:
        # ``value`` would keep the tables of every pass in memory; an encrypted broadcast has no file to read again.
        path = getattr(part, "_path", None)
        return part.load_from_path(path) if path else part.value

    @F.arrow_udf(RESULT)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if len(parts) == 1:
            for texts in batches:
                yield search(texts, parts[0].value)
            return
        for texts in gathered(batches):
            found = search(texts, loaded(parts[0]))
            for part in parts[1:]:
                found = together(found, search(texts, loaded(part)))
            yield found

    return find(text)
