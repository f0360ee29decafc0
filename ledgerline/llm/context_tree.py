"""Scoring texts with context-tree weighting.

Each byte is eight binary decisions. For every context of 0 to ``DEPTH`` preceding
bytes, a node counts how its decisions went in the training texts and predicts the next
one by the Krichevsky-Trofimov estimate. Going up from the longest context, a node mixes
its own estimate with that of the longer contexts by how well either would have coded
the training texts. The probability of a text follows from its decisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import blocks
from ledgerline.llm.text import LOWER, byte_class, counted, prefix_hashes, runs, span_hashes, spans_of

#: Bytes of context; a key holds the context, nearest byte first, and then the byte itself.
DEPTH = 5
#: Stands for the end of a text and for what is before its beginning; never part of UTF-8.
EDGE = 0xFF
#: Contexts of fewer bytes than this are tabulated for the whole corpus at once.
TOP = 2
GRAMS, WORDS = 0, 1
#: Key of the end of a text among the word hashes.
_END = np.uint64(1)
_WORD = byte_class(bytes([0x20, *range(0x09, 0x0E)]))


def context_keys(offsets: np.ndarray, data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A key for each byte and each end, with the first and last-but-one position of each text."""
    lengths = np.diff(offsets)
    starts = offsets[:-1] + depth * np.arange(1, len(offsets))
    symbols = np.full(offsets[-1] + depth * (len(offsets)) + 1, EDGE, np.uint8)
    for start, low, high in zip(starts.tolist(), offsets.tolist(), offsets[1:].tolist()):
        symbols[start:start + high - low] = data[low:high]
    wide = symbols.astype(np.uint64)
    keys = wide[depth:].copy()
    for back in range(1, depth + 1):
        keys |= wide[depth - back:len(wide) - back] << np.uint64(8 * (depth + 1 - back))
    return keys, starts - depth, starts - depth + lengths + 1


def text_keys(offsets: np.ndarray, data: np.ndarray, depth: int, chosen: np.ndarray) -> np.ndarray:
    """The keys of the chosen texts in one array."""
    keys, starts, ends = context_keys(offsets, data, depth)
    parts = [keys[a:b] for a, b in zip(starts[chosen], ends[chosen])]
    return np.concatenate(parts) if parts else keys[:0]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function by Stirling's series, shifted up for small values."""
    shift = np.zeros(len(x))
    for _ in range(7):
        small = x < 7
        shift -= np.where(small, np.log(np.where(small, x, 1)), 0)
        x = x + small
    return shift + (x - 0.5) * np.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)


@dataclass
class Level:
    """For each key of a level and each of its eight decisions: estimate and own weight.

    ``seen`` tells whether the context met the decision in training.
    """

    keys: np.ndarray
    estimate: np.ndarray
    weight: np.ndarray
    seen: np.ndarray


def levels(keys: np.ndarray, counts: np.ndarray, depth: int, top: int) -> list[Level]:
    """Levels of the context tree from ``depth`` up to ``top``, from counts of its keys."""
    out: list[Level] = []
    below: list[tuple[np.ndarray, np.ndarray]] = []  # of the longer contexts: nodes and evidence
    for level in range(depth, top - 1, -1):
        if level < depth:
            keys, counts = counted((keys >> np.uint64(16) << np.uint64(8)) | (keys & np.uint64(255)), counts)
        shape = (8, len(keys))
        found = Level(keys, np.zeros(shape, np.float32), np.ones(shape, np.float32), np.zeros(shape, bool))
        evidence = []
        for bit in range(8):
            node, branch = keys >> np.uint64(8 - bit), keys >> np.uint64(7 - bit)
            first = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
            index = np.cumsum(np.concatenate([[False], node[1:] != node[:-1]]))
            side = np.flatnonzero(np.concatenate([[True], branch[1:] != branch[:-1]]))
            side_index = np.cumsum(np.concatenate([[False], branch[1:] != branch[:-1]]))
            total, same = np.add.reduceat(counts, first), np.add.reduceat(counts, side)[side_index]
            one = same[first].astype(float)
            coded = _log_gamma(one + 0.5) + _log_gamma(total - one + 0.5) - _log_gamma(total + 1.0) - np.log(np.pi)
            nodes, weighted = node[first], coded
            if below:
                longer, longer_evidence = below[bit]
                # The same decision after the context without its farthest byte.
                mask = np.uint64((1 << bit) - 1)
                parent = (longer >> np.uint64(8 + bit) << np.uint64(bit)) | (longer & mask)
                summed = np.bincount(np.searchsorted(nodes, parent), longer_evidence, len(nodes))
                weighted = np.logaddexp(coded, summed) - np.log(2)
                found.weight[bit] = np.exp(coded - np.log(2) - weighted)[index]
            evidence.append((nodes, weighted))
            found.estimate[bit] = ((same + 0.5) / (total[index] + 1.0))
            found.seen[bit] = total[index] > 0
        below = evidence
        out.append(found)
    return out


def probabilities(keys: np.ndarray, depth: int, tree: list[Level]) -> np.ndarray:
    """log10 of the mixed probability of each key's byte after its context.

    A context that never met a decision leaves it to the next shorter one; what no
    context has met is even.
    """
    mixed = np.full((8, len(keys)), 0.5)
    known = np.zeros((8, len(keys)), bool)
    for above, level in enumerate(tree):
        own = keys if above == 0 else (
            keys >> np.uint64(8 * above + 8) << np.uint64(8)) | (keys & np.uint64(255))
        at = np.searchsorted(level.keys, own)
        estimate, weight, seen = level.estimate[:, at], level.weight[:, at], level.seen[:, at]
        blended = np.where(known, weight * estimate + (1 - weight) * mixed, estimate)
        mixed = np.where(seen, blended, mixed)
        known |= seen
    return np.log10(mixed).sum(axis=0)


def _top_levels(trained: DataFrame) -> list[Level]:
    """Levels 1 and 0, their weights set from the evidence of contexts of up to two bytes.

    There are at most 2**24 different keys of two context bytes and a byte, whatever the
    size of the corpus, and a few ten thousand in text.
    """
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = blocks.Tally()
        for batch in batches:
            for _, offsets, data in runs(batch.column(0)):
                tally.add(*counted(text_keys(offsets, LOWER[data], TOP, np.arange(len(offsets) - 1))))
        keys, number = tally.total()
        yield pa.record_batch([pa.array(keys.astype(np.int64)), pa.array(number)], names=["key", "n"])

    found = trained.select("text").mapInArrow(counts, "key bigint, n bigint").groupBy("key").agg(
        F.sum("n").alias("n")).toArrow()
    # Every byte after every byte is listed, so that any key finds its level.
    every = np.arange(1 << 16, dtype=np.uint64)
    every = (every >> np.uint64(8) << np.uint64(16)) | (every & np.uint64(255))
    keys, number = counted(np.concatenate([found.column("key").to_numpy().astype(np.uint64), every]),
                           np.concatenate([found.column("n").to_numpy(), np.zeros(len(every), np.int64)]))
    return levels(keys, number, TOP, 0)[1:]


def score_texts(documents: DataFrame, key: Column, text: Column, learn: Column) -> DataFrame:
    """Log10 probabilities of all texts under models learned from some of them.

    ``learn`` marks the texts to learn from. Returns one row per document: ``id``;
    ``score`` of the context tree, over the lower-cased bytes and the end; and, from plain
    word counts, ``n_tokens`` (words and one end), ``n_known`` (those met in training),
    ``train_tokens`` and ``base_score``, the sum of log10((c + 1) / (N + V + 1)). Null and
    empty texts consist of the end alone.
    """
    spark = documents.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = blocks.in_blocks(documents, key, text, learn=F.coalesce(learn, F.lit(False)))
    top = spark.sparkContext.broadcast(_top_levels(documents.where(learn).select(text.alias("text"))))

    def words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes with an end after each text, and where each text begins."""
        starts, ends = spans_of(_WORD[data], offsets)
        codes = span_hashes(prefix_hashes(data), starts, ends)
        first = np.searchsorted(starts, offsets)
        return np.insert(codes, first[1:], _END), first + np.arange(len(first))

    def ask(group: pa.Table) -> pa.Table:
        block = group.column("block")[0].as_py()
        learned = group.column("learn").to_numpy()
        grams, tokens = blocks.Tally(), blocks.Tally()
        for row, offsets, data in runs(group.column("text")):
            data = LOWER[data]
            own = learned[row:row + len(offsets) - 1]
            codes, first = words(offsets, data)
            used = np.repeat(own, np.diff(first))
            for chosen, counts in ((own, True), (~own, False)):
                for tally, keys in ((grams, text_keys(offsets, data, DEPTH, np.flatnonzero(chosen))),
                                    (tokens, codes[used if counts else ~used])):
                    keys, number = counted(keys)
                    tally.add(keys, number * counts)
        keys, number = grams.total()
        codes, token_number = tokens.total()
        return blocks.table_of([blocks.asked(GRAMS, block, shards, keys, number, keys >> np.uint64(8 * (DEPTH - TOP + 1))),
                                blocks.asked(WORDS, block, shards, codes, token_number, codes)])

    def answer(group: pa.Table) -> pa.Table:
        asked_keys, keys, counts = blocks.merged(group)
        if group.column("kind")[0].as_py() == WORDS:
            return blocks.answers(group, asked_keys, keys, counts)
        tree = levels(keys, counts, DEPTH, TOP)
        return blocks.answers(group, asked_keys, keys,
                              probabilities(keys, DEPTH, tree + top.value).astype(np.float32))

    def count_words(group: pa.Table) -> pa.Table:
        number = blocks.merged(group)[2] if group.column("kind")[0].as_py() == WORDS else np.zeros(1, np.int64)
        return pa.table({"n": [int(number.sum())], "v": [int((number > 0).sum())]})

    def score(group: pa.Table, answered: pa.Table) -> pa.Table:
        keys, logs = blocks.lookup(answered, GRAMS, np.float32)
        codes, counts = blocks.lookup(answered, WORDS, np.int64)
        columns: list[list] = [[], [], [], []]
        for _, offsets, data in runs(group.column("text")):
            data = LOWER[data]
            own, starts, ends = context_keys(offsets, data, DEPTH)
            # Keys between two texts aren't in the table and aren't added up.
            each = logs[np.minimum(np.searchsorted(keys, own), len(keys) - 1)]
            bounds = np.column_stack([starts, ends]).ravel()
            columns[0] += np.add.reduceat(np.append(each, 0), bounds, dtype=float)[::2].tolist()
            own, first = words(offsets, data)
            number = counts[np.searchsorted(codes, own)]
            columns[1] += np.diff(first).tolist()
            columns[2] += np.add.reduceat(number > 0, first[:-1], dtype=np.int64).tolist()
            columns[3] += np.add.reduceat(np.log10(number + 1.0), first[:-1]).tolist()
        return pa.table({"id": group.column("id"), "score": columns[0], "n_tokens": columns[1],
                         "n_known": columns[2], "known_logs": columns[3]})

    questions = texts.groupBy("block").applyInArrow(ask, blocks.ASKED).groupBy("kind", "shard")
    totals = questions.applyInArrow(count_words, "n bigint, v bigint").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("v"), F.lit(0)).alias("v"))
    scored = texts.groupBy("block").cogroup(questions.applyInArrow(answer, blocks.ANSWERED).groupBy("block")).applyInArrow(
        score, "id bigint, score double, n_tokens bigint, n_known bigint, known_logs double")
    return scored.join(F.broadcast(totals)).select(
        "id", "n_tokens", "n_known", F.col("n").alias("train_tokens"),
        (F.col("known_logs") - F.col("n_tokens") * F.log10(F.col("n") + F.col("v") + 1)).alias("base_score"), "score")
