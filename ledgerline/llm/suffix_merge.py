"""Sorted runs of suffixes: front coding, and merging that never reads a known prefix again."""

from __future__ import annotations

import numpy as np


def common_prefixes(rows: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each row of bytes with the row before; 0 for the first."""
    out = np.zeros(len(rows), np.int64)
    if len(rows) > 1:
        differ = rows[1:] != rows[:-1]
        out[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return out


def front_coded(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted rows as common prefix lengths and the concatenated rests."""
    shared = common_prefixes(rows)
    return shared, rows[np.arange(rows.shape[1]) >= shared[:, None]]


def front_decoded(shared: np.ndarray, rest: np.ndarray, width: int) -> list[bytes]:
    """The rows of a front-coded run."""
    rests, at, row, out = rest.tobytes(), 0, b"", []
    for prefix in shared.tolist():
        row = row[:prefix] + rests[at:at + width - prefix]
        at += width - prefix
        out.append(row)
    return out


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[int], list[int], list[int]]:
    """Merge sorted runs of equally long strings; returns run, index and common prefix.

    Each run is its strings and their common prefixes with the string before. The runs'
    heads play in a loser tree. A head carries the length of the prefix it shares with
    the last winner: of two heads the one that shares more is smaller, and only if both
    share the same length are bytes compared, from there on.
    """
    count = 1
    while count < len(runs):
        count *= 2
    heads: list[bytes | None] = [run[0][0] if run[0] else None for run in runs] + [None] * (count - len(runs))
    shared = [0] * count  # with the last winner
    nexts = [0] * count

    def beats(a: int, b: int) -> bool:
        """Whether head a comes first; the loser learns its prefix shared with the winner."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return y is None
        known = shared[a]
        if known != shared[b]:
            return known > shared[b]
        differ = int.from_bytes(x[known:]) ^ int.from_bytes(y[known:])
        common = len(x) - (differ.bit_length() + 7) // 8
        first = x <= y if common == len(x) else x[common] < y[common]
        shared[b if first else a] = common
        return first

    losers = [0] * count
    winners = [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        first = beats(a, b)
        winners[node], losers[node] = (a, b) if first else (b, a)
    winner = winners[1] if count > 1 else 0
    out_run, out_index, out_shared = [], [], []
    while heads[winner] is not None:
        index = nexts[winner]
        out_run.append(winner)
        out_index.append(index)
        out_shared.append(shared[winner])
        strings, prefixes = runs[winner]
        index += 1
        nexts[winner] = index
        if index < len(strings):
            heads[winner], shared[winner] = strings[index], prefixes[index]
        else:
            heads[winner] = None
        node = (winner + count) >> 1
        while node:
            if not beats(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node >>= 1
    return out_run, out_index, out_shared
