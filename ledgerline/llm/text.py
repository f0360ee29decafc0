"""Whole texts as flat byte arrays: runs of documents, word bounds and span hashes.

The operators of this package work on UTF-8 bytes with NumPy inside Spark tasks.
A batch of texts becomes a few *runs*: one flat ``uint8`` array of about
``RUN_BYTES`` and the offsets of the texts in it, so that temporary arrays stay
small whatever the batch size; a text is never split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 20

#: A-Z become a-z, every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C13  # odd, so that its powers can be inverted
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def byte_class(excluded: bytes) -> np.ndarray:
    """A 256-entry mask that is True for every byte not in ``excluded``."""
    mask = np.ones(256, bool)
    mask[np.frombuffer(excluded, np.uint8)] = False
    return mask


def runs(texts: pa.Array, limit: int = RUN_BYTES, most: int = 1 << 14) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, offsets, bytes)`` for runs of at most ``most`` whole texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    if not pa.types.is_large_binary(texts.type):
        texts = pc.cast(texts, pa.large_string()).cast(pa.large_binary()) if pa.types.is_string(
            texts.type) else pc.cast(texts, pa.large_binary())
    texts = pc.fill_null(texts, b"")
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(texts) + 1, texts.offset * 8)
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), row + most, len(texts))
        yield row, offsets[row:end + 1] - offsets[row], flat[offsets[row]:offsets[end]]
        row = end


def spans_of(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal True stretches that stay within one text."""
    edge = np.zeros(len(mask) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(mask), bool)
    before[1:] = mask[:-1]
    starts = np.flatnonzero(mask & (~before | edge[:-1]))
    after = np.zeros(len(mask), bool)
    after[:-1] = mask[1:]
    ends = np.flatnonzero(mask & (~after | edge[1:])) + 1
    return starts, ends


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (an invertible mixing step)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _grow(size: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < size:
        for name, base in (("_powers", _BASE), ("_inverse_powers", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the hash of any span."""
    _grow(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers[:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans, equal for equal bytes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _inverse_powers[starts])


def counted(values: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in ascending order with their number, or the sum of their weights."""
    if not len(values):
        return values, np.zeros(0, np.int64)
    if weights is None:
        values = np.sort(values)
    else:
        order = np.argsort(values, kind="stable")
        values, weights = values[order], weights[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    if weights is None:
        return values[first], np.diff(np.append(first, len(values)))
    return values[first], np.add.reduceat(weights.astype(np.int64), first)
