"""Word shingles of whole texts, and their min-hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ledgerline.llm.text import LOWER, byte_class, mix, prefix_hashes, runs, span_hashes, spans_of

#: Words end at ASCII white space.
_WORD = byte_class(bytes([0x20, *range(0x09, 0x0E)]))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Ascending 64-bit codes of the distinct ``size``-word shingles of each text.

    A-Z count as a-z. A text with fewer words is one shingle, one without words has
    none; null counts as empty.
    """
    for _, offsets, data in runs(texts):
        data = LOWER[data]
        starts, ends = spans_of(_WORD[data], offsets)
        codes = span_hashes(prefix_hashes(data), starts, ends)
        first = np.searchsorted(starts, offsets)
        joined = codes
        for i in range(1, size):
            joined = mix(joined[:len(codes) - i] * np.uint64(0x9E3779B97F4A7C15) + codes[i:] + np.uint64(i))
        for low, high in zip(first, first[1:]):
            if high - low >= size:
                yield np.unique(joined[low:high - size + 1])
            elif high > low:
                code = codes[low:low + 1]
                for i in range(low + 1, high):
                    code = mix(code * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + 1] + np.uint64(i - low))
                yield mix(code + np.uint64(high - low))
            else:
                yield codes[:0]


class MinHasher:
    """``count`` min-hash values of a shingle set; equal values estimate the similarity."""

    def __init__(self, count: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.flips = random.integers(0, 2**32, (count, 1), dtype=np.uint32)
        self.factors = random.integers(0, 2**32, (count, 1), dtype=np.uint32) | np.uint32(1)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        short = (codes >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.flips), 2**32 - 1, np.uint32)
        for start in range(0, len(short), 4096):
            part = (short[start:start + 4096] ^ self.flips) * self.factors
            np.minimum(least, part.min(axis=1), out=least)
        return least
