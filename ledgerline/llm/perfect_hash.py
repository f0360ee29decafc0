"""Minimal perfect hashing: n distinct 64-bit keys numbered from 0 to n - 1."""

from __future__ import annotations

import numpy as np

from ledgerline.llm.text import mix

#: Places per key at each level; more places, fewer levels.
_ROOM = 2


class PerfectHash:
    """Numbers given distinct keys without gaps or collisions.

    Keys fall into places; those alone in theirs are numbered, the others go on to the next,
    smaller level. Another key gets some number or -1, so callers keep the keys in an array
    by number and compare.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        numbered, left = 0, keys
        while len(left):
            self.levels.append(np.full(_ROOM * len(left), -1, np.int64))
            place = self._place(left, len(self.levels) - 1)
            alone = np.bincount(place, minlength=_ROOM * len(left)) == 1
            count = int(alone.sum())
            self.levels[-1][alone] = np.arange(numbered, numbered + count)
            numbered += count
            left = left[~alone[place]]

    def _place(self, keys: np.ndarray, level: int) -> np.ndarray:
        salt = np.uint64((2 * level + 1) * 0x9E3779B97F4A7C15 & 2**64 - 1)
        return (mix(mix(keys ^ salt)) % np.uint64(len(self.levels[level]))).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        number = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level in range(len(self.levels)):
            if not len(left):
                break
            number[left] = self.levels[level][self._place(keys[left], level)]
            left = left[number[left] < 0]
        return number
