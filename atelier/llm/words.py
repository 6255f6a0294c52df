"""Words of a text and fast hashes of word ranges.

A word is a run of characters other than space and the control characters tab
to carriage return. Hashes are polynomials over the bytes modulo 2**64, so the
hash of any range of words comes from two prefix sums.
"""

from __future__ import annotations

import numpy as np


class Words:
    """The words of one text, joined by single spaces, with each word's byte range."""

    def __init__(self, text: bytes | None):
        self.data = b" ".join((text or b"").split())
        self.codes = np.frombuffer(self.data, np.uint8)
        gaps = np.flatnonzero(self.codes == 32)
        any_word = int(len(self.data) > 0)
        self.starts = np.concatenate([np.zeros(any_word, np.int64), gaps + 1])
        self.ends = np.concatenate([gaps, np.full(any_word, len(self.data), np.int64)])

    def __len__(self) -> int:
        return len(self.starts)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RangeHasher:
    """Hashes of runs of consecutive words, equal exactly when the words are (up to 64-bit collisions)."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self._grow(1 << 12)

    def _reach(self, size: int) -> None:
        """Have the powers for texts of ``size`` bytes."""
        if size >= len(self.powers):
            self._grow(2 * size)

    def _grow(self, size: int) -> None:
        def powers(of: int) -> np.ndarray:
            steps = np.full(size, of, np.uint64)
            steps[0] = 1
            return np.cumprod(steps, dtype=np.uint64)

        self.powers, self.inverses = powers(self.base), powers(self.inverse)

    def prefix(self, words: Words) -> np.ndarray:
        size = len(words.codes)
        self._reach(size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((words.codes + np.uint64(1)) * self.powers[:size], out=sums[1:])
        return sums

    def runs(self, words: Words, length: int, at: np.ndarray | None = None, prefix: np.ndarray | None = None) -> np.ndarray:
        """Hash of the ``length`` words from each position ``at`` (by default every position that has them)."""
        if at is None:
            at = np.arange(max(0, len(words) - length + 1))
        if not len(at):
            return np.zeros(0, np.uint64)
        self._reach(len(words.codes))
        prefix = self.prefix(words) if prefix is None else prefix
        starts, ends = words.starts[at], words.ends[at + length - 1]
        return scramble((prefix[ends] - prefix[starts]) * self.inverses[starts])


FIRST = RangeHasher(0x9E3779B97F4A7C15)
SECOND = RangeHasher(0xD6E8FEB86659FD93)
