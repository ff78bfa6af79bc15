"""N-grams of words in compact levels: contexts, and under each context the words that follow it.

Both levels are rising numbers in Elias-Fano form: low bits as they are, high bits in unary. A word
is stored as ``context number * 2**32 + word``, so that the high bits also point from a context to
its successors; a word is searched among the successors of its context only. The probability of
each n-gram is quantised to 16 bits. Levels are buffers that are read in place.
"""

from __future__ import annotations

import numpy as np

STEPS = 4095            # per unit of log10, down to 1e-16
UNSEEN = 65535


class Rising:
    """Distinct rising numbers in Elias-Fano form."""

    def __init__(self, numbers: np.ndarray):
        self.n = len(numbers)
        self.low_bits = max(0, int(np.log2((int(numbers[-1]) + 1) / self.n))) if self.n else 0
        high = (numbers >> self.low_bits).astype(np.int64)
        self.buckets = int(high[-1]) + 1 if self.n else 0
        unary = np.zeros(self.n + self.buckets, np.uint8)
        unary[high + np.arange(self.n)] = 1
        self.high = np.packbits(unary)
        low = numbers & ((1 << self.low_bits) - 1)
        self.low = low.astype(np.uint32 if self.low_bits <= 32 else np.uint64)

    def find(self, numbers: np.ndarray) -> np.ndarray:
        """The place of each number, or -1."""
        if not self.n:
            return np.full(len(numbers), -1)
        bits = np.unpackbits(self.high, count=self.n + self.buckets)
        starts = np.concatenate([[0], np.flatnonzero(bits == 0) - np.arange(self.buckets)])
        high, low = numbers >> self.low_bits, (numbers & ((1 << self.low_bits) - 1)).astype(self.low.dtype)
        inside = (numbers >= 0) & (high < self.buckets)
        high = np.where(inside, high, 0)
        first, end = starts[high], starts[high + 1]
        last = end.copy()
        while (open_ := np.flatnonzero(first < last)).size:
            middle = (first[open_] + last[open_]) // 2
            less = self.low[middle] < low[open_]
            first[open_[less]], last[open_[~less]] = middle[less] + 1, middle[~less]
        hit = inside & (first < end) & (self.low[np.minimum(first, self.n - 1)] == low)
        return np.where(hit, first, -1)


class NgramTrie:
    """Distinct n-grams, each a number of 32 bits of context above 32 bits of word, with their probabilities."""

    def __init__(self, ngrams: np.ndarray, probabilities: np.ndarray):
        contexts, parents = np.unique(ngrams >> np.uint64(32), return_inverse=True)
        self.contexts = Rising(contexts.astype(np.int64))
        self.successors = Rising(parents.astype(np.int64) << 32 | (ngrams & np.uint64(0xFFFFFFFF)).astype(np.int64))
        self.logs = np.clip(np.rint(-np.log10(probabilities) * STEPS), 0, UNSEEN - 1).astype(np.uint16)

    def find(self, ngrams: np.ndarray) -> np.ndarray:
        """The quantised probability of each n-gram, or ``UNSEEN``."""
        parents = self.contexts.find((ngrams >> np.uint64(32)).astype(np.int64))
        words = (ngrams & np.uint64(0xFFFFFFFF)).astype(np.int64)
        at = self.successors.find(np.where(parents >= 0, parents << 32 | words, -1))
        found = np.full(len(ngrams), UNSEEN, np.uint16)
        found[at >= 0] = self.logs[at[at >= 0]]
        return found


def probability(logs: np.ndarray) -> np.ndarray:
    """Quantised probabilities as numbers; 0 for ``UNSEEN``."""
    return np.where(logs == UNSEEN, 0.0, 10.0 ** (logs / -float(STEPS)))
