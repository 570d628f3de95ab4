"""Words of a text and their hashes, shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np


class Memo(dict):
    """Results of ``compute`` by word. It starts afresh at ``limit`` entries, so a worker's memory stays bounded."""

    def __init__(self, compute: Callable, limit: int = 300_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.compute(word)
        return value

    def of(self, words: list, dtype=np.float64) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype, len(words))


def in_chunks(batches: Iterator, rows: int = 500) -> Iterator:
    """The rows of the batches, few at a time, so that a worker holds the results of few texts at once."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch[at : at + rows]


def ascii_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased and every other character kept."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finalizer of MurmurHash3)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` words; a shorter text is one run, an empty one has none."""
    n = len(word_hashes)
    if not n:
        return word_hashes
    size = min(size, n)
    total = np.full(n - size + 1, size, np.uint64)
    for i in range(size):
        total = mixed(total + word_hashes[i : n - size + 1 + i])
    return total
