"""Sets of word shingles, hashed in bulk from the bytes of many texts at once."""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa

from rowgate.llm.batches import in_pieces

WORDS = 5
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint64) + np.uint64(1)

#: An odd base of polynomial hashes modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
#: Odd factors of the words of a shingle, first to last.
PLACES = np.array([pow(0xD6E8FEB86659FD93, i + 1, 1 << 64) for i in range(WORDS)], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with every bit spread over all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


class Powers:
    """Powers of a base modulo 2**64, as many as were needed so far."""

    def __init__(self, base: int) -> None:
        self.base, self.known = base, np.ones(1, np.uint64)

    def first(self, count: int) -> np.ndarray:
        while len(self.known) < count:
            step = np.uint64(pow(self.base, len(self.known), 1 << 64))
            self.known = np.concatenate([self.known, self.known * step])
        return self.known[:count]


POWERS, UNPOWERS = Powers(BASE), Powers(UNBASE)


def word_hashes(raw: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of some texts in a row, A-Z in lower case, and where each text's begin and end."""
    filled = ~SPACES[raw]
    cut = np.zeros(len(raw) + 1, bool)  # a word ends where its text does
    cut[borders] = True
    before, after = np.append(True, ~filled), np.append(~filled, True)
    starts = np.flatnonzero(filled & (before[:-1] | cut[:-1]))
    ends = np.flatnonzero(filled & (after[1:] | cut[1:])) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LOWER[raw] * POWERS.first(len(raw)))])
    hashes = (sums[ends] - sums[starts]) * UNPOWERS.first(len(raw) + 1)[starts]
    return mixed(hashes), np.searchsorted(starts, borders)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its shingles.

    A text with fewer words than a shingle has one for all of its words; one
    without words, or null, has none.
    """
    for raw, ends in in_pieces(texts):
        words, borders = word_hashes(raw, ends)
        full = max(0, len(words) - WORDS + 1)
        rows = np.zeros(full, np.uint64)
        for i in range(WORDS):
            rows += words[i : i + full] * PLACES[i]
        rows = mixed(rows)
        for start, end in zip(borders[:-1].tolist(), borders[1:].tolist()):
            if end - start >= WORDS:
                yield np.unique(rows[start : end - WORDS + 1])
            elif end > start:
                yield mixed((words[start:end] * PLACES[: end - start]).sum(keepdims=True) + np.uint64(end - start))
            else:
                yield rows[:0]
