"""Merging symbols pair by pair, best pair first, in many short words together."""

from __future__ import annotations

from typing import Iterator

import numpy as np

#: Stands for a pair that makes no symbol.
NEVER = np.iinfo(np.int64).max


class Places:
    """Finds numbers in a list of distinct ones by hashing; those that share a slot go to a further table."""

    SLOT_BITS = 18

    def __init__(self, numbers: np.ndarray) -> None:
        self.numbers, self.tables = numbers, []
        left = np.arange(len(numbers), dtype=np.int32)
        while len(left):
            slots = self.slots(numbers[left], len(self.tables))
            table = np.zeros(1 << self.SLOT_BITS, np.int32)
            table[slots] = left
            self.tables.append(table)
            left = left[table[slots] != left]

    def slots(self, numbers: np.ndarray, table: int) -> np.ndarray:
        factor = np.uint64(0x9E3779B97F4A7C15 * (2 * table + 1) & 0xFFFFFFFFFFFFFFFF)
        return numbers.astype(np.uint64) * factor >> np.uint64(64 - self.SLOT_BITS)

    def find(self, numbers: np.ndarray) -> np.ndarray:
        """The place of each number; any place for one that is not in the list."""
        found = self.tables[0][self.slots(numbers, 0)]
        for i, table in enumerate(self.tables[1:], 1):
            here = table[self.slots(numbers, i)]
            found = np.where(self.numbers[here] == numbers, here, found)
        return found


class Merges:
    """Pairs of symbols that make another one; a lower order goes first, and the leftmost among equals.

    Rows of ``pairs`` are (left, right, order, made), all below 2**31.
    """

    def __init__(self, pairs: list[tuple[int, int, int, int]]) -> None:
        left, right, self.order, self.made = np.array(pairs or [(-1, 0, 0, 0)], np.int64).T.copy()
        self.pairs = left << 32 | right
        self.index = Places(self.pairs)

    def look_up(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For pairs of symbols at ``at``: their place on the agenda, which ends in ``at``, and the symbol they make."""
        keys = left << 32 | right
        found = self.index.find(keys)
        return np.where(self.pairs[found] == keys, (self.order[found] << 32) + at, NEVER), self.made[found]

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What merging leaves of words that follow each other in ``symbols``, and their new sizes.

        The words' agendas advance together: in each turn, every word joins its
        best pair.  So this is for short words.
        """
        word = np.repeat(np.arange(len(sizes)), sizes)
        ended: list[tuple[np.ndarray, np.ndarray]] = [(word[:0], symbols[:0])]
        at = np.arange(len(symbols))
        place, made = self.look_up(symbols, np.roll(symbols, -1), at)
        place[np.append(word[1:] != word[:-1], True)[: len(word)]] = NEVER
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(place, starts)
            going = np.repeat(best < NEVER, np.diff(np.append(starts, len(word))))
            ended.append((word[~going], symbols[~going]))
            # ``at`` names symbols by where they stood first; joined ones keep the left one's name.
            left = np.searchsorted(at, best[best < NEVER] & 0xFFFFFFFF)
            symbols[left] = made[left]
            going[left + 1] = False
            left = (np.cumsum(going) - 1)[left]
            at, symbols, word, place, made = (values[going] for values in (at, symbols, word, place, made))
            if not len(symbols):
                break
            changed = np.concatenate([left, left[left > 0] - 1])
            right = np.minimum(changed + 1, len(symbols) - 1)
            place[changed], made[changed] = self.look_up(symbols[changed], symbols[right], at[changed])
            place[changed[(word[right] != word[changed]) | (right == changed)]] = NEVER
        word, symbols = (np.concatenate(parts) for parts in zip(*ended))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(sizes))


def packed_runs(symbols: np.ndarray, counts: np.ndarray) -> Iterator[bytes]:
    """Consecutive runs of so many symbols, each packed as 32-bit integers."""
    packed, ends = symbols.astype(np.int32).tobytes(), (np.cumsum(counts) * 4).tolist()
    return (packed[a:b] for a, b in zip([0, *ends], ends))
