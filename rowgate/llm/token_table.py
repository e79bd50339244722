"""Texts in groups for encoding, and token ids back to bytes: all tokens' bytes in a row, and where each begins."""

from __future__ import annotations

from typing import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa

#: Tokens that are put together at a time.
AT_ONCE = 1 << 16
#: Characters of texts that are encoded at a time, about.
CHARACTERS_AT_ONCE = 1 << 20


class TokenTable:
    """Offset table over the bytes of a vocabulary's tokens."""

    def __init__(self, pieces: Mapping[int, bytes]) -> None:
        in_order = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.all_bytes = np.frombuffer(b"".join(in_order), dtype=np.uint8)
        self.lengths = np.array([len(p) for p in in_order], dtype=np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths

    def bytes_of(self, tokens: np.ndarray) -> bytes:
        """The tokens' bytes in a row; an id outside the vocabulary raises IndexError."""
        if len(tokens) and tokens.min() < 0:
            raise IndexError("negative token id")
        parts = []
        for start in range(0, len(tokens), AT_ONCE):
            some = tokens[start : start + AT_ONCE]
            lengths = self.lengths[some]
            shifts = self.offsets[some] - (np.cumsum(lengths) - lengths)
            parts.append(self.all_bytes[np.repeat(shifts, lengths) + np.arange(lengths.sum())].tobytes())
        return b"".join(parts)


def in_groups(texts: pa.Array) -> Iterator[list[str]]:
    """The texts, null as empty, in lists of about CHARACTERS_AT_ONCE characters or one longer text."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= CHARACTERS_AT_ONCE:
            yield group
            group, size = [], 0
    yield group


def each_list(lists: pa.ListArray, text: Callable[[np.ndarray], str]) -> pa.Array:
    """``text`` of every list of token ids, one list at a time."""
    tokens = lists.flatten().to_numpy(zero_copy_only=False)
    borders = np.asarray(lists.offsets) - lists.offsets[0].as_py()
    joined, ends = bytearray(), [0]  # grows in place; a list of all texts would hold them twice
    for a, b in zip(borders, borders[1:]):
        joined += text(tokens[a:b]).encode()
        ends.append(len(joined))
    return pa.StringArray.from_buffers(len(lists), pa.array(ends, pa.int32()).buffers()[1], pa.py_buffer(joined))


def packed_lists(packed: Iterable[bytes]) -> pa.ListArray:
    """Lists of token ids from 32-bit integers packed as bytes."""
    joined, ends = bytearray(), [0]
    for ids in packed:
        joined += ids
        ends.append(len(joined) // 4)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(joined, np.int32)))
