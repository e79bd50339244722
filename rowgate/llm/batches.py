"""Arrow text columns as plain byte arrays, a few megabytes at a time."""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once; a longer text is worked on alone.
BYTES_AT_ONCE = 1 << 21


def in_pieces(texts: pa.Array, most: int = BYTES_AT_ONCE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, borders) of consecutive texts; text i is bytes[borders[i]:borders[i + 1]], null ones are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets, data = texts.buffers()[1:3]
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
        yield raw[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
        at = to
