"""Access to whole text columns as flat UTF-8 byte arrays, so that numpy works on many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes and rows handled together; they bound the memory of numpy temporaries, not the input.
SLICE_BYTES = 2_000_000
SLICE_ROWS = 2_000


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its row offsets (null rows are empty)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(
    offsets: np.ndarray, limit: int = SLICE_BYTES, rows: int = SLICE_ROWS
) -> Iterator[tuple[int, int]]:
    """Row ranges holding about ``limit`` bytes and at most ``rows`` rows; a longer text stands alone."""
    row, n = 0, len(offsets) - 1
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), row + rows, n)
        yield row, end
        row = end


def text_slices(
    texts: pa.Array, limit: int = SLICE_BYTES, rows: int = SLICE_ROWS
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last row, bytes and offsets of each slice of a text column."""
    if not len(texts):
        return
    raw, offsets = utf8_buffer(texts)
    for first, last in slices(offsets, limit, rows):
        yield first, last, raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
