"""The fixed quarter of the documents that no classifier learns from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out(key: Column) -> Column:
    """True for keys whose CRC-32 (of their decimal text) leaves 2 when divided by 4."""
    return F.crc32(key.cast("string")) % 4 == 2


def sample_order(key: Column) -> Column:
    """A fixed pseudo-random number from 0 to 1 for each key, to draw repeatable samples."""
    return F.pmod(F.xxhash64(key.cast("string"), F.lit("sample")), F.lit(1 << 30)) / F.lit(1 << 30)
