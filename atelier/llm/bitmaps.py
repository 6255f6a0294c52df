"""Sets of hash cells as bitmaps of bounded size, small enough to hand to every worker."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = 4096  # bytes in one part, as Spark's bitmap functions make them
LEAST_CELLS, MOST_CELLS = 1 << 20, 1 << 30


def cells_for(entries: int) -> int:
    """Eight to sixteen cells for each entry, a power of two, and at most ``MOST_CELLS`` (128 MB)."""
    return min(MOST_CELLS, max(LEAST_CELLS, 1 << (8 * entries).bit_length()))


def bitmap(hits: DataFrame, cells: int) -> np.ndarray:
    """The set of ``hits(cell)``, each from 0 to ``cells - 1``."""
    parts = hits.groupBy(F.bitmap_bucket_number("cell").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    merged = np.zeros((cells // (8 * PART) + 2, PART), np.uint8)
    for row in parts.toLocalIterator():
        merged[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return merged.reshape(-1)


def holds(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Whether the set has each cell; Spark's parts are numbered from 1 and start at cell 1."""
    part, bit = np.divmod(cells - 1, 8 * PART)
    part, bit = np.where(cells > 0, part + 1, 0), np.where(cells > 0, bit, 0)
    return (bits[part * PART + (bit >> 3)] >> (bit & 7).astype(np.uint8)) & 1 > 0
