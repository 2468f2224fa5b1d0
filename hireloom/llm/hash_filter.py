"""A bounded-size Bloom filter that lets tasks test hash membership against a table of any size.

There are no false negatives, but the false positive rate grows as the filter fills. Use it only as a pre-filter,
never to determine a final result.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from hireloom.functions.sql import to_aliased_columns

# Caps the filter at 64 MB, which gives a false positive rate of about 1% at 40 million hashes.
MOST_CELLS = 1 << 23
# Each hash sets three bits in one 64-bit cell, indexed by the six hash bits at each of these offsets.
_BIT_SHIFTS = (40, 46, 52)


def build_bloom_filter(hashes: DataFrame) -> Broadcast[np.ndarray]:
    """Build and broadcast a Bloom filter over the BIGINT column ``hash``.

    The input is scanned twice. Only the aggregated cells are collected to the driver.
    """
    n_cells = min(max(hashes.count(), 1), MOST_CELLS)
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(hash, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    by_cell = hashes.groupBy(
        *to_aliased_columns(cell=f"shiftrightunsigned(hash, 8) % {n_cells}")
    )
    cell_masks = by_cell.agg(
        *to_aliased_columns(bits=f"bit_or({bitmask_expr})")
    ).toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask over the unsigned ``hashes``: True if possibly present, False if definitely absent."""
    cells = bloom_filter[(hashes >> 8) % len(bloom_filter)]
    is_set = 1
    for shift in _BIT_SHIFTS:
        is_set &= cells >> (hashes >> shift & 63)
    return is_set.astype(bool)
