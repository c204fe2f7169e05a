"""Join helpers that keep small lookup tables off the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table (rows) that is shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a per-group statistics table onto rows.

    Group tables keyed by a low-cardinality column (city, room type) would
    send every row of a group to one task in a shuffle join, so they are
    broadcast; the row count is checked first, and a table above the limit
    takes the shuffle join, where adaptive execution splits skewed keys.
    """
    n = small.count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on=on, how=how)
