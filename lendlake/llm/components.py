"""Components of link tables, and joins with tables that may be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.components import connected_components

__all__ = ["connected_components", "small_side"]

BROADCAST_ROWS = 200_000


def small_side(rows: DataFrame) -> DataFrame:
    """``rows``, marked for a broadcast if there are at most ``BROADCAST_ROWS`` of them.

    For narrow tables that have been written and are cheap to count.
    """
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
