"""Join helpers that decide broadcast versus shuffle from a measured size.

A side is broadcast only after counting that it holds at most ``max_rows``
rows; anything larger falls back to a shuffled join, where adaptive query
execution can still split skewed partitions.  The count reads only the
lookup side (a reference table or an aggregated key set), never the large one.
"""

from __future__ import annotations

from typing import Sequence, Union

from pyspark.sql import Column, DataFrame, functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    return df.count() <= max_rows


def sized(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it is proven small, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def lookup_join(df: DataFrame, lookup: DataFrame, on: Union[str, Sequence[str], Column],
                how: str = "left", max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``df`` to a reference/key table, broadcasting it only when small."""
    return df.join(sized(lookup, max_rows), on, how)
