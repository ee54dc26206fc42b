"""Join helpers with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may have and still be shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, bound: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when its size is proven small.

    ``bound`` is a cheaper DataFrame with at least as many rows as ``df`` (for
    example the raw table a per-key summary was built from). Above the limit
    the plain DataFrame is returned and the join shuffles both sides; AQE can
    still choose a broadcast from runtime statistics.
    """
    probe = bound if bound is not None else df
    if probe.count() <= max_rows:
        return F.broadcast(df)
    return df
