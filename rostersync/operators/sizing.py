"""Size checks that decide when a join side may be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest narrow table broadcast to the executors, in rows: lookups (id, name) and
# the DN -> username mapping, a few hundred bytes per row at most.
BROADCAST_MAX_ROWS = 1_000_000

# Largest folded delta merged by broadcast, in rows: a folded account carries the
# 26 mapped columns (street addresses can reach kilobytes), so the bound is lower.
MERGE_BROADCAST_MAX_ROWS = 200_000


def fits(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged,
    so the join falls back to a shuffle beyond the bound."""
    return F.broadcast(df) if fits(df, max_rows) else df
