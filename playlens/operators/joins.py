"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) shipped to every executor; above it, a shuffle join is used.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    Counting a dimension table is one cheap aggregate; a side that grows past
    the bound falls back to a regular shuffle join (which adaptive execution
    may still turn into a broadcast from runtime statistics).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def scalar_row(df: DataFrame):
    """Evaluate a one-row aggregate and return it as a Row (bounded by construction)."""
    return df.first()
