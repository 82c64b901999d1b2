"""Joining ledger lines with small per-delivery or per-file tables.

Labels, periods and sectors live in tables with one row per delivery (or per
file).  They are broadcast to the tasks holding the lines when their measured
size shows they are small enough; beyond that bound the join is left to Spark's
sort-merge join, with adaptive skew handling for very large deliveries.
Measuring first also stops the adaptive planner from broadcasting the line
side instead (it may, when the shuffled lines are small in bytes), which would
put all the per-line work in as many tasks as the small table has partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound of the text size of a table that is broadcast; labels are free text of any length.
BROADCAST_MAX_BYTES = 128 << 20


def text_bytes(df: DataFrame) -> int:
    """Size of all rows written as JSON, names included."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def small_side(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_bytes`` of text, else unchanged."""
    return F.broadcast(df) if text_bytes(df) <= max_bytes else df


def join_small(lines: DataFrame, table: DataFrame, on, how: str = "inner", max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join the large ``lines`` with a per-delivery ``table``, broadcasting it when its size allows."""
    return lines.join(small_side(table, max_bytes), on, how)
