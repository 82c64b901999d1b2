"""Column profiles and approximate statistics over all delivered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import trim_ws
from ledgerlake.schema import COLUMN_WIDTH_CAP, NORM_COLUMNS


def column_width_profile(lines: DataFrame, columns: list[str] = NORM_COLUMNS) -> DataFrame:
    """Greatest raw character length per column and the display width capped at 40, in one scan."""
    wide = lines.agg(*[F.coalesce(F.max(F.char_length(c)), F.lit(0)).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = wide.select(F.expr(f"stack({len(columns)}, {pairs}) as (column_name, max_length)"))
    return long.select(
        "column_name",
        F.col("max_length").cast("int").alias("max_length"),
        F.least(F.col("max_length"), F.lit(COLUMN_WIDTH_CAP)).cast("int").alias("width"),
    )


def approx_distinct_accounts(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct trimmed account numbers per delivery (HyperLogLog++)."""
    return lines.groupBy("delivery_id").agg(
        F.approx_count_distinct(trim_ws("CompteNum"), rsd).cast("bigint").alias("accounts")
    )


def top_accounts_by_lines(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k accounts with most lines (counted exactly, top-k taken without a global sort)."""
    counts = (
        lines.select(trim_ws("CompteNum").alias("CompteNum"))
        .where(F.col("CompteNum").isNotNull())
        .groupBy("CompteNum")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    top = counts.orderBy(F.desc("lines"), F.asc("CompteNum")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("lines"), F.asc("CompteNum")))
    return top.select(rank.cast("int").alias("rank"), "CompteNum", F.col("lines").cast("bigint"))
