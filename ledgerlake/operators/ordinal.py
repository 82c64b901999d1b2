"""Row numbers in a global order without a single-task window, and the output parts built on them.

``row_numbers`` sorts with range partitioning (balanced even when one key is
very large), tags each row with its partition and position, freezes that with
a checkpoint, counts rows per partition (one small row per partition), turns
the counts into offsets and adds them back with a broadcast join whose size
is bounded by the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.joins import join_small
from ledgerlake.schema import SHEET_NAME_MAX, SHEET_ROW_LIMIT, SHEET_SLICE_ROWS


def row_numbers(df: DataFrame, order: list[Column | str], name: str = "row_number") -> DataFrame:
    """Add ``name``: the 1-based rank of each row in ``order`` (the order must be unique)."""
    from ledgerlake.plans.workspace import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid")
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    j = tagged.join(F.broadcast(offsets), "_part")
    pos = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return j.select(*df.columns, (F.col("_off") + pos + 1).cast("bigint").alias(name))


def tranches(df: DataFrame, order: list[Column | str], size: int = SHEET_SLICE_ROWS, prefix: str = "Tranche_") -> DataFrame:
    """Consecutive tranches of ``size`` rows in ``order``: '<prefix>1', '<prefix>2', ..."""
    r = row_numbers(df, order, "_k")
    t = F.concat(F.lit(prefix), (F.floor((F.col("_k") - 1) / size) + 1).cast("string"))
    return r.select(*df.columns, t.alias("tranche"))


def _slice_starts(df: DataFrame, large: DataFrame, order: list[str], slice_rows: int) -> DataFrame:
    """Per large period ``_v``: where in ``order`` its second and later slices start.  Only the order columns are sorted."""
    before = Window.orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    first = large.select("_v", (F.coalesce(F.sum("_pn").over(before), F.lit(0)) + 1).alias("_first"))
    keys = df.select("_v", *order).join(F.broadcast(large.select("_v")), "_v")
    place = F.col("_k") - F.col("_first")
    starts = row_numbers(keys, ["_v", *order], "_k").join(F.broadcast(first), "_v").where((place > 0) & (place % slice_rows == 0))
    return starts.groupBy("_v").agg(F.collect_list(F.struct(*order)).alias("_starts"))


def sheet_parts(df: DataFrame, period: str, order: list[str],
                limit: int = SHEET_ROW_LIMIT, slice_rows: int = SHEET_SLICE_ROWS) -> DataFrame:
    """Add the bounded output part of each row: one part when small, else one per period, large periods sliced in order.

    Adds ``part`` (from 1) and ``sheet_name``.  Rows stay where they are; only
    the places where slices start are looked up for them.
    """
    from ledgerlake.plans.workspace import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    valued = df.select("*", F.coalesce(F.col(period), F.lit("null")).alias("_v"))
    # One row per period value: its row count, the grand total, and the parts of the periods before it.
    per_period = valued.groupBy("_v").agg(F.count(F.lit(1)).alias("_pn"))
    slices = F.when(F.col("_pn") <= limit, F.lit(1)).otherwise(F.ceil(F.col("_pn") / slice_rows))
    before = Window.orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    periods = per_period.select(
        "_v", "_pn",
        F.sum("_pn").over(Window.partitionBy()).alias("_total"),
        F.coalesce(F.sum(slices).over(before), F.lit(0)).alias("_parts"),
    ).checkpoint()
    large = periods.where((F.col("_total") > limit) & (F.col("_pn") > limit))
    if large.isEmpty():
        placed, n = join_small(valued, periods, "_v"), F.lit(1)
    else:
        starts = _slice_starts(valued, large, order, slice_rows).checkpoint()
        placed = join_small(valued, periods.join(starts, "_v", "left"), "_v")
        here = F.struct(*order)
        n = F.when(F.col("_starts").isNull(), F.lit(1)).otherwise(F.size(F.filter("_starts", lambda start: start <= here)) + 1)
    whole, one_sheet = F.col("_total") <= limit, F.col("_pn") <= limit
    j = placed.select("*", n.alias("_n"))
    name = (
        F.when(whole, F.lit("FEC_enrichi"))
        .when(one_sheet, F.concat(F.lit("Exercice_"), F.col("_v")))
        .otherwise(F.concat(F.lit("Exercice_"), F.col("_v"), F.lit("_"), F.col("_n").cast("string")))
    )
    part = F.when(whole, F.lit(1)).when(one_sheet, F.col("_parts") + 1).otherwise(F.col("_parts") + F.col("_n")).cast("int")
    return j.select(*df.columns, part.alias("part"), F.substring(name, 1, SHEET_NAME_MAX).alias("sheet_name"))


def sheet_names(df: DataFrame, period: str, order: list[str],
                limit: int = SHEET_ROW_LIMIT, slice_rows: int = SHEET_SLICE_ROWS) -> DataFrame:
    """Add ``sheet_name``, the name of each row's bounded output part."""
    return sheet_parts(df, period, order, limit, slice_rows).drop("part")
