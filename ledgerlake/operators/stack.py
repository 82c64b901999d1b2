"""Stacking ledgers of several files or companies into one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.lines import typed_column
from ledgerlake.schema import AMOUNT_COLUMNS, DATE_COLUMNS


def _one_type(ledger: DataFrame) -> DataFrame:
    """Amounts as decimals and dates as dates, where the ledger still holds them as text."""
    text = {name for name, kind in ledger.dtypes if kind == "string"}
    return ledger.select(*[typed_column(c) if c in text and c in AMOUNT_COLUMNS + DATE_COLUMNS else F.col(c) for c in ledger.columns])


def stack(frames: list[DataFrame]) -> DataFrame:
    """Union by column name; a column missing from a frame is null there.  An empty list is an error."""
    if not frames:
        raise ValueError("nothing to stack: the list of ledgers is empty")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(_one_type, frames))


def stack_labelled(frames: dict[str, DataFrame], label_column: str = "Entite") -> DataFrame:
    """Stack ledgers under explicit labels: each frame's ``label_column`` is set (or replaced) by its key."""
    labelled = [df.withColumn(label_column, F.lit(label)) for label, df in frames.items()]
    return stack(labelled)
