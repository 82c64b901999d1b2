"""Bounded training samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, label: str, key: str, rows_per_label: int) -> DataFrame:
    """About ``rows_per_label`` rows of each label (all of a rarer one), chosen by a hash of ``key``.

    The choice depends on the rows alone, so a rerun or a lost executor finds the same sample.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    share: Column = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, rows_per_label / count))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) < share * 1_000_000)


def fold(key: Column, folds: int) -> Column:
    """Fold of a row: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds
