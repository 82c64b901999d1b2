"""Row order in which a stored ledger skips data by company, by account and by date alike.

A ledger sorted by company spreads each account over all files.  Here every one
of the three columns is cut into ranges with about equally many lines, and rows
are sorted by the interleaved bits of their three range numbers.  Neighbouring
rows then agree in all three, so Parquet's minimum and maximum values let a
reader pass over most row groups whichever column it filters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE_BITS = 5
CLUSTERED_BY = ["Entite", "CompteNum", "EcritureDate"]
# Bytes of a text that decide its range; they fit a positive 64-bit number.
_PREFIX_BYTES = 7


def _ordinal(ledger: DataFrame, name: str) -> Column:
    """A number in the order of the column's values; null stays null."""
    if ledger.schema[name].dataType.typeName() == "date":
        return F.unix_date(name)
    prefix = F.rpad(F.substring(F.encode(name, "UTF-8"), 1, _PREFIX_BYTES), _PREFIX_BYTES, F.lit(b"\0"))
    return F.conv(F.hex(prefix), 16, 10).cast("bigint")


def _range_number(value: Column, bounds: list[int]) -> Column:
    """How many bounds a value has reached; null comes first."""
    limits = F.array(*[F.lit(bound).cast("bigint") for bound in bounds])
    # The outer function holds the value, so that it is computed once and not for each bound.
    return F.transform(F.array(value), lambda v: F.size(F.filter(limits, lambda bound: bound <= v)))[0]


def clustered(ledger: DataFrame, columns: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """The rows of ``ledger`` dealt and sorted for writing, all columns as they are.

    Range bounds come from one aggregation over all rows; only they reach the driver.
    """
    columns = columns or CLUSTERED_BY
    shares = [i / (1 << RANGE_BITS) for i in range(1, 1 << RANGE_BITS)]
    found = ledger.agg(*[F.percentile_approx(_ordinal(ledger, c), shares).alias(c) for c in columns]).first()
    # Range numbers with their bits spread out, so that those of the other columns fit between them.
    spread = F.array(*[F.lit(sum((n >> bit & 1) << bit * len(columns) for bit in range(RANGE_BITS))).cast("bigint") for n in range(1 << RANGE_BITS)])
    places = [F.shiftleft(F.get(spread, _range_number(_ordinal(ledger, c), found[c] or [])), k) for k, c in enumerate(columns)]
    placed = ledger.select("*", reduce(lambda a, b: a + b, places).alias("_place"))
    dealt = placed.repartitionByRange(partitions, "_place") if partitions else placed.repartitionByRange("_place")
    return dealt.sortWithinPartitions("_place", *columns).drop("_place")
