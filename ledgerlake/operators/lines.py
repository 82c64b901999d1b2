"""Typing of raw ledger lines.

Raw lines hold the 18 norm columns as text next to their identity
(``delivery_id``, ``line_no``).  A line feed may deliver the same row more than
once; copies share their identity and every value, so ``distinct_lines`` keeps
one of each.  ``whole_lines`` does the same for wide rows without moving all of
them between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import amount_of, date_of, parse_amount, parse_date, trim_ws
from ledgerlake.operators.joins import BROADCAST_MAX_BYTES, text_bytes
from ledgerlake.plans.workspace import ensure_checkpoint_dir
from ledgerlake.schema import AMOUNT_COLUMNS, DATE_COLUMNS, LINE_KEY, NORM_COLUMNS, TEXT_COLUMNS


def distinct_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per line identity, projected to the identity plus ``columns``.

    Rows with equal ``delivery_id`` and ``line_no`` are copies of one line, so a
    distinct over the columns that a report needs keeps one of each.  Copies
    collapse before the shuffle where they lie in one task.
    """
    wanted = [c for c in (columns if columns is not None else lines.columns) if c not in LINE_KEY]
    return lines.select(*LINE_KEY, *wanted).distinct()


# Neighbouring lines whose repeats share one row of the look-up table.
_BLOCK_LINES = 1024


def _repeated_numbers(lines: DataFrame) -> DataFrame:
    """Per delivery and block of lines: the line numbers that occur more than once."""
    repeated = lines.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return repeated.groupBy("delivery_id", F.floor(F.col("line_no") / _BLOCK_LINES).alias("block")).agg(F.collect_list("line_no").alias("repeats"))


def whole_lines(lines: DataFrame, columns: list[str], max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``distinct_lines`` for many columns: only lines that came more than once are shuffled with their values.

    Their numbers are found from the identities alone and broadcast up to
    ``max_bytes``; where more lines than that repeat, all are shuffled.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    repeated = _repeated_numbers(lines).checkpoint()
    if text_bytes(repeated) > max_bytes:
        return distinct_lines(lines, columns)
    wanted = lines.select(*LINE_KEY, *[c for c in columns if c not in LINE_KEY])
    known = F.broadcast(repeated.select(F.col("delivery_id").alias("_delivery"), F.col("block").alias("_block"), "repeats"))
    same_block = (F.col("delivery_id") == F.col("_delivery")) & (F.floor(F.col("line_no") / _BLOCK_LINES) == F.col("_block"))
    found = wanted.join(known, same_block, "left")
    # Without a whole identity a line has no number to look up.
    once = F.col("delivery_id").isNotNull() & F.col("line_no").isNotNull() & ~F.coalesce(F.array_contains("repeats", F.col("line_no")), F.lit(False))
    return found.where(once).select(*wanted.columns).unionByName(found.where(~once).select(*wanted.columns).distinct())


def typed_column(name: str, source: Column | None = None) -> Column:
    """Typed expression of a norm column: trimmed text, exact amount or date."""
    raw = F.col(name) if source is None else source
    if name in TEXT_COLUMNS:
        return trim_ws(raw).alias(name)
    if name in AMOUNT_COLUMNS:
        return parse_amount(raw).alias(name)
    if name in DATE_COLUMNS:
        return parse_date(raw).alias(name)
    return raw.alias(name)


def null_typed_column(name: str) -> Column:
    """Typed value of a norm column that the source does not have."""
    if name in AMOUNT_COLUMNS:
        return F.lit(None).cast("decimal(20,6)").alias(name)
    if name in DATE_COLUMNS:
        return F.lit(None).cast("date").alias(name)
    return F.lit(None).cast("string").alias(name)


def type_lines(raw: DataFrame) -> DataFrame:
    """Type every norm column present; other columns pass through unchanged and keep their place."""
    # Trimmed by a projection of its own: amounts and dates read their text several times.
    trimmed = raw.select(*[trim_ws(c).alias(c) if c in NORM_COLUMNS else F.col(c) for c in raw.columns])
    typed = {c: amount_of(F.col(c)).alias(c) for c in AMOUNT_COLUMNS} | {c: date_of(F.col(c)).alias(c) for c in DATE_COLUMNS}
    return trimmed.select(*[typed.get(c, F.col(c)) for c in raw.columns])


def typed_lines(lines: DataFrame, keep_path: bool = True) -> DataFrame:
    """Distinct lines with trimmed text, exact decimal amounts and real dates."""
    extra = ["path"] if keep_path else []
    return type_lines(whole_lines(lines, extra + NORM_COLUMNS))
