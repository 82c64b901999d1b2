"""Common types of columns that the ledger norm does not know.

Delivered files may carry columns of their own, kept as text in the map
``extra`` of the stacked lines.  One pass over these values finds, per column
name, the narrowest type that fits every filled value in every file, so that
whole numbers in one file and decimals in another become decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import amount_text, is_blank, is_readable_amount, parse_amount, parse_date, trim_ws

# A number with a needless leading zero is a code, such as a postcode.
_CODE_PATTERN = r"^[+-]?0[0-9]"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _fitting(value: Column) -> dict[str, Column]:
    """Whether a filled value fits each type, narrowest first."""
    number = ~amount_text(value).rlike(_CODE_PATTERN)
    return {
        "date": parse_date(value).isNotNull(),
        "bigint": number & trim_ws(value).rlike(_INTEGER_PATTERN) & trim_ws(value).try_cast("bigint").isNotNull(),
        "decimal": number & is_readable_amount(value),
    }


def extra_column_types(stacked: DataFrame) -> DataFrame:
    """column_name, files, filled, common_type of every name in ``extra``.

    ``stacked`` holds delivery_id and the map ``extra``.  The type is null for
    a column without filled values.
    """
    values = stacked.select("delivery_id", F.explode("extra").alias("column_name", "value"))
    fits = _fitting(F.col("value"))
    filled = ~is_blank("value")
    # Reduced per delivery first: counting files then needs no distinct over lines.
    per_file = values.groupBy("column_name", "delivery_id").agg(
        F.count_if(filled).alias("filled"), *[F.count_if(filled & ~F.coalesce(fit, F.lit(False))).alias(kind) for kind, fit in fits.items()])
    sums = per_file.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("files"), F.sum("filled").alias("filled"), *[F.sum(kind).alias(kind) for kind in fits])
    fitting = F.coalesce(*[F.when(F.col(kind) == 0, F.lit(kind)) for kind in fits], F.lit("string"))
    return sums.select("column_name", "files", "filled", F.when(F.col("filled") > 0, fitting).alias("common_type"))


def typed_value(value: Column, common_type: str | None) -> Column:
    """A text value in its column's common type; blank values become null, text is kept as it is."""
    if common_type == "date":
        return parse_date(value)
    if common_type == "bigint":
        return trim_ws(value).try_cast("bigint")
    if common_type == "decimal":
        return F.when(~is_blank(value), parse_amount(value))
    return value


def column_names(names: list[str], taken: list[str]) -> dict[str, str]:
    """A table column for each delivered name.

    Tables tell columns apart without regard to case, so a name that is taken
    gets a number; an empty name is called ``colonne``.
    """
    used, chosen = {t.lower() for t in taken}, {}
    for name in sorted(names):
        base = name or "colonne"
        free, number = base, 2
        while free.lower() in used:
            free, number = f"{base}_{number}", number + 1
        used.add(free.lower())
        chosen[name] = free
    return chosen


def with_typed_columns(stacked: DataFrame, types: DataFrame) -> DataFrame:
    """``stacked`` with one typed column for each name in ``types`` in place of ``extra``.

    The names of all columns are part of the table's schema, so they are read here: one short row per name.
    """
    kinds = {r["column_name"]: r["common_type"] for r in types.select("column_name", "common_type").collect()}
    known = [c for c in stacked.columns if c != "extra"]
    names = column_names(list(kinds), known)
    return stacked.select(*known, *[typed_value(F.col("extra")[F.lit(name)], kinds[name]).alias(names[name]) for name in names])
