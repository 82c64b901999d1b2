"""Display formats for profit-and-loss cards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import col_of

MINUS_SIGN = "−"
HEADING_JOIN = " — "


def euro_text(amount: Column | str) -> Column:
    """Signed euro text: '+1.23 M€' from a million, '−12 345 €' from a thousand, else '+12.50 €'."""
    x = col_of(amount).cast("decimal(38,6)")
    a = F.abs(x)
    sign = F.when(x >= 0, F.lit("+")).otherwise(F.lit(MINUS_SIGN))
    millions = F.concat(F.format_number(F.round(a / F.lit(1_000_000), 2), 2), F.lit(" M€"))
    whole = F.concat(F.replace(F.format_number(F.bround(a, 0), 0), F.lit(","), F.lit(" ")), F.lit(" €"))
    small = F.concat(F.format_number(F.round(a, 2), 2), F.lit(" €"))
    body = (
        F.when(a >= 1_000_000, F.replace(millions, F.lit(","), F.lit("")))
        .when(a >= 1_000, whole)
        .otherwise(small)
    )
    return F.when(x.isNotNull(), F.concat(sign, body))


def card_heading(entite: Column | str, exercice: Column | str) -> Column:
    """'Entite — Exercice X', either part alone, or 'Global' when both are missing."""
    e = F.nullif(col_of(entite), F.lit(""))
    p = F.nullif(col_of(exercice), F.lit(""))
    joined = F.concat_ws(HEADING_JOIN, e, F.concat(F.lit("Exercice "), p))
    return F.when(e.isNull() & p.isNull(), F.lit("Global")).otherwise(joined)


def month_span(first: Column | str, last: Column | str) -> Column:
    """'YYYY-MM → YYYY-MM' from two dates; a missing date shows as a dash."""
    return F.concat_ws(" → ", *[F.coalesce(F.date_format(col_of(day), "yyyy-MM"), F.lit("—")) for day in (first, last)])


def short_decimal(value: Column | str) -> Column:
    """A decimal with places as text, without the zeros that end its fraction: 61.630000 is 61.63 and 100.00 is 100."""
    return F.rtrim(F.rtrim(col_of(value).cast("string"), F.lit("0")), F.lit("."))
