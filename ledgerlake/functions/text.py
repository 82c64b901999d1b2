"""Column expressions that turn raw ledger text into typed values.

All of them are plain Spark SQL expressions: they never raise on bad input
(ANSI mode stays on) and run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.schema import AMOUNT_TYPE

# Characters stripped from both ends of text values: every character that
# Python's str.isspace() accepts (Unicode white space plus the four
# information separators U+001C to U+001F).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Regex character class matching the same white space set.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# A readable amount once the decimal comma became a point: optional sign,
# ASCII digits with at most one point, optional exponent.
_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DATE_PATTERN = r"^[0-9]{8}\z"
_AMOUNT_LIMIT = 10 ** 14


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing white space, including tabs, NBSP and U+3000."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def amount_text(c: Column | str) -> Column:
    """Trimmed amount text with every decimal comma replaced by a point."""
    return F.replace(trim_ws(c), F.lit(","), F.lit("."))


def is_readable_amount(c: Column | str) -> Column:
    """True when the raw amount text reads as a number below 10^14 in magnitude."""
    t = amount_text(c)
    parsed = t.try_cast("decimal(38,20)")
    return (
        t.rlike(_NUMBER_PATTERN)
        & parsed.isNotNull()
        & (F.abs(parsed) < F.lit(_AMOUNT_LIMIT))
    )


def amount_of(text: Column) -> Column:
    """``parse_amount`` of text that is trimmed already."""
    t = F.replace(text, F.lit(","), F.lit("."))
    # Rounded amounts of 10^14 and more do not fit the type.
    parsed = F.round(t.try_cast("decimal(38,20)"), 6).try_cast(AMOUNT_TYPE)
    return F.coalesce(F.when(t.rlike(_NUMBER_PATTERN), parsed), F.lit(0).cast(AMOUNT_TYPE))


def parse_amount(c: Column | str) -> Column:
    """Exact decimal(20,6) amount; unreadable, empty or null text gives 0."""
    return amount_of(trim_ws(c))


def date_of(text: Column) -> Column:
    """``parse_date`` of text that is trimmed already."""
    iso = F.concat(F.substring(text, 1, 4), F.lit("-"), F.substring(text, 5, 2), F.lit("-"), F.substring(text, 7, 2))
    return F.when(text.rlike(_DATE_PATTERN), iso.try_cast("date"))


def parse_date(c: Column | str) -> Column:
    """Date from exactly eight ASCII digits YYYYMMDD naming a real day, else null."""
    return date_of(trim_ws(c))


def is_blank(c: Column | str) -> Column:
    """True when the value is null or only white space."""
    t = trim_ws(c)
    return t.isNull() | (t == F.lit(""))
