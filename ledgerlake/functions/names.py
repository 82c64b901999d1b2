"""Labels derived from delivered file names.

File names often carry the company number (9 digits at the start) and the
closing date of the fiscal year (8 digits at the end), e.g.
``123456789FEC20251231.txt``.  These expressions read them without any
Python code on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import WHITESPACE_CLASS, col_of


def file_name(path: Column | str) -> Column:
    """The path after its last '/'."""
    return F.regexp_extract(col_of(path), r"[^/]*\z", 0)


def file_stem(path: Column | str) -> Column:
    """File name without its last '.' and what follows, unless that '.' starts the name."""
    return F.regexp_replace(file_name(path), r"(?s)^(.+)\.[^.]*\z", "$1")


def period_label(stem: Column | str) -> Column:
    """'YYYY' or 'MM/YYYY' from a closing date YYYYMMDD ending the stem, else null.

    The year must lie in 1990-2099, the month in 01-12 and the day in 01-31;
    there is no calendar check.  A closing date of 31 December labels the whole
    year; any other closing date labels the period by month and year.
    """
    pattern = r"((?:199|20[0-9])[0-9])(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])" + WHITESPACE_CLASS + r"*\z"
    s = col_of(stem)
    year = F.regexp_extract(s, pattern, 1)
    month = F.regexp_extract(s, pattern, 2)
    day = F.regexp_extract(s, pattern, 3)
    return (
        F.when(year == "", F.lit(None).cast("string"))
        .when((month == "12") & (day == "31"), year)
        .otherwise(F.concat(month, F.lit("/"), year))
    )


def siren_from_stem(stem: Column | str) -> Column:
    """The first 9 characters of the stem when they are all ASCII digits, else null."""
    return F.nullif(F.regexp_extract(col_of(stem), r"^([0-9]{9})", 1), F.lit(""))


def is_siren(c: Column | str) -> Column:
    """True when the value is exactly 9 ASCII digits; false for null."""
    return F.coalesce(col_of(c).rlike(r"^[0-9]{9}\z"), F.lit(False))


def year_label(stem: Column | str, position: Column | str) -> Column:
    """Leftmost year 1900-2099 not touching other digits, else 'FEC_<position + 1>'."""
    found = F.regexp_extract(col_of(stem), r"(?<![0-9])((?:19|20)[0-9]{2})(?![0-9])", 1)
    fallback = F.concat(F.lit("FEC_"), (col_of(position) + F.lit(1)).cast("string"))
    return F.when(found != "", found).otherwise(fallback)
