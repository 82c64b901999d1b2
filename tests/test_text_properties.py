"""Typing functions against plain Python definitions over generated text."""

import datetime
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlake.functions.text import WHITESPACE, parse_amount, parse_date, trim_ws

AMOUNT_TEXT = st.text(alphabet="0123456789,.-+eE a\t ", max_size=12)
DATE_TEXT = st.one_of(
    st.dates(min_value=datetime.date(1, 1, 1)).map(lambda d: d.strftime("%Y%m%d").zfill(8)),
    st.text(alphabet="0123456789 -/", min_size=6, max_size=10),
)


def python_amount(text):
    t = (text or "").strip(WHITESPACE).replace(",", ".")
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        try:
            v = Decimal(t)
        except InvalidOperation:
            return Decimal(0)
        if v.copy_abs() < Decimal(10) ** 14:
            return v.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return Decimal(0)


def python_date(text):
    t = (text or "").strip(WHITESPACE)
    if not re.fullmatch(r"[0-9]{8}", t):
        return None
    try:
        return datetime.date(int(t[:4]), int(t[4:6]), int(t[6:]))
    except ValueError:
        return None


def _run(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn("v")).collect()]


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(AMOUNT_TEXT, min_size=50, max_size=200))
def test_amounts_match_python(spark, values):
    assert _run(spark, values, parse_amount) == [python_amount(v) for v in values]


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(DATE_TEXT, min_size=50, max_size=200))
def test_dates_match_python(spark, values):
    assert _run(spark, values, parse_date) == [python_date(v) for v in values]


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet="ab \u00e9\t\u00a0\u3000\u2009\n", max_size=8), min_size=50, max_size=200))
def test_trim_matches_python_strip(spark, values):
    assert _run(spark, values, trim_ws) == [v.strip() for v in values]
