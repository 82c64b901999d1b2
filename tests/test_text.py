from decimal import Decimal
import datetime

from pyspark.sql import functions as F

from ledgerlake.functions.text import parse_amount, parse_date, trim_ws


def _one(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_amounts_are_exact_and_never_fail(spark):
    values = ["12,5", "-3,10", "1e3", "12.5", "0,0000001", "1 234,56", "1,234,56", "abc", "-", "NaN", "inf",
              None, "", "  7,25\t", "12345678901234567", "99999999999999", "+4", ".5", "5.", "1E-2", "１２"]
    got = _one(spark, values, parse_amount)
    expected = ["12.5", "-3.1", "1000", "12.5", "0", "0", "0", "0", "0", "0", "0",
                "0", "0", "7.25", "0", "99999999999999", "4", "0.5", "5", "0.01", "0"]
    assert [Decimal(g) for g in got] == [Decimal(e) for e in expected]


def test_amounts_round_half_away_from_zero(spark):
    got = _one(spark, ["0,0000005", "-0,0000005", "1,2345675"], parse_amount)
    assert got == [Decimal("0.000001"), Decimal("-0.000001"), Decimal("1.234568")]


def test_dates_need_eight_digits_of_a_real_day(spark):
    values = ["20250115", "20250230", "2025115", "2025-01-15", "00000000", "31/12/2024", "", None, "20250115x",
              " 20240229 ", "20230229"]
    got = _one(spark, values, parse_date)
    assert got == [datetime.date(2025, 1, 15), None, None, None, None, None, None, None, None,
                   datetime.date(2024, 2, 29), None]


def test_trim_strips_unicode_white_space_only_at_the_ends(spark):
    values = ["  Caisse　", "\tA  B\t", "  ", None, "é "]
    assert _one(spark, values, trim_ws) == ["Caisse", "A  B", "", None, "é"]
