from pyspark.sql import functions as F

from ledgerlake.functions.names import file_name, file_stem, is_siren, period_label, siren_from_stem, year_label


def _rows(spark, paths, *exprs):
    df = spark.createDataFrame([(i, p, i) for i, p in enumerate(paths)], "i int, path string, position int")
    return [tuple(r) for r in df.orderBy("i").select(*exprs).collect()]


def test_stem_rules(spark):
    paths = ["depot/a/fec_2022.txt", "x/.hidden", "y/a.b.c", "noext", "z/a."]
    got = _rows(spark, paths, file_name("path"), file_stem("path"))
    assert got == [("fec_2022.txt", "fec_2022"), (".hidden", ".hidden"), ("a.b.c", "a.b"), ("noext", "noext"), ("a.", "a")]


def test_period_from_closing_date(spark):
    paths = ["d/123456789FEC20251231.txt", "d/123456789FEC20250630.txt", "d/123456789FEC20251350.txt",
             "d/123456789FEC20241231 (2).txt", "d/x19891231.txt", "d/x20250231.txt", "d/FEC20251231 .txt"]
    got = [r[0] for r in _rows(spark, paths, period_label(file_stem("path")))]
    assert got == ["2025", "06/2025", None, None, None, "02/2025", "2025"]


def test_siren_and_declared_form(spark):
    paths = ["d/012345678FEC20251231.txt", "d/12345678FEC.txt", "d/1234567890.txt"]
    got = [r[0] for r in _rows(spark, paths, siren_from_stem(file_stem("path")))]
    assert got == ["012345678", None, "123456789"]
    df = spark.createDataFrame([("123456789",), ("12345678",), ("12345678a",), (None,), ("123456789\n",)], "s string")
    assert [r[0] for r in df.select(is_siren("s")).collect()] == [True, False, False, False, False]


def test_year_label_with_fallback(spark):
    paths = ["d/fec_2022.txt", "d/FEC-2023-clientX.csv", "d/ALPHA_2024_export.txt", "d/export_1999.csv",
             "d/dossier_clientX.txt", "d/123456789FEC20251231.txt"]
    got = [r[0] for r in _rows(spark, paths, year_label(file_stem("path"), F.col("position")))]
    assert got == ["2022", "2023", "2024", "1999", "FEC_5", "FEC_6"]
