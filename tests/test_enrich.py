import datetime
from decimal import Decimal

from ledgerlake.operators.enrich import account_columns, balance_columns, calendar_columns, enrich


def test_account_edge_cases(spark):
    accounts = ["411000", "  607 ", "41", "4", "", "   ", None, "901000", "012", "AB12", "8x"]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(accounts)], "i int, CompteNum string")
    cols = account_columns("CompteNum")
    got = [tuple(r) for r in df.orderBy("i").select(*[v.alias(k) for k, v in cols.items()]).collect()]
    assert got == [
        ("4", "4 - Tiers", "41", "411"),
        ("6", "6 - Charges", "60", "607"),
        ("4", "4 - Tiers", "41", "???"),
        ("4", "4 - Tiers", "??", "???"),
        ("?", "? - Inconnu", "??", "???"),
        ("?", "? - Inconnu", "??", "???"),
        ("?", "? - Inconnu", "??", "???"),
        ("?", "? - Inconnu", "90", "901"),
        ("?", "? - Inconnu", "01", "012"),
        ("?", "? - Inconnu", "AB", "AB1"),
        ("8", "8 - Spéciaux", "8x", "???"),
    ]


def test_calendar_and_null_date(spark):
    df = spark.createDataFrame([(1, datetime.date(2024, 8, 3)), (2, None)], "i int, EcritureDate date")
    cols = calendar_columns("EcritureDate")
    got = [tuple(r) for r in df.orderBy("i").select(*[v.alias(k) for k, v in cols.items()]).collect()]
    assert got == [(2024, "T3", "08-Août"), (None, None, "??-Inconnu")]


def test_balances_and_side(spark):
    df = spark.createDataFrame(
        [(1, Decimal("10.005"), Decimal("0")), (2, Decimal("0"), Decimal("3.1")), (3, Decimal("2"), Decimal("2"))],
        "i int, Debit decimal(20,6), Credit decimal(20,6)",
    )
    cols = balance_columns()
    got = [tuple(r) for r in df.orderBy("i").select(*[v.alias(k) for k, v in cols.items()]).collect()]
    assert got == [(Decimal("10.01"), Decimal("-10.01"), "D"), (Decimal("-3.10"), Decimal("3.10"), "C"),
                   (Decimal("0.00"), Decimal("0.00"), "=")]


def test_enrich_orders_columns_and_keeps_unknown_ones_last(spark):
    df = spark.createDataFrame([(1, 2, "x", "411", datetime.date(2024, 1, 2), Decimal("1"), Decimal("0"))],
                               "delivery_id long, line_no long, extra string, CompteNum string, EcritureDate date, "
                               "Debit decimal(20,6), Credit decimal(20,6)")
    out = enrich(df, exercice="2024")
    assert out.columns[:4] == ["delivery_id", "line_no", "Entite", "Exercice"]
    assert out.columns[-1] == "extra"
    row = out.first()
    assert (row.Exercice, row.Entite, row.Racine, row.Sens) == ("2024", None, "4", "D")


def test_distinct_lines_keeps_one_row_of_each_line(spark):
    from ledgerlake.operators.lines import distinct_lines

    # A hot line copied many times, a few ordinary copies and unique lines.
    rows = [(1, 1, "hot")] * 500 + [(2, i, f"v{i}") for i in range(200)] + [(2, 5, "v5"), (3, 1, None), (3, 1, None)]
    df = spark.createDataFrame(rows, "delivery_id long, line_no long, v string").repartition(7)
    assert sorted(map(tuple, distinct_lines(df, ["v"]).collect()), key=repr) == sorted(set(rows), key=repr)


def test_whole_lines_keeps_one_row_of_each_line(spark):
    from ledgerlake.operators.lines import whole_lines

    # Made-up lines: one came 50 times, one twice, some lack a part of their identity.
    rows = [(1, 1, "hot")] * 50 + [(2, i, f"v{i}") for i in range(3000)] + [(2, 2500, "v2500"), (3, None, "a"), (3, None, "a"), (None, 1, None)]
    lines = spark.createDataFrame(rows, "delivery_id long, line_no long, v string").repartition(7)
    for max_bytes in (0, 1 << 20):
        assert sorted(map(tuple, whole_lines(lines, ["v"], max_bytes).collect()), key=repr) == sorted(set(rows), key=repr)
