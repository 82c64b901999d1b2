from ledgerlake.operators.ordinal import row_numbers, sheet_names, tranches


def _skewed(spark):
    # One key holds most rows, as a hot delivery would.
    rows = [(1 if i % 3 else i, i) for i in range(3000)]
    return spark.createDataFrame(rows, "delivery_id long, line_no long").repartition(13)


def test_row_numbers_follow_the_order_exactly(spark):
    df = _skewed(spark)
    got = {(r.delivery_id, r.line_no): r.k for r in row_numbers(df, ["delivery_id", "line_no"], "k").collect()}
    want = {key: i + 1 for i, key in enumerate(sorted(got))}
    assert got == want


def test_tranches_of_fixed_size(spark):
    df = _skewed(spark)
    got = tranches(df, ["delivery_id", "line_no"], size=700).groupBy("tranche").count().collect()
    sizes = {r.tranche: r["count"] for r in got}
    assert sizes == {"Tranche_1": 700, "Tranche_2": 700, "Tranche_3": 700, "Tranche_4": 700, "Tranche_5": 200}


def test_sheet_names_small_limits(spark):
    rows = [("2024" if i < 50 else ("06/2025" if i < 70 else None), i) for i in range(80)]
    df = spark.createDataFrame(rows, "Exercice string, line_no long")
    got = {r.line_no: r.sheet_name for r in sheet_names(df, "Exercice", ["line_no"], limit=30, slice_rows=20).collect()}
    assert {got[i] for i in range(0, 20)} == {"Exercice_2024_1"}
    assert {got[i] for i in range(20, 40)} == {"Exercice_2024_2"}
    assert {got[i] for i in range(40, 50)} == {"Exercice_2024_3"}
    assert {got[i] for i in range(50, 70)} == {"Exercice_06/2025"}
    assert {got[i] for i in range(70, 80)} == {"Exercice_null"}
    whole = sheet_names(df, "Exercice", ["line_no"], limit=100, slice_rows=20)
    assert {r.sheet_name for r in whole.collect()} == {"FEC_enrichi"}
    assert whole.count() == 80
