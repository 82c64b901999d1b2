from collections import defaultdict
from datetime import date
from decimal import Decimal

from ledgerlake.operators import review
from ledgerlake.plans import line_reports
from ledgerlake.schema import NORM_COLUMNS

COLUMNS = ["delivery_id", "line_no", "path", *NORM_COLUMNS]
SCHEMA = "delivery_id long, line_no long, path string, " + ", ".join(f"{c} string" for c in NORM_COLUMNS)


def ledger(spark, rows):
    """Lines from (delivery_id, line_no, values) with every other column null."""
    return spark.createDataFrame([tuple({"delivery_id": d, "line_no": n, "path": f"p{d}", **v}.get(c) for c in COLUMNS) for d, n, v in rows], SCHEMA)


def labels(spark, rows):
    return spark.createDataFrame(rows, "delivery_id long, Entite string, Exercice string")


def amount(account, debit="0", credit="0", **more):
    return {"CompteNum": account, "Debit": debit, "Credit": credit, **more}


def test_vat_rates_and_flags(spark):
    lines = ledger(spark, [
        (1, 2, amount("701", credit="1000")), (1, 3, amount(" 44571", credit="200")), (1, 3, amount(" 44571", credit="200")),
        (1, 4, amount("607", debit="100")), (1, 5, amount("44566", debit="15")),
        (2, 2, amount("701", debit="5")), (3, 2, amount("512", debit="5")), (4, 2, amount("4457", credit="7"))])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in review.vat_consistency(lines, labels(spark, [(1, "A", "2024"), (2, "B", "2024"), (3, "C", "2024")])).collect()}
    assert got == {
        ("A", "2024"): (1000, 200, 0.2, False, 100, 15, 0.15, True),
        ("B", "2024"): (-5, 0, None, None, 0, 0, None, None),
        (None, None): (0, 7, None, None, 0, 0, None, None)}


def test_vat_rate_at_the_tolerance_is_not_flagged(spark):
    lines = ledger(spark, [(1, 2, amount("70", credit="100")), (1, 3, amount("4457", credit="21")),
                           (2, 2, amount("70", credit="100")), (2, 3, amount("4457", credit="21,01"))])
    rows = review.vat_consistency(lines, labels(spark, [(1, "A", "x"), (2, "B", "x")])).collect()
    assert {r.Entite: r.collected_flag for r in rows} == {"A": False, "B": True}


def test_open_items_by_age(spark):
    def item(day, debit, **more):
        return amount("411000", debit, EcritureDate=day, **more)
    lines = ledger(spark, [
        (1, 2, item("20241231", "1")), (1, 3, item("20241201", "2")), (1, 4, item("20241130", "4")), (1, 5, item("20241002", "8")),
        (1, 6, item("20240101", "16")), (1, 7, item("20250101", "32")), (1, 8, item(None, "64")), (1, 9, item("20241231", "99", EcritureLet="AA")),
        (1, 10, item("20241231", "1,5", CompAuxNum=" ", EcritureLet=" ")), (2, 2, amount("401", credit="3", CompAuxNum="S1", EcritureDate="20240630")),
        (3, 2, amount("401", credit="3", EcritureDate="20240630")), (3, 3, amount("421", credit="3"))])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in review.lettering_aging(lines, labels(spark, [(1, "A", "2024"), (2, "A", "06/2024"), (3, "A", "13/2024")])).collect()}
    assert got == {
        (1, "411000", None): (date(2024, 12, 31), 8, Decimal("128.5"), Decimal("4.5"), 4, 8, 16, 96),
        (2, "401", "S1"): (date(2024, 6, 30), 1, -3, -3, 0, 0, 0, 0),
        (3, "401", None): (None, 1, -3, 0, 0, 0, 0, -3)}


def test_year_over_year_uses_the_last_upload_of_a_path(spark):
    log = spark.createDataFrame([(1, "a", 1), (2, "a", 2), (3, "b", 1), (4, "c", 1), (5, "d", 1), (6, "a", 3)],
                                "delivery_id long, path string, uploaded_at long")
    lines = ledger(spark, [(1, 2, amount("601", "999")), (2, 2, amount("601", "50")), (2, 3, amount("70", credit="5")), (3, 2, amount("6012", "75")),
                           (3, 3, amount("512", "1")), (4, 2, amount("601", "1")), (5, 2, amount("601", "1"))])
    named = labels(spark, [(1, None, "2023"), (2, None, "2023"), (3, None, "2024"), (4, "B", "2024"), (5, "B", "06/2025"), (6, None, "2023")])
    got = {tuple(r) for r in review.year_over_year(lines, log, named).collect()}
    assert got == {(None, "2024", "601", 75, 50, 25, 50.0), (None, "2024", "???", 0, -5, 5, 100.0), (None, "2024", "512", 1, 0, 1, None)}


def test_missing_entry_numbers(spark):
    entries = [("BQ1", "BQ1000012"), ("BQ1", "BQ1000015"), ("BQ1", "BQ1"), ("VE", "13"), ("VE", "0013"), ("VE", "17"), ("7", "71"), ("7", "73"),
               ("", "5"), (None, "7"), ("VE", "x"), ("VE", None), ("VE", "9" * 19), ("OD", "14")]
    lines = ledger(spark, [(1, n, {"JournalCode": j, "EcritureNum": e}) for n, (j, e) in enumerate(entries * 2)])
    assert {tuple(r) for r in review.journal_gaps(lines).collect()} == {
        (1, "BQ1", "BQ1", 13, 14, 2, 2), (1, "VE", "", 14, 16, 3, 2), (1, "7", "", 72, 72, 1, 0), (1, None, "", 6, 6, 1, 0)}


def test_gaps_of_the_delivered_lines(spark, small):
    from ledgerlake.sources.tables import fec_lines

    rows = review.journal_gaps(fec_lines(spark, small)).collect()
    assert all(0 <= r.used_elsewhere <= r.missing == r.last_missing - r.first_missing + 1 for r in rows)


def test_redelivery_changes(spark):
    log = spark.createDataFrame([(1, "a", 5), (2, "a", 6), (3, "a", 6), (4, "b", 1), (5, "a", 9)], "delivery_id long, path string, uploaded_at long")
    text = [{"EcritureLib": t} for t in ("x", "y", None, "z")]
    lines = ledger(spark, [(1, 2, text[0]), (1, 3, text[0]), (1, 4, text[2]), (1, 4, text[2]), (2, 2, text[2]), (2, 3, text[0]), (2, 4, text[1]),
                           (3, 9, text[1]), (3, 10, text[2]), (3, 11, text[0]), (4, 2, text[3])])
    pairs = review.successive_deliveries(log, lines)
    changes = review.line_changes(lines, pairs)
    assert {tuple(r) for r in review.change_counts(changes, pairs).collect()} == {(2, 1, "a", 2, 1, 1), (3, 2, "a", 3, 0, 0)}
    assert {(r.delivery_id, r.EcritureLib, r.added, r.removed) for r in changes.where("added + removed > 0").collect()} == {(2, "x", 0, 1), (2, "y", 1, 0)}


def test_reviews_run_over_the_tables(spark, small):
    aging = line_reports.lettering_aging(spark, small).collect()
    bands = defaultdict(Decimal)
    for r in aging:
        bands[r.delivery_id, r.CompteNum, r.CompAuxNum] += r.days_0_30 + r.days_31_60 + r.days_61_90 + r.days_over_90 + r.no_age
    assert aging and all(bands[r.delivery_id, r.CompteNum, r.CompAuxNum] == r.balance for r in aging)
    assert line_reports.vat_consistency(spark, small).count() > 0
    assert line_reports.year_over_year_review(spark, small).count() >= 0
