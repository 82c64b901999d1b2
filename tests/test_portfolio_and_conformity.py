"""Ratios, briefs, norm conformity, extra columns and batch summaries against plain versions over made-up ledgers."""

import os
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerlake.operators import column_types, portfolio
from ledgerlake.plans import jobs
from ledgerlake.plans.file_reports import run_extra_columns_job
from ledgerlake.schema import NORM_COLUMNS

LINES = "delivery_id long, path string, line_no long, " + ", ".join(f"{c} string" for c in NORM_COLUMNS)
CENT = Decimal("0.01")


def _lines(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in ["delivery_id", "path", "line_no", *NORM_COLUMNS]) for r in rows], LINES)


def _ledgers(spark):
    """Six deliveries, of which the first is sent again: rows, upload log and labels."""
    rng = random.Random(7)
    accounts = ["701000", "6", "70", "7410", "641", "607", " 62 ", "411000", "401", None, "63", "715"]
    rows = [{"delivery_id": d, "path": "p1" if d == 6 else f"p{d}", "line_no": n, "JournalCode": rng.choice(["VTE", None]), "EcritureNum": str(n // 3),
             "EcritureDate": rng.choice(["20230105", "20230911", "bad"]), "CompteNum": rng.choice(accounts), "EcritureLet": rng.choice(["", "AA"]),
             "Debit": rng.choice(["0", "10,25", "3,005", "x"]), "Credit": rng.choice(["0", "40,5", "7"])} for d in range(1, 7) for n in range(2, 60)]
    log = spark.createDataFrame([(d, "p1" if d == 6 else f"p{d}", d) for d in range(1, 8)], "delivery_id long, path string, day int").select(
        "delivery_id", "path", F.timestamp_seconds(F.col("day") * 86400).alias("uploaded_at"))
    labels = {1: ("A", "2023"), 2: ("A", "2022"), 3: ("A", "12/2023"), 4: ("B", "06/2023"), 5: (None, "2023"), 6: ("A", "2023"), 7: ("C", "2023")}
    return rows, log, labels, spark.createDataFrame([(d, *v) for d, v in labels.items()], "delivery_id long, Entite string, Exercice string")


def _amount(text):
    return Decimal(0) if text == "x" else Decimal(text.replace(",", "."))


def _plain_ratios(rows, labels):
    found = {}
    for r in rows:
        account = (r["CompteNum"] or "").strip()
        if r["delivery_id"] != 1 and account[:1] in ("6", "7"):
            found.setdefault(labels[r["delivery_id"]], []).append((account, _amount(r["Credit"]) - _amount(r["Debit"])))

    def total(booked, *roots):
        return sum((v for a, v in booked if a.startswith(roots)), Decimal(0))

    return {key: (total(b, "70"), total(b, "70", "71", "72", "60", "61", "62"), total(b, "70", "71", "72", "74", "60", "61", "62", "63", "64"),
                  total(b, "6", "7"), -total(b, "64")) for key, b in found.items()}


def test_ratios_count_a_ledger_sent_twice_once(spark):
    rows, log, labels, frame = _ledgers(spark)
    found = {(r.Entite, r.Exercice): tuple(r)[2:] for r in portfolio.portfolio_ratios(_lines(spark, rows + rows[:9]), log, frame).collect()}
    expected = _plain_ratios(rows, labels)
    assert found.keys() == expected.keys()
    for key, (revenue, added, surplus, result, payroll) in expected.items():
        assert found[key][:4] == tuple(v.quantize(CENT, ROUND_HALF_UP) for v in (revenue, added, surplus, result))
        shares = [(added, revenue), (surplus, revenue), (result, revenue), (payroll, added)]
        assert all(f is None if whole <= 0 else abs(f - float(part / whole)) < 1e-9 for f, (part, whole) in zip(found[key][4:], shares))


def test_brief_takes_the_latest_period_and_the_year_before(spark):
    rows, log, labels, frame = _ledgers(spark)
    found = {r.Entite: r for r in portfolio.meeting_brief(_lines(spark, rows), log, frame).collect()}
    ratios = _plain_ratios(rows, labels)
    assert {e: r.Exercice for e, r in found.items()} == {"A": "2023", "B": "06/2023"}
    assert found["A"].revenue_before == ratios["A", "2022"][0].quantize(CENT, ROUND_HALF_UP) and found["B"].revenue_before is None
    own = [r for r in rows if r["delivery_id"] == 6]
    overdue = sum(_amount(r["Debit"]) - _amount(r["Credit"]) for r in own
                  if r["CompteNum"] == "411000" and not r["EcritureLet"] and r["EcritureDate"] in ("20230105", "20230911"))
    entries = {}
    for r in own:
        key = r["JournalCode"], r["EcritureNum"]
        entries[key] = entries.get(key, 0) + _amount(r["Debit"]) - _amount(r["Credit"])
    assert found["A"].overdue_customers == overdue and found["A"].unbalanced == sum(v != 0 for v in entries.values())
    assert found["A"].lost_values == sum((r["Debit"] == "x") + (r["EcritureDate"] == "bad") for r in own)
    assert "Un an plus tôt" in found["A"].note and "Un an plus tôt" not in found["B"].note


def test_extra_columns_get_one_type_over_all_files(spark):
    values = {"day": ["20240101", " 20231231 "], "count": ["1", "-20240101"], "mixed": ["12", "3,5", None], "code": ["0123", "5"], "small": ["0,5", "1e2", "0"],
              "long": ["99999999999999999999", "1"], "text": ["a", "1"], "none": [" ", None], "Day": ["1"], "": ["7"]}
    rows = [(n, {name: texts[n] for name, texts in values.items() if n < len(texts)}) for n in range(3)]
    stacked = spark.createDataFrame(rows, "delivery_id long, extra map<string,string>")
    types = column_types.extra_column_types(stacked)
    found = {r.column_name: (r.files, r.filled, r.common_type) for r in types.collect()}
    assert found == {"day": (2, 2, "date"), "count": (2, 2, "bigint"), "mixed": (3, 2, "decimal"), "code": (2, 2, "string"), "small": (3, 3, "decimal"),
                     "long": (2, 2, "string"), "text": (2, 2, "string"), "none": (2, 0, None), "Day": (1, 1, "bigint"), "": (1, 1, "bigint")}
    typed = column_types.with_typed_columns(stacked, types)
    kinds = dict(typed.dtypes)
    assert (kinds["Day"], kinds["day_2"], kinds["mixed"], kinds["colonne"]) == ("bigint", "date", "decimal(20,6)", "bigint")
    assert {r.mixed for r in typed.collect()} == {Decimal(12), Decimal("3.5"), None}


def _file(number, extra, lines):
    """A made-up ledger file with columns of its own."""
    header = "\t".join([*NORM_COLUMNS, *extra])
    body = ["\t".join([*(row.get(c, "") for c in NORM_COLUMNS), *(row.get(c, "") for c in extra)]) for row in lines]
    content = "\n".join([header, *body]).encode()
    return number, f"b/{number}.txt", len(content), content


def test_batch_summary_and_extra_columns_of_files(spark, scratch):
    files = spark.createDataFrame([
        _file(1, ["Site"], [{"CompteNum": "701", "EcritureDate": "20230105", "Credit": "10,5", "Site": "3"}, {"CompteNum": "601", "EcritureDate": "20230305", "Debit": "4", "Site": "4,5"}]),
        _file(2, ["Solde"], [{"CompteNum": "411", "Debit": "2", "Solde": "2"}]), _file(3, [], [])], "delivery_id long, path string, length long, content binary")
    log = spark.createDataFrame([(1, "lot", 1, "exercice", "N"), (2, "lot", 0, "exercice", "M"), (3, "empty", 0, "entite", "E")],
                                "delivery_id long, batch_id string, position int, label_mode string, label string").withColumn("path", F.concat(F.lit("b/"), "delivery_id", F.lit(".txt")))
    found = {r.batch_id: r for r in jobs.batch_run_summary_of(files, log, scratch).collect()}
    lot, empty = found["lot"], found["empty"]
    # 18 norm columns, Site, ten derived ones (a file brings Solde itself) and the label.
    assert (lot.lignes, lot.colonnes, lot.colonnes_ajoutees, lot.periode, lot.ecart_equilibre) == (3, 30, 11, "2023-01 → 2023-03", Decimal("-4.50"))
    digests = {r.delivery_id: r.d for r in files.select("delivery_id", F.substring(F.sha2("content", 256), 1, 16).alias("d")).collect()}
    assert lot.empreintes == [digests[2], digests[1]]
    assert [tuple(r) for r in lot.resultats] == [(None, "N", Decimal("10.50"), Decimal("4.00"), Decimal("6.50"))]
    assert (empty.lignes, empty.colonnes, empty.colonnes_ajoutees, empty.periode, empty.ecart_equilibre, empty.resultats) == (0, 29, 11, "— → —", 0, [])
    paths = run_extra_columns_job(files, os.path.join(scratch, "extra"))
    lines = spark.read.parquet(paths["lines"])
    assert dict(lines.dtypes)["Site"] == "decimal(20,6)" and sorted(r.Site for r in lines.where("Site is not null").collect()) == [3, Decimal("4.5")]
