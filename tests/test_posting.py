import os
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.operators import posting
from ledgerlake.plans import posting_reports


def test_every_posted_entry_balances(spark, small):
    posted = posting_reports.post_orders_to_ledger(spark, small)
    gaps = posted.groupBy("EcritureNum").agg((F.sum("Debit") - F.sum("Credit")).alias("gap")).where("gap != 0")
    assert gaps.count() == 0
    assert posted.select("EcritureNum").distinct().count() > 0
    check = posting_reports.posting_balance_check(spark, small).collect()
    assert all(r.ecart_equilibre == Decimal("0.00") for r in check)


def test_posting_rules_on_built_orders(spark):
    orders = spark.createDataFrame(
        [(10, 5, 100.0, "2024-03-01"), (50, 5, 10.0, "2024-03-02"), (76, 5, 7.5, "2024-03-03"), (77, 5, 7.5, "2024-03-04"),
         (78, None, 1.0, "2024-03-05"), (79, 5, None, "2024-03-06")],
        "o_orderkey long, o_custkey long, o_totalprice double, o_orderdate string",
    ).withColumn("o_orderdate", F.to_timestamp("o_orderdate"))
    regions = spark.createDataFrame([(5, "EUROPE")], "c_custkey long, r_name string")
    rows = {(r.EcritureNum, r.line): r for r in posting.post_orders(orders, regions).collect()}
    assert set(k for k, _ in rows) == {"10", "50", "76", "77"}
    assert (rows[("10", 1)].CompteNum, rows[("10", 1)].Debit) == ("411000006", Decimal("120.00"))
    assert (rows[("10", 3)].CompteNum, rows[("10", 3)].Credit) == ("445710", Decimal("20.00"))
    assert (rows[("50", 3)].CompteNum, rows[("50", 3)].Credit) == ("401000006", Decimal("12.00"))
    assert (rows[("76", 1)].CompteNum, rows[("77", 1)].CompteNum) == ("512100", "401000006")
    assert rows[("10", 1)].Entite == "EUROPE" and rows[("10", 1)].Exercice == "2024"


def test_raw_text_round_trip_is_exact(spark, small):
    original = posting_reports.post_orders_to_ledger(spark, small).select(
        "EcritureNum", "line", "JournalCode", "EcritureDate", "CompteNum",
        F.col("Debit").cast("decimal(20,6)"), F.col("Credit").cast("decimal(20,6)"))
    back = posting_reports.posted_ledger_roundtrip(spark, small)
    assert back.count() == original.count()
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_raw_files_are_latin1_tab_separated_with_header(spark, small, scratch):
    raw = posting.raw_text_fields(posting_reports.post_orders_to_ledger(spark, small))
    out = os.path.join(scratch, "raw")
    posting.write_raw_files(raw, out)
    files = [os.path.join(d, f) for d, _, fs in os.walk(out) for f in fs if f.endswith(".csv")]
    assert files
    first = open(files[0], "rb").read().decode("latin-1").split("\n")[0]
    assert first.split("\t")[0] == "JournalCode" and len(first.split("\t")) == 18
