from datetime import date
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from ledgerlake.functions.display import month_span
from ledgerlake.operators.pnl import pnl_of_ledger, pnl_where_enriched
from ledgerlake.operators.stack import stack, stack_labelled
from ledgerlake.plans import posting_reports


def test_stack_aligns_columns_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "id long, CompteNum string")
    b = spark.createDataFrame([("y", 2.5)], "CompteNum string, extra double")
    out = stack([a, b])
    assert out.columns == ["id", "CompteNum", "extra"]
    assert sorted((tuple(r) for r in out.collect()), key=repr) == sorted([(1, "x", None), (None, "y", 2.5)], key=repr)
    with pytest.raises(ValueError):
        stack([])


def test_labelled_stack_overwrites_the_label(spark):
    a = spark.createDataFrame([("old", 1)], "Entite string, v long")
    b = spark.createDataFrame([(2,)], "v long")
    out = stack_labelled({"A": a, "B": b})
    assert sorted((r.Entite, r.v) for r in out.collect()) == [("A", 1), ("B", 2)]


def test_text_and_date_stack_into_dates(spark):
    a = spark.createDataFrame([("20240131", "1,5")], "EcritureDate string, Debit string")
    b = spark.createDataFrame([(date(2024, 2, 1), Decimal("2"))], "EcritureDate date, Debit decimal(20,6)")
    assert sorted(map(tuple, stack([a, b]).collect())) == [(date(2024, 1, 31), Decimal("1.5")), (date(2024, 2, 1), Decimal("2"))]


def test_profit_and_loss_of_an_enriched_ledger(spark):
    rows = [("A", "2024", "7", Decimal("0"), Decimal("100")), ("A", "2024", "6", Decimal("30"), Decimal("0")),
            (None, "2024", "7", Decimal("0"), Decimal("5")), ("B", "2025", "4", Decimal("9"), Decimal("0"))]
    df = spark.createDataFrame(rows, "Entite string, Exercice string, Racine string, Debit decimal(20,6), Credit decimal(20,6)")
    assert {tuple(r) for r in pnl_of_ledger(df).collect()} == {
        (None, "2024", Decimal("5.00"), Decimal("0.00"), Decimal("5.00")), ("A", "2024", Decimal("100.00"), Decimal("30.00"), Decimal("70.00"))}


def test_delivered_and_posted_ledgers_stack_without_loss(spark, small):
    stacked = posting_reports.stack_enriched_ledgers(spark, small)
    posted = posting_reports.post_orders_to_ledger(spark, small)
    back = stacked.where("line is not null")
    columns = ["EcritureNum", "line", "Entite", "Exercice", "JournalCode", "EcritureDate", "CompteNum", "Debit", "Credit"]
    assert back.select(*columns).exceptAll(posted.select(*columns)).count() == 0 and back.count() == posted.count()
    assert back.where("Racine <> left(CompteNum, 1) or Solde <> Debit - Credit or Annee <> year(EcritureDate) or delivery_id is not null").count() == 0
    delivered = stacked.where("line is null")
    assert delivered.count() > 0 and delivered.where("delivery_id is null or line_no is null").count() == 0
    assert dict(stacked.dtypes)["Debit"] == "decimal(22,6)"


def test_profit_and_loss_of_a_ledger_without_account_class_is_empty(spark):
    ledger = spark.createDataFrame([("A", "2024", "7", 0.0, 2.0)], "Entite string, Exercice string, Racine string, Debit double, Credit double")
    assert pnl_where_enriched(ledger).count() == 1
    none = pnl_where_enriched(ledger.drop("Racine"))
    assert none.count() == 0 and none.columns == pnl_where_enriched(ledger).columns


def test_span_of_months(spark):
    days = spark.createDataFrame([(date(2024, 1, 31), date(2024, 12, 1)), (None, None)], "a date, b date")
    assert [r[0] for r in days.select(month_span(F.col("a"), "b")).collect()] == ["2024-01 → 2024-12", "— → —"]
