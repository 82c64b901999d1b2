"""Supplier payments that may have been made twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import parse_amount, parse_date, trim_ws
from ledgerlake.operators.lines import distinct_lines

DAYS_APART = 30


def possible_double_payments(lines: DataFrame, days_apart: int = DAYS_APART) -> DataFrame:
    """Payments that follow one of the same amount to the same supplier, in another entry, within ``days_apart`` days.

    A payment is a debit of a supplier account in an entry that also moves a financial account.
    """
    typed = distinct_lines(lines, ["JournalCode", "EcritureNum", "EcritureDate", "CompteNum", "CompAuxNum", "Debit", "Credit"]).select(
        "delivery_id", "line_no", *[F.nullif(trim_ws(c), F.lit("")).alias(c) for c in ("JournalCode", "EcritureNum", "CompteNum", "CompAuxNum")],
        parse_date("EcritureDate").alias("date"), (parse_amount("Debit") - parse_amount("Credit")).cast("decimal(38,6)").alias("amount"))
    entry = F.struct("JournalCode", "EcritureNum")
    financial = typed.where(F.col("CompteNum").startswith("5")).select("delivery_id", entry.alias("entry")).distinct()
    paid = (typed.where(F.col("CompteNum").startswith("401") & F.col("date").isNotNull() & (F.col("amount") > 0))
            .withColumn("entry", entry).join(financial, ["delivery_id", "entry"], "left_semi"))
    order = Window.partitionBy("delivery_id", "CompteNum", "CompAuxNum", "amount").orderBy("date", "line_no")
    before = F.lag(F.struct("entry", "line_no", "date")).over(order)
    # Lines of one entry may follow each other; what came before the first of them came before all.
    other = F.when(F.col("before.entry") != F.col("entry"), F.col("before"))
    found = paid.withColumn("before", before).withColumn("other", F.last(other, ignorenulls=True).over(order))
    days = F.date_diff("date", "other.date")
    return found.where(days <= days_apart).select("delivery_id", "line_no", F.col("other.line_no").alias("previous_line"), "CompteNum", "CompAuxNum", "amount", days.alias("days"))
