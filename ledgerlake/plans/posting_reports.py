"""Reports over a ledger posted from business events (orders, customers, nations, regions).

The posted ledger has exactly known totals, which makes it the stand-in
workload for the whole chain at any scale: posting, profit and loss, balance
checks, raw statutory text and a full write/read round trip.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators import posting
from ledgerlake.operators.enrich import account_columns, balance_columns, calendar_columns
from ledgerlake.operators.ingest import typed_file_lines
from ledgerlake.operators.stack import stack
from ledgerlake.plans.jobs import ingest_split_lines
from ledgerlake.plans.workspace import run_folder
from ledgerlake.schema import ENRICHED_ORDER
from ledgerlake.sources import splits
from ledgerlake.sources.tables import read_table


def _posted(spark: SparkSession, folder: str) -> DataFrame:
    regions = posting.order_regions(
        read_table(spark, folder, "customer", ["c_custkey", "c_nationkey"]),
        read_table(spark, folder, "nation", ["n_nationkey", "n_regionkey"]),
        read_table(spark, folder, "region", ["r_regionkey", "r_name"]),
    )
    orders = read_table(spark, folder, "orders", ["o_orderkey", "o_custkey", "o_totalprice", "o_orderdate"])
    return posting.post_orders(orders, regions)


def post_orders_to_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced double-entry lines posted from orders, labelled by region and year."""
    return _posted(spark, folder)


def pnl_posted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Income, expenses and result per region and year of the posted ledger."""
    return posting.posted_pnl(_posted(spark, folder))


def posting_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and year: entries, lines, debit and credit totals and their gap."""
    return posting.posting_balance(_posted(spark, folder))


def raw_ledger_text(spark: SparkSession, folder: str) -> DataFrame:
    """Posted lines as raw statutory text; also written as one tab-separated Latin-1 file per region and year."""
    posted = _posted(spark, folder)
    posting.write_raw_files(posted, os.path.join(run_folder(spark, "raw_ledger_text"), "files"))
    return posting.raw_text_fields(posted).select("EcritureNum", "line", "JournalCode", "EcritureDate", "CompteNum", "Debit", "Credit", "PieceRef", "EcritureLib")


def posted_ledger_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the posted ledger as raw files of any size, read them back through detection, a split scan and typing."""
    out = os.path.join(run_folder(spark, "posted_ledger_roundtrip"), "files")
    posting.write_raw_files(_posted(spark, folder), out)
    typed = typed_file_lines(splits.scan_splits(splits.raw_lines(spark, out, recursive=True)))
    order = Window.partitionBy("delivery_id", "EcritureNum").orderBy("line_no")
    return typed.select(
        "EcritureNum", F.row_number().over(order).cast("int").alias("line"), "JournalCode", "EcritureDate",
        "CompteNum", "Debit", "Credit",
    )


def stack_enriched_ledgers(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered and the posted ledger, enriched apart, one below the other with their own labels and columns."""
    derived = account_columns("CompteNum") | calendar_columns("EcritureDate") | balance_columns("Debit", "Credit")
    posted = _posted(spark, folder).select("*", *[column.alias(name) for name, column in derived.items()])
    return stack([ingest_split_lines(spark, folder), posted]).select("delivery_id", "line_no", "line", *ENRICHED_ORDER)


__all__ = ["stack_enriched_ledgers", "post_orders_to_ledger", "pnl_posted_orders", "posting_balance_check", "raw_ledger_text", "posted_ledger_roundtrip"]
