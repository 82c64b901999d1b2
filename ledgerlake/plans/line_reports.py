"""Reports over ledger lines already split into text fields.

Each function takes a Spark session and the folder holding the delivery
tables, and returns a DataFrame; nothing is collected.  They are the entry
points a scheduler or a notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.text import parse_amount, parse_date, trim_ws
from ledgerlake.operators import controls, labels, pnl, profile, review
from ledgerlake.operators.enrich import account_columns, account_text, balance_columns, calendar_columns, enrich
from ledgerlake.operators.joins import join_small
from ledgerlake.operators.lines import distinct_lines, typed_lines as type_distinct_lines, whole_lines
from ledgerlake.schema import AMOUNT_COLUMNS, DATE_COLUMNS, TEXT_COLUMNS
from ledgerlake.sources.tables import company_registry, deliveries, fec_lines, read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return fec_lines(spark, folder)


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return labels.company_period_labels(deliveries(spark, folder), company_registry(spark, folder))


def _sectors(spark: SparkSession, folder: str) -> DataFrame:
    return labels.delivery_sectors(deliveries(spark, folder), company_registry(spark, folder))


# Typing and enrichment ------------------------------------------------------

def trim_text(spark: SparkSession, folder: str) -> DataFrame:
    """Text columns with leading and trailing white space removed."""
    d = whole_lines(_lines(spark, folder), TEXT_COLUMNS)
    return d.select("delivery_id", "line_no", *[trim_ws(c).alias(c) for c in TEXT_COLUMNS])


def parse_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact decimal amounts; unreadable text becomes 0."""
    d = distinct_lines(_lines(spark, folder), AMOUNT_COLUMNS)
    return d.select("delivery_id", "line_no", *[parse_amount(c).alias(c) for c in AMOUNT_COLUMNS])


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Real dates from YYYYMMDD text; anything else becomes null."""
    d = distinct_lines(_lines(spark, folder), DATE_COLUMNS)
    return d.select("delivery_id", "line_no", *[parse_date(c).alias(c) for c in DATE_COLUMNS])


def typed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines, typed, with their file path."""
    return type_distinct_lines(_lines(spark, folder), keep_path=True)


def enrich_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Account class, class label and account roots per line."""
    d = distinct_lines(_lines(spark, folder), ["CompteNum"])
    cols = account_columns("CompteNum")
    return d.select("delivery_id", "line_no", account_text("CompteNum").alias("CompteNum"),
                    *[v.alias(k) for k, v in cols.items()])


def enrich_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Year, quarter and month label of each line's entry date."""
    d = distinct_lines(_lines(spark, folder), ["EcritureDate"]).select(
        "delivery_id", "line_no", parse_date("EcritureDate").alias("EcritureDate"))
    return d.select("delivery_id", "line_no", "EcritureDate",
                    *[v.alias(k) for k, v in calendar_columns("EcritureDate").items()])


def enrich_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Signed balances and debit/credit side of each line."""
    d = distinct_lines(_lines(spark, folder), ["Debit", "Credit"]).select(
        "delivery_id", "line_no", parse_amount("Debit").alias("Debit"), parse_amount("Credit").alias("Credit"))
    return d.select("delivery_id", "line_no", "Debit", "Credit",
                    *[v.alias(k) for k, v in balance_columns("Debit", "Credit").items()])


def enrich_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lines with every derived audit column, in the audit column order, without labels."""
    return enrich(type_distinct_lines(_lines(spark, folder), keep_path=False))


# Control totals and quality --------------------------------------------------

def control_totals_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: lines, date range, journals, debit and credit totals and their gap."""
    return controls.control_totals_by_delivery(_lines(spark, folder))


def batch_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload batch: files with lines, lines, debit and credit totals and their gap."""
    return controls.batch_control_totals(_lines(spark, folder), deliveries(spark, folder))


def volume_class(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: line count and output volume class (standard, high, very high)."""
    return controls.volume_class(_lines(spark, folder), deliveries(spark, folder))


def unbalanced_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Journal entries whose debit and credit sums differ."""
    return controls.unbalanced_entries(_lines(spark, folder))


def entries_outside_period(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dated outside the fiscal period that the file name declares."""
    return controls.entries_outside_period(_lines(spark, folder), labels.period_labels(deliveries(spark, folder)))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of lines of one delivery with equal raw values under different line numbers."""
    return controls.duplicate_lines(_lines(spark, folder))


def feed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: rows stored against distinct rows."""
    return controls.feed_repeats(_lines(spark, folder))


def journal_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery and journal: lines, entries, debit and credit."""
    return controls.journal_summary(_lines(spark, folder))


def conversion_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: raw amounts and dates that typing turned into 0 or null."""
    return controls.conversion_losses(_lines(spark, folder))


def unknown_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: lines whose account has no class digit 1-8, and those accounts."""
    return controls.unknown_accounts(_lines(spark, folder))


def distinct_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Fiscal periods present, with their deliveries and lines."""
    return controls.distinct_periods(_lines(spark, folder), _labels(spark, folder))


def labelled_stack_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and files per batch and stacking label."""
    return controls.labelled_stack_summary(_lines(spark, folder), labels.resolve_batch_labels(deliveries(spark, folder)))


def missing_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads whose file never arrived, neither as bytes nor as lines."""
    return controls.missing_inputs(
        deliveries(spark, folder), read_table(spark, folder, "fec_files", ["delivery_id"]), _lines(spark, folder))


def batch_label_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: labels given against files, and announced files that never arrived."""
    return controls.batch_label_check(
        deliveries(spark, folder), read_table(spark, folder, "fec_files", ["delivery_id"]), _lines(spark, folder))


# Labels of deliveries ---------------------------------------------------------

def period_label_from_name(spark: SparkSession, folder: str) -> DataFrame:
    """Fiscal-period label from the closing date ending the file name."""
    return labels.period_labels(deliveries(spark, folder))


def siren_from_name(spark: SparkSession, folder: str) -> DataFrame:
    """Company number at the start of the file name, and whether the declared one is well formed."""
    return labels.siren_labels(deliveries(spark, folder))


def year_label_from_name(spark: SparkSession, folder: str) -> DataFrame:
    """Year label from the file name, else the file's ordinal in its batch."""
    return labels.year_labels(deliveries(spark, folder))


def resolve_batch_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Stacking label of each delivery of a batch."""
    return labels.resolve_batch_labels(deliveries(spark, folder))


def company_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Registered company name of each delivery."""
    return labels.company_name_lookup(deliveries(spark, folder), company_registry(spark, folder))


def company_period_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Company and fiscal period of each delivery: typed values first, then derived ones."""
    return _labels(spark, folder)


def output_base_name(spark: SparkSession, folder: str) -> DataFrame:
    """Output base name of each batch run."""
    return labels.output_base_names(deliveries(spark, folder))


# Profit and loss -----------------------------------------------------------------

def pnl_by_company_period(spark: SparkSession, folder: str) -> DataFrame:
    """Income, expenses and result per company and fiscal period."""
    return pnl.pnl_by(_lines(spark, folder), _labels(spark, folder), ["Entite", "Exercice"])


def pnl_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Income, expenses and result per fiscal period."""
    return pnl.pnl_by(_lines(spark, folder), _labels(spark, folder), ["Exercice"])


def pnl_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Income, expenses and result per company."""
    return pnl.pnl_by(_lines(spark, folder), _labels(spark, folder), ["Entite"])


def pnl_global(spark: SparkSession, folder: str) -> DataFrame:
    """Income, expenses and result over all lines, one row."""
    return pnl.pnl_by(_lines(spark, folder), None, [])


def pnl_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Display rows for profit-and-loss cards."""
    return pnl.pnl_cards(pnl_by_company_period(spark, folder))


def trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per company, period and account: lines, debit, credit and balance."""
    return pnl.trial_balance(_lines(spark, folder), _labels(spark, folder))


def monthly_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per company, period, month and account class: summed balances and lines."""
    return pnl.monthly_class_balance(_lines(spark, folder), _labels(spark, folder))


def sector_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector and period: companies, income, expenses and bank-charge share."""
    return pnl.sector_benchmark(_lines(spark, folder), _labels(spark, folder), _sectors(spark, folder))


def company_ratio_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Payroll-to-income ratio per company and period, with its z-score among sector peers."""
    return pnl.company_ratio_outliers(_lines(spark, folder), _labels(spark, folder), _sectors(spark, folder))


def amount_quantiles_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of expense amounts per sector and period."""
    return pnl.amount_quantiles_by_sector(_lines(spark, folder), _labels(spark, folder), _sectors(spark, folder))


# Profiles ---------------------------------------------------------------------------

def column_width_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Widest raw text per ledger column and its capped display width."""
    return profile.column_width_profile(_lines(spark, folder))


def approx_distinct_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct accounts per delivery."""
    return profile.approx_distinct_accounts(_lines(spark, folder))


def top_accounts_by_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The ten accounts with most lines."""
    return profile.top_accounts_by_lines(_lines(spark, folder))




# Reviews ---------------------------------------------------------------------------------

def vat_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """VAT rates that sales and purchases imply per company and period, flagged when far from the legal ones."""
    return review.vat_consistency(_lines(spark, folder), _labels(spark, folder))


def lettering_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Aged balance of unmatched customer and supplier items per delivery and account."""
    return review.lettering_aging(_lines(spark, folder), _labels(spark, folder))


def year_over_year_review(spark: SparkSession, folder: str) -> DataFrame:
    """Balance per company and account root against the period one year earlier."""
    return review.year_over_year(_lines(spark, folder), deliveries(spark, folder), _labels(spark, folder))


def journal_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Entry numbers missing inside each journal's sequence."""
    return review.journal_gaps(_lines(spark, folder))


# Ordered output parts, audit sampling and scoring --------------------------------------

def row_tranches(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive tranches of 900,000 distinct lines in (delivery_id, line_no) order."""
    from ledgerlake.operators.ordinal import tranches
    d = distinct_lines(_lines(spark, folder), [])
    return tranches(d, ["delivery_id", "line_no"])


STACKING_ORDER = ["batch_id", "position_in_batch", "delivery_id", "line_no"]


def stacking_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: company, period and place in the stacked ledger."""
    log = deliveries(spark, folder).select("delivery_id", "batch_id", F.col("position").alias("position_in_batch"))
    return _labels(spark, folder).join(log, "delivery_id")


def sheet_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Bounded output parts of the stacked ledger: one, one per period, or slices of large periods."""
    from ledgerlake.operators.ordinal import sheet_names
    lines = join_small(distinct_lines(_lines(spark, folder), []), stacking_order(spark, folder), "delivery_id", "left")
    return sheet_names(lines, "Exercice", STACKING_ORDER).select("delivery_id", "line_no", "Exercice", "sheet_name")


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible monetary-unit sample of lines per company and period."""
    from ledgerlake.operators.audit import monetary_unit_sample
    return monetary_unit_sample(_lines(spark, folder), _labels(spark, folder))


def unusual_entry_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Journal entries scored against their company's and sector's history."""
    from ledgerlake.operators.audit import score_entries
    return score_entries(_lines(spark, folder), _labels(spark, folder), _sectors(spark, folder))


__all__ = [
    "trim_text",
    "parse_amounts",
    "parse_dates",
    "typed_lines",
    "enrich_accounts",
    "enrich_calendar",
    "enrich_balances",
    "enrich_ledger",
    "control_totals_by_delivery",
    "batch_control_totals",
    "volume_class",
    "unbalanced_entries",
    "entries_outside_period",
    "duplicate_lines",
    "feed_repeats",
    "journal_summary",
    "conversion_losses",
    "unknown_accounts",
    "distinct_periods",
    "labelled_stack_summary",
    "missing_inputs",
    "batch_label_check",
    "period_label_from_name",
    "siren_from_name",
    "year_label_from_name",
    "resolve_batch_labels",
    "company_name_lookup",
    "company_period_labels",
    "output_base_name",
    "pnl_by_company_period",
    "pnl_by_period",
    "pnl_by_company",
    "pnl_global",
    "pnl_cards",
    "trial_balance",
    "monthly_class_balance",
    "sector_benchmark",
    "company_ratio_outliers",
    "amount_quantiles_by_sector",
    "column_width_profile",
    "approx_distinct_accounts",
    "top_accounts_by_lines",
    "row_tranches",
    "sheet_assignment",
    "audit_sample",
    "unusual_entry_scoring",
    "vat_consistency",
    "lettering_aging",
    "year_over_year_review",
    "journal_gaps",
]
