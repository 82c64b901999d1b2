"""Control totals and quality checks over ledger lines.

Every aggregate first reduces the distinct lines to one small row per
delivery (or per delivery and journal, entry...), with Spark's partial
aggregation before the shuffle, and only then joins the upload log or
regroups.  Sums are exact decimals, so regrouping partial sums changes
nothing; rounding happens once, at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import is_blank, is_readable_amount, parse_amount, parse_date, trim_ws
from ledgerlake.operators.enrich import account_text, racine
from ledgerlake.operators.joins import join_small
from ledgerlake.operators.lines import distinct_lines
from ledgerlake.schema import AMOUNT_COLUMNS, DATE_COLUMNS, HIGH_VOLUME_ROWS, MONEY_TYPE, NORM_COLUMNS, VERY_HIGH_VOLUME_ROWS


def money(c) -> F.Column:
    """Round half away from zero to cents."""
    return F.round(c, 2).cast(MONEY_TYPE)


def journal_partials(lines: DataFrame) -> DataFrame:
    """Per delivery and trimmed journal code: lines, date range and exact debit/credit sums."""
    d = distinct_lines(lines, ["JournalCode", "EcritureDate", "Debit", "Credit"])
    return d.groupBy("delivery_id", trim_ws("JournalCode").alias("JournalCode")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(parse_date("EcritureDate")).alias("periode_min"),
        F.max(parse_date("EcritureDate")).alias("periode_max"),
        F.sum(parse_amount("Debit")).alias("debit"),
        F.sum(parse_amount("Credit")).alias("credit"),
    )


def delivery_totals(lines: DataFrame) -> DataFrame:
    """Per delivery: lines, date range, journal count (null is one more value) and exact sums."""
    return journal_partials(lines).groupBy("delivery_id").agg(
        F.sum("lines").alias("lines"),
        F.min("periode_min").alias("periode_min"),
        F.max("periode_max").alias("periode_max"),
        (F.count("JournalCode") + F.max(F.col("JournalCode").isNull().cast("int"))).alias("nb_journaux"),
        F.sum("debit").alias("debit"),
        F.sum("credit").alias("credit"),
    )


def control_totals_by_delivery(lines: DataFrame) -> DataFrame:
    t = delivery_totals(lines)
    gap = money(F.col("debit") - F.col("credit"))
    return t.select(
        "delivery_id",
        F.col("lines").cast("bigint").alias("lines"),
        "periode_min",
        "periode_max",
        F.col("nb_journaux").cast("bigint").alias("nb_journaux"),
        money(F.col("debit")).alias("total_debit"),
        money(F.col("credit")).alias("total_credit"),
        gap.alias("ecart_equilibre"),
        (gap == 0).alias("balanced"),
    )


def delivery_line_counts(lines: DataFrame) -> DataFrame:
    """delivery_id, lines: number of distinct lines per delivery."""
    return distinct_lines(lines, []).groupBy("delivery_id").agg(F.count(F.lit(1)).alias("lines"))


def batch_control_totals(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    d = distinct_lines(lines, ["Debit", "Credit"])
    per = d.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(parse_amount("Debit")).alias("debit"),
        F.sum(parse_amount("Credit")).alias("credit"),
    )
    j = per.join(deliveries.select("delivery_id", "batch_id"), "delivery_id")
    b = j.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").alias("lines"),
        F.sum("debit").alias("debit"),
        F.sum("credit").alias("credit"),
    )
    return b.select(
        "batch_id",
        F.col("files").cast("bigint"),
        F.col("lines").cast("bigint"),
        money(F.col("debit")).alias("total_debit"),
        money(F.col("credit")).alias("total_credit"),
        money(F.col("debit") - F.col("credit")).alias("ecart_equilibre"),
    )


def volume_label(n) -> F.Column:
    return (
        F.when(n > VERY_HIGH_VOLUME_ROWS, F.lit("very high"))
        .when(n >= HIGH_VOLUME_ROWS, F.lit("high"))
        .otherwise(F.lit("standard"))
    )


def volume_class(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    per = delivery_line_counts(lines).join(deliveries.select("delivery_id", "batch_id"), "delivery_id")
    b = per.groupBy("batch_id").agg(F.sum("lines").cast("bigint").alias("lines"))
    return b.select("batch_id", "lines", volume_label(F.col("lines")).alias("volume_class"))


def unbalanced_entries(lines: DataFrame) -> DataFrame:
    """Entries (delivery, journal, entry number) whose debit and credit sums differ."""
    d = distinct_lines(lines, ["JournalCode", "EcritureNum", "Debit", "Credit"])
    e = d.groupBy(
        "delivery_id", trim_ws("JournalCode").alias("JournalCode"), trim_ws("EcritureNum").alias("EcritureNum")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(parse_amount("Debit")).alias("debit"),
        F.sum(parse_amount("Credit")).alias("credit"),
    )
    return e.where(F.col("debit") != F.col("credit")).select(
        "delivery_id", "JournalCode", "EcritureNum",
        F.col("lines").cast("bigint"),
        # Null for a sum beyond the column's range: one such entry must not end the job.
        F.col("debit").try_cast("decimal(20,6)").alias("debit"),
        F.col("credit").try_cast("decimal(20,6)").alias("credit"),
        (F.col("debit") - F.col("credit")).try_cast("decimal(20,6)").alias("gap"),
    )


def period_bounds(period_labels: DataFrame) -> DataFrame:
    """delivery_id, period_start, period_end from a 'YYYY' or 'MM/YYYY' period label."""
    lab = F.col("period_label")
    year = F.when(F.length(lab) == 4, lab).otherwise(F.substring(lab, 4, 4)).cast("int")
    month = F.when(F.length(lab) == 4, F.lit(12)).otherwise(F.substring(lab, 1, 2).cast("int"))
    end = F.last_day(F.make_date(year, month, F.lit(1)))
    start = F.when(F.length(lab) == 4, F.make_date(year, F.lit(1), F.lit(1))).otherwise(
        F.date_add(F.last_day(F.make_date(year - 1, month, F.lit(1))), 1)
    )
    return period_labels.where(lab.isNotNull()).select(
        "delivery_id", start.alias("period_start"), end.alias("period_end")
    )


def entries_outside_period(lines: DataFrame, period_labels: DataFrame) -> DataFrame:
    d = distinct_lines(lines, ["EcritureDate"]).select("delivery_id", "line_no", parse_date("EcritureDate").alias("EcritureDate"))
    j = join_small(d.where(F.col("EcritureDate").isNotNull()), period_bounds(period_labels), "delivery_id")
    return j.where((F.col("EcritureDate") < F.col("period_start")) | (F.col("EcritureDate") > F.col("period_end"))).select(
        "delivery_id", "line_no", "EcritureDate", "period_start", "period_end"
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Groups of lines of one delivery whose 18 raw ledger values are equal.

    Lines are compared by the SHA-256 of their values, so no text is shuffled.
    JSON tells a null from an empty text and one column from the next.
    """
    values = F.unhex(F.sha2(F.to_json(F.struct(*NORM_COLUMNS)), 256))
    g = lines.select("delivery_id", "line_no", values.alias("values")).distinct().groupBy("delivery_id", "values").agg(
        F.min("line_no").alias("first_line"),
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("line_no")).alias("line_nos"),
    )
    return g.where(F.col("copies") >= 2).select("delivery_id", "first_line", F.col("copies").cast("bigint"), "line_nos")


def feed_repeats(lines: DataFrame) -> DataFrame:
    """Rows stored per delivery against distinct rows (copies share their line identity)."""
    per_line = lines.groupBy("delivery_id", "line_no").agg(F.count(F.lit(1)).alias("n"))
    per = per_line.groupBy("delivery_id").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    )
    return per.select("delivery_id", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"))


def journal_summary(lines: DataFrame) -> DataFrame:
    d = distinct_lines(lines, ["JournalCode", "EcritureNum", "Debit", "Credit"])
    per_entry = d.groupBy(
        "delivery_id", trim_ws("JournalCode").alias("JournalCode"), trim_ws("EcritureNum").alias("EcritureNum")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(parse_amount("Debit")).alias("debit"),
        F.sum(parse_amount("Credit")).alias("credit"),
    )
    per = per_entry.groupBy("delivery_id", "JournalCode").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count("EcritureNum").cast("bigint").alias("entries"),
        F.sum("debit").alias("debit"),
        F.sum("credit").alias("credit"),
    )
    return per.select("delivery_id", "JournalCode", "lines", "entries", money(F.col("debit")).alias("debit"), money(F.col("credit")).alias("credit"))


def conversion_losses(lines: DataFrame) -> DataFrame:
    """Per delivery, raw amounts and dates that typing silently turned into 0 or null."""
    d = distinct_lines(lines, AMOUNT_COLUMNS + DATE_COLUMNS)
    aggs = [
        F.count_if(~is_blank(c) & ~is_readable_amount(c)).cast("bigint").alias(f"{c.lower()}_lost")
        for c in AMOUNT_COLUMNS
    ] + [
        F.count_if(~is_blank(c) & parse_date(c).isNull()).cast("bigint").alias(f"{c.lower()}_lost")
        for c in DATE_COLUMNS
    ]
    return d.groupBy("delivery_id").agg(*aggs)


def unknown_accounts(lines: DataFrame) -> DataFrame:
    """Per delivery: lines, lines whose account has no class digit 1-8, and those accounts."""
    d = distinct_lines(lines, ["CompteNum"])
    unknown = racine("CompteNum") == "?"
    per_acc = d.groupBy("delivery_id", F.when(unknown, account_text("CompteNum")).alias("acc"), unknown.alias("unk")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per = per_acc.groupBy("delivery_id").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.sum(F.when(F.col("unk"), F.col("n")).otherwise(0)).cast("bigint").alias("unknown"),
        F.array_sort(F.collect_list("acc")).alias("accounts"),
    )
    return per


def missing_inputs(deliveries: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Uploads whose file never arrived: neither bytes nor lines."""
    have_files = files.select("delivery_id")
    have_lines = lines.select("delivery_id").distinct()
    return (
        deliveries.select("delivery_id", "batch_id", "path")
        .join(have_files, "delivery_id", "left_anti")
        .join(have_lines, "delivery_id", "left_anti")
    )


def batch_label_check(deliveries: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    missing = missing_inputs(deliveries, files, lines).select("delivery_id", F.lit(1).alias("missing"))
    d = deliveries.select("delivery_id", "batch_id", (~is_blank("label")).alias("has_label")).join(missing, "delivery_id", "left")
    b = d.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.count_if("has_label").cast("bigint").alias("labelled"),
        F.count("missing").cast("bigint").alias("missing"),
    )
    return b.select(
        "batch_id", "files", "labelled", "missing",
        ((F.col("labelled") == 0) | (F.col("labelled") == F.col("files"))).alias("labels_ok"),
        (F.col("missing") == 0).alias("inputs_ok"),
    )


def labelled_stack_summary(lines: DataFrame, resolved: DataFrame) -> DataFrame:
    per = delivery_line_counts(lines)
    r = resolved.where(F.col("resolved")).select("delivery_id", "batch_id", "label")
    j = per.join(r, "delivery_id")
    return j.groupBy("batch_id", "label").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"), F.sum("lines").cast("bigint").alias("lines")
    )


def distinct_periods(lines: DataFrame, labels: DataFrame) -> DataFrame:
    per = delivery_line_counts(lines).join(labels.select("delivery_id", "Exercice"), "delivery_id", "left")
    return per.groupBy("Exercice").agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"), F.sum("lines").cast("bigint").alias("lines")
    )
