"""Reviews an auditor runs over stacked ledgers: VAT rates, open items, year-over-year moves, numbering, redeliveries.

Lines are first reduced to exact partial sums per delivery and key; labels of
the delivery are joined to those few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import parse_amount, parse_date, trim_ws
from ledgerlake.operators.enrich import account_columns, account_text
from ledgerlake.operators.lines import distinct_lines
from ledgerlake.schema import NORM_COLUMNS

# Legal VAT rates in thousandths, and how far from all of them a rate may lie.
VAT_RATES = [200, 100, 55, 21]
VAT_TOLERANCE = 10

# Fiscal periods that can be placed in time: 'YYYY' or 'MM/YYYY', years 1990 to 2099.
PERIOD_PATTERN = r"^((0[1-9]|1[0-2])/)?(199[0-9]|20[0-9]{2})\z"


def total(value: Column) -> Column:
    """A sum rounded half away from zero to cents, wide enough for any ledger."""
    return F.round(value, 2).cast("decimal(38,2)")


def _sum_where(condition: Column, value: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(F.lit(0)))


def _starts(column: Column, prefixes: list[str]) -> Column:
    return F.substring(column, 1, len(prefixes[0])).isin(*prefixes)


# VAT --------------------------------------------------------------------------------------

def _vat_rate(vat: str, base: str, name: str) -> list[Column]:
    """Rate and whether it is far from every legal one; both null without a positive base."""
    v, b = F.col(vat), F.col(base)
    far = F.lit(True)
    for rate in VAT_RATES:
        far = far & (F.abs(v * 1000 - b * rate) > b * VAT_TOLERANCE)
    return [F.when(b > 0, v.cast("double") / b.cast("double")).alias(f"{name}_rate"), F.when(b > 0, far).alias(f"{name}_flag")]


def vat_consistency(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Collected VAT against sales and deductible VAT against purchases, per company and period.

    Only companies and periods with a sales, purchase or VAT line give a row;
    a null label is a value of its own.
    """
    account = account_text("CompteNum")
    groups = {"sales": _starts(account, ["70"]), "vat_collected": _starts(account, ["4457"]),
              "purchases": _starts(account, ["60", "61", "62"]), "vat_deductible": _starts(account, ["4456"])}
    wanted = groups["sales"] | groups["vat_collected"] | groups["purchases"] | groups["vat_deductible"]
    balance = parse_amount("Credit") - parse_amount("Debit")
    sign = {"sales": balance, "vat_collected": balance, "purchases": -balance, "vat_deductible": -balance}
    per = distinct_lines(lines.where(wanted), ["CompteNum", "Debit", "Credit"]).groupBy("delivery_id").agg(
        *[_sum_where(groups[n], sign[n]).alias(n) for n in groups])
    sums = per.join(labels.select("delivery_id", "Entite", "Exercice"), "delivery_id", "left").groupBy("Entite", "Exercice").agg(
        *[total(F.sum(n)).alias(n) for n in groups])
    collected, collected_flag = _vat_rate("vat_collected", "sales", "collected")
    deductible, deductible_flag = _vat_rate("vat_deductible", "purchases", "deductible")
    return sums.select("Entite", "Exercice", "sales", "vat_collected", collected, collected_flag,
                       "purchases", "vat_deductible", deductible, deductible_flag)


# Open items ---------------------------------------------------------------------------------

def period_end(label: Column | str) -> Column:
    """Last day of a period labelled 'YYYY' or 'MM/YYYY'; null for any other label."""
    text = F.col(label) if isinstance(label, str) else label
    month = F.when(F.length(text) == 4, F.lit(12)).otherwise(F.substring(text, 1, 2).try_cast("int"))
    return F.when(text.rlike(PERIOD_PATTERN), F.last_day(F.make_date(F.substring(text, -4, 4).try_cast("int"), month, F.lit(1))))


def lettering_aging(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Unmatched customer (411) and supplier (401) items of each delivery, by age at the period's end.

    Items without a date, dated after the end, or of a delivery without a
    placeable period count as ``no_age``.
    """
    open_item = _starts(account_text("CompteNum"), ["411", "401"]) & (F.coalesce(trim_ws("EcritureLet"), F.lit("")) == "")
    d = distinct_lines(lines.where(open_item), ["CompteNum", "CompAuxNum", "EcritureDate", "Debit", "Credit"])
    per_day = d.groupBy(
        "delivery_id", trim_ws("CompteNum").alias("CompteNum"), F.nullif(trim_ws("CompAuxNum"), F.lit("")).alias("CompAuxNum"),
        parse_date("EcritureDate").alias("day"),
    ).agg(F.count(F.lit(1)).alias("items"), F.sum(parse_amount("Debit") - parse_amount("Credit")).alias("amount"))
    ends = labels.select("delivery_id", period_end("Exercice").alias("period_end"))
    age = F.datediff("period_end", "day")
    bands = {"days_0_30": age.between(0, 30), "days_31_60": age.between(31, 60), "days_61_90": age.between(61, 90),
             "days_over_90": age > 90, "no_age": F.coalesce(age < 0, F.lit(True))}
    exact = "decimal(38,6)"
    return per_day.join(ends, "delivery_id", "left").groupBy("delivery_id", "CompteNum", "CompAuxNum", "period_end").agg(
        F.sum("items").cast("bigint").alias("open_items"), F.sum("amount").cast(exact).alias("balance"),
        *[_sum_where(condition, F.col("amount")).cast(exact).alias(name) for name, condition in bands.items()],
    ).select("delivery_id", "CompteNum", "CompAuxNum", "period_end", "open_items", "balance", *bands)


# Year over year -------------------------------------------------------------------------------

def latest_deliveries(delivery_log: DataFrame, lines: DataFrame) -> DataFrame:
    """delivery_id of the last upload of each path, among uploads that have lines."""
    present = delivery_log.join(lines.select("delivery_id").distinct(), "delivery_id", "left_semi")
    last = present.groupBy("path").agg(F.max(F.struct("uploaded_at", "delivery_id")).alias("last"))
    return last.select("last.delivery_id")


def year_over_year(lines: DataFrame, delivery_log: DataFrame, labels: DataFrame) -> DataFrame:
    """Balance per account root against the period one year earlier, for companies with lines in both.

    Each sum is emitted for its own period and, as the earlier value, for the
    period one year later, so one grouping brings both together.
    """
    account = account_columns("CompteNum")["Racine_3"]
    per = distinct_lines(lines, ["CompteNum", "Debit", "Credit"]).groupBy("delivery_id", account.alias("Racine_3")).agg(
        F.sum(parse_amount("Debit") - parse_amount("Credit")).alias("amount"))
    placed = labels.where(F.col("Exercice").rlike(PERIOD_PATTERN)).join(latest_deliveries(delivery_log, lines), "delivery_id")
    sums = per.join(placed.select("delivery_id", "Entite", "Exercice"), "delivery_id")
    label = F.col("Exercice")
    next_label = F.concat(F.substring(label, 1, F.length(label) - 4), (F.substring(label, -4, 4).cast("int") + 1).cast("string"))
    nothing = F.lit(0).cast("decimal(38,6)")
    amount = F.col("amount").cast("decimal(38,6)")
    sides = F.array(
        F.struct(label.alias("Exercice"), amount.alias("now"), nothing.alias("before"), F.lit(True).alias("is_now")),
        F.struct(next_label.alias("Exercice"), nothing.alias("now"), amount.alias("before"), F.lit(False).alias("is_now")),
    )
    both = sums.select("Entite", "Racine_3", F.inline(sides)).groupBy("Entite", "Exercice", "Racine_3").agg(
        total(F.sum("now")).alias("solde"), total(F.sum("before")).alias("solde_precedent"),
        F.max("is_now").alias("has_now"), F.min("is_now").alias("only_now"))
    company = Window.partitionBy("Entite", "Exercice")
    compared = both.select("*", F.max("has_now").over(company).alias("_now"), F.min("only_now").over(company).alias("_only_now"))
    change = F.col("solde") - F.col("solde_precedent")
    return compared.where(F.col("_now") & ~F.col("_only_now")).select(
        "Entite", "Exercice", "Racine_3", "solde", "solde_precedent", change.cast("decimal(38,2)").alias("variation"),
        F.when(F.col("solde_precedent") != 0, change.cast("double") * 100 / F.abs("solde_precedent").cast("double")).alias("variation_pct"))


# Numbering ------------------------------------------------------------------------------------

def journal_gaps(lines: DataFrame) -> DataFrame:
    """Runs of entry numbers missing inside a journal's sequence, and how many of them other sequences use.

    A sequence is one delivery, journal and text before the final digits.  A
    journal code that starts the number belongs to that text, unless it is all
    digits.  The rank of a number among all numbers of its delivery tells how
    many used numbers lie between two neighbours of a sequence, so no
    sequence is joined with another.
    """
    code = F.nullif(trim_ws("JournalCode"), F.lit(""))
    d = lines.select("delivery_id", code.alias("JournalCode"), trim_ws("EcritureNum").alias("entry")).distinct()
    journal, entry = F.col("JournalCode"), F.col("entry")
    led = F.coalesce(entry.startswith(journal) & ~journal.rlike(r"^[0-9]+\z"), F.lit(False))
    rest = F.when(led, F.substring(entry, F.length(journal) + 1, F.length(entry))).otherwise(entry)
    digits = F.regexp_extract(rest, r"([0-9]+)\z", 1)
    value = F.regexp_replace(digits, r"^0+(?=[0-9])", "")
    numbered = d.where((digits != "") & (F.length(value) <= 18)).select(
        "delivery_id", "JournalCode", F.substring(entry, F.lit(1), F.length(entry) - F.length(digits)).alias("prefix"),
        value.try_cast("bigint").alias("number")).distinct()
    ranked = numbered.select("*", F.dense_rank().over(Window.partitionBy("delivery_id").orderBy("number")).alias("rank"))
    sequence = Window.partitionBy("delivery_id", "JournalCode", "prefix").orderBy("number")
    pairs = ranked.select("*", F.lead("number").over(sequence).alias("next"), F.lead("rank").over(sequence).alias("next_rank"))
    return pairs.where(F.col("next") > F.col("number") + 1).select(
        "delivery_id", "JournalCode", "prefix", (F.col("number") + 1).alias("first_missing"), (F.col("next") - 1).alias("last_missing"),
        (F.col("next") - F.col("number") - 1).alias("missing"),
        (F.col("next_rank") - F.col("rank") - 1).cast("bigint").alias("used_elsewhere"))


# Redeliveries -----------------------------------------------------------------------------------

def successive_deliveries(delivery_log: DataFrame, lines: DataFrame) -> DataFrame:
    """delivery_id, previous_delivery_id, path of every upload that follows another with lines under the same path."""
    present = delivery_log.join(lines.select("delivery_id").distinct(), "delivery_id", "left_semi")
    order = Window.partitionBy("path").orderBy("uploaded_at", "delivery_id")
    return present.select("delivery_id", F.lag("delivery_id").over(order).alias("previous_delivery_id"), "path").where(
        F.col("previous_delivery_id").isNotNull())


def line_changes(lines: DataFrame, successive: DataFrame) -> DataFrame:
    """Per redelivery and line text: how many copies were kept, added and removed against the upload before.

    Texts are compared in all 18 columns as delivered, nulls equal.
    """
    sides = successive.select(F.inline(F.array(
        F.struct(F.col("previous_delivery_id").alias("delivery_id"), F.col("delivery_id").alias("redelivery_id"), F.lit(1).alias("old"), F.lit(0).alias("new")),
        F.struct(F.col("delivery_id"), F.col("delivery_id").alias("redelivery_id"), F.lit(0).alias("old"), F.lit(1).alias("new")),
    )))
    redelivered = lines.join(sides.select("delivery_id").distinct(), "delivery_id", "left_semi")
    texts = distinct_lines(redelivered, NORM_COLUMNS).groupBy("delivery_id", *NORM_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_text = texts.join(sides, "delivery_id").groupBy("redelivery_id", *NORM_COLUMNS).agg(
        F.sum(F.col("copies") * F.col("old")).alias("a"), F.sum(F.col("copies") * F.col("new")).alias("b"))
    kept = F.least("a", "b")
    return per_text.select(F.col("redelivery_id").alias("delivery_id"), *NORM_COLUMNS, kept.alias("kept"),
                           (F.col("b") - kept).alias("added"), (F.col("a") - kept).alias("removed"))


def change_counts(changes: DataFrame, successive: DataFrame) -> DataFrame:
    """Lines kept, added and removed per redelivery."""
    counts = changes.groupBy("delivery_id").agg(*[F.sum(n).cast("bigint").alias(f"lines_{n}") for n in ("kept", "added", "removed")])
    return successive.join(counts, "delivery_id").select(
        "delivery_id", "previous_delivery_id", "path", "lines_kept", "lines_added", "lines_removed")
