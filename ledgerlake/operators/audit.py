"""Audit sampling and anomaly scoring of journal entries.

* Monetary-unit sampling draws lines with probability proportional to their
  amount (each euro has the same chance), per company and period.  The
  Poisson form is used: a line is kept when a hash-based uniform number of the
  line falls below amount / sampling interval, so the draw is reproducible,
  needs no ordering, and every line is decided independently, in parallel.
* Entry scoring compares each entry's size with the history of its company
  and of its sector (mean and spread of log amounts, from grouped
  aggregates), and adds simple red flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import parse_amount, parse_date, trim_ws
from ledgerlake.operators.joins import join_small, small_side
from ledgerlake.operators.lines import distinct_lines


def _uniform(seed: int, *cols: str) -> F.Column:
    """A reproducible number in [0, 1) from the line identity."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))


def monetary_unit_sample(lines: DataFrame, labels: DataFrame, sample_size: int = 25, seed: int = 2024) -> DataFrame:
    """Lines drawn per (Entite, Exercice) with probability min(1, |amount| / interval).

    interval = total absolute amount of the group / ``sample_size``; lines at or
    above the interval are always selected (the top stratum).
    """
    d = distinct_lines(lines, ["CompteNum", "EcritureDate", "EcritureNum", "Debit", "Credit"]).select(
        "delivery_id", "line_no", trim_ws("CompteNum").alias("CompteNum"), trim_ws("EcritureNum").alias("EcritureNum"),
        parse_date("EcritureDate").alias("EcritureDate"),
        (parse_amount("Debit") - parse_amount("Credit")).alias("amount"),
    )
    lab = labels.select("delivery_id", "Entite", "Exercice")
    per_delivery = d.groupBy("delivery_id").agg(F.sum(F.abs("amount")).alias("t"))
    labelled = per_delivery.join(lab, "delivery_id", "left")
    interval = labelled.groupBy(F.col("Entite").alias("company"), F.col("Exercice").alias("period")).agg(
        (F.sum("t") / F.lit(sample_size)).alias("interval"))
    same_group = F.col("Entite").eqNullSafe(F.col("company")) & F.col("Exercice").eqNullSafe(F.col("period"))
    per_line = labelled.join(interval, same_group).select("delivery_id", "Entite", "Exercice", "interval")
    j = join_small(d, per_line, "delivery_id", "left")
    prob = F.when(F.col("interval") > 0, F.least(F.lit(1.0), F.abs("amount").cast("double") / F.col("interval").cast("double"))).otherwise(F.lit(0.0))
    picked = j.select("*", prob.alias("selection_probability"), _uniform(seed, "delivery_id", "line_no").alias("u"))
    return picked.where((F.col("selection_probability") > 0) & (F.col("u") < F.col("selection_probability"))).select(
        "Entite", "Exercice", "delivery_id", "line_no", "EcritureNum", "CompteNum", "EcritureDate",
        F.col("amount").cast("decimal(20,6)").alias("amount"),
        F.col("interval").cast("decimal(24,6)").alias("sampling_interval"),
        "selection_probability",
    )


def score_entries(lines: DataFrame, labels: DataFrame, sectors: DataFrame) -> DataFrame:
    """One row per journal entry with its size z-scores against company and sector, flags and a score."""
    d = distinct_lines(lines, ["JournalCode", "EcritureNum", "EcritureDate", "ValidDate", "Debit", "Credit"])
    entries = d.groupBy("delivery_id", trim_ws("JournalCode").alias("JournalCode"), trim_ws("EcritureNum").alias("EcritureNum")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(parse_amount("Debit")).alias("debit"),
        F.sum(parse_amount("Credit")).alias("credit"),
        F.min(parse_date("EcritureDate")).alias("entry_date"),
        F.max(parse_date("ValidDate")).alias("valid_date"),
    ).withColumn("log_amount", F.log10(F.greatest("debit", "credit").cast("double") + 1.0))
    tags = labels.select("delivery_id", "Exercice").join(sectors.select("delivery_id", "siren", "activite_principale"), "delivery_id", "left")
    tagged = entries.select("delivery_id", "log_amount").join(small_side(tags), "delivery_id")
    company = tagged.groupBy("siren").agg(F.avg("log_amount").alias("c_mean"), F.stddev_pop("log_amount").alias("c_sd"))
    sector = tagged.groupBy("activite_principale").agg(F.avg("log_amount").alias("s_mean"), F.stddev_pop("log_amount").alias("s_sd"))
    # History meets the few deliveries first: no entry is shuffled by its company or sector, of which some are very large.
    history = tags.join(company, "siren", "left").join(sector, "activite_principale", "left")
    j = entries.join(history, "delivery_id", "left")
    zc = F.when(F.col("c_sd") > 0, (F.col("log_amount") - F.col("c_mean")) / F.col("c_sd"))
    zs = F.when(F.col("s_sd") > 0, (F.col("log_amount") - F.col("s_mean")) / F.col("s_sd"))
    weekend = F.dayofweek("entry_date").isin(1, 7)
    amount = F.greatest(F.col("debit"), F.col("credit"))
    round_amount = (amount >= 1000) & ((amount % 1000) == 0)
    unbalanced = F.col("debit") != F.col("credit")
    late = F.datediff("valid_date", "entry_date") > 90
    score = (
        F.greatest(F.abs(F.coalesce(zc, F.lit(0.0))), F.abs(F.coalesce(zs, F.lit(0.0))))
        + F.coalesce(weekend.cast("double"), F.lit(0.0)) + round_amount.cast("double")
        + 2 * unbalanced.cast("double") + F.coalesce(late.cast("double"), F.lit(0.0))
    )
    return j.select(
        "delivery_id", "siren", "activite_principale", "Exercice", "JournalCode", "EcritureNum", "lines",
        F.col("debit").try_cast("decimal(20,6)").alias("debit"), F.col("credit").try_cast("decimal(20,6)").alias("credit"),
        zc.alias("company_z"), zs.alias("sector_z"),
        F.coalesce(weekend, F.lit(False)).alias("weekend"), round_amount.alias("round_amount"),
        unbalanced.alias("unbalanced"), F.coalesce(late, F.lit(False)).alias("late_validation"),
        score.alias("score"),
    )
