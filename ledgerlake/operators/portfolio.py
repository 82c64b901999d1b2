"""Financial ratios of every company and period, and the brief an auditor takes to a client meeting.

Only the latest delivery of each file path counts, so a ledger sent again is
not counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import parse_amount
from ledgerlake.operators.controls import conversion_losses, unbalanced_entries
from ledgerlake.operators.enrich import account_text
from ledgerlake.operators.joins import join_small
from ledgerlake.operators.lines import distinct_lines
from ledgerlake.operators.review import PERIOD_PATTERN, latest_deliveries, lettering_aging, period_end, total
from ledgerlake.plans.workspace import ensure_checkpoint_dir

# Two-digit account roots whose credit less debit makes up each figure; the net result takes all of classes 6 and 7.
FIGURES = {
    "revenue": ["70"],
    "value_added": ["60", "61", "62", "70", "71", "72"],
    "gross_operating_surplus": ["60", "61", "62", "63", "64", "70", "71", "72", "74"],
    "payroll": ["64"],
}


def _share(part: str, whole: str) -> Column:
    """A ratio of two sums; null unless the divisor is positive."""
    return F.when(F.col(whole) > 0, F.col(part).cast("double") / F.col(whole).cast("double"))


def portfolio_ratios(lines: DataFrame, delivery_log: DataFrame, labels: DataFrame) -> DataFrame:
    """Revenue, value added, operating surplus, net result and their ratios per company and period.

    Companies and periods without a line of class 6 or 7 give no row; a null label is a value of its own.
    """
    account = account_text("CompteNum")
    d = distinct_lines(lines.where(F.substring(account, 1, 1).isin("6", "7")), ["CompteNum", "Debit", "Credit"])
    amount, root = parse_amount("Credit") - parse_amount("Debit"), F.substring(account, 1, 2)
    per = d.groupBy("delivery_id").agg(F.sum(amount).alias("net_result"), *[
        F.sum(F.when(root.isin(*roots), amount).otherwise(F.lit(0))).alias(name) for name, roots in FIGURES.items()])
    placed = per.join(latest_deliveries(delivery_log, lines), "delivery_id").join(labels.select("delivery_id", "Entite", "Exercice"), "delivery_id", "left")
    sums = placed.groupBy("Entite", "Exercice").agg(*[F.sum(name).alias(name) for name in ("net_result", *FIGURES)])
    return sums.withColumn("payroll", -F.col("payroll")).select(
        "Entite", "Exercice", *[total(F.col(n)).alias(n) for n in ("revenue", "value_added", "gross_operating_surplus", "net_result")],
        _share("value_added", "revenue").alias("value_added_rate"), _share("gross_operating_surplus", "revenue").alias("surplus_rate"),
        _share("net_result", "revenue").alias("net_margin"), _share("payroll", "value_added").alias("payroll_share"))


def _year_before(label: str) -> Column:
    """The same period one year earlier: '2023' for '2024', '06/2023' for '06/2024'."""
    text = F.col(label)
    return F.concat(F.substring(text, F.lit(1), F.length(text) - 4), (F.substring(text, -4, 4).cast("int") - 1).cast("string"))


def _note() -> Column:
    """The brief in one French sentence per figure; figures that are null are left out."""
    def euros(text: str, name: str) -> Column:
        return F.concat(F.lit(text), F.col(name).cast("string"), F.lit(" €."))

    return F.concat_ws(
        " ", F.concat("Entite", F.lit(", exercice "), "Exercice", F.lit(".")),
        euros("Chiffre d'affaires : ", "revenue"), euros("Un an plus tôt : ", "revenue_before"),
        euros("Excédent brut d'exploitation : ", "gross_operating_surplus"),
        euros("Résultat net : ", "net_result"), euros("Résultat net un an plus tôt : ", "net_result_before"),
        euros("Créances clients de plus de 90 jours : ", "overdue_customers"),
        F.concat(F.lit("Écritures déséquilibrées : "), F.col("unbalanced").cast("string"), F.lit(".")),
        F.concat(F.lit("Valeurs illisibles : "), F.col("lost_values").cast("string"), F.lit(".")))


def meeting_brief(lines: DataFrame, delivery_log: DataFrame, labels: DataFrame) -> DataFrame:
    """Each named company's latest period in figures, the year before, open points of its ledgers, and a short note.

    Periods must be labelled 'YYYY' or 'MM/YYYY'; of '2024' and '12/2024', which end together, the first is taken.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    figures = ["revenue", "gross_operating_surplus", "net_result"]
    ratios = portfolio_ratios(lines, delivery_log, labels).where(F.col("Entite").isNotNull() & F.col("Exercice").rlike(PERIOD_PATTERN)).select(
        "Entite", "Exercice", *figures).checkpoint()
    age = F.struct(period_end("Exercice"), F.length("Exercice") == 4)
    latest = ratios.groupBy("Entite").agg(F.max_by(F.struct("Exercice", *figures), age).alias("last")).select("Entite", "last.*")
    before = ratios.select("Entite", F.col("Exercice").alias("earlier"), F.col("revenue").alias("revenue_before"), F.col("net_result").alias("net_result_before"))
    compared = latest.withColumn("earlier", _year_before("Exercice")).join(before, ["Entite", "earlier"], "left").drop("earlier")

    # The open points need only the lines of the deliveries behind each latest period.
    behind = labels.join(latest_deliveries(delivery_log, lines), "delivery_id").join(latest.select("Entite", "Exercice"), ["Entite", "Exercice"]).select(
        "delivery_id", "Entite", "Exercice").checkpoint()
    own = join_small(lines, behind.select("delivery_id"), "delivery_id", "left_semi")
    losses = conversion_losses(own)
    points = [
        lettering_aging(own, behind).where(F.col("CompteNum").startswith("411")).select("delivery_id", F.col("days_over_90").alias("overdue_customers")),
        unbalanced_entries(own).select("delivery_id", F.lit(1).cast("bigint").alias("unbalanced")),
        losses.select("delivery_id", sum((F.col(c) for c in losses.columns[2:]), F.col(losses.columns[1])).alias("lost_values")),
    ]
    counted = points[0].unionByName(points[1], allowMissingColumns=True).unionByName(points[2], allowMissingColumns=True)
    names = {"overdue_customers": "decimal(38,6)", "unbalanced": "bigint", "lost_values": "bigint"}
    sums = counted.join(behind, "delivery_id").groupBy("Entite").agg(*[F.sum(n).alias(n) for n in names])
    whole = compared.join(sums, "Entite", "left").withColumns({n: F.coalesce(F.col(n), F.lit(0)).cast(kind) for n, kind in names.items()})
    return whole.select("Entite", "Exercice", *figures, "revenue_before", "net_result_before", *names, _note().alias("note"))
