"""Profit and loss, trial balance and sector figures from ledger lines.

Income is the credit-minus-debit sum of class 7 accounts, expenses the
debit-minus-credit sum of class 6 accounts.  Lines are reduced to exact
per-delivery partial sums before the labels of their delivery (company,
period, sector) are joined, so the join and the final grouping only see one
small row per delivery and key, however many lines a delivery holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.display import card_heading, euro_text
from ledgerlake.functions.text import parse_amount, parse_date, trim_ws
from ledgerlake.operators.controls import money
from ledgerlake.operators.enrich import account_columns, account_text, calendar_columns, racine
from ledgerlake.operators.joins import join_small
from ledgerlake.operators.lines import distinct_lines
from ledgerlake.schema import MONEY_TYPE

def _income_expense_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines of class 6 or 7 with their class and typed amounts.

    The class filter runs before the distinct: copies of a line share every
    value, so filtering first only shrinks the shuffle.
    """
    cls = racine("CompteNum")
    d = lines.where(cls.isin("6", "7")).select("delivery_id", "line_no", "CompteNum", "Debit", "Credit")
    return distinct_lines(d).select(
        "delivery_id",
        "line_no",
        racine("CompteNum").alias("Racine"),
        account_text("CompteNum").alias("account"),
        parse_amount("Debit").alias("Debit"),
        parse_amount("Credit").alias("Credit"),
    )


def _sum_if(cond, value) -> F.Column:
    return F.sum(F.when(cond, value).otherwise(F.lit(0)))


def pnl_partials(lines: DataFrame) -> DataFrame:
    """Per delivery: exact income, expenses, payroll and bank charges over class 6/7 lines."""
    d = _income_expense_lines(lines)
    six = F.col("Racine") == "6"
    seven = F.col("Racine") == "7"
    expense = F.col("Debit") - F.col("Credit")
    acc = F.col("account")
    return d.groupBy("delivery_id").agg(
        _sum_if(seven, F.col("Credit") - F.col("Debit")).alias("produits"),
        _sum_if(six, expense).alias("charges"),
        _sum_if(acc.startswith("641") | acc.startswith("645"), expense).alias("payroll"),
        _sum_if(acc.startswith("627"), expense).alias("bank_fees"),
    )


def _pnl_select(df: DataFrame, dims: list[str]) -> DataFrame:
    p = money(F.col("produits"))
    c = money(F.col("charges"))
    return df.select(*dims, p.alias("Produits"), c.alias("Charges"), money(p - c).alias("Resultat"))


def pnl_by(lines: DataFrame, labels: DataFrame | None, dims: list[str]) -> DataFrame:
    """Profit and loss grouped by label columns ``dims`` (a subset of Entite, Exercice).

    Groups without any class 6 or 7 line give no row; a null label is a group
    of its own.  With no dimension the result is exactly one row, zeros when
    there is no income or expense line.
    """
    partials = pnl_partials(lines)
    if not dims:
        g = partials.agg(
            F.coalesce(F.sum("produits"), F.lit(0)).alias("produits"),
            F.coalesce(F.sum("charges"), F.lit(0)).alias("charges"),
        )
        return _pnl_select(g, [])
    j = partials.join(labels.select("delivery_id", *dims), "delivery_id", "left")
    g = j.groupBy(*dims).agg(F.sum("produits").alias("produits"), F.sum("charges").alias("charges"))
    return _pnl_select(g, dims)


def pnl_of_ledger(ledger: DataFrame) -> DataFrame:
    """Profit and loss per company and period of an enriched ledger."""
    balance = F.col("Credit") - F.col("Debit")
    sums = ledger.where("Racine in ('6', '7')").groupBy("Entite", "Exercice").agg(
        _sum_if(F.col("Racine") == "7", balance).alias("income"), _sum_if(F.col("Racine") == "6", -balance).alias("expenses"))
    return _pnl_select(sums.select("Entite", "Exercice", F.coalesce("income", F.lit(0)).alias("produits"),
                                   F.coalesce("expenses", F.lit(0)).alias("charges")), ["Entite", "Exercice"])


def pnl_where_enriched(ledger: DataFrame) -> DataFrame:
    """``pnl_of_ledger``, or the same columns without rows for a ledger that lacks a column it needs."""
    missing = {"Racine", "Entite", "Exercice", "Debit", "Credit"} - set(ledger.columns)
    if not missing:
        return pnl_of_ledger(ledger)
    return ledger.sparkSession.createDataFrame([], f"Entite string, Exercice string, Produits {MONEY_TYPE}, Charges {MONEY_TYPE}, Resultat {MONEY_TYPE}")


def pnl_cards(pnl: DataFrame) -> DataFrame:
    """Display rows for profit-and-loss cards per company and period."""
    return pnl.select(
        "Entite",
        "Exercice",
        card_heading("Entite", "Exercice").alias("heading"),
        euro_text("Produits").alias("produits_text"),
        euro_text("Charges").alias("charges_text"),
        euro_text("Resultat").alias("resultat_text"),
        (F.col("Resultat") >= 0).alias("profit"),
    )


def trial_balance(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Per company, period and trimmed account: lines, debit, credit and balance."""
    d = distinct_lines(lines, ["CompteNum", "Debit", "Credit"])
    per = d.groupBy("delivery_id", trim_ws("CompteNum").alias("CompteNum")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(parse_amount("Debit")).alias("debit"),
        F.sum(parse_amount("Credit")).alias("credit"),
    )
    j = per.join(labels.select("delivery_id", "Entite", "Exercice"), "delivery_id", "left")
    g = j.groupBy("Entite", "Exercice", "CompteNum").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("debit").alias("debit"), F.sum("credit").alias("credit")
    )
    return g.select(
        "Entite", "Exercice", "CompteNum", "lines",
        money(F.col("debit")).alias("debit"),
        money(F.col("credit")).alias("credit"),
        money(F.col("debit") - F.col("credit")).alias("solde"),
    )


def monthly_class_balance(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Per company, period, month label and class label: lines and summed line balances."""
    d = distinct_lines(lines, ["CompteNum", "EcritureDate", "Debit", "Credit"])
    solde = F.round(parse_amount("Debit") - parse_amount("Credit"), 2)
    per = d.groupBy(
        "delivery_id",
        calendar_columns(parse_date("EcritureDate"))["Mois"].alias("Mois"),
        account_columns("CompteNum")["ClasseLib"].alias("ClasseLib"),
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum(solde).alias("solde"))
    j = per.join(labels.select("delivery_id", "Entite", "Exercice"), "delivery_id", "left")
    g = j.groupBy("Entite", "Exercice", "Mois", "ClasseLib").agg(
        F.sum("solde").alias("solde"), F.sum("lines").cast("bigint").alias("lines")
    )
    return g.select("Entite", "Exercice", "Mois", "ClasseLib", money(F.col("solde")).alias("solde"), "lines")


def _sector_partials(lines: DataFrame, labels: DataFrame, sectors: DataFrame) -> DataFrame:
    p = pnl_partials(lines)
    return p.join(labels.select("delivery_id", "Exercice"), "delivery_id", "left").join(
        sectors.select("delivery_id", "siren", "activite_principale"), "delivery_id", "left"
    )


def sector_benchmark(lines: DataFrame, labels: DataFrame, sectors: DataFrame) -> DataFrame:
    """Per sector and period: companies, income, expenses and the bank-charge share of expenses."""
    j = _sector_partials(lines, labels, sectors).where(F.col("activite_principale").isNotNull())
    g = j.groupBy("activite_principale", "Exercice").agg(
        F.count_distinct("siren").cast("bigint").alias("companies"),
        F.sum("produits").alias("produits"),
        F.sum("charges").alias("charges"),
        F.sum("bank_fees").alias("bank_fees"),
    )
    share = F.when(F.col("charges") != 0, F.col("bank_fees").cast("double") / F.col("charges").cast("double"))
    return g.select(
        "activite_principale", "Exercice", "companies",
        money(F.col("produits")).alias("Produits"),
        money(F.col("charges")).alias("Charges"),
        share.alias("bank_fee_share"),
    )


def company_ratio_outliers(lines: DataFrame, labels: DataFrame, sectors: DataFrame) -> DataFrame:
    """Payroll-to-income ratio per company and period with its z-score among sector peers."""
    j = _sector_partials(lines, labels, sectors).where(
        F.col("activite_principale").isNotNull() & F.col("Exercice").isNotNull()
    )
    g = j.groupBy("siren", "Exercice", "activite_principale").agg(
        F.sum("payroll").alias("payroll"), F.sum("produits").alias("income")
    ).where(F.col("income") > 0)
    ratio = (F.col("payroll").cast("double") / F.col("income").cast("double"))
    r = g.select("siren", "Exercice", "activite_principale", ratio.alias("payroll_ratio"))
    peers = Window.partitionBy("activite_principale", "Exercice")
    sd = F.stddev_pop("payroll_ratio").over(peers)
    z = F.when(sd != 0, (F.col("payroll_ratio") - F.avg("payroll_ratio").over(peers)) / sd)
    return r.select("siren", "Exercice", "activite_principale", "payroll_ratio", z.alias("z_score"))


def amount_quantiles_by_sector(lines: DataFrame, labels: DataFrame, sectors: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of expense amounts per sector and period."""
    d = _income_expense_lines(lines).where(F.col("Racine") == "6")
    tags = labels.select("delivery_id", "Exercice").join(
        sectors.select("delivery_id", "activite_principale"), "delivery_id"
    ).where(F.col("activite_principale").isNotNull())
    j = join_small(d, tags, "delivery_id")
    amount = F.col("Debit") - F.col("Credit")
    g = j.groupBy("activite_principale", "Exercice").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.percentile_approx(amount, [0.5, 0.9], accuracy).alias("q"),
    )
    return g.select(
        "activite_principale", "Exercice", "lines",
        money(F.col("q")[0]).alias("p50"), money(F.col("q")[1]).alias("p90"),
    )
