"""Audit dimensions derived from typed ledger lines.

Each helper returns column expressions, and ``enrich`` attaches all of them in
one projection, so Catalyst collapses them with the typing step into a single
code-generated pass over the rows.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import col_of, trim_ws
from ledgerlake.schema import (
    CLASS_LABELS,
    ENRICHED_ORDER,
    LINE_KEY,
    MONEY_TYPE,
    MONTH_LABELS,
    UNKNOWN_CLASS,
    UNKNOWN_CLASS_LABEL,
    UNKNOWN_MONTH_LABEL,
)



def _class_map() -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(CLASS_LABELS.items())])


def _month_map() -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(MONTH_LABELS.items())])


def account_text(compte: Column | str) -> Column:
    """Account number trimmed, null read as ''."""
    return F.coalesce(trim_ws(compte), F.lit(""))


def racine(compte: Column | str) -> Column:
    """Account class: first character if it is a digit 1-8, else '?'."""
    first = F.substring(account_text(compte), 1, 1)
    return F.when(first.isin(*CLASS_LABELS.keys()), first).otherwise(F.lit(UNKNOWN_CLASS))


def account_columns(compte: Column | str = "CompteNum") -> dict[str, Column]:
    a = account_text(compte)
    root = racine(compte)
    return {
        "Racine": root,
        "ClasseLib": F.coalesce(_class_map()[root], F.lit(UNKNOWN_CLASS_LABEL)),
        "Sous_Racine": F.when(F.char_length(a) >= 2, F.substring(a, 1, 2)).otherwise(F.lit("??")),
        "Racine_3": F.when(F.char_length(a) >= 3, F.substring(a, 1, 3)).otherwise(F.lit("???")),
    }


def calendar_columns(date: Column | str = "EcritureDate") -> dict[str, Column]:
    d = col_of(date)
    return {
        "Annee": F.year(d),
        "Trimestre": F.concat(F.lit("T"), F.quarter(d).cast("string")),
        "Mois": F.coalesce(_month_map()[F.month(d)], F.lit(UNKNOWN_MONTH_LABEL)),
    }


def balance_columns(debit: Column | str = "Debit", credit: Column | str = "Credit") -> dict[str, Column]:
    d, c = col_of(debit), col_of(credit)
    return {
        "Solde": F.round(d - c, 2).cast(MONEY_TYPE),
        "Montant": F.round(c - d, 2).cast(MONEY_TYPE),
        "Sens": F.when(d > c, F.lit("D")).when(c > d, F.lit("C")).otherwise(F.lit("=")),
    }


def order_columns(df: DataFrame) -> DataFrame:
    """Identity first, then the audit column order; unknown columns last, in their order."""
    lead = [c for c in LINE_KEY if c in df.columns]
    known = [c for c in ENRICHED_ORDER if c in df.columns and c not in lead]
    rest = [c for c in df.columns if c not in lead and c not in known]
    return df.select(*lead, *known, *rest)


def enrich(typed: DataFrame, entite: Column | str | None = None, exercice: Column | str | None = None) -> DataFrame:
    """Attach labels and derived audit columns in one pass, then order the columns.

    ``entite`` and ``exercice`` are a constant label or a column expression; a
    missing label gives a null column so every enriched table has one schema.
    """
    def label(v: Column | str | None) -> Column:
        if v is None:
            return F.lit(None).cast("string")
        return v if isinstance(v, Column) else F.lit(v)

    derived: dict[str, Column] = {"Entite": label(entite), "Exercice": label(exercice)}
    derived.update(account_columns())
    derived.update(calendar_columns())
    derived.update(balance_columns())
    base = [F.col(c) for c in typed.columns if c not in derived]
    return order_columns(typed.select(*base, *[v.alias(k) for k, v in derived.items()]))
