"""Sketches of each delivery, kept so that later profiles need not read its lines again.

A delivery leaves one small row: its line count, a HyperLogLog sketch of its
accounts and a KLL sketch of its expense amounts.  Rows merge into profiles of
any company, sector or period.  With the sizes below, account counts lie within
about 2 % of the true ones and quantiles within about 1 % of rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import parse_amount
from ledgerlake.operators.enrich import account_text
from ledgerlake.operators.lines import distinct_lines

ACCOUNT_BITS = 12
AMOUNT_K = 400
QUANTILES = {"p50": 0.5, "p90": 0.9}


def delivery_sketches(lines: DataFrame) -> DataFrame:
    """delivery_id, lines, accounts, amounts: one row per delivery.

    Lines without an account number count as lines only; a delivery without
    expense lines has a null ``amounts``.
    """
    account = F.nullif(account_text("CompteNum"), F.lit(""))
    expense = F.when(account.startswith("6"), parse_amount("Debit") - parse_amount("Credit")).cast("double")
    values = distinct_lines(lines, ["CompteNum", "Debit", "Credit"]).select("delivery_id", account.alias("account"), expense.alias("expense"))
    sketches = values.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg("account", ACCOUNT_BITS).alias("accounts"),
        F.count("expense").alias("expenses"), F.kll_sketch_agg_double("expense", AMOUNT_K).alias("amounts"))
    return sketches.select("delivery_id", "lines", "accounts", F.when(F.col("expenses") > 0, F.col("amounts")).alias("amounts"))


def merged_profile(sketches: DataFrame, groups: DataFrame, by: list[str]) -> DataFrame:
    """Deliveries, lines, estimated accounts and expense quantiles per ``by``, from ``groups`` (delivery_id and the columns ``by``)."""
    merged = sketches.join(groups.select("delivery_id", *by), "delivery_id").groupBy(*by).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("lines").alias("lines"), F.hll_union_agg("accounts").alias("accounts"),
        F.count("amounts").alias("filled"), F.kll_merge_agg_double("amounts").alias("amounts"))
    return merged.select(*by, "deliveries", "lines", F.hll_sketch_estimate("accounts").alias("accounts"), *[
        F.when(F.col("filled") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(rank))).alias(name) for name, rank in QUANTILES.items()])
