"""Matching texts that are nearly equal: company names with the registry, mistyped accounts with known ones.

Neither compares all pairs.  Names meet through their rarest three-character
pieces, accounts through the texts that remain when one character is left out.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlake.functions.text import trim_ws
from ledgerlake.operators.joins import join_small
from ledgerlake.operators.labels import company_name_lookup
from ledgerlake.operators.lines import distinct_lines

NAME_SIMILARITY = 0.7
_SOUND_ACCOUNT = r"^[1-8][0-9]{2,}\z"


def plain_name(name: str | None) -> str | None:
    """A company name in upper-case A-Z and 0-9 between single spaces, without bracketed parts; None if nothing is left."""
    if name is None:
        return None
    letters = unicodedata.normalize("NFD", re.sub(r"\([^)]*\)", "", name))
    text = re.sub("[^A-Z0-9]+", " ", "".join(c for c in letters if not unicodedata.category(c).startswith("M")).upper()).strip()
    return f" {text} " if text else None


@F.pandas_udf(StringType())
def _plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name, na_action="ignore")


def _with_pieces(names: DataFrame) -> DataFrame:
    """Distinct plain names with their distinct three-character pieces."""
    piece = F.transform(F.sequence(F.lit(1), F.length("name") - 2), lambda i: F.substring("name", i, F.lit(3)))
    return names.where("name is not null").select("name").distinct().withColumn("pieces", F.array_distinct(piece))


def similar_names(left: DataFrame, right: DataFrame, threshold: float = NAME_SIMILARITY) -> DataFrame:
    """name, other, similarity: plain names of both sides that share at least ``threshold`` of their pieces.

    Two such names share one of the rarest pieces of each: of n pieces, all but
    the n * threshold most frequent ones and one more.
    """
    left, right = _with_pieces(left), _with_pieces(right)
    frequency = left.unionByName(right).select(F.explode("pieces").alias("piece")).groupBy("piece").count()

    def rarest(names: DataFrame) -> DataFrame:
        order = Window.partitionBy("name").orderBy("count", "piece")
        kept = F.size("pieces") - F.ceil(F.size("pieces") * F.lit(threshold) - F.lit(1e-9)) + 1
        return (names.select("name", "pieces", F.explode("pieces").alias("piece")).join(frequency, "piece")
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= kept).select("name", "pieces", "piece"))

    pairs = rarest(left).join(rarest(right).select(F.col("name").alias("other"), F.col("pieces").alias("other_pieces"), "piece"), "piece")
    shared = F.size(F.array_intersect("pieces", "other_pieces"))
    similarity = shared / (F.size("pieces") + F.size("other_pieces") - shared)
    return (pairs.select("name", "other", "pieces", "other_pieces").distinct()
            .select("name", "other", similarity.alias("similarity")).where(F.col("similarity") >= threshold))


def company_match_by_name(deliveries: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered company most similar in name, for deliveries that came with a typed name but no company number."""
    unknown = company_name_lookup(deliveries, registry).where("siren is null").select("delivery_id")
    typed = deliveries.join(unknown, "delivery_id", "left_semi").select("delivery_id", _plain_names("entity_label").alias("name")).where("name is not null")
    registered = (registry.select("siren", F.explode(F.array("nom_complet", "nom_raison_sociale")).alias("given"))
                  .select("siren", _plain_names("given").alias("other")).where("other is not null"))
    pairs = similar_names(typed.select("name"), registered.select(F.col("other").alias("name")))
    companies = pairs.join(registered, "other").groupBy("name", "siren").agg(F.max("similarity").alias("similarity"))
    best = companies.groupBy("name").agg(F.count(F.lit(1)).alias("candidates"), F.max("similarity").alias("similarity"))
    at_best = companies.join(best, ["name", "similarity"]).groupBy("name").agg(F.min("siren").alias("siren"), F.count(F.lit(1)).alias("ties"))
    found = best.join(at_best, "name").select("name", F.when(F.col("ties") == 1, F.col("siren")).alias("siren"), "similarity", "candidates")
    return typed.join(found, "name", "left").select("delivery_id", "siren", "similarity", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"))


def _without_one(account: Column) -> Column:
    """The text itself and every text with one of its characters left out."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(account)), lambda i: F.concat(F.substring(account, F.lit(1), i - 1), F.substring(account, i + 1, F.length(account))))
    return F.array_distinct(F.concat(F.array(account), shorter))


def one_typing_error(a: Column, b: Column) -> Column:
    """Whether one character inserted, deleted or replaced, or two neighbours swapped, turn ``a`` into ``b``."""
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))) == b)
    return (a != b) & ((F.levenshtein(a, b) == 1) | swapped)


def account_suggestions(lines: DataFrame, deliveries: DataFrame, registry: DataFrame) -> DataFrame:
    """Accounts of a delivery that look mistyped, with the company's sound accounts one typing error away."""
    company = company_name_lookup(deliveries, registry).select(
        "delivery_id", F.coalesce("siren", F.concat(F.lit("delivery "), F.col("delivery_id").cast("string"))).alias("company"))
    counts = (distinct_lines(lines, ["CompteNum"]).groupBy("delivery_id", trim_ws("CompteNum").alias("CompteNum")).agg(F.count(F.lit(1)).alias("lines"))
              .where("CompteNum <> ''"))
    owned = join_small(counts, company, "delivery_id", "left").withColumn(
        "company", F.coalesce("company", F.concat(F.lit("delivery "), F.col("delivery_id").cast("string"))))
    sound = F.col("CompteNum").rlike(_SOUND_ACCOUNT)
    known = owned.where(sound).groupBy("company", F.col("CompteNum").alias("known")).agg(F.sum("lines").alias("known_lines"))
    suspects = owned.where(~sound)
    pairs = (suspects.select("company", "CompteNum").distinct().select("*", F.explode(_without_one(F.col("CompteNum"))).alias("rest"))
             .join(known.select("*", F.explode(_without_one(F.col("known"))).alias("rest")), ["company", "rest"])
             .select("company", "CompteNum", "known", "known_lines").distinct().where(one_typing_error(F.col("CompteNum"), F.col("known"))))
    found = pairs.groupBy("company", "CompteNum").agg(
        F.sort_array(F.collect_list("known")).alias("candidates"), F.min(F.struct((-F.col("known_lines")).alias("order"), "known"))["known"].alias("suggestion"))
    return suspects.join(found, ["company", "CompteNum"], "left").select(
        "delivery_id", "CompteNum", "lines", "suggestion", F.coalesce("candidates", F.array().cast("array<string>")).alias("candidates"))
