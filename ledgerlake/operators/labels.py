"""Labels of deliveries: company number and name, fiscal period, stacking label.

These work on the upload log (one row per delivered file), which is small next
to the ledger lines.  Jobs attach the labels to lines after pre-aggregating
the lines per delivery wherever they can, so the join side stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.names import file_stem, is_siren, period_label, siren_from_stem, year_label
from ledgerlake.functions.text import trim_ws


def period_labels(deliveries: DataFrame) -> DataFrame:
    """delivery_id, period_label from the closing date at the end of the file name."""
    return deliveries.select("delivery_id", period_label(file_stem("path")).alias("period_label"))


def siren_labels(deliveries: DataFrame) -> DataFrame:
    """delivery_id, siren from the start of the file name, and whether the declared number is well formed."""
    return deliveries.select(
        "delivery_id",
        siren_from_stem(file_stem("path")).alias("siren"),
        is_siren("declared_siren").alias("declared_valid"),
    )


def year_labels(deliveries: DataFrame) -> DataFrame:
    """delivery_id, label: a year written in the file name, else the file's ordinal in its batch."""
    return deliveries.select("delivery_id", year_label(file_stem("path"), "position").alias("label"))


def resolve_batch_labels(deliveries: DataFrame) -> DataFrame:
    """Stacking label per delivery.

    A batch where every file has an explicit (non-blank) label uses them; a
    batch where none has uses the year found in each file name; a batch where
    only some have one cannot be stacked: all its deliveries get a null label
    and ``resolved`` false.
    """
    explicit = F.nullif(trim_ws("label"), F.lit(""))
    d = deliveries.select(
        "delivery_id", "batch_id", "label_mode", explicit.alias("explicit"),
        year_label(file_stem("path"), "position").alias("derived"),
    )
    counts = d.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("files"), F.count("explicit").alias("labelled")
    )
    j = d.join(counts, "batch_id")
    resolved = (F.col("labelled") == 0) | (F.col("labelled") == F.col("files"))
    label = (
        F.when(F.col("labelled") == F.col("files"), F.col("explicit"))
        .when(F.col("labelled") == 0, F.col("derived"))
    )
    return j.select("delivery_id", "batch_id", "label_mode", label.alias("label"), resolved.alias("resolved"))


def company_name_lookup(deliveries: DataFrame, registry: DataFrame) -> DataFrame:
    """delivery_id, siren, company_name through the registry; full name preferred over legal name."""
    s = deliveries.select(
        "delivery_id",
        F.coalesce(
            siren_from_stem(file_stem("path")),
            F.when(is_siren("declared_siren"), F.col("declared_siren")),
        ).alias("siren"),
    )
    names = registry.select(
        "siren",
        F.coalesce(F.nullif("nom_complet", F.lit("")), F.nullif("nom_raison_sociale", F.lit(""))).alias("company_name"),
    )
    return s.join(names, "siren", "left").select("delivery_id", "siren", "company_name")


def delivery_sectors(deliveries: DataFrame, registry: DataFrame) -> DataFrame:
    """delivery_id, siren, activite_principale of the registered company (null when unknown)."""
    s = company_name_lookup(deliveries, registry).select("delivery_id", "siren")
    return s.join(registry.select("siren", "activite_principale"), "siren", "left").select(
        "delivery_id", "siren", "activite_principale"
    )


def company_period_labels(deliveries: DataFrame, registry: DataFrame) -> DataFrame:
    """delivery_id, Entite, Exercice: typed values win, else the registered name and the period in the file name."""
    names = company_name_lookup(deliveries, registry)
    d = deliveries.select(
        "delivery_id",
        F.nullif(trim_ws("entity_label"), F.lit("")).alias("typed_entity"),
        F.nullif(trim_ws("period_label"), F.lit("")).alias("typed_period"),
        period_label(file_stem("path")).alias("name_period"),
    )
    return d.join(names, "delivery_id", "left").select(
        "delivery_id",
        F.coalesce("typed_entity", "company_name").alias("Entite"),
        F.coalesce("typed_period", "name_period").alias("Exercice"),
    )


def output_base_names(deliveries: DataFrame) -> DataFrame:
    """batch_id, files, base_name: the single file's stem, else 'cumul_<files>_FEC'."""
    agg = deliveries.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("files"), F.min(file_stem("path")).alias("only_stem")
    )
    name = F.when(F.col("files") == 1, F.col("only_stem")).otherwise(
        F.concat(F.lit("cumul_"), F.col("files").cast("string"), F.lit("_FEC"))
    )
    return agg.select("batch_id", "files", name.alias("base_name"))
