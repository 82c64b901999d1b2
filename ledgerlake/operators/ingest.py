"""Typed, enriched and labelled ledger lines from delivered files.

Combines format detection, the line scan, typing and enrichment into the
table an ingestion job writes, plus the per-file reports and the quarantine
list that go with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.names import file_name
from ledgerlake.functions.text import trim_ws
from ledgerlake.operators.controls import money
from ledgerlake.operators.enrich import enrich
from ledgerlake.operators.joins import join_small
from ledgerlake.operators.lines import null_typed_column, typed_column
from ledgerlake.schema import NORM_COLUMNS, STEP_DESCRIPTIONS
from ledgerlake.sources import files as fl


def typed_file_lines(scanned: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """delivery_id, line_no, the columns ``keep`` and the 18 norm columns typed; a column absent from the header stays null."""
    lead = ["delivery_id", "line_no", *(keep or [])]
    present = {n: F.col(f"_present_{n}") for n in NORM_COLUMNS}
    raw = scanned.select(
        *lead, *[fl.field_of(n) for n in NORM_COLUMNS],
        *[(F.col(f"_at_{n}") > 0).alias(f"_present_{n}") for n in NORM_COLUMNS],
    )
    cols = [F.when(present[n], typed_column(n)).otherwise(null_typed_column(n)).alias(n) for n in NORM_COLUMNS]
    return raw.select(*lead, *cols)


def loadable_files(detected: DataFrame) -> DataFrame:
    """Files recognised with all four critical columns in their header."""
    return detected.where((F.col("status") == "ok") & fl.has_critical_columns("header_columns"))


def labelled_enrichment(typed: DataFrame, labels: DataFrame | None, keep_label: bool = False) -> DataFrame:
    """Enrich typed lines; ``labels`` (delivery_id, label_mode, label) fills Exercice or Entite.

    With ``keep_label`` the stacking label stays as a last column (for partitioned writes).
    """
    if labels is None:
        return enrich(typed)
    j = join_small(typed, labels.select("delivery_id", "label_mode", "label"), "delivery_id")
    mode = F.col("label_mode")
    out = enrich(
        j,
        entite=F.when(mode == "entite", F.col("label")),
        exercice=F.when(mode == "exercice", F.col("label")),
    )
    out = out.drop("label_mode")
    return out if keep_label else out.drop("label")


def step_log(names: Column) -> Column:
    """Array of (nom, description, horodatage) for an array of step names, stamped now in UTC."""
    desc = F.create_map(*[F.lit(x) for kv in STEP_DESCRIPTIONS.items() for x in kv])
    return F.transform(names, lambda n: F.struct(n.alias("nom"), desc[n].alias("description"), utc_now().alias("horodatage")))


def utc_now() -> Column:
    return F.expr("date_format(to_utc_timestamp(current_timestamp(), current_timezone()), \"yyyy-MM-dd'T'HH:mm:ss'+00:00'\")")


def file_manifest_with_digests(files: DataFrame) -> DataFrame:
    """Checkpointed manifest: detection results plus path, length and SHA-256 of every file.

    Content is read once here for detection and digest together.
    """
    f = files.select("delivery_id", "path", "length", F.sha2(F.col("content"), 256).alias("sha256"), "content")
    return fl.file_manifest(f, keep=["delivery_id", "path", "length", "sha256"])


def reports_from(manifest: DataFrame, typed: DataFrame, steps: Column | None = None) -> DataFrame:
    """Diagnostic reports of the files in ``manifest`` from their typed lines.

    ``typed`` holds delivery_id, JournalCode, EcritureDate, Debit and Credit of
    each body line (typed, a column absent from the header being null).
    """
    per_j = typed.groupBy("delivery_id", trim_ws("JournalCode").alias("j")).agg(
        F.count(F.lit(1)).alias("n"), F.min("EcritureDate").alias("dmin"), F.max("EcritureDate").alias("dmax"),
        F.sum("Debit").alias("d"), F.sum("Credit").alias("c"),
    )
    tot = per_j.groupBy("delivery_id").agg(
        F.sum("n").alias("nb_lignes"), F.min("dmin").alias("periode_min"), F.max("dmax").alias("periode_max"),
        (F.count("j") + F.max(F.col("j").isNull().cast("int"))).alias("nb_journaux"),
        F.sum("d").alias("d"), F.sum("c").alias("c"),
    )
    j = manifest.join(tot, "delivery_id", "left")

    def has(n: str) -> Column:
        return F.array_contains(F.col("header_columns"), n)

    log = steps if steps is not None else F.array(F.lit("lecture_fec"))
    d = F.coalesce(F.col("d"), F.lit(0))
    c = F.coalesce(F.col("c"), F.lit(0))
    return j.select(
        "delivery_id",
        file_name("path").alias("fichier_source"),
        F.col("path").alias("fichier_chemin"),
        F.round(F.col("length").cast("decimal(20,0)") / F.lit(1048576), 2).cast("decimal(12,2)").alias("fichier_taille_mo"),
        F.col("sha256").alias("fichier_sha256"),
        F.col("encoding").alias("encodage_detecte"),
        fl.separator_name("separator").alias("separateur_detecte"),
        F.coalesce(F.col("nb_lignes"), F.lit(0)).cast("bigint").alias("nb_lignes"),
        F.size("header_columns").cast("bigint").alias("nb_colonnes"),
        F.col("header_columns").alias("colonnes_presentes"),
        fl.missing_norm_columns("header_columns").alias("colonnes_manquantes"),
        F.when(has("EcritureDate"), F.col("periode_min")).alias("periode_min"),
        F.when(has("EcritureDate"), F.col("periode_max")).alias("periode_max"),
        F.when(has("JournalCode"), F.coalesce("nb_journaux", F.lit(0))).cast("bigint").alias("nb_journaux"),
        F.when(has("Debit"), money(d)).alias("total_debit"),
        F.when(has("Credit"), money(c)).alias("total_credit"),
        F.when(has("Debit") & has("Credit"), money(d - c)).alias("ecart_equilibre"),
        utc_now().alias("horodatage_traitement"),
        step_log(log).alias("transformations_appliquees"),
    )


def diagnostic_reports(files: DataFrame, steps: Column | None = None) -> DataFrame:
    """One report per recognised file: provenance, format, column conformance and control totals."""
    ok = file_manifest_with_digests(files).where(F.col("status") == "ok")
    typed = typed_file_lines(fl.scan_lines(files))
    return reports_from(ok, typed, steps)
