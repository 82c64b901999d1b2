"""Batch jobs that write: ingestion of delivered files and split lines, and exports.

Each ``run_*`` function takes its inputs as DataFrames and an output folder,
writes everything it must (lines, quarantine, reports, provenance) and
returns the paths it wrote.  Writes replace the whole output, so a rerun
leaves the same content: Spark commits a write only when the whole job
succeeded.  With ``resume`` a rerun over the same input keeps the tables that
a stopped run had completed and writes only the others.

The functions named after a report take a Spark session and the folder of
the delivery tables, run the job into a new run folder and return the written
table read back.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.display import month_span, short_decimal
from ledgerlake.functions.names import file_name, file_stem
from ledgerlake.operators import ingest, labels, review
from ledgerlake.operators.clustering import clustered
from ledgerlake.operators.joins import join_small
from ledgerlake.operators.pnl import pnl_of_ledger
from ledgerlake.operators.enrich import enrich
from ledgerlake.operators.lines import distinct_lines, typed_lines
from ledgerlake.operators.ordinal import sheet_parts
from ledgerlake.operators.review import total
from ledgerlake.plans.line_reports import STACKING_ORDER, stacking_order
from ledgerlake.plans.sinks import write_ledger
from ledgerlake.plans.workspace import ensure_checkpoint_dir, is_complete, run_folder
from ledgerlake.schema import ENRICH_STEPS, SHEET_ROW_LIMIT, SHEET_SLICE_ROWS
from ledgerlake.sources import files as fl
from ledgerlake.sources.tables import company_registry, deliveries, delivered_files, fec_lines, ledger_folder


def _field(name: str, kind: str) -> T.StructField:
    types = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(), "date": T.DateType(),
             "amount": T.DecimalType(20, 6), "money": T.DecimalType(18, 2)}
    return T.StructField(name, types[kind], True)


# Columns and types of an enriched, labelled ledger line.
ENRICHED_SCHEMA = T.StructType([_field(n, k) for n, k in [
    ("delivery_id", "bigint"), ("line_no", "bigint"), ("Entite", "string"), ("Exercice", "string"),
    ("Racine", "string"), ("ClasseLib", "string"), ("Sous_Racine", "string"), ("Racine_3", "string"),
    ("Annee", "int"), ("Trimestre", "string"), ("Mois", "string"), ("JournalCode", "string"),
    ("JournalLib", "string"), ("EcritureNum", "string"), ("EcritureDate", "date"), ("CompteNum", "string"),
    ("CompteLib", "string"), ("CompAuxNum", "string"), ("CompAuxLib", "string"), ("PieceRef", "string"),
    ("PieceDate", "date"), ("EcritureLib", "string"), ("Debit", "amount"), ("Credit", "amount"),
    ("Solde", "money"), ("Montant", "money"), ("Sens", "string"), ("EcritureLet", "string"),
    ("DateLet", "date"), ("ValidDate", "date"), ("Montantdevise", "amount"), ("Idevise", "string"),
]])
ENRICHED_COLUMNS = ENRICHED_SCHEMA.fieldNames()

# Columns that enrichment adds to those of the file, labels aside.
DERIVED_COLUMNS = ["Racine", "ClasseLib", "Sous_Racine", "Racine_3", "Annee", "Trimestre", "Mois", "Solde", "Montant", "Sens"]


def gathered_lines(lines: DataFrame, partition_by: list[str]) -> DataFrame:
    """Enriched lines dealt to the tasks that write them, by the values of ``partition_by``.

    Adaptive execution splits a very large partition value over several tasks
    and packs small ones together, so each value gets a few files of a sensible
    size instead of one small file per task and value, and a hot value never
    lands in one task.  Derived columns follow from the others, so they are
    computed after the shuffle and the sort instead of being moved.
    """
    dealt = lines.drop(*DERIVED_COLUMNS).hint("rebalance", *partition_by).sortWithinPartitions(*partition_by)
    return enrich(dealt, entite=F.col("Entite"), exercice=F.col("Exercice"))


def _write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, resume: bool = False) -> str:
    """Snappy Parquet, replacing the whole table (a full recompute leaves no stale partition behind).

    With ``partition_by``, ``df`` holds enriched lines, which are gathered by it first.
    """
    if resume and is_complete(df.sparkSession, path):
        return path
    if partition_by:
        df = gathered_lines(df, partition_by)
    return write_ledger(df, path, "parquet", partition_by)


def _write_json(df: DataFrame, path: str, resume: bool = False) -> str:
    if resume and is_complete(df.sparkSession, path):
        return path
    return write_ledger(df, path, "json")


def partition_name(value: Column) -> Column:
    """A folder name for any text: its first readable characters and a hash of the whole.

    Labels and file names are free text of any length, which folder names may not be.
    """
    readable = F.substring(F.regexp_replace(value, r"[^0-9A-Za-z._-]+", "_"), 1, 60)
    return F.coalesce(F.concat(readable, F.lit("-"), F.lower(F.hex(F.xxhash64(value)))), F.lit("none"))


def read_back(spark: SparkSession, path: str, partition_columns: list[str] | None = None) -> DataFrame:
    """Read a written enriched-lines table with its declared schema, in the enriched column order.

    Partition columns are read as text; an empty table reads back as an empty DataFrame.
    """
    extra = [c for c in (partition_columns or []) if c not in ENRICHED_COLUMNS]
    schema = T.StructType(list(ENRICHED_SCHEMA.fields) + [T.StructField(c, T.StringType(), True) for c in extra])
    return spark.read.schema(schema).parquet(path)


# Delivered files ---------------------------------------------------------------------------------

def read_delivered_files(files: DataFrame, out: str, resume: bool = False) -> tuple[DataFrame, DataFrame]:
    """(manifest, body lines of the loadable files), with the files' bytes read and decoded once.

    The decoded lines are kept as the table ``delivered`` in ``out``, compressed
    by column; both results read it, and so does a resumed run.
    """
    spark, rows = files.sparkSession, fl.delivered_rows(files)
    path = _write_parquet(rows, os.path.join(out, "delivered"), resume=resume)
    rows = spark.read.schema(rows.schema).parquet(path)
    ensure_checkpoint_dir(spark)
    return fl.files_of(rows).checkpoint(), fl.lines_of(rows, loadable_only=True)


def delivered_file_plan(files: DataFrame, delivery_log: DataFrame, use_batch_labels: bool = True):
    """``manifest_plan`` of files (delivery_id, path, length, content) whose lines are not needed."""
    return manifest_plan(ingest.file_manifest_with_digests(files), delivery_log, use_batch_labels)


def manifest_plan(manifest: DataFrame, delivery_log: DataFrame, use_batch_labels: bool = True):
    """Manifest, accepted files with their labels, and the quarantine list.

    With batch labels, a file is accepted when it is recognised, has the four
    critical columns and its batch's labels resolve; otherwise only the first
    two conditions apply.
    """
    loadable = ingest.loadable_files(manifest)
    rejected = fl.rejected_files(manifest)
    if use_batch_labels:
        resolved = labels.resolve_batch_labels(delivery_log)
        accepted = loadable.join(resolved.where(F.col("resolved")).select("delivery_id", "batch_id", "label_mode", "label"), "delivery_id")
        unresolved = loadable.join(accepted.select("delivery_id"), "delivery_id", "left_anti").select(
            "delivery_id", "path", F.lit("unresolved_batch_labels").alias("reason"),
            F.array().cast("array<string>").alias("missing_critical"),
        )
        quarantine = rejected.unionByName(unresolved)
    else:
        accepted = loadable.select("*", F.lit(None).cast("string").alias("batch_id"),
                                   F.lit(None).cast("string").alias("label_mode"), F.lit(None).cast("string").alias("label"))
        quarantine = rejected
    return manifest, accepted, quarantine


def enriched_file_lines(files: DataFrame, accepted: DataFrame | None) -> DataFrame:
    """``enriched_scan`` of files that are read for their lines only."""
    return enriched_scan(fl.scan_lines(files, loadable_only=True), accepted)


def enriched_scan(scanned: DataFrame, accepted: DataFrame | None) -> DataFrame:
    """Typed and enriched lines of the loadable files: all of them with their path, or the accepted ones with their label."""
    if accepted is None:
        return ingest.labelled_enrichment(ingest.typed_file_lines(scanned, keep=["path"]), None)
    return ingest.labelled_enrichment(ingest.typed_file_lines(scanned), accepted.select("delivery_id", "label_mode", "label"), keep_label=True)


def provenance(accepted: DataFrame, line_counts: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Per batch with two or more loaded files: each file's name, label, digest and rows, and the stacking mode."""
    d = accepted.select("delivery_id", "path", "sha256", "batch_id", "label_mode", "label").join(
        delivery_log.select("delivery_id", "position"), "delivery_id", "left"
    ).join(line_counts, "delivery_id", "left")
    entry = F.struct(
        F.col("position"), F.col("delivery_id"),
        F.struct(file_name("path").alias("nom"), F.col("label").alias("libelle"), F.col("sha256").alias("sha256"),
                 F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lignes")).alias("f"),
    )
    g = d.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.first("label_mode").alias("mode_cumul"), F.array_sort(F.collect_list(entry)).alias("e")
    ).where(F.col("n") >= 2)
    return g.select("batch_id", "mode_cumul", F.col("e.f").alias("fichiers_sources_cumules"))


def transformation_steps(accepted: DataFrame) -> DataFrame:
    """Per batch with loaded files: the ordered names of the steps applied to its ledger."""
    g = accepted.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.first("label_mode").alias("mode"),
        F.max(F.col("label").isNotNull() & (F.col("label") != "")).alias("explicit"),
    )
    head = (
        F.when(F.col("n") >= 2, F.array(F.lit("lecture_fec_multi"), F.lit("cumul_fec")))
        .when((F.col("mode") == "entite") & F.col("explicit"), F.array(F.lit("lecture_fec"), F.lit("ajout_entite")))
        .otherwise(F.array(F.lit("lecture_fec")))
    )
    steps = F.concat(head, F.array(*[F.lit(s) for s in ENRICH_STEPS]))
    return g.select("batch_id", steps.alias("steps"))


def explicit_labels(delivery_log: DataFrame) -> DataFrame:
    """delivery_id, explicit: whether the upload came with a typed (non-blank) label."""
    from ledgerlake.functions.text import is_blank
    return delivery_log.select("delivery_id", (~is_blank("label")).alias("explicit"))


def _report_inputs(written: DataFrame) -> DataFrame:
    return written.select("delivery_id", "JournalCode", "EcritureDate", "Debit", "Credit")


def run_delivered_files_job(files: DataFrame, delivery_log: DataFrame, out: str, resume: bool = False) -> dict[str, str]:
    """Ingest delivered files into one enriched, labelled table partitioned by label, with quarantine and reports."""
    spark = files.sparkSession
    manifest, scanned = read_delivered_files(files, out, resume)
    _, accepted, quarantine = manifest_plan(manifest, delivery_log)
    lines = enriched_scan(scanned, accepted)
    paths = {"lines": _write_parquet(lines.withColumn("label", partition_name(F.col("label"))), os.path.join(out, "lines"), ["label"], resume)}
    paths["quarantine"] = _write_parquet(quarantine, os.path.join(out, "quarantine"), resume=resume)
    written = read_back(spark, paths["lines"], ["label"])
    counts = written.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("lines"))
    paths["provenance"] = _write_json(provenance(accepted, counts, delivery_log), os.path.join(out, "provenance"), resume)
    with_explicit = accepted.join(explicit_labels(delivery_log), "delivery_id", "left")
    steps = transformation_steps(with_explicit.select("delivery_id", "batch_id", "label_mode",
                                                      F.when(F.col("explicit"), F.col("label")).alias("label")))
    paths["transformations"] = _write_json(steps, os.path.join(out, "transformations"), resume)
    # Each file's report carries the steps applied to its batch.
    per_file = accepted.join(steps, "batch_id", "left").drop("batch_id", "label_mode", "label")
    reports = ingest.reports_from(per_file, _report_inputs(written), steps=F.col("steps"))
    paths["reports"] = _write_json(reports, os.path.join(out, "reports"), resume)
    return paths


def ingest_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Batch ingestion of delivered files; returns the written enriched lines."""
    files = delivered_files(spark, folder, ["delivery_id", "path", "length", "content"])
    out = run_folder(spark, "ingest_delivered_files")
    paths = run_delivered_files_job(files, deliveries(spark, folder), out)
    return read_back(spark, paths["lines"], ["label"]).select(*ENRICHED_COLUMNS)


def batch_run_summary_of(files: DataFrame, delivery_log: DataFrame, out: str) -> DataFrame:
    """Result screen of each batch with loaded files: lines, columns, period, balance, digests and result per label.

    Lines are reduced to one row per file in the pass that reads them; batches are summed from those rows.
    """
    manifest, scanned = read_delivered_files(files, out)
    _, accepted, _ = manifest_plan(manifest, delivery_log)
    balance, root = F.col("Credit") - F.col("Debit"), F.col("Racine")
    per_file = enriched_scan(scanned, accepted).groupBy("delivery_id", "Entite", "Exercice").agg(
        F.count(F.lit(1)).alias("lines"), F.min("EcritureDate").alias("first_day"), F.max("EcritureDate").alias("last_day"),
        F.sum(-balance).alias("gap"), F.sum(F.when(root == "7", balance)).alias("income"), F.sum(F.when(root == "6", -balance)).alias("expenses"))
    sums = per_file.join(accepted.select("delivery_id", "batch_id"), "delivery_id").checkpoint()
    nothing = F.lit(0)
    income, expenses = total(F.coalesce(F.sum("income"), nothing)), total(F.coalesce(F.sum("expenses"), nothing))
    labelled = sums.where(F.coalesce("income", "expenses").isNotNull()).groupBy("batch_id", "Entite", "Exercice").agg(
        income.alias("Produits"), expenses.alias("Charges"), (income - expenses).cast("decimal(38,2)").alias("Resultat"))
    results = labelled.groupBy("batch_id").agg(F.sort_array(F.collect_list(F.struct("Entite", "Exercice", "Produits", "Charges", "Resultat"))).alias("resultats"))
    totals = sums.groupBy("batch_id").agg(F.sum("lines").alias("lignes"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
                                          F.sum("gap").alias("gap"))

    label_name = F.when(F.col("label").isNotNull(), F.when(F.col("label_mode") == "entite", "Entite").when(F.col("label_mode") == "exercice", "Exercice"))
    batches = accepted.join(delivery_log.select("delivery_id", "position"), "delivery_id").groupBy("batch_id").agg(
        F.array_distinct(F.flatten(F.collect_list("header_columns"))).alias("headers"), F.collect_set(label_name).alias("labels"),
        F.floor(F.avg(F.size("header_columns"))).alias("delivered"),
        F.sort_array(F.collect_list(F.struct("position", "delivery_id", F.substring("sha256", 1, 16).alias("digest")))).alias("digests"))
    columns = F.size(F.array_union(F.array_union("headers", F.array(*[F.lit(c) for c in DERIVED_COLUMNS])), "labels")).cast("bigint")
    return batches.join(totals, "batch_id", "left").join(results, "batch_id", "left").select(
        "batch_id", F.coalesce("lignes", nothing).cast("bigint").alias("lignes"), columns.alias("colonnes"), (columns - F.col("delivered")).alias("colonnes_ajoutees"),
        month_span("first_day", "last_day").alias("periode"), total(F.coalesce("gap", nothing)).alias("ecart_equilibre"),
        F.col("digests.digest").alias("empreintes"), F.coalesce("resultats", F.array().cast(results.schema["resultats"].dataType)).alias("resultats"))


def batch_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Result screen of each batch run over the delivered files."""
    return batch_run_summary_of(delivered_files(spark, folder, ["delivery_id", "path", "length", "content"]), deliveries(spark, folder),
                                run_folder(spark, "batch_run_summary"))


def run_each_file_job(files: DataFrame, delivery_log: DataFrame, out: str, resume: bool = False) -> dict[str, str]:
    """Single-file runs: every loadable file on its own, no labels, one output per delivery named by the file's stem."""
    spark = files.sparkSession
    manifest, scanned = read_delivered_files(files, out, resume)
    _, accepted, quarantine = manifest_plan(manifest, delivery_log, use_batch_labels=False)
    output = F.concat(partition_name(file_stem("path")), F.lit("-"), F.col("delivery_id").cast("string"))
    named = enriched_scan(scanned, None).select(*ENRICHED_COLUMNS, output.alias("output_name"))
    paths = {"lines": _write_parquet(named, os.path.join(out, "lines"), ["output_name"], resume)}
    paths["quarantine"] = _write_parquet(quarantine, os.path.join(out, "quarantine"), resume=resume)
    written = read_back(spark, paths["lines"], ["output_name"])
    reports = ingest.reports_from(accepted.drop("batch_id", "label_mode", "label"), _report_inputs(written))
    paths["reports"] = _write_json(reports, os.path.join(out, "reports"), resume)
    return paths


def ingest_each_file(spark: SparkSession, folder: str) -> DataFrame:
    """Every loadable file on its own, without labels; returns the written enriched lines."""
    files = delivered_files(spark, folder, ["delivery_id", "path", "length", "content"])
    out = run_folder(spark, "ingest_each_file")
    paths = run_each_file_job(files, deliveries(spark, folder), out)
    return read_back(spark, paths["lines"], ["output_name"]).select(*ENRICHED_COLUMNS)


RUN_REPORT_SCHEMA = (
    "delivery_id bigint, nom string, societe string, exercice string, sha256 string, encodage string, separateur string, "
    "lignes bigint, periode_min date, periode_max date, nb_journaux bigint, total_debit decimal(38,2), total_credit decimal(38,2), "
    "ecart_equilibre decimal(38,2), etapes array<string>, mode_cumul string, "
    "transformations array<struct<nom:string,description:string,horodatage:string>>")


def run_report(accepted: DataFrame, file_labels: DataFrame, journals: DataFrame) -> DataFrame:
    """Report of a company-and-period run: one row per source file and one for the whole run.

    ``journals`` holds the partial sums of ``journal_totals``.  The run's row
    has no delivery_id and carries the stacking mode and the log of its steps.
    """
    names = ["lecture_fec", *(["cumul_fec"] if accepted.count() >= 2 else []), "enrichissement", "export"]
    steps = F.array(*[F.lit(n) for n in names])
    figures = ["lignes", "periode_min", "periode_max", "nb_journaux", "total_debit", "total_credit", "ecart_equilibre"]
    per_file = accepted.join(file_labels, "delivery_id", "left").join(ledger_totals(journals, ["delivery_id"]), "delivery_id", "left").select(
        "delivery_id", file_name("path").alias("nom"), F.col("Entite").alias("societe"), F.col("Exercice").alias("exercice"), "sha256",
        F.col("encoding").alias("encodage"), fl.separator_name("separator").alias("separateur"), *figures)
    whole = ledger_totals(journals, []).select(*figures, steps.alias("etapes"), F.lit("societe_exercice").alias("mode_cumul"),
                                               ingest.step_log(steps).alias("transformations"))
    rows = per_file.unionByName(whole, allowMissingColumns=True)
    counted = [f for f in figures if not f.startswith("periode")]
    return rows.fillna(0, [c for c in counted if c in ("lignes", "nb_journaux")]).withColumns(
        {c: F.coalesce(F.col(c), F.lit(0).cast("decimal(38,2)")) for c in counted if c not in ("lignes", "nb_journaux")})


def run_company_period_job(files: DataFrame, delivery_log: DataFrame, registry: DataFrame, out: str, resume: bool = False) -> dict[str, str]:
    """Web-form flow at scale: label every loadable file by company and period, stack, write, report."""
    spark = files.sparkSession
    manifest, scanned = read_delivered_files(files, out, resume)
    _, accepted, quarantine = manifest_plan(manifest, delivery_log, use_batch_labels=False)
    typed = ingest.typed_file_lines(scanned)
    named = labels.company_period_labels(delivery_log, registry)
    lines = enrich(join_small(typed, named, "delivery_id", "left"), entite=F.col("Entite"), exercice=F.col("Exercice"))
    paths = {"lines": _write_parquet(lines, os.path.join(out, "lines"), resume=resume)}
    paths["quarantine"] = _write_parquet(quarantine, os.path.join(out, "quarantine"), resume=resume)
    journals = journal_totals(read_back(spark, paths["lines"]), ["Entite", "Exercice", "Racine"])
    paths["journals"] = _write_parquet(journals, os.path.join(out, "journals"), resume=resume)
    report = run_report(accepted, named, spark.read.schema(journals.schema).parquet(paths["journals"]))
    paths["report"] = _write_json(report, os.path.join(out, "report"), resume)
    return paths


def _company_period_run(spark: SparkSession, folder: str, name: str) -> dict[str, str]:
    files = delivered_files(spark, folder, ["delivery_id", "path", "length", "content"])
    return run_company_period_job(files, deliveries(spark, folder), company_registry(spark, folder), run_folder(spark, name))


def company_period_results(spark: SparkSession, folder: str) -> DataFrame:
    """Profit and loss per company and period over all loadable delivered files."""
    paths = _company_period_run(spark, folder, "company_period_results")
    sums = spark.read.parquet(paths["journals"]).select("Entite", "Exercice", "Racine", F.col("d").alias("Debit"), F.col("c").alias("Credit"))
    return pnl_of_ledger(sums)


def company_period_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Provenance, format and control totals of every file that a company-and-period run stacks, and of the whole run."""
    paths = _company_period_run(spark, folder, "company_period_run_report")
    return spark.read.schema(RUN_REPORT_SCHEMA).json(paths["report"]).drop("mode_cumul", "transformations")


def provenance_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per multi-file batch: the stacked files with label, digest and rows, and the stacking mode."""
    files = delivered_files(spark, folder, ["delivery_id", "path", "length", "content"])
    log = deliveries(spark, folder)
    manifest, scanned = read_delivered_files(files, run_folder(spark, "provenance_manifest"))
    _, accepted, _ = manifest_plan(manifest, log)
    counts = scanned.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("lines"))
    return provenance(accepted, counts, log)


def transformation_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch with loaded files, the ordered names of the steps applied to its ledger."""
    files = delivered_files(spark, folder, ["delivery_id", "path", "length", "content"])
    log = deliveries(spark, folder)
    _, accepted, _ = delivered_file_plan(files, log)
    with_explicit = accepted.join(explicit_labels(log), "delivery_id", "left")
    return transformation_steps(with_explicit.select("delivery_id", "batch_id", "label_mode",
                                                     F.when(F.col("explicit"), F.col("label")).alias("label")))


# Split lines ---------------------------------------------------------------------------------------------

def labelled_split_lines(raw_lines: DataFrame, delivery_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(enriched labelled lines, quarantined lines) from split text lines and the upload log."""
    resolved = labels.resolve_batch_labels(delivery_log)
    typed = typed_lines(raw_lines, keep_path=False)
    ok = resolved.where(F.col("resolved")).select("delivery_id", "label_mode", "label")
    enriched = ingest.labelled_enrichment(typed, ok)
    bad = distinct_lines(raw_lines.join(ok.select("delivery_id"), "delivery_id", "left_anti")).select(
        "*", F.lit("unresolved_batch_labels").alias("reason"))
    return enriched, bad


def label_column() -> F.Column:
    """The stacking label of an enriched line: its period, or its company in company mode."""
    return F.coalesce(F.col("Exercice"), F.col("Entite"))


def run_split_lines_job(raw_lines: DataFrame, delivery_log: DataFrame, out: str, resume: bool = False) -> dict[str, str]:
    """Type, enrich and label split lines; write them partitioned by label, with quarantine and control totals."""
    enriched, bad = labelled_split_lines(raw_lines, delivery_log)
    labelled = enriched.select("*", partition_name(label_column()).alias("label"))
    paths = {"lines": _write_parquet(labelled, os.path.join(out, "lines"), ["label"], resume)}
    paths["quarantine"] = _write_parquet(bad, os.path.join(out, "quarantine"), resume=resume)
    written = read_back(raw_lines.sparkSession, paths["lines"], ["label"])
    paths["control_totals"] = _write_parquet(written_control_totals(written), os.path.join(out, "control_totals"), resume=resume)
    return paths


def journal_totals(lines: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Exact partial sums per delivery, journal and ``by`` of a written (typed, distinct) lines table."""
    return lines.groupBy("delivery_id", "JournalCode", *(by or [])).agg(
        F.count(F.lit(1)).alias("n"), F.min("EcritureDate").alias("dmin"), F.max("EcritureDate").alias("dmax"),
        F.sum("Debit").alias("d"), F.sum("Credit").alias("c"))


def ledger_totals(journals: DataFrame, by: list[str]) -> DataFrame:
    """Control totals of the partial sums ``journals`` per ``by``, or over everything; a null journal is one more journal."""
    no_code = F.coalesce(F.max(F.col("JournalCode").isNull().cast("int")), F.lit(0))
    sums = journals.groupBy(*by).agg(
        F.sum("n").cast("bigint").alias("lignes"), F.min("dmin").alias("periode_min"), F.max("dmax").alias("periode_max"),
        (F.count_distinct("JournalCode") + no_code).cast("bigint").alias("nb_journaux"), F.sum("d").alias("d"), F.sum("c").alias("c"))
    return sums.select(*by, "lignes", "periode_min", "periode_max", "nb_journaux", total(F.col("d")).alias("total_debit"),
                       total(F.col("c")).alias("total_credit"), total(F.col("d") - F.col("c")).alias("ecart_equilibre"))


def written_control_totals(lines: DataFrame) -> DataFrame:
    """Control totals per delivery over a written (typed, distinct) lines table."""
    totals = ledger_totals(journal_totals(lines), ["delivery_id"]).withColumnRenamed("lignes", "lines")
    return totals.select("*", (F.col("ecart_equilibre") == 0).alias("balanced"))


def ingest_split_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Type, enrich and label split lines; written partitioned by label and read back."""
    out = run_folder(spark, "ingest_split_lines")
    paths = run_split_lines_job(fec_lines(spark, folder), deliveries(spark, folder), out)
    return read_back(spark, paths["lines"], ["label"]).select(*ENRICHED_COLUMNS)


def write_enriched_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched labelled lines as snappy Parquet partitioned by period, read back unchanged."""
    enriched, _ = labelled_split_lines(fec_lines(spark, folder), deliveries(spark, folder))
    path = os.path.join(run_folder(spark, "write_enriched_parquet"), "ledger")
    _write_parquet(enriched.select("*", partition_name(F.col("Exercice")).alias("label")), path, ["label"])
    return read_back(spark, path, ["label"]).select(*ENRICHED_COLUMNS)


def write_clustered_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """All ledger lines under their company and period, stored so that filters on company, account or date skip most data."""
    typed = typed_lines(fec_lines(spark, folder), keep_path=False)
    named = labels.company_period_labels(deliveries(spark, folder), company_registry(spark, folder))
    ledger = enrich(join_small(typed, named, "delivery_id", "left"), entite=F.col("Entite"), exercice=F.col("Exercice")).select(*ENRICHED_COLUMNS)
    path = run_folder(spark, "write_clustered_ledger")
    # Written once as it comes: the range bounds and the sort both read it.
    arrived = read_back(spark, _write_parquet(ledger, os.path.join(path, "arrived")))
    return read_back(spark, _write_parquet(clustered(arrived), os.path.join(path, "ledger")))


def write_enriched_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched labelled lines as ';'-separated UTF-8 text with a header, read back as text."""
    enriched, _ = labelled_split_lines(fec_lines(spark, folder), deliveries(spark, folder))
    path = os.path.join(run_folder(spark, "write_enriched_csv"), "ledger")
    amounts = {f.name: short_decimal(f.name) for f in ENRICHED_SCHEMA if isinstance(f.dataType, T.DecimalType)}
    write_ledger(enriched.select(*ENRICHED_COLUMNS).withColumns(amounts), path, "csv")
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in ENRICHED_COLUMNS])
    return read_csv_text(spark, path, schema)


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a ';'-separated export back as text columns."""
    return (spark.read.schema(schema).option("sep", ";").option("header", True).option("quote", '"')
            .option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


# Bounded parts and redeliveries ---------------------------------------------------------------------------

PARTS_SCHEMA = T.StructType([*ENRICHED_SCHEMA.fields, T.StructField("part", T.IntegerType()), T.StructField("sheet_name", T.StringType())])


def write_parts(lines: DataFrame, order: list[str], path: str, limit: int = SHEET_ROW_LIMIT, slice_rows: int = SHEET_SLICE_ROWS) -> DataFrame:
    """Write an enriched ledger as bounded parts, one file each with its lines in ``order``; returns an account of the parts.

    A part never exceeds ``limit`` rows, so one task can write it.
    """
    spark = lines.sparkSession
    parts = sheet_parts(lines, "Exercice", order, limit, slice_rows)
    placed = parts.repartition("part").sortWithinPartitions("part", "sheet_name", *order)
    write_ledger(placed.select(*ENRICHED_COLUMNS, "part", "sheet_name"), path, "parquet", ["part", "sheet_name"])
    written = spark.read.schema(PARTS_SCHEMA).parquet(path)
    account = written.groupBy("part", "sheet_name").agg(
        F.count(F.lit(1)).alias("lines"), total(F.sum("Debit")).alias("total_debit"), total(F.sum("Credit")).alias("total_credit"))
    if written.isEmpty():
        return spark.range(1).select(F.lit(1).alias("part"), F.lit("FEC_enrichi").alias("sheet_name"), F.lit(0).cast("bigint").alias("lines"),
                                     total(F.lit(0)).alias("total_debit"), total(F.lit(0)).alias("total_credit"))
    return account


def write_bounded_parts(spark: SparkSession, folder: str) -> DataFrame:
    """The stacked ledger written as parts small enough for a spreadsheet; one row per part written."""
    typed = typed_lines(fec_lines(spark, folder), keep_path=False)
    placed = join_small(typed, stacking_order(spark, folder), "delivery_id", "left")
    ledger = enrich(placed, entite=F.col("Entite"), exercice=F.col("Exercice"))
    return write_parts(ledger, STACKING_ORDER, os.path.join(run_folder(spark, "write_bounded_parts"), "parts"))


def redelivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Lines kept, added and removed by each redelivery; the changed lines themselves are written under ``changed=true``."""
    lines = fec_lines(spark, folder)
    successive = review.successive_deliveries(deliveries(spark, folder), lines)
    changes = review.line_changes(lines, successive)
    path = os.path.join(run_folder(spark, "redelivery_changes"), "lines")
    write_ledger(changes.select("*", (F.col("added") + F.col("removed") > 0).alias("changed")), path, "parquet", ["changed"])
    return review.change_counts(spark.read.schema(changes.schema).parquet(path), successive)


# Ledger files in a folder ------------------------------------------------------------------------------------

STACKING_MODES = {"exercice": "Exercice", "entite": "Entite"}


def run_ledger_folder_job(spark: SparkSession, source: str, out: str, file_labels: DataFrame | None = None, mode: str = "exercice",
                          file_id: Column | None = None) -> dict[str, str]:
    """Stack the ``.txt`` and ``.csv`` ledgers of a folder under the caller's labels into one enriched ledger.

    ``file_labels`` (nom, label) has one row per file of the folder, else the
    run is refused; without it lines stay unlabelled.  ``mode`` tells whether a
    label is a fiscal period or a company.  Files that cannot be loaded are
    quarantined; the report names each stacked file, its label, digest and lines.
    """
    if mode not in STACKING_MODES:
        raise ValueError(f"unknown stacking mode {mode!r}; expected one of {', '.join(STACKING_MODES)}")
    files = ledger_folder(spark, source, file_id)
    names = files.select("delivery_id", file_name("path").alias("nom"))
    if file_labels is None:
        named = names.select("*", F.lit(None).cast("string").alias("label"))
    else:
        named = names.join(file_labels.select("nom", "label"), "nom")
        counts = names.count(), file_labels.count(), named.count()
        if len(set(counts)) > 1:
            raise ValueError(f"{counts[0]} files but {counts[1]} labels, of which {counts[2]} name a file")
    manifest = ingest.file_manifest_with_digests(files)
    typed = join_small(ingest.typed_file_lines(fl.scan_lines(files, loadable_only=True)), named.select("delivery_id", "label"), "delivery_id")
    lines = enrich(typed, **{mode: F.col("label")}).select(*ENRICHED_COLUMNS)
    paths = {"lines": _write_parquet(lines, os.path.join(out, "lines")),
             "quarantine": _write_parquet(fl.rejected_files(manifest), os.path.join(out, "quarantine"))}
    counts = read_back(spark, paths["lines"]).groupBy("delivery_id").agg(F.count(F.lit(1)).alias("lignes"))
    report = ingest.loadable_files(manifest).join(named, "delivery_id").join(counts, "delivery_id", "left").select(
        F.lit(mode).alias("mode_cumul"), "nom", F.col("label").alias("libelle"), "sha256", F.coalesce("lignes", F.lit(0)).alias("lignes"))
    paths["report"] = _write_json(report, os.path.join(out, "report"))
    return paths


__all__ = [
    "ingest_delivered_files", "batch_run_summary", "ingest_each_file", "company_period_results", "company_period_run_report", "provenance_manifest",
    "transformation_log", "ingest_split_lines", "write_enriched_parquet", "write_clustered_ledger",
    "write_enriched_csv", "write_bounded_parts", "redelivery_changes",
]
