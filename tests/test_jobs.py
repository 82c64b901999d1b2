import os

from pyspark.sql import functions as F

from ledgerlake.plans import jobs
from ledgerlake.sources.tables import deliveries, fec_lines


def test_split_lines_rerun_gives_the_same_table(spark, small, scratch):
    raw, log = fec_lines(spark, small), deliveries(spark, small)
    p1 = jobs.run_split_lines_job(raw, log, scratch)
    first = spark.read.parquet(p1["lines"]).collect()
    jobs.run_split_lines_job(raw, log, scratch)
    second = spark.read.parquet(p1["lines"])
    assert second.count() == len(first)
    assert second.select("delivery_id", "line_no").distinct().count() == len(first)


def test_partition_values_read_back_unchanged(spark, scratch):
    from ledgerlake.operators.enrich import enrich

    typed = spark.createDataFrame(
        [(1, 2, "411000", None, 1, 0), (3, 4, "607000", None, 0, 2), (5, 6, "701000", None, 3, 3)],
        "delivery_id long, line_no long, CompteNum string, EcritureDate date, Debit int, Credit int",
    ).withColumn("Debit", F.col("Debit").cast("decimal(20,6)")).withColumn("Credit", F.col("Credit").cast("decimal(20,6)"))
    labelled = typed.select("*", F.expr("CASE delivery_id WHEN 1 THEN '06/2025' WHEN 3 THEN '2024' END").alias("period"))
    rows = enrich(labelled, exercice=F.col("period")).drop("period")
    full = rows.select(*[F.col(f.name).cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in jobs.ENRICHED_SCHEMA.fields])
    path = os.path.join(scratch, "t")
    jobs._write_parquet(full, path, ["Exercice"])
    jobs._write_parquet(full, path, ["Exercice"])
    back = jobs.read_back(spark, path).select(*jobs.ENRICHED_COLUMNS)
    assert sorted(back.collect(), key=repr) == sorted(full.collect(), key=repr)
    assert {r.Exercice for r in back.collect()} == {"06/2025", "2024", None}


def test_empty_input_reads_back_empty(spark, scratch):
    empty = spark.createDataFrame([], jobs.ENRICHED_SCHEMA)
    jobs._write_parquet(empty.select("*", F.lit("x").alias("label")), os.path.join(scratch, "e"), ["label"])
    assert jobs.read_back(spark, os.path.join(scratch, "e"), ["label"]).count() == 0


def test_delivered_files_job_quarantines_and_reports(spark, small, scratch):
    from ledgerlake.sources.tables import read_table
    files = read_table(spark, small, "fec_files", ["delivery_id", "path", "length", "content"])
    paths = jobs.run_delivered_files_job(files, deliveries(spark, small), scratch)
    lines = spark.read.parquet(paths["lines"])
    quarantine = spark.read.parquet(paths["quarantine"])
    reports = spark.read.json(paths["reports"])
    accepted = lines.select("delivery_id").distinct()
    assert accepted.join(quarantine, "delivery_id").count() == 0
    assert reports.select("delivery_id").distinct().count() == accepted.count()
    assert lines.select("delivery_id", "line_no").distinct().count() == lines.count()


def test_join_small_broadcasts_only_under_the_bound(spark):
    from ledgerlake.operators.joins import join_small

    lines = spark.range(1000).selectExpr("id % 10 AS delivery_id", "id AS line_no")
    table = spark.range(10).selectExpr("id AS delivery_id", "concat('L', id) AS label")
    import contextlib
    import io

    small = join_small(lines, table, "delivery_id")
    big = join_small(lines, table, "delivery_id", max_bytes=5)
    for joined, broadcast in ((small, True), (big, False)):
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            joined.explain(True)
        assert ("strategy=broadcast" in plan.getvalue()) == broadcast
    assert sorted(small.collect()) == sorted(big.collect())
    assert small.count() == 1000


def test_reports_keep_non_ascii_text_in_json(spark, scratch):
    from ledgerlake.plans.file_reports import write_reports

    reports = spark.createDataFrame(
        [(1, "Créances.txt", "p/Créances.txt", "abc", "utf-8", "';'", 3, ["JournalCode", "Débit"], ["Idevise"],
          None, None, None)],
        "delivery_id long, fichier_source string, fichier_chemin string, fichier_sha256 string, encodage_detecte string, "
        "separateur_detecte string, nb_lignes long, colonnes_presentes array<string>, colonnes_manquantes array<string>, "
        "total_debit decimal(18,2), total_credit decimal(18,2), ecart_equilibre decimal(18,2)")
    paths = write_reports(reports, scratch)
    text = "".join(open(os.path.join(paths["json"], f), encoding="utf-8").read()
                   for f in os.listdir(paths["json"]) if f.endswith(".json"))
    assert "Créances.txt" in text and "\\u00e9" not in text
    flat = "".join(open(os.path.join(paths["flat"], f), encoding="utf-8").read()
                   for f in os.listdir(paths["flat"]) if f.endswith(".csv"))
    assert "Débit" in flat
