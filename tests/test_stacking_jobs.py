import contextlib
import io
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import jobs
from ledgerlake.schema import NORM_COLUMNS
from ledgerlake.sources.tables import company_registry, deliveries, ledger_folder, read_table

LOG = "delivery_id long, path string, batch_id string, position int, label_mode string, label string, entity_label string, period_label string, declared_siren string"


def ledger_text(*lines):
    """A made-up ledger file: header, then lines of journal, account, debit and credit."""
    rows = ["\t".join(NORM_COLUMNS)]
    for journal, account, debit, credit in lines:
        values = {"JournalCode": journal, "EcritureNum": "1", "EcritureDate": "20240131", "CompteNum": account, "Debit": debit, "Credit": credit}
        rows.append("\t".join(values.get(c, "") for c in NORM_COLUMNS))
    return "\r\n".join(rows).encode()


FILES = {1: ("d/a.txt", ledger_text(("VE", "701", "0,00", "100,00"), ("VE", "411", "100,00", "0,00"))), 2: ("d/b.txt", ledger_text()),
         3: ("d/c.csv", b"no ledger at all"), 4: ("e/a.txt", ledger_text(("AC", "607", "30,00", "0,00")))}


@pytest.fixture()
def files(spark):
    return spark.createDataFrame([(n, p, len(c), bytearray(c)) for n, (p, c) in FILES.items()], "delivery_id long, path string, length long, content binary")


@pytest.fixture()
def log(spark):
    """Uploads of one batch whose labels are longer than a folder name may be."""
    return spark.createDataFrame([(n, p, "lot", n, "entite", f"{n}/" + "é" * 300, "Société", "2024", None) for n, (p, _) in FILES.items()], LOG)


def test_long_labels_and_equal_stems_stay_apart(spark, files, log, scratch):
    paths = jobs.run_delivered_files_job(files, log, os.path.join(scratch, "all"))
    rows = jobs.read_back(spark, paths["lines"], ["label"]).collect()
    assert {(r.delivery_id, r.Entite) for r in rows} == {(n, f"{n}/" + "é" * 300) for n in (1, 4)}
    each = jobs.run_each_file_job(files, log, os.path.join(scratch, "each"))
    outputs = jobs.read_back(spark, each["lines"], ["output_name"]).groupBy("output_name").agg(F.collect_set("delivery_id").alias("d")).collect()
    assert sorted(r.d for r in outputs) == [[1], [4]]


def test_a_stopped_run_keeps_its_complete_tables(spark, files, log, scratch, monkeypatch):
    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(jobs, "provenance", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.run_delivered_files_job(files, log, scratch)
    written = sorted(os.listdir(os.path.join(scratch, "lines")))
    paths = jobs.run_delivered_files_job(files, log, scratch, resume=True)
    assert sorted(os.listdir(os.path.join(scratch, "lines"))) == written
    assert jobs.read_back(spark, paths["lines"], ["label"]).count() == 3
    assert sorted((r.delivery_id, r.nb_lignes) for r in spark.read.json(paths["reports"]).collect()) == [(1, 2), (2, 0), (4, 1)]


def test_run_report_has_a_row_per_file_and_one_for_the_run(spark, files, log, small, scratch):
    paths = jobs.run_company_period_job(files, log, company_registry(spark, small), scratch)
    rows = {r.delivery_id: r for r in spark.read.schema(jobs.RUN_REPORT_SCHEMA).json(paths["report"]).collect()}
    assert set(rows) == {1, 2, 4, None}
    assert (rows[1].nom, rows[1].societe, rows[1].exercice, rows[1].encodage, rows[1].lignes) == ("a.txt", "Société", "2024", "utf-8", 2)
    assert rows[1].etapes is None and len(rows[1].sha256) == 64
    assert (rows[2].lignes, rows[2].nb_journaux, rows[2].total_debit, rows[2].periode_min) == (0, 0, 0, None)
    run = rows[None]
    assert (run.nom, run.lignes, run.nb_journaux, run.total_debit, run.ecart_equilibre) == (None, 3, 2, Decimal("130.00"), Decimal("30.00"))
    assert run.etapes == ["lecture_fec", "cumul_fec", "enrichissement", "export"] == [t.nom for t in run.transformations]
    assert all(t.description and t.horodatage.endswith("+00:00") for t in run.transformations)


def test_run_report_without_files(spark, files, log, small, scratch):
    paths = jobs.run_company_period_job(files.where("false"), log, company_registry(spark, small), scratch)
    (run,) = spark.read.schema(jobs.RUN_REPORT_SCHEMA).json(paths["report"]).collect()
    assert (run.lignes, run.nb_journaux, run.total_credit, run.etapes) == (0, 0, 0, ["lecture_fec", "enrichissement", "export"])


def test_ledger_folder_under_the_callers_labels(spark, scratch):
    source = os.path.join(scratch, "in")
    os.mkdir(source)
    for name, content in (("a.txt", FILES[1][1]), ("b.csv", FILES[4][1]), ("c.txt", b"no ledger"), ("d.pdf", b"other")):
        with open(os.path.join(source, name), "wb") as f:
            f.write(content)
    labels = spark.createDataFrame([("a.txt", " A "), ("b.csv", None), ("c.txt", "C")], "nom string, label string")
    for _ in range(2):
        paths = jobs.run_ledger_folder_job(spark, source, os.path.join(scratch, "out"), labels, "entite")
        rows = jobs.read_back(spark, paths["lines"]).collect()
        assert sorted((r.CompteNum, r.Entite, r.Exercice) for r in rows) == [("411", " A ", None), ("607", None, None), ("701", " A ", None)]
    assert [r.reason for r in spark.read.parquet(paths["quarantine"]).collect()] == ["unrecognised"]
    assert {(r.nom, r.lignes, r.mode_cumul) for r in spark.read.json(paths["report"]).collect()} == {("a.txt", 2, "entite"), ("b.csv", 1, "entite")}
    with pytest.raises(ValueError, match="3 files but 2 labels"):
        jobs.run_ledger_folder_job(spark, source, os.path.join(scratch, "no"), labels.where("nom != 'c.txt'"))
    by_period = jobs.run_ledger_folder_job(spark, source, os.path.join(scratch, "period"), labels)
    assert {r.Exercice for r in jobs.read_back(spark, by_period["lines"]).collect()} == {" A ", None}


def test_folder_and_table_give_the_same_lines(spark, small, scratch):
    table = read_table(spark, small, "fec_files", ["delivery_id", "path", "length", "content"])
    for row in table.select("delivery_id", "content").collect():
        with open(os.path.join(scratch, f"{row.delivery_id}.txt"), "wb") as f:
            f.write(row.content)
    number = F.regexp_extract("path", r"(-?\d+)\.txt$", 1).cast("bigint")
    a = jobs.enriched_file_lines(table, None).drop("path")
    b = jobs.enriched_file_lines(ledger_folder(spark, scratch, number), None).drop("path")
    assert a.count() == b.count() > 0 and a.exceptAll(b).isEmpty()


def test_bounded_parts_keep_every_line_in_order(spark, scratch):
    rows = [(1, n, p) for n, p in enumerate(["2024"] * 7 + ["2023"] * 3 + [None] * 2)]
    typed = spark.createDataFrame(rows, "delivery_id long, line_no long, Exercice string")
    ledger = typed.select(*[F.col(f.name) if f.name in typed.columns else (F.lit(1) if f.name == "Debit" else F.lit(None)).cast(f.dataType).alias(f.name)
                            for f in jobs.ENRICHED_SCHEMA.fields])
    path = os.path.join(scratch, "parts")
    got = {tuple(r) for r in jobs.write_parts(ledger, ["delivery_id", "line_no"], path, limit=5, slice_rows=4).collect()}
    assert got == {(1, "Exercice_2023", 3, 3, None), (2, "Exercice_2024_1", 4, 4, None), (3, "Exercice_2024_2", 3, 3, None), (4, "Exercice_null", 2, 2, None)}
    one = spark.read.parquet(os.path.join(path, "part=2")).collect()
    assert [r.line_no for r in one] == [0, 1, 2, 3]
    empty = jobs.write_parts(ledger.where("false"), ["delivery_id", "line_no"], os.path.join(scratch, "none")).collect()
    assert [tuple(r) for r in empty] == [(1, "FEC_enrichi", 0, 0, 0)]


def test_file_bytes_are_never_joined_or_shuffled(spark, small):
    files = read_table(spark, small, "fec_files", ["delivery_id", "path", "length", "content"])
    _, accepted, _ = jobs.delivered_file_plan(files, deliveries(spark, small))
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        jobs.enriched_file_lines(files, accepted).explain("formatted")
    nodes = text.getvalue().split("\n\n")
    moved = [n for n in nodes if ("Exchange" in n or "Join" in n) and "Input" in n]
    assert moved and not any("content#" in n for n in moved)
