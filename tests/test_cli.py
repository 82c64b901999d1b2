import os

from ledgerlake.__main__ import main


def test_report_and_job_from_the_command_line(spark, small, scratch):
    out = os.path.join(scratch, "pnl")
    assert main(["report", "pnl_by_company_period", "--tables", small, "--out", out, "--format", "csv"]) == 0
    back = spark.read.option("sep", ";").option("header", True).csv(out)
    assert back.columns == ["Entite", "Exercice", "Produits", "Charges", "Resultat"]
    assert back.count() > 0
    lines = os.path.join(scratch, "lines")
    assert main(["ingest-lines", "--tables", small, "--out", lines]) == 0
    assert spark.read.parquet(os.path.join(lines, "lines")).count() > 0
