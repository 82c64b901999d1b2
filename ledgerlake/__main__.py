"""Command line: run a ledger job on a folder of delivery tables.

    python -m ledgerlake ingest-files   --tables DIR --out DIR
    python -m ledgerlake ingest-lines   --tables DIR --out DIR
    python -m ledgerlake each-file      --tables DIR --out DIR
    python -m ledgerlake company-period --tables DIR --out DIR
    python -m ledgerlake ledger-folder  --tables DIR --out DIR [--mode exercice|entite] [--labels LABEL ...]
    python -m ledgerlake report NAME   --tables DIR --out DIR [--format parquet|csv|json]

On a cluster, submit ``ledgerlake/__main__.py`` with ``spark-submit`` and the
package on the Python path.  ``ledger-folder`` reads the ``.txt`` and ``.csv`` ledgers in ``--tables``, with one
label per file in the order of their names.  ``report`` writes any report, job result or streaming result (for
example ``pnl_by_company_period``) to ``--out``.  ``--resume`` keeps what a stopped run over the same tables completed.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from ledgerlake.functions.names import file_name
from ledgerlake.plans import file_reports, jobs, line_reports, posting_reports, recovery_reports, review_reports, stream_reports, warehouse
from ledgerlake.plans.sinks import FORMATS, write_ledger
from ledgerlake.sources.tables import company_registry, deliveries, fec_lines, ledger_folder, read_table

REPORTS = {name: getattr(module, name)
           for module in (line_reports, file_reports, posting_reports, recovery_reports, review_reports, jobs, warehouse, stream_reports) for name in module.__all__}


def _files(spark: SparkSession, folder: str):
    return read_table(spark, folder, "fec_files", ["delivery_id", "path", "length", "content"])


def _labels_by_name(spark: SparkSession, folder: str, labels: list[str]):
    """One label per file of ``folder`` in the order of the file names."""
    names = sorted(r.nom for r in ledger_folder(spark, folder).select(file_name("path").alias("nom")).collect())
    if len(names) != len(labels):
        raise ValueError(f"{len(names)} files but {len(labels)} labels")
    return spark.createDataFrame(list(zip(names, labels)), "nom string, label string")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["ingest-files", "ingest-lines", "each-file", "company-period", "ledger-folder", "report"])
    parser.add_argument("name", nargs="?", help="report name for the 'report' job")
    parser.add_argument("--tables", required=True, help="folder holding the delivery tables as Parquet")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--format", choices=FORMATS, default="parquet")
    parser.add_argument("--mode", choices=list(jobs.STACKING_MODES), default="exercice")
    parser.add_argument("--labels", nargs="*")
    parser.add_argument("--resume", action="store_true")
    args = parser.parse_args(argv)

    spark = (SparkSession.builder.appName(f"ledgerlake-{args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    if args.job == "ingest-files":
        paths = jobs.run_delivered_files_job(_files(spark, args.tables), deliveries(spark, args.tables), args.out, args.resume)
    elif args.job == "ingest-lines":
        paths = jobs.run_split_lines_job(fec_lines(spark, args.tables), deliveries(spark, args.tables), args.out, args.resume)
    elif args.job == "each-file":
        paths = jobs.run_each_file_job(_files(spark, args.tables), deliveries(spark, args.tables), args.out, args.resume)
    elif args.job == "company-period":
        paths = jobs.run_company_period_job(_files(spark, args.tables), deliveries(spark, args.tables),
                                            company_registry(spark, args.tables), args.out, args.resume)
    elif args.job == "ledger-folder":
        labels = _labels_by_name(spark, args.tables, args.labels) if args.labels else None
        paths = jobs.run_ledger_folder_job(spark, args.tables, args.out, labels, args.mode)
    else:
        fn = REPORTS.get(args.name)
        if fn is None:
            parser.error(f"unknown report {args.name!r}")
        paths = {"report": write_ledger(fn(spark, args.tables), args.out, args.format)}
    print(json.dumps(paths))
    return 0


if __name__ == "__main__":
    sys.exit(main())
