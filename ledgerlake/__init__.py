"""Spark jobs for statutory general-ledger deliveries.

Companies hand in general-ledger files with 18 delimited text columns (one
row per journal line).  This package reads them as delivered (raw bytes or
lines already split into text fields), types and enriches the lines with the
audit dimensions accountants use, labels them by company and fiscal period,
and computes control totals, profit and loss and quality metrics at cluster
scale.  Every step is a DataFrame-to-DataFrame function built on Spark SQL
expressions, so Catalyst prunes columns, pushes filters to the Parquet scan
and keeps the row work inside whole-stage code generation.
"""

__version__ = "0.1.0"
