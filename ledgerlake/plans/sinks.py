"""Writing an enriched ledger in the format a user asks for."""

from __future__ import annotations

from pyspark.sql import DataFrame

FORMATS = ("parquet", "csv", "json")


def write_ledger(df: DataFrame, path: str, fmt: str | None = None, partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``path`` as Parquet (the default, snappy), ';'-separated CSV with a header, or JSON.

    The output is replaced as a whole.
    """
    fmt = (fmt or "parquet").lower()
    if fmt not in FORMATS:
        raise ValueError(f"unknown output format {fmt!r}; expected one of {', '.join(FORMATS)}")
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "parquet":
        w.option("compression", "snappy").parquet(path)
    elif fmt == "csv":
        (w.option("sep", ";").option("header", True).option("quote", '"').option("escape", '"')
         .option("emptyValue", "").option("nullValue", "").option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(path))
    else:
        w.option("ignoreNullFields", False).json(path)
    return path
