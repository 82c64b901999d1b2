"""From collected documents to token files, stage by stage.

Each stage takes ``(spark, docs, folder)``; what it returns is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.decontamination import without_benchmark_passages
from ledgerlake.llm.language_id import fit_languages, with_known_language
from ledgerlake.llm.near_duplicates import near_duplicates
from ledgerlake.llm.reports import tokenizer_file
from ledgerlake.llm.source_mixing import mix_sources, tempered_weights
from ledgerlake.llm.token_files import read_token_files, token_index, write_token_files
from ledgerlake.plans.workspace import run_folder
from ledgerlake.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents unlike every language of the labelled ones."""
    return with_known_language(docs, fit_languages(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    dropped = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without_benchmark_passages(docs, read_table(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order in which sources keep their target weights."""
    return mix_sources(docs, tempered_weights(docs)).orderBy("position").select("row.*")


def token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token ids in the stored order of the documents; one row per document with its place in the files."""
    path = run_folder(spark, "corpus-tokens")
    stored = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.row_index").alias("row_index"))
    write_token_files(stored, path, tokenizer_file(), ["file_name", "row_index"])
    return token_index(read_token_files(spark, path))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmarks", free_of_benchmarks),
    ("mix", mixed),
    ("tokens", token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    target = run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(target, f"stage-{number + 1}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
