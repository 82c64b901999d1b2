"""The operators applied to the tables of a folder.

Each function takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.centroid_clustering import cluster_vectors
from ledgerlake.llm.decontamination import benchmark_passages
from ledgerlake.llm.html_extraction import main_text
from ledgerlake.llm.language_id import fit_languages, identify_languages
from ledgerlake.llm.near_duplicates import near_duplicates
from ledgerlake.llm.packing import packed_pieces, read_packed, write_packed
from ledgerlake.llm.quality_rules import judge_quality
from ledgerlake.llm.sampling import fold
from ledgerlake.llm.source_mixing import mix_sources, tempered_weights
from ledgerlake.llm.token_files import read_token_files, token_index, write_token_files
from ledgerlake.llm.toxicity import fit_toxicity, score_toxicity
from ledgerlake.llm.url_filter import ALLOW, BLOCK, judge_urls
from ledgerlake.llm.warc_archive import read_records, write_archive
from ledgerlake.plans.workspace import run_folder
from ledgerlake.sources.tables import read_table

URL_RULES = [
    ("com/", ALLOW),
    ("example.com/en/", BLOCK),
    ("www.example.com/en/", ALLOW),
    ("net/es/", BLOCK),
    ("net/fr/", BLOCK),
]
CRAWL_DATE = "2024-01-01T00:00:00Z"


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and quality verdict of every document."""
    return judge_quality(read_table(spark, folder, "documents", ["doc_id", "text"]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text(read_table(spark, folder, "pages", ["page_id", "url", "html"]))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of ``URL_RULES`` on every page's URL."""
    return judge_urls(read_table(spark, folder, "pages", ["page_id", "url"]), URL_RULES)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """An archive of all pages, written and read back: size, digest and type of every record."""
    path = run_folder(spark, "warc-archive")
    write_archive(read_table(spark, folder, "pages", ["page_id", "url", "html"]), path, CRAWL_DATE)
    return read_records(spark, path).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(True))
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of a benchmark item in a document."""
    return benchmark_passages(read_table(spark, folder, "documents", ["doc_id", "text"]), read_table(spark, folder, "benchmark"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a mix where sources weigh as the square root of their size."""
    docs = read_table(spark, folder, "documents", ["doc_id", "source"])
    return mix_sources(docs, tempered_weights(docs)).select("row.doc_id", "row.source", "block", "slot", "position")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents by ascending id, read back: place, number and checksum of each document's ids."""
    path = run_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents", ["doc_id", "text"]), path, tokenizer_file(), ["doc_id"])
    return token_index(read_token_files(spark, path))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies of every document, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, folder, "documents", ["doc_id", "text"]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(True))
    model = fit_toxicity(docs, read_table(spark, folder, "labels", ["doc_id", "toxic"]).where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with the digest of its final centroid."""
    found = cluster_vectors(read_table(spark, folder, "embeddings", ["vec_id", "embedding"]))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences, written and read back: place and checksum of every piece."""
    path = run_folder(spark, "packed-sequences")
    write_packed(read_table(spark, folder, "documents", ["doc_id", "text"]), path, tokenizer_file("word_bpe_49k.json"))
    return packed_pieces(read_packed(spark, path))
