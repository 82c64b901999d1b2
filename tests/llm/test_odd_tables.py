"""Tables as they come: nulls in every column, empty and very long texts, repeated rows, columns named like the operators' own."""

import os

import pytest

import corpus_pipeline
from ledgerlake.llm.decontamination import benchmark_passages, without_benchmark_passages
from ledgerlake.llm.html_extraction import main_text
from ledgerlake.llm.language_id import fit_languages, identify_languages, with_known_language
from ledgerlake.llm.near_duplicates import near_duplicates
from ledgerlake.llm.quality_rules import judge_quality
from ledgerlake.llm.source_mixing import mix_sources, tempered_weights
from ledgerlake.llm.token_files import read_token_files, token_index, write_token_files
from ledgerlake.llm.toxicity import fit_toxicity, score_toxicity
from ledgerlake.llm.url_filter import judge_urls
from ledgerlake.llm.warc_archive import read_records, write_archive

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PLAIN = " ".join(f"word{i % 37}{i % 41}" for i in range(80))
# Made-up texts: missing, blank, without letters, very long words and lines, control characters, broken markup.
TEXTS = [None, "", " \t\n", "12 34 !?", "a", "mot " * 100_000, "x" * 400_000, PLAIN, PLAIN, "é ü　 🙂\x00 end", "<p <b>&#0; &nope; <![if x]> </"]
CLASHES = ["id", "doc", "part", "row", "slot", "rank", "block", "position", "host", "path", "digest", "words", "n_words", "score", "similarity", "item_id", "component"]


@pytest.fixture(params=["odd rows", "no rows"])
def docs(spark, request):
    rows = [(i, t, None if i % 3 else "aa", None if i % 4 else "web") for i, t in enumerate(TEXTS)]
    rows += [rows[7], (None, None, None, None), (None, PLAIN, "bb", "web"), (None, "only here", "bb", "web")]
    table = spark.createDataFrame(rows if request.param == "odd rows" else [], "doc_id long, text string, lang string, source string")
    return table.selectExpr("*", *(f"'x' AS {name}" for name in CLASHES))


@pytest.fixture
def benchmark(spark):
    rows = [(1, PLAIN), (1, PLAIN), (2, None), (None, PLAIN), (3, ""), (4, "two words")]
    return spark.createDataFrame(rows, "item_id long, text string").selectExpr("*", "'x' AS item", "'x' AS id")


def ids(df, column="doc_id"):
    return sorted((r[0] for r in df.select(column).collect()), key=repr)


def test_every_document_has_one_result(spark, docs, scratch):
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS toxic", "'x' AS id")
    write_token_files(docs, f"{scratch}/tokens", TOKENIZER, ["doc_id"])
    results = [
        judge_quality(docs),
        identify_languages(docs, fit_languages(docs)),
        near_duplicates(docs),
        score_toxicity(docs, fit_toxicity(docs, labels)),
        token_index(read_token_files(spark, f"{scratch}/tokens")),
        mix_sources(docs, tempered_weights(docs)).select("row.doc_id"),
    ]
    for result in results:
        assert ids(result) == ids(docs)


def test_filters_keep_columns(docs, benchmark):
    found = benchmark_passages(docs, benchmark)
    assert set(ids(found)) == ({7, 8, None} if docs.count() else set())
    clean = without_benchmark_passages(docs, benchmark)
    assert clean.columns == docs.columns and clean.where("doc_id in (7, 8)").count() == 0
    known = with_known_language(docs, fit_languages(docs))
    assert known.columns == docs.columns and set(ids(known)) <= set(ids(docs))


def test_every_page_has_one_result(spark, docs, scratch):
    pages = docs.selectExpr("doc_id AS page_id", "IF(doc_id % 2 = 0, concat('http://a.example/', doc_id), lang) AS url", "text AS html", *CLASHES, "text", "source AS record")
    for result in (main_text(pages), judge_urls(pages, [("example/", "block")])):
        assert ids(result, "page_id") == ids(pages, "page_id")
    write_archive(pages, f"{scratch}/archive", "2024-05-06T07:08:09Z")
    read = read_records(spark, f"{scratch}/archive")
    assert sorted(((r.id, bytes(r.payload)) for r in read.collect()), key=repr) == sorted(((r.page_id, (r.html or "").encode()) for r in pages.collect()), key=repr)
    assert read.where("record IS NULL OR record_type = ''").count() == 0


def test_pipeline_of_odd_documents(spark, docs, benchmark, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")
    result = corpus_pipeline.run(spark, scratch)
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and set(ids(result)) <= set(ids(docs))
