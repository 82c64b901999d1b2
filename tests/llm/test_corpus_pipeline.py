import corpus_pipeline


def test_stages_keep_columns_and_only_drop_what_they_should(spark, small, scratch):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, before = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, small).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept <= before and docs.count() == len(kept)
        last = number == len(corpus_pipeline.STAGES) - 1
        assert last or docs.columns == columns
        assert number < 3 or kept == before
        before = kept
    assert docs.count() == docs.select("start").distinct().count()
