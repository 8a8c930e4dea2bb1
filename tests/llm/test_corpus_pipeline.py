"""The whole pipeline over a small corpus, and over odd rows."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_drop_what_they_should(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    wanted, count = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), name)
        assert docs.dtypes == wanted
        assert docs.count() < count or name == "line_dedup"
        count = docs.count()
    tokens = corpus_pipeline.tokenize(spark, docs, folder)
    assert tokens.where("tokens is not null").count() == count > 300


def test_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    assert corpus_pipeline.run(spark, folder).count() > 300
    empty = spark.read.parquet(os.path.join(folder, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
