import os

import corpus_pipeline
from tracklake.llm.common import read_raw


def test_stages_keep_the_columns_and_shrink_the_corpus(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_raw(spark, root, "documents")
    out = corpus_pipeline.run(spark, root)
    assert 0 < out.count()
    assert {"ids", "n_tokens", "doc_id", "source"} <= set(out.columns)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == docs.columns


def test_empty_corpus_and_extra_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long, row int")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.count() == 0 and "row" in docs.columns
