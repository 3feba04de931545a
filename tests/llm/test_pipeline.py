"""The whole pipeline over the small tables."""

import corpus_pipeline
from encore.llm.common import documents


def test_stages_keep_the_columns_and_only_drop_rows(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = documents(spark, root)
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, root)
        assert after.columns == docs.columns, name
    tokens = corpus_pipeline.run(spark, root)
    assert 0 < tokens.select("doc_id").distinct().count() <= before
