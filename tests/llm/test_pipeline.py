"""The pipeline's stages on a small folder of tables."""

import corpus_pipeline
from tests.llm.samples import odd_documents
from tillbook.llm.storage import shared_folder


def test_stages_keep_the_columns_and_drop_copies(spark):
    folder = shared_folder(spark, "test-tables")
    docs = odd_documents(spark)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(6, 1, 0), (7, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "test-stage")
        kept[name] = docs.count()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == odd_documents(spark).columns
    # 23 rows: three exact copies and three texts without words lose two and one, near copies six.
    assert list(kept.values())[:3] == [23, 20, 14]
    assert docs.filter("n_tokens = size(token_ids)").count() == docs.count() > 0
