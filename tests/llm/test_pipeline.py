"""The stages together, on a small real table."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_every_kept_document_is_packed(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_dir}/sf0.001").checkpoint()
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] == sizes[4] > 0
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert packed.select("doc_id").distinct().count() == sizes[4]
