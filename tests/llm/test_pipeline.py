"""The stages of the pipeline one after another, with columns and rows that stages must not trip over."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_operators import odd_texts


def test_stages(spark, tmp_path):
    columns = "doc_id long, text string, lang string, source string, n_chars long, size int, doc string, label int, id long"
    rows = [(i, text, "en", f"s{i % 3}", len(text or ""), i, "x", None, 7) for i, text in enumerate(odd_texts())]
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and kept.count() > 10
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 10
