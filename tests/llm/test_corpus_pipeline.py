"""The corpus pipeline over the small data folders."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_stage_keeps_columns_and_clean_documents(spark, request, scratch_dir, folder):
    folder = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").collect()}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        result = stage(spark, docs, folder)
        if name != "packing":
            assert result.columns == docs.columns
        result.write.parquet(f"{scratch_dir}/{number}")
        docs = spark.read.parquet(f"{scratch_dir}/{number}")
        gone = before - {r.doc_id for r in docs.select("doc_id").collect()}
        assert len(gone) < len(before) / 4
        if name == "quality":
            assert len(gone & good) <= 0.02 * len(good)
        if name in ("secrets", "packing"):
            assert not gone
