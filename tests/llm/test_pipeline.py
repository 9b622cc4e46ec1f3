"""The corpus pipeline on the smallest tables: what each stage keeps."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from skyfold.llm.queries import read


def test_each_stage_keeps_what_it_should(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read(spark, folder, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == columns and 0 < kept.count() <= docs.count(), name
        assert kept.join(docs, "doc_id", "left_anti").count() == 0
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
