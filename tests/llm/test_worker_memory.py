"""Tests that the pipeline limits executor memory overhead: Python worker count and batch size."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import make_documents, generate_text

STAGES = dict(corpus_pipeline.STAGES)


def test_filtering_emptied_documents_does_not_reevaluate_udf(spark, capsys):
    passage = generate_text(1, 60)
    documents_df = make_documents(
        spark, [(1, passage), (2, passage), (3, f"{passage} end")]
    )
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, documents_df, "")
    deduplicated_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert {row.doc_id: row.text for row in deduplicated_df.collect()} == {
        1: passage,
        3: "end",
    }


@pytest.mark.parametrize(
    "name", ["jaccard_join", "suffix_array_dedup", "best_fit_packing"]
)
def test_arrow_batch_size_is_bounded_for_long_texts(spark, monkeypatch, name):
    # Synthetic input: 12 MB of long words in a single partition.
    text = F.concat_ws(" ", "id", F.repeat(F.lit("a" * 60 + " "), 1_000))
    documents_df = spark.range(0, 200, 1, 1).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    received_bytes, oversized_batches = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )
    map_in_arrow = type(documents_df).mapInArrow

    def record_batch_size(batch):
        received_bytes.add(batch.nbytes)
        oversized_batches.add(int(batch.nbytes > 5 << 20))
        return batch

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(documents_df), "mapInArrow", spy_map_in_arrow)
    STAGES[name](spark, documents_df, "").count()
    assert received_bytes.value > 12_000_000
    assert oversized_batches.value == 0
