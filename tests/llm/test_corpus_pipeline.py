"""Steps of the corpus pipeline on small rows built here; all texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def test_unlabelled_documents_pass_the_language_step(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 ... 34", None), (3, None, None)], SCHEMA)
    assert [r.doc_id for r in corpus_pipeline.with_known_language(spark, docs, "").collect()] == [1]


def test_steps_judge_rows_whose_ids_repeat_or_are_null(spark, tmp_path):
    item = "what is the name of the longest river in the world"
    rows = [
        (None, "only here, without an id"), (1, "sent twice"), (1, "sent twice"),
        (2, "first text\nshared line"), (2, "shared line\nsecond text"), (3, item), (3, "clean text"), (None, item),
    ]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(*row, None) for row in rows], SCHEMA).withColumn("n_chars", F.length("text").cast("long"))

    def texts(step):
        return sorted(r.text for r in step(spark, docs, str(tmp_path)).collect())

    lines = texts(corpus_pipeline.without_repeated_lines)
    assert sorted("\n".join(lines).split("\n")) == sorted({line for _, text in rows for line in text.split("\n")})
    assert texts(corpus_pipeline.without_near_duplicates) == sorted({text for _, text in rows})
    assert texts(corpus_pipeline.without_benchmark_items) == sorted(text for _, text in rows if text != item)
