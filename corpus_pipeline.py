"""From raw documents to token ids: the steps that make a training corpus, in order.

Each step reads what the one before kept.  All but the last return the columns of
``documents``, so a step can be left out or run alone.  Steps judge each row by itself: ids may
repeat or be null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartshare.llm.contamination import contaminated
from chartshare.llm.languages import identify_languages
from chartshare.llm.line_dedup import deduplicate_lines
from chartshare.llm.near_duplicates import near_duplicates
from chartshare.llm.piece_encoding import encoded
from chartshare.llm.staging import keyed_rows, staged


def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language: those without text or without a letter.

    Where no document is labelled there is no score, and all documents with a letter stay.
    """
    return identify_languages(docs).where("score is null or score > 0").select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document has, and documents of which nothing is left."""
    cut = deduplicate_lines(docs)
    left = cut.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates, the one with the smallest id."""
    rows = keyed_rows(docs)
    classes = near_duplicates(rows.select(F.col("key").alias("doc_id"), "doc.text"))
    return rows.join(classes.where("kept").select(F.col("doc_id").alias("key")), "key", "left_semi").select("doc.*")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = keyed_rows(docs)
    found = contaminated(rows.select(F.col("key").alias("doc_id"), "doc.text"), benchmark)
    return rows.join(found.select(F.col("doc_id").alias("key")), "key", "left_anti").select("doc.*")


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts with the piece vocabulary: all columns, piece_ids and n_pieces."""
    return encoded(docs).withColumn("n_pieces", F.size("piece_ids"))


STAGES = [
    ("language identification", with_known_language),
    ("line dedup", without_repeated_lines),
    ("near-duplicate documents", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("piece encoding", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to ``documents``; each step's result is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = staged(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
