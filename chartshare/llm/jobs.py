"""Entry points of the text, page and vector jobs: each reads whole tables below ``root``.

``documents`` has doc_id, text and lang; ``benchmark`` item_id and text; ``pages`` page_id, url
and html; ``labels`` doc_id, quality and toxic; ``embeddings`` vec_id and embedding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartshare.llm.centroid_clusters import cluster_vectors
from chartshare.llm.contamination import contaminated
from chartshare.llm.languages import identify_languages
from chartshare.llm.line_dedup import deduplicate_lines
from chartshare.llm.near_duplicates import near_duplicates
from chartshare.llm.passages import remove_repeated_passages
from chartshare.llm.piece_encoding import decoded, encoded
from chartshare.llm.quality_rules import judge_quality
from chartshare.llm.toxicity import toxicity
from chartshare.llm.url_filter import Rule, judge_urls
from chartshare.llm.vector_links import linked_vectors
from chartshare.llm.web_archive import read_records, write_archive
from chartshare.session import run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(parts: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``parts``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that are earlier in the corpus, and where those are."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return deduplicate_lines(docs)


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near-duplicates, and whether it is the one to keep."""
    return near_duplicates(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and how much of them is there."""
    return contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from three of four folds; the fourth is held out."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang").withColumn("held_out", _fold(4) == 2)
    found = identify_languages(docs.select("doc_id", "held_out", "text"), docs.where(~F.col("held_out")))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Every document's vocabulary ids, and whether decoding them gives the text back."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return decoded(encoded(docs)).select(
        "doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), F.expr("decoded <=> text").alias("restored")
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 13 words or more that an earlier one has."""
    return remove_repeated_passages(_table(spark, root, "documents")).drop("kept")


def vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's number of near-duplicates, its group, and whether it is the one to keep."""
    return linked_vectors(_table(spark, root, "embeddings"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's cluster among eight, after ten rounds from a drawn start."""
    drawn = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    return cluster_vectors(_table(spark, root, "embeddings"), start=drawn)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts, and whether the rules learned from the labels keep it."""
    return judge_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned from two of three folds of the labels; the third is held out."""
    held_out = _fold(3) == 1
    labels = _table(spark, root, "labels").where(~held_out)
    scores = toxicity(_table(spark, root, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted", "terms", "misspelled", "quoted")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder, and list what the archives hold."""
    path = run_dir(spark, "archive")
    write_archive(_table(spark, root, "pages"), path)
    return read_records(spark, path)


# What the crawl's operators have decided so far.
URL_RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's verdict, by the crawl's rules or else by the model."""
    return judge_urls(_table(spark, root, "pages"), URL_RULES)
