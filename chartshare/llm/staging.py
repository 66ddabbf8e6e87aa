"""Intermediate results that several later steps read, written once to the shared folder.

A staged table cuts the lineage: a lost executor re-reads files instead of repeating
the scan and the Python work before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartshare.session import run_dir

# A task holds several copies of a batch on its way to Python, so texts travel in batches of this size.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Bound the Arrow batches of the jobs that run inside; the session's own setting comes back afterwards."""
    before = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, before)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the cluster's shared folder and read it back."""
    path = run_dir(df.sparkSession, purpose)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed_rows(df: DataFrame) -> DataFrame:
    """(key, doc): every row as a struct, beside a number that no other row has.

    Keys are in the order of doc_id, rows without one last.  Where every row has a doc_id of its own, that is
    the key.  Otherwise the rows are sorted and written with their numbers, as a task that runs again could
    number them anew.
    """
    unclear = df.groupBy("doc_id").agg(F.count("*").alias("n")).where("doc_id is null or n > 1")
    if unclear.isEmpty():
        return df.select(F.col("doc_id").cast("long").alias("key"), F.struct("*").alias("doc"))
    # The text splits the rows of one id, or of none, among tasks.
    ordered = df.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return staged(ordered.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("doc")), "rows")
