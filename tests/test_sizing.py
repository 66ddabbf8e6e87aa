"""Size-checked broadcasts and global numbering without a single-task window."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from chartshare.operators.sizing import broadcast_if_small, is_small, numbered


def test_numbered_matches_row_number_across_partitions(spark):
    # Made-up rows: repeated first keys, NULLs in the first key, a unique second key.
    rows = [(None if i % 17 == 0 else i % 23, f"k{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "grp int, key string").repartition(13)
    order = [F.col("grp").asc_nulls_last(), F.col("key").asc()]
    got = numbered(df, order, "n").select("grp", "key", "n")
    want = df.withColumn("n", F.row_number().over(Window.orderBy(*order)))
    assert got.count() == 3000
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_numbered_on_empty_frame(spark):
    df = spark.createDataFrame([], "key string")
    assert numbered(df, [F.col("key")], "n").count() == 0


def test_broadcast_only_below_the_row_limit(spark, capsys):
    df = spark.range(50)
    assert is_small(df, 50)
    assert not is_small(df, 49)
    assert broadcast_if_small(df, 49) is df
    hinted = broadcast_if_small(df, 50)
    joined = spark.range(1000).join(hinted, "id")
    joined.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    assert joined.count() == 50
