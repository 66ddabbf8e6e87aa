"""Connected groups of links between documents, lines or vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartshare.operators.graph import connected_components


def with_component(rows: DataFrame, key: str, links: DataFrame, name: str) -> DataFrame:
    """Add the smallest id that ``links`` (columns a, b) reach from ``key``; without links, the id itself."""
    members = connected_components(links).select(F.col("id").alias(key), F.col("component").alias("_root"))
    return rows.join(members, key, "left").withColumn(name, F.coalesce("_root", key)).drop("_root")
