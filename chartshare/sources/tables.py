"""Scans of the source tables.

Each source is one Parquet table below a root folder.  Reads are lazy: a builder
names the columns and filters it needs and Catalyst pushes both into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SOURCE_TABLES = (
    "chart_calendar",
    "business_unit",
    "unit_closure",
    "genre",
    "artist",
    "album",
    "product",
    "recording",
    "catalog_link",
    "rights",
    "weekly_fact",
    "daily_fact",
)

# Tables whose size does not grow with the facts: one row per calendar day, per
# business unit version, per ancestor edge and per genre.  Only these are hinted
# for broadcast; everything else is left to Spark's size-checked join selection.
DIMENSION_TABLES = ("chart_calendar", "business_unit", "unit_closure", "genre")

DAILY_FACT_SCHEMA = (
    "item_type string, item_id bigint, country_code string, report_date date, "
    "metric_category string, quantity bigint, equivalent_quantity double, loaded_at timestamp_ntz"
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source or published table stored as Parquet below ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_daily_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The daily fact feed as a streaming DataFrame over the files of ``daily_fact``.

    The pattern is part of the path, so it finds single files and folders of part files alike.
    """
    reader = spark.readStream.schema(DAILY_FACT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{root.rstrip('/')}/daily_fact*.parquet")


class Sources:
    """The source tables below one root folder, read on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return table_scan(self.spark, self.root, name)

    @cached_property
    def calendar(self) -> DataFrame:
        return self.table("chart_calendar")

    @cached_property
    def units(self) -> DataFrame:
        return self.table("business_unit")

    @cached_property
    def closure(self) -> DataFrame:
        return self.table("unit_closure")

    @cached_property
    def genre(self) -> DataFrame:
        return self.table("genre")

    @cached_property
    def artist(self) -> DataFrame:
        return self.table("artist")

    @cached_property
    def album(self) -> DataFrame:
        return self.table("album")

    @cached_property
    def product(self) -> DataFrame:
        return self.table("product")

    @cached_property
    def recording(self) -> DataFrame:
        return self.table("recording")

    @cached_property
    def links(self) -> DataFrame:
        return self.table("catalog_link")

    @cached_property
    def rights(self) -> DataFrame:
        return self.table("rights")

    @cached_property
    def weekly_fact(self) -> DataFrame:
        return self.table("weekly_fact")

    @cached_property
    def daily_fact(self) -> DataFrame:
        return self.table("daily_fact")


def catalog_links(links: DataFrame, link_type: str, from_name: str, to_name: str) -> DataFrame:
    """Distinct bridge pairs of one link type, renamed to the entity ids they join.

    Repeated link rows carry no extra meaning, so they are removed here, before the
    bridges are joined to each other.
    """
    return (
        links.where(F.col("link_type") == link_type)
        .select(F.col("from_id").alias(from_name), F.col("to_id").alias(to_name))
        .distinct()
    )
