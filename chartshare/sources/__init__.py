"""Readers for the consumption, catalog, rights and hierarchy source tables."""

from chartshare.sources.tables import (
    DIMENSION_TABLES,
    SOURCE_TABLES,
    Sources,
    catalog_links,
    read_daily_stream,
    table_scan,
)

__all__ = [
    "DIMENSION_TABLES",
    "SOURCE_TABLES",
    "Sources",
    "catalog_links",
    "read_daily_stream",
    "table_scan",
]
