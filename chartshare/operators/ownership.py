"""Ownership maps: which unit owns each product and recording, with its label path.

Rights, products and recordings grow with the catalog, so they are joined with
ordinary shuffle joins (or a broadcast when Spark's size check allows it).  Only the
label hierarchy, one row per unit, is hinted for broadcast, once a row count has
confirmed that it is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartshare.functions.expressions import first_barcode, is_current_flag
from chartshare.operators.hierarchy import PATH_COLUMNS, PATH_ID_COLUMNS
from chartshare.operators.sizing import broadcast_if_small


def active_owner_rights(rights: DataFrame, as_of: dt.date) -> DataFrame:
    """Rights rows that make a unit the current owner of a product (MP) or recording (MR).

    ``VALID`` owner rights (case-sensitive) ending after ``as_of``; a recording right
    with no end date also counts, a product right does not.  Other entity types are
    dropped and repeated rows are kept.
    """
    day = F.lit(as_of)
    ends_later = F.col("end_date") > day
    return rights.where(
        (F.col("right_type") == "VALID")
        & (F.col("bu_role") == "OWNER")
        & (
            ((F.col("entity_type") == "MP") & ends_later)
            | ((F.col("entity_type") == "MR") & (F.col("end_date").isNull() | ends_later))
        )
    )


def percent_owned(active: DataFrame) -> DataFrame:
    """Percent of each entity held by each owner: split rights summed, times 100, no cap."""
    return active.groupBy("entity_type", "entity_id", "bu_id").agg(
        F.sum(F.col("share") * 100.0).alias("percent_owned")
    )


def rights_overallocated(active: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Entities whose current owners together hold more than 100 percent."""
    totals = active.groupBy("entity_type", "entity_id").agg(
        F.sum(F.col("share") * 100.0).alias("total_percent"),
        F.countDistinct("bu_id").alias("owners"),
    )
    return totals.where(F.col("total_percent") > 100.0 + tolerance)


def _ownership(active: DataFrame, entity_type: str, entities: DataFrame, id_col: str,
               hierarchy: DataFrame) -> DataFrame:
    owned = (
        active.where(F.col("entity_type") == entity_type)
        .groupBy(F.col("entity_id").alias(id_col), F.col("bu_id").alias("owner_bu_id"))
        .agg(F.sum(F.col("share") * 100.0).alias("percent_owned"))
    )
    paths = broadcast_if_small(hierarchy.select(F.col("bu_id").alias("owner_bu_id"), *PATH_COLUMNS))
    return owned.join(entities, id_col).join(paths, "owner_bu_id", "left")


def product_ownership(rights: DataFrame, product: DataFrame, hierarchy: DataFrame, as_of: dt.date,
                      country: str = "US") -> DataFrame:
    """Owner, label path, barcode, current flag and percent owned of every owned product.

    Rights are summed per (product, owner) before the product and path lookups, so
    the joins see one row per owner instead of one per rights row.
    """
    entities = product.select(
        "mp_id",
        first_barcode("external_ids").alias("icpn"),
        "release_date",
        is_current_flag("release_date", F.lit(as_of)).alias("is_current"),
    )
    out = _ownership(active_owner_rights(rights, as_of), "MP", entities, "mp_id", hierarchy)
    return out.select(
        "mp_id", "icpn", F.lit(country).alias("country_code"), "owner_bu_id", *PATH_COLUMNS,
        "release_date", "is_current", "percent_owned",
    )


def recording_ownership(rights: DataFrame, recording: DataFrame, hierarchy: DataFrame, as_of: dt.date,
                        country: str = "US") -> DataFrame:
    """Owner, label path, ISRC, current flag and percent owned of every owned recording.

    The release date of a recording is its first stream date.
    """
    entities = recording.select(
        "mr_id",
        "isrc",
        F.col("first_stream_date").alias("release_date"),
        is_current_flag("first_stream_date", F.lit(as_of)).alias("is_current"),
    )
    out = _ownership(active_owner_rights(rights, as_of), "MR", entities, "mr_id", hierarchy)
    return out.select(
        "mr_id", "isrc", F.lit(country).alias("country_code"), "owner_bu_id", *PATH_COLUMNS,
        "release_date", "is_current", "percent_owned",
    )


def product_label_paths(ownership: DataFrame, country: str = "US") -> DataFrame:
    """Distinct (mp_id, path) pairs of owned products in one country, NULL path parts as 'N/A'."""
    return (
        ownership.where((F.col("country_code") == country) & F.col("owner_bu_id").isNotNull())
        .select("mp_id", *[F.coalesce(F.col(c), F.lit("N/A")).alias(c) for c in PATH_COLUMNS])
        .distinct()
    )


__all__ = [
    "PATH_COLUMNS",
    "PATH_ID_COLUMNS",
    "active_owner_rights",
    "percent_owned",
    "product_label_paths",
    "product_ownership",
    "recording_ownership",
    "rights_overallocated",
]
