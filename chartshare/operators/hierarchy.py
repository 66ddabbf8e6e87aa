"""Label hierarchy: unit depths, reporting paths, the published hierarchy map and closure checks.

Units and closure edges are versioned dimensions (start and end dates).  Their size
does not grow with the facts, so the frames here are broadcast into joins once a row
count has confirmed that they are small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartshare.operators.sizing import broadcast_if_small, is_small, numbered

PATH_NAME_COLUMNS = ("level_1_distributor", "level_2_distributor", "level_3_distributor")
PATH_ID_COLUMNS = ("level_1_distributor_bu_id", "level_2_distributor_bu_id", "level_3_distributor_bu_id")
PATH_COLUMNS = (
    "level_1_distributor",
    "level_1_distributor_bu_id",
    "level_2_distributor",
    "level_2_distributor_bu_id",
    "level_3_distributor",
    "level_3_distributor_bu_id",
)


def valid_on(df: DataFrame, day, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Rows whose validity range holds ``day``, both ends inclusive."""
    d = F.lit(day)
    return df.where((F.col(start) <= d) & (F.col(end) >= d))


def ragged_levels(closure: DataFrame, on: dt.date) -> DataFrame:
    """Depth and level 1-3 reporting ancestors of every unit, from edges valid on ``on``.

    ``pN`` is the ancestor at closure level N.  A unit of depth 1 reports as itself
    on all three levels; deeper units are padded so that level 1 is always the root:
    (p2, p1, p1) at depth 2, (p3, p2, p1) at 3, (p4, p3, p2) at 4, NULL beyond.
    """
    edges = valid_on(closure, on)
    p = {n: F.max(F.when(F.col("level") == n, F.col("parent_bu_id"))) for n in (1, 2, 3, 4)}
    agg = edges.groupBy(F.col("child_bu_id").alias("bu_id")).agg(
        F.max("level").alias("depth"), *[p[n].alias(f"p{n}") for n in p]
    )
    depth = F.col("depth")
    me = F.col("bu_id")

    def pick(d1, d2, d3, d4):
        return (
            F.when(depth == 1, d1).when(depth == 2, d2).when(depth == 3, d3).when(depth == 4, d4)
        )

    return agg.select(
        "bu_id",
        "depth",
        pick(me, F.col("p2"), F.col("p3"), F.col("p4")).alias("level_1_bu_id"),
        pick(me, F.col("p1"), F.col("p2"), F.col("p3")).alias("level_2_bu_id"),
        pick(me, F.col("p1"), F.col("p1"), F.col("p2")).alias("level_3_bu_id"),
    )


def unit_levels(units: DataFrame, closure: DataFrame, on: dt.date) -> DataFrame:
    """Each unit's depth, its level 1-3 reporting ancestors and the names valid on ``on``.

    Names come from the unit versions valid on ``on``; a unit lacking a valid version
    of itself or of one of its three ancestors is dropped.  Overlapping versions give
    one row per combination.
    """
    levels = ragged_levels(closure, on)
    names = broadcast_if_small(valid_on(units, on).select("bu_id", "name"))
    out = levels
    for tag, key in (("unit", "bu_id"), ("level_1", "level_1_bu_id"), ("level_2", "level_2_bu_id"),
                     ("level_3", "level_3_bu_id")):
        n = names.select(F.col("bu_id").alias(f"_{tag}_id"), F.col("name").alias(f"{tag}_name"))
        out = out.join(n, out[key] == n[f"_{tag}_id"]).drop(f"_{tag}_id")
    return out.select(
        "bu_id", "depth", "unit_name",
        "level_1_bu_id", "level_1_name",
        "level_2_bu_id", "level_2_name",
        "level_3_bu_id", "level_3_name",
    )


def hierarchy_display_order(levels: DataFrame) -> DataFrame:
    """Number units in tree order, each parent before its children.

    Order: level 1 id, depth-1 rows first, level 2 id, depth-2 rows first, level 3
    id, depth-3 rows first, then the unit id; ids as text ascending, NULLs last.  The
    numbering follows a distributed sort, so no task holds all units.
    """
    rows = levels.select("bu_id", "depth", "level_1_bu_id", "level_2_bu_id", "level_3_bu_id").distinct()
    order = [
        F.col("level_1_bu_id").asc_nulls_last(),
        F.when(F.col("depth") == 1, 1).otherwise(2),
        F.col("level_2_bu_id").asc_nulls_last(),
        F.when(F.col("depth") == 2, 1).otherwise(2),
        F.col("level_3_bu_id").asc_nulls_last(),
        F.when(F.col("depth") == 3, 1).otherwise(2),
        F.col("bu_id").asc_nulls_last(),
    ]
    return numbered(rows, order, "display_order")


def label_hierarchy(units: DataFrame, closure: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per unit with its top three ancestors, root first, as of ``as_of``.

    Edges are valid when ``start_date <= as_of < end_date``.  Every (child version,
    edge, parent version) row is ranked per child id by level descending, then child
    and parent start dates descending, then parent id, then child and parent names
    (NULLs last) so that two versions starting on one day rank the same way every
    time; ranks 1-3 become the level 1-3 name and id of the child version they belong
    to.  Per unit, the version with the latest start date is published; of two such
    versions, the one ending last, then the smaller name, so ``bu_id`` stays a key.
    """
    day = F.lit(as_of)
    edges = closure.where((F.col("start_date") <= day) & (F.col("end_date") > day)).select(
        "child_bu_id", "parent_bu_id", "level"
    )
    child = units.select(
        F.col("bu_id").alias("child_bu_id"),
        F.col("name").alias("label_name"),
        F.col("start_date").alias("child_start"),
        F.col("end_date").alias("child_end"),
    )
    parent = units.select(
        F.col("bu_id").alias("parent_bu_id"),
        F.col("name").alias("parent_name"),
        F.col("start_date").alias("parent_start"),
    )
    if is_small(units):
        child, parent = F.broadcast(child), F.broadcast(parent)
    rows = edges.join(child, "child_bu_id").join(parent, "parent_bu_id")
    rank = F.row_number().over(
        Window.partitionBy("child_bu_id").orderBy(
            F.col("level").desc(),
            F.col("child_start").desc(),
            F.col("parent_start").desc(),
            F.col("parent_bu_id").asc(),
            F.col("label_name").asc_nulls_last(),
            F.col("parent_name").asc_nulls_last(),
        )
    )
    latest = F.max("child_start").over(Window.partitionBy("child_bu_id"))
    ranked = (
        rows.withColumn("rank", rank)
        .withColumn("latest_start", latest)
        .where(F.col("child_start") == F.col("latest_start"))
    )
    picks = []
    for n in (1, 2, 3):
        picks.append(F.max(F.when(F.col("rank") == n, F.col("parent_name"))).alias(f"level_{n}_distributor"))
        picks.append(F.max(F.when(F.col("rank") == n, F.col("parent_bu_id"))).alias(f"level_{n}_distributor_bu_id"))
    per_version = ranked.groupBy("child_bu_id", "label_name", "child_start", "child_end").agg(*picks)
    one_version = Window.partitionBy("child_bu_id").orderBy(
        F.col("child_end").desc(), F.col("label_name").asc_nulls_last()
    )
    out = per_version.withColumn("_v", F.row_number().over(one_version)).where(F.col("_v") == 1)
    return out.select(
        F.col("child_bu_id").alias("bu_id"),
        "label_name",
        *PATH_COLUMNS,
        F.col("child_start").alias("start_date"),
        F.col("child_end").alias("end_date"),
    )


def closure_gaps(closure: DataFrame, on: dt.date, max_level: int = 20) -> DataFrame:
    """Compare the closure with the ancestor rows implied by its own parent edges on ``on``.

    Implied rows start with (u, u, 1) for every child and follow level-2 parent edges
    one step per round, up to ``max_level``.  Output: triples found only in the
    implied set ('missing') or only in the closure ('extra').  Each round's frontier
    is checkpointed so the plan stays one join deep; the closure is a fixed-size
    dimension, so the rounds are small.
    """
    valid = valid_on(closure, on)
    stored = valid.select("child_bu_id", "parent_bu_id", "level").distinct()
    parents = broadcast_if_small(
        valid.where(F.col("level") == 2).select(
            F.col("child_bu_id").alias("via"), F.col("parent_bu_id").alias("next_parent")
        ).distinct()
    )
    frontier = valid.select("child_bu_id").distinct().select(
        "child_bu_id", F.col("child_bu_id").alias("parent_bu_id"), F.lit(1).alias("level")
    ).checkpoint()
    implied = frontier
    level = 1
    while level < max_level:
        step = (
            frontier.join(parents, frontier["parent_bu_id"] == parents["via"])
            .select("child_bu_id", F.col("next_parent").alias("parent_bu_id"), (F.col("level") + 1).alias("level"))
            .distinct()
            .checkpoint()
        )
        if step.isEmpty():
            break
        implied = implied.unionByName(step)
        frontier = step
        level += 1
    implied = implied.distinct()
    missing = implied.subtract(stored).withColumn("status", F.lit("missing"))
    extra = stored.subtract(implied).withColumn("status", F.lit("extra"))
    return missing.unionByName(extra).select(
        "child_bu_id", "parent_bu_id", F.col("level").cast("int"), "status"
    )
