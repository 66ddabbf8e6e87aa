"""Table maintenance: merge, upsert, snapshot sync, marks and data migrations.

Parquet has no MERGE, UPDATE or DELETE, so the operators are functions from
the stored rows (and a freshly computed source) to the new rows, expressed as
joins.  Applied to a stored table, they rewrite only the parts in which a row changes.  Keys are
compared NULL-safely, so a row with a NULL key matches itself and is not deleted and
re-inserted on every run.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartshare.functions.expressions import null_safe_changed
from chartshare.operators.calendar import closed_before
from chartshare.operators.hierarchy import PATH_COLUMNS, PATH_ID_COLUMNS
from chartshare.plans.store import TableStore
from chartshare.schemas import SCHEMAS, conform
from chartshare.settings import DEFAULTS


def _key_match(keys) -> F.Column:
    return reduce(lambda a, b: a & b, [F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys])


def orphan_rows(target: DataFrame, source: DataFrame, keys) -> DataFrame:
    """Target rows whose key left the source."""
    return target.alias("t").join(source.select(*keys).distinct().alias("s"), _key_match(keys), "left_anti")


def merge_upsert(target: DataFrame, source: DataFrame, keys) -> DataFrame:
    """Insert new keys, replace matched rows, keep target rows the source does not touch."""
    kept = orphan_rows(target, source, keys)
    return kept.select(*source.columns).unionByName(source)


def upsert_table(store: TableStore, name: str, source: DataFrame, keys) -> DataFrame:
    """Upsert ``source`` into table ``name``; parts without a row of it keep their files."""
    source = source.checkpoint()
    parts = store.parts_with(name, source)
    return store.replace(name, merge_upsert(store.read(name, parts), source, keys), parts) if parts else store.read(name)


def rewrite_where(store: TableStore, name: str, condition: Column, change: Callable[[DataFrame], DataFrame]) -> int:
    """Apply ``change`` to those parts of a stored table in which rows meet ``condition``; returns their number."""
    parts = store.parts_with(name, store.read(name).where(condition))
    if parts:
        store.replace(name, change(store.read(name, parts)), parts)
    return sum(parts.values())


def merge_changes(target: DataFrame, source: DataFrame, keys, tracked=None) -> DataFrame:
    """The change set that turns ``target`` into ``source``.

    One row per key with ``action``: 'insert' (new key), 'update' (a tracked column
    differs, NULL-safe), 'keep' (all equal) or 'delete' (key left the source); the
    values are the source's, or the target's for deletes.
    """
    tracked = [c for c in (tracked or source.columns) if c not in keys]
    t = target.select(*keys, *tracked, F.lit(True).alias("_in_t")).alias("t")
    s = source.select(*keys, *tracked, F.lit(True).alias("_in_s")).alias("s")
    joined = t.join(s, _key_match(keys), "full_outer")
    in_t, in_s = F.col("t._in_t").isNotNull(), F.col("s._in_s").isNotNull()
    changed = null_safe_changed("t", "s", tracked)
    action = (
        F.when(in_t & ~in_s, "delete").when(~in_t, "insert").when(changed, "update").otherwise("keep")
    )
    def side(c):
        return F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)

    return joined.select(*[side(k) for k in keys], action.alias("action"), *[side(c) for c in tracked])


ACTIONS = ("insert", "update", "delete", "keep")


def sync_table(store: TableStore, name: str, source: DataFrame, keys,
               schema: StructType | None = None) -> tuple[DataFrame, dict[str, int]]:
    """Make table ``name`` mirror ``source``; return the change set and its count per action.

    The source is computed once and staged as files.  The change set is derived from
    the staged files and the committed version, so the source's lineage never runs
    twice.  Only parts in which a row was inserted, updated or deleted are replaced.  When there are
    none, the stored version is left untouched, so a repeated refresh writes nothing.
    """
    schema = schema or SCHEMAS.get(name)
    staged = store.stage(name, conform(source, schema) if schema is not None else source)
    if not store.exists(name):
        new = store.commit(name, staged)
        counts = {"insert": new.count()}
        changes = new.select(*keys).withColumn("action", F.lit("insert"))
    else:
        old = store.read(name)
        found = merge_changes(old, store.staged(staged), keys).groupBy("action", store.part_of(name).alias("part"))
        counts, changed = Counter(), set()
        for row in found.agg(F.count("*").alias("n")).collect():  # one row for each action and part
            counts[row["action"]] += row["n"]
            if row["action"] != "keep":
                changed.add(row["part"])
        if changed:
            # A row whose part is not fixed by its key may have moved from a part that shows no change.
            fixed = store.current(name).part_column in (None, *keys)
            changes = merge_changes(old, store.commit(name, staged, changed=changed if fixed else None), keys)
        else:
            store.discard(staged)
            changes = merge_changes(old, old, keys)
    return changes, {a: int(counts.get(a, 0)) for a in ACTIONS}


def snapshot_sync(store: TableStore, name: str, source: DataFrame, keys, schema: StructType | None = None) -> DataFrame:
    """Make table ``name`` mirror ``source`` and return the change set (see ``sync_table``)."""
    return sync_table(store, name, source, keys, schema)[0]


def high_water_mark(df: DataFrame, column: str = "week_ending_date",
                    default: dt.date = DEFAULTS.album_backfill_start) -> DataFrame:
    """One row: the latest value of ``column``, or ``default`` when there is none."""
    return df.agg(F.coalesce(F.max(column), F.lit(default)).alias("mark"))


def purge_open_weeks(df: DataFrame, as_of: dt.date, column: str = "week_ending_date",
                     lag_days: int = DEFAULTS.availability_lag_days) -> DataFrame:
    """Drop weeks ending after ``as_of - 2``; that day itself and NULL dates stay."""
    return df.where(~F.coalesce(F.col(column) > closed_before(as_of, lag_days), F.lit(False)))


def backfill_owner(df: DataFrame) -> DataFrame:
    """Fill a NULL owner with the deepest non-NULL label path id."""
    filled = F.coalesce(F.col("owner_bu_id"), *[F.col(c) for c in reversed(PATH_ID_COLUMNS)])
    return df.withColumn("owner_bu_id", filled)


def backfill_path_sentinels(df: DataFrame) -> DataFrame:
    """On rows lacking any path id, every NULL path column becomes 'N/A'."""
    lacking = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in PATH_ID_COLUMNS])
    return df.withColumns({
        c: F.when(lacking, F.coalesce(F.col(c), F.lit("N/A"))).otherwise(F.col(c)) for c in PATH_COLUMNS
    })


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add every column of ``schema`` that ``df`` lacks as NULL of its type; keep the rest.

    Columns come out in the schema's order, followed by any extra columns of ``df``.
    """
    present = set(df.columns)
    cols = [F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    extra = [c for c in df.columns if c not in {f.name for f in schema.fields}]
    return df.select(*cols, *extra)


def evolve_table(store: TableStore, name: str, schema: StructType) -> DataFrame:
    """Add absent nullable columns to the schema of stored table ``name``; no data file changes."""
    stored = store.read(name)
    if {f.name for f in schema.fields} <= set(stored.columns):
        return stored
    return store.set_schema(name, add_missing_columns(stored, schema).schema)


def truncate_rebuild(store: TableStore, name: str, schema: StructType | None = None) -> DataFrame:
    """Empty a derived table so that the next refresh rebuilds it from scratch."""
    schema = schema or (SCHEMAS[name] if name in SCHEMAS else store.read(name).schema)
    return store.create_empty(name, schema)


def ensure_tables(store: TableStore, names=None) -> DataFrame:
    """Create every missing table with its declared types; existing tables are untouched.

    Returns one row per table: its name and whether it was created now.
    """
    spark = store.spark
    rows = []
    for name in names or SCHEMAS:
        created = not store.exists(name)
        if created:
            store.create_empty(name, SCHEMAS[name])
        rows.append((name, created))
    return spark.createDataFrame(rows, "table string, created boolean")
