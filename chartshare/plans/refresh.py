"""Refresh jobs: the incremental album load, the full refresh of all tables, and migrations.

Each builder's result is written to the store and read back before the next
builder uses it, so downstream plans start from files rather than from the whole
upstream lineage.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartshare.operators import albums as album_ops
from chartshare.operators.calendar import closed_before, day_to_week
from chartshare.operators.forecast import weekly_forecast, ytd_forecast
from chartshare.operators.hierarchy import PATH_COLUMNS, PATH_ID_COLUMNS, label_hierarchy
from chartshare.operators.ownership import product_label_paths, product_ownership, recording_ownership
from chartshare.operators.share import owner_week_sums, weekly_genre_share, weekly_share, ytd_share
from chartshare.plans.maintenance import (
    ACTIONS,
    backfill_owner,
    backfill_path_sentinels,
    ensure_tables,
    evolve_table,
    high_water_mark,
    merge_upsert,
    purge_open_weeks,
    rewrite_where,
    sync_table,
    truncate_rebuild,
)
from chartshare.plans.store import TableStore
from chartshare.schemas import KEYS, SCHEMAS, conform
from chartshare.settings import DEFAULTS, Settings
from chartshare.sources.tables import Sources

MARK_TABLE = "album_high_water_mark"

log = logging.getLogger(__name__)


class LoadInterrupted(RuntimeError):
    """Raised when an album load stops after its chunk budget, leaving committed chunks stored."""


def upsert_album_weeks(store: TableStore, fresh: DataFrame, links: DataFrame, paths: DataFrame) -> DataFrame:
    """Upsert album weeks, re-vote the label of every stored album, and collapse duplicate grains.

    Only months that get new rows, or in which a label path changes, are written.
    """
    name = "weekly_albums"
    stored, fresh = store.read(name), conform(fresh, SCHEMAS[name]).checkpoint()
    vote = album_ops.linked_label_vote(stored.select("mrelg_id").union(fresh.select("mrelg_id")), links, paths).checkpoint()

    def relabelled(albums: DataFrame) -> DataFrame:
        return backfill_path_sentinels(album_ops.restate_label_paths(albums, vote))

    before = stored.withColumn("_path", F.struct(*PATH_COLUMNS))
    moved = relabelled(before).where(~F.struct(*PATH_COLUMNS).eqNullSafe(F.col("_path")))
    parts = {*store.parts_with(name, fresh), *store.parts_with(name, moved)}
    if not parts:
        return stored
    merged = merge_upsert(store.read(name, parts), fresh, KEYS[name])
    return store.replace(name, album_ops.collapse_album_duplicates(relabelled(merged)), parts)


def late_weeks(daily: DataFrame, calendar: DataFrame, loaded_since: dt.date, s: Settings = DEFAULTS) -> list[dt.date]:
    """The chart weeks, by their last day, for which item facts were loaded on or after a day."""
    late = daily.where(
        F.col("item_type").isin("MR", "MP") & (F.col("country_code") == s.album_country) & (F.col("loaded_at") >= F.lit(loaded_since).cast("timestamp_ntz"))
    )
    weeks = late.select("report_date").distinct().join(day_to_week(calendar), "report_date").select("week_end_date").distinct()
    return [row["week_end_date"] for row in weeks.collect()]  # one row for each chart week


def reload_album_weeks(store: TableStore, src: Sources, as_of: dt.date, loaded_since: dt.date,
                       s: Settings = DEFAULTS) -> tuple[DataFrame, DataFrame]:
    """Load the album weeks from the stored mark on, and those older ones that late facts touch.

    Facts loaded since ``loaded_since``, the day of the last load, count as late.  Weeks without any keep
    their rows, and months without a reloaded week their files.  Returns the stored table and the reloaded rows.
    """
    name = "weekly_albums"
    stored = evolve_table(store, name, SCHEMAS[name]) if store.exists(name) else store.create_empty(name, SCHEMAS[name])
    mark = high_water_mark(stored, default=s.album_backfill_start).first()["mark"]
    calendar_weeks = day_to_week(src.calendar).where(F.col("week_end_date") >= F.lit(mark)).select("week_end_date").distinct()
    weeks = {row["week_end_date"] for row in calendar_weeks.collect()} | set(late_weeks(src.daily_fact, src.calendar, loaded_since, s))
    weeks = sorted(week for week in weeks if week >= s.album_backfill_start)
    paths = product_label_paths(store.read("product_ownership"), s.album_country)
    fresh = album_ops.album_weeks(
        src.daily_fact, src.album, src.product, src.recording, src.links, src.calendar, paths,
        as_of, min(weeks, default=mark), None, s, weeks,
    ).checkpoint()
    return upsert_album_weeks(store, fresh, src.links, paths), fresh


def rebuild_album_weeks(store: TableStore, src: Sources, as_of: dt.date, s: Settings = DEFAULTS) -> DataFrame:
    """Compute all album weeks anew, and write the months in which a row differs.

    For corrected facts: they can change which albums count, and so every week.
    """
    name = "weekly_albums"
    paths = product_label_paths(store.read("product_ownership"), s.album_country)
    fresh = album_ops.album_weeks(
        src.daily_fact, src.album, src.product, src.recording, src.links, src.calendar, paths, as_of, s.album_backfill_start, s=s,
    ).checkpoint()
    voted = album_ops.restate_label_paths(fresh, album_ops.linked_label_vote(fresh, src.links, paths))
    sync_table(store, name, backfill_path_sentinels(voted), KEYS[name])
    return store.read(name)


def load_weekly_albums(store: TableStore, src: Sources, as_of: dt.date, chunk_weeks: int | None = None,
                       max_chunks: int | None = None, s: Settings = DEFAULTS) -> DataFrame:
    """Incrementally load closed album weeks from the stored high-water mark on.

    Weeks from the mark (inclusive) to ``as_of - 2`` are recomputed and upserted, then
    every stored album's label is re-voted and duplicate grains are collapsed.  With
    ``chunk_weeks`` the range is loaded and committed a few weeks at a time; a run
    that stops part-way (``max_chunks``) is resumed by calling again, because the next
    run starts from the mark that the last committed chunk left behind.

    A table stored by an older version first gets the columns it lacks.  Path ids that no
    vote fills become 'N/A'.
    """
    name = "weekly_albums"
    if not store.exists(name):
        store.create_empty(name, SCHEMAS[name])
    stored = evolve_table(store, name, SCHEMAS[name])
    since = high_water_mark(stored, default=s.album_backfill_start).first()["mark"]
    end = as_of - dt.timedelta(days=s.availability_lag_days)
    paths = product_label_paths(store.read("product_ownership"), s.album_country)
    chunks = 0
    while since < end:
        if max_chunks is not None and chunks >= max_chunks:
            raise LoadInterrupted(f"stopped after {chunks} chunk(s); stored mark is {since}")
        until = since + dt.timedelta(weeks=chunk_weeks) if chunk_weeks else None
        fresh = album_ops.album_weeks(
            src.daily_fact, src.album, src.product, src.recording, src.links, src.calendar, paths,
            as_of, since, until, s,
        )
        stored = upsert_album_weeks(store, fresh, src.links, paths)
        chunks += 1
        if until is None:
            break
        since = until
    return stored


def refresh_all(store: TableStore, src: Sources, as_of: dt.date, s: Settings = DEFAULTS) -> DataFrame:
    """Create missing tables and columns, then refresh all ten tables in dependency order for one run date.

    Returns one row per table with the number of inserted, updated, deleted and kept
    keys (the album table, which is loaded incrementally, reports its row count as
    kept), and records the album high-water mark.
    """
    ensure_tables(store)
    for name in SCHEMAS:
        evolve_table(store, name, SCHEMAS[name])
    report = []

    def sync(name: str, df: DataFrame) -> DataFrame:
        start = time.perf_counter()
        _, counts = sync_table(store, name, df, list(KEYS[name]))
        report.append((name, *[counts[a] for a in ACTIONS]))
        log.info("refreshed %s in %.1f s: %s", name, time.perf_counter() - start, counts)
        return store.read(name)

    hierarchy = sync("label_hierarchy", label_hierarchy(src.units, src.closure, as_of))
    sync("product_ownership", product_ownership(src.rights, src.product, hierarchy, as_of))
    sync("recording_ownership", recording_ownership(src.rights, src.recording, hierarchy, as_of))
    # Both share tables start from these sums, so the facts are read once.
    owner_weeks = owner_week_sums(src.weekly_fact, src.calendar, as_of, ("genre_id",), closed_only=True, s=s).checkpoint()
    weekly = sync("weekly_share", weekly_share(src.weekly_fact, src.units, src.closure, src.calendar, as_of, s, owner_weeks))
    ytd = sync("ytd_share", ytd_share(weekly, s=s))
    sync("ytd_forecast", ytd_forecast(weekly, ytd, src.calendar, s))
    sync("weekly_forecast", weekly_forecast(weekly, src.calendar, s))
    start = time.perf_counter()
    albums = load_weekly_albums(store, src, as_of, s=s)
    report.append(("weekly_albums", 0, 0, 0, albums.count()))
    log.info("loaded weekly_albums in %.1f s", time.perf_counter() - start)
    sync("weekly_artists", album_ops.weekly_artists(albums, src.artist, as_of, s))
    sync("weekly_genre_share", weekly_genre_share(src.weekly_fact, src.units, src.closure, src.calendar,
                                                  src.genre, as_of, s, owner_weeks))
    store.write(MARK_TABLE, high_water_mark(albums, default=s.album_backfill_start)
                .withColumn("as_of", F.lit(as_of)))
    return store.spark.createDataFrame(report, "table string, inserted bigint, updated bigint, deleted bigint, kept bigint")


class Effect(NamedTuple):
    """What a migration changed in one stored table."""

    columns_added: int = 0
    rows_updated: int = 0
    rows_deleted: int = 0


# Migrations, applied in name order to each stored table.  Each is idempotent: a second run changes
# nothing.  Only parts of a table with a row to change are rewritten.

OWNERSHIP_TABLES = ("product_ownership", "recording_ownership")
WEEKLY_TABLES = ("weekly_albums", "weekly_artists", "weekly_share", "ytd_share")


def _add_columns(store: TableStore, table: str, names) -> int:
    """Add those of ``names`` that the published schema has and the stored table lacks."""
    stored = store.read(table).columns
    added = [c for c in names if c in SCHEMAS[table].names and c not in stored]
    evolve_table(store, table, StructType([f for f in SCHEMAS[table] if f.name in (*stored, *added)]))
    return len(added)


def add_bu_id_columns(store: TableStore, table: str, as_of: dt.date) -> Effect:
    """Add the unit id and the per-level path ids to tables that predate them."""
    return Effect(columns_added=_add_columns(store, table, ("bu_id", *PATH_ID_COLUMNS)))


def add_owner_bu_id_to_maps(store: TableStore, table: str, as_of: dt.date) -> Effect:
    """Add the owner to the ownership maps and fill it from the deepest path id."""
    if table not in OWNERSHIP_TABLES:
        return Effect()
    added = _add_columns(store, table, ["owner_bu_id"])
    fillable = F.col("owner_bu_id").isNull() & F.coalesce(*PATH_ID_COLUMNS).isNotNull()
    return Effect(added, rows_updated=rewrite_where(store, table, fillable, backfill_owner))


def fix_artist_null_bu_duplicates(store: TableStore, table: str, as_of: dt.date) -> Effect:
    """Put 'N/A' into album rows lacking path ids, and empty the artist table for a rebuild."""
    if table == "weekly_albums":
        lacking = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in PATH_ID_COLUMNS])
        return Effect(rows_updated=rewrite_where(store, table, lacking, backfill_path_sentinels))
    if table == "weekly_artists" and (rows := store.read(table).count()):
        truncate_rebuild(store, table)
        return Effect(rows_deleted=rows)
    return Effect()


def remove_incomplete_week_ending_dates(store: TableStore, table: str, as_of: dt.date) -> Effect:
    """Delete weeks that were still building from albums, artists, weekly and YTD share (not forecasts)."""
    if table not in WEEKLY_TABLES:
        return Effect()
    still_open = F.col("week_ending_date") > closed_before(as_of, DEFAULTS.availability_lag_days)
    return Effect(rows_deleted=rewrite_where(store, table, still_open, lambda df: purge_open_weeks(df, as_of)))


MIGRATIONS = (
    ("add_bu_id_columns", add_bu_id_columns),
    ("add_owner_bu_id_to_maps", add_owner_bu_id_to_maps),
    ("fix_artist_null_bu_duplicates", fix_artist_null_bu_duplicates),
    ("remove_incomplete_week_ending_dates", remove_incomplete_week_ending_dates),
)


def migrate(store: TableStore, as_of: dt.date) -> dict[tuple[str, str], Effect]:
    """Apply every migration in name order to every stored table; returns what each one changed."""
    tables = [table for table in SCHEMAS if store.exists(table)]
    return {(name, table): step(store, table, as_of) for name, step in sorted(MIGRATIONS) for table in tables}


def rehearse_migrations(store: TableStore, as_of: dt.date) -> DataFrame:
    """Apply the migrations twice: (migration, table_name, columns_added, rows_updated, rows_deleted, repeat_changes).

    ``repeat_changes`` adds up what the second run changed; anything but 0 is a fault in a migration.
    """
    first, second = migrate(store, as_of), migrate(store, as_of)
    return store.spark.createDataFrame(
        [(*at, *effect, sum(second[at])) for at, effect in first.items()],
        "migration string, table_name string, columns_added int, rows_updated bigint, rows_deleted bigint, repeat_changes bigint",
    )


def apply_migrations(store: TableStore, as_of: dt.date) -> DataFrame:
    """Apply every migration in name order; returns (table, version, rows) of the stored tables after."""
    migrate(store, as_of)
    rows = []
    for name in SCHEMAS:
        head = store.current(name)
        if head is not None:
            rows.append((name, head.number, store.read(name).count()))
    return store.spark.createDataFrame(rows, "table string, version bigint, rows bigint")
