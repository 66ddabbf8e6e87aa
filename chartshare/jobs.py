"""Runnable jobs: each takes a session and the folder holding the source tables.

These are the entry points a scheduler or a notebook calls.  Every job reads the
source tables below ``root`` (or data Spark derives from them), runs one builder or
check with the standard run date, and returns a DataFrame without collecting it.
Jobs that maintain stored tables write them below a fresh folder in the cluster's
shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartshare.functions.expressions import first_barcode as first_barcode_expr
from chartshare.functions.expressions import primary_artist as primary_artist_expr
from chartshare.operators import albums as album_ops
from chartshare.operators import forecast as forecast_ops
from chartshare.operators import graph as graph_ops
from chartshare.operators import hierarchy as hierarchy_ops
from chartshare.operators import ownership as ownership_ops
from chartshare.operators import quality as quality_ops
from chartshare.operators import share as share_ops
from chartshare.operators.calendar import chart_weeks as chart_weeks_op
from chartshare.operators.calendar import closed_before
from chartshare.operators.calendar import reporting_week as reporting_week_op
from chartshare.operators.calendar import reporting_week_end
from chartshare.plans import maintenance, refresh
from chartshare.plans.store import TableStore
from chartshare.schemas import KEYS, SCHEMAS
from chartshare.session import run_dir, shared_dir
from chartshare.settings import DEFAULTS
from chartshare.sources.tables import Sources
from chartshare.streaming import daily_feed

AS_OF = dt.date(2025, 8, 20)
BACKFILL = DEFAULTS.album_backfill_start


def _src(spark: SparkSession, root: str) -> Sources:
    shared_dir(spark)  # jobs checkpoint, which needs the folder to be set
    return Sources(spark, root)


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, run_dir(spark, purpose))


def _hierarchy(src: Sources, as_of: dt.date = AS_OF) -> DataFrame:
    return hierarchy_ops.label_hierarchy(src.units, src.closure, as_of)


def _product_ownership(src: Sources, as_of: dt.date = AS_OF) -> DataFrame:
    return ownership_ops.product_ownership(src.rights, src.product, _hierarchy(src, as_of), as_of)


def _eligible(src: Sources, as_of: dt.date = AS_OF) -> DataFrame:
    # Checkpointed: the bridges and the ranking all read it, and the daily feed is
    # scanned once for it.
    return album_ops.eligible_albums(src.album, src.daily_fact, as_of).checkpoint()


# Extraction -------------------------------------------------------------------------


def first_barcode(spark: SparkSession, root: str) -> DataFrame:
    """Each product's first ICPN barcode."""
    return _src(spark, root).product.select("mp_id", first_barcode_expr("external_ids").alias("icpn"))


def primary_artist(spark: SparkSession, root: str) -> DataFrame:
    """Each album's primary artist id (first entry of its artist list) and that artist's name."""
    src = _src(spark, root)
    albums = src.album.select("mrelg_id", primary_artist_expr("artists").alias("primary_artist_id"))
    names = src.artist.select(F.col("artist_id").cast("string").alias("primary_artist_id"), "artist_name")
    return albums.join(names, "primary_artist_id", "left").select("mrelg_id", "primary_artist_id", "artist_name")


# Albums -------------------------------------------------------------------------------


def eligible_albums(spark: SparkSession, root: str) -> DataFrame:
    """Albums worth charting in this run."""
    return _eligible(_src(spark, root))


def recording_album_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (recording, eligible album) pairs over the catalog links."""
    src = _src(spark, root)
    return album_ops.recording_album_bridge(src.links, album_ops.product_album_bridge(src.links, _eligible(src)))


def product_album_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (product, eligible album) pairs over the catalog links."""
    src = _src(spark, root)
    return album_ops.product_album_bridge(src.links, _eligible(src))


def primary_album(spark: SparkSession, root: str) -> DataFrame:
    """One eligible album per linked recording and product."""
    src = _src(spark, root)
    eligible = _eligible(src)
    products = album_ops.product_album_bridge(src.links, eligible).checkpoint()
    return album_ops.primary_album(album_ops.recording_album_bridge(src.links, products), products, eligible, src.album)


def album_chart(spark: SparkSession, root: str) -> DataFrame:
    """The weekly US chart of 100 albums, with previous and peak rank."""
    src = _src(spark, root)
    return album_ops.album_chart(src.daily_fact, src.album, src.calendar, AS_OF)


def album_label_vote(spark: SparkSession, root: str) -> DataFrame:
    """One label path per eligible album, by majority of its linked products' owners."""
    src = _src(spark, root)
    paths = ownership_ops.product_label_paths(_product_ownership(src))
    return album_ops.album_label_vote(paths, album_ops.product_album_bridge(src.links, _eligible(src)))


def album_table_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How much of each week's US volume the album table leaves out, and why."""
    src = _src(spark, root)
    paths = ownership_ops.product_label_paths(_product_ownership(src))
    return album_ops.album_table_coverage(src.daily_fact, src.album, src.product, src.recording, src.links,
                                          src.calendar, paths, AS_OF, BACKFILL)


def co_owner_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Weekly US album equivalents per owner, each item split among its co-owners."""
    src = _src(spark, root)
    owned = ownership_ops.percent_owned(ownership_ops.active_owner_rights(src.rights, AS_OF))
    return album_ops.co_owner_volumes(src.daily_fact, src.recording, src.product, src.calendar, owned,
                                      _hierarchy(src), AS_OF, BACKFILL)


def restated_album_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Store the album weeks, refresh them for restated daily facts, and show what each row was before.

    The feed is read once, into stored sums per item day.  The refresh replaces the restated days there.
    """
    src = _src(spark, root)
    store = _store(spark, "restated-albums")
    src.daily_fact = store.write("item_days", album_ops.item_days(src.daily_fact))
    store.write("product_ownership", _product_ownership(src))
    before = refresh.load_weekly_albums(store, src, AS_OF)
    restated = album_ops.item_days(album_ops.latest_restatements(src.table("daily_restatement")))
    src.daily_fact = maintenance.upsert_table(store, "item_days", restated, album_ops.ITEM_DAY_KEYS)
    after = refresh.rebuild_album_weeks(store, src, AS_OF)
    keys = list(album_ops.ALBUM_KEYS)
    previous = before.select(*keys, F.col("album_equivalent").alias("previous_album_equivalent"))
    return after.select(*keys, *album_ops.ALBUM_VOLUMES).join(previous, keys, "left")


def late_album_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Store the album weeks known on 2025-07-16, then load new weeks and those for which facts came late."""
    first_run = dt.date(2025, 7, 16)
    src, known = _src(spark, root), _src(spark, root)
    store = _store(spark, "late-albums")
    store.write("product_ownership", _product_ownership(src, first_run))
    known.daily_fact = src.daily_fact.where(F.col("loaded_at") < F.lit(first_run).cast("timestamp_ntz"))
    refresh.load_weekly_albums(store, known, first_run)
    store.write("product_ownership", _product_ownership(src))
    known.daily_fact = src.daily_fact.where(F.col("loaded_at") < F.lit(AS_OF).cast("timestamp_ntz"))
    albums, fresh = refresh.reload_album_weeks(store, known, AS_OF, loaded_since=first_run)
    keys = list(album_ops.ALBUM_KEYS)
    return albums.select(*keys, *album_ops.ALBUM_VOLUMES).join(
        fresh.select(*keys, F.lit(True).alias("reloaded")), keys, "left"
    ).withColumn("reloaded", F.coalesce("reloaded", F.lit(False)))


def recording_weekly_facts(spark: SparkSession, root: str) -> DataFrame:
    """Weekly US streams, song sales and streaming equivalents per recording."""
    src = _src(spark, root)
    return album_ops.recording_weekly_facts(src.daily_fact, src.recording, src.calendar, AS_OF, BACKFILL)


def product_weekly_facts(spark: SparkSession, root: str) -> DataFrame:
    """Weekly US product sales per product."""
    src = _src(spark, root)
    return album_ops.product_weekly_facts(src.daily_fact, src.product, src.calendar, AS_OF, BACKFILL)


def _stored_recording_weeks(spark: SparkSession, src: Sources, purpose: str, as_of: dt.date) -> TableStore:
    store = _store(spark, purpose)
    store.write("recording_weekly_facts",
                album_ops.recording_weekly_facts(src.daily_fact, src.recording, src.calendar, as_of, BACKFILL))
    return store


def daily_high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """The latest week stored in a weekly recording table, or the backfill start."""
    src = _src(spark, root)
    store = _stored_recording_weeks(spark, src, "high-water-mark", AS_OF)
    return maintenance.high_water_mark(store.read("recording_weekly_facts"), "week_end_date", BACKFILL)


def weekly_albums(spark: SparkSession, root: str) -> DataFrame:
    """Load the weekly album table from an empty store up to the run date."""
    src = _src(spark, root)
    store = _store(spark, "weekly-albums")
    store.write("product_ownership", _product_ownership(src))
    return refresh.load_weekly_albums(store, src, AS_OF)


def weekly_artists(spark: SparkSession, root: str) -> DataFrame:
    """Closed album weeks summed to primary artist and label path ids."""
    src = _src(spark, root)
    store = _store(spark, "weekly-artists")
    store.write("product_ownership", _product_ownership(src))
    albums = refresh.load_weekly_albums(store, src, AS_OF)
    return album_ops.weekly_artists(albums, src.artist, AS_OF)


def albums_restart(spark: SparkSession, root: str) -> DataFrame:
    """Load albums half a year at a time, stop after two chunks, resume, and return the stored table."""
    src = _src(spark, root)
    store = _store(spark, "albums-restart")
    store.write("product_ownership", _product_ownership(src))
    try:
        refresh.load_weekly_albums(store, src, AS_OF, chunk_weeks=26, max_chunks=2)
    except refresh.LoadInterrupted:
        pass
    return refresh.load_weekly_albums(store, src, AS_OF, chunk_weeks=26)


# Forecast series ----------------------------------------------------------------------


def _genre_series(src: Sources) -> DataFrame:
    return forecast_ops.genre_stream_series(src.weekly_fact, src.calendar, AS_OF)


def genre_stream_series(spark: SparkSession, root: str) -> DataFrame:
    """Closed weekly national stream totals per country and genre."""
    return _genre_series(_src(spark, root))


def rolling_average_8(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the last eight weekly rows of each genre series."""
    return forecast_ops.genre_rolling_average(_genre_series(_src(spark, root)))


def seasonal_projection(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal projection of each remaining week of the latest chart year, per genre series."""
    src = _src(spark, root)
    return forecast_ops.genre_seasonal_projection(_genre_series(src), src.calendar)


def projected_ytd(spark: SparkSession, root: str) -> DataFrame:
    """Actual YTD plus cumulative projection, per genre series."""
    src = _src(spark, root)
    return forecast_ops.genre_projected_ytd(_genre_series(src), src.calendar)


def ytd_running_sum(spark: SparkSession, root: str) -> DataFrame:
    """Running YTD stream totals and genre shares per country."""
    return forecast_ops.genre_ytd_running_sum(_genre_series(_src(spark, root)))


# Maintenance --------------------------------------------------------------------------


def ensure_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the ten output tables in a fresh store; a second call creates nothing."""
    store = _store(spark, "ensure-tables")
    store.write("label_hierarchy", _hierarchy(_src(spark, root)))
    return maintenance.ensure_tables(store)


def truncate_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Empty the stored label hierarchy, then rebuild it with a snapshot refresh."""
    src = _src(spark, root)
    store = _store(spark, "truncate-rebuild")
    store.write("label_hierarchy", _hierarchy(src))
    maintenance.truncate_rebuild(store, "label_hierarchy")
    maintenance.snapshot_sync(store, "label_hierarchy", _hierarchy(src), list(KEYS["label_hierarchy"]))
    return store.read("label_hierarchy")


def snapshot_sync(spark: SparkSession, root: str) -> DataFrame:
    """Bring a label hierarchy stored for 2024-06-30 to the run date; report the action per unit."""
    src = _src(spark, root)
    store = _store(spark, "snapshot-sync")
    store.write("label_hierarchy", _hierarchy(src, dt.date(2024, 6, 30)))
    changes = maintenance.snapshot_sync(store, "label_hierarchy", _hierarchy(src), ["bu_id"])
    return changes.select(
        "bu_id", "action", "label_name", "level_1_distributor_bu_id", "level_2_distributor_bu_id",
        "level_3_distributor_bu_id", "start_date", "end_date",
    )


def expire_table_versions(spark: SparkSession, root: str, keep: int = 2) -> DataFrame:
    """Store the label hierarchy for four run dates, expire all but the latest versions, return the rest."""
    src = _src(spark, root)
    store = _store(spark, "expire-versions")
    for day in (dt.date(2024, 6, 30), dt.date(2024, 12, 31), dt.date(2025, 6, 30), AS_OF):
        store.write("label_hierarchy", _hierarchy(src, day), as_of=day)
    store.expire("label_hierarchy", keep)
    return store.history("label_hierarchy").select("version_date", *SCHEMAS["label_hierarchy"].names)


def merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the weeks from the stored mark on into a weekly recording table stored for 2025-06-01."""
    src = _src(spark, root)
    store = _stored_recording_weeks(spark, src, "merge-upsert", dt.date(2025, 6, 1))
    stored = store.read("recording_weekly_facts")
    mark = maintenance.high_water_mark(stored, "week_end_date", BACKFILL).first()["mark"]
    fresh = album_ops.recording_weekly_facts(src.daily_fact, src.recording, src.calendar, AS_OF, mark)
    return maintenance.upsert_table(store, "recording_weekly_facts", fresh, ["mr_id", "week_end_date", "is_current"])


def purge_open_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Delete weeks that were still building on the run date from a weekly recording table."""
    src = _src(spark, root)
    store = _stored_recording_weeks(spark, src, "purge-open-weeks", dt.date(2026, 6, 1))
    still_open = F.col("week_end_date") > closed_before(AS_OF, DEFAULTS.availability_lag_days)
    maintenance.rewrite_where(store, "recording_weekly_facts", still_open,
                              lambda df: maintenance.purge_open_weeks(df, AS_OF, "week_end_date"))
    return store.read("recording_weekly_facts")


def backfill_path_sentinels(spark: SparkSession, root: str) -> DataFrame:
    """'N/A' into the NULL path columns of ownership rows lacking a path id."""
    out = maintenance.backfill_path_sentinels(_product_ownership(_src(spark, root)))
    return out.select("mp_id", "owner_bu_id", *hierarchy_ops.PATH_COLUMNS)


def apply_migrations(spark: SparkSession, root: str) -> DataFrame:
    """Apply the migrations twice to tables stored by a later run; the second pass changes nothing."""
    src = _src(spark, root)
    store = _store(spark, "migrations")
    later = dt.date(2026, 6, 1)
    hierarchy = store.write("label_hierarchy", _hierarchy(src, later))
    store.write("product_ownership", ownership_ops.product_ownership(src.rights, src.product, hierarchy, later))
    store.write("recording_ownership", ownership_ops.recording_ownership(src.rights, src.recording, hierarchy, later))
    weekly = store.write("weekly_share", share_ops.weekly_share(src.weekly_fact, src.units, src.closure,
                                                                src.calendar, later))
    store.write("ytd_share", share_ops.ytd_share(weekly))
    refresh.apply_migrations(store, AS_OF)
    return refresh.apply_migrations(store, AS_OF)


def refresh_all(spark: SparkSession, root: str) -> DataFrame:
    """Create missing tables and refresh all ten in dependency order for the run date."""
    return refresh.refresh_all(_store(spark, "refresh-all"), _src(spark, root), AS_OF)


# Calendar and hierarchy ---------------------------------------------------------------


def reporting_week(spark: SparkSession, root: str) -> DataFrame:
    """The chart week the run reports on."""
    return reporting_week_op(_src(spark, root).calendar, AS_OF)


def chart_weeks(spark: SparkSession, root: str) -> DataFrame:
    """One row per chart week."""
    return chart_weeks_op(_src(spark, root).calendar)


def unit_levels(spark: SparkSession, root: str) -> DataFrame:
    """Depth and reporting ancestors of every unit at the reporting week's end."""
    src = _src(spark, root)
    return hierarchy_ops.unit_levels(src.units, src.closure, reporting_week_end(src.calendar, AS_OF))


def hierarchy_display_order(spark: SparkSession, root: str) -> DataFrame:
    """Units numbered in tree order for reports."""
    src = _src(spark, root)
    levels = hierarchy_ops.unit_levels(src.units, src.closure, reporting_week_end(src.calendar, AS_OF))
    return hierarchy_ops.hierarchy_display_order(levels)


def closure_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Closure rows missing from or extra to what the parent edges imply on the run date."""
    return hierarchy_ops.closure_gaps(_src(spark, root).closure, AS_OF)


def label_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Publish the label hierarchy map for the run date into a fresh store."""
    store = _store(spark, "label-hierarchy")
    maintenance.snapshot_sync(store, "label_hierarchy", _hierarchy(_src(spark, root)), ["bu_id"])
    return store.read("label_hierarchy")


# Ownership ----------------------------------------------------------------------------


def active_owner_rights(spark: SparkSession, root: str) -> DataFrame:
    """Rights rows that make a unit the current owner."""
    return ownership_ops.active_owner_rights(_src(spark, root).rights, AS_OF)


def percent_owned(spark: SparkSession, root: str) -> DataFrame:
    """Percent of each entity held by each current owner."""
    return ownership_ops.percent_owned(ownership_ops.active_owner_rights(_src(spark, root).rights, AS_OF))


def rights_overallocated(spark: SparkSession, root: str) -> DataFrame:
    """Entities whose current owners hold more than 100 percent together."""
    return ownership_ops.rights_overallocated(ownership_ops.active_owner_rights(_src(spark, root).rights, AS_OF))


def product_ownership(spark: SparkSession, root: str) -> DataFrame:
    """Publish the product ownership map for the run date into a fresh store."""
    store = _store(spark, "product-ownership")
    maintenance.snapshot_sync(store, "product_ownership", _product_ownership(_src(spark, root)),
                              ["mp_id", "owner_bu_id"])
    return store.read("product_ownership")


def recording_ownership(spark: SparkSession, root: str) -> DataFrame:
    """Publish the recording ownership map for the run date into a fresh store."""
    src = _src(spark, root)
    store = _store(spark, "recording-ownership")
    df = ownership_ops.recording_ownership(src.rights, src.recording, _hierarchy(src), AS_OF)
    maintenance.snapshot_sync(store, "recording_ownership", df, ["mr_id", "owner_bu_id"])
    return store.read("recording_ownership")


# Share --------------------------------------------------------------------------------


def credited_weekly_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Four rounded volumes per ancestor unit, country, week and age bucket."""
    src = _src(spark, root)
    return share_ops.credited_weekly_volumes(src.weekly_fact, src.units, src.closure, src.calendar, AS_OF)


def universe_totals(spark: SparkSession, root: str) -> DataFrame:
    """Market totals with and without the Under Review unit."""
    src = _src(spark, root)
    r = reporting_week_end(src.calendar, AS_OF)
    credited = share_ops.credited_weekly_volumes(src.weekly_fact, src.units, src.closure, src.calendar, AS_OF,
                                                 reporting_end=r)
    out = share_ops.universe_totals(credited, share_ops.root_units(src.closure, src.units, r))
    return out.select("label_name", "country_code", "week_end_date", "yearid", "weeknum", "release_age",
                      "album_equivalent", "streams", "song_sales", "product_sales")


def weekly_share(spark: SparkSession, root: str) -> DataFrame:
    """Weekly label volumes and shares with the two universe rows."""
    src = _src(spark, root)
    return share_ops.weekly_share(src.weekly_fact, src.units, src.closure, src.calendar, AS_OF)


def ytd_share(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date label volumes and shares."""
    src = _src(spark, root)
    weekly = share_ops.weekly_share(src.weekly_fact, src.units, src.closure, src.calendar, AS_OF)
    return share_ops.ytd_share(weekly)


def share_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Why label volumes published on 2024-12-31 have changed since: later deliveries or reorganised labels."""
    src = _src(spark, root)
    return share_ops.share_revisions(src.weekly_fact, src.units, src.closure, src.calendar, dt.date(2024, 12, 31), AS_OF)


def _stored_weekly(spark: SparkSession, src: Sources, purpose: str) -> tuple[TableStore, DataFrame]:
    store = _store(spark, purpose)
    weekly = store.write("weekly_share", share_ops.weekly_share(src.weekly_fact, src.units, src.closure,
                                                                src.calendar, AS_OF))
    return store, weekly


def weekly_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Weekly actuals plus seasonal projections to the end of the chart year."""
    src = _src(spark, root)
    _, weekly = _stored_weekly(spark, src, "weekly-forecast")
    return forecast_ops.weekly_forecast(weekly, src.calendar)


def ytd_forecast(spark: SparkSession, root: str) -> DataFrame:
    """YTD actuals plus projected YTD to the end of the chart year."""
    src = _src(spark, root)
    store, weekly = _stored_weekly(spark, src, "ytd-forecast")
    ytd = store.write("ytd_share", share_ops.ytd_share(weekly))
    return forecast_ops.ytd_forecast(weekly, ytd, src.calendar)


def weekly_genre_share(spark: SparkSession, root: str) -> DataFrame:
    """Weekly label volumes and shares by genre."""
    src = _src(spark, root)
    return share_ops.weekly_genre_share(src.weekly_fact, src.units, src.closure, src.calendar, src.genre, AS_OF)


def ytd_genre_share(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date volumes of each unit by genre and its share of the genre's market."""
    src = _src(spark, root)
    return share_ops.ytd_genre_share(src.weekly_fact, src.units, src.closure, src.calendar, src.genre, AS_OF)


def forecast_backtest(spark: SparkSession, root: str, run_date: dt.date = dt.date(2025, 4, 2)) -> DataFrame:
    """How far the forecast of an earlier run missed the weeks that have closed since."""
    src = _src(spark, root)
    then = share_ops.weekly_share(src.weekly_fact, src.units, src.closure, src.calendar, run_date).checkpoint()
    # Only weeks that were still open on the earlier run date can have been projected.
    later = chart_weeks_op(src.calendar).where(
        F.col("week_end_date") >= closed_before(run_date, DEFAULTS.availability_lag_days)
    )
    facts = src.weekly_fact.join(F.broadcast(later), F.col("week_id") == F.col("weekid"), "left_semi")
    now = share_ops.weekly_share(facts, src.units, src.closure, src.calendar, AS_OF)
    until = AS_OF - dt.timedelta(days=DEFAULTS.availability_lag_days)
    return forecast_ops.forecast_backtest(forecast_ops.weekly_forecast(then, src.calendar), now, until)


def label_rank_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Labels ranked by weekly album equivalents within their hierarchy level, country and bucket."""
    src = _src(spark, root)
    weekly = share_ops.weekly_unit_share(src.weekly_fact, src.units, src.closure, src.calendar, AS_OF)
    r = reporting_week_end(src.calendar, AS_OF)
    return share_ops.label_rank_weekly(weekly, src.closure, r)


def label_share_change(spark: SparkSession, root: str) -> DataFrame:
    """Each label's weekly album-equivalent share against the previous chart week."""
    src = _src(spark, root)
    weekly = share_ops.weekly_unit_share(src.weekly_fact, src.units, src.closure, src.calendar, AS_OF)
    return share_ops.label_share_change(weekly, src.calendar)


def release_age_mix(spark: SparkSession, root: str) -> DataFrame:
    """Current versus catalog share of national album equivalents per country and week."""
    src = _src(spark, root)
    return share_ops.release_age_mix(src.weekly_fact, src.calendar)


# Checks and summaries -----------------------------------------------------------------


def orphan_links(spark: SparkSession, root: str) -> DataFrame:
    """Catalog links with a missing end."""
    src = _src(spark, root)
    return quality_ops.orphan_links(src.links, src.recording, src.product, src.album)


def isrc_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Recording codes shared by several recordings after normalisation."""
    return quality_ops.isrc_collisions(_src(spark, root).recording)


def unlicensed_activity(spark: SparkSession, root: str) -> DataFrame:
    """Weekly US units of items without a current owning right."""
    src = _src(spark, root)
    return quality_ops.unlicensed_activity(src.daily_fact, src.rights, src.calendar, AS_OF)


def late_load_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of each week's facts arrived after the week closed."""
    src = _src(spark, root)
    return quality_ops.late_load_report(src.weekly_fact, src.calendar)


def fact_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Route failing weekly facts to a quarantine table and passing ones to a clean table."""
    src = _src(spark, root)
    store = _store(spark, "fact-quarantine")
    checked = quality_ops.quarantine_reasons(src.weekly_fact, src.units, src.calendar, src.genre)
    checked = store.write("weekly_fact_checked", checked)
    store.write("weekly_fact_clean", checked.where(F.col("reason").isNull()).drop("reason"))
    return store.write("weekly_fact_quarantine", checked.where(F.col("reason").isNotNull()))


def collapse_duplicate_grains(spark: SparkSession, root: str) -> DataFrame:
    """One weekly fact row per grain."""
    return quality_ops.collapse_duplicate_grains(_src(spark, root).weekly_fact)


def surplus_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The weekly fact rows that the grain collapse drops."""
    return quality_ops.surplus_duplicates(_src(spark, root).weekly_fact)


def heavy_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Recordings with at least one percent of all US streams."""
    return quality_ops.heavy_recordings(_src(spark, root).daily_fact)


def approx_distinct_items_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active items per country and week."""
    src = _src(spark, root)
    return quality_ops.approx_distinct_items_weekly(src.daily_fact, src.calendar)


def approx_stream_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 99th percentile of daily stream rows per country."""
    return quality_ops.approx_stream_quantiles(_src(spark, root).daily_fact)


def catalog_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected families of catalog ids."""
    return graph_ops.catalog_components(_src(spark, root).links)


# Streams ------------------------------------------------------------------------------
#
# ``progress`` names the folder that holds a job's progress and results.  A later call with
# the same folder reads only new files; without it, the job starts from the first file.


def stream_weekly_item_totals(spark: SparkSession, root: str, progress: str | None = None) -> DataFrame:
    """Weekly item totals maintained from the daily feed as a stream."""
    src = _src(spark, root)
    return daily_feed.weekly_item_totals(spark, root, src.calendar, progress or run_dir(spark, "stream-item-totals"))


def stream_closed_week_totals(spark: SparkSession, root: str, progress: str | None = None) -> DataFrame:
    """Weekly US equivalents that count only rows loaded before the week's deadline."""
    src = _src(spark, root)
    return daily_feed.closed_week_totals(spark, root, src.calendar, progress or run_dir(spark, "stream-closed-weeks"))


def stream_dedupe(spark: SparkSession, root: str, progress: str | None = None) -> DataFrame:
    """The daily feed without exact repeated deliveries."""
    return daily_feed.dedupe_feed(spark, root, progress or run_dir(spark, "stream-dedupe"))


def stream_top_recordings(spark: SparkSession, root: str, progress: str | None = None) -> DataFrame:
    """Top ten US recordings by streams per chart week, from the feed as a stream."""
    src = _src(spark, root)
    return daily_feed.top_recordings(spark, root, src.calendar, progress or run_dir(spark, "stream-top-recordings"))



def stream_distributor_weeks(spark: SparkSession, root: str, progress: str | None = None) -> DataFrame:
    """Weekly US album equivalents per distributor; stops after the feed's first file and resumes from its progress."""
    src = _src(spark, root)
    hierarchy = _hierarchy(src)
    owners = [
        owned.select(F.lit(kind).alias("item_type"), F.col(item).alias("item_id"), "owner_bu_id", "percent_owned",
                     F.col("level_1_distributor_bu_id").alias("distributor_bu_id"))
        for kind, item, owned in (
            ("MR", "mr_id", ownership_ops.recording_ownership(src.rights, src.recording, hierarchy, AS_OF)),
            ("MP", "mp_id", ownership_ops.product_ownership(src.rights, src.product, hierarchy, AS_OF)),
        )
    ]
    feed = (spark, root, src.calendar, owners[0].unionByName(owners[1]),
            progress or run_dir(spark, "stream-distributor-weeks"))
    daily_feed.distributor_weeks(*feed, max_files_per_trigger=1, max_batches=1)
    return daily_feed.distributor_weeks(*feed)
