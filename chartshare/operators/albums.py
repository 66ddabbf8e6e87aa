"""Weekly album and artist figures from the daily item feed.

An album (release group) collects the streams and song sales of its recordings and
the sales of its products.  Recordings and products can reach several albums, so
each is assigned to exactly one eligible album before anything is summed, and each
album gets one label path by majority vote of its products' owners.

Scale notes:

* The bridges are walked outwards from the eligible albums, which are a small
  subset of the catalog, so the joins never materialise every recording-album pair.
* Daily facts are summed per item and day *before* they meet the recording or
  product table.  One hit recording carries a large share of the daily rows; after
  that partial aggregation it is one row per day, so the item join is not skewed.
* Top-1 choices (one album per item, one path per album) are ``min`` of a struct
  in a ``groupBy``, which Spark combines map-side instead of sorting whole groups.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartshare.functions.expressions import (
    EQUIVALENT_DECIMAL,
    exact_sum,
    is_current_flag,
    primary_artist,
    release_date_fallback,
)
from chartshare.operators.calendar import closed_before, day_to_week
from chartshare.operators.hierarchy import PATH_COLUMNS, PATH_ID_COLUMNS, PATH_NAME_COLUMNS
from chartshare.operators.sizing import broadcast_if_small
from chartshare.settings import DEFAULTS, Settings
from chartshare.sources.tables import catalog_links

ITEM_DAY_KEYS = ("item_type", "item_id", "country_code", "report_date", "metric_category")
ALBUM_KEYS = ("mrelg_id", "country_code", "week_ending_date", "is_current")
ALBUM_VOLUMES = ("streaming_total", "album_equivalent", "product_sales", "song_sale_equivalent",
                 "streaming_equivalent")
WEEKLY_ALBUM_COLUMNS = (
    "mrelg_id", "primary_artist_id", "title", "display_artist", "release_date", "country_code",
    "week_ending_date", "is_current", *ALBUM_VOLUMES, *PATH_COLUMNS,
)
WEEKLY_ARTIST_COLUMNS = (
    "artist_id", "artist_name", "country_code", "week_ending_date", "is_current", *ALBUM_VOLUMES, *PATH_COLUMNS,
)


# Eligibility and bridges ----------------------------------------------------------------


def eligible_albums(album: DataFrame, daily: DataFrame, as_of: dt.date, s: Settings = DEFAULTS) -> DataFrame:
    """Single-artist full albums with at least ten US album equivalents in the last eight days.

    The window is ``as_of - 9`` to ``as_of - 2`` inclusive.  ``units`` sums album-level
    equivalents of any metric; ``product_sales`` sums the window's product sale units.
    """
    qualifying = album.where(
        (F.col("release_type") == "Album")
        & F.col("compilation_type").isNotNull()
        & (F.col("compilation_type") != "Multi Artist")
    ).select("mrelg_id")
    window = daily.where(
        (F.col("item_type") == "MRELG")
        & (F.col("country_code") == s.album_country)
        & F.col("report_date").between(F.date_sub(F.lit(as_of), s.album_window_start_days),
                                       closed_before(as_of, s.availability_lag_days))
    )
    sums = window.groupBy(F.col("item_id").alias("mrelg_id")).agg(
        exact_sum("equivalent_quantity").alias("units"),
        F.sum(F.when(F.col("metric_category") == "ProductSales", F.col("quantity"))).alias("product_sales"),
    )
    return (
        sums.join(qualifying, "mrelg_id", "left_semi")
        .where(F.col("units") >= F.lit(s.album_min_units).cast(EQUIVALENT_DECIMAL))
        .select(
            "mrelg_id",
            F.col("units").cast("double").alias("units"),
            F.coalesce(F.col("product_sales"), F.lit(0)).cast("bigint").alias("product_sales"),
        )
    )


def product_album_bridge(links: DataFrame, albums: DataFrame) -> DataFrame:
    """Distinct (mp_id, mrelg_id) pairs: product -> release -> one of ``albums``."""
    release_album = catalog_links(links, "release_album", "mrel_id", "mrelg_id").join(
        albums.select("mrelg_id"), "mrelg_id", "left_semi"
    )
    product_release = catalog_links(links, "product_release", "mp_id", "mrel_id")
    return product_release.join(release_album, "mrel_id").select("mp_id", "mrelg_id").distinct()


def recording_album_bridge(links: DataFrame, product_albums: DataFrame) -> DataFrame:
    """Distinct (mr_id, mrelg_id) pairs: recording -> product -> one of its albums in ``product_albums``."""
    recording_product = catalog_links(links, "recording_product", "mr_id", "mp_id")
    return recording_product.join(product_albums, "mp_id").select("mr_id", "mrelg_id").distinct()


def primary_album(recording_bridge: DataFrame, product_bridge: DataFrame, eligible: DataFrame,
                  album: DataFrame) -> DataFrame:
    """Assign every linked recording (MR) and product (MP) to exactly one eligible album.

    Preference: most product sales in the eligibility window, then the earliest first
    sale / release date (1900-01-01 when unknown), then the smallest album id.
    """
    candidates = recording_bridge.select(
        F.lit("MR").alias("item_type"), F.col("mr_id").alias("item_id"), "mrelg_id"
    ).unionByName(
        product_bridge.select(F.lit("MP").alias("item_type"), F.col("mp_id").alias("item_id"), "mrelg_id")
    )
    ranking = eligible.select("mrelg_id", "product_sales").join(
        album.select("mrelg_id", release_date_fallback("first_sale_date", "release_date").alias("released")),
        "mrelg_id",
    )
    best = candidates.join(ranking, "mrelg_id").groupBy("item_type", "item_id").agg(
        F.min(F.struct(
            (-F.col("product_sales")).alias("k_sales"),
            F.col("released").alias("k_released"),
            F.col("mrelg_id").alias("k_album"),
        )).alias("best")
    )
    return best.select("item_type", "item_id", F.col("best.k_album").alias("mrelg_id"))


def album_label_vote(paths: DataFrame, product_albums: DataFrame) -> DataFrame:
    """The label path held by most of each album's products.

    ``paths`` are distinct (mp_id, six path columns); votes count distinct products
    and ignore the percent owned.  Ties go to the smaller path ids, then names.
    Albums without a voting product are absent.
    """
    votes = (
        paths.join(product_albums.select("mp_id", "mrelg_id").distinct(), "mp_id")
        .groupBy("mrelg_id", *PATH_COLUMNS)
        .agg(F.countDistinct("mp_id").alias("votes"))
    )
    best = votes.groupBy("mrelg_id").agg(
        F.min(F.struct(
            (-F.col("votes")).alias("k_votes"),
            *[F.col(c).alias(f"k_{c}") for c in (*PATH_ID_COLUMNS, *PATH_NAME_COLUMNS)],
        )).alias("best")
    )
    return best.select(
        "mrelg_id",
        *[F.col(f"best.k_{c}").alias(c) for c in PATH_COLUMNS],
        (-F.col("best.k_votes")).cast("bigint").alias("votes"),
    )


# Daily item facts to weeks -------------------------------------------------------------


def item_day_sums(daily: DataFrame, calendar: DataFrame, as_of: dt.date, since: dt.date,
                  until: dt.date | None = None, s: Settings = DEFAULTS,
                  only_weeks: list[dt.date] | None = None) -> DataFrame:
    """US sums per recording or product and day, for closed chart weeks ending in [since, as_of - 2).

    With ``only_weeks``, weeks with another end are left out.

    One pass over the daily feed serves both item kinds: the rows are summed per
    (item_type, item_id, report_date) with conditional sums, so the hit recording is
    combined map-side into one row per day before any shuffle.  The report-date bounds
    are implied by the week bounds (a week holds the seven days up to its end);
    stating them lets Parquet skip row groups.  Equivalent sums stay exact decimals;
    ``product_rows`` counts product-sale rows, so that days without any can be told
    apart from days whose equivalents are all NULL.
    """
    end = closed_before(as_of, s.availability_lag_days)
    weeks = day_to_week(calendar).where(
        (F.col("yearid") >= s.album_first_year)
        & (F.col("week_end_date") >= F.lit(since))
        & (F.col("week_end_date") < end)
    )
    rows = daily.where(
        F.col("item_type").isin("MR", "MP")
        & (F.col("country_code") == s.album_country)
        & (F.col("report_date") >= F.date_sub(F.lit(since), 6))
        & (F.col("report_date") < end)
    )
    if until is not None:
        weeks = weeks.where(F.col("week_end_date") < F.lit(until))
        rows = rows.where(F.col("report_date") < F.lit(until))
    if only_weeks is not None:
        weeks = weeks.where(F.col("week_end_date").isin(only_weeks))
    metric = F.col("metric_category")
    joined = rows.join(F.broadcast(weeks.select("report_date", "week_end_date")), "report_date")
    return joined.groupBy("item_type", "item_id", "report_date", "week_end_date").agg(
        F.sum(F.when(metric == "Streams", F.col("quantity")).otherwise(F.lit(0))).alias("streams"),
        F.sum(F.when(metric == "RecordingSales", F.col("quantity")).otherwise(F.lit(0))).alias("song_sales"),
        exact_sum(F.when(metric == "RecordingSales", F.col("equivalent_quantity"))).alias("song_sale_equivalent"),
        exact_sum(F.when(metric == "Streams", F.col("equivalent_quantity"))).alias("streaming_equivalent"),
        exact_sum(F.when(metric == "ProductSales", F.col("equivalent_quantity"))).alias("product_sales"),
        F.count(F.when(metric == "ProductSales", F.lit(1))).alias("product_rows"),
    )


def recording_week_sums(day_sums: DataFrame, recording: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Per (mr_id, week_end_date, is_current): streams, song sales and exact equivalents.

    ``is_current`` is judged per day: first sale date, else first stream date, plus 18
    months on or after the report date.
    """
    per_day = day_sums.where(F.col("item_type") == "MR").select(
        F.col("item_id").alias("mr_id"), "report_date", "week_end_date",
        "streams", "song_sales", "song_sale_equivalent", "streaming_equivalent",
    )
    released = recording.select("mr_id", F.coalesce("first_sale_date", "first_stream_date").alias("released"))
    rows = per_day.join(released, "mr_id").withColumn(
        "is_current", is_current_flag("released", "report_date", s.current_months)
    )
    zero = F.lit(0).cast(EQUIVALENT_DECIMAL)
    return rows.groupBy("mr_id", "week_end_date", "is_current").agg(
        F.sum("streams").alias("streams"),
        F.sum("song_sales").alias("song_sales"),
        F.coalesce(F.sum("song_sale_equivalent"), zero).alias("song_sale_equivalent"),
        F.coalesce(F.sum("streaming_equivalent"), zero).alias("streaming_equivalent"),
    )


def recording_weekly_facts(daily: DataFrame, recording: DataFrame, calendar: DataFrame, as_of: dt.date,
                           since: dt.date = DEFAULTS.album_backfill_start, until: dt.date | None = None,
                           s: Settings = DEFAULTS) -> DataFrame:
    """Weekly US streams, song sales and streaming equivalents per recording and current flag."""
    sums = recording_week_sums(item_day_sums(daily, calendar, as_of, since, until, s), recording, s)
    return sums.select(
        "mr_id", "week_end_date", "is_current",
        F.col("streams").cast("bigint"), F.col("song_sales").cast("bigint"),
        F.col("streaming_equivalent").cast("double"),
    )


def product_week_sums(day_sums: DataFrame, product: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Per (mp_id, week_end_date, is_current): exact sum of product-sale equivalents.

    Only days with product-sale rows count, judged current per day from the first
    sale date, else the release date.
    """
    per_day = day_sums.where((F.col("item_type") == "MP") & (F.col("product_rows") > 0)).select(
        F.col("item_id").alias("mp_id"), "report_date", "week_end_date", "product_sales"
    )
    released = product.select("mp_id", F.coalesce("first_sale_date", "release_date").alias("released"))
    return (
        per_day.join(released, "mp_id")
        .withColumn("is_current", is_current_flag("released", "report_date", s.current_months))
        .groupBy("mp_id", "week_end_date", "is_current")
        .agg(F.sum("product_sales").alias("product_sales"))
    )


def product_weekly_facts(daily: DataFrame, product: DataFrame, calendar: DataFrame, as_of: dt.date,
                         since: dt.date = DEFAULTS.album_backfill_start, until: dt.date | None = None,
                         s: Settings = DEFAULTS) -> DataFrame:
    """Weekly US product sales (from equivalents) per product and current flag."""
    sums = product_week_sums(item_day_sums(daily, calendar, as_of, since, until, s), product, s)
    return sums.select("mp_id", "week_end_date", "is_current", F.col("product_sales").cast("double"))


def item_days(daily: DataFrame) -> DataFrame:
    """The daily feed with one row per item day: all its rows added up.

    It can stand for the feed in every album table, as these only add up further.  Equivalents stay exact.
    """
    return daily.groupBy(*ITEM_DAY_KEYS).agg(
        F.sum("quantity").alias("quantity"), exact_sum("equivalent_quantity").alias("equivalent_quantity")
    )


def latest_restatements(restatement: DataFrame) -> DataFrame:
    """The rows of each item day's latest load time, exact repeats included.

    An item day is (item_type, item_id, country_code, report_date, metric_category), NULL equal to NULL.
    """
    latest = F.rank().over(Window.partitionBy(*ITEM_DAY_KEYS).orderBy(F.col("loaded_at").desc()))
    return restatement.withColumn("_nth", latest).where("_nth = 1").drop("_nth")


def restated_daily_facts(daily: DataFrame, restatement: DataFrame) -> DataFrame:
    """The daily feed with restated item days replaced by their latest restatement, whose rows add up."""
    same_day = reduce(lambda a, b: a & b, [F.col(f"d.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ITEM_DAY_KEYS])
    restated = restatement.select(*ITEM_DAY_KEYS).distinct()
    kept = daily.alias("d").join(restated.alias("r"), same_day, "left_anti")
    return kept.unionByName(latest_restatements(restatement).select(*daily.columns))


def _with_current_flag(day_sums: DataFrame, recording: DataFrame, product: DataFrame, s: Settings) -> DataFrame:
    """Item-day sums of known recordings and products, with the day's ``is_current``."""
    released = recording.select(
        F.lit("MR").alias("item_type"), F.col("mr_id").alias("item_id"),
        F.coalesce("first_sale_date", "first_stream_date").alias("released"),
    ).unionByName(product.select(
        F.lit("MP").alias("item_type"), F.col("mp_id").alias("item_id"),
        F.coalesce("first_sale_date", "release_date").alias("released"),
    ))
    return day_sums.join(released, ["item_type", "item_id"]).withColumn(
        "is_current", is_current_flag("released", "report_date", s.current_months)
    )


def co_owner_volumes(daily: DataFrame, recording: DataFrame, product: DataFrame, calendar: DataFrame,
                     owned: DataFrame, hierarchy: DataFrame, as_of: dt.date,
                     since: dt.date = DEFAULTS.album_backfill_start, s: Settings = DEFAULTS) -> DataFrame:
    """Weekly US album equivalents per owner, each item split among its owners by percent owned.

    ``owned`` holds (entity_type, entity_id, bu_id, percent_owned).  Percentages are
    scaled to 100 per item, so every unit is handed out exactly once.  Items without
    an owner, or whose percentages add up to 0 or less, count under a NULL owner.
    """
    held = F.sum("percent_owned").over(Window.partitionBy("entity_type", "entity_id"))
    parts = owned.withColumn("_held", held).where(F.col("_held") > 0).select(
        F.col("entity_type").alias("item_type"), F.col("entity_id").alias("item_id"),
        F.col("bu_id").alias("owner_bu_id"), (F.col("percent_owned") / F.col("_held")).alias("part"),
    )
    day_sums = item_day_sums(daily, calendar, as_of, since, s=s).where(
        (F.col("item_type") == "MR") | (F.col("product_rows") > 0)
    )
    is_mr = F.col("item_type") == "MR"
    measures = {
        "product_sales": F.when(~is_mr, F.col("product_sales")),
        "song_sale_equivalent": F.when(is_mr, F.col("song_sale_equivalent")),
        "streaming_equivalent": F.when(is_mr, F.col("streaming_equivalent")),
    }
    item_weeks = _with_current_flag(day_sums, recording, product, s).groupBy(
        "item_type", "item_id", "week_end_date", "is_current"
    ).agg(*[F.sum(m).cast("double").alias(c) for c, m in measures.items()])
    part = F.coalesce(F.col("part"), F.lit(1.0))
    out = item_weeks.join(parts, ["item_type", "item_id"], "left").groupBy(
        "owner_bu_id", "week_end_date", "is_current"
    ).agg(*[F.coalesce(F.sum(F.col(c) * part), F.lit(0.0)).alias(c) for c in measures])
    names = broadcast_if_small(hierarchy.select(F.col("bu_id").alias("owner_bu_id"), "label_name"))
    return out.join(names, "owner_bu_id", "left").select(
        "owner_bu_id", "label_name", "week_end_date", "is_current",
        (F.col("product_sales") + F.col("song_sale_equivalent") + F.col("streaming_equivalent")).alias("album_equivalent"),
        *measures,
    )


def album_chart(daily: DataFrame, album: DataFrame, calendar: DataFrame, as_of: dt.date, size: int = 100,
                s: Settings = DEFAULTS) -> DataFrame:
    """The weekly chart: the ``size`` full single-artist albums with the most US equivalents in each closed week.

    Only positive units are charted; ties go to the smaller id.  ``previous_rank`` is NULL if the album was
    not on the chart of the calendar week before.  ``peak_rank`` and ``weeks_on_chart`` include this week.
    """
    charted = album.where(
        (F.col("release_type") == "Album") & F.col("compilation_type").isNotNull() & (F.col("compilation_type") != "Multi Artist")
    ).select("mrelg_id", "title")
    weeks = day_to_week(calendar).where(F.col("week_end_date") < closed_before(as_of, s.availability_lag_days))
    rows = daily.where((F.col("item_type") == "MRELG") & (F.col("country_code") == s.album_country))
    units = rows.join(F.broadcast(weeks.select("report_date", "week_end_date")), "report_date").groupBy(
        "week_end_date", F.col("item_id").alias("mrelg_id")
    ).agg(F.round(exact_sum("equivalent_quantity"), 4).cast("double").alias("units"))
    place = Window.partitionBy("week_end_date").orderBy(F.col("units").desc(), "mrelg_id")
    chart = units.where(F.col("units") > 0).join(charted, "mrelg_id").withColumn("rank", F.row_number().over(place))
    chart = chart.where(F.col("rank") <= size)
    history = Window.partitionBy("mrelg_id").orderBy("week_end_date")
    last_week = F.date_sub("week_end_date", 7) == F.lag("week_end_date").over(history)
    return chart.select(
        "week_end_date", "rank", "mrelg_id", "title", "units",
        F.when(last_week, F.lag("rank").over(history)).alias("previous_rank"),
        F.min("rank").over(history).alias("peak_rank"),
        F.row_number().over(history).alias("weeks_on_chart"),
    )


# Album and artist tables ---------------------------------------------------------------


def album_weeks(daily: DataFrame, album: DataFrame, product: DataFrame, recording: DataFrame, links: DataFrame,
                calendar: DataFrame, product_paths: DataFrame, as_of: dt.date, since: dt.date,
                until: dt.date | None = None, s: Settings = DEFAULTS,
                only_weeks: list[dt.date] | None = None) -> DataFrame:
    """Weekly units per eligible album, country and current flag, each item counted once.

    Recording and product weeks are summed to their assigned album and rounded, then
    inner-joined: an album week needs both product and recording rows, and an album
    needs a label vote (from the products assigned to it).
    """
    # The eligible albums feed both bridges and the ranking, and the assignment feeds
    # the vote and the fact join; both are small and are checkpointed, so the daily
    # feed and the links are each read once for them.
    eligible = eligible_albums(album, daily, as_of, s).checkpoint()
    product_bridge = product_album_bridge(links, eligible).checkpoint()
    recording_bridge = recording_album_bridge(links, product_bridge)
    assigned = primary_album(recording_bridge, product_bridge, eligible, album).checkpoint()
    mp_album = assigned.where(F.col("item_type") == "MP").select(F.col("item_id").alias("mp_id"), "mrelg_id")
    vote = album_label_vote(product_paths, mp_album).drop("votes")

    # One pass over the daily feed for both item kinds: item-day sums meet the item's
    # album and release date, then one aggregation per album week sums recordings and
    # products side by side.  An album week needs rows of both kinds.
    day_sums = item_day_sums(daily, calendar, as_of, since, until, s, only_weeks).where(
        (F.col("item_type") == "MR") | (F.col("product_rows") > 0)
    )
    rows = _with_current_flag(day_sums.join(assigned, ["item_type", "item_id"]), recording, product, s)
    is_mr = F.col("item_type") == "MR"
    zero = F.lit(0).cast(EQUIVALENT_DECIMAL)
    keys = ["mrelg_id", "week_end_date", "is_current"]
    weeks = rows.groupBy(*keys).agg(
        F.round(F.sum(F.when(is_mr, F.col("streams"))), 0).alias("streaming_total"),
        F.round(F.coalesce(F.sum(F.when(is_mr, F.col("song_sale_equivalent"))), zero), 0).alias("song_sale_equivalent"),
        F.round(F.coalesce(F.sum(F.when(is_mr, F.col("streaming_equivalent"))), zero), 0).alias("streaming_equivalent"),
        F.round(F.sum(F.when(~is_mr, F.col("product_sales"))), 0).alias("product_sales"),
        F.max(is_mr).alias("_has_mr"),
        F.max(~is_mr).alias("_has_mp"),
    ).where(F.col("_has_mr") & F.col("_has_mp"))
    meta = album.select(
        "mrelg_id",
        primary_artist("artists").alias("primary_artist_id"),
        "title",
        "display_artist",
        release_date_fallback("first_sale_date", "release_date").alias("release_date"),
    )
    out = weeks.join(vote, "mrelg_id").join(meta, "mrelg_id")
    return out.select(
        "mrelg_id", "primary_artist_id", "title", "display_artist", "release_date",
        F.lit(s.album_country).alias("country_code"),
        F.col("week_end_date").alias("week_ending_date"),
        "is_current",
        F.col("streaming_total").cast("bigint"),
        (F.col("product_sales") + F.col("song_sale_equivalent") + F.col("streaming_equivalent"))
        .cast("double").alias("album_equivalent"),
        F.col("product_sales").cast("double"),
        F.col("song_sale_equivalent").cast("double"),
        F.col("streaming_equivalent").cast("double"),
        *PATH_COLUMNS,
    )


def album_table_coverage(daily: DataFrame, album: DataFrame, product: DataFrame, recording: DataFrame, links: DataFrame,
                         calendar: DataFrame, product_paths: DataFrame, as_of: dt.date,
                         since: dt.date = DEFAULTS.album_backfill_start, s: Settings = DEFAULTS) -> DataFrame:
    """Each week's US album equivalents by what becomes of them in the album table: (week, item type, outcome, items, units).

    The first outcome that applies counts: ``unlinked`` (the item reaches no album), ``ineligible`` (no eligible
    album), ``unowned`` (no product of its album has an owner), ``one_sided`` (that album week has only recordings,
    or only products), else ``counted``.  The outcomes add up to all units.
    """
    eligible = eligible_albums(album, daily, as_of, s).checkpoint()
    product_bridge = product_album_bridge(links, eligible).checkpoint()
    assigned = primary_album(recording_album_bridge(links, product_bridge), product_bridge, eligible, album).checkpoint()
    linked_products = product_album_bridge(links, album).select("mp_id").distinct()
    linked_recordings = catalog_links(links, "recording_product", "mr_id", "mp_id").join(linked_products, "mp_id", "left_semi")
    linked = linked_products.select(F.lit("MP").alias("item_type"), F.col("mp_id").alias("item_id")).unionByName(
        linked_recordings.select(F.lit("MR").alias("item_type"), F.col("mr_id").alias("item_id")).distinct()
    )
    owned = assigned.where(F.col("item_type") == "MP").join(
        product_paths.select(F.col("mp_id").alias("item_id")), "item_id", "left_semi"
    ).select("mrelg_id").distinct()

    day_sums = item_day_sums(daily, calendar, as_of, since, s=s).where(
        (F.col("item_type") == "MR") | (F.col("product_rows") > 0)
    )
    zero = F.lit(0).cast(EQUIVALENT_DECIMAL)
    of_recording = F.coalesce("streaming_equivalent", zero) + F.coalesce("song_sale_equivalent", zero)
    units = F.when(F.col("item_type") == "MR", of_recording).otherwise(F.coalesce("product_sales", zero))
    item_weeks = (
        _with_current_flag(day_sums, recording, product, s)
        .groupBy("item_type", "item_id", "week_end_date", "is_current").agg(F.sum(units).alias("units"))
        .join(assigned, ["item_type", "item_id"], "left")
        .checkpoint()
    )
    album_week = ["mrelg_id", "week_end_date", "is_current"]
    both_sides = item_weeks.where("mrelg_id is not null").groupBy(*album_week).agg(
        (F.min("item_type") != F.max("item_type")).alias("both_sides")
    )
    # Only items without an eligible album are looked up among all links, only the others among the albums.
    charted = item_weeks.where("mrelg_id is not null").join(both_sides, album_week).join(
        owned.withColumn("owned", F.lit(True)), "mrelg_id", "left"
    ).withColumn("outcome", F.when(F.col("owned").isNull(), "unowned").when(~F.col("both_sides"), "one_sided").otherwise("counted"))
    others = item_weeks.where("mrelg_id is null").join(
        linked.withColumn("linked", F.lit(True)), ["item_type", "item_id"], "left"
    ).withColumn("outcome", F.when(F.col("linked").isNull(), "unlinked").otherwise("ineligible"))
    columns = ["week_end_date", "item_type", "outcome", "item_id"]
    per_item = charted.select(*columns, "units").unionByName(others.select(*columns, "units")).groupBy(*columns).agg(
        F.sum("units").alias("units")
    )
    return per_item.groupBy(*columns[:3]).agg(
        F.count("*").alias("items"), F.round(F.sum("units"), 4).cast("double").alias("units")
    )


def linked_label_vote(albums: DataFrame, links: DataFrame, product_paths: DataFrame) -> DataFrame:
    """The label path of each of these albums, by majority of all its linked products.

    Only the label map and the bridges are read, not the facts.
    """
    return album_label_vote(product_paths, product_album_bridge(links, albums.select("mrelg_id").distinct())).drop("votes")


def restate_label_paths(albums: DataFrame, vote: DataFrame) -> DataFrame:
    """Give all weeks of an album the label path of its vote; albums without one keep theirs."""
    renamed = vote.select("mrelg_id", F.lit(True).alias("_voted"), *[F.col(c).alias(f"_new_{c}") for c in PATH_COLUMNS])
    joined = albums.join(renamed, "mrelg_id", "left")
    return joined.select(
        *[
            F.when(F.col("_voted"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in PATH_COLUMNS else F.col(c)
            for c in albums.columns
        ]
    )


def collapse_album_duplicates(albums: DataFrame) -> DataFrame:
    """Keep one row per album grain: the largest album equivalents, then streams (NULLs last)."""
    order = Window.partitionBy(*ALBUM_KEYS).orderBy(
        F.col("album_equivalent").desc_nulls_last(),
        F.col("streaming_total").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in PATH_COLUMNS],
    )
    return albums.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1).drop("_rn")


def weekly_artists(albums: DataFrame, artists: DataFrame, as_of: dt.date, s: Settings = DEFAULTS) -> DataFrame:
    """Closed album weeks summed to primary artist, country, week, current flag and path ids.

    Names are display fields (``MAX``); NULL path parts become 'N/A'; albums whose
    primary artist is unknown drop out.
    """
    closed = albums.where(F.col("week_ending_date") < closed_before(as_of, s.availability_lag_days))
    names = artists.select("artist_id", F.col("artist_id").cast("string").alias("primary_artist_id"), "artist_name")
    joined = closed.join(names, "primary_artist_id")
    na = F.lit("N/A")
    ids = [F.coalesce(F.col(c), na).alias(c) for c in PATH_ID_COLUMNS]
    out = joined.groupBy("week_ending_date", "artist_id", "country_code", "is_current", *ids).agg(
        F.max("artist_name").alias("artist_name"),
        *[F.sum(c).alias(c) for c in ALBUM_VOLUMES],
        *[F.max(F.coalesce(F.col(c), na)).alias(c) for c in PATH_NAME_COLUMNS],
    )
    return out.select(*WEEKLY_ARTIST_COLUMNS)
