"""Weekly and year-to-date label share, overall and by genre.

Plan shape, chosen for fact tables far larger than memory:

1. Facts are filtered (national market, one genre taxonomy, closed weeks) and summed
   per owner, country, week and age bucket *before* anything fans out.  The sums are
   partial aggregations, so a skewed owner is combined map-side.
2. The credit map (owner -> every ancestor version, built from the unit dimensions)
   is broadcast once a row count has confirmed that it is small, and the
   pre-aggregated rows are credited to ancestors.
3. Universe totals and share denominators are aggregates of that already small
   result; denominators are joined back instead of using a window over all rows.
4. The credited volumes feed three branches (label rows, universe totals,
   denominators) that prune columns differently, so Spark would scan the facts once
   per branch.  They are checkpointed to the shared folder instead: the facts are
   scanned once, and a lost executor does not re-run the fact aggregation.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartshare.functions.expressions import (
    clamp_non_negative,
    exact_sum,
    release_age_bucket,
    round_half_away,
    safe_percent,
)
from chartshare.operators.calendar import chart_weeks, closed_before, reporting_week_end
from chartshare.operators.hierarchy import ragged_levels, unit_levels, valid_on
from chartshare.operators.sizing import broadcast_if_small
from chartshare.settings import DEFAULTS, Settings

WEEK_KEYS = ("week_end_date", "yearid", "weeknum")
VOLUME_COLUMNS = ("album_equivalent", "streams", "song_sales", "product_sales")
SHARE_VOLUMES = (
    "streaming_total",
    "album_equivalent",
    "product_sales",
    "song_sale_equivalent",
    "streaming_equivalent",
)
SHARE_COLUMNS = (
    "album_equivalent_share",
    "product_sales_share",
    "song_sale_equivalent_share",
    "streaming_equivalent_share",
)
SHARE_TABLE_COLUMNS = (
    "week_ending_date", "year", "week_num", "country_code", "release_age", "bu_id", "label_name",
    *SHARE_VOLUMES, *SHARE_COLUMNS,
)
GENRE_COLUMNS = ("genre_id", "genre_name", "genre_level")


def national_facts(fact: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Weekly facts of the national market in the share genre taxonomy."""
    return fact.where(
        (F.col("market_id") == s.national_market_id) & (F.col("genre_client_domain") == s.genre_domain)
    )


def _volume_sums(s: Settings) -> list:
    """The four conditional sums of the share tables, unrounded.

    A NULL service type fails the "not Interactive" test, so such rows add to sales
    counts but not to equivalents or streams.
    """
    counted = F.col("service_type") != "Interactive"
    return [
        exact_sum(F.when(counted, F.col("equivalent_quantity")).otherwise(F.lit(0))).alias("album_equivalent"),
        F.sum(F.when((F.col("metric_category") == "Streams") & counted, F.col("quantity")).otherwise(F.lit(0))).alias("streams"),
        F.sum(F.when(F.col("metric_category") == "RecordingSales", F.col("quantity")).otherwise(F.lit(0))).alias("song_sales"),
        F.sum(F.when(F.col("metric_category") == "ProductSales", F.col("quantity")).otherwise(F.lit(0))).alias("product_sales"),
    ]


def credit_map(units: DataFrame, closure: DataFrame, on: dt.date) -> DataFrame:
    """(owner, country) -> one row per ancestor edge valid on ``on`` and ancestor version.

    The owner must have a version valid on ``on`` in the fact's country.  Ancestor
    names are taken from every version of the ancestor, so two versions with one name
    credit it twice and two names give two rows.  Built from fixed-size dimensions.
    """
    edges = valid_on(closure, on).select(
        F.col("child_bu_id").alias("owner_bu_id"), F.col("parent_bu_id").alias("bu_id")
    )
    owners = valid_on(units, on).select(F.col("bu_id").alias("owner_bu_id"), "country_code").distinct()
    names = units.select("bu_id", F.col("name").alias("label_name"))
    return edges.join(owners, "owner_bu_id").join(names, "bu_id")


def owner_week_sums(fact: DataFrame, calendar: DataFrame, as_of: dt.date, extra_keys: tuple = (), closed_only: bool = False,
                    s: Settings = DEFAULTS) -> DataFrame:
    """National weekly facts summed per owner, country, chart week, age bucket and ``extra_keys``."""
    weeks = chart_weeks(calendar)
    if closed_only:
        weeks = weeks.where(F.col("week_end_date") < closed_before(as_of, s.availability_lag_days))
    facts = national_facts(fact, s).join(F.broadcast(weeks), F.col("week_id") == F.col("weekid"))
    return facts.withColumn("release_age", release_age_bucket("release_age", s.current_months)).groupBy(
        "owner_bu_id", "country_code", *WEEK_KEYS, "release_age", *extra_keys
    ).agg(*_volume_sums(s))


def credited_weekly_volumes(
    fact: DataFrame,
    units: DataFrame,
    closure: DataFrame,
    calendar: DataFrame,
    as_of: dt.date,
    extra_keys: tuple = (),
    closed_only: bool = False,
    reporting_end: dt.date | None = None,
    s: Settings = DEFAULTS,
    owner_weeks: DataFrame | None = None,
) -> DataFrame:
    """Credit national weekly facts to every ancestor of their owner and sum four rounded volumes.

    Keys: (bu_id, label_name, country_code, week_end_date, yearid, weeknum,
    release_age, *extra_keys); ``release_age`` is 'Current', 'Catalog' and
    'Overall' (rounded Current + rounded Catalog).  The hierarchy as of the reporting
    week applies to all history.  With ``closed_only`` only weeks ending before
    ``as_of - 2`` are read.  ``owner_weeks`` are the facts' ``owner_week_sums``, where the caller has them; they
    may have more keys than are asked for.
    """
    r = reporting_end if reporting_end is not None else reporting_week_end(calendar, as_of)
    pre = owner_weeks if owner_weeks is not None else owner_week_sums(fact, calendar, as_of, extra_keys, closed_only, s)
    credited = pre.join(broadcast_if_small(credit_map(units, closure, r)), ["owner_bu_id", "country_code"])
    keys = ["bu_id", "label_name", "country_code", *WEEK_KEYS, *extra_keys]
    base = credited.groupBy(*keys, "release_age").agg(
        F.round(F.sum("album_equivalent"), 0).cast("double").alias("album_equivalent"),
        F.sum("streams").alias("streams"),
        F.sum("song_sales").alias("song_sales"),
        F.sum("product_sales").alias("product_sales"),
    )
    # Overall is the sum of the two rounded buckets; one grouping-sets pass adds it.
    with_overall = base.groupingSets([[*keys, "release_age"], keys], *keys, "release_age").agg(
        *[F.sum(c).alias(c) for c in VOLUME_COLUMNS],
        F.grouping("release_age").alias("_subtotal"),
    )
    return with_overall.select(
        *keys[:3],
        *WEEK_KEYS,
        F.when(F.col("_subtotal") == 1, F.lit("Overall")).otherwise(F.col("release_age")).alias("release_age"),
        *extra_keys,
        F.col("album_equivalent").cast("double"),
        *[F.col(c).cast("bigint") for c in ("streams", "song_sales", "product_sales")],
    )


def root_units(closure: DataFrame, units: DataFrame, on: dt.date) -> DataFrame:
    """Ids of units of depth 1 (roots) that have a name on ``on``."""
    return unit_levels(units, closure, on).where(F.col("depth") == 1).select("bu_id").distinct()


def universe_totals(credited: DataFrame, roots: DataFrame, extra_keys: tuple = (), s: Settings = DEFAULTS) -> DataFrame:
    """Market totals per country, week and age bucket, with and without the Under Review unit.

    Two rows per group, both with a NULL ``bu_id``: 'Total Universe' sums all roots;
    'Total Universe (Excl Under Review)' leaves out roots named exactly 'Under Review'.
    """
    counted = F.coalesce(F.col("label_name") != s.under_review_name, F.lit(True))
    keys = ["country_code", *WEEK_KEYS, "release_age", *extra_keys]
    sums = credited.join(broadcast_if_small(roots), "bu_id", "left_semi").groupBy(*keys).agg(
        *[F.sum(c).alias(f"all_{c}") for c in VOLUME_COLUMNS],
        *[F.sum(F.when(counted, F.col(c)).otherwise(F.lit(0))).alias(f"excl_{c}") for c in VOLUME_COLUMNS],
    )
    variants = F.array(
        F.struct(F.lit(s.universe_label).alias("label_name"), *[F.col(f"all_{c}").alias(c) for c in VOLUME_COLUMNS]),
        F.struct(F.lit(s.universe_excl_label).alias("label_name"), *[F.col(f"excl_{c}").alias(c) for c in VOLUME_COLUMNS]),
    )
    return sums.select(*keys, F.explode(variants).alias("u")).select(
        F.lit(None).cast("string").alias("bu_id"),
        F.col("u.label_name").alias("label_name"),
        *keys,
        F.col("u.album_equivalent").cast("double").alias("album_equivalent"),
        *[F.col(f"u.{c}").cast("bigint").alias(c) for c in ("streams", "song_sales", "product_sales")],
    )


def _share_rows(credited: DataFrame, universe: DataFrame, extra_keys: tuple, s: Settings) -> DataFrame:
    """Volumes and shares of label rows and universe rows, before de-duplication.

    Every share divides by the largest 'excl' universe value among rows of the same
    age bucket and week, across countries and genres.  Label rows are clamped at 0
    (measures and shares); universe rows keep their sign except for product sales and
    have share 0.
    """
    denominators = (
        universe.where(F.col("label_name") == s.universe_excl_label)
        .groupBy("release_age", "week_end_date")
        .agg(*[F.max(c).alias(f"den_{c}") for c in VOLUME_COLUMNS])
    )
    ssf = float(s.song_sales_per_album)
    labels = credited.join(F.broadcast(denominators), ["release_age", "week_end_date"], "left")
    label_rows = labels.select(
        "bu_id", "label_name", "country_code", *WEEK_KEYS, "release_age", *extra_keys,
        clamp_non_negative("streams").cast("bigint").alias("streaming_total"),
        clamp_non_negative("album_equivalent").cast("double").alias("album_equivalent"),
        clamp_non_negative("product_sales").cast("double").alias("product_sales"),
        clamp_non_negative(F.col("song_sales") / ssf).cast("double").alias("song_sale_equivalent"),
        clamp_non_negative(
            F.col("album_equivalent") - F.col("product_sales") - F.col("song_sales") / ssf
        ).cast("double").alias("streaming_equivalent"),
        F.greatest(safe_percent("album_equivalent", "den_album_equivalent"), F.lit(0.0)).alias("album_equivalent_share"),
        F.greatest(safe_percent("product_sales", "den_product_sales"), F.lit(0.0)).alias("product_sales_share"),
        F.greatest(safe_percent("song_sales", "den_song_sales"), F.lit(0.0)).alias("song_sale_equivalent_share"),
        F.greatest(safe_percent("streams", "den_streams"), F.lit(0.0)).alias("streaming_equivalent_share"),
    )
    universe_rows = universe.select(
        "bu_id", "label_name", "country_code", *WEEK_KEYS, "release_age", *extra_keys,
        F.coalesce(F.col("streams"), F.lit(0)).cast("bigint").alias("streaming_total"),
        F.coalesce(F.col("album_equivalent"), F.lit(0.0)).alias("album_equivalent"),
        clamp_non_negative("product_sales").cast("double").alias("product_sales"),
        F.coalesce(F.col("song_sales") / ssf, F.lit(0.0)).alias("song_sale_equivalent"),
        F.coalesce(
            F.col("album_equivalent") - F.col("product_sales") - F.col("song_sales") / ssf, F.lit(0.0)
        ).alias("streaming_equivalent"),
        *[F.lit(0.0).alias(c) for c in SHARE_COLUMNS],
    )
    return label_rows.unionByName(universe_rows).withColumnsRenamed(
        {"week_end_date": "week_ending_date", "yearid": "year", "weeknum": "week_num"}
    )


def _first_per(df: DataFrame, partition: list, order: list) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _closed_week_rows(
    fact: DataFrame, units: DataFrame, closure: DataFrame, calendar: DataFrame, as_of: dt.date, s: Settings,
    owner_weeks: DataFrame | None = None,
) -> DataFrame:
    """Volumes and shares of closed weeks: one row per unit and name, and the universe rows."""
    r = reporting_week_end(calendar, as_of)
    credited = credited_weekly_volumes(fact, units, closure, calendar, as_of, closed_only=True,
                                       reporting_end=r, s=s, owner_weeks=owner_weeks).checkpoint()
    roots = root_units(closure, units, r) if r is not None else credited.limit(0).select("bu_id")
    return _share_rows(credited, universe_totals(credited, roots, s=s), (), s)


def weekly_share(
    fact: DataFrame, units: DataFrame, closure: DataFrame, calendar: DataFrame, as_of: dt.date,
    s: Settings = DEFAULTS, owner_weeks: DataFrame | None = None,
) -> DataFrame:
    """Weekly volumes and percent shares per label at every level, country and age bucket.

    Adds two universe rows per country, week and bucket.  Only closed weeks are
    published, and one row is kept per (week, country, bucket, label name): the one
    with the smallest ``bu_id``.
    """
    kept = _first_per(
        _closed_week_rows(fact, units, closure, calendar, as_of, s, owner_weeks),
        ["week_ending_date", "year", "week_num", "country_code", "release_age", "label_name"],
        [F.col("bu_id").asc_nulls_last()],
    )
    return kept.select(*SHARE_TABLE_COLUMNS)


def share_revisions(
    fact: DataFrame, units: DataFrame, closure: DataFrame, calendar: DataFrame, first_run: dt.date, as_of: dt.date,
    s: Settings = DEFAULTS,
) -> DataFrame:
    """Why weekly label volumes published on ``first_run`` differ on ``as_of``: late deliveries or other labels.

    ``published`` has the facts and labels of the first run, ``current`` those of ``as_of``.  ``late_change``
    is what later facts add under the old labels, ``reorganisation_change`` what the new labels change then.
    Only weeks of the first report are compared, and only rows that changed are returned.  The facts are
    read once: their sums per owner tell early from late deliveries.
    """
    loaded = F.col("loaded_at")
    known = fact.where(loaded < F.lit(as_of).cast("timestamp_ntz")).withColumn(
        "in_report", loaded < F.lit(first_run).cast("timestamp_ntz")
    )
    sums = owner_week_sums(known, calendar, first_run, ("in_report",), closed_only=True, s=s).checkpoint()
    keys = ["week_ending_date", "country_code", "release_age", "label_name"]
    versions = {"published": (first_run, sums.where("in_report")), "completed": (first_run, sums), "current": (as_of, sums)}
    rows = [
        weekly_share(fact, units, closure, calendar, day, s, owner_weeks=owner_weeks).select(
            *keys, *[(F.col("album_equivalent") if v == name else F.lit(0.0)).alias(v) for v in versions]
        )
        for name, (day, owner_weeks) in versions.items()
    ]
    # Summing a union treats missing rows as 0 and NULL names as equal, which a join would not.
    volumes = reduce(DataFrame.unionByName, rows).groupBy(*keys).agg(
        *[F.coalesce(F.sum(v), F.lit(0.0)).alias(v) for v in versions]
    )
    changed = (F.col("published") != F.col("completed")) | (F.col("completed") != F.col("current"))
    return volumes.where(changed).select(
        *keys, "published", (F.col("completed") - F.col("published")).alias("late_change"),
        (F.col("current") - F.col("completed")).alias("reorganisation_change"), "current",
    )


def weekly_unit_share(
    fact: DataFrame, units: DataFrame, closure: DataFrame, calendar: DataFrame, as_of: dt.date,
    s: Settings = DEFAULTS,
) -> DataFrame:
    """``weekly_share`` with one row per unit instead of per label name, without universe rows.

    Units that share a name all have their rows.  A renamed unit has one, under the
    smallest of its names.
    """
    kept = _first_per(
        _closed_week_rows(fact, units, closure, calendar, as_of, s).where(F.col("bu_id").isNotNull()),
        ["week_ending_date", "year", "week_num", "country_code", "release_age", "bu_id"],
        [F.col("label_name").asc_nulls_last()],
    )
    return kept.select(*SHARE_TABLE_COLUMNS)


def weekly_genre_share(
    fact: DataFrame, units: DataFrame, closure: DataFrame, calendar: DataFrame, genres: DataFrame,
    as_of: dt.date, s: Settings = DEFAULTS, owner_weeks: DataFrame | None = None,
) -> DataFrame:
    """Weekly label volumes and shares split by genre id, name and level, with universe rows per genre.

    Shares divide by the age bucket's largest universe value across genres and
    countries, so they are not shares within the genre.  Genre ids missing from the
    genre table keep NULL names.  One row is kept per (week, genre, country, bucket,
    bu_id), the larger label name first, which keeps the 'excl' universe row.
    """
    genre_dim = genres.select(
        F.col("ge_id").alias("genre_id"), F.col("name").alias("genre_name"), F.col("level").alias("genre_level")
    )
    r = reporting_week_end(calendar, as_of)
    credited = credited_weekly_volumes(fact, units, closure, calendar, as_of, extra_keys=("genre_id",),
                                       closed_only=True, reporting_end=r, s=s, owner_weeks=owner_weeks)
    credited = credited.join(broadcast_if_small(genre_dim), "genre_id", "left").checkpoint()
    roots = root_units(closure, units, r) if r is not None else credited.limit(0).select("bu_id")
    universe = universe_totals(credited, roots, extra_keys=GENRE_COLUMNS, s=s)
    rows = _share_rows(credited, universe, GENRE_COLUMNS, s)
    kept = _first_per(
        rows,
        ["week_ending_date", "year", "week_num", "genre_id", "country_code", "release_age", "bu_id"],
        [F.col("label_name").desc_nulls_last()],
    )
    return kept.select(
        "week_ending_date", "year", "week_num", *GENRE_COLUMNS, "country_code", "release_age", "bu_id",
        "label_name", *SHARE_VOLUMES, *SHARE_COLUMNS,
    )


def ytd_share(weekly: DataFrame, series: str = "label_name", extra_keys: tuple = (),
              s: Settings = DEFAULTS) -> DataFrame:
    """Year-to-date running volumes per label series, shares against the running universe.

    Running sums restart every chart year and follow the label *name*, or the column
    that ``series`` names, within each combination of ``extra_keys``.  Shares divide
    by the 'excl' universe's running sum of the same week, country, bucket and extra
    keys; universe rows get a computed share as well.
    """
    running_w = Window.partitionBy("year", "country_code", "release_age", *extra_keys, series).orderBy("week_num")
    running = weekly.select(
        "week_ending_date", "year", "week_num", *extra_keys, "country_code", "release_age", "bu_id", "label_name",
        # Tenths do not add up exactly as doubles; what is left of a zero must not become a denominator.
        *[F.round(F.sum(c).over(running_w), 6).alias(c) for c in SHARE_VOLUMES],
    )
    same_market = ["week_ending_date", *extra_keys, "country_code", "release_age"]
    universe = running.where(F.col("label_name") == s.universe_excl_label).select(
        *same_market, *[F.col(c).alias(f"u_{c}") for c in SHARE_VOLUMES],
    )
    joined = running.join(universe, same_market, "left")
    return joined.select(
        "week_ending_date", "year", "week_num", *extra_keys, "country_code", "release_age", "bu_id", "label_name",
        F.coalesce(F.col("streaming_total"), F.lit(0)).cast("bigint").alias("streaming_total"),
        F.coalesce(F.col("album_equivalent"), F.lit(0.0)).alias("album_equivalent"),
        clamp_non_negative("product_sales").cast("double").alias("product_sales"),
        F.coalesce(F.col("song_sale_equivalent"), F.lit(0.0)).alias("song_sale_equivalent"),
        F.coalesce(F.col("streaming_equivalent"), F.lit(0.0)).alias("streaming_equivalent"),
        safe_percent("album_equivalent", "u_album_equivalent").alias("album_equivalent_share"),
        safe_percent("product_sales", "u_product_sales").alias("product_sales_share"),
        safe_percent("song_sale_equivalent", "u_song_sale_equivalent").alias("song_sale_equivalent_share"),
        safe_percent("streaming_equivalent", "u_streaming_equivalent").alias("streaming_equivalent_share"),
    )


def ytd_genre_share(
    fact: DataFrame, units: DataFrame, closure: DataFrame, calendar: DataFrame, genres: DataFrame,
    as_of: dt.date, s: Settings = DEFAULTS,
) -> DataFrame:
    """Year-to-date volumes of each unit by genre, with its share of that genre's market.

    Unlike in ``weekly_genre_share``, a share divides by the universe of the same
    genre and country.  A unit with several names in a week keeps the smallest.
    Genre names are joined to the sums, not to the facts; unknown genres have none.
    """
    genre_key = ("genre_id",)
    r = reporting_week_end(calendar, as_of)
    credited = credited_weekly_volumes(fact, units, closure, calendar, as_of, extra_keys=genre_key,
                                       closed_only=True, reporting_end=r, s=s).checkpoint()
    roots = root_units(closure, units, r) if r is not None else credited.limit(0).select("bu_id")
    market = universe_totals(credited, roots, extra_keys=genre_key, s=s).where(
        F.col("label_name") == s.universe_excl_label
    )
    weekly = _first_per(
        _share_rows(credited, market, genre_key, s),
        ["week_ending_date", "year", "week_num", "genre_id", "country_code", "release_age", "bu_id"],
        [F.col("label_name").asc_nulls_last()],
    )
    names = genres.select(
        F.col("ge_id").alias("genre_id"), F.col("name").alias("genre_name"), F.col("level").cast("int").alias("genre_level")
    )
    out = ytd_share(weekly, "bu_id", genre_key, s).join(broadcast_if_small(names), "genre_id", "left")
    return out.select(
        "week_ending_date", "year", "week_num", *GENRE_COLUMNS, "country_code", "release_age", "bu_id",
        "label_name", *SHARE_VOLUMES, *SHARE_COLUMNS,
    )


def label_rank_weekly(weekly: DataFrame, closure: DataFrame, on: dt.date) -> DataFrame:
    """Rank labels within each hierarchy level, country, week and age bucket by album equivalents.

    ``level`` is the unit's depth among the closure edges valid on ``on`` (1 for a
    distributor), the hierarchy the weekly table was built with.  Universe rows
    are left out.  Equal volumes share a rank, and ``labels`` is the number of
    labels ranked in the group.  Within one week and bucket every share has the
    same denominator, so this is also the order of ``album_equivalent_share``.
    A group holds the labels of one level, so its size follows the unit dimension,
    not the facts.
    """
    depth = valid_on(closure, on).groupBy(F.col("child_bu_id").alias("bu_id")).agg(
        F.max("level").cast("int").alias("level")
    )
    labels = weekly.where(F.col("bu_id").isNotNull()).join(broadcast_if_small(depth), "bu_id")
    group = Window.partitionBy("week_ending_date", "country_code", "release_age", "level")
    return labels.select(
        "week_ending_date", "year", "week_num", "country_code", "release_age", "level", "bu_id", "label_name",
        "album_equivalent", "album_equivalent_share",
        F.rank().over(group.orderBy(F.col("album_equivalent").desc())).cast("int").alias("rank"),
        F.count(F.lit(1)).over(group).cast("int").alias("labels"),
    )


def label_share_change(weekly: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each label's album-equivalent share against its share in the previous chart week.

    A series is (country, bucket, unit), so units that share a name stay apart.  The
    previous week is the calendar's previous week, not the previous row: a label
    with no row that week gets NULL previous values and a NULL change.  Universe
    rows are left out.  One window per series (its weeks, in order) finds the
    previous row, so no self-join is needed and no group grows with the facts.
    """
    prev_week = (
        calendar.alias("a")
        .join(calendar.alias("b"), F.col("b.weekid") == F.col("a.previousweekid"))
        .groupBy(F.col("a.week_end_date").alias("week_ending_date"))
        .agg(F.min("b.week_end_date").alias("_prev_week"))
    )
    series = Window.partitionBy("country_code", "release_age", "bu_id").orderBy("week_ending_date")
    labels = weekly.where(F.col("bu_id").isNotNull()).join(F.broadcast(prev_week), "week_ending_date", "left")
    follows = F.lag("week_ending_date").over(series) == F.col("_prev_week")
    ranked = labels.select(
        "week_ending_date", "year", "week_num", "country_code", "release_age", "bu_id", "label_name",
        "album_equivalent", "album_equivalent_share",
        F.when(follows, F.lag("album_equivalent").over(series)).alias("previous_album_equivalent"),
        F.when(follows, F.lag("album_equivalent_share").over(series)).alias("previous_share"),
    )
    return ranked.withColumn("share_change", F.col("album_equivalent_share") - F.col("previous_share"))


def release_age_mix(fact: DataFrame, calendar: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Share of national album equivalents from current versus catalog releases per country and week."""
    counted = F.col("service_type").isNotNull() & (F.col("service_type") != "Interactive")
    facts = national_facts(fact, s).where(counted).join(
        F.broadcast(chart_weeks(calendar)), F.col("week_id") == F.col("weekid")
    )
    per_bucket = facts.groupBy(
        "country_code", "week_end_date", release_age_bucket("release_age", s.current_months).alias("bucket")
    ).agg(exact_sum("equivalent_quantity").alias("album_equivalent"))
    total = F.sum("album_equivalent").over(Window.partitionBy("country_code", "week_end_date"))
    return per_bucket.select(
        "country_code", "week_end_date", "bucket",
        F.col("album_equivalent").cast("double").alias("album_equivalent"),
        safe_percent(F.col("album_equivalent"), total).alias("share"),
    )


__all__ = [
    "credit_map",
    "credited_weekly_volumes",
    "label_rank_weekly",
    "label_share_change",
    "national_facts",
    "ragged_levels",
    "release_age_mix",
    "root_units",
    "round_half_away",
    "share_revisions",
    "universe_totals",
    "weekly_genre_share",
    "weekly_share",
    "weekly_unit_share",
    "ytd_genre_share",
    "ytd_share",
]
