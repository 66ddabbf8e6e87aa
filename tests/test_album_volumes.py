"""Album weeks, label votes and duplicates on a small catalog built here; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chartshare import jobs
from chartshare.operators import albums as album_ops
from chartshare.operators.hierarchy import PATH_COLUMNS

AS_OF, WEEK = dt.date(2025, 8, 20), dt.date(2025, 8, 14)
DAYS = [WEEK - dt.timedelta(days=i) for i in range(7)]


@pytest.fixture(scope="module")
def catalog(spark):
    """Albums 1 and 2: recording 10 and product 20 are on both, recording 11 and product 21 on album 1 only."""
    links = [("recording_product", 10, 20), ("recording_product", 11, 21), ("product_release", 20, 30), ("product_release", 21, 31),
             ("release_album", 30, 1), ("release_album", 30, 2), ("release_album", 31, 1)]
    facts = [
        # item_type, item, country, day, metric, quantity, equivalents
        ("MRELG", 1, "US", DAYS[1], "Streams", 0, 10.0), ("MRELG", 1, "US", DAYS[1], "ProductSales", 9, 0.0),
        ("MRELG", 2, "US", DAYS[1], "Streams", 0, 50.0), ("MRELG", 3, "US", DAYS[1], "Streams", 0, 9.999),
        ("MR", 10, "US", DAYS[0], "Streams", 1500, 1.25), ("MR", 10, "US", DAYS[6], "Streams", 1500, 1.25),
        ("MR", 10, "US", DAYS[2], "RecordingSales", 40, 4.0), ("MR", 11, "US", DAYS[2], "Streams", 300, 0.25),
        ("MR", 11, "CA", DAYS[2], "Streams", 9999, 99.0), ("MR", 12, "US", DAYS[2], "Streams", 9999, 99.0),
        ("MP", 20, "US", DAYS[3], "ProductSales", 7, 7.0), ("MP", 21, "US", DAYS[3], "ProductSales", -2, -2.0),
        ("MP", 21, "US", DAYS[3], "ProductSales", 3, None),
    ]
    return {
        "daily": spark.createDataFrame(
            [(*f, dt.datetime(2025, 8, 16)) for f in facts],
            "item_type string, item_id bigint, country_code string, report_date date, metric_category string, "
            "quantity bigint, equivalent_quantity double, loaded_at timestamp_ntz",
        ),
        "album": spark.createDataFrame(
            [(i, f"t{i}", "x", "Album", "Single Artist", None, dt.date(2025, 1, i), '[{"ARTIST_ID": "5"}]') for i in (1, 2, 3)],
            "mrelg_id bigint, title string, display_artist string, release_type string, compilation_type string, "
            "first_sale_date date, release_date date, artists string",
        ),
        "product": spark.createDataFrame([(20, None, dt.date(2025, 1, 1)), (21, None, dt.date(2025, 1, 1))],
                                         "mp_id bigint, first_sale_date date, release_date date"),
        "recording": spark.createDataFrame([(i, None, dt.date(2025, 1, 1)) for i in (10, 11, 12)],
                                           "mr_id bigint, first_sale_date date, first_stream_date date"),
        "links": spark.createDataFrame(links, "link_type string, from_id bigint, to_id bigint"),
        "calendar": spark.createDataFrame([(day, 100, 99, WEEK, 2025, 33) for day in DAYS],
                                          "datename date, weekid int, previousweekid int, week_end_date date, yearid int, weeknum int"),
    }


def _paths(spark, owners: dict[int, str]):
    fields = ", ".join(f"{c} string" for c in PATH_COLUMNS)
    return spark.createDataFrame([(mp_id, *[owner] * 6) for mp_id, owner in owners.items()], f"mp_id bigint, {fields}")


@pytest.mark.parametrize("summed", [False, True])
def test_album_weeks_have_the_expected_volumes(spark, catalog, summed):
    """Items on both albums count for album 1, which sold more; summed item days give the same rows."""
    daily = album_ops.item_days(catalog["daily"]) if summed else catalog["daily"]
    tables = {k: v for k, v in catalog.items() if k != "daily"}
    got = album_ops.album_weeks(daily, product_paths=_paths(spark, {20: "a", 21: "a"}), as_of=AS_OF, since=WEEK, **tables).collect()
    assert [tuple(r[c] for c in (*album_ops.ALBUM_KEYS, *album_ops.ALBUM_VOLUMES)) for r in got] == [
        # streams 1500 + 1500 + 300; sales 7 - 2; song sales 4; streaming 2.5 + 0.25, rounded
        (1, "US", WEEK, True, 3300, 12.0, 5.0, 4.0, 3.0)
    ]
    assert got[0].primary_artist_id == "5" and got[0].level_1_distributor == "a"


def test_coverage_names_the_first_reason_that_applies(spark, catalog):
    """Recording 12 has no links; the others count for album 1 unless something is missing."""
    def outcomes(keep: str = "true", owners: tuple = (20, 21)):
        tables = catalog | {"daily": catalog["daily"].where(keep)}
        got = album_ops.album_table_coverage(product_paths=_paths(spark, dict.fromkeys(owners, "a")), as_of=AS_OF, since=WEEK, **tables)
        return {(r.item_type, r.outcome): (r["items"], r.units) for r in got.collect()}

    unlinked = {("MR", "unlinked"): (1, 99.0)}
    assert outcomes() == unlinked | {("MR", "counted"): (2, 6.75), ("MP", "counted"): (2, 5.0)}
    assert outcomes(owners=()) == unlinked | {("MR", "unowned"): (2, 6.75), ("MP", "unowned"): (2, 5.0)}
    assert outcomes("item_type <> 'MRELG'") == unlinked | {("MR", "ineligible"): (2, 6.75), ("MP", "ineligible"): (2, 5.0)}
    assert outcomes("item_type <> 'MP'") == unlinked | {("MR", "one_sided"): (2, 6.75)}


def test_all_weeks_of_an_album_follow_a_changed_vote(spark, catalog):
    albums = spark.createDataFrame([(1, WEEK), (1, DAYS[1]), (9, WEEK)], "mrelg_id bigint, week_ending_date date")
    albums = albums.withColumns({c: F.lit("old") for c in PATH_COLUMNS})

    def labels(owners):
        vote = album_ops.linked_label_vote(albums, catalog["links"], _paths(spark, owners))
        renewed = album_ops.restate_label_paths(albums, vote)
        return sorted((r.mrelg_id, r.level_2_distributor_bu_id) for r in renewed.collect())

    assert labels({20: "b", 21: "b"}) == [(1, "b"), (1, "b"), (9, "old")]
    assert labels({20: "c", 21: "b"}) == [(1, "b"), (1, "b"), (9, "old")]  # a tie goes to the smaller id
    assert labels({}) == [(1, "old"), (1, "old"), (9, "old")]


def test_of_duplicate_grains_the_largest_stays(spark):
    rows = [(1, "US", WEEK, True, 5, 1.0), (1, "US", WEEK, True, 4, 2.0), (1, "US", WEEK, True, 9, None), (1, "US", WEEK, False, 1, 1.0)]
    albums = spark.createDataFrame(rows, "mrelg_id bigint, country_code string, week_ending_date date, is_current boolean, "
                                         "streaming_total bigint, album_equivalent double")
    got = album_ops.collapse_album_duplicates(albums.withColumns({c: F.lit("x") for c in PATH_COLUMNS})).collect()
    assert sorted((r.is_current, r.streaming_total) for r in got) == [(False, 1), (True, 4)]


def test_restated_weeks_equal_a_load_from_corrected_facts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = jobs.restated_album_weeks(spark, root)
    src = jobs._src(spark, root)
    facts = album_ops.restated_daily_facts(src.daily_fact, src.table("daily_restatement"))
    paths = jobs.ownership_ops.product_label_paths(jobs._product_ownership(src))
    want = album_ops.album_weeks(facts, src.album, src.product, src.recording, src.links, src.calendar, paths, jobs.AS_OF, jobs.BACKFILL)
    columns = [*album_ops.ALBUM_KEYS, *album_ops.ALBUM_VOLUMES]
    got, want = got.select(columns).toPandas(), want.select(columns).toPandas()
    keys = list(album_ops.ALBUM_KEYS)
    assert len(got) and got.sort_values(keys, ignore_index=True).equals(want.sort_values(keys, ignore_index=True))


def test_coverage_counts_what_the_album_table_holds(spark, data_dir):
    """Both sides of the counted rows add up to the stored table, apart from its rounding."""
    root = f"{data_dir}/sf0.001"
    rows = jobs.album_table_coverage(spark, root).where("outcome = 'counted'")
    counted = {r.week_end_date: r.total for r in rows.groupBy("week_end_date").agg(F.sum("units").alias("total")).collect()}
    stored = jobs.weekly_albums(spark, root).groupBy("week_ending_date").agg(
        F.sum("album_equivalent").alias("total"), F.count("*").alias("n")
    ).collect()
    assert stored and {r.week_ending_date for r in stored} == set(counted)
    assert all(abs(r.total - counted[r.week_ending_date]) <= 1.5 * r.n for r in stored)
