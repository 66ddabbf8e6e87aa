"""Week-over-week share change on small hand-built tables with a gap week and a NULL label name."""

from __future__ import annotations

import datetime as dt

from chartshare.operators.share import label_share_change

WEEKLY_SCHEMA = (
    "week_ending_date date, year int, week_num int, country_code string, release_age string, bu_id string, "
    "label_name string, album_equivalent double, album_equivalent_share double"
)


def _calendar(spark):
    # Made-up calendar: four chart weeks ending on Thursdays, one row per week end.
    ends = [dt.date(2025, 1, 2) + dt.timedelta(weeks=i) for i in range(4)]
    rows = [(end, i + 1, i if i else None) for i, end in enumerate(ends)]
    return spark.createDataFrame(rows, "week_end_date date, weekid int, previousweekid int"), ends


def test_change_follows_the_calendar_not_the_previous_row(spark):
    calendar, ends = _calendar(spark)
    rows = [
        # Label A: weeks 1, 2 and 4; week 3 is missing, so week 4 has no previous share.
        (ends[0], 2025, 1, "US", "Overall", "a", "A", 10.0, 10.0),
        (ends[1], 2025, 2, "US", "Overall", "a", "A", 12.0, 12.5),
        (ends[3], 2025, 4, "US", "Overall", "a", "A", 9.0, 9.0),
        # A unit without a name is its own series.
        (ends[0], 2025, 1, "US", "Overall", "n", None, 5.0, 5.0),
        (ends[1], 2025, 2, "US", "Overall", "n", None, 4.0, 4.0),
        # Universe rows are left out.
        (ends[1], 2025, 2, "US", "Overall", None, "Total Universe", 100.0, 0.0),
    ]
    weekly = spark.createDataFrame(rows, WEEKLY_SCHEMA)
    got = {
        (r["label_name"], r["week_num"]): (r["previous_share"], r["share_change"], r["previous_album_equivalent"])
        for r in label_share_change(weekly, calendar).collect()
    }
    assert got == {
        ("A", 1): (None, None, None),
        ("A", 2): (10.0, 2.5, 10.0),
        ("A", 4): (None, None, None),
        (None, 1): (None, None, None),
        (None, 2): (5.0, -1.0, 5.0),
    }


def test_units_of_one_name_are_separate_series(spark):
    calendar, ends = _calendar(spark)
    rows = [(ends[i], 2025, i + 1, "US", "Overall", unit, "Same", v + i, v + i)
            for unit, v in (("a", 10.0), ("b", 50.0)) for i in range(2)]
    got = label_share_change(spark.createDataFrame(rows, WEEKLY_SCHEMA), calendar).where("week_num = 2")
    assert {r["bu_id"]: r["share_change"] for r in got.collect()} == {"a": 1.0, "b": 1.0}


def test_rank_within_level_with_ties(spark):
    from chartshare.operators.share import label_rank_weekly

    week = dt.date(2025, 1, 2)
    # Made-up closure: root r (depth 1) above labels x, y, z (depth 2).
    closure = spark.createDataFrame(
        [(u, p, lvl, dt.date(2020, 1, 1), dt.date(2030, 1, 1))
         for u, p, lvl in [("r", "r", 1), ("x", "x", 1), ("x", "r", 2), ("y", "y", 1), ("y", "r", 2),
                           ("z", "z", 1), ("z", "r", 2)]],
        "child_bu_id string, parent_bu_id string, level int, start_date date, end_date date",
    )
    rows = [
        (week, 2025, 1, "US", "Overall", "r", "Root", 30.0, 100.0),
        (week, 2025, 1, "US", "Overall", "x", "X", 12.0, 40.0),
        (week, 2025, 1, "US", "Overall", "y", "Y", 12.0, 40.0),
        (week, 2025, 1, "US", "Overall", "z", "Z", 6.0, 20.0),
        (week, 2025, 1, "US", "Overall", None, "Total Universe", 30.0, 0.0),
    ]
    weekly = spark.createDataFrame(rows, WEEKLY_SCHEMA)
    got = {r["bu_id"]: (r["level"], r["rank"], r["labels"]) for r in label_rank_weekly(weekly, closure, week).collect()}
    assert got == {"r": (1, 1, 1), "x": (2, 1, 3), "y": (2, 1, 3), "z": (2, 3, 3)}
