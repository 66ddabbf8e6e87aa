"""Restated daily facts, expired table versions and forecast misses."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chartshare import jobs
from chartshare.operators.albums import restated_daily_facts
from chartshare.operators.forecast import forecast_backtest
from chartshare.plans.store import TableStore
from chartshare.session import run_dir
from chartshare.sources.tables import DAILY_FACT_SCHEMA

DAY = dt.date(2025, 1, 2)


def _facts(spark, rows):
    return spark.createDataFrame(
        [("MR", item, country, DAY, "Streams", n, float(n), dt.datetime(2025, 1, loaded)) for item, country, n, loaded in rows],
        DAILY_FACT_SCHEMA,
    )


def test_a_restated_day_counts_its_latest_delivery_only(spark):
    daily = _facts(spark, [(1, "US", 10, 3), (1, "US", 11, 28), (1, None, 5, 3), (2, "US", 7, 3), (2, "US", 7, 3)])
    restatement = _facts(spark, [(1, "US", 1, 5), (1, "US", 2, 6), (1, "US", 2, 6), (1, None, 3, 5), (3, "US", 9, 5)])
    got = restated_daily_facts(daily, restatement).select("item_id", "country_code", "quantity").collect()
    expected = [(1, "US", 2), (1, "US", 2), (1, None, 3), (2, "US", 7), (2, "US", 7), (3, "US", 9)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_restated_weeks_keep_what_they_were_before(spark, data_dir):
    got = jobs.restated_album_weeks(spark, f"{data_dir}/sf0.01")
    keys = ["mrelg_id", "country_code", "week_ending_date", "is_current"]
    before = jobs.weekly_albums(spark, f"{data_dir}/sf0.01").select(*keys, "album_equivalent")
    known = got.where("previous_album_equivalent is not null").select(*keys, "previous_album_equivalent")
    assert known.exceptAll(before).isEmpty()
    assert got.where("album_equivalent <> previous_album_equivalent").count() > 0


def test_expired_versions_leave_the_others_whole(spark):
    store = TableStore(spark, run_dir(spark, "test-expire"))
    for n in range(1, 5):
        store.write("t", spark.range(n), as_of=dt.date(2025, n, 1))
    first = store.versions("t").orderBy("version").first()["location"]
    assert store.expire("t", 9) == [] and store.versions("t").count() == 4
    assert store.expire("t", 2) == []
    rows = store.history("t").groupBy("version_date").count().collect()
    assert {r["version_date"]: r["count"] for r in rows} == {dt.date(2025, 3, 1): 3, dt.date(2025, 4, 1): 4}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(first)
    # Versions of an earlier run are expired, but their folders are left to the storage.
    later = TableStore(spark, store.root)
    assert len(later.expire("t", 0)) == 1
    assert later.read("t").count() == 4 and later.history("t").count() == 4


def test_misses_in_both_directions_cancel_in_the_bias_only(spark):
    weeks = [DAY + dt.timedelta(weeks=i) for i in range(4)]
    schema = "country_code string, release_age string, label_name string, week_ending_date date, album_equivalent double"
    forecast = spark.createDataFrame(
        [("US", "Overall", name, week, v) for name in ("A", None, "new") for week, v in zip(weeks, (50.0, 10.0, 20.0, 99.0))],
        schema,
    ).withColumn("forecast", F.col("week_ending_date") > weeks[0])
    actual = spark.createDataFrame(
        [("US", "Overall", name, week, v) for name in ("A", None, "gone") for week, v in zip(weeks, (50.0, 15.0, 15.0))], schema
    )
    got = {r["label_name"]: tuple(r)[3:] for r in forecast_backtest(forecast, actual, weeks[3]).collect()}
    same = (2, 30.0, 30.0, 0.0, pytest.approx(100 / 3))
    assert got == {"A": same, None: same, "new": (2, 30.0, 0.0, None, None)}
