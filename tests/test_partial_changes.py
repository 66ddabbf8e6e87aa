"""Stored tables change in part: what a change does not touch keeps its files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chartshare import jobs
from chartshare.operators.calendar import day_to_week
from chartshare.plans import maintenance
from chartshare.plans.refresh import late_weeks, load_weekly_albums
from chartshare.plans.store import TableStore
from chartshare.session import run_dir

SCHEMA = "item bigint, week_ending_date date, n bigint"


def _weeks(spark, *months: int, n: int = 1):
    return spark.createDataFrame([(item, dt.date(2025, month, 3), n) for month in months for item in range(4)], SCHEMA)


@pytest.fixture
def store(spark):
    store = TableStore(spark, run_dir(spark, "test-parts"))
    store.write("t", _weeks(spark, 1, 2, 3))
    return store


def _files(store) -> dict[str, set[str]]:
    out: dict[str, set[str]] = {}
    for row in store.read("t").select(F.date_format("week_ending_date", "yyyy-MM"), F.input_file_name()).distinct().collect():
        out.setdefault(row[0], set()).add(row[1])
    return out


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_one_changed_row_rewrites_its_month_only(spark, store):
    before = _files(store)
    source = _weeks(spark, 1, 2, 3).withColumn("n", F.when(F.expr("item = 2 and month(week_ending_date) = 2"), 9).otherwise(F.col("n")))
    changes, counts = maintenance.sync_table(store, "t", source, ["item", "week_ending_date"])
    assert counts == {"insert": 0, "update": 1, "delete": 0, "keep": 11}
    assert changes.where("action = 'update'").count() == 1 and changes.count() == 12
    after = _files(store)
    assert after["2025-01"] == before["2025-01"] and after["2025-03"] == before["2025-03"]
    assert not after["2025-02"] & before["2025-02"]
    assert _rows(store.read("t")) == _rows(source)
    head = store.current("t")
    assert maintenance.sync_table(store, "t", source, ["item", "week_ending_date"])[1]["keep"] == 12
    assert store.current("t") == head


def test_keys_that_leave_the_source_go_with_their_month(spark, store):
    _, counts = maintenance.sync_table(store, "t", _weeks(spark, 1, 3), ["item", "week_ending_date"])
    assert counts["delete"] == 4 and set(_files(store)) == {"2025-01", "2025-03"}


def test_upsert_and_deletion_touch_their_months_only(spark, store):
    before = _files(store)
    maintenance.upsert_table(store, "t", _weeks(spark, 3, 4, n=5).where("item > 1"), ["item", "week_ending_date"])
    after = _files(store)
    assert {m for m in before if before[m] == after[m]} == {"2025-01", "2025-02"}
    assert store.read("t").groupBy("n").count().orderBy("n").collect() == [(1, 10), (5, 4)]
    march = F.col("week_ending_date") > dt.date(2025, 3, 1)
    assert maintenance.rewrite_where(store, "t", march, lambda df: df.where(~march)) == 6
    assert _files(store) == {m: before[m] for m in ("2025-01", "2025-02")}
    assert maintenance.rewrite_where(store, "t", march, lambda df: df.where(~march)) == 0


def test_new_columns_change_no_file(spark, store):
    before = _files(store)
    schema = store.read("t").schema.add("label", StringType())
    got = maintenance.evolve_table(store, "t", schema)
    assert got.where("label is null").count() == 12 and _files(store) == before
    # A later process reads the same schema, and changed parts hold the new column.
    later = TableStore(spark, store.root)
    maintenance.rewrite_where(later, "t", F.month("week_ending_date") == 1, lambda df: df.withColumn("label", F.lit("x")))
    assert later.read("t").groupBy("label").count().orderBy("label").collect() == [(None, 8), ("x", 4)]


def test_expiry_keeps_what_later_versions_share(spark, store):
    first = _files(store)
    for n in (2, 3):
        maintenance.upsert_table(store, "t", _weeks(spark, 2, n=n), ["item", "week_ending_date"])
    assert store.expire("t", 1) == []
    assert _rows(store.read("t")) == _rows(_weeks(spark, 1, 3).union(_weeks(spark, 2, n=3)))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(next(iter(first["2025-02"])))


def test_tables_written_as_one_folder_are_still_read(spark):
    store = TableStore(spark, run_dir(spark, "test-old-manifest"))
    _weeks(spark, 1).write.parquet(f"{store.root}/t/whole")
    old = "version bigint, location string, committed_at timestamp, as_of date"
    spark.createDataFrame([(0, f"{store.root}/t/whole", None, None)], old).write.parquet(f"{store.root}/t/_versions")
    maintenance.upsert_table(store, "t", _weeks(spark, 2), ["item", "week_ending_date"])
    assert _rows(store.read("t")) == _rows(_weeks(spark, 1, 2))


def test_late_facts_reload_their_weeks_only(spark, data_dir):
    """What the reload stores equals a load from scratch in reloaded weeks, and the first load elsewhere."""
    root = f"{data_dir}/sf0.01"
    got = jobs.late_album_weeks(spark, root).toPandas()
    src = jobs._src(spark, root)
    since = dt.date(2025, 7, 16)
    late = {w for w in late_weeks(src.daily_fact.where("loaded_at < '2025-08-20'"), src.calendar, since) if w < dt.date(2025, 7, 1)}
    every = {r[0] for r in day_to_week(src.calendar).select("week_end_date").distinct().collect()}
    reloaded, kept = set(got[got.reloaded].week_ending_date), set(got[~got.reloaded].week_ending_date)
    assert late and late < every
    assert {w for w in reloaded if w < dt.date(2025, 7, 1)} <= late and kept - late
    src.daily_fact = src.daily_fact.where("loaded_at < '2025-08-20'")
    scratch = TableStore(spark, run_dir(spark, "test-scratch"))
    scratch.write("product_ownership", jobs._product_ownership(src))
    keys = ["mrelg_id", "country_code", "week_ending_date", "is_current"]
    want = load_weekly_albums(scratch, src, jobs.AS_OF).toPandas()
    want = want[want.week_ending_date.isin(late) | (want.week_ending_date >= max(kept))]
    both = got.merge(want, on=keys, suffixes=("", "_scratch"))
    assert len(both) == len(want) == got.reloaded.sum() > 0
    assert (both.album_equivalent == both.album_equivalent_scratch).all() and both.reloaded.all()
