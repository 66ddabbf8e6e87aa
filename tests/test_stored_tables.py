"""Stored tables: creation, rebuild, incremental album load, restart, refresh and migrations."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chartshare import jobs
from chartshare.operators import albums as album_ops
from chartshare.operators.hierarchy import label_hierarchy
from chartshare.operators.ownership import product_ownership
from chartshare.plans import maintenance, refresh
from chartshare.plans.store import TableStore
from chartshare.schemas import KEYS, SCHEMAS
from chartshare.session import run_dir
from chartshare.sources.tables import Sources

AS_OF = dt.date(2025, 8, 20)


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def src(spark, root):
    return Sources(spark, root)


def _rows(df) -> list[tuple]:
    return sorted(df.toPandas().astype(object).where(lambda x: pd.notna(x), None).itertuples(index=False, name=None),
                  key=repr)


def _store(spark) -> TableStore:
    return TableStore(spark, run_dir(spark, f"test-{uuid.uuid4().hex[:6]}"))


def test_ensure_tables_creates_once_and_keeps_rows(spark, src):
    store = _store(spark)
    store.write("label_hierarchy", label_hierarchy(src.units, src.closure, AS_OF))
    before = store.read("label_hierarchy").count()
    first = {r["table"]: r["created"] for r in maintenance.ensure_tables(store).collect()}
    assert first.pop("label_hierarchy") is False and all(first.values()) and len(first) == 9
    second = maintenance.ensure_tables(store).collect()
    assert not any(r["created"] for r in second)
    assert store.read("label_hierarchy").count() == before
    for name, schema in SCHEMAS.items():
        assert store.read(name).schema.simpleString() == schema.simpleString(), name


def test_truncate_rebuild_restores_the_table(spark, root, src):
    expected = label_hierarchy(src.units, src.closure, AS_OF)
    assert _rows(jobs.truncate_rebuild(spark, root)) == _rows(expected)
    store = _store(spark)
    store.write("label_hierarchy", expected)
    assert maintenance.truncate_rebuild(store, "label_hierarchy").count() == 0
    assert store.read("label_hierarchy").count() == 0


@pytest.fixture(scope="module")
def albums(spark, root):
    return jobs.weekly_albums(spark, root).toPandas()


def test_weekly_albums_one_row_per_grain_and_one_path_per_album(albums):
    assert len(albums) > 0
    assert not albums.duplicated(list(KEYS["weekly_albums"])).any()
    paths = albums.drop_duplicates(["mrelg_id", "level_1_distributor_bu_id", "level_2_distributor_bu_id",
                                    "level_3_distributor_bu_id"])
    assert not paths.duplicated(["mrelg_id"]).any()
    parts = albums["product_sales"] + albums["song_sale_equivalent"] + albums["streaming_equivalent"]
    assert (abs(albums["album_equivalent"] - parts) < 1e-9).all()
    assert (albums["week_ending_date"] < AS_OF - dt.timedelta(days=2)).all()


def test_items_are_counted_once(spark, src):
    """Every recording and product feeds exactly one album."""
    eligible = album_ops.eligible_albums(src.album, src.daily_fact, AS_OF)
    products = album_ops.product_album_bridge(src.links, eligible)
    assigned = album_ops.primary_album(album_ops.recording_album_bridge(src.links, products), products, eligible, src.album)
    assert assigned.groupBy("item_type", "item_id").count().where(F.col("count") > 1).isEmpty()


def test_restarted_load_equals_uninterrupted_load(spark, root, albums):
    restarted = jobs.albums_restart(spark, root).toPandas()
    cols = list(albums.columns)
    assert _rows(spark.createDataFrame(restarted[cols])) == _rows(spark.createDataFrame(albums[cols]))


def test_weekly_artists_sum_album_weeks(spark, root, src, albums):
    artists = jobs.weekly_artists(spark, root).toPandas()
    assert not artists.duplicated(list(KEYS["weekly_artists"])).any()
    names = src.artist.toPandas()
    joined = albums.merge(names.assign(primary_artist_id=names["artist_id"].astype(str)), on="primary_artist_id")
    ids = ["level_1_distributor_bu_id", "level_2_distributor_bu_id", "level_3_distributor_bu_id"]
    joined[ids] = joined[ids].fillna("N/A")
    want = joined.groupby(["artist_id", "country_code", "week_ending_date", "is_current", *ids])[
        ["streaming_total", "album_equivalent", "product_sales"]].sum().reset_index()
    got = artists.set_index(["artist_id", "country_code", "week_ending_date", "is_current", *ids]).sort_index()
    want = want.set_index(got.index.names).sort_index()
    assert len(got) == len(want)
    for c in ("streaming_total", "album_equivalent", "product_sales"):
        assert (abs(got[c] - want[c]) < 1e-6).all(), c


def test_refresh_twice_changes_nothing(spark, src):
    store = _store(spark)
    first = {r["table"]: r for r in refresh.refresh_all(store, src, AS_OF).collect()}
    assert len(first) == 10
    versions = {name: store.current(name) for name in SCHEMAS}
    for name in SCHEMAS:
        df = store.read(name).toPandas()
        assert not df.duplicated(list(KEYS[name])).any(), name
    second = {r["table"]: r for r in refresh.refresh_all(store, src, AS_OF).collect()}
    for name, r in second.items():
        if name != "weekly_albums":
            assert (r["inserted"], r["updated"], r["deleted"]) == (0, 0, 0), (name, r)
            assert store.current(name) == versions[name], name
    assert store.read("weekly_albums").count() == first["weekly_albums"]["kept"]
    mark = store.read(refresh.MARK_TABLE).first()
    assert mark["mark"] == store.read("weekly_albums").agg(F.max("week_ending_date")).first()[0]


def test_later_run_date_adds_weeks(spark, src):
    store = _store(spark)
    store.write("product_ownership", product_ownership(src.rights, src.product,
                                                       label_hierarchy(src.units, src.closure, AS_OF), AS_OF))
    early = refresh.load_weekly_albums(store, src, dt.date(2025, 6, 1))
    early_max = early.agg(F.max("week_ending_date")).first()[0]
    later = refresh.load_weekly_albums(store, src, AS_OF)
    assert later.agg(F.max("week_ending_date")).first()[0] > early_max
    assert later.groupBy(*KEYS["weekly_albums"]).count().where(F.col("count") > 1).isEmpty()


def test_migrations_are_idempotent(spark, root):
    out = {r["table"]: (r["version"], r["rows"]) for r in jobs.apply_migrations(spark, root).collect()}
    assert out
    store = _store(spark)
    later = dt.date(2026, 6, 1)
    src = Sources(spark, root)
    hierarchy = store.write("label_hierarchy", label_hierarchy(src.units, src.closure, later))
    store.write("product_ownership", product_ownership(src.rights, src.product, hierarchy, later))
    refresh.apply_migrations(store, AS_OF)
    heads = {name: store.current(name) for name in SCHEMAS if store.exists(name)}
    refresh.apply_migrations(store, AS_OF)
    assert heads == {name: store.current(name) for name in SCHEMAS if store.exists(name)}
