"""Physical-plan checks: the fact tables are scanned once, and no plan leaves the JVM or pairs all rows."""

from __future__ import annotations

import os
import re

import pytest

from chartshare import jobs

FACT_JOBS = (
    "weekly_share",
    "weekly_genre_share",
    "label_rank_weekly",
    "label_share_change",
    "ytd_share",
    "credited_weekly_volumes",
    "universe_totals",
    "release_age_mix",
    "genre_stream_series",
    "rolling_average_8",
    "seasonal_projection",
    "projected_ytd",
    "ytd_running_sum",
    "eligible_albums",
    "primary_album",
    "album_label_vote",
    "recording_weekly_facts",
    "product_weekly_facts",
    "unlicensed_activity",
    "heavy_recordings",
    "late_load_report",
    "approx_distinct_items_weekly",
    "collapse_duplicate_grains",
)


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", FACT_JOBS)
def test_fact_tables_scanned_at_most_once(spark, data_dir, name, capsys):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")), capsys)
    for table in ("weekly_fact", "daily_fact"):
        scans = len(re.findall(rf"/{table}\.parquet\]", plan))
        assert scans <= 1, f"{name} scans {table} {scans} times"
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)
    assert not re.search(r"CartesianProduct|BroadcastNestedLoopJoin", plan)


def test_fact_filters_reach_the_scan(spark, data_dir, capsys):
    plan = _plan(jobs.credited_weekly_volumes(spark, os.path.join(data_dir, "sf0.001")), capsys)
    scan = plan[plan.index("/weekly_fact.parquet]"):]
    pushed = scan[: scan.index("ReadSchema")]
    assert "EqualTo(market_id,-1)" in pushed
    assert "EqualTo(genre_client_domain,main)" in pushed
    schema = scan[scan.index("ReadSchema"): scan.index("\n", scan.index("ReadSchema"))]
    # Only the columns the volumes need are read: no load times.
    assert "loaded_at" not in schema
