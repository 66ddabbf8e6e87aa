"""The daily feed: single files and folders, late files, and stops between files."""

from __future__ import annotations

import os
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chartshare import jobs
from chartshare.functions.expressions import exact_sum
from chartshare.session import run_dir
from chartshare.sources.tables import read_daily_stream, table_scan
from chartshare.streaming import daily_feed


@pytest.mark.parametrize("folder", [False, True])
def test_feed_reads_files_and_folders(spark, data_dir, folder):
    root = os.path.join(data_dir, "sf0.001")
    facts = table_scan(spark, root, "daily_fact")
    expected = facts.count()
    if folder:
        root = run_dir(spark, "test-feed")
        facts.repartition(3).write.parquet(f"{root}/daily_fact.parquet")
    name = f"feed_{uuid.uuid4().hex}"
    query = (
        read_daily_stream(spark, root).writeStream.format("memory").queryName(name)
        .option("checkpointLocation", run_dir(spark, "test-feed-progress")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert spark.table(name).count() == expected


@pytest.mark.parametrize("newest_first", [False, True])
def test_late_files_and_restarts_lose_and_repeat_nothing(spark, data_dir, newest_first):
    facts = table_scan(spark, os.path.join(data_dir, "sf0.001"), "daily_fact")
    middle = F.lit("2025-01-01").cast("timestamp_ntz")
    halves = [facts.where(F.col("loaded_at") < middle), facts.where(F.col("loaded_at") >= middle)]
    root, progress = run_dir(spark, "test-feed"), run_dir(spark, "test-feed-progress")
    table_scan(spark, os.path.join(data_dir, "sf0.001"), "chart_calendar").write.parquet(f"{root}/chart_calendar.parquet")
    # The last file repeats rows of both others.
    for part in [*(reversed(halves) if newest_first else halves), facts.sample(0.2, seed=1)]:
        part.coalesce(1).write.mode("append").parquet(f"{root}/daily_fact.parquet")
        kept = jobs.stream_dedupe(spark, root, f"{progress}/dedupe")
        totals = jobs.stream_weekly_item_totals(spark, root, f"{progress}/totals")
    expected = facts.distinct()
    assert kept.count() == expected.count()
    assert kept.exceptAll(expected).isEmpty()
    once = jobs.stream_weekly_item_totals(spark, root)
    assert totals.exceptAll(once).isEmpty() and once.exceptAll(totals).isEmpty()


@pytest.fixture
def feed(spark, data_dir, tmp_path):
    """The daily feed as three files, in the order of load time."""
    source = os.path.join(data_dir, "sf0.001")
    for name in ("chart_calendar", "rights", "product", "recording", "business_unit", "unit_closure"):
        os.symlink(f"{source}/{name}.parquet", tmp_path / f"{name}.parquet")
    facts = pd.read_parquet(f"{source}/daily_fact.parquet").sort_values("loaded_at")
    for i in range(3):
        part = tmp_path / f"daily_fact_{i}.parquet"
        facts.iloc[i * len(facts) // 3 : (i + 1) * len(facts) // 3].to_parquet(part, index=False)
        os.utime(part, (1_000_000 + i, 1_000_000 + i))
    return tmp_path


def test_closed_weeks_are_out_before_the_feed_ends(spark, data_dir, feed):
    progress = run_dir(spark, "test-closed-weeks")
    calendar = table_scan(spark, str(feed), "chart_calendar")
    run = (spark, str(feed), calendar, progress)
    early = daily_feed.closed_week_totals(*run, max_files_per_trigger=1, max_batches=2).toPandas()
    assert len(early) > 0
    whole = jobs.stream_closed_week_totals(spark, os.path.join(data_dir, "sf0.001")).toPandas()
    assert early["week_end_date"].max() < whole["week_end_date"].max()
    # What was published early is final: only late rows can still be added.
    keys = ["item_type", "item_id", "week_end_date"]
    both = early.merge(whole, on=keys)
    assert len(both) == len(early) and (both.units_x == both.units_y).all()
    rest = daily_feed.closed_week_totals(*run, max_files_per_trigger=1).toPandas()
    pd.testing.assert_frame_equal(rest.sort_values(keys, ignore_index=True), whole.sort_values(keys, ignore_index=True))
    batches = daily_feed.published_weeks(spark, progress).groupBy("week_end_date").agg(F.countDistinct("batch_id").alias("n"))
    assert batches.where("n > 1").isEmpty() and daily_feed.published_weeks(spark, progress).select("batch_id").distinct().count() > 1


def test_a_stopped_job_reads_only_the_files_left(spark, data_dir, feed):
    progress = run_dir(spark, "test-distributors")
    calendar = table_scan(spark, str(feed), "chart_calendar")
    owners = spark.createDataFrame([("MR", 1, "a", 100.0, "d")], "item_type string, item_id bigint, owner_bu_id string, percent_owned double, distributor_bu_id string")
    part = daily_feed.distributor_weeks(spark, str(feed), calendar, owners, progress, max_files_per_trigger=1, max_batches=1)
    done = part.agg(F.sum("deliveries")).first()[0]
    os.remove(feed / "daily_fact_0.parquet")
    total = daily_feed.distributor_weeks(spark, str(feed), calendar, owners, progress).agg(F.sum("deliveries")).first()[0]
    whole = daily_feed.distributor_weeks(spark, os.path.join(data_dir, "sf0.001"), calendar, owners, run_dir(spark, "test-distributors"))
    assert 0 < done < total == whole.agg(F.sum("deliveries")).first()[0]


def test_small_equivalents_add_up(spark):
    total = spark.range(100_000).select(exact_sum(F.lit(1 / 3750)).cast("double")).first()[0]
    assert total == pytest.approx(100_000 / 3750, rel=1e-6)
