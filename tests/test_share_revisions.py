"""Changes of published label volumes, against weekly reports made one by one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chartshare.operators import share as share_ops
from chartshare.sources.tables import Sources

FIRST, LATER = dt.date(2024, 12, 31), dt.date(2025, 8, 20)


def test_changes_lead_from_the_first_report_to_the_latest(spark, data_dir):
    src = Sources(spark, f"{data_dir}/sf0.001")
    # A fifth of the facts arrives after the first report.
    late = F.pmod(F.xxhash64("week_id", "owner_bu_id", "quantity"), F.lit(5)) == 0
    day = F.when(late, F.lit(dt.date(2025, 3, 1))).otherwise(F.lit(dt.date(2024, 1, 1)))
    fact = src.weekly_fact.withColumn("loaded_at", day.cast("timestamp_ntz"))
    tables = src.units, src.closure, src.calendar

    def report(known, as_of):
        rows = share_ops.weekly_share(known, *tables, as_of).where(F.col("week_ending_date") < FIRST - dt.timedelta(2)).collect()
        return {(r.week_ending_date, r.country_code, r.release_age, r.label_name): r.album_equivalent or 0.0 for r in rows}

    published, completed, current = report(fact.where(~late), FIRST), report(fact, FIRST), report(fact, LATER)
    want = {}
    for key in published.keys() | completed.keys() | current.keys():
        a, b, c = (x.get(key, 0.0) for x in (published, completed, current))
        if not a == b == c:
            want[key] = (a, b - a, c - b, c)
    got = share_ops.share_revisions(fact, *tables, FIRST, LATER).collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in got} == want and len(got) == len(want)
    assert any(late_change for _, late_change, _, _ in want.values())


def test_without_late_facts_or_new_labels_nothing_changed(spark, data_dir):
    src = Sources(spark, f"{data_dir}/sf0.001")
    fact = src.weekly_fact.withColumn("loaded_at", F.lit(dt.date(2024, 1, 1)).cast("timestamp_ntz"))
    assert share_ops.share_revisions(fact, src.units, src.closure, src.calendar, LATER, LATER).isEmpty()
