"""Chart calendar: reporting week, chart weeks and closed-week filters.

The calendar has one row per day, so its size is fixed by the date range it covers;
it is the one table every builder joins, always as a broadcast dimension (a century
of days is under 40,000 rows).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartshare.settings import DEFAULTS

WEEK_COLUMNS = ("weekid", "week_end_date", "yearid", "weeknum")


def reporting_week(calendar: DataFrame, as_of: dt.date, lag_days: int = DEFAULTS.availability_lag_days) -> DataFrame:
    """The chart week a run reports on: the week before the one holding ``as_of - 2``.

    One row (weekid, week_end_date, yearid, weeknum), or none when that day is not in
    the calendar.
    """
    day = calendar.where(F.col("datename") == F.date_sub(F.lit(as_of), lag_days)).select(
        F.col("previousweekid").alias("weekid")
    )
    return (
        F.broadcast(chart_weeks(calendar))
        .join(day.distinct(), "weekid")
        .select(*WEEK_COLUMNS)
    )


def reporting_week_end(calendar: DataFrame, as_of: dt.date) -> dt.date | None:
    """The end date of the reporting week as a Python value (one row from a fixed-size table).

    Builders use it as a literal so that interval filters on the hierarchy reach the
    Parquet scan.
    """
    row = reporting_week(calendar, as_of).select("week_end_date").first()
    return row[0] if row else None


def chart_weeks(calendar: DataFrame, year: int | None = None) -> DataFrame:
    """One row per chart week (weekid, week_end_date, yearid, weeknum), optionally of one year."""
    weeks = calendar
    if year is not None:
        weeks = weeks.where(F.col("yearid") == year)
    return weeks.select(*WEEK_COLUMNS).distinct()


def day_to_week(calendar: DataFrame) -> DataFrame:
    """Day -> chart week lookup (report_date, week_end_date, yearid, weeknum), for broadcast."""
    return calendar.select(
        F.col("datename").alias("report_date"), "week_end_date", "yearid", "weeknum"
    )


def closed_before(as_of: dt.date, lag_days: int = DEFAULTS.availability_lag_days) -> Column:
    """The first day whose week is still building: weeks must end strictly before it."""
    return F.date_sub(F.lit(as_of), lag_days)


def closed_weeks(df: DataFrame, as_of: dt.date, column: str = "week_end_date",
                 lag_days: int = DEFAULTS.availability_lag_days) -> DataFrame:
    """Keep rows whose week ended strictly before ``as_of - 2`` days."""
    return df.where(F.col(column) < closed_before(as_of, lag_days))
