"""Seasonal forecasts to the end of the chart year, for label series and genre stream series.

For each series, the level is the mean of its last eight weekly rows at the latest
loaded week A of year Y.  Each remaining week w of Y is projected as

    level * (0.7 + 0.3 * avg(Y-1, w) / avg(Y-1, A))

unless that week is week 53, a needed average is missing, last year's anchor is not
positive, or the ratio falls outside [0.25, 4]; then the level is used flat.
Projections below zero become zero.

Every window here is partitioned by series and every join is keyed by series (or is
a broadcast of at most one chart year of weeks), so no step gathers all series in
one task.  The latest week is a global top-1, which Spark computes per partition
before merging.

The rolling averages feed the level, last year's shape, the anchor and the set of
projected series.  The builders checkpoint them to the shared folder, so the
series and their windows are computed once rather than once per branch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartshare.functions.expressions import clamp_non_negative, safe_percent
from chartshare.operators.calendar import chart_weeks, closed_before
from chartshare.operators.share import SHARE_COLUMNS, SHARE_TABLE_COLUMNS, national_facts
from chartshare.settings import DEFAULTS, Settings

LABEL_SERIES = ("country_code", "label_name", "release_age")
GENRE_SERIES = ("country_code", "genre_id")
PROJECTED_MEASURES = ("streaming_total", "product_sales", "song_sale_equivalent", "streaming_equivalent")


def _keyed_join(left: DataFrame, right: DataFrame, keys, how: str = "inner", extra=None) -> DataFrame:
    """Join on series keys with NULL equal to NULL; right-hand key columns are dropped."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    if extra is not None:
        cond = cond & extra
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def rolling_average(series: DataFrame, keys, measures, order_col: str = "week_end_date",
                    rows: int = DEFAULTS.rolling_rows) -> DataFrame:
    """Mean of the current and up to ``rows - 1`` preceding rows of each series.

    Rows, not calendar weeks: a missing week stretches the window, and the window
    runs across year ends.
    """
    w = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(-(rows - 1), 0)
    return series.select(
        *[c for c in series.columns if c not in measures],
        *[F.avg(m).over(w).alias(m) for m in measures],
    )


def latest_week(df: DataFrame, date_col: str = "week_end_date", year_col: str = "yearid",
                week_col: str = "weeknum") -> DataFrame:
    """One row: the latest week of ``df`` with its chart year and week number."""
    return (
        df.select(
            F.col(date_col).alias("anchor_date"),
            F.col(year_col).alias("anchor_year"),
            F.col(week_col).alias("anchor_week"),
        )
        .orderBy(F.col("anchor_date").desc())
        .limit(1)
    )


def seasonal_blend(level, last_year, anchor, week_num, s: Settings = DEFAULTS):
    """One projected week from the level, last year's average at that week and at the anchor week."""
    ratio = F.try_divide(last_year, anchor)
    flat = (
        (week_num == s.leap_week)
        | last_year.isNull()
        | anchor.isNull()
        | (anchor <= 0)
        | ~ratio.between(s.seasonal_ratio_low, s.seasonal_ratio_high)
    )
    base = F.coalesce(level, F.lit(0.0))
    blended = base * (F.lit(1.0 - s.seasonal_weight) + F.lit(s.seasonal_weight) * ratio)
    return F.greatest(F.when(flat, base).otherwise(blended), F.lit(0.0))


def seasonal_projection(rolling: DataFrame, present: DataFrame, calendar: DataFrame, keys, measures,
                        s: Settings = DEFAULTS) -> DataFrame:
    """Project each remaining week of the latest chart year for the series in ``present``.

    ``rolling`` holds keys, week_end_date, yearid, weeknum and the rolling means of
    ``measures``.  ``present`` holds one row per series to project (keys plus columns
    to carry); only series with a row in the latest week are projected.
    Returns keys, carried columns, week_end_date, yearid, weeknum and one projected
    value per measure.
    """
    anchor = F.broadcast(latest_week(rolling))
    level = rolling.join(anchor, F.col("week_end_date") == F.col("anchor_date")).select(
        *keys, *[F.col(m).alias(f"lvl_{m}") for m in measures]
    )
    last_year = rolling.join(anchor, F.col("yearid") == F.col("anchor_year") - 1).select(
        *keys, F.col("weeknum").alias("ly_week"), "anchor_week", *[F.col(m).alias(f"ly_{m}") for m in measures]
    )
    at_anchor = last_year.where(F.col("ly_week") == F.col("anchor_week")).select(
        *keys, *[F.col(f"ly_{m}").alias(f"lya_{m}") for m in measures]
    )
    future = F.broadcast(
        chart_weeks(calendar).join(
            anchor, (F.col("yearid") == F.col("anchor_year")) & (F.col("week_end_date") > F.col("anchor_date"))
        ).select(F.col("week_end_date").alias("f_date"), F.col("yearid").alias("f_year"),
                 F.col("weeknum").alias("f_week"))
    )
    carried = [c for c in present.columns if c not in keys]
    series = _keyed_join(
        present,
        rolling.join(anchor, F.col("week_end_date") == F.col("anchor_date")).select(*keys, "anchor_year"),
        keys,
    )
    spine = series.join(future, F.col("anchor_year") == F.col("f_year")).drop("anchor_year")
    spine = _keyed_join(spine, level, keys, "left")
    spine = _keyed_join(spine, last_year.drop("anchor_week"), keys, "left", extra=F.col("ly_week") == F.col("f_week"))
    spine = _keyed_join(spine, at_anchor, keys, "left")
    return spine.select(
        *keys, *carried,
        F.col("f_date").alias("week_end_date"), F.col("f_year").alias("yearid"), F.col("f_week").alias("weeknum"),
        *[seasonal_blend(F.col(f"lvl_{m}"), F.col(f"ly_{m}"), F.col(f"lya_{m}"), F.col("f_week"), s).alias(m)
          for m in measures],
    )


# Genre stream series ------------------------------------------------------------------


def genre_stream_series(fact: DataFrame, calendar: DataFrame, as_of: dt.date, s: Settings = DEFAULTS) -> DataFrame:
    """Closed weekly national stream totals per country and genre."""
    counted = (
        (F.col("metric_category") == "Streams")
        & F.col("service_type").isNotNull()
        & (F.col("service_type") != "Interactive")
    )
    weeks = chart_weeks(calendar).where(F.col("week_end_date") < closed_before(as_of, s.availability_lag_days))
    facts = national_facts(fact, s).where(counted).join(F.broadcast(weeks), F.col("week_id") == F.col("weekid"))
    return facts.groupBy("country_code", "genre_id", "week_end_date", "yearid", "weeknum").agg(
        F.sum("quantity").alias("volume")
    )


def genre_rolling_average(series: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    out = rolling_average(series, GENRE_SERIES, ["volume"], rows=s.rolling_rows)
    return out.select(*GENRE_SERIES, "week_end_date", "yearid", "weeknum", F.col("volume").alias("avg8"))


def genre_seasonal_projection(series: DataFrame, calendar: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    rolling = genre_rolling_average(series, s).checkpoint()
    present = rolling.select(*GENRE_SERIES).distinct()
    out = seasonal_projection(rolling, present, calendar, GENRE_SERIES, ["avg8"], s)
    return out.select(*GENRE_SERIES, "week_end_date", "yearid", "weeknum", F.col("avg8").alias("projected"))


def genre_ytd_running_sum(series: DataFrame) -> DataFrame:
    """Running totals per series and chart year, and each genre's share of its country's running total."""
    running = Window.partitionBy("country_code", "genre_id", "yearid").orderBy("weeknum")
    out = series.select(*GENRE_SERIES, "yearid", "weeknum", F.sum("volume").over(running).alias("ytd"))
    total = F.sum("ytd").over(Window.partitionBy("country_code", "yearid", "weeknum"))
    return out.select(*GENRE_SERIES, "yearid", "weeknum", "ytd", safe_percent(F.col("ytd"), total).alias("share"))


def genre_projected_ytd(series: DataFrame, calendar: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Actual YTD at the latest week plus the cumulative projection of each later week."""
    series = series.checkpoint()
    projected = genre_seasonal_projection(series, calendar, s)
    anchor = F.broadcast(latest_week(series))
    actual = (
        series.join(anchor, (F.col("yearid") == F.col("anchor_year")) & (F.col("weeknum") <= F.col("anchor_week")))
        .groupBy(*GENRE_SERIES, "anchor_date", "anchor_week")
        .agg(F.sum("volume").cast("double").alias("actual"))
    )
    cum = F.sum("projected").over(
        Window.partitionBy(*GENRE_SERIES).orderBy("weeknum").rowsBetween(Window.unboundedPreceding, 0)
    )
    forecast = _keyed_join(projected.withColumn("cum", cum), actual.select(*GENRE_SERIES, "actual"), GENRE_SERIES)
    forecast_rows = forecast.select(
        *GENRE_SERIES, "week_end_date", "weeknum",
        F.greatest(F.col("actual") + F.col("cum"), F.lit(0.0)).alias("ytd"), F.lit(True).alias("forecast"),
    )
    # Only series present in the latest week are projected, so only they get an actual row.
    present = series.join(anchor, F.col("week_end_date") == F.col("anchor_date")).select(*GENRE_SERIES)
    actual_rows = _keyed_join(actual, present, GENRE_SERIES, "left_semi").select(
        *GENRE_SERIES, F.col("anchor_date").alias("week_end_date"), F.col("anchor_week").alias("weeknum"),
        F.col("actual").alias("ytd"), F.lit(False).alias("forecast"),
    )
    return actual_rows.unionByName(forecast_rows)


# Label series -------------------------------------------------------------------------


def _label_rolling(weekly: DataFrame, s: Settings) -> DataFrame:
    base = weekly.select(
        *LABEL_SERIES, F.col("week_ending_date").alias("week_end_date"), F.col("year").alias("yearid"),
        F.col("week_num").alias("weeknum"), *PROJECTED_MEASURES,
    )
    return rolling_average(base, LABEL_SERIES, list(PROJECTED_MEASURES), rows=s.rolling_rows)


def _with_projected_shares(projected: DataFrame, s: Settings) -> DataFrame:
    """Album equivalents as the sum of the three parts and shares against the projected universe."""
    ae = F.col("product_sales") + F.col("song_sale_equivalent") + F.col("streaming_equivalent")
    rows = projected.withColumn("album_equivalent", ae)
    universe = rows.where(F.col("label_name") == s.universe_excl_label).select(
        F.col("week_end_date").alias("u_date"), F.col("release_age").alias("u_age"),
        F.col("country_code").alias("u_country"),
        *[F.col(c).alias(f"u_{c}") for c in ("album_equivalent", "product_sales", "song_sale_equivalent",
                                             "streaming_equivalent")],
    )
    joined = rows.join(
        universe,
        (F.col("week_end_date") == F.col("u_date")) & (F.col("release_age") == F.col("u_age"))
        & (F.col("country_code") == F.col("u_country")),
        "left",
    )
    return joined.select(
        F.col("week_end_date").alias("week_ending_date"), F.col("yearid").alias("year"),
        F.col("weeknum").alias("week_num"), "country_code", "release_age", "bu_id", "label_name",
        # A projected stream count is fractional; the table stores whole streams.
        F.round("streaming_total", 0).cast("bigint").alias("streaming_total"),
        "album_equivalent", "product_sales", "song_sale_equivalent", "streaming_equivalent",
        safe_percent("album_equivalent", "u_album_equivalent").alias("album_equivalent_share"),
        safe_percent("product_sales", "u_product_sales").alias("product_sales_share"),
        safe_percent("song_sale_equivalent", "u_song_sale_equivalent").alias("song_sale_equivalent_share"),
        safe_percent("streaming_equivalent", "u_streaming_equivalent").alias("streaming_equivalent_share"),
        F.lit(True).alias("forecast"),
    )


def weekly_forecast(weekly: DataFrame, calendar: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Weekly actuals plus a seasonal projection of each remaining week of the latest chart year.

    Projected weeks all lie after the latest actual week, so actual and projected rows
    never share a key and a plain union keeps one row per key.
    """
    rolling = _label_rolling(weekly, s).checkpoint()
    anchor = F.broadcast(latest_week(rolling))
    present = weekly.join(anchor, F.col("week_ending_date") == F.col("anchor_date")).select(*LABEL_SERIES, "bu_id")
    projected = seasonal_projection(rolling, present, calendar, LABEL_SERIES, list(PROJECTED_MEASURES), s)
    actuals = weekly.select(*SHARE_TABLE_COLUMNS).withColumn("forecast", F.lit(False))
    return actuals.unionByName(_with_projected_shares(projected, s))


def ytd_forecast(weekly: DataFrame, ytd: DataFrame, calendar: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """YTD actuals plus the projected YTD of each remaining week: last actual YTD + cumulative projection."""
    rolling = _label_rolling(weekly, s).checkpoint()
    anchor = F.broadcast(latest_week(ytd, "week_ending_date", "year", "week_num"))
    present = ytd.join(anchor, F.col("week_ending_date") == F.col("anchor_date")).select(
        *LABEL_SERIES, "bu_id", *[F.col(m).alias(f"ytd_{m}") for m in PROJECTED_MEASURES]
    )
    projected = seasonal_projection(rolling, present, calendar, LABEL_SERIES, list(PROJECTED_MEASURES), s)
    running = Window.partitionBy(*LABEL_SERIES).orderBy("weeknum").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = projected.select(
        *LABEL_SERIES, "bu_id", "week_end_date", "yearid", "weeknum",
        *[clamp_non_negative(F.col(f"ytd_{m}") + F.sum(m).over(running)).cast("double").alias(m)
          for m in PROJECTED_MEASURES],
    )
    actuals = ytd.select(*SHARE_TABLE_COLUMNS).withColumn("forecast", F.lit(False))
    return actuals.unionByName(_with_projected_shares(cumulative, s))


def forecast_backtest(forecast: DataFrame, actual: DataFrame, until: dt.date) -> DataFrame:
    """How far the projected weeks of ``forecast`` ending before ``until`` missed the weekly ``actual``.

    One row per label series with projected weeks.  A week without an actual row counts
    as 0.  ``bias_percent`` lets misses in both directions cancel, ``error_percent`` does
    not; both are NULL when nothing was sold.  Both inputs are stacked and grouped, so
    series without a name match and no join is needed.
    """
    projected = forecast.where(F.col("forecast") & (F.col("week_ending_date") < F.lit(until)))
    weeks = (
        projected.select(*LABEL_SERIES, "week_ending_date", F.col("album_equivalent").alias("projected"),
                         F.lit(None).cast("double").alias("actual"), F.lit(True).alias("_projected"))
        .unionByName(actual.select(*LABEL_SERIES, "week_ending_date", F.lit(None).cast("double").alias("projected"),
                                   F.col("album_equivalent").alias("actual"), F.lit(False).alias("_projected")))
        .groupBy(*LABEL_SERIES, "week_ending_date")
        .agg(F.sum("projected").alias("projected"), F.coalesce(F.sum("actual"), F.lit(0.0)).alias("actual"),
             F.max("_projected").alias("_projected"))
        .where("_projected")
    )
    series = weeks.groupBy(*LABEL_SERIES).agg(
        F.count(F.lit(1)).alias("weeks"), F.sum("projected").alias("projected"), F.sum("actual").alias("actual"),
        F.sum(F.abs(F.col("projected") - F.col("actual"))).alias("missed"),
    )
    sold = F.col("actual") > 0
    return series.select(
        "country_code", "release_age", "label_name", "weeks", "projected", "actual",
        F.when(sold, F.try_divide((F.col("projected") - F.col("actual")) * 100, F.col("actual"))).alias("bias_percent"),
        F.when(sold, F.try_divide(F.col("missed") * 100, F.col("actual"))).alias("error_percent"),
    )


__all__ = [
    "GENRE_SERIES",
    "LABEL_SERIES",
    "SHARE_COLUMNS",
    "forecast_backtest",
    "genre_projected_ytd",
    "genre_rolling_average",
    "genre_seasonal_projection",
    "genre_stream_series",
    "genre_ytd_running_sum",
    "latest_week",
    "rolling_average",
    "seasonal_blend",
    "seasonal_projection",
    "weekly_forecast",
    "ytd_forecast",
]
