"""Year-to-date share and the two forecasts, checked against plain pandas versions.

The pandas code restates the rules directly (running sums per chart year, mean of the
last eight rows, seasonal ratio with its fallbacks, cumulative projection), starting
from the weekly share table that Spark produced and the reference SQL checks.
"""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from chartshare.operators import forecast as forecast_ops
from chartshare.operators import share as share_ops
from chartshare.sources.tables import Sources

AS_OF = dt.date(2025, 8, 20)
SERIES = ["country_code", "label_name", "release_age"]
MEASURES = ["streaming_total", "product_sales", "song_sale_equivalent", "streaming_equivalent"]
VOLUMES = ["streaming_total", "album_equivalent", "product_sales", "song_sale_equivalent", "streaming_equivalent"]
EXCL = "Total Universe (Excl Under Review)"


def pct(num, den):
    """100 * num / den rounded half away from zero to four places; 0 for a missing or zero den."""
    num = np.asarray(num, dtype=float)
    den = np.asarray(den, dtype=float)
    with np.errstate(divide="ignore", invalid="ignore"):
        x = np.where((den == 0) | np.isnan(den) | np.isnan(num), np.nan, num / den * 100.0)
    out = np.sign(x) * np.floor(np.abs(x) * 1e4 + 0.5) / 1e4
    return np.where(np.isnan(out), 0.0, out) + 0.0


@pytest.fixture(scope="module")
def built(spark, data_dir):
    src = Sources(spark, os.path.join(data_dir, "sf0.01"))
    weekly = share_ops.weekly_share(src.weekly_fact, src.units, src.closure, src.calendar, AS_OF).cache()
    ytd = share_ops.ytd_share(weekly).cache()
    out = {
        "weekly": weekly.toPandas(),
        "ytd": ytd.toPandas(),
        "weekly_forecast": forecast_ops.weekly_forecast(weekly, src.calendar).toPandas(),
        "ytd_forecast": forecast_ops.ytd_forecast(weekly, ytd, src.calendar).toPandas(),
        "weeks": src.calendar.select("week_end_date", "yearid", "weeknum").distinct().toPandas(),
    }
    weekly.unpersist()
    ytd.unpersist()
    return out


def _same(got: pd.DataFrame, want: pd.DataFrame, keys, cols, tol=1e-9, whole=()):
    """Equal rows by key; columns in ``whole`` are fractional sums stored as whole numbers,
    where a sum that lands on .5 may round either way depending on summation order."""
    assert len(got) == len(want), (len(got), len(want))
    m = got.merge(want, on=keys, how="outer", suffixes=("_got", "_want"), indicator=True)
    assert (m["_merge"] == "both").all(), m[m["_merge"] != "both"].head()
    for c in cols:
        a, b = m[f"{c}_got"].astype(float), m[f"{c}_want"].astype(float)
        bad = ~np.isclose(a, b, rtol=tol, atol=1.0 if c in whole else tol)
        assert not bad.any(), (c, m.loc[bad, [*keys, f"{c}_got", f"{c}_want"]].head())


def test_ytd_share_is_running_sum_of_weekly(built):
    weekly = built["weekly"].sort_values("week_num")
    run = weekly.copy()
    run[VOLUMES] = weekly.groupby(["year", *SERIES], dropna=False)[VOLUMES].cumsum()
    uni = run[run["label_name"] == EXCL][["week_ending_date", "country_code", "release_age", *VOLUMES]]
    run = run.merge(uni, on=["week_ending_date", "country_code", "release_age"], how="left", suffixes=("", "_u"))
    run["album_equivalent_share"] = pct(run["album_equivalent"], run["album_equivalent_u"])
    run["streaming_equivalent_share"] = pct(run["streaming_equivalent"], run["streaming_equivalent_u"])
    run["product_sales"] = run["product_sales"].clip(lower=0)
    keys = ["week_ending_date", *SERIES]
    _same(built["ytd"], run, keys, [*VOLUMES, "album_equivalent_share", "streaming_equivalent_share"], tol=1e-6)


def _rolling(weekly: pd.DataFrame) -> pd.DataFrame:
    w = weekly.sort_values("week_ending_date").copy()
    w[MEASURES] = (
        w.groupby(SERIES, dropna=False)[MEASURES].rolling(8, min_periods=1).mean().reset_index(level=[0, 1, 2], drop=True)
    )
    return w


def _projection(weekly: pd.DataFrame, weeks: pd.DataFrame) -> pd.DataFrame:
    """Projected weekly values per present series and remaining week of the latest chart year."""
    avg = _rolling(weekly)
    anchor = weekly["week_ending_date"].max()
    year, week = weekly.loc[weekly["week_ending_date"] == anchor, ["year", "week_num"]].iloc[0]
    level = avg[avg["week_ending_date"] == anchor][[*SERIES, "bu_id", *MEASURES]]
    last = avg[avg["year"] == year - 1][[*SERIES, "week_num", *MEASURES]]
    at_anchor = last[last["week_num"] == week].drop(columns="week_num")
    future = weeks[(weeks["yearid"] == year) & (weeks["week_end_date"] > anchor)]
    spine = level.merge(future, how="cross")
    spine = spine.merge(last, left_on=[*SERIES, "weeknum"], right_on=[*SERIES, "week_num"], how="left",
                        suffixes=("", "_ly"))
    spine = spine.merge(at_anchor, on=SERIES, how="left", suffixes=("", "_lya"))
    for m in MEASURES:
        ly, lya, lvl = spine[f"{m}_ly"], spine[f"{m}_lya"], spine[m]
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = ly / lya
        flat = (spine["weeknum"] == 53) | ly.isna() | lya.isna() | (lya <= 0) | ~ratio.between(0.25, 4.0)
        spine[m] = np.maximum(np.where(flat, lvl, lvl * (0.7 + 0.3 * ratio)), 0.0)
    return spine[[*SERIES, "bu_id", "week_end_date", "yearid", "weeknum", *MEASURES]]


def _with_shares(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.copy()
    rows["album_equivalent"] = rows["product_sales"] + rows["song_sale_equivalent"] + rows["streaming_equivalent"]
    uni = rows[rows["label_name"] == EXCL][["week_end_date", "country_code", "release_age", *VOLUMES[1:]]]
    rows = rows.merge(uni, on=["week_end_date", "country_code", "release_age"], how="left", suffixes=("", "_u"))
    for c in VOLUMES[1:]:
        rows[f"{c}_share"] = pct(rows[c], rows[f"{c}_u"])
    rows["streaming_total"] = np.floor(rows["streaming_total"] + 0.5)
    return rows.rename(columns={"week_end_date": "week_ending_date"})


SHARES = ["album_equivalent_share", "product_sales_share", "song_sale_equivalent_share", "streaming_equivalent_share"]


def test_weekly_forecast_projects_remaining_weeks(built):
    got = built["weekly_forecast"]
    actual = got[~got["forecast"]]
    assert len(actual) == len(built["weekly"])
    want = _with_shares(_projection(built["weekly"], built["weeks"]))
    assert len(want) > 0
    _same(got[got["forecast"]], want, ["week_ending_date", *SERIES], [*VOLUMES, *SHARES], tol=1e-6)


def test_ytd_forecast_adds_cumulative_projection(built):
    got = built["ytd_forecast"]
    ytd = built["ytd"]
    assert len(got[~got["forecast"]]) == len(ytd)
    proj = _projection(built["weekly"], built["weeks"]).sort_values("weeknum")
    anchor = ytd["week_ending_date"].max()
    base = ytd[ytd["week_ending_date"] == anchor][[*SERIES, *MEASURES]]
    cum = proj.copy()
    cum[MEASURES] = proj.groupby(SERIES, dropna=False)[MEASURES].cumsum()
    cum = cum.merge(base, on=SERIES, suffixes=("", "_base"))
    for m in MEASURES:
        cum[m] = np.maximum(cum[m] + cum[f"{m}_base"], 0.0)
    want = _with_shares(cum[[*SERIES, "bu_id", "week_end_date", "yearid", "weeknum", *MEASURES]])
    _same(got[got["forecast"]], want, ["week_ending_date", *SERIES], [*VOLUMES, *SHARES], tol=1e-6,
          whole=("streaming_total",))


def test_forecast_keys_are_unique(built):
    for name in ("weekly_forecast", "ytd_forecast"):
        df = built[name]
        assert not df.duplicated(["week_ending_date", *SERIES]).any(), name
