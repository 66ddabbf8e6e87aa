"""Approximate distinct counts and quantiles stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from chartshare import jobs
from tests.compare import duckdb_frame

DATA_SETS = ("sf0.01", "odd")


def _root(data_dir: str, data_set: str) -> str:
    root = os.path.join(data_dir, data_set)
    if not os.path.isdir(root):
        pytest.skip(f"no {data_set} tables below {data_dir}")
    return root


def _key(df: pd.DataFrame, cols):
    return df[cols].astype(str).agg("|".join, axis=1)


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_distinct_items_within_five_percent(spark, data_dir, data_set):
    root = _root(data_dir, data_set)
    exact = duckdb_frame(root, """
        SELECT d.country_code, c.week_end_date,
               COUNT(DISTINCT (d.item_type, d.item_id)) AS exact_items, COUNT(*) AS exact_rows
        FROM daily_fact d JOIN chart_calendar c ON c.datename = d.report_date
        GROUP BY ALL
    """)
    got = jobs.approx_distinct_items_weekly(spark, root).toPandas()
    assert len(got) == len(exact)
    keys = ["country_code", "week_end_date"]
    got["k"], exact["k"] = _key(got, keys), _key(exact, keys)
    m = got.merge(exact[["k", "exact_items", "exact_rows"]], on="k", how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert (m["rows"] == m["exact_rows"]).all()
    rel = (m["items"] - m["exact_items"]).abs() / m["exact_items"]
    assert rel.max() <= 0.05, m.loc[rel.idxmax()]


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_stream_quantiles_within_one_percent_of_rank(spark, data_dir, data_set):
    root = _root(data_dir, data_set)
    values = duckdb_frame(root, "SELECT country_code, quantity FROM daily_fact WHERE metric_category = 'Streams'")
    got = jobs.approx_stream_quantiles(spark, root).toPandas()
    assert got["country_code"].isna().sum() == int(values["country_code"].isna().any())
    for _, row in got.iterrows():
        if pd.isna(row["country_code"]):
            group = values[values["country_code"].isna()]["quantity"]
        else:
            group = values[values["country_code"] == row["country_code"]]["quantity"]
        n = len(group)
        assert row["n"] == n
        for q, v in ((0.5, row["p50"]), (0.99, row["p99"])):
            below, at_most = (group < v).sum(), (group <= v).sum()
            # Some rank in [below, at_most] must lie within 1 % of n of q * n.
            lo, hi = q * n - 0.01 * n, q * n + 0.01 * n
            assert at_most >= lo and below <= hi, (row["country_code"], q, v, below, at_most, n)
