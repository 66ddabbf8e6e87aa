"""Reference SQL for DuckDB, one file per query in ``chartshare/sql``.

Each file states what a job returns with the standard run date, over the source
tables registered as views under their own names.  Tests run the job on Spark and
the SQL on DuckDB and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Queries over weekly shares per unit read them as a CTE: the SQL of ``weekly_share``, in
# which one row per unit stays instead of one per label name.
READS_UNIT_SHARE = ("label_rank_weekly", "label_share_change")

# Queries over the ownership maps and the label hierarchy read them as CTEs.
READS_OWNERSHIP = ("co_owner_volumes", "stream_distributor_weeks")
OWNERSHIP = ("label_hierarchy", "product_ownership", "recording_ownership")


def _over(parts: dict[str, str], query: str) -> str:
    """``query`` with other queries' SQL as named tables."""
    tables = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in parts.items())
    return f"WITH {tables}\nSELECT * FROM (\n{query}\n)"


def reference_sql() -> dict[str, str]:
    sql = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    per_unit = (
        sql["weekly_share"]
        .replace("release_age, label_name\n", "release_age, bu_id\n")
        .replace("ORDER BY bu_id NULLS LAST", "ORDER BY label_name NULLS LAST")
    )
    for name in READS_UNIT_SHARE:
        sql[name] = f"WITH weekly_unit_share AS (\n{per_unit}\n)\n{sql[name]}"
    for name in READS_OWNERSHIP:
        sql[name] = _over({part: sql[part] for part in OWNERSHIP}, sql[name])
    # Of a unit's names the smallest counts; of the two universe rows, the one without Under Review.
    per_genre = sql["weekly_genre_share"].replace(
        "ORDER BY label_name DESC NULLS LAST", "ORDER BY label_name = 'Total Universe', label_name NULLS LAST"
    )
    sql["ytd_genre_share"] = _over({"weekly_unit_genre_share": per_genre}, sql["ytd_genre_share"])
    return sql
