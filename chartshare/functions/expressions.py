"""Column expressions shared by the builders.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartshare.settings import DEFAULTS

FALLBACK_DATE = dt.date(1900, 1, 1)

# Exact decimal type for summing album equivalents.  One stream can be worth 1/3750 of
# an album or less, so twelve decimals are kept.
# Summing doubles depends on the order of the rows; summing decimals does not,
# so a total that lands on .5 always rounds the same way.
EQUIVALENT_DECIMAL = "decimal(28,12)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(x: str | Column, places: int = 0) -> Column:
    """Round half away from zero with plain double arithmetic.

    ``sign(x) * floor(|x| * 10^p + 0.5) / 10^p`` gives the same bits in Spark and in
    DuckDB, unlike the engines' own ``round`` on doubles; adding ``0.0`` turns a
    negative zero into zero.
    """
    x = col(x).cast("double")
    scale = float(10**places)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale) + F.lit(0.0)


def exact_sum(x: str | Column) -> Column:
    """Sum of an equivalent column as an exact decimal (NULL if every value is NULL)."""
    return F.sum(col(x).cast(EQUIVALENT_DECIMAL))


def safe_percent(num: str | Column, den: str | Column, places: int = 4) -> Column:
    """100 * num / den rounded to four places; 0 when either side is NULL or den is 0."""
    ratio = F.try_divide(col(num).cast("double"), col(den).cast("double"))
    return F.coalesce(round_half_away(ratio * F.lit(100.0), places), F.lit(0.0))


def release_age_bucket(age: str | Column, months: int = DEFAULTS.current_months) -> Column:
    """'Current' for releases younger than 18 months, otherwise (NULL too) 'Catalog'."""
    return F.when(col(age) < months, F.lit("Current")).otherwise(F.lit("Catalog"))


def is_current_flag(released: str | Column, on: str | Column, months: int = DEFAULTS.current_months) -> Column:
    """True when the release date plus 18 months (clamped to month end) is on or after ``on``.

    A NULL release date gives false.
    """
    return F.coalesce(F.add_months(col(released), months) >= col(on), F.lit(False))


def release_date_fallback(*dates: str | Column) -> Column:
    """First known date, otherwise 1900-01-01."""
    return F.coalesce(*[col(d) for d in dates], F.lit(FALLBACK_DATE))


def first_barcode(external_ids: str | Column) -> Column:
    """First entry of the ``ICPN`` array of a JSON id document, as text.

    NULL when the document is NULL, not valid JSON, not an object, has no ``ICPN``
    key or an empty array.
    """
    return F.try_variant_get(F.try_parse_json(col(external_ids)), "$.ICPN[0]", "string")


def primary_artist(artists: str | Column) -> Column:
    """``ARTIST_ID`` of the first object in a JSON artist array, as text."""
    return F.try_variant_get(F.try_parse_json(col(artists)), "$[0].ARTIST_ID", "string")


def clamp_non_negative(x: str | Column) -> Column:
    """NULL and negative values become 0."""
    return F.greatest(F.coalesce(col(x), F.lit(0)), F.lit(0))


def null_safe_changed(left: str, right: str, cols: list[str]) -> Column:
    """True when any of ``cols`` differs between two aliased sides, NULLs equal."""
    return reduce(
        lambda a, b: a | b,
        [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols],
        F.lit(False),
    )


def load_deadline(day: str | Column, days: int) -> Column:
    """Midnight ``days`` after ``day`` as a time-zone-free timestamp, like the load times."""
    return F.date_add(col(day), days).cast("timestamp_ntz")
