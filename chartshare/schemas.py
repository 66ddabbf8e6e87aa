"""Schemas and merge keys of the ten published tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _fields(spec: str) -> list[StructField]:
    types = {"string": StringType(), "date": DateType(), "int": IntegerType(), "bigint": LongType(),
             "double": DoubleType(), "boolean": BooleanType()}
    out = []
    for part in spec.split(","):
        name, kind = part.split()
        out.append(StructField(name, types[kind], True))
    return out


PATH = ("level_1_distributor string, level_1_distributor_bu_id string, level_2_distributor string, "
        "level_2_distributor_bu_id string, level_3_distributor string, level_3_distributor_bu_id string")
VOLUMES = ("streaming_total bigint, album_equivalent double, product_sales double, "
           "song_sale_equivalent double, streaming_equivalent double")
SHARES = ("album_equivalent_share double, product_sales_share double, song_sale_equivalent_share double, "
          "streaming_equivalent_share double")
SHARE_HEAD = ("week_ending_date date, year int, week_num int, country_code string, release_age string, "
              "bu_id string, label_name string")

TABLE_SPECS = {
    "label_hierarchy": f"bu_id string, label_name string, {PATH}, start_date date, end_date date",
    "product_ownership": (f"mp_id bigint, icpn string, country_code string, owner_bu_id string, {PATH}, "
                          "release_date date, is_current boolean, percent_owned double"),
    "recording_ownership": (f"mr_id bigint, isrc string, country_code string, owner_bu_id string, {PATH}, "
                            "release_date date, is_current boolean, percent_owned double"),
    "weekly_share": f"{SHARE_HEAD}, {VOLUMES}, {SHARES}",
    "ytd_share": f"{SHARE_HEAD}, {VOLUMES}, {SHARES}",
    "ytd_forecast": f"{SHARE_HEAD}, {VOLUMES}, {SHARES}, forecast boolean",
    "weekly_forecast": f"{SHARE_HEAD}, {VOLUMES}, {SHARES}, forecast boolean",
    "weekly_albums": (
        "mrelg_id bigint, primary_artist_id string, title string, display_artist string, release_date date, "
        f"country_code string, week_ending_date date, is_current boolean, {VOLUMES}, {PATH}"
    ),
    "weekly_artists": (f"artist_id bigint, artist_name string, country_code string, week_ending_date date, "
                       f"is_current boolean, {VOLUMES}, {PATH}"),
    "weekly_genre_share": (
        "week_ending_date date, year int, week_num int, genre_id string, genre_name string, genre_level int, "
        f"country_code string, release_age string, bu_id string, label_name string, {VOLUMES}, {SHARES}"
    ),
}

SCHEMAS: dict[str, StructType] = {name: StructType(_fields(spec)) for name, spec in TABLE_SPECS.items()}

SERIES_KEY = ("week_ending_date", "country_code", "release_age", "label_name")
KEYS: dict[str, tuple[str, ...]] = {
    "label_hierarchy": ("bu_id",),
    "product_ownership": ("mp_id", "icpn", "country_code", "owner_bu_id"),
    "recording_ownership": ("mr_id", "isrc", "country_code", "owner_bu_id"),
    "weekly_share": (*SERIES_KEY, "year", "week_num"),
    "ytd_share": (*SERIES_KEY, "year", "week_num"),
    "ytd_forecast": SERIES_KEY,
    "weekly_forecast": SERIES_KEY,
    "weekly_albums": ("mrelg_id", "country_code", "week_ending_date", "is_current"),
    "weekly_artists": ("artist_id", "country_code", "week_ending_date", "is_current",
                       "level_1_distributor_bu_id", "level_2_distributor_bu_id", "level_3_distributor_bu_id"),
    "weekly_genre_share": ("week_ending_date", "release_age", "bu_id", "genre_id", "country_code"),
}

# The order in which a full refresh builds the tables: each one reads only tables
# earlier in the list.
REFRESH_ORDER = tuple(TABLE_SPECS)


def conform(df, schema: StructType):
    """Select and cast ``df`` to ``schema`` (columns by name)."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
