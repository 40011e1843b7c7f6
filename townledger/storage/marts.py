"""Write sorted marts with a manifest of per-file row counts to support pagination."""

import json
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townledger.storage.folders import Location
from townledger.storage.releases import Release

MART_PREFIX = "mart_"

# Leading sort keys for ranking marts; a "-" prefix means descending. All remaining columns follow
# in ascending order, so other marts are sorted by their leading columns, which define their grain.
SORT_ORDERS = {
    "air_by_site": ("-avg_aqi",),
    "bike_by_facility": ("-miles",),
    "crime_by_type": ("-offense_count",),
    "graffiti_resolution": ("-request_count",),
    "inspections_latest": ("-inspection_date", "establishment_name", "permit_id"),
    "inspections_score_bands": ("band_order",),
    "parks_load": ("-acres",),
    "permits_by_work_class": ("-permit_count",),
    "transit_route_frequency": ("feed", "-weekday_trips"),
    "trees_by_species": ("-tree_count",),
    "weather_wettest_days": ("station", "-precip_in"),
}

_MANIFEST_FILE = "_FILES"
# Spark part file names contain the task's partition number, then a per-task file counter.
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*[-.]c(\d+)\.")


def write_mart(release: Release, name: str, df: DataFrame) -> DataFrame:
    """Write a mart under its full ``name``, sorted with nulls last, and return the stored table."""
    sort_keys = {
        key.lstrip("-"): key
        for key in SORT_ORDERS.get(name.removeprefix(MART_PREFIX), ())
    }
    sort_order = [
        F.desc_nulls_last(key[1:]) if key.startswith("-") else F.asc_nulls_last(key)
        for key in (
            *sort_keys.values(),
            *(column for column in df.columns if column not in sort_keys),
        )
    ]
    stored_df = release.write(name, df.orderBy(sort_order))
    folder = release.folder / name
    (folder / _MANIFEST_FILE).create_text(
        json.dumps(get_file_row_counts(folder, stored_df))
    )
    return stored_df


def get_file_row_counts(folder: Location, df: DataFrame) -> list[tuple[str, int]]:
    """Return each file's name and row count in write order, using the manifest if it exists."""
    if (folder / _MANIFEST_FILE).exists():
        return json.loads((folder / _MANIFEST_FILE).read_text())
    if len(names := folder.names()) == 1:
        return [(names[0], sum((folder / names[0]).row_groups()))]
    counts = df.groupBy("_metadata.file_name").count().collect()
    return sorted(
        counts, key=lambda row: [*map(int, _PART_FILE_PATTERN.match(row[0]).groups())]
    )
