"""Fuzz tests that build the full warehouse from sample feeds with random edge-case values.

All of the corruption is synthetic and injected by this module.
"""

import json
import math
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql, land
from townledger.plans import builds_sql
from townledger.plans.catalog import MartCatalog
from townledger.plans.checks import RESULTS_TABLE
from townledger.plans.mart_build import get_mart_dataset, warehouse_mart_build
from townledger.plans.models import MARTS
from townledger.plans.raw_build import RawBuild
from townledger.settings import Settings
from townledger.sources.landing import FEED_SCHEMAS
from townledger.storage.folders import Location
from townledger.storage.releases import CANDIDATE_MARKER

CORRUPTION_RATE = 0.05

EDGE_CASE_LABELS = [
    None,
    "",
    " ",
    "\t",
    " x ",
    "\U0001f332",
    "￮",
    "null",
    "%",
    "\\",
    "Unknown",
]
EDGE_CASE_NUMBERS = [
    "1e3",
    "-2.5",
    ".5",
    "5.",
    " +12 ",
    "12\t",
    "1e400",
    "2147483648",
    "1d",
    "NaN",
]
EDGE_CASE_DATES = [
    "2020-02-29",
    "2021-02-29",
    "2020-1-1",
    "2020-01-01T",
    "0000-01-01",
    "20200229",
]
EDGE_CASE_STRINGS = EDGE_CASE_LABELS + EDGE_CASE_NUMBERS + EDGE_CASE_DATES
EDGE_CASE_VALUES_BY_TYPE = {
    "string": EDGE_CASE_STRINGS,
    "int64": [None, 0, -1, 2**63 - 1, -(2**63), 1_792_593_000_999, 1_792_593_001_000],
    "int32": [None, 0, -1, 100, 101, 2**31 - 1],
    "double": [None, math.nan, 0.0, -122.0, 46.0],
}
# Row identifiers and ingestion metadata. Publishers don't control these, so they stay intact.
ENVELOPE_COLUMNS = {
    *(
        "feature_id",
        "objectid",
        "page_id",
        "row_seq",
        "response_id",
        "file_id",
        "layer",
        "feed",
    ),
    *(
        "report",
        "publisher",
        "file_name",
        "site_no",
        "station",
        "site_num",
        "parameter_name",
    ),
}
FEEDS_ALLOWING_DUPLICATES = {
    "crime_reports",
    "building_permits",
    "graffiti_reports",
    "pothole_reports",
}


def corrupt_json(value, chance: random.Random):
    if isinstance(value, dict):
        return {
            key: child if key in ("rings", "fields") else corrupt_json(child, chance)
            for key, child in value.items()
        }
    if isinstance(value, list):
        return [corrupt_json(child, chance) for child in value]
    return (
        chance.choice([*EDGE_CASE_STRINGS, 0, -7])
        if chance.random() < CORRUPTION_RATE
        else value
    )


def damaged_payload(payload: str | None, chance: random.Random) -> str | None:
    try:
        return json.dumps(
            corrupt_json(json.loads(payload or ""), chance), ensure_ascii=False
        )
    except json.JSONDecodeError:
        return payload


def damaged_csv(content: str | None, chance: random.Random) -> str | None:
    lines = (content or "").split("\n")
    for line_no, line in enumerate(lines[2:], start=2):
        fields = line.split(",")
        if (
            len(fields) > 1
            and '"' not in line
            and chance.random() < 4 * CORRUPTION_RATE
        ):
            fields[chance.randrange(len(fields))] = (
                chance.choice(EDGE_CASE_STRINGS) or '"a, ""b"""'
            )
            lines[line_no] = ",".join(fields)
    return content and "\n".join(lines)


def corrupt_rows(path: Path, chance: random.Random) -> list[dict]:
    table = pq.read_table(path)
    rows = table.to_pylist()
    for column in table.schema:
        edge_cases = (
            None
            if column.name in ENVELOPE_COLUMNS
            else EDGE_CASE_VALUES_BY_TYPE.get(str(column.type))
        )
        corrupt_fn = {"payload": damaged_payload, "content": damaged_csv}.get(
            column.name
        )
        for row in rows:
            if corrupt_fn:
                row[column.name] = corrupt_fn(row[column.name], chance)
            elif edge_cases and chance.random() < CORRUPTION_RATE:
                row[column.name] = chance.choice(edge_cases)
    if path.stem in FEEDS_ALLOWING_DUPLICATES:
        rows += [chance.choice(rows)] * (len(rows) // 2)
    return chance.sample(rows, len(rows))


@pytest.fixture(scope="module")
def feeds(small_landing, tmp_path_factory) -> str:
    landing_dir = tmp_path_factory.mktemp("damaged")
    rng = random.Random(6)
    for feed in FEED_SCHEMAS:
        land(
            landing_dir,
            feed,
            corrupt_rows(Path(small_landing) / f"{feed}.parquet", rng),
        )
    return str(landing_dir)


@pytest.fixture(scope="module")
def built(spark, feeds, tmp_path_factory) -> Location:
    output_dir = str(tmp_path_factory.mktemp("built"))
    warehouse_mart_build(spark, feeds, Settings(output_dir=output_dir))
    return Location(spark, output_dir)


@pytest.fixture(scope="module")
def candidate(built) -> MartCatalog:
    return MartCatalog(get_mart_dataset(built).latest(CANDIDATE_MARKER))


def test_raw_provenance_matches_reference_sql(built, feeds):
    assert_matches_sql(
        RawBuild.served(built).provenance, builds_sql.RAW_PROVENANCE, feeds
    )


def test_quality_check_results_match_reference_sql(candidate, feeds):
    assert_matches_sql(
        candidate.release.read(RESULTS_TABLE), builds_sql.CHECK_RESULTS, feeds
    )


@pytest.mark.parametrize("mart", MARTS)
def test_mart_matches_reference_sql(candidate, feeds, mart):
    assert_matches_sql(candidate[mart], builds_sql.MART_QUERIES[mart], feeds)
