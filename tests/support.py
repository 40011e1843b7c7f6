"""Helpers for building small feeds and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from townledger.sources.landing import FEED_SCHEMAS
from townledger.storage.releases import Release

DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing ``except Exception`` cleanup handlers."""


@contextmanager
def stopped_at_publication(
    number: int, *, after: bool = False, error: type = SimulatedCrash
):
    """Raise just before, or just after, the ``number``-th release is published."""
    original_mark, calls = Release.mark, []

    def patched_mark(release, *args, **kwargs):
        calls.append(release)
        if len(calls) != number or after:
            original_mark(release, *args, **kwargs)
        if len(calls) == number:
            raise error("stopped by the test")

    with patch.object(Release, "mark", patched_mark):
        yield


def land(
    landing_dir: Path, feed: str, rows: Iterable[Mapping], part: str | None = None
) -> str:
    """Write rows as a Parquet feed, or as one of its part files. Omitted columns are null."""
    target = landing_dir / f"{feed}.parquet"
    if part:
        target = target / f"{part}.parquet"
    target.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(FEED_SCHEMAS[feed]))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), target)
    return str(landing_dir)


def land_pages(
    landing_dir: Path, layer: str, *pages: Sequence[Mapping] | str | None
) -> str:
    """Write a layer's pages, each given as a list of features or a raw payload."""
    payloads = [
        json.dumps({"features": page}) if isinstance(page, list) else page
        for page in pages
    ]
    rows = [
        {"page_id": page_id, "layer": layer, "payload": payload}
        for page_id, payload in enumerate(payloads, start=1)
    ]
    return land(landing_dir, "layer_pages", rows)


def connect_duckdb(landing_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each feed in ``landing_dir``."""
    connection = duckdb.connect()
    for feed in FEED_SCHEMAS:
        path = Path(landing_dir) / f"{feed}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {feed} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, landing_dir: str) -> None:
    """Assert that ``df`` matches the schema and rows of a DuckDB query over the same feeds."""
    with connect_duckdb(landing_dir) as connection:
        expected = connection.sql(sql)
        columns = [
            (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
        ]
        assert columns == list(zip(expected.columns, map(str, expected.types)))
        assert_rows(df, expected.fetchall())


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order, within float tolerance."""
    actual_rows = sorted(map(tuple, df.collect()), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {actual_rows[:5]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def column(df: DataFrame, name: str) -> list:
    """Return the values of a column in collection order."""
    return [row[0] for row in df.select(name).collect()]


def find_reference_components(nodes: Iterable, edges: Iterable[Sequence]) -> dict:
    """Map each node to the members of its connected component using breadth-first search."""
    adjacency = {node: set() for node in nodes}
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    components = {}
    for start in adjacency:
        if start not in components:
            members, frontier = set(), {start}
            while frontier:
                members |= frontier
                frontier = {
                    neighbor for node in frontier for neighbor in adjacency[node]
                } - members
            components.update(dict.fromkeys(members, frozenset(members)))
    return components


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected
