"""Replace tables atomically using the write-audit-publish pattern.

A dataset is a directory of numbered releases, each containing one or more Parquet tables::

    <dataset>/00000007-3fa9c2d41b07/<table>/part-....parquet
    <dataset>/00000007-3fa9c2d41b07/_SERVED

Readers use the latest release with a commit marker. Creating the marker publishes all of its tables
atomically, even on stores that cannot rename directories. If a job fails or is interrupted before
then, the previous release is still served. Queries running against it are never affected.
"""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from townledger.errors import EmptySourceError, UnknownTableError
from townledger.session import run_concurrently
from townledger.storage.folders import Location

SERVED_MARKER = "_SERVED"
CANDIDATE_MARKER = "_CANDIDATE"


@dataclass(frozen=True)
class Release:
    """A set of tables written and published as a unit."""

    folder: Location

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as ZSTD-compressed Parquet and return the stored table."""
        path = (self.folder / table).path
        df.write.parquet(path, compression="zstd")
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently and return the stored tables by name."""
        return run_concurrently(
            self.folder.spark, lambda name: self.write(name, tables[name]), tables
        )

    def tables(self) -> list[str]:
        """List the table names in this release."""
        return self.folder.names()

    def read(self, table: str) -> DataFrame:
        """Read a table from this release."""
        location = self.folder / table
        if not location.exists():
            raise UnknownTableError(f"no table {table!r} in {self.folder.path}")
        return self.folder.spark.read.parquet(location.path)

    def mark(self, marker: str = SERVED_MARKER, note: Mapping | None = None) -> None:
        """Publish the release by atomically creating ``marker`` with ``note`` as its metadata."""
        (self.folder / marker).create_text(json.dumps(note or {}))

    def note(self, marker: str = SERVED_MARKER) -> dict:
        """Read the release metadata stored in ``marker``."""
        return json.loads((self.folder / marker).read_text())


@dataclass(frozen=True)
class Dataset:
    """The release history of a set of tables. Assumes a single writer."""

    folder: Location

    @contextmanager
    def draft(self) -> Iterator[Release]:
        """Yield a new release to write, audit and ``mark``; on error, delete it unless served."""
        versions = (int(name.partition("-")[0]) for name in self._release_names())
        folder = self.folder.new_folder(f"{max(versions, default=0) + 1:08d}")
        try:
            yield Release(folder)
        except Exception:
            if not (folder / SERVED_MARKER).exists():
                folder.remove()
            raise

    def latest(self, marker: str = SERVED_MARKER) -> Release | None:
        """Return the latest release that has ``marker``, if any."""
        for name in reversed(self._release_names()):
            if (self.folder / name / marker).exists():
                return Release(self.folder / name)
        return None

    def served(self) -> Release:
        """Return the release currently served to readers."""
        release = self.latest()
        if release is None:
            raise UnknownTableError(f"nothing is published in {self.folder.path}")
        return release

    def read(self, table: str | None = None) -> DataFrame:
        """Read a table from the served release. ``table`` defaults to the dataset name."""
        return self.served().read(table or self.folder.name)

    def _release_names(self) -> list[str]:
        return [
            name for name in self.folder.names() if name.partition("-")[0].isdecimal()
        ]


def require_rows(stored: DataFrame, name: str) -> None:
    """Raise if the table is empty. Call this on the stored table, where the check is cheap."""
    if stored.isEmpty():
        raise EmptySourceError(f"{name} has no rows")
