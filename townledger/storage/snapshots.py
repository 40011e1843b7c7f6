"""Last-known-good snapshots that let a build proceed during a source outage."""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from townledger.errors import RejectedRowsError, UnknownTableError
from townledger.functions.dates import timestamp_literal
from townledger.session import run_concurrently
from townledger.storage.folders import Location
from townledger.storage.releases import Dataset, Release, require_rows

log = logging.getLogger(__name__)

# Store the fetch time as a column, because copying files loses their modification times.
SNAPSHOT_TIME_COLUMN = "snapshot_at"

Fetch = Callable[[], Mapping[str, DataFrame]]


@dataclass(frozen=True)
class FetchResult:
    """The persisted tables fetched from one source.

    ``snapshot_as_of`` is None for fresh data, or the original fetch time for a fallback snapshot.
    """

    tables: Mapping[str, DataFrame]
    release: Release
    snapshot_as_of: datetime | None = None


@dataclass(frozen=True)
class SnapshotStore:
    """Stores one snapshot per table group. Only ``fallback_tables`` may be served stale."""

    folder: Location
    fallback_tables: Collection[str]

    def refresh(
        self, tables: Collection[str], fetch: Fetch, fetched_at: datetime
    ) -> FetchResult:
        """Atomically replace the snapshots of ``tables`` with the result of ``fetch``.

        The returned DataFrames read from the new snapshot, so the data is written only once.
        """
        fetched = fetch()
        timestamp = timestamp_literal(fetched_at)
        with self._dataset(tables).draft() as release:
            snapshots = {
                name: fetched[name].withColumn(SNAPSHOT_TIME_COLUMN, timestamp)
                for name in tables
            }
            stored = release.write_all(snapshots)
            for name, df in stored.items():
                require_rows(df, name)
            release.mark()
        return FetchResult(
            {name: df.drop(SNAPSHOT_TIME_COLUMN) for name, df in stored.items()},
            release,
        )

    def refresh_or_fall_back(
        self, tables: Collection[str], fetch: Fetch, fetched_at: datetime
    ) -> FetchResult:
        """Refresh ``tables``. If any fails or is empty, serve them all from the last snapshot.

        Re-raises the original error if no snapshot exists. A ``RejectedRowsError`` from strict
        mode is always re-raised, because it indicates invalid data rather than an outage.
        """
        unlisted = [name for name in tables if name not in self.fallback_tables]
        if unlisted:
            raise UnknownTableError(
                f"not listed for snapshot fallback: {', '.join(unlisted)}"
            )
        try:
            return self.refresh(tables, fetch, fetched_at)
        except RejectedRowsError:
            raise
        except Exception as exc:
            latest_release = self._dataset(tables).latest()
            if latest_release is None:
                raise
            fallback = _read_snapshot(latest_release, tables)
            log.warning(
                "serving %s from the snapshot of %s after %s: %s",
                ", ".join(tables),
                fallback.snapshot_as_of,
                type(exc).__name__,
                exc,
            )
            return fallback

    def serve_all(
        self, sources: Mapping[tuple[str, ...], Fetch], fetched_at: datetime
    ) -> list[FetchResult]:
        """Run ``refresh_or_fall_back`` concurrently for every table group in ``sources``."""

        def refresh_source(tables: tuple[str, ...]) -> FetchResult:
            return self.refresh_or_fall_back(tables, sources[tables], fetched_at)

        return list(
            run_concurrently(self.folder.spark, refresh_source, sources).values()
        )

    def _dataset(self, tables: Collection[str]) -> Dataset:
        return Dataset(self.folder / "-".join(sorted(tables)))


def _read_snapshot(release: Release, tables: Collection[str]) -> FetchResult:
    stored = {name: release.read(name) for name in tables}
    (fetched_at,) = next(iter(stored.values())).select(SNAPSHOT_TIME_COLUMN).first()
    return FetchResult(
        {name: df.drop(SNAPSHOT_TIME_COLUMN) for name, df in stored.items()},
        release,
        fetched_at,
    )
