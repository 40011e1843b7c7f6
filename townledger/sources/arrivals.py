"""Detect new downloads and append their rows to a landing feed exactly once.

Each load of a feed is a release in ``<landing>/_ledger/<feed>``. The release records the ingested
files and stages their rows. The staged files are moved into the feed only after the release is
published. A load interrupted before publishing has no effect; if it is interrupted afterwards, the
next load completes the pending moves.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townledger.errors import WarehouseError
from townledger.operators.frames import constant_rows
from townledger.sources.landing import PARTITION_COLUMNS, feed_location
from townledger.storage.folders import Location, input_files
from townledger.storage.releases import Dataset, Release
from townledger.storage.scratch import materialize

# A file that matches a ledger entry on these columns is treated as already ingested.
_FILE_KEY_COLUMNS = ["uri", "length", "modified"]
_LEDGER_SCHEMA = (
    "uri string, length bigint, modified bigint, path string, file_no bigint"
)
# monotonically_increasing_id() uses this many low bits for the row index, below the partition ID.
ROW_BITS = 33
# Spark's default open cost adds 4 MB per file. Each task would read only a few pages and write a
# tiny Parquet file, which the load has to move and every reader has to open.
SMALL_FILE_OPTIONS = {"spark.sql.files.openCostInBytes": "16k"}


@dataclass(frozen=True)
class Arrival:
    """The files in a download directory that have not been ingested yet.

    Attributes:
        files: One materialized row per new file, with ``file_no`` assigned in path order.
        count: The number of new files.
        whole: Whether every file in the directory is new.
        scan: All non-empty files in the directory at listing time.
    """

    folder: Location
    files: DataFrame
    count: int
    whole: bool
    scan: DataFrame

    @classmethod
    def of(
        cls, folder: Location, ledger_df: DataFrame | None = None, last_file_no: int = 0
    ) -> "Arrival":
        """List the files not in ``ledger_df`` and number them from ``last_file_no + 1``."""
        scan_df = _scan_files(folder)
        all_files_df = materialize(_list_files(scan_df))
        new_files_df = (
            all_files_df
            if ledger_df is None
            else all_files_df.join(ledger_df, _FILE_KEY_COLUMNS, "anti")
        )
        row_id = F.monotonically_increasing_id()
        indexed_df = materialize(
            new_files_df.orderBy("path").withColumn("place", row_id)
        ).selectExpr(
            "*", f"place >> {ROW_BITS} AS range", f"place % {1 << ROW_BITS} AS within"
        )
        # This collects only one row per range partition of the sorted paths.
        partition_sizes = dict(sorted(indexed_df.groupBy("range").count().collect()))
        offsets = zip(
            partition_sizes,
            accumulate(partition_sizes.values(), initial=last_file_no + 1),
            strict=False,
        )
        numbered_df = indexed_df.join(
            constant_rows(folder.spark, offsets, "range bigint, start bigint"), "range"
        ).selectExpr(*_FILE_KEY_COLUMNS, "path", "start + within AS file_no")
        count = sum(partition_sizes.values())
        all_new = ledger_df is None or count == all_files_df.count()
        return cls(folder, materialize(numbered_df), count, all_new, scan_df)

    def contents(self, include_file_no: bool = True, suffix: str = "") -> DataFrame:
        """Return each new file's ``path``, binary ``content`` and, if requested, ``file_no``."""
        empty_files_df = (
            self.named(suffix).filter("length = 0").select("uri", "path", F.lit(b""))
        )
        scan_df = (
            _scan_files(self.folder, case_insensitive_glob(suffix))
            if suffix
            else self.scan
        )
        files_df = scan_df.select("uri", "path", "content").union(empty_files_df)
        return (
            files_df.drop("uri")
            if self.whole and not include_file_no
            else self.with_file_no(files_df)
        )

    def named(self, suffix: str) -> DataFrame:
        """Filter ``files`` to those whose lowercased path ends with ``suffix``."""
        return self.files.filter(F.lower("path").endswith(suffix))

    def with_file_no(self, df: DataFrame) -> DataFrame:
        """Keep only rows from new files and replace their ``uri`` with ``file_no``."""
        return df.join(self.files.select("uri", "file_no"), "uri").drop("uri")


@dataclass(frozen=True)
class FeedLedger:
    """The ingestion log for one feed. Assumes a single writer."""

    landing: Location
    feed: str

    @property
    def _dataset(self) -> Dataset:
        return Dataset(self.landing / "_ledger" / self.feed)

    def files(self) -> DataFrame:
        """Return one row per ingested file, including its ``path`` and ``file_no``."""
        if (latest := self._dataset.latest()) is None:
            return constant_rows(self.landing.spark, [], _LEDGER_SCHEMA)
        paths = [
            (self._dataset.folder / name / "files").path
            for name in latest.note()["landings"]
        ]
        return self.landing.spark.read.schema(_LEDGER_SCHEMA).parquet(*paths)

    def land(
        self,
        download_dir: Location,
        read_files: Callable[[Arrival], DataFrame],
        get_last_file_no: Callable[[], int],
    ) -> int:
        """Append new downloads to the feed using ``read_files`` and return the file count.

        Args:
            get_last_file_no: Returns the highest file number used by the IDs of a feed that was
                loaded without this ledger.
        """
        target = feed_location(self.landing, self.feed)
        latest = self._dataset.latest()
        if target.exists() and target.is_file():
            raise WarehouseError(
                f"{target.path} is one file; land a growing feed as a folder"
            )
        if latest:
            self._move_rows(latest)
            metadata = latest.note()
        else:
            metadata = {
                "landings": [],
                "last_no": get_last_file_no() if target.exists() else 0,
            }
        arrival = Arrival.of(
            download_dir, self.files() if latest else None, metadata["last_no"]
        )
        if arrival.count:
            with self._dataset.draft() as release:
                writer = read_files(arrival).write.partitionBy(
                    PARTITION_COLUMNS.get(self.feed, [])
                )
                writer.parquet((release.folder / "rows").path)
                release.write("files", arrival.files)
                release_names = [*metadata["landings"], release.folder.name]
                last_file_no = metadata["last_no"] + arrival.count
                release.mark(note={"landings": release_names, "last_no": last_file_no})
            self._move_rows(release)
        return arrival.count

    def _move_rows(self, release: Release) -> None:
        staging_dir = release.folder / "rows"
        target = feed_location(self.landing, self.feed)
        names = staging_dir.names()
        if self.feed in PARTITION_COLUMNS:
            names = [
                f"{partition}/{name}"
                for partition in names
                for name in (staging_dir / partition).names()
            ]
        for name in names:
            (staging_dir / name).move_to(target / name)


def case_insensitive_glob(suffix: str) -> str:
    """Build a case-insensitive glob pattern from a lowercase file suffix."""
    return "*" + "".join(f"[{char}{char.upper()}]" for char in suffix)


def _scan_files(folder: Location, pattern: str = "*") -> DataFrame:
    reader = folder.spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)
    return reader.load(folder.path, "binaryFile").withColumn(
        "uri", F.col("_metadata.file_path")
    )


def _list_files(scan_df: DataFrame) -> DataFrame:
    """Return one row per file. Scans skip empty files, so those come from Spark's file index."""
    non_empty_df = scan_df.selectExpr(
        "uri", "length", "unix_millis(modificationTime) AS modified", "path"
    )
    uris = [(uri.replace(":///", ":/", 1),) for uri in input_files(scan_df)]
    placeholders_df = constant_rows(
        scan_df.sparkSession, uris, "uri string"
    ).selectExpr(
        "uri",
        "0L AS length",
        "0L AS modified",
        "url_decode(replace(uri, '+', '%2B')) AS path",
    )
    return non_empty_df.unionByName(
        placeholders_df.join(non_empty_df.select("path"), "path", "anti")
    )
