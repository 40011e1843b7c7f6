"""Read-only catalog for listing, describing and paginating published marts."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.errors import UnknownTableError
from townledger.functions.text import lookup
from townledger.operators.frames import constant_rows, row_counts, union_all
from townledger.plans.models import Models
from townledger.run import Run
from townledger.session import run_concurrently
from townledger.settings import DEFAULTS, Settings
from townledger.storage.folders import Location
from townledger.storage.marts import MART_PREFIX, get_file_row_counts
from townledger.storage.releases import SERVED_MARKER, Dataset, Release

DEFAULT_LIMIT = 100
MAX_LIMIT = 10_000


@dataclass(frozen=True)
class Mart:
    """A materialized mart. Releases are immutable, so the stored row order is stable."""

    folder: Location
    rows: DataFrame

    @cached_property
    def _file_sizes(self) -> list[tuple[str, int]]:
        return get_file_row_counts(self.folder, self.rows)

    @property
    def total(self) -> int:
        """The total row count."""
        return sum(row_count for _, row_count in self._file_sizes)

    def page(self, limit: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
        """Return up to ``limit`` rows after skipping ``offset``, prepending a 1-based ``row_no``.

        Only files that overlap the page are read, so the cost does not grow with the offset.
        SQL's ``OFFSET`` would instead send all skipped rows through a single task.
        """
        if not 1 <= limit <= MAX_LIMIT:
            raise ValueError(f"limit must be from 1 to {MAX_LIMIT}, not {limit}")
        if offset < 0:
            raise ValueError(f"offset must not be negative, not {offset}")
        file_offsets, start = {}, 0
        for name, row_count in self._file_sizes:
            if offset < start + row_count and start < offset + limit:
                file_offsets[name] = start
            start += row_count
        if not file_offsets:
            return self.rows.select(
                F.lit(0).cast("bigint").alias("row_no"), "*"
            ).filter("false")
        file_name = F.col("_metadata.file_name")
        row_no = lookup(file_name, file_offsets) + F.col("_metadata.row_index") + 1
        return (
            self.rows.filter(file_name.isin(*file_offsets))
            .select(row_no.alias("row_no"), "*")
            .filter(F.col("row_no").between(offset + 1, offset + limit))
        )


@dataclass(frozen=True)
class MartCatalog:
    """A catalog that exposes only the ``mart_``-prefixed tables of a release.

    A mart missing from ``release`` is read from the first ``older`` release that contains it.
    """

    release: Release
    older: tuple[Release, ...] = ()

    @classmethod
    def served(cls, warehouse: Location) -> "MartCatalog":
        """Return a catalog of each mart's latest published version, from a build or its own job."""
        names = [
            "marts",
            *(name for name in warehouse.names() if name.startswith(MART_PREFIX)),
        ]
        releases = [
            release for name in names if (release := Dataset(warehouse / name).latest())
        ]
        if not releases:
            raise UnknownTableError(f"no marts in {warehouse.path} have been released")
        releases.sort(key=lambda release: -(release.folder / SERVED_MARKER).modified())
        return cls(releases[0], tuple(releases[1:]))

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the marts."""
        return self.release.folder.spark

    @cached_property
    def _homes(self) -> dict[str, Release]:
        oldest_first = reversed((self.release, *self.older))
        return {name: release for release in oldest_first for name in release.tables()}

    @cached_property
    def names(self) -> list[str]:
        """The sorted mart table names, including the prefix."""
        return sorted(name for name in self._homes if name.startswith(MART_PREFIX))

    def open(self, name: str) -> Mart:
        """Open a published mart by its full table name, or raise ``UnknownTableError``."""
        if name not in self.names:
            raise UnknownTableError(f"{name!r} is not a published mart")
        return Mart(self._homes[name].folder / name, self._homes[name].read(name))

    def __getitem__(self, model: str) -> DataFrame:
        return self.open(MART_PREFIX + model).rows

    def describe(self, *names: str) -> DataFrame:
        """Return one row per column of each named mart (default: all), with its ``row_count``."""
        marts = run_concurrently(
            self.spark, lambda name: self.open(name).rows, names or self.names
        )
        columns = constant_rows(
            self.spark,
            [
                (name, ordinal, column.name, column.dataType.simpleString())
                for name, df in marts.items()
                for ordinal, column in enumerate(df.schema, start=1)
            ],
            "mart string, ordinal int, column_name string, data_type string",
        )
        if not marts:
            return columns.withColumn("row_count", F.lit(0).cast("bigint"))
        return columns.join(row_counts(marts, "mart"), "mart")


def mart_page_read(
    spark: SparkSession,
    landing: str,
    settings: Settings = DEFAULTS,
    pages: Iterable[tuple[int, int]] | None = None,
) -> DataFrame:
    """Publish ``inspections_latest``, newest first, and read it back in (offset, limit) ``pages``.

    The defaults cover three typical client requests: the first page, a bulk page after it, and
    the empty page that signals the end of pagination.
    """
    run = Run(spark, landing, settings)
    run.mart("inspections_latest", Models.landed(run)["inspections_latest"])
    name = MART_PREFIX + "inspections_latest"
    mart = MartCatalog(Dataset(run.warehouse / name).served()).open(name)
    pages = pages or [
        (0, DEFAULT_LIMIT),
        (DEFAULT_LIMIT, MAX_LIMIT),
        (mart.total, DEFAULT_LIMIT),
    ]
    return union_all(
        mart.page(limit, offset).select(
            "row_no",
            F.lit(offset).cast("bigint").alias("page_offset"),
            F.lit(mart.total).cast("bigint").alias("total"),
            "permit_id",
            "establishment_name",
            "inspection_date",
            "sanitation_score",
        )
        for offset, limit in pages
    )
