"""Job execution context: input feeds, settings and the target warehouse."""

import logging
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from townledger.operators.quality import Check, require_passing
from townledger.session import run_concurrently
from townledger.settings import Settings
from townledger.sources.landing import read_feed
from townledger.storage.folders import Location
from townledger.storage.marts import MART_PREFIX, write_mart
from townledger.storage.releases import Dataset, require_rows
from townledger.storage.scratch import get_scratch_location

log = logging.getLogger(__name__)


class Run:
    """Context for a single job run over the feeds in the ``landing`` directory."""

    def __init__(self, spark: SparkSession, landing: str, settings: Settings):
        self.spark = spark
        self.landing = Location(spark, str(landing))
        self.settings = settings
        self._feeds: dict[str, DataFrame] = {}
        self._new_state: Location | None = None
        self._naming_state = Lock()

    @cached_property
    def warehouse(self) -> Location:
        """The directory that holds the published datasets."""
        if self.settings.output_dir:
            return Location(self.spark, str(self.settings.output_dir))
        return get_scratch_location(self.spark) / "warehouse"

    @property
    def state(self) -> Location:
        """The warehouse for stateful jobs: ``output_dir`` if set, else a new directory per run."""
        if self.settings.output_dir:
            return self.warehouse
        # Lock so that concurrent threads all get the same directory.
        with self._naming_state:
            self._new_state = self._new_state or self.warehouse.new_folder("run")
        return self._new_state

    def feed(self, name: str) -> DataFrame:
        """Read a landed feed, listing its files once so all tables in a run see the same input."""
        if name not in self._feeds:
            self._feeds.setdefault(name, read_feed(self.landing, name))
        return self._feeds[name]

    def load(
        self, name: str, df: DataFrame, **quarantine_tables: DataFrame
    ) -> DataFrame:
        """Replace a loaded table and return the stored DataFrame. Fails if ``df`` is empty."""
        return self.publish(
            name, df, partial(require_rows, name=name), **quarantine_tables
        )

    def mart(
        self,
        name: str,
        df: DataFrame,
        checks: Sequence[Check] = (),
        **quarantine_tables: DataFrame,
    ) -> DataFrame:
        """Replace ``mart_<name>`` if ``df`` passes ``checks``, and return the stored DataFrame."""
        audit = partial(require_passing, model=name, checks=checks) if checks else None
        return self.publish(MART_PREFIX + name, df, audit, **quarantine_tables)

    def publish(
        self,
        name: str,
        df: DataFrame,
        audit: Callable[[DataFrame], None] | None = None,
        **quarantine_tables: DataFrame,
    ) -> DataFrame:
        """Write, audit and publish a table, and return the stored DataFrame.

        ``audit`` runs on the stored rows and can raise to prevent publishing.
        ``quarantine_tables`` holds rejected rows and reports of invalid input. These tables are
        written to the same release, and a warning is logged for each non-empty one.
        """
        tables = {name: df, **quarantine_tables}
        with Dataset(self.warehouse / name).draft() as release:

            def write_table(table: str) -> DataFrame:
                if table.startswith(MART_PREFIX):
                    return write_mart(release, table, tables[table])
                stored_df = release.write(table, tables[table])
                if table in quarantine_tables:
                    warn_if_quarantined(stored_df, release.folder / table)
                return stored_df

            stored_df = run_concurrently(self.spark, write_table, tables)[name]
            if audit:
                audit(stored_df)
            release.mark()
        return stored_df


def warn_if_quarantined(quarantined_df: DataFrame, location: Location) -> None:
    """Log a warning with the count and location of quarantined rows, if there are any."""
    if count := quarantined_df.count():
        log.warning("%d rows were set aside in %s", count, location.path)
