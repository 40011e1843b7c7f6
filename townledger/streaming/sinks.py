"""Idempotent ``foreachBatch`` sinks that do not duplicate rows when a batch is replayed."""

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from townledger.operators.frames import constant_rows
from townledger.storage.releases import Dataset

# Retain recent releases, since running queries may still be reading them.
_RETAINED_RELEASES = 10


@dataclass(frozen=True)
class SummaryTable:
    """A small persisted table that is overwritten after each micro-batch."""

    dataset: Dataset
    _own_releases: deque = field(default_factory=deque)

    def last_batch(self) -> int:
        """Return the last committed batch ID, or -1 if there is none."""
        release = self.dataset.latest()
        return release.note()["batch"] if release else -1

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Publish ``df`` as the state after ``batch_id`` and delete this run's expired releases."""
        with self.dataset.draft() as release:
            release.write(self.dataset.folder.name, df)
            release.mark(note={"batch": batch_id})
        self._own_releases.append(release.folder)
        if len(self._own_releases) > _RETAINED_RELEASES:
            self._own_releases.popleft().remove()

    def read(self, schema: StructType | str) -> DataFrame:
        """Return the latest published version, or an empty DataFrame before the first batch."""
        release = self.dataset.latest()
        return _read(self.dataset, [release.folder.name] if release else [], schema)


@dataclass(frozen=True)
class BatchLog:
    """An append-only table. Each batch adds a release whose metadata lists all active releases.

    On reaching ``most_releases``, they are compacted into one to avoid accumulating small files.
    """

    dataset: Dataset
    schema: StructType | str
    most_releases: int = 500

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append ``df`` unless the batch is already committed, and return its persisted rows."""
        metadata = self._note()
        if metadata["batch"] != batch_id:
            if len(metadata["releases"]) >= self.most_releases:
                metadata = self._publish(self.read(), metadata["batch"], earlier=[])
            metadata = self._publish(df, batch_id, earlier=metadata["releases"])
        return _read(self.dataset, metadata["releases"][-1:], self.schema)

    def read(self) -> DataFrame:
        """Return the rows from all committed batches."""
        return _read(self.dataset, self._note()["releases"], self.schema)

    def _publish(self, df: DataFrame, batch_id: int, earlier: Sequence[str]) -> dict:
        with self.dataset.draft() as release:
            release.write(self.dataset.folder.name, df)
            metadata = {"batch": batch_id, "releases": [*earlier, release.folder.name]}
            release.mark(note=metadata)
        return metadata

    def _note(self) -> dict:
        release = self.dataset.latest()
        return release.note() if release else {"batch": None, "releases": []}


def _read(
    dataset: Dataset, releases: Sequence[str], schema: StructType | str
) -> DataFrame:
    folder = dataset.folder
    if not releases:
        return constant_rows(folder.spark, [], schema)
    paths = [(folder / release / folder.name).path for release in releases]
    return folder.spark.read.schema(schema).parquet(*paths)
