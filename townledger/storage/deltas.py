"""A merge-on-read table for batches with widely scattered keys. Write cost scales with the batch."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from townledger.operators.frames import constant_rows
from townledger.storage.folders import OwnFolder
from townledger.storage.releases import Dataset


@dataclass(frozen=True)
class DeltaTable:
    """A table stored as a base plus per-batch deltas, which are merged on read.

    Each batch is one release, whose metadata lists the table's parts and all committed batches, so
    an interrupted write leaves the previous version readable. Once the deltas exceed the base in
    size, the next batch compacts everything into a new base. Compaction costs at most twice as
    much as writing those deltas, regardless of the length of the history.

    Attributes:
        resolve: Reduces rows to one per key. It must be associative: reducing adjacent parts first
            must not change the result.
        most_deltas: The number of small deltas that triggers compacting them into one, without
            rewriting the base.
    """

    dataset: Dataset
    schema: StructType | str
    resolve: Callable[[DataFrame], DataFrame]
    most_deltas: int = 100
    _own_releases: dict[str, OwnFolder] = field(default_factory=dict, init=False)

    def read(self) -> DataFrame:
        """Read the latest published version, or an empty table if there is none."""
        parts = self._note()["parts"]
        return self.resolve(self._read(parts)) if len(parts) > 1 else self._read(parts)

    def batches(self) -> set[str]:
        """Return the IDs of all merged batches."""
        return set(self._note()["batches"])

    def merge(self, batch_df: DataFrame, batch_id: str) -> None:
        """Merge a batch idempotently, skipping it if ``batch_id`` is already committed."""
        metadata = self._note()
        if batch_id in metadata["batches"]:
            return
        part_sizes = metadata["parts"]
        parts_to_compact = self._to_fold(part_sizes)
        with self.dataset.draft() as release:
            release.write(
                "rows", self.resolve(self._read(parts_to_compact).unionByName(batch_df))
            )
            parts = {
                name: size
                for name, size in part_sizes.items()
                if name not in parts_to_compact
            }
            parts[release.folder.name] = release.folder.size()
            release.mark(
                note={"parts": parts, "batches": [*metadata["batches"], batch_id]}
            )
        # Retain the previous version's parts, since queries may still be reading them.
        for name in self._own_releases.keys() - part_sizes.keys():
            self._own_releases.pop(name).remove()
        self._own_releases[release.folder.name] = release.folder

    def _to_fold(self, part_sizes: dict[str, int]) -> list[str]:
        base_size, *delta_sizes = part_sizes.values() or [0]
        if sum(delta_sizes) > base_size:
            return list(part_sizes)
        return list(part_sizes)[1:] if len(delta_sizes) >= self.most_deltas else []

    def _note(self) -> dict:
        release = self.dataset.latest()
        return release.note() if release else {"parts": {}, "batches": []}

    def _read(self, parts: Iterable[str]) -> DataFrame:
        folder = self.dataset.folder
        if paths := [(folder / name / "rows").path for name in parts]:
            return folder.spark.read.schema(self.schema).parquet(*paths)
        return constant_rows(folder.spark, [], self.schema)
