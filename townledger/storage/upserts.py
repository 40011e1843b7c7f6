"""A hash-bucketed Parquet table that supports batch upserts."""

import math
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from townledger.operators.frames import constant_rows
from townledger.storage.folders import Location, OwnFolder
from townledger.storage.releases import Dataset

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

TARGET_BUCKET_BYTES = 1024**3
_REBUCKET_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class _TableMetadata:
    """Table-level metadata stored with each release.

    Attributes:
        buckets: The number of hash buckets.
        homes: Maps each non-empty bucket to the release that contains it.
        sizes: The size in bytes of each non-empty bucket.
        batches: The IDs of all merged batches, newest first.
        divided_at: The table size in bytes after the last full rewrite.
    """

    buckets: int = 1
    homes: dict[str, str] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)
    batches: list[str] = field(default_factory=list)
    divided_at: int = 0


@dataclass(frozen=True)
class UpsertTable:
    """A Parquet table partitioned by a hash of ``bucket_by``, which must derive from its key.

    Each merge reads only the affected buckets and rewrites them to a new release. The release
    metadata records each bucket's location and the merged batch IDs, so data and progress are
    committed atomically and an interrupted merge leaves the previous version readable.

    The table starts with one bucket. It is rebucketed to about ``bucket_bytes`` per bucket on
    every full rewrite, and a full rewrite is forced once it has grown fourfold.
    """

    dataset: Dataset
    schema: StructType | str
    bucket_by: Column | str
    bucket_bytes: int = TARGET_BUCKET_BYTES
    _own_releases: dict[str, OwnFolder] = field(default_factory=dict, init=False)

    def read(self) -> DataFrame:
        """Return the latest published version, or an empty DataFrame if there is none."""
        metadata = self._version()
        return self._read(metadata, metadata.homes)

    def merge(
        self, df: DataFrame, merge_fn: MergeFunction, batch_id: str | None = None
    ) -> None:
        """Overwrite the buckets affected by ``df`` with ``merge_fn(existing_df, df)``.

        ``df`` may be evaluated twice, so put expensive transformations in ``merge_fn``. Batches
        that were already merged are skipped, so a restarted job can resume. A batch is identified
        by ``batch_id`` if given. Otherwise a digest of its rows is used, so a batch that has
        since gained rows is merged again.
        """
        metadata = self._version()
        affected_buckets, resolved_id = self._identify(df, batch_id, metadata.buckets)
        if not affected_buckets or resolved_id in metadata.batches:
            return
        total_bytes = sum(metadata.sizes.values())
        if total_bytes > _REBUCKET_GROWTH_FACTOR * metadata.divided_at:
            affected_buckets = set(metadata.homes)
        unchanged = {
            key: release
            for key, release in metadata.homes.items()
            if key not in affected_buckets
        }
        if unchanged:
            base_metadata = replace(
                metadata,
                homes=unchanged,
                sizes={key: metadata.sizes[key] for key in unchanged},
            )
        else:
            base_metadata = _TableMetadata(
                buckets=max(1, math.ceil(total_bytes / self.bucket_bytes))
            )
        base_metadata = replace(base_metadata, batches=[resolved_id, *metadata.batches])
        folder = self._publish(
            merge_fn(self._read(metadata, affected_buckets), df), base_metadata
        )
        # Retain the previous version, since running queries may still be reading it.
        self._clear_own_releases(needed=set(metadata.homes.values()))
        self._own_releases[folder.name] = folder

    def _publish(
        self, merged_df: DataFrame, base_metadata: _TableMetadata
    ) -> OwnFolder:
        """Publish ``merged_df`` together with the unchanged buckets listed in ``base_metadata``."""
        with self.dataset.draft() as release:
            sizes = self._write(
                merged_df, release.folder / "rows", base_metadata.buckets
            )
            metadata = replace(
                base_metadata,
                homes=base_metadata.homes | dict.fromkeys(sizes, release.folder.name),
                sizes=base_metadata.sizes | sizes,
                divided_at=base_metadata.divided_at or sum(sizes.values()),
            )
            release.mark(note=asdict(metadata))
        return release.folder

    def _clear_own_releases(self, needed: set[str]) -> None:
        """Delete this run's releases that are not in ``needed``, so old copies don't accumulate."""
        for name in self._own_releases.keys() - needed:
            self._own_releases.pop(name).remove()

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.bucket_by), F.lit(num_buckets)).cast("string")

    def _identify(
        self, df: DataFrame, batch_id: str | None, num_buckets: int
    ) -> tuple[set[str], str]:
        """Return the affected buckets and the batch ID, which defaults to a digest of ``df``."""
        if batch_id and num_buckets == 1:
            return {"0"}, batch_id
        id_expr = F.lit(batch_id) if batch_id else digest(df)
        affected_buckets, batch_id = df.agg(
            F.collect_set(self._bucket(num_buckets)), id_expr
        ).first()
        return set(affected_buckets), batch_id

    def _write(
        self, df: DataFrame, target: Location, num_buckets: int
    ) -> dict[str, int]:
        """Write ``df`` partitioned by bucket and return each written bucket's size in bytes."""
        if num_buckets == 1:
            df.write.parquet((target / "bucket=0").path, compression="zstd")
        else:
            # Rebalance to limit files per bucket while still splitting skewed buckets across tasks.
            bucketed_df = df.withColumn("bucket", self._bucket(num_buckets)).hint(
                "rebalance", "bucket"
            )
            bucketed_df.write.parquet(
                target.path, partitionBy="bucket", compression="zstd"
            )
        return {
            name.removeprefix("bucket="): (target / name).size()
            for name in target.names()
        }

    def _version(self) -> _TableMetadata:
        release = self.dataset.latest()
        return _TableMetadata(**release.note()) if release else _TableMetadata()

    def _read(self, metadata: _TableMetadata, buckets: Iterable[str]) -> DataFrame:
        folder = self.dataset.folder
        bucket_releases = metadata.homes
        stored_buckets = sorted(bucket_releases.keys() & buckets)
        paths = [
            (folder / bucket_releases[key] / "rows" / f"bucket={key}").path
            for key in stored_buckets
        ]
        if not paths:
            return constant_rows(folder.spark, [], self.schema)
        return folder.spark.read.schema(self.schema).parquet(*paths)


def digest(df: DataFrame) -> Column:
    """Return an aggregate expression for an order-independent checksum of all rows.

    Null indicators are hashed too, because ``xxhash64`` skips null values.
    """
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return F.sum(row_hash.cast("decimal(38,0)")).cast("string")
