"""Read landed feeds as streams and run a job's streaming queries to completion."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from townledger.errors import WarehouseError
from townledger.run import Run
from townledger.session import configured
from townledger.sources.landing import FEED_SCHEMAS, feed_location
from townledger.storage.folders import Location
from townledger.storage.releases import Dataset, Release

_MAX_FILES_PER_BATCH = 10_000
_MIN_FILE_BYTES = 512 * 1024
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CORES_PER_SMALL_STORE = 4
_MIN_LARGE_STATE_PARTITIONS = 8


def small_state_options(spark: SparkSession) -> dict[str, str]:
    """Return Spark SQL options for a stateful query with a few thousand keys.

    Each shuffle partition has a state store that commits files on every batch. The session's
    partition count is tuned for its largest tables and would create more state stores than keys.
    """
    num_partitions = math.ceil(
        spark.sparkContext.defaultParallelism / _CORES_PER_SMALL_STORE
    )
    return {"spark.sql.shuffle.partitions": str(num_partitions)}


def large_state_options(spark: SparkSession) -> dict[str, str]:
    """Return Spark SQL options for a query whose unbounded state would exceed the executor heap.

    Options already set on the session take precedence. A query's first run fixes its number of
    state stores, so set ``spark.sql.shuffle.partitions`` if the cluster will grow significantly.
    """
    num_partitions = max(
        spark.sparkContext.defaultParallelism, _MIN_LARGE_STATE_PARTITIONS
    )
    options = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    }
    return {
        key: value
        for key, value in options.items()
        if spark.conf.get(key, None) is None
    }


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores its checkpoints and tables under one folder."""

    run: Run
    name: str

    @property
    def folder(self) -> Location:
        """The root folder for the job's checkpoints and tables."""
        return self.run.state / "streams" / self.name

    def feed(self, feed: str) -> DataFrame:
        """Read a landed feed as a file stream, splitting its backlog into micro-batches."""
        source = feed_location(self.run.landing, feed)
        staging = Dataset(self.folder / "inbox" / feed)
        split_release = staging.latest()
        if split_release is None and not (self.folder / "checkpoints").exists():
            if len(self._stored(source, feed).inputFiles()) == 1:
                split_release = self._split(source, feed, staging)
        if split_release is None:
            return self._stream(source, feed)
        staged_df = self._stream(split_release.folder / feed, feed)
        if not source.is_file():
            is_new_file = F.col("_metadata.file_name") != split_release.note()["file"]
            return staged_df.unionByName(self._stream(source, feed).filter(is_new_file))
        # There is no way to identify the new rows in an overwritten file.
        if split_release.note()["bytes"] != source.size():
            raise WarehouseError(
                f"{source.path} has changed; land a growing feed as a folder"
            )
        return staged_df

    def inspect(self, df: DataFrame, validate: Callable[[DataFrame], None]) -> None:
        """Call ``validate`` on each new batch. If it raises, the next run retries that batch."""
        errors = []

        def validate_batch(batch_df: DataFrame, _: int) -> None:
            try:
                validate(batch_df)
            except WarehouseError as exc:
                errors.append(exc)
                raise

        try:
            self.drain(inspection=df.writeStream.foreachBatch(validate_batch))
        except StreamingQueryException:
            if errors:
                raise errors[0] from None
            raise

    def drain(
        self, options: Mapping[str, str] | None = None, **writers: DataStreamWriter
    ) -> None:
        """Run the named queries concurrently until each has processed all available data.

        Each query clones the session on start, so the SQL ``options`` apply only to these queries.
        """
        queries = []
        try:
            for name, writer in writers.items():
                checkpoint = (self.folder / "checkpoints" / name).path
                writer = writer.trigger(availableNow=True).option(
                    "checkpointLocation", checkpoint
                )
                with configured(self.run.spark, options or {}):
                    queries.append(writer.start())
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _stored(self, source: Location, feed: str) -> DataFrame:
        return self.run.spark.read.schema(FEED_SCHEMAS[feed]).parquet(source.path)

    def _stream(self, source: Location, feed: str) -> DataFrame:
        num_files = len(self._stored(source, feed).inputFiles())
        num_batches = self.run.settings.stream_batches
        files_per_batch = min(
            math.ceil(num_files / num_batches) or 1, _MAX_FILES_PER_BATCH
        )
        reader = self.run.spark.readStream.schema(FEED_SCHEMAS[feed])
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source.path)

    def _split(self, source: Location, feed: str, staging: Dataset) -> Release:
        """Split a single-file feed into multiple staged files on the first run.

        The file stream source cannot watch an individual file or split one across batches.
        """
        df = self._stored(source, feed)
        num_batches = self.run.settings.stream_batches
        num_cores = self.run.spark.sparkContext.defaultParallelism
        files_per_batch = min(
            num_cores, math.ceil(source.size() / num_batches / _MIN_FILE_BYTES)
        )
        row_count, file_name = df.agg(
            F.count("*"), F.max("_metadata.file_name")
        ).first()
        with staging.draft() as release:
            rows_per_file = math.ceil(row_count / (num_batches * files_per_batch))
            writer = df.write.option("maxRecordsPerFile", rows_per_file)
            writer.parquet((release.folder / feed).path)
            release.mark(note={"file": file_name or "", "bytes": source.size()})
        return release
