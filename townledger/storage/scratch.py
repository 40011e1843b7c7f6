"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from townledger.errors import WarehouseError
from townledger.operators.frames import union_all
from townledger.session import run_concurrently
from townledger.storage.folders import Location, OwnFolder

# @cache alone would let concurrent threads each create their own directory.
_SCRATCH_DIR_LOCK = Lock()


def get_scratch_location(spark: SparkSession) -> Location:
    """This application's folder inside the shared one that ``spark.checkpoint.dir`` names."""
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise WarehouseError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        with _SCRATCH_DIR_LOCK:
            base_dir = _local_scratch_dir()
    return Location(spark, base_dir) / f"townledger-{sc.applicationId}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a shared scratch table that lasts until the application exits.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table also gives
    the optimizer accurate size statistics, so a later join broadcasts it only if it is small.
    Otherwise both sides are shuffled, which lets adaptive query execution split skewed partitions.
    """
    return Scratch().materialize(rows)


class Scratch:
    """A context manager for scratch tables that are deleted when the ``with`` block exits."""

    def __init__(self) -> None:
        self._folders: list[OwnFolder] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to a shared scratch table that lasts until ``release`` deletes it."""
        folder = (get_scratch_location(rows.sparkSession) / "scratch").new_folder(
            "table"
        )
        self._folders.append(folder)
        # A row can be several megabytes, so don't wait the default 100 rows to check the page size.
        rows.write.option("parquet.page.size.row.check.min", 1).parquet(folder.path)
        folder.remove_at_exit()
        return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)

    def release(self, keep_newest: int = 0) -> None:
        """Delete all but the last ``keep_newest`` tables. Deleted tables must not be read again."""
        while len(self._folders) > keep_newest:
            self._folders.pop(0).remove()


def materialize_each[Item](
    spark: SparkSession, build_df: Callable[[Item], DataFrame], items: Iterable[Item]
) -> DataFrame:
    """Materialize each item's DataFrame as a separate concurrent job and union the results.

    In a single union, independent queries would be planned serially while the cluster is idle, and
    all of them would be replanned whenever any stage completes.
    """
    return union_all(
        run_concurrently(
            spark, lambda item: materialize(build_df(item)), items
        ).values()
    )


@cache
def _local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="townledger-")
