"""File and directory operations on any Hadoop-compatible file system."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from townledger.errors import WarehouseError


@dataclass(frozen=True)
class Location:
    """A local, HDFS or object store path, accessed through the Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rsplit("/", 1)[-1]

    def relative_to(self, ancestor: "Location") -> str:
        """Return this path relative to an ancestor directory."""
        return self.path.removeprefix(ancestor.path).lstrip("/")

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._hadoop()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        fs, path = self._hadoop()
        return fs.getFileStatus(path).isFile()

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the directory is missing."""
        fs, path = self._hadoop()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        fs, path = self._hadoop()
        return fs.getContentSummary(path).getLength()

    def smaller_than(self, limit: int) -> bool:
        """Return whether ``size`` is below ``limit``, stopping the listing once it is reached."""
        fs, path = self._hadoop()
        unvisited = [path]
        while unvisited:
            entries = fs.listStatusIterator(unvisited.pop())
            while entries.hasNext():
                entry = entries.next()
                if entry.isDirectory():
                    unvisited.append(entry.getPath())
                elif (limit := limit - entry.getLen()) <= 0:
                    return False
        return True

    def file_count(self) -> int:
        """Count the files under this path recursively."""
        fs, path = self._hadoop()
        return fs.getContentSummary(path).getFileCount()

    def modified(self) -> int:
        """Return the modification time in epoch milliseconds."""
        fs, path = self._hadoop()
        return fs.getFileStatus(path).getModificationTime()

    def row_groups(self) -> list[int]:
        """Return the row count of each Parquet row group. A group cannot be split across tasks."""
        fs, path = self._hadoop()
        reader_class = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        footer = reader_class.readFooter(fs.getConf(), path)
        return [group.getRowCount() for group in footer.getBlocks()]

    def glob(self, pattern: str) -> list["Location"]:
        """Return the locations under this directory that match a glob pattern, sorted by path."""
        fs, path = (self / pattern)._hadoop()
        paths = (status.getPath().toString() for status in fs.globStatus(path) or [])
        return [Location(self.spark, path) for path in sorted(paths)]

    def read_text(self) -> str:
        """Read a small file into a string."""
        fs, path = self._hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically."""
        fs, path = self._hadoop()
        temp_path = path.suffix(f".{uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            raise WarehouseError(f"could not create {self.path}")

    def move_to(self, target: "Location") -> None:
        """Move this file within the same file system. The target must not exist."""
        (fs, path), (_, target_path) = self._hadoop(), target._hadoop()
        fs.mkdirs(target_path.getParent())
        if target.exists() or not fs.rename(path, target_path):
            raise WarehouseError(f"could not move {self.path} to {target.path}")

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Return the location of a uniquely named subdirectory."""
        return OwnFolder(self.spark, (self / f"{prefix}-{uuid4().hex[:12]}").path)

    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnFolder(Location):
    """A directory created by the current run. A run may delete only directories it owns."""

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, path = self._hadoop()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        """Register the directory for deletion when the application exits."""
        fs, path = self._hadoop()
        fs.deleteOnExit(path)


def input_files(df: DataFrame) -> list[str]:
    """Return the URIs of ``df.inputFiles()`` in one JVM call instead of two per file."""
    uris = getattr(df.sparkSession._jvm, "scala.Predef").genericWrapArray(
        df._jdf.inputFiles()
    )
    return [uri for uri in uris.mkString("\n").split("\n") if uri]
