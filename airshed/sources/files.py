"""Hadoop FileSystem helpers for file operations that Spark has no API for."""

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_type(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_on_local_disk(self) -> bool:
        """Return whether the directory uses the ``file:`` scheme."""
        return self._files.getUri().getScheme() == "file"

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(match.getName() for match in self._matches(pattern))

    def completed_writes(self, subdir: str = ".") -> list[str]:
        """Return the sorted names of directories under ``subdir`` with a ``_SUCCESS`` marker."""
        markers = self._matches(f"{subdir}/*/_SUCCESS")
        return sorted(marker.getParent().getName() for marker in markers)

    def text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def is_file(self, name: str) -> bool:
        """Return whether an entry exists and is a file."""
        return self._files.isFile(self._child(name))

    def usage(self, name: str) -> tuple[int, int]:
        """Return an entry's file count and total size in bytes."""
        summary = self._files.getContentSummary(self._child(name))
        return summary.getFileCount(), summary.getLength()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the target exists."""
        target = self._child(new_name)
        if self._files.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._files.rename(self._child(name), target):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.path}")

    def _child(self, name: str):
        return self._path_type(self._root, name)

    def _matches(self, pattern: str) -> list:
        return [
            status.getPath()
            for status in self._files.globStatus(self._child(pattern)) or []
        ]
