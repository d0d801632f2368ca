"""Path operations on any file system that Spark is configured to use."""

import copy
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

RENAMES_PER_THREAD = 25
MAX_RENAME_THREADS = 32


class Location:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._text = str(path).rstrip("/")
        self._path = self._hadoop_path(self._text)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child._text = f"{self._text}/{name}"
        child._path = self._hadoop_path(child._text)
        return child

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def beside(self, name_template: str) -> "Location":
        """Return a sibling path, named by formatting `name_template` with this path's name."""
        qualified_path = self._files.makeQualified(self._path)
        parent = copy.copy(self)
        parent._text = qualified_path.getParent().toString().rstrip("/")
        return parent / name_template.format(qualified_path.getName())

    def is_same(self, other: "Location") -> bool:
        return self._files.makeQualified(self._path).equals(
            other._files.makeQualified(other._path)
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if this path is a file or is missing."""
        if not self.is_folder():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def entry_count(self) -> int:
        return len(self._files.listStatus(self._path)) if self.is_folder() else 0

    def file_sizes(self) -> list[int]:
        return [status.getLen() for status in self._files.listStatus(self._path)]

    def make_folder(self) -> "Location":
        if not self._files.mkdirs(self._path):
            raise OSError(f"could not create {self}")
        return self

    def move_to(self, target: "Location") -> None:
        """Rename to `target`, merging directories if it exists. Files are never overwritten."""
        if not target.exists():
            if not self._files.rename(self._path, target._path):
                raise OSError(f"could not move {self} to {target}")
        elif self.is_folder() and target.is_folder():
            self.move_entries(self.names(), target)
        else:
            raise FileExistsError(str(target))

    def move_entries(self, names: Sequence[str], target: "Location") -> None:
        """Move the named entries into the `target` directory, in parallel if there are many."""

        def move_entry(name: str) -> None:
            (self / name).move_to(target / name)

        num_threads = min(len(names) // RENAMES_PER_THREAD, MAX_RENAME_THREADS)
        if num_threads > 1:
            with ThreadPoolExecutor(num_threads) as pool:
                list(pool.map(move_entry, names))
        else:
            for name in names:
                move_entry(name)

    def remove(self) -> None:
        """Delete recursively. Use only on paths that the caller wrote during this run."""
        self._files.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, text: str) -> None:
        """Atomically create a small text file in this directory."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)
