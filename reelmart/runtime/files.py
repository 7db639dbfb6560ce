"""Directory operations on any Hadoop-compatible file system configured in Spark."""

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrameWriter, SparkSession

# By default, a file stream ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


class Folder:
    """A directory on a Hadoop-compatible file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _located(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host."""
        fs, path = self._located
        return fs.makeQualified(path).toString()

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        fs, path = self._located
        return fs.makeQualified(path).toUri().getPath()

    def is_mounted(self) -> bool:
        """Return whether the directory is on a local or mounted file system (``file:`` scheme)."""
        return self.uri().startswith("file:")

    def exists(self) -> bool:
        fs, path = self._located
        return fs.exists(path)

    def make(self) -> "Folder":
        fs, path = self._located
        fs.mkdirs(path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        fs, path = self._located
        if not fs.exists(path):
            return []
        # Join the paths in the JVM to fetch them in one Py4J call instead of three per entry.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            entry.rpartition("/")[2] for entry in joined_paths.split("\0") if entry
        )

    def write_note(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        fs, temp_path = (self / f"_note-{uuid.uuid4().hex}")._located
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        (self / name)._take_over(temp_path)

    def _take_over(self, temp_path) -> None:
        fs, path = self._located
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(
                f"could not create {self.path}: is another job writing there?"
            )

    def read_note(self, name: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        fs, path = (self / name)._located
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remembered(self, name: str, compute: Callable[[], int]) -> int:
        """Return the integer stored in the file ``name``, computing and saving it if missing."""
        value = self.read_note(name)
        if value is None:
            value = str(compute())
            self.write_note(name, value)
        return int(value)

    def temporary_child(self, prefix: str) -> "Folder":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = (self / f"{prefix}-{uuid.uuid4().hex}").make()
        fs, path = child._located
        fs.deleteOnExit(path)
        return child

    def draft(self, writer: DataFrameWriter) -> "Draft":
        """Write files to a staging subdirectory that is hidden from readers."""
        staging_dir = Draft(self)
        # The rename signals completion, so no _SUCCESS marker is needed.
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.mode("append").save(staging_dir.path)
        return staging_dir

    def publish(self, name: str, writer: DataFrameWriter) -> "PublishedFolder | None":
        """Atomically write the subdirectory ``name``, or return None if it already exists."""
        return None if (self / name).exists() else self.draft(writer).publish_as(name)


class Draft(Folder):
    """A hidden staging directory that is published by rename or deleted on application exit."""

    def __init__(self, parent: Folder, part_of: "tuple[Draft, str] | None" = None):
        staging_dir = (
            part_of[0] / part_of[1] if part_of else parent.temporary_child("_draft")
        )
        super().__init__(parent.spark, staging_dir.path)
        self._parent = parent

    def part(self, name: str, parent: Folder) -> "Draft":
        """Return a subdirectory as a ``Draft`` to publish in ``parent``, creating it if needed."""
        return Draft(parent.make(), part_of=(self, name)).make()

    def discard(self) -> None:
        fs, path = self._located
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)

    def publish_as(self, name: str) -> "PublishedFolder":
        target = PublishedFolder(self.spark, (self._parent / name).path)
        fs, path = self._located
        target._take_over(path)
        fs.cancelDeleteOnExit(path)
        return target


class PublishedFolder(Folder):
    """A directory published by the current run, which is therefore allowed to delete it."""

    def withdraw(self) -> None:
        fs, path = self._located
        fs.delete(path, True)


class ListingCache:
    """Caches directory listings while a micro-batch is running."""

    def __init__(self):
        self._known: dict[str, set[str]] = {}
        self._batches_under_way = 0
        self._lock = threading.Lock()

    def _count_batch(self, delta: int) -> None:
        with self._lock:
            self._known.clear()
            self._batches_under_way += delta

    @contextmanager
    def during_batch(self) -> Iterator[None]:
        self._count_batch(1)
        try:
            yield
        finally:
            self._count_batch(-1)

    def of(self, folder: Folder) -> list[str]:
        with self._lock:
            if not self._batches_under_way or folder.path not in self._known:
                self._known[folder.path] = set(folder.names())
            return list(self._known[folder.path])

    def add(self, folder: Folder, name: str) -> None:
        """Add an entry that this process just created to the cached listing."""
        with self._lock:
            self._known.get(folder.path, set()).add(name)
