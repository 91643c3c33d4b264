"""Path utilities for any file system Spark is configured for: HDFS, object store or local disk."""

from __future__ import annotations

import re
import time
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_CLAIMS = "_claimed"
_DRAFTS = "_drafts"
_SUPERSEDED = "_superseded"
_PLAIN_NAME = re.compile(r"\w[\w.+-]*")


class SharedPath:
    """A Hadoop path with the file operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def holds(self, other: SharedPath) -> bool:
        """Return whether `other` is this path or one of its descendants."""
        return f"{other.uri}/".startswith(f"{self.uri.rstrip('/')}/")

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def is_complete(self) -> bool:
        """Return whether this folder contains Spark's `_SUCCESS` marker."""
        return (self / "_SUCCESS").exists()

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a small file atomically. Never overwrites an existing file."""
        staging_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(staging_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(staging_path, self._path):
            raise FileExistsError(f"{self.uri} was written by another job")

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield a staging path, then move it to the subfolder `name` on success.

        Any previous output stays in place until the `with` block exits without an error. It is
        then archived under `_superseded`, which Spark's readers ignore.
        """
        with self.drafting() as staging_folder:
            staging_path = staging_folder / "draft"
            target = self / name
            yield staging_path.uri
            if target.exists():
                archive_suffix = f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid4().hex[:8]}"
                target._move_to(self / f"{_SUPERSEDED}/{name}-{archive_suffix}")
            staging_path._move_to(target)

    def drafting(self) -> ScratchFolder:
        """Create a staging folder inside this one, hidden from Spark's readers."""
        return ScratchFolder(self._spark, (self / _DRAFTS).uri)

    def _move_to(self, target: SharedPath) -> None:
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")


class ScratchFolder(SharedPath):
    """A uniquely named temporary folder, deleted on `discard`, context exit or application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/closingbell-{uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


class OutputFolder:
    """A job's root output folder, with one subfolder per output."""

    def __init__(
        self, spark: SparkSession, path: str, inputs: Iterable[str] = ()
    ) -> None:
        self._folder = SharedPath(spark, path)
        self._inputs = [SharedPath(spark, source) for source in inputs]

    def claim(self, name: str) -> str:
        """Reserve and return the path for the output `name`, checking that it is safe to write to.

        A subfolder is rejected if it overlaps an input, or if it exists without the ownership
        marker that the first claim writes to `_claimed`, since its data belongs to another writer.
        """
        if not _PLAIN_NAME.fullmatch(name):
            raise ValueError(f"{name!r} cannot name a subfolder")
        target = self._folder / name
        for source in self._inputs:
            if target.holds(source) or source.holds(target):
                raise ValueError(f"output {target.uri} overlaps input {source.uri}")
        marker = self._folder / f"{_CLAIMS}/{name}"
        if not marker.exists():
            if target.exists():
                raise FileExistsError(
                    f"{target.uri} exists and was not written by this library"
                )
            marker.publish_text("")
        return target.uri

    def replacing(self, name: str) -> AbstractContextManager[str]:
        """Claim the output `name` and stage a full replacement; see `SharedPath.replacing`."""
        self.claim(name)
        return self._folder.replacing(name)

    def publish(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` as the Parquet output `name` and return a DataFrame that reads it back."""
        with self.replacing(name) as staging_path:
            df.write.partitionBy(*partition_by).parquet(staging_path)
        return df.sparkSession.read.schema(df.schema).parquet(self.claim(name))[
            df.columns
        ]
