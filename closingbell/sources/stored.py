"""Parquet tables that support repeated updates and stay consistent if a write is interrupted."""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from closingbell.sources.folders import SharedPath

_PARTITION_COLUMN = "part"
# Partition value for rows whose partition expression is null.
NULL_PARTITION_VALUE = "none"


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    batch_id: int | None = None
    schema: dict | None = None


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of a `StoredTable` using its recorded schema."""
    schema = _read_latest_version(SharedPath(spark, path)).schema
    if schema is None:
        raise FileNotFoundError(f"{path} holds no stored table")
    return StoredTable(spark, path, StructType.fromJson(schema)).read()


class StoredTable:
    """A versioned, partitioned table with atomic commits.

    A commit writes the affected partitions to a new folder, then publishes a small version file
    that maps every partition to its current folder. Nothing is overwritten, so a write may read
    the data it replaces, and an interrupted write leaves the table unchanged. Concurrent writers
    are not supported. `partition` must be a low-cardinality integer expression, such as a year.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: Column | None = None,
    ) -> None:
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._schema = schema
        self._partition = coalesce(
            lit(partition).cast("string"), lit(NULL_PARTITION_VALUE)
        )
        self._last_seen = _TableVersion()

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._current().number > 0

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch or a later one has been committed."""
        last_batch_id = self._current().batch_id
        return last_batch_id is not None and last_batch_id >= batch_id

    def partitions(self) -> list[str]:
        """Return the non-empty partitions."""
        return list(self._current().folders)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of the rows in `df`."""
        return [
            partition
            for (partition,) in df.select(self._partition).distinct().collect()
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits are not visible."""
        paths = [
            f"{self._root.uri}/{folder}"
            for partition, folder in self._current().folders.items()
            if partitions is None or partition in partitions
        ]
        if not paths:
            return _create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Replace the contents of the table, or of the given partitions, with `df`."""
        current = self._current()
        commit_path = f"data/{current.number + 1:08d}-{uuid4().hex[:8]}"
        partitioned_df = df.select(
            *self._schema.names, self._partition.alias(_PARTITION_COLUMN)
        )
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            (self._root / commit_path).uri
        )

        folders = self._partition_folders(commit_path)
        if partitions is not None:
            if unexpected := folders.keys() - set(partitions):
                raise ValueError(
                    f"rows lie outside the partitions to replace: {sorted(unexpected)}"
                )
            folders |= {
                name: folder
                for name, folder in current.folders.items()
                if name not in partitions
            }
        last_batch_id = current.batch_id if batch_id is None else batch_id
        version = _TableVersion(
            current.number + 1, folders, last_batch_id, self._schema.jsonValue()
        )
        self._version_file(version.number).publish_text(json.dumps(asdict(version)))
        self._last_seen = version

    def upsert(
        self, df: DataFrame, keys: Sequence[str], stale: DataFrame | None = None
    ) -> None:
        """Delete the rows whose keys appear in `stale` (default: `df`), then insert `df`.

        Only the affected partitions are rewritten, so the keys must determine the partition.
        """
        stale_keys = (df if stale is None else stale).select(*keys)
        if partitions := self.partitions_of(stale_keys):
            unchanged_df = self.read(partitions).join(
                stale_keys, list(keys), "left_anti"
            )
            self.replace(unchanged_df.unionByName(df), partitions)

    def unused_folders(self) -> list[str]:
        """Return folders left by older versions or interrupted writes, which can be expired."""
        active_folders = set(self._current().folders.values())
        return [
            f"{self._root.uri}/{folder}"
            for commit_name in (self._root / "data").names()
            for folder in self._partition_folders(f"data/{commit_name}").values()
            if folder not in active_folders
        ]

    def _partition_folders(self, commit_path: str) -> dict[str, str]:
        prefix = f"{_PARTITION_COLUMN}="
        return {
            name.removeprefix(prefix): f"{commit_path}/{name}"
            for name in (self._root / commit_path).names()
            if name.startswith(prefix)
        }

    def _current(self) -> _TableVersion:
        """Return the latest version, listing the folder only if the cache is empty or stale."""
        cached_version = self._last_seen.number
        if cached_version == 0 or self._version_file(cached_version + 1).exists():
            self._last_seen = _read_latest_version(self._root)
        return self._last_seen

    def _version_file(self, number: int) -> SharedPath:
        return self._root / f"versions/{number:08d}.json"


class BatchedTable:
    """An append-only table with one folder per micro-batch, which makes replays idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, unless a previous attempt already committed it."""
        name = f"batch={batch_id}"
        if not (self._root / name).is_complete():
            with self._root.replacing(name) as staging_path:
                df.select(*self._schema.names).write.parquet(staging_path)

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read all batches, or only those with an id less than `before_batch`."""
        if not self._root.exists() or before_batch == 0:
            return _create_empty_df(self._spark, self._schema)
        df = self._spark.read.schema(self._schema).parquet(self._root.uri)
        if before_batch is not None:
            df = df.filter(col("batch") < before_batch)
        return df.select(*self._schema.names)


def _read_latest_version(table_path: SharedPath) -> _TableVersion:
    versions_path = table_path / "versions"
    version_files = [name for name in versions_path.names() if name.endswith(".json")]
    if not version_files:
        return _TableVersion()
    return _TableVersion(**json.loads((versions_path / version_files[-1]).read_text()))


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )
