"""Materialize intermediate results in shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from closingbell.sources.folders import ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="closingbell-"))
    return sc.getCheckpointDir()


def create_scratch_path(spark: SparkSession) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return ScratchFolder(spark, get_shared_folder(spark)).uri


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new empty folder in shared storage that is deleted when the `with` block exits."""
    with ScratchFolder(spark, get_shared_folder(spark)) as folder:
        yield folder.uri


def stash(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in a scratch folder and return a DataFrame that reads it back.

    This truncates the lineage like a checkpoint. It also enables column pruning downstream and
    gives Spark accurate size statistics for choosing a join strategy.
    """
    return _materialize_as_parquet(
        rows.sparkSession, rows, create_scratch_path(rows.sparkSession)
    )


@contextmanager
def stashed(
    spark: SparkSession, rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like `stash`, but read the files back with `spark` and delete them on context exit."""
    with scratch_folder(spark) as folder:
        yield _materialize_as_parquet(spark, rows, folder, partition_by)


class IterationCheckpointer:
    """Checkpoints the state after each iteration, retaining only the latest checkpoint."""

    def __init__(self) -> None:
        self._held: ScratchFolder | None = None

    def stash(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as Parquet, invalidating the DataFrame from the previous call."""
        spark = rows.sparkSession
        folder = ScratchFolder(spark, get_shared_folder(spark))
        materialized_df = _materialize_as_parquet(spark, rows, folder.uri)
        if self._held:
            self._held.discard()
        self._held = folder
        return materialized_df


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action in the `with` block completes.

    Otherwise they remain until garbage collection, and a job that materializes many steps needs
    disk space for the shuffle files of all of them at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _materialize_as_parquet(
    spark: SparkSession, rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
