"""Helpers for registering tables and temporary views in the Spark catalog."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closingbell.sources.delimited import CURATED_SEPARATOR, intake
from closingbell.sources.folders import OutputFolder, SharedPath

_STAMP = "_stamp"


def generate_unique_database_name(prefix: str) -> str:
    """Generate a unique database name to isolate a run from all other tables."""
    return f"{prefix}_{uuid4().hex}"


def register_views(**dataframes: DataFrame) -> None:
    """Register each DataFrame as a temporary view named after its keyword argument."""
    for name, df in dataframes.items():
        df.createOrReplaceTempView(name)


class Database:
    """A catalog database of external Parquet tables stored under `root_dir`.

    The files are the source of truth. A session without a persistent metastore can re-register
    tables with `attach`, and dropping a table from the catalog keeps its data. An existing table
    with the same name stored elsewhere is never replaced; `FileExistsError` is raised instead.
    """

    def __init__(
        self, spark: SparkSession, name: str, root_dir: str, inputs: Sequence[str] = ()
    ) -> None:
        self._spark = spark
        self._name = name
        self._root = SharedPath(spark, root_dir)
        self._folder = OutputFolder(spark, root_dir, inputs)
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            args={"name": name, "location": (self._root / "_catalog").uri},
        )

    def table(self, name: str) -> DataFrame:
        """Return the named table as a DataFrame."""
        return self._spark.table(self._qualified(name))

    def load_table(
        self,
        path: str,
        name: str,
        schema: StructType,
        multiline: bool = False,
        stamp: str = "",
    ) -> DataFrame:
        """Load semicolon-delimited files into a table, writing bad lines to `malformed_<name>`."""
        inputs = [(path, schema)]
        rejects = f"malformed_{name}"
        reader = intake(
            self._spark, inputs, CURATED_SEPARATOR, self._folder, multiline, rejects
        )
        with self._replacing(name, schema, stamp) as staging_path, reader as [df]:
            df.write.parquet(staging_path)
        return self.table(name)

    def materialize(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        stamp: str = "",
    ) -> DataFrame:
        """Save `df` as a table. Any previous version stays readable until the write completes."""
        with self._replacing(name, df.schema, stamp, partition_by) as staging_path:
            df.write.partitionBy(*partition_by).parquet(staging_path)
        return self.table(name)

    def stamp_of(self, name: str) -> str | None:
        """Return the version stamp saved with the table, or None if it has not been written."""
        stamp_path = SharedPath(self._spark, self._folder.claim(name)) / _STAMP
        return stamp_path.read_text() if stamp_path.exists() else None

    def attach(self, name: str) -> None:
        """Register an unpartitioned table from a previous session in the catalog."""
        path = self._folder.claim(name)
        self._refuse_foreign(name)
        self._enter(name, path, self._spark.read.parquet(path).schema)

    @contextmanager
    def scratch_table(self, df: DataFrame, name: str) -> Iterator[DataFrame]:
        """Save `df` as a temporary table, dropping the table and its data on context exit."""
        self._refuse_foreign(name)
        with self._root.drafting() as temp_dir:
            df.write.parquet((temp_dir / name).uri)
            self._enter(name, (temp_dir / name).uri, df.schema)
            try:
                yield self.table(name)
            finally:
                self._sql("DROP TABLE IDENTIFIER(:table)", name)

    @contextmanager
    def _replacing(
        self,
        name: str,
        schema: StructType,
        stamp: str,
        partition_by: Sequence[str] = (),
    ) -> Iterator[str]:
        self._refuse_foreign(name)
        with self._folder.replacing(name) as staging_path:
            yield staging_path
            (SharedPath(self._spark, staging_path) / _STAMP).publish_text(stamp)
        self._enter(name, self._folder.claim(name), schema, partition_by)

    def _enter(
        self, name: str, path: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        table_ddl = f"({schema.toNullable().toDDL()}) USING parquet"
        if partition_by:
            table_ddl += f" PARTITIONED BY ({', '.join(partition_by)})"
        self._sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", name)
        self._sql(
            f"CREATE TABLE IDENTIFIER(:table) {table_ddl} LOCATION :path",
            name,
            path=path,
        )
        if partition_by:
            self._spark.catalog.recoverPartitions(self._qualified(name))

    def _refuse_foreign(self, name: str) -> None:
        if not self._spark.catalog.tableExists(self._qualified(name)):
            return
        metadata_rows = self._sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:table)", name
        ).collect()
        metadata = {row.col_name: row.data_type for row in metadata_rows}
        is_external = metadata.get("Type") == "EXTERNAL"
        if not (
            is_external
            and self._root.holds(SharedPath(self._spark, metadata["Location"]))
        ):
            raise FileExistsError(
                f"{self._qualified(name)} exists and is not this job's table"
            )

    def _sql(self, statement: str, name: str, **params: str) -> DataFrame:
        return self._spark.sql(
            statement, args={"table": self._qualified(name), **params}
        )

    def _qualified(self, name: str) -> str:
        return f"{self._name}.{name}"
