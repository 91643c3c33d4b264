"""Helpers for DataFrames whose schema and size are not known in advance."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_UNIT_BITS = 53


def temp_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with existing ones, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + base_name in existing_names for base_name in base_names):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns. The struct is computed once."""
    (temp_col,) = temp_column_names(df, "record")
    struct_df = df.withColumn(temp_col, struct_col)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def apply_preserving_columns(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transformation to a DataFrame of documents and return only the input columns.

    Columns outside `DOCUMENT_COLUMNS` are temporarily renamed so that they are not overwritten.
    """
    temp_names = temp_column_names(df, *(f"extra{i}" for i in range(len(df.columns))))
    names = [
        name if name in DOCUMENT_COLUMNS else alias
        for name, alias in zip(df.columns, temp_names)
    ]
    return transform(df.toDF(*names)).select(*names).toDF(*df.columns)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_to_uniform(*key_cols: Column | str) -> Column:
    """Hash the key columns to a deterministic, uniformly distributed value in (0, 1]."""
    return (
        shiftrightunsigned(xxhash64(*key_cols), 64 - _UNIT_BITS) + 1
    ) / 2.0**_UNIT_BITS


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: Column | str) -> DataFrame:
    """Return a deterministic sample of up to `max_rows` rows with the lowest hashes, in hash order.

    Rows are prefiltered by hash so that the tasks emit roughly `max_rows` rows in total, rather
    than that many per task.
    """
    hash_value = hash_to_uniform(*key_cols)
    oversample_fraction = (1.2 * max_rows + 200) / max(df.count(), 1)
    return (
        df.filter(hash_value <= oversample_fraction).orderBy(hash_value).limit(max_rows)
    )
