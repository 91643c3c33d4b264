"""Read text files as lines, each with its `file_name` and its line number as `line_id`.

A file is read by many tasks, and none knows how many lines precede its `split`. Lines therefore
get provisional ids that are consecutive within a split, and `renumbered` adds each split's offset.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    url_decode,
)

from closingbell.operators.joins import join_lookup
from closingbell.sources.scratch import stashed

# Only a line feed ends a line. A stray carriage return inside a line is part of its text.
LINE_END = "\n"


def read_lines(
    spark: SparkSession, paths: Sequence[str], whole_files: bool = False
) -> DataFrame:
    """Read files or folders as `line_text` rows without ids; `whole_files` gives one row per file.

    The files in a `file_name=<name>` partition are treated as consecutive parts of one file.
    """
    options = {"lineSep": LINE_END, "wholetext": whole_files}
    text_df = spark.read.text(list(paths), **options)
    if "file_name" in text_df.columns:
        text_df = spark.read.schema("value string, file_name string").text(
            list(paths), **options
        )
    return add_file_metadata(text_df)


def add_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select `file_name`, `split` and `line_text` from a batch or streaming text source."""
    # Spark reports the name URI-encoded, where a plus sign is literal rather than a space.
    decoded_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    name = (
        coalesce("file_name", lit(""))
        if "file_name" in text_df.columns
        else decoded_name
    )
    return text_df.select(
        name.alias("file_name"),
        struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        col("value").alias("line_text"),
    )


def add_line_ids(lines: DataFrame) -> DataFrame:
    """Add a provisional `line_id`. Apply directly after reading, before any filter or shuffle."""
    return lines.select(monotonically_increasing_id().alias("line_id"), "*")


@contextmanager
def renumbered(wanted: DataFrame, lines: DataFrame) -> Iterator[DataFrame]:
    """Yield the `wanted` lines with 1-based line numbers per file and without the `split` column.

    `lines` must contain at least the first and last line of every split. Both DataFrames must come
    from the same materialized result or micro-batch, since another scan could split differently.
    """
    path = col("split.file_path")
    n_lines = col("last") - col("first") + 1
    logical_file = regexp_replace(path, "(/file_name=[^/]*)/[^/]*$", "$1")
    cumulative_window = Window.partitionBy(logical_file).orderBy(length(path), "split")
    offsets_df = (
        lines.groupBy("split")
        .agg(F.min("line_id").alias("first"), F.max("line_id").alias("last"))
        .select(
            "split",
            (F.sum(n_lines).over(cumulative_window) - col("last")).alias("shift"),
        )
    )
    # Materialize the offsets so Spark knows whether it can broadcast them and avoid a shuffle.
    with stashed(lines.sparkSession, offsets_df) as offsets_df:
        numbered_lines = join_lookup(wanted, offsets_df, ["split"])
        numbered_lines = numbered_lines.withColumn(
            "line_id", col("line_id") + col("shift")
        )
        yield numbered_lines.select(*wanted.drop("split").columns)
