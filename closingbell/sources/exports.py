"""Export tables in their source file formats, as input for the file-based jobs.

Each function is a context manager that yields one path per table. The rows are written unchanged
to a scratch folder that is deleted on exit.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws

from closingbell.concurrency import alongside, run_concurrently
from closingbell.sources.delimited import CURATED_SEPARATOR, RAW_SEPARATOR, write_csv
from closingbell.sources.lines import LINE_END
from closingbell.sources.scratch import scratch_folder


class Export(NamedTuple):
    """Paths of delimited files, and whether quoted line breaks require a multiline read."""

    paths: list[str]
    multiline: bool


def export_raw_files(*tables: DataFrame) -> AbstractContextManager[Export]:
    """Export tables as comma-delimited files with headers."""
    return _export_delimited(tables, RAW_SEPARATOR)


def export_curated_files(*tables: DataFrame) -> AbstractContextManager[Export]:
    """Export tables as semicolon-delimited files with headers."""
    return _export_delimited(tables, CURATED_SEPARATOR)


def export_feed_files(*tables: DataFrame) -> AbstractContextManager[list[str]]:
    """Export feed lines as text part files, partitioned by source file name and in line order."""

    def write_lines(lines: DataFrame, path: str) -> None:
        sort_keys = ("file_name", "line_id")
        sorted_df = lines.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        text_df = sorted_df.select("file_name", "line_text")
        text_df.write.partitionBy("file_name").text(path, lineSep=LINE_END)

    return _export_to_scratch(tables, write_lines)


@contextmanager
def _export_delimited(tables: Sequence[DataFrame], sep: str) -> Iterator[Export]:
    multiline_counts = []

    def write_table(df: DataFrame, path: str) -> None:
        text = concat_ws("", *(name for name, dtype in df.dtypes if dtype == "string"))
        with alongside(
            df.sparkSession, lambda: write_csv(_ensure_parallelism(df), path, sep)
        ):
            multiline_counts.append(df.filter(text.contains(LINE_END)).count())

    with _export_to_scratch(tables, write_table) as paths:
        yield Export(paths, any(multiline_counts))


@contextmanager
def _export_to_scratch(
    tables: Sequence[DataFrame], write: Callable[[DataFrame, str], object]
) -> Iterator[list[str]]:
    spark = tables[0].sparkSession
    with scratch_folder(spark) as folder:
        paths = [f"{folder}/table_{i}" for i in range(len(tables))]
        write_tasks = (partial(write, df, path) for df, path in zip(tables, paths))
        run_concurrently(spark, *write_tasks)
        yield paths


def _ensure_parallelism(df: DataFrame) -> DataFrame:
    """Rebalance if under-partitioned, as text is much slower to write and parse than Parquet."""
    if df.rdd.getNumPartitions() >= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.hint("rebalance", *df.columns)
