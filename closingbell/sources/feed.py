"""Read feed files, which mix listing lines and quote lines."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closingbell.functions.feed_fields import HEADERS, strip_line
from closingbell.sources.lines import add_line_ids, read_lines, renumbered
from closingbell.sources.scratch import stashed


@contextmanager
def read_data_lines(
    spark: SparkSession, paths: Sequence[str], headers: Sequence[str] = HEADERS
) -> Iterator[DataFrame]:
    """Yield the lines of files or folders as one DataFrame, dropping headers wherever they occur.

    `line_id` is the line number in the source file, counting header lines.
    """
    with stashed(spark, add_line_ids(read_lines(spark, paths))) as lines:
        data_lines = lines.filter(~strip_line(col("line_text")).isin(*headers))
        with renumbered(data_lines, lines) as numbered_lines:
            yield numbered_lines
