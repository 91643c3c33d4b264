"""Streaming readers for files arriving in a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from closingbell.sources.delimited import parse_records, get_well_formed_rows
from closingbell.sources.lines import LINE_END, add_file_metadata

# Cap the micro-batch size so that little work is lost if a job stops while processing a backlog.
_BATCH_BYTES_PER_CORE = 256 * 2**20


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    sep: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from delimited files with headers if `sep` is set, otherwise from Parquet.

    Malformed lines are dropped; `streaming.ingest.MalformedLinesJob` reports them.
    """
    if sep is None:
        return (
            _build_stream_reader(spark, files_per_batch)
            .schema(schema)
            .parquet(input_dir)
        )
    lines = read_line_stream(spark, input_dir, files_per_batch)
    return get_well_formed_rows(parse_records(lines, schema, sep))


def read_line_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from incoming text files. Large files are split across tasks."""
    return add_file_metadata(
        _build_stream_reader(spark, files_per_batch).text(input_dir, lineSep=LINE_END)
    )


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)
