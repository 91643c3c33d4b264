"""Base class for streaming jobs, covering the output folder, checkpoint and query startup."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from closingbell.sources.folders import OutputFolder

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A streaming job that stores its tables and its checkpoint in one output folder.

    On restart Spark replays the in-flight micro-batch, so `store` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.folder = OutputFolder(spark, output)

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's stateful aggregation. By default, return the stream unchanged."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all rows processed so far."""

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query, with a trigger `interval` like "1 minute" or `availableNow`.

        `partitions` overrides the session's shuffle partition count for this query. On the first
        start it fixes the number of state stores, each of which writes files in every batch.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.aggregate(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
            .option("checkpointLocation", self.folder.claim("checkpoint"))
            .trigger(**trigger)
        )
        if partitions is None:
            return writer.start()
        # A streaming query copies the session config when it starts.
        previous_partitions = self.spark.conf.get(_PARTITIONS_SETTING)
        self.spark.conf.set(_PARTITIONS_SETTING, partitions)
        try:
            return writer.start()
        finally:
            self.spark.conf.set(_PARTITIONS_SETTING, previous_partitions)

    def catch_up(
        self, stream_df: DataFrame, partitions: int | None = None
    ) -> DataFrame:
        """Process all available input and return the `result`."""
        self.start(stream_df, partitions=partitions).awaitTermination()
        return self.result()
