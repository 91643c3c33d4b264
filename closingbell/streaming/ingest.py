"""Validate and parse raw quotes and feed lines as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from closingbell import schemas
from closingbell.concurrency import run_concurrently
from closingbell.operators import cleaning, feed
from closingbell.schemas import DATE, INT, LONG, TEXT
from closingbell.sources.delimited import (
    get_malformed_lines,
    parse_records,
    materialize_records,
)
from closingbell.sources.lines import add_line_ids, renumbered
from closingbell.sources.stored import BatchedTable
from closingbell.streaming.job import StreamJob

CURATED_QUOTES_SCHEMA = schemas.build_schema(*schemas.QUOTES, raw_date=TEXT)
MALFORMED_LINES_SCHEMA = schemas.build_schema(
    *schemas.FEED_LINES, reason=TEXT, n_fields=INT, bad_column=TEXT
)
CONTROL_TOTALS_SCHEMA = schemas.build_schema(
    file_name=TEXT,
    n_lines=LONG,
    n_headers=LONG,
    n_listings=LONG,
    n_quotes=LONG,
    n_malformed=LONG,
    total_volume=LONG,
    first_date=DATE,
    last_date=DATE,
)


class QuotePreparation(StreamJob):
    """Append valid raw quotes to `curated` and rejected ones, with a reason, to `quarantine`."""

    def __init__(self, spark: SparkSession, output: str, listings: DataFrame) -> None:
        super().__init__(spark, output)
        self._listings = listings
        self.curated = BatchedTable(
            spark, self.folder.claim("curated"), CURATED_QUOTES_SCHEMA
        )
        self.quarantine = BatchedTable(
            spark, self.folder.claim("quarantine"), schemas.REJECTED_QUOTES
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        raw_quotes = cleaning.nullify_empty_text(batch_df)
        valid_df, rejected_df = cleaning.validate_prices(raw_quotes, self._listings)
        parsed_df = cleaning.parse_dates(valid_df.withColumn("raw_date", col("date")))
        self.curated.append(cleaning.add_year(parsed_df), batch_id)
        self.quarantine.append(rejected_df, batch_id)

    def result(self) -> DataFrame:
        """Union both tables, with `outcome` set to `curated` or the rejection reason."""
        curated_df = self.curated.read().withColumn("outcome", lit("curated"))
        rejected_df = cleaning.drop_adj_close(
            self.quarantine.read()
        ).withColumnsRenamed({"date": "raw_date", "reason": "outcome"})
        return curated_df.unionByName(rejected_df, allowMissingColumns=True)


class MalformedLinesJob(StreamJob):
    """Parse incoming delimited files against a schema and append the malformed lines to `lines`."""

    def __init__(
        self, spark: SparkSession, output: str, schema: StructType, sep: str
    ) -> None:
        super().__init__(spark, output)
        self._layout = schema, sep
        self.lines = BatchedTable(
            spark, self.folder.claim("lines"), MALFORMED_LINES_SCHEMA
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_records(add_line_ids(batch_df), *self._layout)
        with materialize_records(parsed_df.drop("row")) as records, get_malformed_lines(
            records
        ) as malformed_df:
            self.lines.append(malformed_df, batch_id)

    def result(self) -> DataFrame:
        return self.lines.read()


class FeedIngest(StreamJob):
    """Route feed lines to `listings`, `quotes` or `quarantine` and record control totals per file.

    If the input has no `line_id`, each line is assigned its line number in the source file.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.listings = BatchedTable(
            spark, self.folder.claim("listings"), schemas.LISTINGS
        )
        self.quotes = BatchedTable(spark, self.folder.claim("quotes"), schemas.QUOTES)
        self.quarantine = BatchedTable(
            spark, self.folder.claim("quarantine"), MALFORMED_LINES_SCHEMA
        )
        self._totals = BatchedTable(
            spark, self.folder.claim("control_totals"), CONTROL_TOTALS_SCHEMA
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if "line_id" in batch_df.columns:
            self._route(batch_df, batch_id)
        else:
            lines_with_ids = add_line_ids(batch_df)
            with renumbered(lines_with_ids, lines_with_ids) as lines:
                self._route(lines, batch_id)

    def _route(self, lines: DataFrame, batch_id: int) -> None:
        parsed_df = feed.parse_lines(lines).persist()
        listings, quotes = feed.route_records(parsed_df)
        try:
            run_concurrently(
                self.spark,
                lambda: self.quotes.append(quotes, batch_id),
                lambda: self.listings.append(listings, batch_id),
                lambda: self.quarantine.append(
                    feed.get_malformed_records(parsed_df), batch_id
                ),
                lambda: self._totals.append(
                    feed.compute_control_totals(parsed_df), batch_id
                ),
            )
        finally:
            parsed_df.unpersist()

    def result(self) -> DataFrame:
        """Return the control totals for each file, merged across all micro-batches."""
        return feed.merge_control_totals(self._totals.read())
