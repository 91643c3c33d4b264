"""Read the Parquet input tables of the named queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from closingbell import schemas
from closingbell.sources.arrivals import read_file_stream

TABLE_SCHEMAS = {
    "stock_listings": schemas.LISTINGS,
    "stock_quotes": schemas.QUOTES,
    "raw_quotes": schemas.RAW_QUOTES,
    "feed_lines": schemas.FEED_LINES,
    "quote_updates": schemas.QUOTE_UPDATES,
    "listing_updates": schemas.LISTING_UPDATES,
}


@dataclass(frozen=True)
class Tables:
    """The tables in `folder`, each a Parquet file or folder named `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema to avoid a schema inference job."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream."""
        # A file stream requires a folder or a glob; the braces turn a single file into a glob.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return read_file_stream(self.spark, pattern, TABLE_SCHEMAS[name])

    @property
    def listings(self) -> DataFrame:
        """The raw company listings."""
        return self.read("stock_listings")

    @property
    def quotes(self) -> DataFrame:
        """The quote history."""
        return self.read("stock_quotes")

    @property
    def raw_quotes(self) -> DataFrame:
        """The latest quote download, with adjusted closes and unvalidated date strings."""
        return self.read("raw_quotes")

    @property
    def feed_lines(self) -> DataFrame:
        """The lines of an archive of semicolon-delimited files."""
        return self.read("feed_lines")

    @property
    def quote_updates(self) -> DataFrame:
        """Change events that insert, correct or delete quotes."""
        return self.read("quote_updates")

    @property
    def listing_updates(self) -> DataFrame:
        """Effective-dated updates to listings."""
        return self.read("listing_updates")
