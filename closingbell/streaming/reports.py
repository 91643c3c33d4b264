"""Update the yearly reports incrementally as quotes arrive.

The state store holds one small row per stock and year, built by the same aggregation as the batch
reports. Each micro-batch emits only the stock-years that it changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closingbell import schemas
from closingbell.operators import industry, yearly
from closingbell.operators.listings import filter_classified
from closingbell.schemas import INDUSTRY_YEAR_KEYS, STOCK_YEAR_KEYS
from closingbell.sources.scratch import stashed
from closingbell.sources.stored import StoredTable
from closingbell.streaming.job import StreamJob


class LiveStockReport(StreamJob):
    """Upsert the changed stock-years into `stock_report`."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str, listings: DataFrame) -> None:
        super().__init__(spark, output)
        self._listings = listings
        self.report = StoredTable(
            spark, self.folder.claim("stock_report"), schemas.STOCK_REPORT, col("year")
        )

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        metric_columns = ("growth", "min_price", "max_price", "avg_volume")
        return yearly.aggregate_stock_years(stream_df).select(
            *STOCK_YEAR_KEYS, *metric_columns
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with stashed(self.spark, batch_df) as changed_df:
            updates_df = yearly.build_stock_report_from_years(
                changed_df, self._listings
            )
            self.report.upsert(updates_df, STOCK_YEAR_KEYS, stale=changed_df)

    def result(self) -> DataFrame:
        return self.report.read()


class LiveIndustryReport(StreamJob):
    """Upsert the changed industry-years into `industry_report`.

    A late quote can lower the top stock's growth, so a running maximum would be incorrect. The job
    stores every stock-year in `summary` and recomputes each changed industry's top stocks from it.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str, listings: DataFrame) -> None:
        super().__init__(spark, output)
        self._listings = listings
        self._summary = StoredTable(
            spark,
            self.folder.claim("summary"),
            schemas.TICKER_YEAR_SUMMARY,
            col("year"),
        )
        self.report = StoredTable(
            spark, self.folder.claim("industry_report"), schemas.INDUSTRY_REPORT
        )

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return yearly.aggregate_stock_years(stream_df).select(
            *STOCK_YEAR_KEYS, "first_close", "last_close", "volume"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        classified_df = filter_classified(
            industry.build_summary_from_stock_years(batch_df, self._listings)
        )
        with stashed(self.spark, classified_df) as changed_df:
            self._summary.upsert(changed_df, STOCK_YEAR_KEYS)
            stale_keys = changed_df.select(*INDUSTRY_YEAR_KEYS).distinct()
            summary_df = self._summary.read(self._summary.partitions_of(changed_df))
            report_df = industry.build_industry_report_from_summary(summary_df)
            updates_df = report_df.join(
                stale_keys, list(INDUSTRY_YEAR_KEYS), "left_semi"
            )
            self.report.upsert(updates_df, INDUSTRY_YEAR_KEYS, stale_keys)

    def result(self) -> DataFrame:
        return self.report.read()
