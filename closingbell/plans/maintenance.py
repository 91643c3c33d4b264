"""Incrementally maintain a stored quote history, its listings and its yearly reports.

Each is a `StoredTable`: an interrupted write loses no data, and a rerun completes it.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, spark_partition_id, when

from closingbell import schemas
from closingbell.concurrency import run_concurrently
from closingbell.functions.draws import content_hash
from closingbell.functions.nulls import all_not_null
from closingbell.operators import (
    cleaning,
    industry,
    listing_changes,
    quote_changes,
    yearly,
)
from closingbell.operators.daily import dedupe_daily_quotes
from closingbell.operators.joins import union_all, join_lookup
from closingbell.operators.listings import (
    attach_company_left,
    distinct_tickers,
    filter_classified,
)
from closingbell.operators.sketches import build_monthly_ticker_sketches
from closingbell.operators.spreading import task_count
from closingbell.schemas import (
    DOUBLE,
    INDUSTRY_KEYS,
    INDUSTRY_YEAR_KEYS,
    INT,
    LONG,
    STOCK_YEAR_KEYS,
    TEXT,
)
from closingbell.sources.folders import OutputFolder, SharedPath
from closingbell.sources.scratch import stashed
from closingbell.sources.stored import NULL_PARTITION_VALUE, StoredTable

_METRIC_COLUMNS = (
    "first_close",
    "last_close",
    "growth",
    "min_price",
    "max_price",
    "avg_volume",
)
_STOCK_YEARS_SCHEMA = schemas.build_schema(
    ticker=TEXT, year=INT, volume=LONG, **dict.fromkeys(_METRIC_COLUMNS, DOUBLE)
)
_STALE_KEYS_SCHEMA = schemas.build_schema(
    ticker=TEXT, year=INT, industry=TEXT, sector=TEXT, requoted=schemas.BOOLEAN
)


def _consistent_year() -> Column:
    year = F.year("date")
    return when(coalesce("year", year) == year, year)


def _repartition_for_write(ledger: DataFrame, n_rows: int) -> DataFrame:
    """Repartition about `n_rows` rows into small tasks, since a write by year sorts each task.

    Range partitioning limits the years per task, and therefore the number of output files.
    `origin` acts as a salt, so a skewed stock-day key can be split across partitions.
    """
    keyed = ledger.withColumns(
        {"place": _consistent_year(), "origin": spark_partition_id()}
    )
    n_partitions = task_count(ledger.sparkSession, n_rows)
    return keyed.repartitionByRange(
        n_partitions, "place", *schemas.STOCK_DAY_KEYS, "origin"
    )


class QuoteHistory:
    """Merge-on-read quote history in `<folder>/history`, with deltas in `pending_updates`.

    Updates can affect any year, so they are stored separately and applied at read time: an update
    batch never rewrites the history. A download rewrites the year partitions its dates fall in.
    The few quotes with a null date, or a `year` that does not match their date, share a null
    partition that is included in every read by year.

    Invalid records are written to a quarantine folder named after their delivery.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = OutputFolder(spark, folder)
        year = F.year("date")
        self.ledger = StoredTable(
            spark,
            self._folder.claim("history"),
            quote_changes.LEDGER_SCHEMA,
            _consistent_year(),
        )
        self.pending = StoredTable(
            spark,
            self._folder.claim("pending_updates"),
            quote_changes.LATEST_UPDATES_SCHEMA,
            year,
        )

    def load(self, quotes: DataFrame) -> None:
        """Initialize the history with these quotes, unless it already exists."""
        if not self.ledger.exists():
            self.ledger.replace(
                _repartition_for_write(quote_changes.to_ledger(quotes), quotes.count())
            )

    def quotes(self, years: Sequence[int] | None = None) -> DataFrame:
        """Return current quotes with `source` and any `update_id`, optionally filtered by year."""
        ledger = self.ledger.read(
            None if years is None else [*map(str, years), NULL_PARTITION_VALUE]
        )
        if self.pending.partitions():
            ledger = quote_changes.apply_updates(ledger, self.pending.read())
        quotes = quote_changes.get_active_quotes(ledger)
        return quotes if years is None else quotes.filter(col("year").isin(*years))

    def touched_by(self, changes: DataFrame) -> DataFrame:
        """Return the stock-years affected by updates or a download. Call before applying them."""
        return quote_changes.get_affected_stock_years(
            self.ledger.read([NULL_PARTITION_VALUE]), changes
        )

    @contextmanager
    def validated(
        self, raw_quotes: DataFrame, listings: DataFrame, delivery: str
    ) -> Iterator[DataFrame]:
        """Quarantine raw quotes that fail validation, and yield the valid ones as typed quotes."""
        with stashed(
            self._spark, cleaning.add_rejection_reason(raw_quotes, listings)
        ) as checked:
            valid, rejected = cleaning.split_valid_and_rejected(checked)
            self._folder.publish(rejected, f"rejected_quotes_{delivery}")
            yield cleaning.to_typed_quotes(valid)

    def replace_days(self, download: DataFrame) -> None:
        """Overwrite the stock-days covered by a validated download.

        A download that has already been merged, identified by row count and content hash, is
        skipped, so a redelivery does not revert later updates.
        """
        checksum_expr = F.sum(content_hash(download.columns, 0).cast("decimal(38,0)"))
        n_rows, checksum = download.agg(count("*"), checksum_expr).first()
        marker = (
            SharedPath(self._spark, self._folder.claim("merged"))
            / f"{n_rows}_{checksum}"
        )
        if not marker.exists():
            years = self.ledger.partitions_of(download)
            self._rewrite(
                years,
                lambda ledger: quote_changes.merge_download(ledger, download),
                n_rows,
            )
            marker.publish_text("")

    def merge_download(
        self, raw_quotes: DataFrame, listings: DataFrame, delivery: str
    ) -> None:
        """Validate a download and overwrite the stock-days it covers."""
        with self.validated(raw_quotes, listings, delivery) as download:
            self.replace_days(download)

    def apply_updates(self, updates: DataFrame, delivery: str) -> None:
        """Upsert new and corrected quotes and delete withdrawn ones."""
        has_key = quote_changes.has_update_key()

        def upsert_pending() -> None:
            years = self.pending.partitions_of(updates.filter(has_key))
            existing = self.pending.read(years)
            combined = existing.unionByName(updates.select(*existing.columns))
            self.pending.replace(quote_changes.get_latest_updates(combined), years)

        def quarantine() -> None:
            self._folder.publish(
                updates.filter(~has_key), f"rejected_updates_{delivery}"
            )

        run_concurrently(self._spark, upsert_pending, quarantine)

    def fold_updates(self) -> None:
        """Compact pending updates into the history so reads no longer have to merge them."""
        self._rewrite(self.pending.partitions(), lambda ledger: ledger)

    def _rewrite(
        self,
        years: list[str],
        transform: Callable[[DataFrame], DataFrame],
        n_added: int = 0,
    ) -> None:
        """Rewrite year partitions: merge pending updates (idempotent), then apply `transform`."""
        if years:
            partitions = [*years, NULL_PARTITION_VALUE]
            pending = self.pending.read(years)
            existing = self.ledger.read(partitions)
            merged = quote_changes.apply_updates(existing, pending)
            n_rows = existing.count() + pending.count() + n_added
            self.ledger.replace(
                _repartition_for_write(transform(merged), n_rows), partitions
            )
            self.pending.replace(pending.limit(0), years)


class CurrentListings:
    """The current listing for each ticker, stored in `<folder>/listings`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        path = OutputFolder(spark, folder).claim("listings")
        self.table = StoredTable(spark, path, listing_changes.CURRENT_LISTINGS_SCHEMA)

    def load(self, listings: DataFrame) -> None:
        """Initialize the table from a listings snapshot, unless it already exists."""
        if not self.table.exists():
            self.table.replace(listing_changes.init_current_listings(listings))

    def upsert(self, updates: DataFrame) -> None:
        """Upsert effective-dated listing updates."""
        self.table.replace(
            listing_changes.apply_listing_updates(self.table.read(), updates)
        )

    def listings(self) -> DataFrame:
        """Return the current listings with their effective date and `status`."""
        return self.table.read().drop("change_id")


class ReportStore:
    """A quote history, its listings and both yearly reports, stored in one folder.

    Stock-year metrics are also materialized, so a delivery recomputes only the affected keys and a
    listing update reads no quotes. Affected keys are recorded in `stale` before any data changes.
    After a failure the previous reports remain readable, and the next delivery, whether a retry or
    a new one, brings them up to date.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.history = QuoteHistory(spark, folder)
        self.companies = CurrentListings(spark, folder)
        claim_path = OutputFolder(spark, folder).claim
        year = col("year")
        self._stale = StoredTable(spark, claim_path("stale"), _STALE_KEYS_SCHEMA)
        self._years = StoredTable(
            spark, claim_path("stock_years"), _STOCK_YEARS_SCHEMA, year
        )
        self.stock_report = StoredTable(
            spark, claim_path("stock_report"), schemas.STOCK_REPORT, year
        )
        self.industry_report = StoredTable(
            spark, claim_path("industry_report"), schemas.INDUSTRY_REPORT
        )

    def exists(self) -> bool:
        """Return whether `create` has completed."""
        return self._stale.exists()

    def create(self, quotes: DataFrame, listings: DataFrame) -> None:
        """Initialize the store, unless it already exists."""
        if self.exists():
            return
        run_concurrently(
            self._spark,
            lambda: self.history.load(quotes),
            lambda: self.companies.load(listings),
        )
        self._years.replace(yearly.aggregate_stock_years(self.history.quotes()))
        stock_years = self._years.read()
        industries = industry.build_industry_report_from_summary(
            self._summary(stock_years)
        )
        run_concurrently(
            self._spark,
            lambda: self.stock_report.replace(self._stock_rows(stock_years)),
            lambda: self.industry_report.replace(industries),
        )
        self._stale.replace(self._stale.read())

    def update_listings(self, updates: DataFrame) -> None:
        """Apply effective-dated updates. A ticker's latest listing applies to all its years."""
        affected = self._years.read().join(
            distinct_tickers(updates), "ticker", "left_semi"
        )
        with self._changing(affected, requoted=False):
            self.companies.upsert(updates)

    def merge_download(self, raw_quotes: DataFrame, delivery: str) -> None:
        """Validate a download against current listings and overwrite the stock-days it covers."""
        with (
            self.history.validated(
                raw_quotes, self.companies.listings(), delivery
            ) as download,
            self._changing(self.history.touched_by(download), requoted=True),
        ):
            self.history.replace_days(download)

    def apply_updates(self, updates: DataFrame, delivery: str) -> None:
        """Apply update messages for new, corrected and withdrawn quotes."""
        with self._changing(self.history.touched_by(updates), requoted=True):
            self.history.apply_updates(updates, delivery)

    @contextmanager
    def _changing(self, affected: DataFrame, requoted: bool) -> Iterator[None]:
        """Mark stock-years as stale under their pre-update industry, and refresh them on exit."""
        newly_stale = self._classified(affected).withColumn("requoted", lit(requoted))
        self._stale.replace(self._stale.read().unionByName(newly_stale))
        yield
        stale_keys = self._stale.read()
        self._refresh_figures(stale_keys.filter("requoted").select(*STOCK_YEAR_KEYS))
        stock_years = self._years.read(self._years.partitions_of(stale_keys))
        run_concurrently(
            self._spark,
            lambda: self._refresh_stocks(
                stock_years, stale_keys.select(*STOCK_YEAR_KEYS)
            ),
            lambda: self._refresh_industries(stock_years, stale_keys),
        )
        self._stale.replace(stale_keys.limit(0))

    def _refresh_figures(self, stale_keys: DataFrame) -> None:
        if years := [int(year) for year in self._years.partitions_of(stale_keys)]:
            quotes = join_lookup(
                self.history.quotes(years), stale_keys, STOCK_YEAR_KEYS, "left_semi"
            )
            self._years.upsert(
                yearly.aggregate_stock_years(quotes)[_STOCK_YEARS_SCHEMA.names],
                STOCK_YEAR_KEYS,
                stale_keys,
            )

    def _refresh_stocks(self, stock_years: DataFrame, stale_keys: DataFrame) -> None:
        recomputed = self._stock_rows(
            stock_years.join(stale_keys, list(STOCK_YEAR_KEYS), "left_semi")
        )
        self.stock_report.upsert(recomputed, STOCK_YEAR_KEYS, stale_keys)

    def _refresh_industries(
        self, stock_years: DataFrame, stale_keys: DataFrame
    ) -> None:
        old_and_new_keys = union_all(
            stale_keys.drop("requoted"), self._classified(stale_keys)
        )
        group_keys = (
            filter_classified(old_and_new_keys).select(*INDUSTRY_YEAR_KEYS).distinct()
        )
        with stashed(self._spark, group_keys) as group_keys:
            summary = join_lookup(
                self._summary(stock_years), group_keys, INDUSTRY_YEAR_KEYS, "left_semi"
            )
            recomputed = industry.build_industry_report_from_summary(summary)
            self.industry_report.upsert(recomputed, INDUSTRY_YEAR_KEYS, group_keys)

    def _classified(self, stock_years: DataFrame) -> DataFrame:
        keys = stock_years.select(*STOCK_YEAR_KEYS)
        return attach_company_left(keys, self.companies.listings(), INDUSTRY_KEYS)

    def _stock_rows(self, stock_years: DataFrame) -> DataFrame:
        return yearly.build_stock_report_from_years(
            stock_years, self.companies.listings()
        )

    def _summary(self, stock_years: DataFrame) -> DataFrame:
        """Build the ticker-year summary, excluding empty tickers as the file-based reports do."""
        with_ticker = stock_years.filter(col("ticker") != "")
        return industry.build_summary_from_stock_years(
            with_ticker, self.companies.listings()
        )


def compact_history(
    quotes: DataFrame, output: str, year: int | None = None
) -> DataFrame:
    """Write and return `daily_quotes`, deduplicated by stock-day and partitioned by year.

    A full run writes quotes with a null ticker or date to `quarantine`. If `year` is given, only
    that partition is overwritten.
    """
    spark = quotes.sparkSession
    folder = OutputFolder(spark, output)
    path = folder.claim("daily_quotes")
    if year is None:
        daily_quotes = dedupe_daily_quotes(quotes)
        null_key_quotes = quotes.filter(~all_not_null(*schemas.STOCK_DAY_KEYS))
        folder.publish(null_key_quotes, "quarantine")
        folder.publish(daily_quotes, "daily_quotes", ["year"])
    else:
        in_year = col("date").between(f"{year:04d}-01-01", f"{year:04d}-12-31")
        daily_quotes = dedupe_daily_quotes(quotes.filter(in_year))
        with SharedPath(spark, path).replacing(f"year={year:d}") as staging_path:
            daily_quotes.drop("year").write.parquet(staging_path)
    return (
        spark.read.schema(daily_quotes.schema)
        .parquet(path)
        .select(*daily_quotes.columns)
    )


def store_ticker_sketches(quotes: DataFrame, output: str) -> DataFrame:
    """Upsert a sketch of the traded tickers for each month in `quotes`; return all stored sketches.

    Other months are preserved, so adding a month requires only that month's quotes.
    """
    spark = quotes.sparkSession
    sketches = build_monthly_ticker_sketches(quotes)
    table = StoredTable(
        spark, OutputFolder(spark, output).claim("sketches"), sketches.schema
    )
    with stashed(spark, sketches) as staged_sketches:
        table.upsert(staged_sketches, ["month"])
    return table.read()
