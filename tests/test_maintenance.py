"""Tests that stored tables reach the same state regardless of batching, replays or failures."""

from datetime import date
from unittest import mock

import pytest
from pyspark.sql.functions import col

from closingbell import schemas
from closingbell.plans import maintenance
from closingbell.plans.maintenance import CurrentListings, QuoteHistory, ReportStore
from closingbell.queries import companies, upkeep
from closingbell.queries import shared_sql as sql
from closingbell.sources.stored import StoredTable
from closingbell.sources.tables import Tables
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    listing,
    make_quote,
    make_raw_quote,
    fetch_sql_rows,
    stopping,
    update,
)


@pytest.fixture(scope="module")
def tables(spark, dirty_tables):
    return Tables(spark, dirty_tables)


def test_quote_updates_are_idempotent_and_order_independent(spark, tables, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    store.create(tables.quotes, tables.listings)

    for batch_id in (1, 0, 1):
        batch = tables.quote_updates.filter(col("update_id") % 2 == batch_id)
        store.apply_updates(batch, delivery=str(batch_id))
        if batch_id == 0:
            store.history.fold_updates()

    quotes = store.history.quotes().drop("source")
    assert_matches_sql(quotes, upkeep.APPLY_QUOTE_UPDATES_SQL, tables.folder)
    report_sql = (
        f"SELECT * EXCLUDE (refreshed) FROM ({upkeep.REFRESH_STOCK_REPORT_SQL})"
    )
    assert_matches_sql(store.stock_report.read(), report_sql, tables.folder)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rejected_updates_*"),
        tables.quote_updates.filter("ticker IS NULL OR date IS NULL"),
    )


def test_interrupted_merge_loses_no_data_and_completes_on_rerun(
    spark, tables, tmp_path
):
    def run_merge():
        history = QuoteHistory(spark, str(tmp_path))
        history.load(tables.quotes)
        history.merge_download(tables.raw_quotes, tables.listings, delivery="today")
        return history.quotes().drop("update_id")

    with stopping(StoredTable, "_partition_folders", at_call=2), pytest.raises(Stop):
        run_merge()
    quotes_after_failure = QuoteHistory(spark, str(tmp_path)).quotes()
    assert_same_rows(quotes_after_failure.select(*schemas.QUOTES.names), tables.quotes)

    for _ in range(2):
        assert_matches_sql(
            merged := run_merge(), upkeep.MERGE_RAW_INTO_HISTORY_SQL, tables.folder
        )
    rejected = spark.read.parquet(f"{tmp_path}/rejected_quotes_today")
    accepted = merged.filter("source = 'download'")
    assert accepted.count() + rejected.count() == tables.raw_quotes.count()


def test_stale_update_does_not_override_withdrawal_or_download(spark, tmp_path):
    history = QuoteHistory(spark, str(tmp_path))

    def apply_and_get_closes(*updates):
        history.apply_updates(
            make_df(spark, updates, schemas.QUOTE_UPDATES), delivery="next"
        )
        return sorted(row.close for row in history.quotes().collect())

    quotes = [make_quote("A", "2019-05-02", 1.0), make_quote("A", "2020-01-02", 2.0)]
    history.load(make_df(spark, quotes, schemas.QUOTES))
    files_2019 = history.ledger.read(["2019"]).inputFiles()

    assert apply_and_get_closes(update(5, "A", "2020-01-02", withdrawn=True)) == [1.0]
    assert apply_and_get_closes(update(4, "A", "2020-01-02", 3.0)) == [1.0]
    raw_quotes = make_df(
        spark, [make_raw_quote("A", "2020-1-2", 4.0)], schemas.RAW_QUOTES
    )
    history.merge_download(
        raw_quotes, make_df(spark, [listing("A")], schemas.LISTINGS), "next"
    )
    assert apply_and_get_closes(update(5, "A", "2020-01-02", withdrawn=True)) == [
        1.0,
        4.0,
    ]
    assert apply_and_get_closes(update(6, "A", "2020-01-02", 5.0)) == [1.0, 5.0]
    assert history.ledger.read(["2019"]).inputFiles() == files_2019


def test_withdrawing_only_quote_removes_stock_year_from_reports(spark, tmp_path):
    quotes = [make_quote("A", "2019-05-02", 1.0), make_quote("A", "2020-01-02", 2.0)]
    listings = make_df(spark, [listing("A")], schemas.LISTINGS)
    store = ReportStore(spark, str(tmp_path))
    store.create(make_df(spark, quotes, schemas.QUOTES), listings)
    files_2019 = store.stock_report.read(["2019"]).inputFiles()

    withdrawal = make_df(
        spark, [update(1, "A", "2020-01-02", withdrawn=True)], schemas.QUOTE_UPDATES
    )
    store.apply_updates(withdrawal, "next")

    for report in (store.stock_report, store.industry_report):
        assert report.read().select("year").collect() == [(2019,)]
    assert store.stock_report.read().inputFiles() == files_2019


def test_quote_and_listing_updates_do_not_rewrite_history_files(spark, tmp_path):
    days = [f"{year}-03-01" for year in range(2016, 2024)]
    store = ReportStore(spark, str(tmp_path))
    store.create(
        make_df(spark, [make_quote("A", day, 1.0) for day in days], schemas.QUOTES),
        make_df(spark, [listing("A")], schemas.LISTINGS),
    )
    files_before = set((tmp_path / "history").rglob("*"))

    quote_updates = [update(i, "A", day, 2.0) for i, day in enumerate(days)]
    store.apply_updates(make_df(spark, quote_updates, schemas.QUOTE_UPDATES), "next")
    listing_updates = make_df(
        spark, [(1, date(2024, 1, 1), *listing("A", "New"))], schemas.LISTING_UPDATES
    )
    with mock.patch.object(store.history.ledger, "read", side_effect=AssertionError):
        store.update_listings(listing_updates)

    assert set((tmp_path / "history").rglob("*")) == files_before
    assert (
        store.stock_report.read().select("name", "max_price").collect()
        == [("New", 2.0)] * 8
    )
    store.history.fold_updates()
    assert store.history.pending.read().isEmpty()
    assert store.history.ledger.read().select("close").collect() == [(2.0,)] * 8


def test_reports_recover_from_failure_in_each_load_step(spark, tables, tmp_path):
    ReportStore(spark, str(tmp_path)).create(tables.quotes, tables.listings)
    load_steps = (
        lambda store: store.update_listings(tables.listing_updates),
        lambda store: store.merge_download(tables.raw_quotes, "today"),
        lambda store: store.apply_updates(tables.quote_updates, "today"),
    )
    for run_step in load_steps:
        before = ReportStore(spark, str(tmp_path)).industry_report.read().collect()
        with stopping(ReportStore, "_refresh_figures"), pytest.raises(Stop):
            run_step(ReportStore(spark, str(tmp_path)))
        store = ReportStore(spark, str(tmp_path))
        assert_same_rows(store.industry_report.read(), before)
        run_step(store)

    industry_report = store.industry_report.read()
    assert_matches_sql(
        industry_report, upkeep.UPDATE_STORE_AND_REPORTS_SQL, tables.folder
    )
    stock_ctes = f"WITH {upkeep.DELIVERED_INPUTS}, quotes AS (FROM delivered), {sql.STOCK_REPORT}"
    assert_same_rows(
        store.stock_report.read(),
        fetch_sql_rows(f"{stock_ctes} FROM stock_report", tables.folder),
    )

    for run_step in load_steps:
        run_step(store)
    assert_same_rows(store.industry_report.read(), industry_report)


def test_listing_upserts_are_idempotent_and_order_independent(spark, tables, tmp_path):
    for batch_id in (2, 0, 1, 2):
        current = CurrentListings(spark, str(tmp_path))
        current.load(tables.listings)
        current.upsert(tables.listing_updates.filter(col("change_id") % 3 == batch_id))

    assert_matches_sql(current.listings(), companies.UPSERT_LISTINGS_SQL, tables.folder)


def test_compaction_accounts_for_every_quote_and_can_overwrite_one_partition(
    spark, tables, tmp_path
):
    daily_rows = maintenance.compact_history(tables.quotes, str(tmp_path)).collect()
    n_quarantined = spark.read.parquet(f"{tmp_path}/quarantine").count()
    assert (
        sum(row.n_quotes for row in daily_rows) + n_quarantined == tables.quotes.count()
    )

    new_quotes = [
        make_quote("A", "2021-03-01", 7.0),
        make_quote("A", "2022-03-01", 8.0),
    ]
    result = maintenance.compact_history(
        make_df(spark, new_quotes, schemas.QUOTES), str(tmp_path), 2021
    )

    assert_same_rows(
        result,
        [*(row for row in daily_rows if row.year != 2021), (*new_quotes[0], 1, 1)],
    )


def test_ticker_sketches_are_stored_incrementally_by_month(spark, tmp_path):
    for day in ("2020-01-02", "2020-02-03", "2020-02-04"):
        quotes = make_df(spark, [make_quote("A", day, 1.0)], schemas.QUOTES)
        stored_sketches = maintenance.store_ticker_sketches(quotes, str(tmp_path))

    expected = [(date(2020, 1, 1), 1), (date(2020, 2, 1), 1)]
    assert_same_rows(stored_sketches.select("month", "n_quotes"), expected)
