"""Tests for the streaming jobs, including out-of-order input and mid-batch failure recovery."""

import random
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from closingbell import schemas
from closingbell.queries import streams
from closingbell.sources.arrivals import read_file_stream
from closingbell.sources.tables import TABLE_SCHEMAS, Tables
from closingbell.streaming.ingest import FeedIngest, QuotePreparation
from closingbell.streaming.reports import LiveIndustryReport, LiveStockReport
from closingbell.streaming.updates import (
    LatestQuoteBoard,
    RevisionAlerts,
    UpdateActivity,
)
from tests.support import (
    Stop,
    make_arrow_table,
    assert_matches_sql,
    make_df,
    listing,
    make_quote,
    update,
)

# (job class, streaming source table, lookup table, SQL for the expected final result)
JOBS = [
    (
        QuotePreparation,
        "raw_quotes",
        "stock_listings",
        streams.STREAM_PREPARE_QUOTES_SQL,
    ),
    (FeedIngest, "feed_lines", None, streams.STREAM_FEED_INGEST_SQL),
    (
        LiveStockReport,
        "stock_quotes",
        "stock_listings",
        streams.STREAM_STOCK_REPORT_SQL,
    ),
    (
        LiveIndustryReport,
        "stock_quotes",
        "stock_listings",
        streams.STREAM_INDUSTRY_REPORT_SQL,
    ),
    (LatestQuoteBoard, "quote_updates", None, streams.STREAM_LATEST_QUOTES_SQL),
    (UpdateActivity, "quote_updates", None, streams.STREAM_UPDATE_ACTIVITY_SQL),
    (
        RevisionAlerts,
        "quote_updates",
        "stock_quotes",
        streams.STREAM_REVISION_ALERTS_SQL,
    ),
]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.mark.parametrize(
    ("job_type", "table", "lookup", "sql"), JOBS, ids=[job[0].__name__ for job in JOBS]
)
def test_failed_job_resumes_without_data_loss_or_duplicates(
    spark, dirty_tables, inbox, job_type, table, lookup, sql
):
    source_table = pq.read_table(f"{dirty_tables}/{table}.parquet")
    shuffled_indices = random.Random(3).sample(
        range(len(source_table)), len(source_table)
    )
    for part in range(3):
        pq.write_table(
            source_table.take(shuffled_indices[part::3]), inbox / f"{part}.parquet"
        )
    stream_df = read_file_stream(
        spark, str(inbox), TABLE_SCHEMAS[table], files_per_batch=1
    )
    lookup_dfs = [Tables(spark, dirty_tables).read(lookup)] if lookup else []
    batch_ids = []

    class FailOnceJob(job_type):
        """Fails after writing the second batch but before committing it to the checkpoint."""

        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            batch_ids.append(batch_id)
            if batch_ids == [0, 1]:
                raise Stop

    with pytest.raises(StreamingQueryException):
        FailOnceJob(spark, f"{inbox.parent}/out", *lookup_dfs).catch_up(stream_df)
    result_df = FailOnceJob(spark, f"{inbox.parent}/out", *lookup_dfs).catch_up(
        stream_df
    )

    assert batch_ids == [0, 1, 1, 2]
    assert_matches_sql(result_df, sql, dirty_tables)


def deliver_and_process_batch(job, inbox, schema, *rows):
    pq.write_table(
        make_arrow_table(rows, schema), inbox / f"{len(list(inbox.iterdir()))}.parquet"
    )
    return job.catch_up(read_file_stream(job.spark, str(inbox), schema))


def test_late_arriving_quote_changes_top_growth_stock(spark, inbox):
    listings_df = make_df(spark, [listing("A"), listing("B")], schemas.LISTINGS)
    job = LiveIndustryReport(spark, f"{inbox.parent}/out", listings_df)

    def process_and_get_top_stock(*quotes):
        row = deliver_and_process_batch(job, inbox, schemas.QUOTES, *quotes).first()
        return row.best_grown_stock, row.stock_growth

    first_quotes = make_quote("A", "2020-06-01", 10.0), make_quote(
        "B", "2020-06-01", 10.0
    )
    last_quotes = make_quote("A", "2020-12-31", 20.0), make_quote(
        "B", "2020-12-31", 15.0
    )
    assert process_and_get_top_stock(*first_quotes, *last_quotes) == ("A", 100.0)
    assert process_and_get_top_stock(make_quote("A", "2020-01-02", 40.0)) == ("B", 50.0)


def test_stream_sets_state_store_partitions_without_changing_session_conf(
    spark, dirty_tables, tmp_path
):
    tables = Tables(spark, dirty_tables)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")

    job = LiveStockReport(spark, str(tmp_path), tables.listings)
    job.catch_up(tables.stream("stock_quotes"), partitions=3)

    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_withdrawals_fall_back_to_previous_quote_until_none_remain(spark, inbox):
    job = LatestQuoteBoard(spark, f"{inbox.parent}/out")

    def process_updates(*updates):
        latest_df = deliver_and_process_batch(
            job, inbox, schemas.QUOTE_UPDATES, *updates
        )
        return latest_df.select("close", "n_live_days").collect()

    old_date, new_date = "2019-03-01", "2024-01-02"
    assert process_updates(
        update(1, "A", old_date, 1.0), update(2, "A", new_date, 2.0)
    ) == [(2.0, 2)]
    assert process_updates(update(5, "A", new_date, withdrawn=True)) == [(1.0, 1)]
    assert process_updates(
        update(3, "A", new_date, 3.0), update(4, None, new_date, 4.0)
    ) == [(1.0, 1)]
    assert process_updates(update(6, "A", old_date, withdrawn=True)) == []


def test_backdated_update_rewrites_only_affected_partitions(spark, inbox):
    job = LatestQuoteBoard(spark, f"{inbox.parent}/out")
    dates = ("2016-01-05", "2020-07-01", "2024-01-02")
    updates = [update(i, f"T{i // 3}", dates[i % 3], 1.0) for i in range(120)]
    files_before = deliver_and_process_batch(
        job, inbox, schemas.QUOTE_UPDATES, *updates
    ).inputFiles()
    partitions_before = set(inbox.parent.glob("out/*/data/*/part=*"))

    latest_df = deliver_and_process_batch(
        job, inbox, schemas.QUOTE_UPDATES, update(999, "T7", "2016-01-06", 2.0)
    )

    written_partitions = (
        set(inbox.parent.glob("out/*/data/*/part=*")) - partitions_before
    )
    assert sorted(folder.parts[-4] for folder in written_partitions) == [
        "board",
        "days",
        "quarters",
    ]
    assert (
        len(set(files_before) & set(latest_df.inputFiles()))
        == len(files_before) - 1
        == 7
    )
    assert latest_df.filter("ticker = 'T7'").first().n_live_days == 4


def test_backdated_update_reads_only_affected_history_partitions(spark, inbox):
    quotes = [
        make_quote(f"T{i}", f"{year}-01-05", 1.0)
        for i in range(20)
        for year in (2016, 2023)
    ]
    job = RevisionAlerts(
        spark, f"{inbox.parent}/out", make_df(spark, quotes, schemas.QUOTES)
    )

    with mock.patch.object(job.closes, "read", wraps=job.closes.read) as read_spy:
        alerts_df = deliver_and_process_batch(
            job, inbox, schemas.QUOTE_UPDATES, update(1, "T7", "2016-01-05", 2.0)
        )

    assert alerts_df.select("kind", "perc_change").collect() == [("revised", 100.0)]
    scanned_rows = job.closes.read(*read_spy.call_args.args).collect()
    assert {row.date.year for row in scanned_rows} == {2016} and len(scanned_rows) < 10
