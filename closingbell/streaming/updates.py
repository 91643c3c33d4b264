"""Streaming jobs on quote update messages: latest quotes, hourly activity and revision alerts.

A message may be redelivered or superseded at any later time. State is therefore unbounded, and is
kept in tables partitioned by time and ticker rather than in Spark's state store. Each micro-batch
reads and rewrites only the partitions that its messages affect.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    hour,
    lit,
    max_by,
    pmod,
    quarter,
    unix_date,
    when,
    xxhash64,
    year,
)

from closingbell import schemas
from closingbell.functions.measures import percent_change
from closingbell.operators.daily import get_daily_closes
from closingbell.operators.joins import join_lookup
from closingbell.operators.quote_changes import (
    LATEST_UPDATES_SCHEMA,
    has_update_key,
    get_latest_updates,
)
from closingbell.schemas import BOOLEAN, DATE, DOUBLE, INT, LONG, STOCK_DAY_KEYS, TEXT
from closingbell.sources.scratch import stashed
from closingbell.sources.stored import BatchedTable, StoredTable
from closingbell.streaming.job import StreamJob

# Determines the partition layout of the stored tables, so it cannot change once a job has run.
_TICKER_BUCKETS = 8

_QUOTE_FIELDS = [
    schemas.QUOTE_UPDATES[name]
    for name in (*STOCK_DAY_KEYS, "update_id", *schemas.MEASURE_COLUMNS)
]
LATEST_QUOTES_SCHEMA = schemas.build_schema(*_QUOTE_FIELDS, n_live_days=LONG)
_QUARTERLY_LATEST_QUOTES_SCHEMA = schemas.build_schema(
    *LATEST_QUOTES_SCHEMA, quarter=INT
)

_RECEIPTS_SCHEMA = schemas.build_schema(
    update_id=LONG,
    sent_date=DATE,
    sent_hour=INT,
    withdrawn=BOOLEAN,
    ticker=TEXT,
    date=DATE,
    n_received=LONG,
)
HOURLY_ACTIVITY_SCHEMA = schemas.build_schema(
    sent_date=DATE,
    sent_hour=INT,
    n_received=LONG,
    n_updates=LONG,
    n_withdrawn=LONG,
    n_backdated=LONG,
    n_unusable=LONG,
    n_tickers=LONG,
    max_age_days=INT,
)
_CLOSES_SCHEMA = schemas.build_schema(ticker=TEXT, date=DATE, close=DOUBLE)
ALERTS_SCHEMA = schemas.build_schema(
    update_id=LONG,
    ticker=TEXT,
    date=DATE,
    kind=TEXT,
    stored_close=DOUBLE,
    new_close=DOUBLE,
    perc_change=DOUBLE,
)


def _ticker_bucket() -> Column:
    return pmod(xxhash64("ticker"), lit(_TICKER_BUCKETS))


def _quarter_key() -> Column:
    return 10 * year("date") + quarter("date")


def _quarter_bucket_key() -> Column:
    return _quarter_key().cast("long") * _TICKER_BUCKETS + _ticker_bucket()


class LatestQuoteBoard(StreamJob):
    """Maintain the latest non-withdrawn quote for each ticker in `board`.

    A withdrawal falls back to an earlier date, so `days` holds the latest update per ticker and
    date. `quarters` holds the latest quote per ticker and quarter to avoid rescanning old dates.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        claim_path = self.folder.claim
        self._days = StoredTable(
            spark, claim_path("days"), LATEST_UPDATES_SCHEMA, _quarter_bucket_key()
        )
        self._quarters = StoredTable(
            spark,
            claim_path("quarters"),
            _QUARTERLY_LATEST_QUOTES_SCHEMA,
            _ticker_bucket(),
        )
        self.board = StoredTable(
            spark, claim_path("board"), LATEST_QUOTES_SCHEMA, _ticker_bucket()
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with stashed(self.spark, get_latest_updates(batch)) as batch_updates:
            partitions = self._days.partitions_of(batch_updates)
            latest_updates = get_latest_updates(
                self._days.read(partitions).unionByName(batch_updates)
            )
            self._days.replace(
                _repartition_by_quarter_bucket(latest_updates), partitions
            )

            daily_quotes = self._days.read(partitions).withColumns(
                {"quarter": _quarter_key(), "n_live_days": lit(1)}
            )
            stale_keys = batch_updates.select(
                "ticker", _quarter_key().alias("quarter")
            ).distinct()
            active_quotes = daily_quotes.filter(~col("withdrawn")).join(
                stale_keys, stale_keys.columns, "left_semi"
            )
            self._quarters.upsert(
                _merge_latest_quotes(active_quotes, "quarter"),
                stale_keys.columns,
                stale_keys,
            )

            tickers = batch_updates.select("ticker").distinct()
            quarterly_quotes = self._quarters.read(
                self._quarters.partitions_of(tickers)
            )
            affected_quotes = quarterly_quotes.join(tickers, "ticker", "left_semi")
            self.board.upsert(
                _merge_latest_quotes(affected_quotes), ["ticker"], stale=tickers
            )

    def result(self) -> DataFrame:
        return self.board.read()


def _repartition_by_quarter_bucket(df: DataFrame) -> DataFrame:
    """Rebalance by quarter and ticker bucket to avoid a small file per task in each partition."""
    return df.withColumn("place", _quarter_bucket_key()).hint("rebalance", "place")


def _merge_latest_quotes(quotes: DataFrame, *period_columns: str) -> DataFrame:
    """Return the latest quote and total `n_live_days` per ticker, or per ticker and period."""
    return (
        quotes.groupBy("ticker", *period_columns)
        .agg(
            F.max("date").alias("date"),
            *(
                max_by(name, "date").alias(name)
                for name in ("update_id", *schemas.MEASURE_COLUMNS)
            ),
            F.sum("n_live_days").alias("n_live_days"),
        )
        .select(*LATEST_QUOTES_SCHEMA.names, *period_columns)
    )


class UpdateActivity(StreamJob):
    """Maintain counts by hour sent in `activity`, from the deduplicated messages in `receipts`."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._receipts = StoredTable(
            spark,
            self.folder.claim("receipts"),
            _RECEIPTS_SCHEMA,
            unix_date("sent_date"),
        )
        self.activity = StoredTable(
            spark,
            self.folder.claim("activity"),
            HOURLY_ACTIVITY_SCHEMA,
            year("sent_date"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        deliveries = batch.withColumns(
            {
                "sent_date": col("sent_at").cast("date"),
                "sent_hour": hour("sent_at"),
                "n_received": lit(1),
            }
        )
        with stashed(self.spark, _merge_receipts(deliveries)) as batch_receipts:
            partitions = self._receipts.partitions_of(batch_receipts)
            # Summing delivery counts is the only non-idempotent step, so skip it on batch replay.
            if not self._receipts.has_batch(batch_id):
                receipts = _merge_receipts(
                    self._receipts.read(partitions).unionByName(batch_receipts)
                )
                self._receipts.replace(receipts, partitions, batch_id)
            hourly_activity = _aggregate_hourly_activity(
                self._receipts.read(partitions)
            )
            self.activity.upsert(
                hourly_activity,
                ["sent_date"],
                stale=batch_receipts.select("sent_date").distinct(),
            )

    def result(self) -> DataFrame:
        return self.activity.read()


def _merge_receipts(receipts: DataFrame) -> DataFrame:
    key_columns = [name for name in _RECEIPTS_SCHEMA.names if name != "n_received"]
    return receipts.groupBy(*key_columns).agg(F.sum("n_received").alias("n_received"))


def _aggregate_hourly_activity(receipts: DataFrame) -> DataFrame:
    age_days = datediff("sent_date", "date")
    return receipts.groupBy("sent_date", "sent_hour").agg(
        F.sum("n_received").alias("n_received"),
        count("*").alias("n_updates"),
        count_if("withdrawn").alias("n_withdrawn"),
        count_if(age_days > 0).alias("n_backdated"),
        count_if(~has_update_key()).alias("n_unusable"),
        count_distinct("ticker").alias("n_tickers"),
        F.max(age_days).alias("max_age_days"),
    )


class RevisionAlerts(StreamJob):
    """Alert once per update that withdraws a stored close or revises it beyond the threshold.

    Alerts are appended to `alerts`. The first batch aggregates the history into daily `closes`,
    which later runs reuse.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        history: DataFrame,
        threshold_percent: float = 5,
    ) -> None:
        super().__init__(spark, output)
        self._history = history
        self._percent = threshold_percent
        self.closes = StoredTable(
            spark, self.folder.claim("closes"), _CLOSES_SCHEMA, _quarter_bucket_key()
        )
        self.alerts = BatchedTable(spark, self.folder.claim("alerts"), ALERTS_SCHEMA)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if not self.closes.exists():
            self.closes.replace(
                _repartition_by_quarter_bucket(get_daily_closes(self._history))
            )
        new_close = when(~col("withdrawn"), col("close")).alias("new_close")
        messages = batch.filter(has_update_key()).select(
            "update_id", *STOCK_DAY_KEYS, "withdrawn", new_close
        )
        with stashed(self.spark, messages.distinct()) as updates:
            # Use a literal lower bound so predicate pushdown can skip alerts for older messages.
            (min_update_id,) = updates.select(F.min("update_id")).first()
            existing_alerts = self.alerts.read(batch_id).filter(
                col("update_id") >= lit(min_update_id)
            )
            alerts = self._judge(
                updates, self.closes.read(self.closes.partitions_of(updates))
            )
            self.alerts.append(
                alerts.join(existing_alerts, "update_id", "left_anti"), batch_id
            )

    def _judge(self, updates: DataFrame, closes: DataFrame) -> DataFrame:
        stored_closes = closes.withColumnRenamed("close", "stored_close")
        change = percent_change(col("stored_close"), col("new_close"))
        exceeds_threshold = F.abs(change) > self._percent
        kind = when(col("withdrawn"), "withdrawn").when(exceeds_threshold, "revised")
        return (
            join_lookup(updates, stored_closes, STOCK_DAY_KEYS)
            .withColumns({"kind": kind, "perc_change": change})
            .filter(col("kind").isNotNull())
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
