"""Tests for Arrow batching in the exponential trend computation."""

from unittest import mock

from closingbell import schemas
from closingbell.operators import trend
from tests.support import assert_same_rows, make_df, make_quote, weekdays


def test_batch_size_is_bounded_without_resetting_ticker_state(spark, monkeypatch):
    series_lengths = {"A": 130, "B": 1, **{f"S{i}": 20 + i for i in range(30)}}
    rows = [
        make_quote(ticker, quote_date, 10.0 + i * 7 % 11)
        for ticker, n_days in series_lengths.items()
        for i, quote_date in enumerate(weekdays("1969-12-01", n_days))
    ]
    quotes_df = make_df(spark, reversed(rows), schemas.QUOTES)
    single_batch_rows = trend.compute_trend_indicators(quotes_df).collect()

    with mock.patch.object(type(quotes_df), "mapInArrow", lambda *args: args):
        daily_df, smooth_batches, _ = trend.compute_trend_indicators(quotes_df)
    monkeypatch.setattr(trend, "_BATCH_CLOSES", 50)
    batches = list(smooth_batches(daily_df.toArrow().to_batches(max_chunksize=25)))

    assert max(map(len, batches)) < 50 + 25 + series_lengths["A"]
    smoothed_rows = [row.values() for batch in batches for row in batch.to_pylist()]
    assert_same_rows(smoothed_rows, single_batch_rows)
