"""Test queries that are hard to express in SQL against brute-force Python implementations."""

import math
import statistics
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from closingbell import schemas
from closingbell.operators import correlation, cross_section, neighbours
from closingbell.queries import comparisons, similarity, time_series
from closingbell.queries import shared_sql as sql
from tests.support import (
    assert_same_rows,
    make_df,
    listing,
    make_quote,
    fetch_sql_rows,
    weekdays,
)


def load_daily_series(tables_dir: str) -> dict[str, list]:
    series_by_ticker = defaultdict(list)
    closes = fetch_sql_rows(f"WITH {sql.DAILY_CLOSES} FROM daily_closes", tables_dir)
    for ticker, day, close in sorted(closes):
        series_by_ticker[ticker].append((day, close))
    return series_by_ticker


def test_exponential_trend(spark, tables_dir):
    expected = []
    for ticker, series in load_daily_series(tables_dir).items():
        fast_ema = slow_ema = prev_close = series[0][1]
        avg_gain = avg_loss = 0.0
        for i, (day, close) in enumerate(series):
            fast_ema += 2 / 13 * (close - fast_ema)
            slow_ema += 2 / 27 * (close - slow_ema)
            gain = max(close - prev_close, 0)
            loss = max(prev_close - close, 0)
            prev_weight = 14 if i <= 14 else 13
            avg_gain = (prev_weight * avg_gain + gain) / 14
            avg_loss = (prev_weight * avg_loss + loss) / 14
            rsi = (
                100 * avg_gain / (avg_gain + avg_loss)
                if i >= 14 and avg_gain + avg_loss
                else None
            )
            expected.append((ticker, day, close, fast_ema, slow_ema, rsi))
            prev_close = close

    assert_same_rows(time_series.exponential_trend(spark, tables_dir), expected)


def test_clipped_return_stats(spark, tables_dir):
    expected = []
    for ticker, series in load_daily_series(tables_dir).items():
        returns = [
            math.log(close / prev_close)
            for (_, prev_close), (_, close) in pairwise(series)
        ]
        if len(returns) < 30:
            continue
        history = [[], returns]
        while history[-1] != history[-2]:
            mean, stddev = statistics.fmean(history[-1]), statistics.stdev(history[-1])
            history.append(
                [value for value in history[-1] if abs(value - mean) <= 4 * stddev]
            )
        raw_stats = len(returns), statistics.stdev(returns)
        expected.append(
            (ticker, *raw_stats, len(history) - 3, len(history[-1]), stddev)
        )

    assert max(row[3] for row in expected) > 1
    assert_same_rows(time_series.clipped_return_stats(spark, tables_dir), expected)


def compute_capped_weights(volumes: list[int]) -> list[float]:
    cap = max(0.1, 1 / len(volumes))
    weights = [volume / sum(volumes) for volume in volumes]
    while max(weights) > cap + 1e-13:
        remaining_weight = 1 - cap * sum(weight >= cap for weight in weights)
        uncapped_total = sum(weight for weight in weights if weight < cap)
        weights = [
            cap if weight >= cap else weight * remaining_weight / uncapped_total
            for weight in weights
        ]
    return weights


def test_capped_sector_weights(spark, tables_dir):
    members_sql = f"""
        WITH {sql.STORED_INPUTS}, {sql.CLASSIFIED_STOCK_YEARS}
        SELECT year, exchange, sector, list(ticker ORDER BY ticker), list(volume ORDER BY ticker)
        FROM members WHERE exchange IS NOT NULL AND volume > 0 GROUP BY ALL"""
    expected = [
        (ticker, *group_key, volume, volume / sum(volumes), weight)
        for *group_key, tickers, volumes in fetch_sql_rows(members_sql, tables_dir)
        for ticker, volume, weight in zip(
            tickers, volumes, compute_capped_weights(volumes)
        )
    ]
    assert_same_rows(comparisons.capped_sector_weights(spark, tables_dir), expected)


def test_capping_one_stock_can_push_the_next_over_the_cap(spark):
    volumes_by_sector = {
        "cascade": [3**power for power in range(30)],
        "tied at the top": [1_000] * 9 + [1] * 5,
        "exactly ten": list(range(1, 11)),
        "eleven": list(range(1, 12)),
    }
    stocks = [
        (f"{sector} {i}", sector, volume, weight)
        for sector, volumes in volumes_by_sector.items()
        for i, (volume, weight) in enumerate(
            zip(volumes, compute_capped_weights(volumes))
        )
    ]
    quotes = [
        make_quote(ticker, "2020-01-02", 1.0, volume) for ticker, _, volume, _ in stocks
    ]
    listings = [listing(ticker, sector=sector) for ticker, sector, _, _ in stocks]

    weights = cross_section.capped_sector_weights(
        make_df(spark, quotes, schemas.QUOTES),
        make_df(spark, listings, schemas.LISTINGS),
    )

    assert_same_rows(weights.select("ticker", "sector", "volume", "weight"), stocks)


def test_correlation_skips_pairs_with_zero_variance_on_overlapping_days(spark):
    # These powers of 1.25 are exact as floats, so A and B have constant returns on overlapping days.
    days = weekdays("2020-01-01", 22)
    geometric_closes = [1.25**i for i in range(20)]
    closes = {
        "A": zip(days, [1.1, *geometric_closes]),
        "B": zip(days[1:], [*geometric_closes, geometric_closes[-1]]),
    }
    quotes = [
        make_quote(ticker, day, close)
        for ticker in closes
        for day, close in closes[ticker]
    ]
    listings = make_df(spark, map(listing, closes), schemas.LISTINGS)

    pairs = correlation.peer_correlations(
        make_df(spark, quotes, schemas.QUOTES), listings, threshold=-1, min_days=10
    )

    assert pairs.collect() == []


def validate_and_compute_recall(
    result, paths: dict[tuple[str, int], list[float]]
) -> float:
    """Validate the neighbour lists and their distances, and return recall against exact k-NN."""
    neighbour_lists = defaultdict(list)
    for ticker, year, rank, neighbour, distance in sorted(result.collect()):
        assert distance == pytest.approx(
            math.dist(paths[ticker, year], paths[neighbour, year])
        )
        neighbour_lists[ticker, year].append((rank, neighbour, distance))
    hits = []
    for (ticker, year), path in paths.items():
        candidates = (
            paths[peer, year]
            for peer, peer_year in paths
            if peer_year == year and peer != ticker
        )
        exact_distances = sorted(
            math.dist(path, candidate) for candidate in candidates
        )[:5]
        ranks, neighbour_tickers, distances = (
            zip(*neighbour_lists[ticker, year]) if exact_distances else ((), (), ())
        )
        assert ranks == tuple(range(1, len(exact_distances) + 1))
        assert len({ticker, *neighbour_tickers}) == len(exact_distances) + 1
        assert list(distances) == sorted(distances)
        hits += [distance <= exact_distances[-1] + 1e-9 for distance in distances]
    return statistics.fmean(hits)


def test_similar_stock_years(spark, tables_dir):
    month_end_closes = defaultdict(dict)
    for ticker, series in load_daily_series(tables_dir).items():
        for day, close in series:
            month_end_closes[ticker, day.year][day.month] = close
    paths = {
        stock_year: [
            math.log(close / prev_close)
            for prev_close, close in pairwise(closes.values())
        ]
        for stock_year, closes in month_end_closes.items()
        if len(closes) == 12
    }
    assert (
        validate_and_compute_recall(
            similarity.similar_stock_years(spark, tables_dir), paths
        )
        == 1
    )


@pytest.mark.parametrize(("reach", "least_share"), [(1.0, 1.0), (0.6, 0.98)])
def test_cell_partitioned_knn_meets_min_recall(spark, monkeypatch, reach, least_share):
    monkeypatch.setattr(neighbours, "_BLOCK_PATHS", 100)
    rng = np.random.default_rng(4)
    random_paths = rng.normal(0, rng.uniform(0.02, 0.2, (500, 1)), (500, 11)).tolist()
    paths = {(f"M{i}", 2020): path for i, path in enumerate(random_paths)}
    paths |= {(f"DORMANT{i}", 2020): [0.0] * 11 for i in range(250)}
    paths |= {(f"M{i}", 2021): [i / 10] * 11 for i in range(3)} | {
        ("M0", 2022): [0.0] * 11
    }
    rows = [(*stock_year, path) for stock_year, path in paths.items()]
    paths_df = make_df(spark, rows, "ticker string, year int, path array<double>")

    result = neighbours.find_nearest_neighbours(paths_df, reach=reach, cell_paths=25)

    assert validate_and_compute_recall(result, paths) >= least_share


def test_breakout_backtest(spark, tables_dir):
    expected = []
    for ticker, series in load_daily_series(tables_dir).items():
        capital, entry, peak = 100.0, None, 0.0
        for i, (day, close) in enumerate(series):
            if (
                entry is None
                and i >= 50
                and close > max(past_close for _, past_close in series[i - 50 : i])
            ):
                entry, peak = (day, close), close
            peak = max(peak, close)
            if entry and ((stopped_out := close <= 0.9 * peak) or i == len(series) - 1):
                capital *= close / entry[1]
                return_pct = 100 * (close - entry[1]) / entry[1]
                expected.append(
                    (ticker, *entry, day, close, stopped_out, return_pct, capital)
                )
                entry = None
    assert_same_rows(time_series.breakout_backtest(spark, tables_dir), expected)
