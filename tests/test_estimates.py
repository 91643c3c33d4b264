"""Tests that compare sketches with exact results and evaluate models on held-out data."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, dayofmonth, when

from closingbell import schemas
from closingbell.models import factors, forecasts, sectors, suspects
from closingbell.operators import adjustments, cleaning, sketches
from closingbell.queries import estimates
from closingbell.queries import shared_sql as sql
from closingbell.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    make_df,
    listing,
    make_quote,
    collect_sorted_rows,
    fetch_sql_rows,
    weekdays,
)

RETURNS_CTES = f"WITH {sql.STORED_INPUTS}, {sql.COMPANIES}, {sql.RETURNS}"


def test_volume_quantiles_are_within_rank_error(spark, tables_dir):
    volumes_sql = f"""{RETURNS_CTES}
        SELECT sector, year, list(volume) FROM quotes JOIN companies USING (ticker)
        WHERE {sql.IS_CLASSIFIED} AND year IS NOT NULL AND volume >= 0 GROUP BY ALL"""
    groups = {
        row[:2]: np.array(row[2]) for row in fetch_sql_rows(volumes_sql, tables_dir)
    }
    result = estimates.approx_volume_quantiles(spark, tables_dir)

    for sector, year, n, *quantiles in result.collect():
        group = groups.pop((sector, year))
        assert n == len(group)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in group
            assert (group < estimate).sum() <= (probability + 0.001) * n + 1
            assert (group <= estimate).sum() >= (probability - 0.001) * n - 1
    assert not groups


def test_volume_quantiles_preserve_integers_beyond_double_precision(spark):
    volumes = {2020: [2**53 + 1], 2021: [*range(60), *range(2**53, 2**53 + 40)]}
    quotes = [
        make_quote("A", f"{year}-01-05", 1.0, volume)
        for year in volumes
        for volume in volumes[year]
    ]

    result = sketches.estimate_volume_quantiles(
        make_df(spark, quotes, schemas.QUOTES),
        make_df(spark, [listing("A")], schemas.LISTINGS),
    )

    assert [row[3:] for row in collect_sorted_rows(result)] == [
        (2**53 + 1,) * 3,
        (49, 2**53 + 29, 2**53 + 38),
    ]


def test_approx_active_tickers_are_close_to_exact_counts(spark, tables_dir):
    counts_sql = """
        SELECT period, count(*), count(DISTINCT ticker)
        FROM (SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period
              FROM stock_quotes WHERE ticker IS NOT NULL AND date IS NOT NULL AND volume > 0)
        GROUP BY period"""
    exact_counts = {
        period: counts for period, *counts in fetch_sql_rows(counts_sql, tables_dir)
    }

    for level, period, n, estimate in estimates.approx_active_tickers(
        spark, tables_dir
    ).collect():
        n_quotes, n_tickers = exact_counts.pop(period)
        assert level == {7: "month", 4: "year", 3: "all"}[len(period)]
        assert n == n_quotes
        assert abs(estimate - n_tickers) <= max(2, 0.05 * n_tickers)
    assert not exact_counts


def test_monthly_sketch_size_is_bounded_at_high_cardinality(spark):
    quotes = spark.range(300_000).selectExpr(
        "string(id) AS ticker", "date'2020-01-02' AS date", "1 AS volume"
    )
    monthly = sketches.build_monthly_ticker_sketches(quotes)

    assert len(monthly.first().tickers) < 20_000
    assert sketches.active_tickers(monthly).first().active_tickers == pytest.approx(
        300_000, 0.05
    )


def test_held_out_sector_accuracy_exceeds_threshold(spark, sample_tables):
    predictions = estimates.predict_missing_sector(spark, sample_tables).toPandas()

    labelled = predictions.dropna(subset="known_sector")
    assert (labelled.known_sector == labelled.predicted_sector).mean() > 0.8
    assert set(predictions.predicted_sector) <= set(labelled.known_sector)


def test_sector_prediction_has_no_label_leakage(spark, dirty_tables):
    tables = Tables(spark, dirty_tables)
    eligible_sql = f"""{RETURNS_CTES}
        SELECT ticker, sector FROM daily_closes JOIN companies USING (ticker)
        GROUP BY ALL HAVING count(*) > 60"""
    before = sectors.predict_sectors(tables.quotes, tables.listings)
    assert_same_rows(
        before.drop("predicted_sector"), fetch_sql_rows(eligible_sql, dirty_tables)
    )

    for ticker in ("S2", "FLAT"):
        is_target = col("ticker") == ticker
        relabelled = tables.listings.withColumn(
            "sector", when(is_target, "A").otherwise(col("sector"))
        )
        after = sectors.predict_sectors(tables.quotes, relabelled)
        assert after.where(is_target).first()[1:] == (
            "A",
            before.where(is_target).first().predicted_sector,
        )


def compute_relative_rmse(forecast: pd.DataFrame) -> float:
    errors = forecast[["predicted", "naive"]].sub(forecast.actual, axis=0)
    mse = errors.pow(2).mean(skipna=False)
    return math.sqrt(mse.predicted / mse.naive)


def test_volume_forecast_beats_naive_baseline(spark, tables_dir):
    scored_days_sql = """
        SELECT ticker, date, ln(1 + max(volume)), lag(ln(1 + max(volume))) OVER stock
        FROM stock_quotes WHERE ticker IS NOT NULL AND date IS NOT NULL AND volume >= 0
        GROUP BY ticker, date
        WINDOW stock AS (PARTITION BY ticker ORDER BY date)
        QUALIFY row_number() OVER stock > 20 AND year(date) = year(max(date) OVER ())"""
    forecast = estimates.forecast_next_volume(spark, tables_dir)

    assert_same_rows(
        forecast.drop("predicted"), fetch_sql_rows(scored_days_sql, tables_dir)
    )
    scored = forecast.toPandas()
    assert np.isfinite(scored.predicted).all()
    assert len(scored) < 500 or compute_relative_rmse(scored) < 0.92


def test_volatility_forecast_beats_naive_baseline(spark, sample_tables):
    scored_months_sql = f"""{RETURNS_CTES},
        months AS (
            SELECT ticker, date_trunc('month', date)::DATE AS month, stddev_samp(log_return) AS v
            FROM kept_returns GROUP BY ALL HAVING count(*) >= 10)
        SELECT a.ticker, a.month, a.v, arg_max(b.v, b.month)
        FROM months a JOIN months b
          ON a.ticker = b.ticker AND date_diff('month', b.month, a.month) BETWEEN 1 AND 3
        WHERE year(a.month) = (SELECT year(max(date)) FROM daily_closes)
        GROUP BY ALL HAVING count(*) = 3"""
    forecast = estimates.forecast_monthly_volatility(spark, sample_tables)

    assert_same_rows(
        forecast.drop("predicted"), fetch_sql_rows(scored_months_sql, sample_tables)
    )
    scored = forecast.toPandas()
    assert (scored.predicted >= 0).all() and compute_relative_rmse(scored) < 1


@pytest.mark.parametrize(
    "forecast", [forecasts.forecast_next_volume, forecasts.forecast_monthly_volatility]
)
def test_forecasts_have_no_lookahead_bias(spark, dirty_tables, forecast):
    quotes = Tables(spark, dirty_tables).quotes.where("date < '2023-01-01'")
    noise = when(col("date") >= "2022-06-01", dayofmonth("date")).otherwise(0)
    perturbed_quotes = quotes.withColumns(
        {
            "volume": col("volume") * (1 + noise),
            "close": col("close") * (1 + noise / 1_000),
        }
    )

    def collect_through_cutoff(df):
        return collect_sorted_rows(df.where(df[1] <= "2022-06-01").drop("actual"))

    before = collect_through_cutoff(forecast(quotes))
    assert before and before == collect_through_cutoff(forecast(perturbed_quotes))


@pytest.mark.parametrize(
    "start", ["2020-01-01", "2019-01-01"], ids=["no training", "all alike"]
)
def test_constant_volume_yields_constant_forecast(spark, start):
    days = [day for day in weekdays(start, 400) if str(day) < "2020-07"]
    quotes = make_df(
        spark, [make_quote("A", day, 5.0, 99) for day in days], schemas.QUOTES
    )
    predicted = {
        row.predicted for row in forecasts.forecast_next_volume(quotes).collect()
    }
    assert [pytest.approx(math.log(100))] == list(predicted)


@pytest.mark.parametrize("n_examples", [1, 50])
def test_volume_model_fits_small_training_sets(spark, n_examples):
    days = [day for day in weekdays("2019-01-01", 300) if day.year == 2019][
        -20 - n_examples :
    ]
    days += weekdays("2020-01-01", 10)
    quotes = [
        make_quote("A", day, 5.0, 9 if i % 2 else 999) for i, day in enumerate(days)
    ]

    rows = forecasts.forecast_next_volume(
        make_df(spark, quotes, schemas.QUOTES)
    ).collect()

    expected = [row.actual if n_examples > 1 else math.log(1000) for row in rows]
    assert [row.predicted for row in rows] == pytest.approx(expected, abs=0.01)


def test_stock_year_clusters_are_compact_and_converged(spark, sample_tables):
    features_sql = f"""{RETURNS_CTES}
        SELECT ticker, year(date), stddev_samp(log_return),
               avg((log_return > 0)::INT), ln(avg(close))
        FROM kept_returns GROUP BY ALL HAVING count(*) >= 60"""
    result = estimates.cluster_stock_years(spark, sample_tables)

    assert_same_rows(
        result.drop("segment"), fetch_sql_rows(features_sql, sample_tables)
    )
    pdf = result.toPandas()
    features = pdf[["volatility", "up_share", "log_price"]]
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(pdf.segment).mean()
    squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert (
        squared_distances[pdf.index, pdf.segment].sum()
        <= 0.6 * (features.values**2).sum()
    )


def test_sector_factors_match_leading_eigenvectors(spark, tables_dir):
    mean_returns_sql = f"""{RETURNS_CTES}
        SELECT date, sector, avg(log_return) FROM kept_returns JOIN companies USING (ticker)
        WHERE {sql.IS_CLASSIFIED} GROUP BY ALL"""
    returns = (
        pd.DataFrame(fetch_sql_rows(mean_returns_sql, tables_dir))
        .pivot(index=0, columns=1, values=2)
        .fillna(0)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(returns.cov())
    expected = [
        (component, sector, loading, eigenvalues[-component] / eigenvalues.sum())
        for component, vector in enumerate(eigenvectors.T[::-1][:3], start=1)
        for sector, loading in zip(
            returns.columns, vector * np.sign(vector[np.abs(vector).argmax()])
        )
    ]
    assert_same_rows(estimates.sector_return_factors(spark, tables_dir), expected)


@pytest.mark.parametrize(("n_sectors", "n_days"), [(2_001, 70), (4, 2), (2, 1), (0, 0)])
def test_sector_factors_handle_wide_and_degenerate_inputs(spark, n_sectors, n_days):
    returns = np.random.default_rng(1).normal(0, 0.01, (n_sectors, n_days))
    closes = np.exp(np.pad(returns, ((0, 0), (1, 0))).cumsum(axis=1))
    days = weekdays("2020-01-01", n_days + 1)
    names = [f"S{i:04d}" for i in range(n_sectors)]
    quotes = [
        make_quote(name, *day_close)
        for name, series in zip(names, closes)
        for day_close in zip(days, series)
    ]
    listings = make_df(
        spark, [listing(name, sector=name) for name in names], schemas.LISTINGS
    )

    rows = collect_sorted_rows(
        factors.sector_return_factors(make_df(spark, quotes, schemas.QUOTES), listings)
    )

    n_components = min(3, n_sectors)
    components = np.array([row[2] for row in rows]).reshape(n_components, n_sectors)
    assert components @ components.T == pytest.approx(np.eye(n_components), abs=1e-9)
    if n_days > 1:
        _, singular_values, axes = np.linalg.svd(
            returns.T - returns.mean(axis=1), full_matrices=False
        )
        for i in range(min(n_components, n_days - 1)):
            assert abs(components[i] @ axes[i]) == pytest.approx(1)
            assert rows[i * n_sectors][3] == pytest.approx(
                singular_values[i] ** 2 / (singular_values**2).sum()
            )


def test_inferred_splits_agree_with_adjusted_closes(spark, sample_tables):
    raw_quotes = Tables(spark, sample_tables).raw_quotes
    suspected = adjustments.suspected_splits(raw_quotes).collect()
    confirmed = {row[:2]: row.split_ratio for row in suspected}

    inferred = adjustments.inferred_splits(
        cleaning.to_typed_quotes(raw_quotes)
    ).collect()

    matches = [
        row.split_ratio == pytest.approx(confirmed.get(row[:2], 0), 0.02)
        for row in inferred
    ]
    assert sum(matches) >= 0.8 * len(inferred) and sum(matches) >= 0.7 * len(confirmed)


def test_growth_is_adjusted_for_splits_but_not_price_spikes(spark):
    closes = [100.0, 100.0, 50.0, 50.0, 500.0, 50.0, 51.0, 17.0, 17.0]
    quotes = [
        make_quote("A", day, close)
        for day, close in zip(weekdays("2019-12-30", 9), closes)
    ]

    growth = adjustments.split_adjusted_growth(make_df(spark, quotes, schemas.QUOTES))

    assert_same_rows(growth, [("A", 2019, 0, 0.0, 0.0), ("A", 2020, 1, -66.0, 2.0)])


def test_every_quote_is_scored_once(spark, dirty_tables):
    scored = estimates.score_suspect_quotes(spark, dirty_tables).collect()

    assert_same_rows([row[:8] for row in scored], Tables(spark, dirty_tables).quotes)
    assert all(0 <= row.score <= suspects.CERTAIN_ANOMALY_SCORE for row in scored)
    assert all(row.suspect == (row.reason is not None) for row in scored)


def test_anomaly_scores_are_independent_of_partitioning(spark, sample_tables):
    tables = Tables(spark, sample_tables)
    repartitioned = tables.quotes.repartition(7)
    assert_same_rows(
        *(
            suspects.score_suspect_quotes(df, tables.listings)
            for df in (tables.quotes, repartitioned)
        )
    )


def test_flags_injected_anomalies_but_not_splits_or_sector_dips(spark):
    rng = random.Random(6)
    days = weekdays("2020-01-01", 120)
    rows = {}
    for ticker in "ABCDEF":
        price = 100.0
        for i, day in enumerate(days):
            price *= math.exp(rng.gauss(0, 0.01)) * (
                0.5 if (ticker, i) == ("A", 30) else 1
            )
            close = price * (0.82 if i == 60 else 1)
            rows[ticker, i] = {
                "on": day,
                "close": close,
                "volume": rng.randint(800, 1_200),
            }
    # Inject synthetic anomalies.
    rows["B", 40]["close"] *= 10
    rows["C", 0]["close"] /= 10
    rows["D", 50]["volume"] *= 10_000
    rows["E", 70]["high"] = rows["E", 70]["close"] * 3
    rows["F", 80]["volume"] = -1
    quotes = [make_quote(ticker, **values) for (ticker, _), values in rows.items()]

    scored = suspects.score_suspect_quotes(
        make_df(spark, quotes, schemas.QUOTES),
        make_df(spark, map(listing, "ABCDEF"), schemas.LISTINGS),
    )

    assert collect_sorted_rows(
        scored.where("suspect").select("ticker", "date", "reason")
    ) == [
        ("B", days[40], "unusual_price"),
        ("C", days[0], "unusual_price"),
        ("D", days[50], "unusual_volume"),
        ("E", days[70], "unusual_range"),
        ("F", days[80], "negative_volume"),
    ]
