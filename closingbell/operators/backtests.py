"""Backtest a trading strategy and a risk estimate on each stock's daily closes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    greatest,
    inline,
    lag,
    lit,
    product,
    row_number,
    sort_array,
    struct,
    when,
)

from closingbell.functions.measures import percent_change
from closingbell.operators.daily import ticker_date_window, get_daily_closes

# The third worst of 250 daily losses approximates the 99th percentile loss.
RISK_DAYS = 250
_N_WORST_LOSSES = 3

_DAY_SCHEMA = "struct<date: date, close: double, breaks_out: boolean>"
_TRADES_SCHEMA = (
    f"array<struct<entry: {_DAY_SCHEMA}, exit: {_DAY_SCHEMA}, sold: boolean>>"
)


def breakout_trades(
    quotes: DataFrame, lookback_days: int = 50, stop_ratio: float = 0.9
) -> DataFrame:
    """Return the trades of a breakout strategy with a trailing stop.

    Buy at a close above the previous `lookback_days` closes, and sell at the first close at or
    below `stop_ratio` times the peak since entry. An open position is valued at the last close,
    with `sold` false. `capital` compounds the trade returns from 100, ignoring transaction costs.
    """

    def make_state(trades: Column, entry: Column, peak: Column) -> Column:
        return struct(trades.alias("trades"), entry.alias("entry"), peak.alias("peak"))

    def close_position(state: Column, day: Column, sold: bool) -> Column:
        trade = struct(
            state["entry"].alias("entry"), day.alias("exit"), lit(sold).alias("sold")
        )
        return make_state(
            array_append(state["trades"], trade), lit(None).cast(_DAY_SCHEMA), lit(0.0)
        )

    def update_state(state: Column, day: Column) -> Column:
        trades = state["trades"]
        entry = state["entry"]
        peak = state["peak"]
        close = day["close"]
        return (
            when(entry.isNull() & day["breaks_out"], make_state(trades, day, close))
            .when(entry.isNull(), state)
            .when(close <= stop_ratio * peak, close_position(state, day, sold=True))
            .otherwise(make_state(trades, entry, greatest(peak, close)))
        )

    def finalize_trades(state: Column) -> Column:
        marked_to_market = close_position(state, element_at("days", -1), sold=False)
        return when(state["entry"].isNull(), state).otherwise(marked_to_market)[
            "trades"
        ]

    recent_high = F.max("close").over(
        ticker_date_window().rowsBetween(-lookback_days, -1)
    )
    is_breakout = (row_number().over(ticker_date_window()) > lookback_days) & (
        col("close") > recent_high
    )
    initial_state = make_state(
        array().cast(_TRADES_SCHEMA), lit(None).cast(_DAY_SCHEMA), lit(0.0)
    )
    entry_close = col("entry.close")
    exit_close = col("exit.close")
    cumulative_window = Window.partitionBy("ticker").orderBy("entry.date")
    return (
        get_daily_closes(quotes)
        .withColumn("breaks_out", is_breakout)
        .groupBy("ticker")
        .agg(
            sort_array(collect_list(struct("date", "close", "breaks_out"))).alias(
                "days"
            )
        )
        .select(
            "ticker",
            inline(aggregate("days", initial_state, update_state, finalize_trades)),
        )
        .select(
            "ticker",
            col("entry.date").alias("entry_date"),
            entry_close.alias("entry_close"),
            col("exit.date").alias("exit_date"),
            exit_close.alias("exit_close"),
            "sold",
            percent_change(entry_close, exit_close).alias("growth"),
            (100 * product(exit_close / entry_close).over(cumulative_window)).alias(
                "capital"
            ),
        )
    )


def value_at_risk(quotes: DataFrame) -> DataFrame:
    """Return each day's percentage loss with the 99% historical value at risk from prior days.

    `var_99` is the third worst of the previous `RISK_DAYS` losses, and `shortfall` the mean of the
    worst three. `recent_breaches` counts the losses above `var_99` in the last `RISK_DAYS` rows,
    including the current row.
    """
    loss = col("loss")
    worst_losses = col("worst")
    close = col("close")
    prev_close = lag(close).over(ticker_date_window())
    losses = (
        get_daily_closes(quotes)
        .withColumn("loss", 100 * (prev_close - close) / prev_close)
        .dropna()
    )
    # A span's worst losses can be merged from those of its halves, so doubling takes O(log n) steps.
    losses = losses.withColumn("worst", array(loss))
    span = 1
    for bit in map(int, f"{RISK_DAYS:b}"[1:]):
        parts = [worst_losses, lag(worst_losses, span).over(ticker_date_window())]
        parts += [lag(array(loss), 2 * span).over(ticker_date_window())] * bit
        merged = F.slice(sort_array(concat(*parts), asc=False), 1, _N_WORST_LOSSES)
        losses = losses.withColumn("worst", merged)
        span = 2 * span + bit
    cumulative_window = ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    breaches = col("breaches")
    return (
        losses.withColumn("worst", lag(worst_losses).over(ticker_date_window()))
        .filter(worst_losses.isNotNull())
        .withColumn("breach", loss > array_min(worst_losses))
        .withColumn("breaches", count_if("breach").over(cumulative_window))
        .select(
            "ticker",
            "date",
            "loss",
            array_min(worst_losses).alias("var_99"),
            (
                sum(worst_losses[i] for i in range(_N_WORST_LOSSES)) / _N_WORST_LOSSES
            ).alias("shortfall"),
            "breach",
            (breaches - lag(breaches, RISK_DAYS, 0).over(ticker_date_window())).alias(
                "recent_breaches"
            ),
        )
    )
