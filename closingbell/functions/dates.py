"""Column expressions for validating, parsing and counting dates."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    date_add,
    floor,
    least,
    lit,
    pmod,
    shiftright,
    substring,
    unix_date,
    weekday,
    when,
)

from closingbell.functions.text import matches_pattern

# Dates are year-month-day in ASCII digits; zero-padding the month and day is optional.
DATE_PATTERN = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_VALID_MONTH_PATTERN = "[0-9]{4}-(?:0?[1-9]|1[0-2])-[0-9]{1,2}"
_LEAP_DAY_PATTERN = "[0-9]{4}-0?2-29"

_WEEKDAYS_PER_WEEK = 5
_DAYS_FROM_MONDAY_TO_EPOCH = 3


def parse_date(text: Column) -> Column:
    """Parse the text as a Gregorian date, returning null if it is invalid.

    The format is checked first because a plain cast also accepts `2024` and `2024-01-05 10:00`.
    """
    return when(matches_pattern(text, DATE_PATTERN), text.try_cast("date"))


def date_error_reason(text: Column, allow_leap_day: bool = True) -> Column:
    """Return `bad_format`, `bad_month` or `bad_day` for an invalid date, or null if it is valid."""
    is_valid = parse_date(text).isNotNull()
    if not allow_leap_day:
        is_valid &= ~matches_pattern(text, _LEAP_DAY_PATTERN)
    return (
        when(is_valid, None)
        .when(matches_pattern(text, _VALID_MONTH_PATTERN), "bad_day")
        .when(matches_pattern(text, DATE_PATTERN), "bad_month")
        .otherwise("bad_format")
    )


def extract_year_prefix(text: Column) -> Column:
    """Return the first four characters as an int if they are ASCII digits, otherwise null."""
    prefix = substring(text, 1, 4)
    return when(matches_pattern(prefix, "[0-9]{4}"), prefix.try_cast("int"))


def is_weekday(date: Column) -> Column:
    """Return whether the date falls on Monday to Friday."""
    return weekday(date) < _WEEKDAYS_PER_WEEK


def weekdays_between(start_date: Column, end_date: Column) -> Column:
    """Count the weekdays (Monday to Friday) between two dates, excluding both endpoints."""
    return (
        _weekdays_before(end_date) - _weekdays_before(date_add(start_date, 1))
    ).cast("int")


def _weekdays_before(date: Column) -> Column:
    whole_weeks = floor((unix_date(date) + _DAYS_FROM_MONDAY_TO_EPOCH) / 7)
    return whole_weeks * _WEEKDAYS_PER_WEEK + least(
        weekday(date), lit(_WEEKDAYS_PER_WEEK)
    )


def date_block(date: Column) -> Column:
    """Return the index of the date's 64-day block, a grouping key for `count_distinct_days`."""
    return shiftright(unix_date(date), 6)


def count_distinct_days(date: Column) -> Column:
    """Aggregate: count the distinct dates in a group that spans at most 64 days.

    Each date sets one bit in a 64-bit bitmap. Unlike a distinct count, this allows full map-side
    aggregation before the shuffle. Group by month or by `date_block`.
    """
    day_bit = call_function("shiftleft", lit(1).cast("long"), pmod(unix_date(date), 64))
    return coalesce(bit_count(bit_or(day_bit)), lit(0)).cast("long")
