"""Report formatting: column headings, ordering and previews."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from closingbell import schemas

PREVIEW_ROWS = 20


@dataclass(frozen=True)
class ReportLayout:
    """A report's output columns, heading overrides and field separator."""

    columns: Sequence[str]
    headings: Mapping[str, str] = field(default_factory=dict)
    separator: str = ";"


# Output column order, headings and separator for each report.
STOCK_TABLE_LAYOUT = ReportLayout(schemas.STOCK_REPORT.names)
STOCK_TEXT_LAYOUT = ReportLayout(
    schemas.STOCK_REPORT.names,
    {"perc_dif": "perc_diff", "min_price": "low", "max_price": "high"},
    separator=", ",
)
STOCK_KEYS_FIRST_LAYOUT = ReportLayout(
    ("ticker", "year", "name", "perc_dif", "min_price", "max_price", "avg_volume")
)
INDUSTRY_TABLE_LAYOUT = ReportLayout(schemas.INDUSTRY_REPORT.names)
INDUSTRY_TEXT_LAYOUT = ReportLayout(
    schemas.INDUSTRY_REPORT.names,
    {"industry_growth": "industry_growth_%", "stock_growth": "stock_growth_%"},
)
SUMMARY_TEXT_LAYOUT = ReportLayout(schemas.TICKER_YEAR_SUMMARY.names)


def apply_report_layout(report: DataFrame, layout: ReportLayout) -> DataFrame:
    """Select the layout's columns in order and rename them to its headings."""
    return report.select(*layout.columns).withColumnsRenamed(dict(layout.headings))


def sort_report(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort the report in ascending order, using range partitioning rather than one partition."""
    return report.orderBy(*keys)


def preview(report: DataFrame, keys: Sequence[str], n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `n` rows ordered by `keys`, without a full sort."""
    return sort_report(report, keys).limit(n)
