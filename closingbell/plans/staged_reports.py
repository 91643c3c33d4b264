"""Build the yearly reports as catalog tables, with intermediate steps that can be queried in SQL.

By default every step runs and overwrites its table. `resume=True` skips the steps completed by a
previous run, and `from_step` reuses only those before the named step. The input files are not
needed once they are loaded. Independent steps run concurrently.
"""

import json
from collections.abc import Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closingbell import schemas
from closingbell.concurrency import run_concurrently
from closingbell.operators import industry
from closingbell.operators.joins import combine_metrics
from closingbell.operators.yearly import (
    build_stock_report_from_years,
    aggregate_stock_years,
)
from closingbell.sources.catalog import Database
from closingbell.sources.folders import OutputFolder, SharedPath

STOCK_STEPS = ("listings", "quotes", "price_ranges", "stock_growth", "stock_report")
INDUSTRY_STEPS = (
    "listings",
    "quotes",
    "stock_summary",
    "industry_growth",
    "growth_leaders",
    "volume_leaders",
    "industry_report",
)


def stock_report_tables(
    spark: SparkSession,
    listings_path: str,
    quotes_path: str,
    output: str,
    *,
    database: str = "stock_reports",
    resume: bool = False,
    from_step: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Build the stock report as catalog tables, for stock-years that have a dated closing price.

    The steps are listings, quotes, price_ranges, stock_growth and stock_report.
    """
    tables = Database(spark, database, output, [listings_path, quotes_path])
    run = _ResumableRun(spark, tables, output, STOCK_STEPS, resume, from_step)
    run.load(listings_path, quotes_path, multiline)
    if run.pending.keys() & {"price_ranges", "stock_growth"}:
        with tables.scratch_table(
            aggregate_stock_years(tables.table("quotes")), "stock_years"
        ) as stock_years:
            ranges = build_stock_report_from_years(
                stock_years, tables.table("listings")
            ).drop("perc_dif")
            growth = stock_years.filter(col("first_close").isNotNull()).select(
                *schemas.STOCK_YEAR_KEYS, col("growth").alias("perc_dif")
            )
            run.store(price_ranges=ranges, stock_growth=growth)
    metric_tables = [tables.table("price_ranges"), tables.table("stock_growth")]
    report = combine_metrics(metric_tables, schemas.STOCK_YEAR_KEYS).select(
        *schemas.STOCK_REPORT.names
    )
    return run.store(stock_report=report)[0]


def industry_report_tables(
    spark: SparkSession,
    listings_path: str,
    quotes_path: str,
    output: str,
    *,
    database: str = "industry_reports",
    resume: bool = False,
    from_step: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Build the industry report as catalog tables, including all tied leaders.

    The steps are listings, quotes, stock_summary, industry_growth, growth_leaders, volume_leaders
    and industry_report.
    """
    tables = Database(spark, database, output, [listings_path, quotes_path])
    run = _ResumableRun(spark, tables, output, INDUSTRY_STEPS, resume, from_step)
    run.load(listings_path, quotes_path, multiline)
    inputs = tables.table("quotes"), tables.table("listings")
    [summary] = run.store(stock_summary=industry.ticker_year_summary(*inputs))
    [metrics] = run.store(industry_growth=industry.compute_industry_metrics(summary))
    growth_leaders, volume_leaders = industry.get_tied_leaders(summary, metrics)
    leaders = run.store(growth_leaders=growth_leaders, volume_leaders=volume_leaders)
    return run.store(industry_report=industry.join_leaders(metrics, *leaders))[0]


class _ResumableRun:
    """Track a job's steps: completed ones are registered in the catalog, the rest are `pending`.

    A manifest in the `run` folder assigns each step a version stamp, and a step is complete once
    its table has that stamp. Steps to be rerun get a new stamp, so a stale table is never reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Database,
        output: str,
        steps: Sequence[str],
        resume: bool,
        from_step: str | None,
    ) -> None:
        if from_step is not None and from_step not in steps:
            raise ValueError(
                f"unknown step {from_step!r}; the steps are {', '.join(steps)}"
            )
        self._spark, self._tables = spark, tables
        folder = OutputFolder(spark, output)
        stamps = {step: uuid4().hex for step in steps}
        manifest_path = SharedPath(spark, folder.claim("run")) / "stamps.json"
        if (resume or from_step) and manifest_path.exists():
            previous_stamps = json.loads(manifest_path.read_text())
            reusable_steps = steps[: steps.index(from_step)] if from_step else steps
            stamps |= {
                step: previous_stamps[step]
                for step in reusable_steps
                if step in previous_stamps
            }
        with folder.replacing("run") as staging_path:
            (SharedPath(spark, staging_path) / "stamps.json").publish_text(
                json.dumps(stamps)
            )
        self.pending = {
            step: stamp
            for step, stamp in stamps.items()
            if tables.stamp_of(step) != stamp
        }
        for step in stamps.keys() - self.pending.keys():
            tables.attach(step)

    def load(self, listings_path: str, quotes_path: str, multiline: bool) -> None:
        """Load each input into its table if the corresponding step is pending."""
        inputs = [
            (listings_path, "listings", schemas.LISTINGS),
            (quotes_path, "quotes", schemas.QUOTES),
        ]
        load_tasks = (
            partial(
                self._tables.load_table,
                path,
                step,
                schema,
                multiline,
                self.pending[step],
            )
            for path, step, schema in inputs
            if step in self.pending
        )
        run_concurrently(self._spark, *load_tasks)

    def store(self, **steps: DataFrame) -> list[DataFrame]:
        """Materialize the given steps that are pending, and return every given step's table."""
        write_tasks = (
            partial(self._tables.materialize, df, step, stamp=self.pending[step])
            for step, df in steps.items()
            if step in self.pending
        )
        run_concurrently(self._spark, *write_tasks)
        return [self._tables.table(step) for step in steps]
