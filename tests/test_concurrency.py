"""Tests for running Spark actions concurrently."""

import pytest

from closingbell.concurrency import run_concurrently
from tests.support import Stop


def test_preserves_result_order_and_propagates_job_description(spark):
    sc = spark.sparkContext
    sc.setJobDescription("nightly load")
    try:
        results = run_concurrently(
            spark,
            spark.range(3).count,
            lambda: sc.getLocalProperty("spark.job.description"),
        )
    finally:
        sc.setJobDescription(None)
    assert results == [3, "nightly load"]


def test_failure_is_raised_after_other_actions_complete(spark):
    counts = []

    def fail():
        raise Stop

    with pytest.raises(Stop):
        run_concurrently(spark, fail, lambda: counts.append(spark.range(3).count()))
    assert counts == [3]
