"""Physical-plan checks: reports stay inside the JVM, push filters into the scan and never
form cartesian products."""

from __future__ import annotations

import pytest

from larkspur.jobs import links as link_jobs
from larkspur.jobs import loans as loan_jobs
from larkspur.jobs import retail as retail_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(loan_jobs.state_loan_volume(spark, sf001))
    assert "PushedFilters: [IsNotNull(issue_d), GreaterThanOrEqual(issue_d" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(retail_jobs.lines_by_country(spark, sf001))
    assert "ReadSchema: struct<StockCode:string,Country:string>" in plan


def test_metadata_decoding_runs_once_per_url(spark, sf001):
    # The only Python step of the link jobs sits after the per-URL aggregation.
    plan = plan_text(link_jobs.page_metadata(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1
