"""The physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from sectorscope.plans import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_regime_report_prunes_and_pushes_down(spark, sf001):
    plan = _plan(catalog.sector_return_by_regime(spark, sf001))
    scan = next(line for line in plan.splitlines() if "stock_prices" in line and "FileScan" in line)
    assert "ReadSchema: struct<ticker:string,date:date,open:double,close:double>" in scan
    assert "GreaterThan(close,0.0)" in scan and "GreaterThanOrEqual(date" in scan
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan


def test_reports_aggregate_partially_before_the_shuffle(spark, sf001):
    plan = _plan(catalog.sector_return_by_year(spark, sf001))
    assert "partial_sum" in plan and "partial_count" in plan


def test_ticker_windows_see_only_aggregated_rows(spark, sf001):
    # The running maximum per ticker runs over one row per (ticker, load), not raw bars.
    plan = _plan(catalog.late_bar_arrivals(spark, sf001))
    lines = plan.splitlines()
    window = next(i for i, line in enumerate(lines) if "Window [" in line)
    below = "\n".join(lines[window:window + 8])
    assert "HashAggregate" in below and "max(" in below


def test_no_python_in_the_warehouse_path(spark, sf001):
    for job in (catalog.sector_return_by_year, catalog.dq_unique, catalog.calendar_coverage,
                catalog.dedupe_latest_bars, catalog.universe_diff):
        plan = _plan(job(spark, sf001))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
