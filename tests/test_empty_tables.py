"""Every job copes with raw tables that exist but hold no rows."""

from __future__ import annotations

import pytest

from sectorscope.plans import catalog
from sectorscope.session import new_workspace
from sectorscope.sources.tables import RAW_SCHEMAS

JOBS = [
    "stage_stock_prices", "build_dim_economic_regime", "build_fct_stock_performance",
    "sector_return_by_year", "sector_return_by_regime", "sector_return_rollup",
    "sector_drawdowns_by_regime", "dq_not_null", "dq_unique", "success_rate", "recent_runs",
    "late_bar_arrivals", "calendar_coverage", "regime_stationary_distribution",
    "regime_clusters", "next_month_regime_forecast", "html_table_extract",
    "constituent_changes", "sector_classifier_from_returns", "build_warehouse",
    "upsert_fact_incremental", "ingest_daily_bars", "daily_ingestion_run",
    "backtest_regime_rotation", "sector_macro_sensitivity", "sector_correlation_by_regime",
    "restated_regime_returns", "plan_backfill", "track_constituent_history",
    "regime_effect_significance", "sector_total_return_index", "compact_raw_bars",
]


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = new_workspace(spark, "empty-tables")
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty_dir, name):
    df = getattr(catalog, name)(spark, empty_dir)
    rows = df.collect()
    if name == "build_warehouse":
        assert {r["model"]: r["rows"] for r in rows}["dim_dates"] == 6208
    elif name == "daily_ingestion_run":
        outcomes = [(r["task_name"], r["status"], r["rows_processed"]) for r in rows]
        assert ("ingest_fred", "success", 0) in outcomes
        assert ("ingest_stocks", "failure", 0) in outcomes  # too few bars end the chain
        assert len(outcomes) == 2
    elif name == "plan_backfill":
        assert {r["reason"] for r in rows} == {"never_ran"}
    elif name not in ("dq_not_null", "dq_unique"):
        assert rows == []
