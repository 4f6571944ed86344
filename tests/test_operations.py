"""Quality checks, run health, hygiene, regimes, universe and landed-file queries
against DuckDB statements of the same logic, on clean and dirty tables."""

from __future__ import annotations

import pytest

from sectorscope.operators import bars, landed, macro, quality, regimes, runs, universe
from sectorscope.plans import catalog
from tests.conftest import assert_matches_sql

CASES = [
    ("dq_not_null", quality.DQ_NOT_NULL_SQL),
    ("dq_unique", quality.DQ_UNIQUE_SQL),
    ("dq_accepted_values", quality.DQ_ACCEPTED_VALUES_SQL),
    ("dq_relationships", quality.DQ_RELATIONSHIPS_SQL),
    ("raw_table_row_counts", runs.RAW_TABLE_ROW_COUNTS_SQL),
    ("verify_raw_row_counts", runs.VERIFY_RAW_ROW_COUNTS_SQL),
    ("recent_runs", runs.RECENT_RUNS_SQL),
    ("success_rate", runs.SUCCESS_RATE_SQL),
    ("task_health_by_day", runs.TASK_HEALTH_BY_DAY_SQL),
    ("failure_messages_summary", runs.FAILURE_MESSAGES_SUMMARY_SQL),
    ("quarantine_invalid_bars", bars.QUARANTINE_INVALID_BARS_SQL),
    ("duplicate_bar_report", bars.DUPLICATE_BAR_REPORT_SQL),
    ("price_revisions", bars.PRICE_REVISIONS_SQL),
    ("late_bar_arrivals", bars.LATE_BAR_ARRIVALS_SQL),
    ("calendar_coverage", bars.CALENDAR_COVERAGE_SQL),
    ("bars_without_constituent", bars.BARS_WITHOUT_CONSTITUENT_SQL),
    ("months_without_regime", bars.MONTHS_WITHOUT_REGIME_SQL),
    ("macro_revisions", macro.MACRO_REVISIONS_SQL),
    ("dedupe_latest_macro", macro.DEDUPE_LATEST_MACRO_SQL),
    ("regime_month_counts", regimes.REGIME_MONTH_COUNTS_SQL),
    ("regime_spells", regimes.REGIME_SPELLS_SQL),
    ("regime_transition_matrix", regimes.REGIME_TRANSITION_MATRIX_SQL),
    ("symbol_universe", universe.SYMBOL_UNIVERSE_SQL),
    ("symbol_coverage", universe.SYMBOL_COVERAGE_SQL),
    ("universe_diff", universe.UNIVERSE_DIFF_SQL),
    ("landed_file_inventory", landed.LANDED_FILE_INVENTORY_SQL),
    ("snapshot_presence", landed.SNAPSHOT_PRESENCE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(getattr(catalog, name)(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dedupe_latest_bars_exactly(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(catalog.dedupe_latest_bars(spark, data_dir), bars.DEDUPE_LATEST_BARS_SQL,
                       data_dir, tol=0.0)


def test_run_duration_percentiles_within_rank_error(spark, data_root):
    import numpy as np
    from tests.conftest import duck
    d = f"{data_root}/sf0.1"
    got = {r["task_name"]: r for r in catalog.run_duration_percentiles(spark, d).collect()}
    rows = duck(d).execute(
        "SELECT task_name, duration_seconds FROM run_logs WHERE status = 'success'").fetchall()
    by_task: dict[str, list[float]] = {}
    for task, seconds in rows:
        by_task.setdefault(task, []).append(seconds)
    assert set(got) == set(by_task)
    for task, values in by_task.items():
        values = np.sort(np.array(values))
        n = len(values)
        assert got[task]["runs"] == n
        for q, name in ((0.5, "p50_seconds"), (0.95, "p95_seconds")):
            v = got[task][name]
            lo = np.searchsorted(values, v, "left") + 1
            hi = np.searchsorted(values, v, "right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_quarantine_and_staging_partition_the_input(spark, odd):
    from tests.conftest import duck
    rejected = catalog.quarantine_invalid_bars(spark, odd).count()
    staged = catalog.stage_stock_prices(spark, odd).count()
    total = duck(odd).execute("SELECT count(*) FROM stock_prices").fetchall()[0][0]
    assert rejected + staged == total
