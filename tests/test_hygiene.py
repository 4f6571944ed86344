"""Run health, revisions, late bars, coverage and spells on rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

from sectorscope.config import Settings
from sectorscope.operators import bars, macro, regimes, runs
from sectorscope.sources.tables import RUN_LOGS, STOCK_PRICES
from tests.conftest import assert_same_rows, rows_of

L1, L2, L3 = (dt.datetime(2026, 3, day, 6) for day in (2, 3, 4))


def _day(day, month=3):
    return dt.date(2026, month, day)


def _bars(spark, *rows):
    return spark.createDataFrame([(t, d, 1.0, 1.0, 1.0, close, 1, at) for t, d, close, at in rows], STOCK_PRICES)


def test_recent_runs_come_latest_first_and_ties_by_identifier(spark):
    rows = [(run, _day(1), task, status, 5, "", 1.005, at) for run, task, status, at in [
        ("b", "x", "success", L2), ("a", "z", "failure", L2), ("a", "y", "success", L2), ("c", "old", "failure", L1),
        ("d", "new", "success", L3)]]
    logs, four = spark.createDataFrame(rows, RUN_LOGS).repartition(3), Settings(recent_runs_limit=4)
    assert [row.task_name for row in runs.recent_runs(logs, four).collect()] == ["new", "y", "z", "x"]
    assert rows_of(runs.success_rate(logs, four)) == [(4, 3, 75.0)]


def test_price_revisions(spark):
    table = _bars(spark, ("A", _day(2), 5.0, L2), ("A", _day(2), 4.0, L1), ("A", _day(2), 3.0, L3),
                  ("A", _day(2), 3.5, L3), ("A", _day(3), 7.0, L1), ("A", _day(3), 7.0, L2), ("B", _day(2), 1.0, L1))
    assert rows_of(bars.price_revisions(table)) == [("A", _day(2), 3, 4, 4.0, 3.5)]


def test_late_bar_arrivals(spark):
    table = _bars(spark, ("A", _day(3), 1.0, L1), ("A", _day(2), 1.0, L2), ("A", _day(3), 1.0, L2),
                  ("A", _day(5), 1.0, L2), ("B", _day(1), 1.0, L2), ("A", _day(4), 1.0, L3), ("A", _day(4), 1.0, L3),
                  ("B", _day(2), 1.0, L3), ("B", _day(1), -1.0, L3))
    assert rows_of(bars.late_bar_arrivals(table)) == [(L1, 1, 0, 1), (L2, 4, 2, 2), (L3, 3, 2, 2)]


def test_calendar_coverage(spark):
    # 2026-03-02 is a Monday.
    days = [("A", 2), ("A", 2), ("A", 7), ("A", 10), ("B", 8)]
    staged = spark.createDataFrame([(t, _day(d)) for t, d in days], "ticker string, price_date date")
    assert sorted(rows_of(bars.calendar_coverage(staged))) == [
        ("A", _day(2), _day(10), 4, 1, 5), ("B", _day(8), _day(8), 1, 1, 0)]


def test_macro_revisions(spark):
    rows = [("GDP", _day(1), 2.0, L1), ("GDP", _day(1), 5.0, L2), ("GDP", _day(1), 3.0, L3), ("GDP", _day(1), 1.0, L3),
            ("GDP", _day(1, 4), 2.0, L1), ("GDP", _day(1, 4), 2.0, L2)]
    staged = spark.createDataFrame(
        rows, "series_id string, indicator_date date, indicator_value double, ingested_at timestamp")
    assert rows_of(macro.macro_revisions(staged)) == [("GDP", _day(1), 3, 1.0, 5.0, 3.0)]


def test_regime_spells(spark):
    months = [(_day(1, m), regime) for m, regime in [(1, "A"), (2, "A"), (4, "A"), (5, "B"), (6, "A")]]
    table = spark.createDataFrame(months, "month date, economic_regime string")
    assert_same_rows(rows_of(regimes.regime_spells(table)), [
        (_day(1, 1), _day(1, 4), "A", 3), (_day(1, 5), _day(1, 5), "B", 1), (_day(1, 6), _day(1, 6), "A", 1)],
        ordered=True)
