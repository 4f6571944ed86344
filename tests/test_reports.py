"""The sector reports on a few rows whose results are worked out by hand."""

from __future__ import annotations

import pytest

from sectorscope.operators import reports
from tests.conftest import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def fact(spark):
    rows = [
        (2021, "Energy", "Normal", 1.0, True), (2021, "Energy", "Normal", 3.0, True),
        (2021, "Energy", "Normal", None, True),      # counts as a day, not in the mean
        (2021, "Utilities", "Normal", 4.0, True),
        (2020, "Utilities", "Near-Zero Rates", -1.0, True),
        (2020, "Energy", "Near-Zero Rates", 9.0, False),  # weekend
        (2020, None, "Near-Zero Rates", 2.0, True),  # only the regime report has this group
        (2020, "Energy", None, 0.5, True),           # only the yearly reports have this row
    ]
    return spark.createDataFrame(rows, "year int, sector string, economic_regime string, "
                                       "daily_return_pct double, is_weekday boolean")


def test_sector_return_by_year(fact):
    assert_same_rows(rows_of(reports.sector_return_by_year(fact)), [
        (2020, "Energy", 126.0), (2020, "Utilities", -252.0),
        (2021, "Energy", 504.0), (2021, "Utilities", 1008.0)], ordered=True)


def test_sector_return_by_regime(fact):
    assert_same_rows(rows_of(reports.sector_return_by_regime(fact)), [
        ("Near-Zero Rates", None, 504.0, 1), ("Near-Zero Rates", "Utilities", -252.0, 1),
        ("Normal", "Utilities", 1008.0, 1), ("Normal", "Energy", 504.0, 3)], ordered=True)


def test_sector_return_rollup(fact):
    assert_same_rows(rows_of(reports.sector_return_rollup(fact)), [
        ("year_sector", 2020, "Energy", 126.0, 1), ("year_sector", 2020, "Utilities", -252.0, 1),
        ("year", 2020, None, -63.0, 2),
        ("year_sector", 2021, "Energy", 504.0, 3), ("year_sector", 2021, "Utilities", 1008.0, 1),
        ("year", 2021, None, 672.0, 4),
        ("all", None, None, 378.0, 6)], ordered=True)
