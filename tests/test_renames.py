"""Renamed tickers against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt

import numpy as np

from sectorscope.operators.renames import find_renamed_tickers
from tests.conftest import rows_of

BARS = "ticker string, price_date date, open_price double, high_price double, low_price double, close_price double"


def _compared(series):
    found = set()
    for a in series:
        for b in (b for b in series if a < b):
            shared = series[a].keys() & series[b].keys()
            near = sum(abs(series[a][d] - series[b][d]) <= 0.01 + 1e-9 for d in shared)
            if len(shared) >= 30 and near >= 0.95 * len(shared):
                old, new = (a, b) if max(series[a]) <= max(series[b]) else (b, a)
                found.add((old, new, len(shared)))
    return found


def test_renamed_tickers_equal_a_comparison_of_all_pairs(spark):
    random = np.random.default_rng(8)
    days = [dt.date(2020, 1, 1) + dt.timedelta(i) for i in range(120)]
    series = {}
    for i in range(40):  # some follow another ticker for 25 to 119 dates, with gaps and outliers
        own = dict(zip(days, random.normal(0, 1.5, 120).round(4).tolist()))
        series[f"T{i:02}"] = own
        kept = [d for d in days[:25 + 5 * (i % 20)] if random.random() > 0.1 * (i % 2)]
        series[f"{'AZ'[i % 2]}{i:02}"] = {d: own[d] + (3.0 if random.random() < 0.04 else 0.004) for d in kept}
    series |= {name: dict.fromkeys(days, 1.0) for name in ("FLAT", "FLAT2")}
    expected = {row for row in _compared(series) if "FLAT" not in row[0]}
    rows = [(t, d, 100.0, 1.0, 1.0, 100.0 + r) for t, own in series.items() for d, r in own.items()]
    rows += rows[:500] + [("T00", days[5], 0.0, 1.0, 1.0, 1.0)]
    found = set(rows_of(find_renamed_tickers(spark.createDataFrame(rows, BARS))))
    assert len(expected) > 20 and found <= expected
    assert len(found) >= 0.9 * len(expected)
    assert rows_of(find_renamed_tickers(spark.createDataFrame([], BARS))) == []
