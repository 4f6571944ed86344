"""Sector rotation, sensitivity, correlation and restated returns on all rows and on hand-made ones."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from sectorscope.operators import allocation, marts, staging
from sectorscope.plans import catalog
from sectorscope.plans.models import Warehouse
from tests.conftest import assert_matches_sql, assert_same_rows, rows_of

FACT = "price_date date, is_weekday boolean, economic_regime string, sector string, daily_return_pct double"
REGIMES = ("month date, fed_funds_rate double, inflation_rate_yoy double, unemployment_rate double, "
           "economic_regime string")


def _day(month, day=5):
    return dt.date(2020 + (month - 1) // 12, (month - 1) % 12 + 1, day)


def test_backtest_matches_sql(spark, odd):
    assert_matches_sql(catalog.backtest_regime_rotation(spark, odd),
                       allocation.BACKTEST_REGIME_ROTATION_SQL, odd)


def test_backtest_by_hand_never_looks_ahead(spark):
    regimes = spark.createDataFrame([(_day(m, 1), None, None, None, "AABAB"[m - 1]) for m in range(1, 6)],
                                    REGIMES)
    returns = {1: (1.0, 2.0), 2: (5.0, 0.0), 3: (0.0, 9.0), 4: (1.0, 1.5), 5: (7.0, 8.0)}
    rows = [(_day(m), True, "AABAB"[m - 1], sector, r) for m, pair in returns.items()
            for sector, r in zip(("Energy", "Utilities"), pair)]
    rows += [(_day(2), False, "A", "Energy", 99.0), (_day(2), True, "A", "Fruit", 99.0),
             (_day(2), True, "A", "Energy", None)]
    found = rows_of(allocation.backtest_regime_rotation(spark.createDataFrame(rows, FACT), regimes)
                    .orderBy("month"))
    assert_same_rows(found, [
        (_day(1, 1), None, None, None, None, 1.5, None),
        (_day(2, 1), "A", "Utilities", 2.0, 0.0, 2.5, -2.5),
        (_day(3, 1), "A", "Energy", 3.0, 0.0, 4.5, -4.5),
        (_day(4, 1), "B", "Utilities", 9.0, 1.5, 1.25, 0.25),
        (_day(5, 1), "A", "Energy", 7 / 3, 7.0, 7.5, -0.5)], ordered=True)
    changed = [(*row[:4], -row[4]) if row[0] >= _day(4, 1) else row for row in rows]
    again = allocation.backtest_regime_rotation(spark.createDataFrame(changed, FACT), regimes)
    assert [row[:4] for row in rows_of(again.orderBy("month"))][:4] == [row[:4] for row in found][:4]


def _least_squares(months):
    """Coefficients and share explained, or NULLs where numpy finds them not unique."""
    x, y = np.array([m[:3] for m in months]), np.array([m[3] for m in months])
    design = np.column_stack([np.ones(len(x)), x])
    if len(x) < 24 or np.linalg.matrix_rank(design, 1e-9) < 4 or y.min() == y.max():
        return (None,) * 5
    solved = np.linalg.lstsq(design, y)[0]
    rest = ((y - design @ solved) ** 2).sum()
    return (*map(float, solved), float(1 - rest / ((y - y.mean()) ** 2).sum()))


def test_sensitivity_equals_least_squares(spark, odd):
    wh = Warehouse(spark, odd)
    regimes = wh.dim_economic_regime.orderBy("month").collect()
    changes = {now.month: tuple(now[i] - old[i] for i in (2, 3, 4)) for old, now in zip(regimes, regimes[1:])
               if None not in (*now[2:5], *old[2:5])}
    wh.fct_stock_performance.createOrReplaceTempView("performance")
    names = ", ".join(f"'{sector}'" for sector in allocation.ACCEPTED_SECTORS)
    means = spark.sql(f"""SELECT sector, trunc(price_date, 'month') AS m, avg(daily_return_pct) FROM performance
                          WHERE is_weekday AND daily_return_pct IS NOT NULL AND sector IN ({names})
                          GROUP BY 1, 2""").collect()
    expected = []
    for sector in {row[0] for row in means}:
        months = [(*changes[m], r) for s, m, r in means if s == sector and m in changes]
        expected.append((sector, len(months), *_least_squares(months)))
    assert any(row[2] is not None for row in expected)
    assert_same_rows(rows_of(catalog.sector_macro_sensitivity(spark, odd)), expected, tol=1e-8)


@pytest.mark.parametrize("case", ["unique", "collinear", "constant", "equal returns", "short"])
def test_sensitivity_needs_unique_coefficients(spark, case):
    random = np.random.default_rng(3)
    levels = np.cumsum(random.normal(size=(40, 3)).round(2), axis=0)
    if case == "collinear":
        levels[:, 2] = 2 * levels[:, 0] - levels[:, 1]
    elif case == "constant":
        levels[:, 1] = 0.1 * np.arange(40)
    count = 23 if case == "short" else 40
    regimes = [(_day(m + 1, 1), *map(float, levels[m]), "A") for m in range(40)]
    fact = [(_day(m + 1), True, "A", "Energy", 1.0 if case == "equal returns" else float(m % 7))
            for m in range(1, count)]
    [row] = rows_of(allocation.sector_macro_sensitivity(
        spark.createDataFrame(fact, FACT), spark.createDataFrame(regimes, REGIMES)))
    assert row[:2] == ("Energy", count - 1)
    assert (row[2:] == (None,) * 5) == (case != "unique")


def test_correlation_matches_sql(spark, odd):
    assert_matches_sql(catalog.sector_correlation_by_regime(spark, odd),
                       allocation.SECTOR_CORRELATION_BY_REGIME_SQL, odd, tol=1e-8)


def test_correlation_by_hand(spark):
    rows = [(_day(1, d), True, "A", sector, r) for d, pair in enumerate([(1, 2), (2, 4), (3, 6.5), (9, None)], 1)
            for sector, r in zip(("Energy", "Materials"), map(lambda v: v and float(v), pair))]
    rows += [(_day(1, d), True, "A", "Utilities", 1.0) for d in (1, 2)]
    found = {row[1:3]: row[3:] for row in rows_of(
        allocation.sector_correlation_by_regime(spark.createDataFrame(rows, FACT)))}
    assert found.pop(("Energy", "Materials")) == (3, pytest.approx(np.corrcoef([1, 2, 3], [2, 4, 6.5])[0, 1]))
    assert found == {("Energy", "Utilities"): (2, None), ("Materials", "Utilities"): (2, None)}


def test_restated_returns_equal_two_reports(spark, odd):
    cutoff = dt.datetime(2027, 1, 4, tzinfo=dt.timezone.utc)
    then = catalog.reports.sector_return_by_regime(
        Warehouse(spark, odd, loaded_before=cutoff).fct_stock_performance)
    now = catalog.sector_return_by_regime(spark, odd)
    old, new = ({row[:2]: row[2:] for row in rows_of(df)} for df in (then, now))
    expected = []
    for key in old.keys() | new.keys():
        (a, n), (b, m) = old.get(key, (None, None)), new.get(key, (None, None))
        expected.append((*key, a, b, None if a is None or b is None else round(b - a, 2), n, m))
    found = rows_of(catalog.restated_regime_returns(spark, odd, cutoff))
    assert_same_rows(found, expected)
    assert old != new
    late = rows_of(catalog.restated_regime_returns(spark, odd, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)))
    assert late and all(row[2] == row[3] and row[5] == row[6] for row in late)


def test_known_regimes_are_those_of_the_figures_loaded_by_then(spark, odd):
    raw = Warehouse(spark, odd).raw.economic_indicators
    staged = staging.staged_macro_rows(raw)
    first = raw.agg(F.min("ingested_at").alias("ingested_at"))
    labels = {row.since: row.label for row in allocation.known_regimes(staged, first).collect()}
    opened = first.first()[0]
    since = (F.when(F.col("ingested_at") == opened, F.add_months(F.trunc("indicator_date", "month"), 2))
             .otherwise(F.date_add(F.to_date("ingested_at"), 1)))
    last = max(labels)
    for date in [dt.date(2008, 4, 5), dt.date(2015, 7, 31), dt.date(2022, 8, 1), last - dt.timedelta(1), last]:
        then = marts.dim_economic_regime(staged.where(since <= F.lit(date))).orderBy(F.desc("month")).first()
        assert then.economic_regime == labels[max(day for day in labels if day <= date)], date


def test_returns_without_hindsight_by_hand(spark):
    known = spark.createDataFrame([(dt.date(2020, 1, 7), "A"), (dt.date(2020, 1, 9), "B")],
                                  "since date, label string")
    rows = [(dt.date(2020, 1, day), None, regime, "Energy", r) for day, regime, r in [
        (6, "A", 9.0), (7, "A", 1.0), (8, "B", None), (9, "B", 2.0), (10, None, 4.0), (11, "B", 9.0)]]
    rows.append((dt.date(2020, 1, 8), None, "A", None, 0.5))
    found = allocation.regime_returns_without_hindsight(spark.createDataFrame(rows, FACT), known)
    assert sorted(rows_of(found), key=str) == [
        ("A", "Energy", 252.0, 2, 1), ("A", None, 126.0, 1, 1), ("B", "Energy", 756.0, 2, 1)]


def test_regime_effect_matches_sql(spark, odd):
    assert_matches_sql(catalog.regime_effect_significance(spark, odd),
                       allocation.REGIME_EFFECT_SIGNIFICANCE_SQL, odd, tol=1e-8)


def test_regime_effect_equals_rotated_lists(spark):
    values = {"Energy": [5.0, 6.0, 5.5, 1.0, 0.5, 2.0, 5.0], "Materials": [1.0] * 7, "Utilities": [3.0]}
    rows = [(_day(m), True, "AAABBCA"[m - 1], sector, r) for sector, returns in values.items()
            for m, r in enumerate(returns, 1)]
    rows += [(_day(1), True, "A", "Fruit", 9.0), (_day(2), False, "A", "Energy", 9.0),
             (_day(8), True, None, "Energy", 9.0), (_day(3), True, "A", "Energy", None)]

    def effect(regimes, returns=np.array(values["Energy"])):
        fitted = [np.mean([r for g, r in zip(regimes, returns) if g == own]) for own in regimes]
        return ((fitted - returns.mean()) ** 2).sum() / ((returns - returns.mean()) ** 2).sum()

    turned = [effect("AAABBCA"[-k:] + "AAABBCA"[:-k]) if k else effect("AAABBCA") for k in range(7)]
    chance = sum(e >= turned[0] - 1e-9 for e in turned) / 7
    assert_same_rows(rows_of(allocation.regime_effect_significance(spark.createDataFrame(rows, FACT))), [
        ("Energy", 7, float(turned[0]), chance), ("Materials", 7, None, None), ("Utilities", 1, None, None)])
