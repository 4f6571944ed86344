"""Compacted bars and total returns, which both depend on what each load held."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sectorscope.operators import bars, total_return
from sectorscope.plans import catalog
from sectorscope.sources.tables import read_raw
from tests.conftest import assert_matches_sql, rows_of

L1, L2, L3, L4 = (dt.datetime(2026, 3, day, 6) for day in (2, 3, 4, 5))
NAN = float("nan")


def _day(day):
    return dt.date(2026, 3, day)


def test_compacted_bars_match_sql(spark, odd):
    assert_matches_sql(catalog.compact_raw_bars(spark, odd), bars.COMPACT_RAW_BARS_SQL, odd)


def test_compacted_bars_hold_every_past_state(spark, odd):
    table = read_raw(spark, odd, "stock_prices")
    small = bars.changed_bars(table)
    loads = [row[0] for row in table.select("ingested_at").distinct().orderBy("ingested_at").collect()]
    for moment in (loads[len(loads) // 2], loads[-1]):
        states = []
        for rows in (table, small):
            held = rows.where(F.col("ingested_at") <= F.lit(moment))
            latest = held.groupBy("ticker", "date").agg(F.max("ingested_at").alias("ingested_at"))
            states.append(held.join(latest, ["ticker", "date", "ingested_at"]).drop("ingested_at").distinct())
        assert states[0].exceptAll(states[1]).isEmpty() and states[1].exceptAll(states[0]).isEmpty()


def test_total_return_index_matches_sql(spark, odd):
    assert_matches_sql(catalog.sector_total_return_index(spark, odd),
                       total_return.SECTOR_TOTAL_RETURN_INDEX_SQL, odd)


def test_total_returns_stay_within_one_load(spark):
    # 2026-03-02 is a Monday; the second load halves all prices of A, as after a split.
    closes = [("A", 2, 10.0, L1), ("A", 3, 12.0, L1), ("A", 2, 5.0, L2), ("A", 3, 6.0, L2), ("A", 3, 5.5, L2),
              ("A", 4, 9.0, L2), ("A", 7, 50.0, L2), ("A", 5, 9.0, L3), ("A", 6, 18.0, L3), ("A", 6, 18.0, L3),
              ("B", 3, 1.0, L1), ("B", 4, 0.5, L1), ("C", 3, 1.0, L1), ("C", 4, 9.0, L1)]
    kept = spark.createDataFrame([(t, _day(d), close, at) for t, d, close, at in closes],
                                 "ticker string, price_date date, close_price double, ingested_at timestamp")
    tickers = spark.createDataFrame([("A", "Energy"), ("A", "Energy"), ("B", "Energy"), ("B", "Utilities"),
                                     ("C", "Fruit")], "ticker string, sector string")
    found = rows_of(total_return.sector_total_return_index(kept, tickers).orderBy("sector", "price_date"))
    expected = [("Energy", _day(3), 1, 20.0, 120.0), ("Energy", _day(4), 2, 0.0, 120.0),
                ("Energy", _day(6), 1, 100.0, 240.0), ("Utilities", _day(4), 1, -50.0, 50.0)]
    assert [row[:3] for row in found] == [row[:3] for row in expected]
    assert [x for row in found for x in row[3:]] == pytest.approx([x for row in expected for x in row[3:]], abs=1e-9)
