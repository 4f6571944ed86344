"""Ingestion steps on small hand-built rows, including odd ones (NULL, NaN, padding, repeats)."""

from __future__ import annotations

import datetime as dt

import pytest
from sectorscope.operators.landed import classify_landed_files
from sectorscope.operators.universe import symbol_universe
from sectorscope.session import new_workspace
from sectorscope.sources.tables import  WATCHLISTS
from tests.conftest import rows_of

T0 = dt.datetime(2026, 1, 2, 6, 0)


def _macro(*rows):
    return [(series, dt.date.fromisoformat(day), value, T0) for series, day, value in rows]


def test_universe_has_each_clean_symbol_once(spark):
    lists = [(1, "Energy", ["QQA", " qqa", "qqb\t", "\t", None], T0), (2, None, [], T0),
             (3, "Utilities", ["QQB", "qqc"], T0)]
    universe = symbol_universe(spark.createDataFrame(lists, WATCHLISTS))
    assert sorted(r["ticker"] for r in universe.collect()) == ["QQA", "QQB", "QQC"]


def test_table_store_round_trip(spark):
    from sectorscope.sources.store import TableStore
    store = TableStore(spark, new_workspace(spark, "unit-store"))
    df = spark.createDataFrame([(2020, "a"), (2021, "b"), (None, "c")], "year int, v string")
    store.publish(df, "t", slot="year")
    assert sorted(rows_of(store.read("t").select("year", "v")), key=str) == sorted(
        rows_of(df), key=str)
    store.replace_slots(spark.createDataFrame([(2021, "B")], "year int, v string"), "t", "year",
                        ["2021"])
    assert sorted(rows_of(store.read("t").select("year", "v")), key=str) == sorted(
        [(2020, "a"), (2021, "B"), (None, "c")], key=str)
    store.replace_slots(df.limit(0), "t", "year", ["2021"])
    assert sorted(rows_of(store.read("t").select("year", "v")), key=str) == sorted(
        [(2020, "a"), (None, "c")], key=str)
    store.publish(spark.createDataFrame([(2022, "z")], "year int, v string"), "t", slot="year")
    assert rows_of(store.read("t").select("year", "v")) == [(2022, "z")]
