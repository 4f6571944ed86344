"""Stored builds, the quality suite, year rebuilds, incremental merges and ingestion runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sectorscope.operators import quality
from sectorscope.plans import catalog
from sectorscope.session import new_workspace
from sectorscope.sources.store import TableStore
from tests.conftest import assert_matches_sql


def test_suite_report(spark, odd):
    assert_matches_sql(catalog.dq_suite_report(spark, odd), quality.DQ_SUITE_REPORT_SQL, odd)


def test_failed_build_keeps_previous_version(spark, sf0001):
    root = new_workspace(spark, "test-store")
    store = TableStore(spark, root)
    store.publish(spark.range(3), "t")
    bad = spark.range(5).withColumn("x", F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))))
    with pytest.raises(Exception):
        store.publish(bad, "t")
    assert store.read("t").count() == 3


def _files(table, key):
    """The stored files that hold the rows of each value of ``key``."""
    files: dict = {}
    for value, file in table.select(key, F.input_file_name()).distinct().collect():
        files.setdefault(value, set()).add(file)
    return files


def test_ingest_macro_series(spark, odd):
    df = catalog.ingest_macro_series(spark, odd)
    assert df.select("ingested_at").distinct().count() == 1
    assert_matches_sql(df.drop("ingested_at"), """
        SELECT series_id, date, value FROM economic_indicators
        WHERE series_id IN ('FEDFUNDS', 'CPIAUCSL', 'GDP', 'UNRATE') AND value IS NOT NULL
          AND NOT isnan(value) AND date >= DATE '2010-01-01'""", odd)


def test_ingest_daily_bars(spark, odd):
    df = catalog.ingest_daily_bars(spark, odd)
    clean = "upper(regexp_replace({0}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'))"
    assert_matches_sql(df.drop("ingested_at"), f"""
        WITH u AS (SELECT DISTINCT {clean.format('t')} AS s FROM (SELECT unnest(tickers) t FROM watchlists))
        SELECT {clean.format('ticker')}, date,
               CASE WHEN isnan(open) THEN NULL ELSE open END,
               CASE WHEN isnan(high) THEN NULL ELSE high END,
               CASE WHEN isnan(low) THEN NULL ELSE low END, close, volume
        FROM stock_prices
        WHERE {clean.format('ticker')} IN (SELECT s FROM u WHERE s <> '')
          AND close IS NOT NULL AND NOT isnan(close) AND close > 0
          AND date >= DATE '2010-01-01'""", odd)


def test_daily_run_stops_at_failed_gate(spark, sf0001):
    logs = {r["task_name"]: r["status"] for r in catalog.daily_ingestion_run(spark, sf0001).collect()}
    assert logs == {"ingest_fred": "success", "ingest_stocks": "failure"}  # too few bars


def _low_minimums():
    from sectorscope.config import Settings
    return Settings(min_rows=(("economic_indicators", 1), ("stock_prices", 1), ("constituents", 1)))
