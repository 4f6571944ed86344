"""Constituent history, restored bar snapshots and backfill plans."""

from __future__ import annotations

import datetime as dt
import math

from sectorscope.operators import landed
from sectorscope.plans import catalog
from sectorscope.sources.tables import CONSTITUENTS, LANDED_FILES, RUN_LOGS
from tests.conftest import assert_matches_sql, rows_of

T1, T2, T3, T4 = (dt.datetime(2027, 1, day, 6, tzinfo=dt.timezone.utc) for day in (1, 2, 3, 4))


def _snapshot(spark, *rows):
    day = dt.date(2001, 1, 1)
    return spark.createDataFrame([(t, name, sector, None, day, T1) for t, name, sector in rows], CONSTITUENTS)


def _versions(df):
    naive = {t.replace(tzinfo=None): i for i, t in enumerate((T1, T2, T3, T4), 1)} | {None: None}
    return sorted(((r.ticker, r.company_name, r.sector, naive[r.valid_from], naive[r.valid_to], r.is_current)
                   for r in df.collect()), key=str)


def test_history_of_two_real_snapshots(spark, odd):
    found = catalog.track_constituent_history(spark, odd)
    open_ones = found.where("is_current").select("ticker")
    assert open_ones.distinct().count() == open_ones.count()
    pages = catalog.ingest_constituents_from_pages(spark, odd)
    from sectorscope.operators.history import snapshot_records
    assert sorted(rows_of(open_ones)) == sorted(rows_of(snapshot_records(pages).select("ticker")))
    assert found.where("NOT is_current AND valid_to IS NULL").isEmpty()


def test_plan_backfill_matches_sql(spark, odd):
    assert_matches_sql(catalog.plan_backfill(spark, odd), landed.PLAN_BACKFILL_SQL, odd)


def test_plan_backfill_by_hand(spark):
    first, day = dt.date(2026, 6, 1), dt.timedelta(1)

    def log(offset, task, status):
        return ("id", first + offset * day, task, status, 0, "", 0.0, T1)

    logs = spark.createDataFrame([
        log(0, "ingest_stocks", "success"), log(0, "ingest_stocks", "failure"), log(1, "ingest_stocks", "failure"),
        log(1, "ingest_fred", "success"), log(2, "ingest_stocks", "success"), log(0, "ingest_fred", "success")],
        RUN_LOGS)
    paths = [f"fred/{series}/2026-06-01.csv" for series in ("FEDFUNDS", "CPIAUCSL", "GDP", "UNRATE")]
    paths += ["stocks/all_tickers/2026-06-01.csv", "fred/GDP/2026-06-02.csv"]
    files = spark.createDataFrame([(path, 1, T1) for path in paths], LANDED_FILES)
    found = rows_of(landed.plan_backfill(spark, logs, files, first, first + 2 * day))
    assert sorted(found) == [
        (first + day, "ingest_fred", "snapshot_missing", 3), (first + day, "ingest_stocks", "failed", 1),
        (first + 2 * day, "ingest_fred", "never_ran", 4), (first + 2 * day, "ingest_stocks", "snapshot_missing", 1)]
