"""Profiles of bar loads within their stated errors, and alarms for overdue snapshots."""

from __future__ import annotations

import bisect
import datetime as dt

from sectorscope.operators import landed
from sectorscope.sources.tables import LANDED_FILES, RUN_LOGS
from sectorscope.streaming import jobs
from tests.conftest import rows_of


def _within(value, ordered, share):
    """Whether one of the value's ranks lies close enough to the wanted share of all values."""
    if not ordered:
        return value is None
    low, high = bisect.bisect_left(ordered, value) + 1, bisect.bisect_right(ordered, value)
    wanted, room = share * len(ordered), 0.01 * len(ordered) + 1
    return low <= high and low <= wanted + room and high >= wanted - room


def test_snapshot_alarms_by_hand(spark):
    def at(day, hour):
        return dt.datetime(2026, 6, day, hour, tzinfo=dt.timezone.utc)

    files = [("stocks/all_tickers/2026-06-01.csv", 1, at(1, 7)), ("stocks/all_tickers/2026-06-02.csv", 1, at(3, 9)),
             ("other", 1, at(4, 7)), ("stocks/all_tickers/2026-06-03.csv.tmp", 1, at(3, 1))]
    arrivals = landed.snapshot_arrivals(spark.createDataFrame(files, LANDED_FILES))
    found = landed.snapshot_alarms(spark, arrivals, dt.date(2026, 6, 1), dt.date(2026, 6, 4), dt.timedelta(hours=7))
    alarms = sorted(tuple(row[1:]) for row in rows_of(found) if row[0] == "all_tickers")
    assert alarms == [(dt.date(2026, 6, 2), "landed_late", dt.datetime(2026, 6, 3, 9)),
                      (dt.date(2026, 6, 2), "missing", dt.datetime(2026, 6, 2, 7)),
                      (dt.date(2026, 6, 3), "missing", dt.datetime(2026, 6, 3, 7))]


def test_tied_statuses_that_differ_count_as_a_failure(spark):
    t, later = (dt.datetime(2026, 6, 1, hour) for hour in (1, 2))
    rows = [("a", "success", t), ("a", "skipped", t), ("b", "failure", t), ("b", "success", later),
            ("b", "success", later), ("c", "skipped", t)]
    logs = spark.createDataFrame([("id", t.date(), task, status, 0, "", 0.0, at) for task, status, at in rows],
                                 RUN_LOGS)
    found = jobs.shaped_run_health(jobs.run_health(logs)).select("task_name", "attempts", "last_status")
    assert sorted(rows_of(found)) == [("a", 2, "failure"), ("b", 3, "success"), ("c", 1, "skipped")]
