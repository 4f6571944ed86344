"""Column helpers against plain Python definitions."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from sectorscope.functions.columns import clean_symbol, strict_date, weekdays_between


def _weekdays(a: dt.date, b: dt.date) -> int:
    return sum(1 for i in range((b - a).days + 1) if (a + dt.timedelta(i)).weekday() < 5)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.dates(dt.date(1990, 1, 1), dt.date(2040, 1, 1)),
                          st.integers(0, 800)), min_size=50, max_size=200))
def test_weekdays_between_matches_a_day_by_day_count(spark, pairs):
    rows = [(a, a + dt.timedelta(n)) for a, n in pairs]
    df = spark.createDataFrame(rows, "a date, b date")
    got = [r[0] for r in df.select(weekdays_between("a", "b")).collect()]
    assert got == [_weekdays(a, b) for a, b in rows]


def test_clean_symbol_trims_unicode_space(spark):
    texts = [" abc", "abc ", "\tAbC\n", "　", "", None, "brk.b"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    by_name = [r[0] for r in df.select(clean_symbol("t")).collect()]
    by_column = [r[0] for r in df.select(clean_symbol(df["t"])).collect()]
    assert by_name == by_column == ["ABC", "ABC", "ABC", None, None, None, "BRK.B"]


def test_strict_date_accepts_only_real_iso_dates(spark):
    texts = ["2020-01-05", "2020-02-30", "2020-1-5", "c. 1957", "n/a", "1978-05-19[3]", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_date("t")).collect()]
    assert got == [dt.date(2020, 1, 5), None, None, None, None, None, None]
