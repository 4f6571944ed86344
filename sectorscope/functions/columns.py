"""Reusable column expressions.

Everything here is a built-in Spark expression, so it stays in generated code and
needs no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sectorscope.config import SURROGATE_KEY_NULL

# Leading or trailing white space, Unicode-aware (tabs, no-break spaces, ...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; everything else passes unchanged."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def is_positive_number(c: Column | str) -> Column:
    """True for a non-NULL, non-NaN value above zero (Spark orders NaN above every number)."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def round_half_away(c: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero (Spark's ``round`` is HALF_UP)."""
    return F.round(col(c), places)


def clean_symbol_sql(column: str) -> str:
    """SQL form of ``clean_symbol`` for the column named ``column``."""
    return f"nullif(upper(regexp_replace({column}, r'{_EDGE_SPACE}', '')), '')"


def clean_symbol(c: Column | str) -> Column:
    """Trim Unicode white space and upper-case; empty text becomes NULL."""
    if isinstance(c, str):
        return F.expr(clean_symbol_sql(c))
    trimmed = F.upper(F.regexp_replace(c, _EDGE_SPACE, ""))
    return F.when(trimmed != "", trimmed)


def hash_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-', NULL parts as a placeholder."""
    texts = [F.coalesce(col(p).cast("string"), F.lit(SURROGATE_KEY_NULL)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def annualized_mean_return(ret: Column | str, days_per_year: int = 252) -> Column:
    """Aggregate: mean of the non-NULL daily returns times ``days_per_year``, to 2 places.

    Returns carry 4 decimals, so they are summed as exact integer units of 1e-4; the
    total does not depend on summation order, which keeps results identical however
    the rows are partitioned. NULL when every return is NULL.
    """
    name = ret if isinstance(ret, str) else None
    if name is None:
        units = F.sum(F.round(col(ret) * 10000).cast("long")).cast("double")
        mean = F.try_divide(units, F.count(col(ret)).cast("double")) / F.lit(10000.0)
        return F.round(mean * F.lit(float(days_per_year)), 2)
    return F.expr(
        f"round(try_divide(CAST(sum(CAST(round({name} * 10000) AS BIGINT)) AS DOUBLE), "
        f"CAST(count({name}) AS DOUBLE)) / 10000.0D * {float(days_per_year)}D, 2)")


def weekdays_before(day: Column) -> Column:
    """Number of Monday-to-Friday days strictly before ``day``, counted from 1970-01-05."""
    n = F.datediff(day, F.lit("1970-01-05").cast("date"))
    weeks = F.floor(n / 7)
    rest = n - weeks * 7
    return weeks * 5 + F.least(rest, F.lit(5))


def weekdays_between(first: Column | str, last: Column | str) -> Column:
    """Monday-to-Friday days from ``first`` to ``last``, both inclusive."""
    first, last = col(first), col(last)
    return (weekdays_before(F.date_add(last, 1)) - weekdays_before(first)).cast("long")


def strict_date(text: Column | str, pattern: str = "yyyy-MM-dd") -> Column:
    """The date when ``text`` is a real date written exactly as ``pattern``, else NULL."""
    text = col(text)
    parsed = F.try_to_date(text, pattern)
    return F.when(F.date_format(parsed, pattern) == text, parsed)
