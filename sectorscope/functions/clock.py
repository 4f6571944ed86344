"""The build clock: one timestamp for every audit column of a run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def clock_column(clock: dt.datetime | None) -> Column:
    """A timestamp literal for ``clock``, or the query's current timestamp when None."""
    if clock is None:
        return F.current_timestamp()
    return F.lit(clock).cast("timestamp")


def clock_sql(clock: dt.datetime | None) -> str:
    """The clock as a Spark SQL expression: an instant literal, or ``current_timestamp()``."""
    if clock is None:
        return "current_timestamp()"
    instant = clock.astimezone(dt.timezone.utc) if clock.tzinfo else clock.replace(
        tzinfo=dt.timezone.utc)
    return f"CAST('{instant.strftime('%Y-%m-%dT%H:%M:%S.%f')}Z' AS TIMESTAMP)"
