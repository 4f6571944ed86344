"""History of index constituents: every record of a ticker with the time that it was valid.

A snapshot closes the versions of tickers that it lacks or describes differently, and opens a
version for each new or changed record. Closed versions never change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, StringType, StructField, StructType, TimestampType,
)

from sectorscope.functions.clock import clock_column
from sectorscope.functions.columns import clean_symbol

COMPARED = ("company_name", "sector", "sub_industry")
RECORD = (*COMPARED, "date_added")
HISTORY = StructType([
    StructField("ticker", StringType()), *(StructField(name, StringType()) for name in COMPARED),
    StructField("date_added", DateType()), StructField("valid_from", TimestampType()),
    StructField("valid_to", TimestampType()), StructField("is_current", BooleanType()),
])


def snapshot_records(snapshot: DataFrame) -> DataFrame:
    """One record per cleaned ticker: its first row by the record's values, NULLs last."""
    first = F.min(F.struct(*(part for name in RECORD for part in (
        F.col(name).isNull().alias(f"no_{name}"), F.col(name))))).alias("first")
    return (snapshot.withColumn("ticker", clean_symbol("ticker")).where("ticker IS NOT NULL")
            .groupBy("ticker").agg(first).select("ticker", *(f"first.{name}" for name in RECORD)))


def apply_snapshot(history: DataFrame, snapshot: DataFrame, applied_at: dt.datetime) -> DataFrame:
    """``history`` after a snapshot that was applied at ``applied_at``.

    Applying a snapshot again changes nothing. One without rows would close everything, so callers must
    treat it as a failed fetch.
    """
    now = clock_column(applied_at)
    held = history.where("is_current").select("ticker", F.struct(*HISTORY.names[1:]).alias("held"))
    seen = snapshot_records(snapshot).select("ticker", F.struct(*RECORD).alias("seen"))
    same = F.col("held").isNotNull() & F.col("seen").isNotNull()
    for name in COMPARED:
        same = same & F.col(f"held.{name}").eqNullSafe(F.col(f"seen.{name}"))
    closed = F.col("held").withField("valid_to", now).withField("is_current", F.lit(False))
    opened = F.struct(*(F.col(f"seen.{name}").alias(name) for name in RECORD), now.alias("valid_from"),
                      F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current"))
    versions = F.when(same, F.array("held")).otherwise(F.array_compact(F.array(
        F.when(F.col("held").isNotNull(), closed), F.when(F.col("seen").isNotNull(), opened))))
    return history.where("NOT is_current").unionByName(
        held.join(seen, "ticker", "full").select("ticker", F.explode(versions).alias("version"))
        .select("ticker", "version.*"))
