"""Typed access to the raw tables.

Each raw table has a fixed schema; reads apply it explicitly instead of inferring,
and writes cast every column, so a drifting file fails loudly rather than silently
changing a type.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DateType, DoubleType, LongType, StringType, StructField, StructType,
    TimestampType,
)

from sectorscope.functions.clock import clock_column


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


STOCK_PRICES = _schema(
    ("ticker", StringType()), ("date", DateType()), ("open", DoubleType()),
    ("high", DoubleType()), ("low", DoubleType()), ("close", DoubleType()),
    ("volume", LongType()), ("ingested_at", TimestampType()),
)
ECONOMIC_INDICATORS = _schema(
    ("series_id", StringType()), ("date", DateType()), ("value", DoubleType()),
    ("ingested_at", TimestampType()),
)
CONSTITUENTS = _schema(
    ("ticker", StringType()), ("company_name", StringType()), ("sector", StringType()),
    ("sub_industry", StringType()), ("date_added", DateType()), ("ingested_at", TimestampType()),
)
CONSTITUENT_PAGES = _schema(
    ("page_id", LongType()), ("url", StringType()), ("html", StringType()),
    ("fetched_at", TimestampType()),
)
RUN_LOGS = _schema(
    ("run_id", StringType()), ("run_date", DateType()), ("task_name", StringType()),
    ("status", StringType()), ("rows_processed", LongType()), ("error_message", StringType()),
    ("duration_seconds", DoubleType()), ("logged_at", TimestampType()),
)
WATCHLISTS = _schema(
    ("list_id", LongType()), ("sector", StringType()), ("tickers", ArrayType(StringType())),
    ("updated_at", TimestampType()),
)
LANDED_FILES = _schema(
    ("path", StringType()), ("size_bytes", LongType()), ("modified_at", TimestampType()),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "stock_prices": STOCK_PRICES,
    "economic_indicators": ECONOMIC_INDICATORS,
    "constituents": CONSTITUENTS,
    "constituent_pages": CONSTITUENT_PAGES,
    "run_logs": RUN_LOGS,
    "watchlists": WATCHLISTS,
    "landed_files": LANDED_FILES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` below ``data_dir`` with its declared schema."""
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast each declared column in order (a typed load, not a rename)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# Tables that every load appends to, so that a past state is the rows loaded by then.
APPENDED = ("stock_prices", "economic_indicators")


class RawTables:
    """Handles on the raw tables of one folder, optionally as they were before a load time."""

    def __init__(self, spark: SparkSession, data_dir: str, loaded_before: dt.datetime | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.loaded_before = loaded_before

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise AttributeError(name)
        table = read_raw(self.spark, self.data_dir, name)
        if self.loaded_before is None or name not in APPENDED:
            return table
        return table.where(F.col("ingested_at") < clock_column(self.loaded_before))
