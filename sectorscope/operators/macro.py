"""Revisions and deduplication of the appended macro observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def macro_revisions(staged_macro_rows: DataFrame) -> DataFrame:
    """Observations whose value differs between loads: extremes and the latest value.

    The latest value is the one of the latest load, the largest if that load holds several.
    """
    return (
        staged_macro_rows.groupBy("series_id", "indicator_date")
        .agg(F.count_distinct("ingested_at").alias("loads"),
             F.count_distinct("indicator_value").alias("values"),
             F.min("indicator_value").alias("min_value"),
             F.max("indicator_value").alias("max_value"),
             F.max(F.struct("ingested_at", "indicator_value")).alias("latest"))
        .where(F.col("values") >= 2)
        .select("series_id", "indicator_date", "loads", "min_value", "max_value",
                F.col("latest.indicator_value").alias("latest_value"))
    )


def dedupe_latest_macro(staged_macro_rows: DataFrame) -> DataFrame:
    """One observation per (series, date) from the latest load (largest value on a tie).

    Unlike the monthly panel, which takes the largest value, a downward revision in a
    later load wins here.
    """
    latest = F.max(F.struct("ingested_at", "indicator_value", "indicator_name", "frequency"))
    return (
        staged_macro_rows.groupBy("series_id", "indicator_date").agg(latest.alias("l"))
        .select("series_id", "indicator_date",
                F.col("l.indicator_value").alias("indicator_value"),
                F.col("l.indicator_name").alias("indicator_name"),
                F.col("l.frequency").alias("frequency"),
                F.col("l.ingested_at").alias("ingested_at"))
    )


_STAGED_SQL = """
SELECT series_id, date AS indicator_date, value AS indicator_value, ingested_at,
       CASE series_id WHEN 'FEDFUNDS' THEN 'Federal Funds Rate' WHEN 'CPIAUCSL' THEN 'CPI Inflation'
            WHEN 'GDP' THEN 'GDP (Billions USD)' WHEN 'UNRATE' THEN 'Unemployment Rate' END AS indicator_name,
       CASE series_id WHEN 'FEDFUNDS' THEN 'monthly' WHEN 'CPIAUCSL' THEN 'monthly'
            WHEN 'GDP' THEN 'quarterly' WHEN 'UNRATE' THEN 'monthly' END AS frequency
FROM economic_indicators WHERE value IS NOT NULL AND NOT isnan(value)
"""

# DuckDB statements for the same results, used to check the Spark results.
MACRO_REVISIONS_SQL = f"""
SELECT series_id, indicator_date, count(DISTINCT ingested_at) AS loads,
       min(indicator_value) AS min_value, max(indicator_value) AS max_value,
       arg_max(indicator_value, (ingested_at, indicator_value)) AS latest_value
FROM ({_STAGED_SQL}) GROUP BY 1, 2 HAVING count(DISTINCT indicator_value) >= 2
"""

DEDUPE_LATEST_MACRO_SQL = f"""
SELECT series_id, indicator_date,
       arg_max(indicator_value, (ingested_at, indicator_value)) AS indicator_value,
       arg_max(indicator_name, (ingested_at, indicator_value)) AS indicator_name,
       arg_max(frequency, (ingested_at, indicator_value)) AS frequency,
       max(ingested_at) AS ingested_at
FROM ({_STAGED_SQL}) GROUP BY 1, 2
"""
