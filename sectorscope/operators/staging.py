"""Staging models: typed, lightly cleaned views of the raw tables.

Staging keeps every row it does not reject (no deduplication), so repeated loads stay
visible to the quality checks downstream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.config import DEFAULT, SERIES_LABELS, Settings
from sectorscope.functions.clock import clock_sql


def bar_keep_condition(settings: Settings = DEFAULT):
    """Rows staging keeps: a numeric close above zero, dated on or after the history start.

    Spark orders NaN above every number, so NaN is excluded explicitly.
    """
    return F.expr(f"close IS NOT NULL AND NOT isnan(close) AND close > 0 "
                  f"AND date >= DATE'{settings.history_start.isoformat()}'")


def _staged_price(column: str) -> str:
    """A price rounded to 4 places, halves away from zero; NaN staged as NULL."""
    return f"round(CASE WHEN isnan({column}) THEN NULL ELSE {column} END, 4)"


def shape_staged_bars(bars: DataFrame) -> DataFrame:
    """Staging's column shaping of kept bars; ``ingested_at`` is carried along.

    Written as one SQL projection, so the plan is built with a single call.
    """
    return bars.selectExpr(
        "upper(ticker) AS ticker",
        "date AS price_date",
        f"{_staged_price('open')} AS open_price",
        f"{_staged_price('high')} AS high_price",
        f"{_staged_price('low')} AS low_price",
        f"{_staged_price('close')} AS close_price",
        "volume",
        "ingested_at",
    )


def kept_bars(bars: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Bars that pass staging's filter, shaped as staged, with their load time."""
    return shape_staged_bars(bars.where(bar_keep_condition(settings)))


def stage_stock_prices(bars: DataFrame, clock: dt.datetime | None = None,
                       settings: Settings = DEFAULT) -> DataFrame:
    """Upper-cased tickers, prices rounded to 4 places, positive closes from the start date.

    The filter reads the unrounded close, so a close of 0.00004 survives as 0.0. A NaN
    price is staged as NULL. Tickers keep their padding.
    """
    return kept_bars(bars, settings).selectExpr(
        "ticker", "price_date", "open_price", "high_price", "low_price", "close_price",
        "volume", f"{clock_sql(clock)} AS dbt_updated_at",
    )


def stage_constituents(constituents: DataFrame, clock: dt.datetime | None = None) -> DataFrame:
    """Upper-cased tickers, rows without a ticker dropped, other fields as landed."""
    return constituents.where("ticker IS NOT NULL").selectExpr(
        "upper(ticker) AS ticker", "company_name", "sector", "sub_industry",
        "CAST(date_added AS DATE) AS date_added", f"{clock_sql(clock)} AS dbt_updated_at",
    )


def _label_sql(position: int) -> str:
    """CASE over the exact series id giving its display name (0) or frequency (1)."""
    whens = " ".join(f"WHEN '{sid}' THEN '{labels[position]}'"
                     for sid, labels in SERIES_LABELS.items())
    return f"CASE series_id {whens} END"


def staged_macro_rows(indicators: DataFrame) -> DataFrame:
    """Numeric observations, labelled, with their load time (no date filter, no dedup)."""
    return indicators.where("value IS NOT NULL AND NOT isnan(value)").selectExpr(
        "series_id", "date AS indicator_date", "value AS indicator_value",
        f"{_label_sql(0)} AS indicator_name", f"{_label_sql(1)} AS frequency", "ingested_at",
    )


def stage_macro_indicators(indicators: DataFrame, clock: dt.datetime | None = None) -> DataFrame:
    """Typed macro observations with display name and frequency; missing values dropped.

    Unknown series ids (lower-case variants included) are kept with NULL labels.
    """
    return staged_macro_rows(indicators).selectExpr(
        "series_id", "indicator_date", "indicator_value", "indicator_name", "frequency",
        f"{clock_sql(clock)} AS dbt_updated_at",
    )


# DuckDB statements for the same staging logic, used to check the Spark results.
STAGED_BARS_SQL = """
SELECT upper(ticker) AS ticker, date AS price_date,
       round(CASE WHEN isnan(open) THEN NULL ELSE open END, 4) AS open_price,
       round(CASE WHEN isnan(high) THEN NULL ELSE high END, 4) AS high_price,
       round(CASE WHEN isnan(low) THEN NULL ELSE low END, 4) AS low_price,
       round(close, 4) AS close_price, volume, ingested_at
FROM stock_prices
WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0 AND date >= DATE '2010-01-01'
"""

STAGED_CONSTITUENTS_SQL = """
SELECT upper(ticker) AS ticker, company_name, sector, sub_industry, date_added
FROM constituents WHERE ticker IS NOT NULL
"""

STAGED_MACRO_SQL = """
SELECT series_id, date AS indicator_date, value AS indicator_value,
       CASE series_id WHEN 'FEDFUNDS' THEN 'Federal Funds Rate' WHEN 'CPIAUCSL' THEN 'CPI Inflation'
            WHEN 'GDP' THEN 'GDP (Billions USD)' WHEN 'UNRATE' THEN 'Unemployment Rate' END AS indicator_name,
       CASE series_id WHEN 'FEDFUNDS' THEN 'monthly' WHEN 'CPIAUCSL' THEN 'monthly'
            WHEN 'GDP' THEN 'quarterly' WHEN 'UNRATE' THEN 'monthly' END AS frequency,
       ingested_at
FROM economic_indicators WHERE value IS NOT NULL AND NOT isnan(value)
"""
