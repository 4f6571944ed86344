"""Dimensions and the daily performance fact (the star schema the reports read)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.config import (
    DEFAULT, SURROGATE_KEY_NULL, REGIME_ACCOMMODATIVE, REGIME_HIGH_UNEMPLOYMENT, REGIME_NEAR_ZERO, REGIME_NORMAL,
    REGIME_TIGHTENING, Settings,
)
from sectorscope.functions.joins import broadcast_if_small
from sectorscope.operators.staging import STAGED_BARS_SQL, STAGED_CONSTITUENTS_SQL, STAGED_MACRO_SQL

FACT_COLUMNS = (
    "performance_id", "ticker", "price_date", "open_price", "high_price", "low_price",
    "close_price", "volume", "daily_pnl", "daily_return_pct", "daily_range", "ticker_id",
    "sector", "company_name", "date_id", "year", "month", "quarter", "is_weekday",
    "regime_id", "economic_regime",
)


def dim_tickers(staged_constituents: DataFrame) -> DataFrame:
    """One row per staged constituent row with an MD5 key of the ticker (no dedup)."""
    return staged_constituents.selectExpr(
        f"md5(coalesce(ticker, '{SURROGATE_KEY_NULL}')) AS ticker_id",
        "ticker", "company_name", "sector", "sub_industry", "date_added",
    )


def dim_dates(spark: SparkSession, settings: Settings = DEFAULT) -> DataFrame:
    """Calendar spine from ``calendar_start`` up to, not including, ``calendar_end``.

    Generated with ``spark.range`` so the rows are produced in parallel.
    """
    days = (settings.calendar_end - settings.calendar_start).days
    start = settings.calendar_start.isoformat()
    return (
        spark.range(max(days, 0))
        .selectExpr(f"date_add(DATE'{start}', CAST(id AS INT)) AS full_date")
        .selectExpr(
            f"md5(coalesce(CAST(full_date AS STRING), '{SURROGATE_KEY_NULL}')) AS date_id",
            "full_date",
            "CAST(year(full_date) AS BIGINT) AS year",
            "CAST(month(full_date) AS BIGINT) AS month",
            "CAST(quarter(full_date) AS BIGINT) AS quarter",
            "CAST(dayofweek(full_date) AS BIGINT) AS day_of_week",
            "date_format(full_date, 'MMMM') AS month_name",
            "dayofweek(full_date) NOT IN (1, 7) AS is_weekday",
            "trunc(full_date, 'month') AS month_start",
            "trunc(full_date, 'quarter') AS quarter_start",
        )
    )


def macro_monthly_panel(staged_macro: DataFrame, *versions: str) -> DataFrame:
    """One row per month holding any staged observation, with the largest value per series.

    Columns named in ``versions`` tell apart panels that are built at once.

    Months with only other series (GDP, unknown ids) appear with NULL measures, as they
    take a position in the year-over-year lag. One aggregate, one shuffle.
    """
    def largest(series: str, name: str):
        return F.expr(f"max(CASE WHEN series_id = '{series}' THEN indicator_value END)").alias(name)

    month = F.expr("trunc(indicator_date, 'month')").alias("month")
    return staged_macro.groupBy(*versions, month).agg(
        largest("FEDFUNDS", "fed_funds_rate"),
        largest("CPIAUCSL", "cpi"),
        largest("UNRATE", "unemployment_rate"),
    )


def _with_cpi_lag(panel: DataFrame, settings: Settings, *versions: str) -> DataFrame:
    lag = settings.cpi_lag_rows
    each = f"PARTITION BY {', '.join(versions)} " if versions else ""
    return panel.selectExpr(
        "*", f"lag(cpi, {lag}) OVER ({each}ORDER BY month) AS cpi_year_ago").selectExpr(
        "*", "try_divide(cpi - cpi_year_ago, cpi_year_ago) * 100 AS cpi_yoy_pct")


def cpi_year_over_year(panel: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """CPI against the panel row ``cpi_lag_rows`` rows earlier (rows, not months).

    The window has no partition key; the panel holds one row per calendar month, so
    the single sorted partition stays a few hundred rows at any data volume.
    """
    return _with_cpi_lag(panel, settings).select("month", "cpi", "cpi_year_ago", "cpi_yoy_pct")


def regime_label_sql(inflation: str, rate: str, unemployment: str,
                     settings: Settings = DEFAULT) -> str:
    """The regime rules as one SQL CASE (first match wins; NULL comparisons are false)."""
    high = f"{inflation} > {settings.inflation_high}D"
    return (
        f"CASE WHEN {high} AND {rate} > {settings.tight_rate}D THEN '{REGIME_TIGHTENING}' "
        f"WHEN {high} AND {rate} <= {settings.tight_rate}D THEN '{REGIME_ACCOMMODATIVE}' "
        f"WHEN {rate} < {settings.near_zero_rate}D THEN '{REGIME_NEAR_ZERO}' "
        f"WHEN {unemployment} > {settings.unemployment_high}D THEN '{REGIME_HIGH_UNEMPLOYMENT}' "
        f"ELSE '{REGIME_NORMAL}' END"
    )


def dim_economic_regime_from_panel(panel: DataFrame, settings: Settings = DEFAULT,
                                   *versions: str) -> DataFrame:
    """Classify each month of a monthly panel (one window over the panel's months)."""
    label = regime_label_sql("cpi_yoy_pct", "fed_funds_rate", "unemployment_rate", settings)
    return _with_cpi_lag(panel, settings, *versions).selectExpr(
        *versions,
        f"md5(coalesce(CAST(month AS STRING), '{SURROGATE_KEY_NULL}')) AS regime_id",
        "month", "fed_funds_rate", "cpi_yoy_pct AS inflation_rate_yoy", "unemployment_rate",
        f"{label} AS economic_regime",
    )


def dim_economic_regime(staged_macro: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each panel month classified into one of the five regimes (one aggregate, one window)."""
    return dim_economic_regime_from_panel(macro_monthly_panel(staged_macro), settings)


PRICE_METRIC_EXPRS = (
    "round(close_price - open_price, 4) AS daily_pnl",
    "round(try_divide(close_price - open_price, open_price) * 100, 4) AS daily_return_pct",
    "round(high_price - low_price, 4) AS daily_range",
)


def price_metric_columns():
    """Open-to-close P&L, return in percent (NULL for a zero open) and intraday range,
    each rounded to 4 places, halves away from zero."""
    return [F.expr(e) for e in PRICE_METRIC_EXPRS]


def daily_price_metrics(staged_bars: DataFrame) -> DataFrame:
    """Per staged bar: profit, return and range, each rounded to 4 places."""
    return staged_bars.select("ticker", "price_date", *price_metric_columns())


def fct_stock_performance(staged_bars: DataFrame, tickers: DataFrame, dates: DataFrame,
                          regimes: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every staged bar with its metrics and its ticker, calendar and regime attributes.

    The three dimensions are bounded by construction (a constituent snapshot, a calendar,
    a monthly series), so each is broadcast after a size check and the bars are
    never shuffled: the join runs map-side on the bar partitions, which also keeps a
    hot ticker from landing in one task. Left joins keep every bar; a ticker listed
    twice in the dimension doubles its bars. Bars that carry their load time keep it.
    """
    load_time = [c for c in staged_bars.columns if c == "ingested_at"]
    limit = settings.broadcast_max_bytes
    t = broadcast_if_small(tickers.select("ticker", "ticker_id", "sector", "company_name"), limit)
    d = broadcast_if_small(
        dates.selectExpr("full_date AS _full_date", "date_id", "year", "month", "quarter",
                         "is_weekday"), limit)
    r = broadcast_if_small(
        regimes.selectExpr("month AS _regime_month", "regime_id", "economic_regime"), limit)
    return (
        staged_bars
        .join(t, "ticker", "left")
        .join(d, F.expr("price_date = _full_date"), "left")
        .join(r, F.expr("trunc(price_date, 'month') = _regime_month"), "left")
        .selectExpr(
            f"md5(concat_ws('-', coalesce(ticker, '{SURROGATE_KEY_NULL}'), "
            f"coalesce(CAST(price_date AS STRING), '{SURROGATE_KEY_NULL}'))) AS performance_id",
            "ticker", "price_date", "open_price", "high_price", "low_price", "close_price",
            "volume", *PRICE_METRIC_EXPRS, "ticker_id", "sector", "company_name",
            "date_id", "year", "month", "quarter", "is_weekday", "regime_id", "economic_regime",
            *load_time,
        )
    )


# DuckDB statements building the same models, used to check the Spark results.
WAREHOUSE_CTES_SQL = f"""
stg_stock_prices AS ({STAGED_BARS_SQL}),
stg_constituents AS ({STAGED_CONSTITUENTS_SQL}),
stg_macro_indicators AS ({STAGED_MACRO_SQL}),
dim_tickers AS (
  SELECT md5(ticker) AS ticker_id, ticker, company_name, sector, sub_industry, date_added
  FROM stg_constituents),
dim_dates AS (
  SELECT md5(strftime(d, '%Y-%m-%d')) AS date_id, d AS full_date,
         CAST(year(d) AS BIGINT) AS year, CAST(month(d) AS BIGINT) AS month,
         CAST(quarter(d) AS BIGINT) AS quarter, CAST(dayofweek(d) + 1 AS BIGINT) AS day_of_week,
         dayofweek(d) NOT IN (0, 6) AS is_weekday
  FROM (SELECT CAST(range AS DATE) AS d
        FROM range(TIMESTAMP '2010-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY))),
macro_panel AS (
  SELECT CAST(date_trunc('month', indicator_date) AS DATE) AS month,
         max(CASE WHEN series_id = 'FEDFUNDS' THEN indicator_value END) AS fed_funds_rate,
         max(CASE WHEN series_id = 'CPIAUCSL' THEN indicator_value END) AS cpi,
         max(CASE WHEN series_id = 'UNRATE' THEN indicator_value END) AS unemployment_rate
  FROM stg_macro_indicators GROUP BY 1),
cpi_yoy AS (
  SELECT month, cpi, lag(cpi, 12) OVER (ORDER BY month) AS cpi_year_ago FROM macro_panel),
cpi_yoy_pct AS (
  SELECT month, cpi, cpi_year_ago,
         CASE WHEN cpi_year_ago = 0 THEN NULL ELSE (cpi - cpi_year_ago) / cpi_year_ago * 100 END
           AS cpi_yoy_pct
  FROM cpi_yoy),
dim_economic_regime AS (
  SELECT md5(strftime(y.month, '%Y-%m-%d')) AS regime_id, y.month, p.fed_funds_rate,
         y.cpi_yoy_pct AS inflation_rate_yoy, p.unemployment_rate,
         CASE WHEN y.cpi_yoy_pct > 4 AND p.fed_funds_rate > 3 THEN 'High Inflation / Tightening'
              WHEN y.cpi_yoy_pct > 4 AND p.fed_funds_rate <= 3 THEN 'High Inflation / Accommodative'
              WHEN p.fed_funds_rate < 1 THEN 'Near-Zero Rates'
              WHEN p.unemployment_rate > 7 THEN 'High Unemployment'
              ELSE 'Normal' END AS economic_regime
  FROM cpi_yoy_pct y JOIN macro_panel p USING (month)),
fct_stock_performance AS (
  SELECT md5(s.ticker || '-' || strftime(s.price_date, '%Y-%m-%d')) AS performance_id,
         s.ticker, s.price_date, s.open_price, s.high_price, s.low_price, s.close_price, s.volume,
         round(s.close_price - s.open_price, 4) AS daily_pnl,
         round(CASE WHEN s.open_price = 0 THEN NULL
                    ELSE (s.close_price - s.open_price) / s.open_price * 100 END, 4)
           AS daily_return_pct,
         round(s.high_price - s.low_price, 4) AS daily_range,
         t.ticker_id, t.sector, t.company_name, d.date_id, d.year, d.month, d.quarter,
         d.is_weekday, r.regime_id, r.economic_regime
  FROM stg_stock_prices s
  LEFT JOIN dim_tickers t ON s.ticker = t.ticker
  LEFT JOIN dim_dates d ON s.price_date = d.full_date
  LEFT JOIN dim_economic_regime r ON CAST(date_trunc('month', s.price_date) AS DATE) = r.month)
"""


def with_warehouse(body: str) -> str:
    """A DuckDB statement whose CTEs define every warehouse model before ``body``."""
    return f"WITH {WAREHOUSE_CTES_SQL.strip()}\n{body.strip()}\n"


DIM_TICKERS_SQL = with_warehouse("SELECT * FROM dim_tickers")
MACRO_MONTHLY_PANEL_SQL = with_warehouse("SELECT * FROM macro_panel")
CPI_YEAR_OVER_YEAR_SQL = with_warehouse("SELECT * FROM cpi_yoy_pct")
DIM_ECONOMIC_REGIME_SQL = with_warehouse("SELECT * FROM dim_economic_regime")
DAILY_PRICE_METRICS_SQL = with_warehouse("""
SELECT ticker, price_date, round(close_price - open_price, 4) AS daily_pnl,
       round(CASE WHEN open_price = 0 THEN NULL
                  ELSE (close_price - open_price) / open_price * 100 END, 4) AS daily_return_pct,
       round(high_price - low_price, 4) AS daily_range
FROM stg_stock_prices""")
FCT_STOCK_PERFORMANCE_SQL = with_warehouse("SELECT * FROM fct_stock_performance")

DIM_DATES_SQL = """
SELECT md5(strftime(d, '%Y-%m-%d')) AS date_id, d AS full_date,
       CAST(year(d) AS BIGINT) AS year, CAST(month(d) AS BIGINT) AS month,
       CAST(quarter(d) AS BIGINT) AS quarter, CAST(dayofweek(d) + 1 AS BIGINT) AS day_of_week,
       strftime(d, '%B') AS month_name, dayofweek(d) NOT IN (0, 6) AS is_weekday,
       CAST(date_trunc('month', d) AS DATE) AS month_start,
       CAST(date_trunc('quarter', d) AS DATE) AS quarter_start
FROM (SELECT CAST(range AS DATE) AS d
      FROM range(TIMESTAMP '2010-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY))
"""
