"""Staging, dimensions, the fact and the reports against DuckDB statements of the same logic."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sectorscope.operators import marts, regimes, reports, staging
from sectorscope.plans import catalog
from tests.conftest import assert_matches_sql, rows_of

MODEL_CASES = [
    ("build_dim_tickers", marts.DIM_TICKERS_SQL),
    ("build_dim_dates", marts.DIM_DATES_SQL),
    ("macro_monthly_panel", marts.MACRO_MONTHLY_PANEL_SQL),
    ("cpi_year_over_year", marts.CPI_YEAR_OVER_YEAR_SQL),
    ("build_dim_economic_regime", marts.DIM_ECONOMIC_REGIME_SQL),
    ("daily_price_metrics", marts.DAILY_PRICE_METRICS_SQL),
    ("build_fct_stock_performance", marts.FCT_STOCK_PERFORMANCE_SQL),
    ("sector_return_by_year", reports.SECTOR_RETURN_BY_YEAR_SQL),
    ("sector_return_by_quarter", reports.SECTOR_RETURN_BY_QUARTER_SQL),
    ("sector_return_by_month", reports.SECTOR_RETURN_BY_MONTH_SQL),
    ("sector_return_by_regime", reports.SECTOR_RETURN_BY_REGIME_SQL),
    ("sector_return_rollup", reports.SECTOR_RETURN_ROLLUP_SQL),
    ("ticker_return_by_regime", reports.TICKER_RETURN_BY_REGIME_SQL),
    ("top_tickers_by_regime_return", reports.TOP_TICKERS_BY_REGIME_RETURN_SQL),
    ("regime_return_spread", reports.REGIME_RETURN_SPREAD_SQL),
    ("busiest_tickers_by_volume", reports.BUSIEST_TICKERS_BY_VOLUME_SQL),
    ("report_exclusions", reports.REPORT_EXCLUSIONS_SQL),
    ("sector_risk_by_regime", reports.SECTOR_RISK_BY_REGIME_SQL),
    ("sector_returns_after_regime_change", regimes.SECTOR_RETURNS_AFTER_REGIME_CHANGE_SQL),
]


@pytest.mark.parametrize("name,sql", MODEL_CASES, ids=[c[0] for c in MODEL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(getattr(catalog, name)(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sector_drawdowns_match_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    # Log-sums and exponentials may differ in the last bits between the two engines.
    assert_matches_sql(catalog.sector_drawdowns_by_regime(spark, data_dir),
                       regimes.SECTOR_DRAWDOWNS_BY_REGIME_SQL, data_dir, tol=1e-6)


def test_drawdown_of_a_known_path(spark):
    rows = [("2020-01-06", 10.0), ("2020-01-07", -50.0), ("2020-01-08", 20.0)]
    fact = spark.createDataFrame(
        [(d, r) for d, r in rows], "price_date string, daily_return_pct double"
    ).selectExpr("CAST(price_date AS DATE) AS price_date", "daily_return_pct",
                 "true AS is_weekday", "'Energy' AS sector")
    dim = spark.createDataFrame([("2020-01-01", "Normal")], "month string, economic_regime string"
                                ).selectExpr("CAST(month AS DATE) AS month", "economic_regime")
    row = regimes.sector_drawdowns_by_regime(fact, dim).first()
    assert row["trading_days"] == 3 and row["max_drawdown_pct"] == 50.0


@pytest.mark.parametrize("name,sql,drop", [
    ("stage_stock_prices", staging.STAGED_BARS_SQL, ("dbt_updated_at",)),
    ("stage_constituents", staging.STAGED_CONSTITUENTS_SQL, ("dbt_updated_at",)),
    ("stage_macro_indicators", staging.STAGED_MACRO_SQL, ("dbt_updated_at",)),
])
def test_staging_matches_sql(spark, odd, name, sql, drop):
    # The DuckDB statements carry the load time where the models carry the build clock.
    sql = f"SELECT * EXCLUDE (ingested_at) FROM ({sql})" if "ingested_at" in sql else sql
    assert_matches_sql(getattr(catalog, name)(spark, odd), sql, odd, drop=drop)


def test_staging_uses_one_build_clock(spark, sf0001):
    from sectorscope.plans.models import Warehouse
    clock = dt.datetime(2027, 1, 9, 12, 0, tzinfo=dt.timezone.utc)
    wh = Warehouse(spark, sf0001, clock=clock)
    stamps = {r[0] for r in wh.stg_stock_prices.select("dbt_updated_at").distinct().collect()}
    assert stamps == {dt.datetime(2027, 1, 9, 12, 0)}


def _bars(spark, rows):
    schema = ("ticker string, date date, open double, high double, low double, close double, "
              "volume bigint, ingested_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_staging_filters_and_rounding(spark):
    t = dt.datetime(2026, 1, 2)
    nan = float("nan")
    bars = _bars(spark, [
        ("aapl", dt.date(2024, 1, 2), 185.0, 187.0, 184.0, 186.0, 50_000_000, t),
        (" abc", dt.date(2024, 1, 2), nan, None, 1.0, 0.00004, 1, t),   # tiny close kept as 0.0
        ("XYZ", dt.date(2024, 1, 2), 1.0, 1.0, 1.0, None, 1, t),
        ("XYZ", dt.date(2024, 1, 2), 1.0, 1.0, 1.0, nan, 1, t),
        ("XYZ", dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 0.0, 1, t),
        ("XYZ", dt.date(2024, 1, 2), 1.0, 1.0, 1.0, -3.0, 1, t),
        ("XYZ", dt.date(2009, 12, 31), 1.0, 1.0, 1.0, 2.0, 1, t),
        ("XYZ", dt.date(2010, 1, 1), 1.00005, 1.0, 1.0, 2.0, 1, t),
    ])
    staged = staging.stage_stock_prices(bars)
    got = sorted(rows_of(staged.drop("dbt_updated_at")), key=str)
    assert got == sorted([
        ("AAPL", dt.date(2024, 1, 2), 185.0, 187.0, 184.0, 186.0, 50_000_000),
        (" ABC", dt.date(2024, 1, 2), None, None, 1.0, 0.0, 1),
        ("XYZ", dt.date(2010, 1, 1), 1.0001, 1.0, 1.0, 2.0, 1),
    ], key=str)
    metrics = rows_of(marts.daily_price_metrics(staged).where("ticker = 'AAPL'"))
    assert metrics == [("AAPL", dt.date(2024, 1, 2), 1.0, 0.5405, 3.0)]


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("AAPL", dt.date(2024, 1, 2))], "ticker string, d date")
    from sectorscope.functions.columns import hash_key
    row = df.select(hash_key("ticker"), hash_key("ticker", "d")).first()
    assert row[0] == "8b10e4ae9eeb5684921a9ab27e4d87aa"
    assert row[1] == "5be4e3ee7160bf98186ea8af4608581e"


@pytest.mark.parametrize("inflation,rate,unemployment,label", [
    (5, 3.5, 4, "High Inflation / Tightening"),
    (5, 3.0, 4, "High Inflation / Accommodative"),
    (5, 0.1, 8, "High Inflation / Accommodative"),
    (4.0, 5, 4, "Normal"),
    (2, 0.5, 9, "Near-Zero Rates"),
    (2, 1.0, 7.0, "Normal"),
    (2, 2, 7.1, "High Unemployment"),
    (None, 0.1, 9.8, "Near-Zero Rates"),
    (5, None, 8, "High Unemployment"),
    (None, None, None, "Normal"),
])
def test_regime_rules(spark, inflation, rate, unemployment, label):
    def num(v):
        return None if v is None else float(v)

    df = spark.createDataFrame([(num(inflation), num(rate), num(unemployment))],
                               "i double, r double, u double")
    got = df.select(F.expr(marts.regime_label_sql("i", "r", "u"))).first()[0]
    assert got == label


def test_cpi_lag_counts_rows_not_months(spark):
    months = [dt.date(2020 + (m // 12), m % 12 + 1, 1) for m in range(14)]
    months.pop(5)  # one missing month stretches the comparison to 13 months
    panel = spark.createDataFrame([(m, 100.0 + i) for i, m in enumerate(months)],
                                  "month date, cpi double")
    rows = marts.cpi_year_over_year(panel).orderBy("month").collect()
    assert rows[11]["cpi_year_ago"] is None
    assert rows[12]["cpi_year_ago"] == 100.0
    assert rows[12]["month"] == dt.date(2021, 2, 1)


def test_dim_dates_span(spark):
    dates = marts.dim_dates(spark)
    row = dates.agg(F.count("*"), F.min("full_date"), F.max("full_date")).first()
    assert tuple(row) == (6208, dt.date(2010, 1, 1), dt.date(2026, 12, 30))
    sat = dates.where("full_date = date'2024-01-06'").first()
    assert sat["is_weekday"] is False and sat["day_of_week"] == 7
    assert sat["month_name"] == "January" and sat["quarter_start"] == dt.date(2024, 1, 1)


def test_fact_plan_broadcasts_dimensions(spark, sf0001):
    from sectorscope.plans.models import Warehouse
    fact = Warehouse(spark, sf0001).fct_stock_performance
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") + plan.count("BroadcastExchange") >= 3
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reports_survive_repartitioning(spark, sf001):
    from sectorscope.plans.models import Warehouse
    fact = Warehouse(spark, sf001).fct_stock_performance
    a = rows_of(reports.sector_return_by_year(fact))
    b = rows_of(reports.sector_return_by_year(fact.repartition(3, "price_date")))
    assert a == b
