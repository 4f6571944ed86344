"""Sector and regime return reports over the performance fact.

Each report filters the fact, aggregates with a partial (map-side) aggregate before the
shuffle, and sorts only the small result. Grouping keys are low-cardinality (year,
sector, regime), so a hot ticker or sector adds rows to a partial aggregate, never to
a single reducer's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.config import DEFAULT, Settings
from sectorscope.functions.columns import annualized_mean_return
from sectorscope.operators.marts import with_warehouse


def year_report_rows(fact: DataFrame) -> DataFrame:
    """Fact rows the yearly sector report uses: weekdays in the calendar, with a sector."""
    return fact.where("is_weekday AND sector IS NOT NULL")


def regime_report_rows(fact: DataFrame) -> DataFrame:
    """Fact rows the regime report uses: weekdays in the calendar, with a regime."""
    return fact.where("is_weekday AND economic_regime IS NOT NULL")


def _annualized(settings: Settings):
    return annualized_mean_return("daily_return_pct", settings.trading_days_per_year)


def sector_return_by_year(fact: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Annualised mean open-to-close return per (year, sector), ordered by year and sector."""
    return (
        year_report_rows(fact).groupBy("year", "sector")
        .agg(_annualized(settings).alias("annualized_return"))
        .orderBy("year", "sector")
    )


def sector_return_by_quarter(fact: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Annualised return and trading days per (year, quarter, sector)."""
    return (
        year_report_rows(fact).groupBy("year", "quarter", "sector")
        .agg(_annualized(settings).alias("annualized_return"),
             F.expr("count(1)").alias("trading_days"))
        .orderBy("year", "quarter", "sector")
    )


def sector_return_by_month(fact: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Annualised return and trading days per (year, month number, sector)."""
    return (
        year_report_rows(fact).groupBy("year", "month", "sector")
        .agg(_annualized(settings).alias("annualized_return"),
             F.expr("count(1)").alias("trading_days"))
        .orderBy("year", "month", "sector")
    )


def sector_return_by_regime(fact: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Annualised return and trading days per (regime, sector); a NULL sector is a group.

    ``trading_days`` counts every row of the group, including rows with a NULL return.
    Ordered by regime, then return descending, ties by sector.
    """
    return (
        regime_report_rows(fact).groupBy("economic_regime", "sector")
        .agg(_annualized(settings).alias("annualized_return"),
             F.expr("count(1)").alias("trading_days"))
        .orderBy("economic_regime", F.desc("annualized_return"), "sector")
    )


def sector_return_rollup(fact: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Year-sector returns with per-year subtotals and a grand total.

    The rows are summed per (year, sector) first, in exact units of 1e-4 as in
    ``annualized_mean_return``, and only these sums are rolled up, so the subtotals are means
    over all their rows, not means of means.
    """
    level = F.expr("CASE grouping_id() WHEN 0 THEN 'year_sector' WHEN 1 THEN 'year' "
                   "ELSE 'all' END")
    sums = year_report_rows(fact).groupBy("year", "sector").agg(
        F.expr("sum(CAST(round(daily_return_pct * 10000) AS BIGINT)) AS units"),
        F.expr("count(daily_return_pct) AS returns"), F.expr("count(1) AS days"))
    mean = "try_divide(CAST(sum(units) AS DOUBLE), CAST(sum(returns) AS DOUBLE)) / 10000.0D"
    return (
        sums.rollup("year", "sector")
        .agg(F.expr(f"round({mean} * {float(settings.trading_days_per_year)}D, 2)")
             .alias("annualized_return"),
             F.sum("days").alias("trading_days"), level.alias("level"))
        .select("level", "year", "sector", "annualized_return", "trading_days")
        .orderBy(F.col("year").asc_nulls_last(), F.col("sector").asc_nulls_last())
    )


def ticker_return_by_regime(fact: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Annualised return and trading days per (ticker, regime), with the ticker's sector.

    A ticker listed twice with two sectors reports the smallest non-NULL one.
    """
    return (
        regime_report_rows(fact).groupBy("ticker", "economic_regime")
        .agg(F.min("sector").alias("sector"),
             _annualized(settings).alias("annualized_return"),
             F.expr("count(1)").alias("trading_days"))
        .select("ticker", "economic_regime", "sector", "annualized_return", "trading_days")
    )


def top_tickers_by_regime_return(ticker_returns: DataFrame, k: int = 5,
                                 min_days: int = 20) -> DataFrame:
    """Per regime, the ``k`` tickers with the highest annualised return (ties by ticker).

    The window sorts per-(ticker, regime) aggregates, one row per ticker and regime, so
    its input is bounded by the ticker count, not by the bars.
    """
    ranked = Window.partitionBy("economic_regime").orderBy(
        F.desc("annualized_return"), F.asc("ticker"))
    return (
        ticker_returns
        .where((F.col("trading_days") >= min_days) & F.col("annualized_return").isNotNull())
        .withColumn("rank", F.row_number().over(ranked).cast("long"))
        .where(F.col("rank") <= k)
        .select("economic_regime", "rank", "ticker", "sector", "annualized_return",
                "trading_days")
        .orderBy("economic_regime", "rank")
    )


def regime_return_spread(regime_returns: DataFrame) -> DataFrame:
    """Per regime, the best and worst sector by annualised return and the gap.

    ``max_by``/``min_by`` on a (return, sector) ordering keep this a single aggregate;
    ties go to the smallest sector text.
    """
    rows = regime_returns.where(
        F.col("sector").isNotNull() & F.col("annualized_return").isNotNull())
    return (
        rows.groupBy("economic_regime")
        .agg(
            F.min_by("sector", F.struct(-F.col("annualized_return"), F.col("sector")))
            .alias("best_sector"),
            F.max("annualized_return").alias("best_return"),
            F.min_by("sector", F.struct(F.col("annualized_return"), F.col("sector")))
            .alias("worst_sector"),
            F.min("annualized_return").alias("worst_return"),
        )
        .withColumn("spread", F.col("best_return") - F.col("worst_return"))
        .orderBy("economic_regime")
    )


def busiest_tickers_by_volume(staged_bars: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tickers with the largest total volume (ties by ticker), ranked 1..k.

    The per-ticker totals go through ``TakeOrderedAndProject`` (a per-partition top-k
    merged on one task), so only ``k`` rows per partition travel.
    """
    totals = staged_bars.groupBy("ticker").agg(
        F.coalesce(F.sum("volume"), F.lit(0)).cast("long").alias("total_volume"),
        F.count(F.lit(1)).alias("bars"))
    top = totals.orderBy(F.desc("total_volume"), F.asc("ticker")).limit(k)
    ranked = Window.orderBy(F.desc("total_volume"), F.asc("ticker"))
    return top.select(F.row_number().over(ranked).cast("long").alias("rank"),
                      "ticker", "total_volume", "bars").orderBy("rank")


def approx_return_quantiles_by_sector(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of daily returns per sector over the yearly report's rows.

    ``percentile_approx`` keeps a mergeable sketch per partial aggregate; with
    ``accuracy`` 10,000 the rank error is at most n / 10,000.
    """
    rows = year_report_rows(fact).where(F.col("daily_return_pct").isNotNull())
    q = F.percentile_approx("daily_return_pct", [0.25, 0.5, 0.75], accuracy)
    return (
        rows.groupBy("sector")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("sector", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                F.col("q")[2].alias("p75"))
        .orderBy("sector")
    )


def approx_distinct_tickers_by_year(staged_bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar year: exact staged bar count and a HyperLogLog++ distinct-ticker count."""
    return (
        staged_bars.groupBy(F.year("price_date").cast("long").alias("year"))
        .agg(F.count(F.lit(1)).alias("bars"),
             F.approx_count_distinct("ticker", rsd).cast("long").alias("tickers_approx"))
        .orderBy("year")
    )


def report_exclusions(fact: DataFrame) -> DataFrame:
    """Fact rows per exclusion reason next to the rows each report uses (one scan)."""
    reasons = {
        "outside_calendar": F.col("is_weekday").isNull(),
        "weekend": F.col("is_weekday") == F.lit(False),
        "no_sector": F.col("sector").isNull(),
        "no_regime": F.col("economic_regime").isNull(),
        "in_year_report": F.col("is_weekday") & F.col("sector").isNotNull(),
        "in_regime_report": F.col("is_weekday") & F.col("economic_regime").isNotNull(),
    }
    counts = fact.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(name)
                        for name, c in reasons.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in reasons)
    return counts.selectExpr(f"stack({len(reasons)}, {stack}) as (reason, rows)")


YEAR_ROWS_SQL = "fct_stock_performance WHERE is_weekday AND sector IS NOT NULL"
REGIME_ROWS_SQL = "fct_stock_performance WHERE is_weekday AND economic_regime IS NOT NULL"
ANNUALIZED_SQL = (
    "round(CAST(sum(CAST(round(daily_return_pct * 10000) AS BIGINT)) AS DOUBLE)"
    " / CAST(nullif(count(daily_return_pct), 0) AS DOUBLE) / 10000.0::DOUBLE * 252.0::DOUBLE, 2)"
    " + 0.0")

# DuckDB statements for the same reports, used to check the Spark results.
SECTOR_RETURN_BY_YEAR_SQL = with_warehouse(f"""
SELECT year, sector, {ANNUALIZED_SQL} AS annualized_return
FROM {YEAR_ROWS_SQL} GROUP BY year, sector ORDER BY year, sector""")

SECTOR_RETURN_BY_QUARTER_SQL = with_warehouse(f"""
SELECT year, quarter, sector, {ANNUALIZED_SQL} AS annualized_return, count(*) AS trading_days
FROM {YEAR_ROWS_SQL} GROUP BY year, quarter, sector ORDER BY year, quarter, sector""")

SECTOR_RETURN_BY_MONTH_SQL = with_warehouse(f"""
SELECT year, month, sector, {ANNUALIZED_SQL} AS annualized_return, count(*) AS trading_days
FROM {YEAR_ROWS_SQL} GROUP BY year, month, sector ORDER BY year, month, sector""")

SECTOR_RETURN_BY_REGIME_SQL = with_warehouse(f"""
SELECT economic_regime, sector, {ANNUALIZED_SQL} AS annualized_return, count(*) AS trading_days
FROM {REGIME_ROWS_SQL} GROUP BY economic_regime, sector
ORDER BY economic_regime, annualized_return DESC, sector""")

SECTOR_RETURN_ROLLUP_SQL = with_warehouse(f"""
SELECT CASE grouping(year, sector) WHEN 0 THEN 'year_sector' WHEN 1 THEN 'year' ELSE 'all' END
         AS level,
       year, sector, {ANNUALIZED_SQL} AS annualized_return, count(*) AS trading_days
FROM {YEAR_ROWS_SQL} GROUP BY ROLLUP (year, sector)""")

TICKER_RETURN_BY_REGIME_SQL = with_warehouse(f"""
SELECT ticker, economic_regime, min(sector) AS sector, {ANNUALIZED_SQL} AS annualized_return,
       count(*) AS trading_days
FROM {REGIME_ROWS_SQL} GROUP BY ticker, economic_regime""")

TOP_TICKERS_BY_REGIME_RETURN_SQL = with_warehouse(f"""
, t AS (
  SELECT ticker, economic_regime, min(sector) AS sector, {ANNUALIZED_SQL} AS annualized_return,
         count(*) AS trading_days
  FROM {REGIME_ROWS_SQL} GROUP BY ticker, economic_regime)
SELECT economic_regime, rank, ticker, sector, annualized_return, trading_days FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY economic_regime
                                    ORDER BY annualized_return DESC, ticker) AS BIGINT) AS rank
  FROM t WHERE trading_days >= 20 AND annualized_return IS NOT NULL)
WHERE rank <= 5 ORDER BY economic_regime, rank""")

REGIME_RETURN_SPREAD_SQL = with_warehouse(f"""
, r AS (
  SELECT economic_regime, sector, {ANNUALIZED_SQL} AS annualized_return
  FROM {REGIME_ROWS_SQL} GROUP BY economic_regime, sector)
SELECT economic_regime,
       arg_min(sector, (-annualized_return, sector)) AS best_sector,
       max(annualized_return) AS best_return,
       arg_min(sector, (annualized_return, sector)) AS worst_sector,
       min(annualized_return) AS worst_return,
       max(annualized_return) - min(annualized_return) AS spread
FROM r WHERE sector IS NOT NULL AND annualized_return IS NOT NULL
GROUP BY economic_regime ORDER BY economic_regime""")

BUSIEST_TICKERS_BY_VOLUME_SQL = with_warehouse("""
SELECT CAST(row_number() OVER (ORDER BY total_volume DESC, ticker) AS BIGINT) AS rank,
       ticker, total_volume, bars
FROM (SELECT ticker, CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume,
             count(*) AS bars FROM stg_stock_prices GROUP BY ticker)
ORDER BY total_volume DESC, ticker LIMIT 10""")

REPORT_EXCLUSIONS_SQL = with_warehouse("""
SELECT * FROM (
  SELECT 'outside_calendar' AS reason, count(*) FILTER (WHERE is_weekday IS NULL) AS rows
    FROM fct_stock_performance
  UNION ALL SELECT 'weekend', count(*) FILTER (WHERE is_weekday = false) FROM fct_stock_performance
  UNION ALL SELECT 'no_sector', count(*) FILTER (WHERE sector IS NULL) FROM fct_stock_performance
  UNION ALL SELECT 'no_regime', count(*) FILTER (WHERE economic_regime IS NULL)
    FROM fct_stock_performance
  UNION ALL SELECT 'in_year_report', count(*) FILTER (WHERE is_weekday AND sector IS NOT NULL)
    FROM fct_stock_performance
  UNION ALL SELECT 'in_regime_report',
    count(*) FILTER (WHERE is_weekday AND economic_regime IS NOT NULL) FROM fct_stock_performance)""")


def sector_risk_by_regime(fact: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Return, risk and consistency per (regime, sector) over the regime report's rows.

    ``annualized_volatility`` is the sample standard deviation of the daily returns
    times the square root of the trading days per year; ``return_to_risk`` divides the
    annualised return by it (NULL when it is NULL or 0); ``positive_day_share`` is the
    share of non-NULL returns above zero. All are partial aggregates, one shuffle.
    """
    days = float(settings.trading_days_per_year)
    return (
        regime_report_rows(fact).groupBy("economic_regime", "sector")
        .agg(_annualized(settings).alias("annualized_return"),
             F.expr(f"stddev_samp(daily_return_pct) * sqrt({days}D)").alias("annualized_volatility"),
             F.expr("try_divide(CAST(count_if(daily_return_pct > 0) AS DOUBLE), "
                    "CAST(count(daily_return_pct) AS DOUBLE))").alias("positive_day_share"),
             F.expr("count(1)").alias("trading_days"))
        .selectExpr("economic_regime", "sector", "annualized_return", "annualized_volatility",
                    "CASE WHEN annualized_volatility > 0 THEN annualized_return / "
                    "annualized_volatility END AS return_to_risk",
                    "positive_day_share", "trading_days")
        .orderBy("economic_regime", "sector")
    )


SECTOR_RISK_BY_REGIME_SQL = with_warehouse(f"""
SELECT economic_regime, sector, annualized_return, annualized_volatility,
       CASE WHEN annualized_volatility > 0 THEN annualized_return / annualized_volatility END
         AS return_to_risk,
       positive_day_share, trading_days
FROM (SELECT economic_regime, sector, {ANNUALIZED_SQL} AS annualized_return,
             stddev_samp(daily_return_pct) * sqrt(252.0::DOUBLE) AS annualized_volatility,
             CAST(count(*) FILTER (WHERE daily_return_pct > 0) AS DOUBLE)
               / CAST(nullif(count(daily_return_pct), 0) AS DOUBLE) AS positive_day_share,
             count(*) AS trading_days
      FROM {REGIME_ROWS_SQL} GROUP BY economic_regime, sector)
ORDER BY economic_regime, sector""")
