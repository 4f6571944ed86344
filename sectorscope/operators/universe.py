"""The symbol universe (watchlists) reconciled with constituents and landed bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.config import DEFAULT, Settings
from sectorscope.functions.columns import clean_symbol, clean_symbol_sql
from sectorscope.operators.staging import bar_keep_condition


def symbol_universe(watchlists: DataFrame) -> DataFrame:
    """Distinct cleaned symbols over every watchlist element; sector labels discarded."""
    return (
        watchlists.selectExpr("explode(tickers) AS raw")
        .selectExpr(f"{clean_symbol_sql('raw')} AS ticker")
        .where("ticker IS NOT NULL").distinct()
    )


def symbol_coverage(universe: DataFrame, bars: DataFrame,
                    settings: Settings = DEFAULT) -> DataFrame:
    """Per universe symbol: landed bars and bars the ingest filters keep (0 when none).

    Bars are first reduced to one row per cleaned symbol (a partial aggregate), so the
    join only meets per-symbol totals; AQE broadcasts them when they turn out small.
    """
    per_symbol = bars.groupBy(clean_symbol("ticker").alias("ticker")).agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_if(bar_keep_condition(settings)).alias("kept_rows"))
    return (
        universe.join(per_symbol, "ticker", "left")
        .select("ticker", F.coalesce("landed_rows", F.lit(0)).cast("long").alias("landed_rows"),
                F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows"))
    )


def universe_diff(watchlists: DataFrame, constituents: DataFrame, bars: DataFrame) -> DataFrame:
    """Per symbol found anywhere: where it was found and how many landed bars it has.

    The three sources are reduced to distinct symbols (bars to per-symbol counts), tagged
    and unioned, then folded with one aggregate instead of a chain of outer joins.
    """
    universe = symbol_universe(watchlists).selectExpr(
        "ticker", "true AS u", "false AS c", "CAST(0 AS BIGINT) AS n")
    listed = (constituents.selectExpr(f"{clean_symbol_sql('ticker')} AS ticker")
              .where("ticker IS NOT NULL").distinct()
              .selectExpr("ticker", "false AS u", "true AS c", "CAST(0 AS BIGINT) AS n"))
    landed = (bars.selectExpr(f"{clean_symbol_sql('ticker')} AS ticker")
              .where("ticker IS NOT NULL")
              .groupBy("ticker").agg(F.expr("count(1)").alias("n"))
              .selectExpr("ticker", "false AS u", "false AS c", "n"))
    return (
        universe.unionByName(listed).unionByName(landed)
        .groupBy("ticker")
        .agg(F.expr("bool_or(u)").alias("in_universe"), F.expr("bool_or(c)").alias("in_constituents"),
             F.expr("CAST(sum(n) AS BIGINT)").alias("bars"))
        .selectExpr("ticker", "in_universe", "in_constituents", "bars > 0 AS has_bars", "bars")
    )


def _first_record(df: DataFrame) -> DataFrame:
    """Per cleaned ticker, the first row by company, sector, sub-industry, date (NULLs last)."""
    order = []
    for c in ("company_name", "sector", "sub_industry", "date_added"):
        order += [F.col(c).isNull(), F.col(c)]
    return (
        df.select(clean_symbol("ticker").alias("ticker"),
                  F.struct(*order, F.col("sector").alias("s"),
                           F.col("company_name").alias("n")).alias("rec"))
        .where(F.col("ticker").isNotNull())
        .groupBy("ticker").agg(F.min("rec").alias("rec"))
        .select("ticker", F.col("rec.s").alias("sector"), F.col("rec.n").alias("company_name"))
    )


def constituent_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Tickers added, removed or changed (sector or company name) between two snapshots."""
    o = _first_record(old).select("ticker", F.col("sector").alias("old_sector"),
                                  F.col("company_name").alias("old_company_name"),
                                  F.lit(True).alias("in_old"))
    n = _first_record(new).select("ticker", F.col("sector").alias("new_sector"),
                                  F.col("company_name").alias("new_company_name"),
                                  F.lit(True).alias("in_new"))
    change = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .when(~F.col("old_sector").eqNullSafe(F.col("new_sector"))
              | ~F.col("old_company_name").eqNullSafe(F.col("new_company_name")), "changed")
    )
    return (
        o.join(n, "ticker", "full")
        .select("ticker", change.alias("change"), "old_sector", "new_sector",
                "old_company_name", "new_company_name")
        .where(F.col("change").isNotNull())
    )


def _clean_sql(expr: str) -> str:
    """DuckDB form of ``clean_symbol``: trim Unicode white space, upper-case, '' -> NULL."""
    trimmed = (f"upper(regexp_replace({expr}, '^[\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]+|"
               f"[\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]+$', '', 'g'))")
    return f"nullif({trimmed}, '')"


# DuckDB statements for the same results, used to check the Spark results.
SYMBOL_UNIVERSE_SQL = f"""
SELECT DISTINCT {_clean_sql('t')} AS ticker
FROM (SELECT unnest(tickers) AS t FROM watchlists) WHERE {_clean_sql('t')} IS NOT NULL
"""

SYMBOL_COVERAGE_SQL = f"""
WITH u AS ({SYMBOL_UNIVERSE_SQL}),
b AS (SELECT {_clean_sql('ticker')} AS ticker, count(*) AS landed_rows,
             count(*) FILTER (WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0
                              AND date >= DATE '2010-01-01') AS kept_rows
      FROM stock_prices GROUP BY 1)
SELECT u.ticker, coalesce(b.landed_rows, 0) AS landed_rows, coalesce(b.kept_rows, 0) AS kept_rows
FROM u LEFT JOIN b USING (ticker)
"""

UNIVERSE_DIFF_SQL = f"""
WITH u AS ({SYMBOL_UNIVERSE_SQL}),
c AS (SELECT DISTINCT {_clean_sql('ticker')} AS ticker FROM constituents
      WHERE {_clean_sql('ticker')} IS NOT NULL),
b AS (SELECT {_clean_sql('ticker')} AS ticker, count(*) AS bars FROM stock_prices
      WHERE {_clean_sql('ticker')} IS NOT NULL GROUP BY 1),
a AS (SELECT ticker FROM u UNION SELECT ticker FROM c UNION SELECT ticker FROM b)
SELECT a.ticker, u.ticker IS NOT NULL AS in_universe, c.ticker IS NOT NULL AS in_constituents,
       b.ticker IS NOT NULL AS has_bars, coalesce(b.bars, 0) AS bars
FROM a LEFT JOIN u USING (ticker) LEFT JOIN c USING (ticker) LEFT JOIN b USING (ticker)
"""
