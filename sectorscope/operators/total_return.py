"""Daily total-return index per sector, from close-to-close moves.

Vendors adjust a ticker's whole price history with each load, so closes of different loads can't be
divided by each other: every move is taken within one load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.config import ACCEPTED_SECTORS, DEFAULT, Settings
from sectorscope.functions.joins import broadcast_if_small
from sectorscope.operators.marts import with_warehouse
from sectorscope.operators.staging import STAGED_BARS_SQL


def close_to_close_returns(kept: DataFrame) -> DataFrame:
    """Return of each ticker on each weekday since its preceding one: ticker, price_date, change.

    Both closes come from the latest load that holds both days; without one there is no return. Each close
    is sent to its own day and to the next, so nothing is keyed by ticker alone but the list of its days.
    """
    closes = (kept.where("weekday(price_date) < 5 AND close_price > 0")
              .groupBy("ticker", "price_date", "ingested_at").agg(F.max("close_price").alias("close")))
    days = (closes.select("ticker", "price_date").distinct()
            .withColumn("next_date", F.lead("price_date").over(Window.partitionBy("ticker").orderBy("price_date"))))
    return (closes.join(days, ["ticker", "price_date"])
            .selectExpr("ticker", "ingested_at",
                        "stack(2, price_date, close, NULL, next_date, NULL, close) AS (day, close, before)")
            .where("day IS NOT NULL").groupBy("ticker", "day", "ingested_at")
            .agg(F.max("close").alias("close"), F.max("before").alias("before"))
            .where("close IS NOT NULL AND before IS NOT NULL")
            .groupBy("ticker", F.col("day").alias("price_date"))
            .agg(F.expr("max_by(close / before - 1, ingested_at) AS change")))


def sector_total_return_index(kept: DataFrame, tickers: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per sector and day, the mean return of its tickers and the index (100 before the first day).

    A ticker listed repeatedly counts once for each of its sectors.
    """
    members = tickers.where(F.col("sector").isin(*ACCEPTED_SECTORS)).select("ticker", "sector").distinct()
    so_far = Window.partitionBy("sector").orderBy("price_date")  # one row per day
    return (close_to_close_returns(kept).join(broadcast_if_small(members, settings.broadcast_max_bytes), "ticker")
            .groupBy("sector", "price_date")
            .agg(F.count("*").alias("tickers"), (F.avg("change") * 100).alias("return_pct"))
            .withColumn("index_level", F.product(1 + F.col("return_pct") / 100).over(so_far) * 100))


# DuckDB statement for the same result, used to check the Spark result.
SECTOR_TOTAL_RETURN_INDEX_SQL = with_warehouse(f"""
, closes AS (
  SELECT ticker, price_date, ingested_at, max(close_price) AS c FROM ({STAGED_BARS_SQL}) b
  WHERE isodow(price_date) < 6 AND close_price > 0 GROUP BY ALL),
days AS (
  SELECT ticker, price_date, lag(price_date) OVER (PARTITION BY ticker ORDER BY price_date) AS before
  FROM (SELECT DISTINCT ticker, price_date FROM closes)),
moves AS (
  SELECT d.ticker, d.price_date, arg_max(n.c / p.c - 1, n.ingested_at) AS change
  FROM days d JOIN closes n ON n.ticker = d.ticker AND n.price_date = d.price_date
  JOIN closes p ON p.ticker = d.ticker AND p.price_date = d.before AND p.ingested_at = n.ingested_at
  GROUP BY ALL),
sectors AS (
  SELECT sector, price_date, count(*) AS tickers, avg(change) * 100 AS return_pct
  FROM moves JOIN (SELECT DISTINCT ticker, sector FROM dim_tickers) USING (ticker)
  WHERE sector IN ({", ".join(f"'{sector}'" for sector in ACCEPTED_SECTORS)}) GROUP BY ALL)
SELECT *, 100 * product(1 + return_pct / 100) OVER (PARTITION BY sector ORDER BY price_date) AS index_level
FROM sectors""")
