"""Predict a ticker's sector from its daily returns (nearest sector co-movement).

Stocks of one sector move together. The model is a nearest-centroid classifier over
return series: returns are taken net of each day's market-wide mean, for every trading
day the mean net return of each sector's training tickers is one centroid coordinate,
and a ticker is assigned the sector whose daily mean correlates best with its own. Everything is a join and an aggregate:
ticker-days meet one row per day holding all sector means (bounded by the calendar,
broadcast after a size check), and the correlations are partial aggregates per ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.config import DEFAULT, GICS_SECTORS, Settings
from sectorscope.functions.joins import broadcast_if_small

LEGACY_SECTOR = {"Technology": "Information Technology"}


def canonical_sector(c):
    """Sector text mapped to the eleven GICS names, NULL when it is not one of them."""
    mapped = c
    for old, new in LEGACY_SECTOR.items():
        mapped = F.when(c == old, F.lit(new)).otherwise(mapped)
    return F.when(mapped.isin(*GICS_SECTORS), mapped)


def is_holdout(ticker):
    """Tickers whose MD5 hex ends in 0, 1 or 2 are held out from training."""
    return F.substring(F.md5(ticker), -1, 1).isin("0", "1", "2")


def ticker_labels(fact: DataFrame, min_days: int = 60) -> DataFrame:
    """Tickers with at least ``min_days`` weekday rows, their label (if exactly one valid
    sector) and whether they are held out."""
    weekday = fact.where(F.col("is_weekday"))
    per_ticker = weekday.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("weekday_rows"),
        F.collect_set(canonical_sector(F.col("sector"))).alias("valid_sectors"))
    label = F.when(F.size("valid_sectors") == 1, F.col("valid_sectors")[0])
    return (per_ticker.where(F.col("weekday_rows") >= min_days)
            .select("ticker", "weekday_rows", label.alias("label"),
                    is_holdout(F.col("ticker")).alias("holdout")))


def sector_classifier_from_returns(fact: DataFrame, min_days: int = 60,
                                   settings: Settings = DEFAULT) -> DataFrame:
    """One row per ticker with enough weekday rows: predicted sector and whether labelled.

    Held-out tickers' labels never reach the centroids.
    """
    labels = ticker_labels(fact, min_days)
    daily = (fact.where(F.col("is_weekday") & F.col("daily_return_pct").isNotNull())
             .groupBy("ticker", "price_date").agg(F.avg("daily_return_pct").alias("ret")))
    daily = daily.join(labels.select("ticker", "label", "holdout"), "ticker")
    # Subtract each day's mean return over all tickers, so the common market move does
    # not make every sector look alike; what remains is the sector-specific part.
    market = broadcast_if_small(daily.groupBy("price_date").agg(F.avg("ret").alias("mkt")),
                                settings.broadcast_max_bytes)
    daily = daily.join(market, "price_date").withColumn("ret", F.col("ret") - F.col("mkt"))
    train = daily.where(F.col("label").isNotNull() & ~F.col("holdout"))
    centroids = (train.groupBy("price_date")
                 .agg(*[F.avg(F.when(F.col("label") == s, F.col("ret"))).alias(f"c{i}")
                        for i, s in enumerate(GICS_SECTORS)]))
    centroids = broadcast_if_small(centroids, settings.broadcast_max_bytes)
    scores = (daily.join(centroids, "price_date")
              .groupBy("ticker")
              .agg(*[F.corr("ret", f"c{i}").alias(f"r{i}") for i in range(len(GICS_SECTORS))]))
    rs = [F.coalesce(F.col(f"r{i}"), F.lit(-2.0)) for i in range(len(GICS_SECTORS))]
    best = F.greatest(*rs)
    predicted = None
    for i, sector in enumerate(GICS_SECTORS):
        predicted = (F.when(rs[i] == best, F.lit(sector)) if predicted is None
                     else predicted.when(rs[i] == best, F.lit(sector)))
    return (labels.join(scores, "ticker", "left")
            .select("ticker", F.coalesce(predicted, F.lit(GICS_SECTORS[0])).alias("predicted_sector"),
                    F.col("label").isNotNull().alias("labelled")))
