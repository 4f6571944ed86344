"""Tickers that continue another ticker's history under a new name.

Two tickers match if their daily returns agree on nearly all dates that they share. Comparing all pairs would
grow with the square of the tickers, so returns are hashed first: each run of a few dates gives a key
of these dates and their coarse returns. Tickers that share a history share many keys, and others
hardly ever do. Only pairs with a common key are compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.operators.marts import price_metric_columns

RUN_DATES = 5        # dates in a key
CELL = 0.2           # width of a coarse return, in percent
SHARED_DATES = 30    # least number of dates that two matching tickers share
TOLERANCE = 0.01     # largest difference that counts as agreement, in percent
AGREEING = 0.95      # least share of agreeing dates


def find_renamed_tickers(staged_bars: DataFrame) -> DataFrame:
    """Matching pairs: the ticker that ends earlier, the one that goes on, and their shared dates.

    Real matches have at least 26 runs to meet in, each with a chance of about 0.6 or more.
    """
    returns = (staged_bars.select("ticker", "price_date", price_metric_columns()[1])
               .groupBy("ticker", "price_date").agg(F.avg("daily_return_pct").alias("value"))
               .where("value IS NOT NULL"))
    usable = returns.groupBy("ticker").agg(
        F.max("price_date").alias("last"), F.count("*").alias("dates"),
        (F.min("value") < F.max("value")).alias("varied")).where(f"varied AND dates >= {SHARED_DATES}")
    returns = returns.join(usable.select("ticker"), "ticker", "left_semi")

    # One row per ticker and date, so a hot ticker is no larger than others here.
    run = Window.partitionBy("ticker").orderBy("price_date").rowsBetween(1 - RUN_DATES, 0)
    # Cells begin at another value on each date, so that no return always lies on an edge.
    shift = "pmod(xxhash64(price_date), 1000) / 1000"
    keys = (returns.withColumn("cell", F.expr(f"floor(value / {CELL} + {shift})"))
            .select("ticker", F.collect_list(F.struct("price_date", "cell")).over(run).alias("cells"),
                    F.min("value").over(run).alias("least"), F.max("value").over(run).alias("greatest"))
            # Runs in which nothing moves tell no tickers apart.
            .where((F.size("cells") == RUN_DATES) & (F.col("greatest") - F.col("least") > CELL))
            .select("ticker", F.xxhash64("cells").alias("key")))
    pairs = (keys.alias("a").join(keys.alias("b"), "key").where("a.ticker < b.ticker")
             .select(F.col("a.ticker").alias("a"), F.col("b.ticker").alias("b")).distinct())

    def of(side: str) -> DataFrame:
        return returns.select(F.col("ticker").alias(side), "price_date", F.col("value").alias(f"value_{side}"))

    agrees = F.abs(F.col("value_a") - F.col("value_b")) <= TOLERANCE + 1e-9
    matches = (pairs.join(of("a"), "a").join(of("b"), ["b", "price_date"]).groupBy("a", "b")
               .agg(F.count("*").alias("shared_days"), F.count_if(agrees).alias("agreeing"))
               .where(f"shared_days >= {SHARED_DATES} AND agreeing >= {AGREEING} * shared_days"))
    ends = usable.select("ticker", "last")
    a_is_old = F.col("last_a") <= F.col("last_b")  # and a is the smaller text
    return (matches.join(ends.withColumnsRenamed({"ticker": "a", "last": "last_a"}), "a")
            .join(ends.withColumnsRenamed({"ticker": "b", "last": "last_b"}), "b")
            .select(F.when(a_is_old, F.col("a")).otherwise(F.col("b")).alias("old_ticker"),
                    F.when(a_is_old, F.col("b")).otherwise(F.col("a")).alias("new_ticker"), "shared_days"))
