"""Hygiene of the landed daily bars: rejects, repeats, revisions, late loads and gaps.

The raw bar table is appended batch by batch, so one benchmark ticker can hold a large
share of all rows and the same (ticker, day) repeats once per load. Every operator
here therefore aggregates on (ticker, day) or (ticker, load) before anything is keyed
by ticker alone: after that step a ticker holds at most one row per trading day or per
load, which bounds the work of any single task however skewed the raw table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.config import DEFAULT, Settings
from sectorscope.functions.columns import weekdays_between
from sectorscope.functions.joins import broadcast_if_small
from sectorscope.operators.marts import with_warehouse
from sectorscope.operators.staging import STAGED_BARS_SQL, bar_keep_condition

BAR_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "volume", "ingested_at")


def rejection_reason(settings: Settings = DEFAULT):
    """Why staging drops a bar (first reason that holds), NULL when it keeps it."""
    close = F.col("close")
    return (
        F.when(close.isNull(), "close_null")
        .when(F.isnan(close), "close_nan")
        .when(close <= 0, "close_not_positive")
        .when(F.col("date") < F.lit(settings.history_start), "before_start")
    )


def quarantine_invalid_bars(bars: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The landed bars staging rejects, as stored, each with its reason."""
    return (bars.withColumn("reason", rejection_reason(settings))
            .where(F.col("reason").isNotNull()).select(*BAR_COLUMNS, "reason"))


def duplicate_bar_report(staged_bars: DataFrame) -> DataFrame:
    """Staged (ticker, day) pairs held more than once, with the spread of their closes."""
    return (
        staged_bars.groupBy("ticker", "price_date")
        .agg(F.count(F.lit(1)).alias("copies"),
             F.count_distinct("close_price").alias("distinct_closes"),
             F.min("close_price").alias("min_close"),
             F.max("close_price").alias("max_close"))
        .where(F.col("copies") > 1)
    )


def dedupe_latest_bars(kept: DataFrame, *placed_by: str) -> DataFrame:
    """One staged bar per (ticker, day): the one from the latest load.

    ``max`` over a struct led by ``ingested_at`` is a partial aggregate, so repeated
    loads collapse map-side before the shuffle. Bars already partitioned by columns that follow
    from ticker and day (``placed_by``) stay in their partitions.
    """
    fields = ["open_price", "high_price", "low_price", "close_price", "volume"]
    return (
        kept.groupBy(*placed_by, "ticker", "price_date")
        .agg(F.expr(f"max(struct(ingested_at, {', '.join(fields)}))").alias("latest"))
        .selectExpr("ticker", "price_date", *[f"latest.{f} AS {f}" for f in fields],
                    "latest.ingested_at AS ingested_at")
    )


def kept_raw_bars(bars: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Bars staging keeps, with the ticker upper-cased as staged and the close unrounded."""
    return bars.where(bar_keep_condition(settings)).selectExpr(
        "upper(ticker) AS ticker", "date", "close", "ingested_at")


def price_revisions(bars: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(ticker, day) pairs whose landed close changed between loads: first and latest value.

    Ties on the earliest load take the smallest close, ties on the latest the largest.
    """
    return (
        kept_raw_bars(bars, settings).groupBy("ticker", "date")
        .agg(F.size(F.collect_set("ingested_at")).cast("long").alias("loads"),
             F.size(F.collect_set("close")).cast("long").alias("distinct_closes"),
             F.min(F.struct("ingested_at", "close")).alias("first"),
             F.max(F.struct("ingested_at", "close")).alias("latest"))
        .where(F.col("distinct_closes") >= 2)
        .select("ticker", "date", "loads", "distinct_closes",
                F.col("first.close").alias("first_close"),
                F.col("latest.close").alias("latest_close"))
    )


def late_bar_arrivals(bars: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per load: kept rows, rows dated no later than what earlier loads held for the ticker,
    and distinct tickers.

    Plan: (1) the latest date per (ticker, load); (2) a running maximum over earlier loads
    of the same ticker, a window over one row per load; (3) rows counted per
    (ticker, load, day) are compared with that maximum and summed per load. The window
    never sees raw rows, so a ticker present in every load costs one row per load.
    """
    kept = kept_raw_bars(bars, settings)
    per_day = kept.groupBy("ticker", "ingested_at", "date").agg(F.expr("count(1)").alias("n"))
    per_load = per_day.groupBy("ticker", "ingested_at").agg(F.expr("max(date)").alias("max_date"))
    horizon = per_load.selectExpr(
        "ticker", "ingested_at",
        "max(max_date) OVER (PARTITION BY ticker ORDER BY ingested_at "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held_until")
    horizon = broadcast_if_small(horizon, settings.broadcast_max_bytes)
    return (
        per_day.join(horizon, ["ticker", "ingested_at"])
        .groupBy("ingested_at")
        .agg(F.expr("CAST(sum(n) AS BIGINT)").alias("rows"),
             F.expr("CAST(coalesce(sum(CASE WHEN held_until IS NOT NULL AND date <= held_until "
                    "THEN n END), 0) AS BIGINT)").alias("late_rows"),
             F.expr("count(DISTINCT ticker)").alias("tickers"))
        .orderBy("ingested_at")
    )


def calendar_coverage(staged_bars: DataFrame) -> DataFrame:
    """Per ticker: first and last day, bars, weekend bars and weekdays with no bar between.

    Bars are first counted per (ticker, day), so a ticker is at most one row per day
    when the per-ticker aggregate runs.
    """
    weekend = "dayofweek(price_date) IN (1, 7)"
    per_day = staged_bars.groupBy("ticker", "price_date").agg(F.expr("count(1)").alias("n"))
    return (
        per_day.groupBy("ticker")
        .agg(F.expr("min(price_date)").alias("first_date"),
             F.expr("max(price_date)").alias("last_date"),
             F.expr("CAST(sum(n) AS BIGINT)").alias("bars"),
             F.expr(f"CAST(coalesce(sum(CASE WHEN {weekend} THEN n END), 0) AS BIGINT)")
             .alias("weekend_bars"),
             F.expr(f"count_if(NOT {weekend})").alias("weekdays_held"))
        .select("ticker", "first_date", "last_date", "bars", "weekend_bars",
                (weekdays_between("first_date", "last_date") - F.col("weekdays_held"))
                .cast("long").alias("missing_weekdays"))
    )


def bars_without_constituent(staged_bars: DataFrame, tickers: DataFrame,
                             settings: Settings = DEFAULT) -> DataFrame:
    """Staged tickers matching no ticker-dimension row (exact text), with bars and span."""
    known = broadcast_if_small(tickers.select("ticker").distinct(), settings.broadcast_max_bytes)
    return (
        staged_bars.join(known, "ticker", "left_anti").groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("bars"), F.min("price_date").alias("first_date"),
             F.max("price_date").alias("last_date"))
    )


def months_without_regime(staged_bars: DataFrame, regimes: DataFrame,
                          settings: Settings = DEFAULT) -> DataFrame:
    """Months holding staged bars but no regime row, with their bar counts."""
    months = broadcast_if_small(regimes.select("month").distinct(), settings.broadcast_max_bytes)
    return (
        staged_bars.groupBy(F.trunc("price_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("bars"))
        .join(months, "month", "left_anti")
        .orderBy("month")
    )


def changed_bars(bars: DataFrame) -> DataFrame:
    """The raw bars without what a load merely repeats, so that every past state can still be read.

    For each ticker (exact text) and date, a load's content is its set of distinct rows. It is kept, one row
    each, where it differs from that of the previous load holding them; so a value that changes and
    changes back stays three times. One shuffle by ticker and date serves all steps.
    """
    values = "open, high, low, close, volume"
    loads = (bars.select(*BAR_COLUMNS).repartition("ticker", "date").distinct()
             .groupBy("ticker", "date", "ingested_at")
             .agg(F.expr(f"sort_array(collect_list(struct({values}))) AS content")))
    before = F.lag("content").over(Window.partitionBy("ticker", "date").orderBy("ingested_at"))
    return (loads.withColumn("before", before).where("before IS NULL OR before != content")
            .selectExpr("ticker", "date", "inline(content)", "ingested_at"))


def bar_anomaly_flags(latest_bars: DataFrame, z_threshold: float = 6.0,
                      min_history: int = 20) -> DataFrame:
    """Flag implausible bars, judged against each ticker's own history.

    Input: one bar per (ticker, day), e.g. ``dedupe_latest_bars``. Flags:
    ``high_below_low``; ``open_outside_range`` / ``close_outside_range`` (outside
    [low, high]); ``price_jump`` when the close-to-close log change is more than
    ``z_threshold`` robust deviations (1.4826 x MAD) from the ticker's median change,
    given at least ``min_history`` changes. One row per flagged bar with the flag list
    and the jump's z-score (null where the MAD is zero, as with a single change).

    The per-ticker window sorts one row per trading day, so its size is bounded by the
    calendar; the median and MAD are approximate percentiles in a partial aggregate.
    """
    by_day = Window.partitionBy("ticker").orderBy("price_date")
    bars = latest_bars.withColumn(
        "log_change",
        F.when((F.col("close_price") > 0) & (F.lag("close_price").over(by_day) > 0),
               F.log(F.col("close_price") / F.lag("close_price").over(by_day))))
    centre = bars.groupBy("ticker").agg(
        F.percentile_approx("log_change", 0.5, 10_000).alias("median_change"),
        F.count("log_change").alias("changes"))
    spread = (bars.join(centre, "ticker")
              .groupBy("ticker")
              .agg(F.percentile_approx(F.abs(F.col("log_change") - F.col("median_change")),
                                       0.5, 10_000).alias("mad")))
    stats = centre.join(spread, "ticker")
    z = F.try_divide(F.col("log_change") - F.col("median_change"), F.lit(1.4826) * F.col("mad"))
    flags = F.filter(F.array(
        F.when(F.col("high_price") < F.col("low_price"), F.lit("high_below_low")),
        F.when((F.col("open_price") < F.col("low_price")) | (F.col("open_price") > F.col("high_price")),
               F.lit("open_outside_range")),
        F.when((F.col("close_price") < F.col("low_price")) | (F.col("close_price") > F.col("high_price")),
               F.lit("close_outside_range")),
        F.when((F.col("changes") >= min_history) & (F.col("mad") > 0) & (F.abs(F.col("z")) > z_threshold),
               F.lit("price_jump")),
    ), lambda x: x.isNotNull())
    return (
        bars.join(stats, "ticker", "left")
        .withColumn("z", z)
        .withColumn("flags", flags)
        .where(F.size("flags") > 0)
        .select("ticker", "price_date", "open_price", "high_price", "low_price", "close_price",
                F.round("log_change", 6).alias("log_change"),
                F.round("z", 3).alias("jump_z"), "flags")
    )


_KEPT_SQL = """
SELECT upper(ticker) AS ticker, date, close, ingested_at FROM stock_prices
WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0 AND date >= DATE '2010-01-01'
"""

# DuckDB statements for the same checks, used to check the Spark results.
QUARANTINE_INVALID_BARS_SQL = """
SELECT * FROM (
  SELECT ticker, date, open, high, low, close, volume, ingested_at,
         CASE WHEN close IS NULL THEN 'close_null' WHEN isnan(close) THEN 'close_nan'
              WHEN close <= 0 THEN 'close_not_positive'
              WHEN date < DATE '2010-01-01' THEN 'before_start' END AS reason
  FROM stock_prices) WHERE reason IS NOT NULL
"""

DUPLICATE_BAR_REPORT_SQL = with_warehouse("""
SELECT ticker, price_date, count(*) AS copies, count(DISTINCT close_price) AS distinct_closes,
       min(close_price) AS min_close, max(close_price) AS max_close
FROM stg_stock_prices GROUP BY ticker, price_date HAVING count(*) > 1""")

PRICE_REVISIONS_SQL = f"""
SELECT ticker, date, count(DISTINCT ingested_at) AS loads, count(DISTINCT close) AS distinct_closes,
       arg_min(close, (ingested_at, close)) AS first_close,
       arg_max(close, (ingested_at, close)) AS latest_close
FROM ({_KEPT_SQL}) GROUP BY ticker, date HAVING count(DISTINCT close) >= 2
"""

LATE_BAR_ARRIVALS_SQL = f"""
WITH k AS ({_KEPT_SQL}),
loads AS (SELECT ticker, ingested_at, max(date) AS max_date FROM k GROUP BY 1, 2),
h AS (SELECT ticker, ingested_at,
             max(max_date) OVER (PARTITION BY ticker ORDER BY ingested_at
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held_until
      FROM loads)
SELECT k.ingested_at, count(*) AS rows,
       count(*) FILTER (WHERE h.held_until IS NOT NULL AND k.date <= h.held_until) AS late_rows,
       count(DISTINCT k.ticker) AS tickers
FROM k JOIN h USING (ticker, ingested_at) GROUP BY k.ingested_at ORDER BY 1
"""

CALENDAR_COVERAGE_SQL = with_warehouse("""
, per_ticker AS (
  SELECT ticker, min(price_date) AS first_date, max(price_date) AS last_date, count(*) AS bars,
         count(*) FILTER (WHERE dayofweek(price_date) IN (0, 6)) AS weekend_bars,
         count(DISTINCT price_date) FILTER (WHERE dayofweek(price_date) NOT IN (0, 6)) AS held
  FROM stg_stock_prices GROUP BY ticker)
SELECT ticker, first_date, last_date, bars, weekend_bars,
       (SELECT count(*) FROM range(CAST(first_date AS TIMESTAMP),
                                   CAST(last_date AS TIMESTAMP) + INTERVAL 1 DAY,
                                   INTERVAL 1 DAY) r(d)
        WHERE dayofweek(d) NOT IN (0, 6)) - held AS missing_weekdays
FROM per_ticker""")

BARS_WITHOUT_CONSTITUENT_SQL = with_warehouse("""
SELECT ticker, count(*) AS bars, min(price_date) AS first_date, max(price_date) AS last_date
FROM stg_stock_prices WHERE ticker NOT IN (SELECT ticker FROM dim_tickers)
GROUP BY ticker""")

MONTHS_WITHOUT_REGIME_SQL = with_warehouse("""
SELECT CAST(date_trunc('month', price_date) AS DATE) AS month, count(*) AS bars
FROM stg_stock_prices
WHERE CAST(date_trunc('month', price_date) AS DATE) NOT IN (SELECT month FROM dim_economic_regime)
GROUP BY 1 ORDER BY 1""")

# Ties on the latest load are broken like Spark's struct ordering (NULL fields smallest).
_LATEST_KEY = ("(ingested_at, " + ", ".join(
    f"{c} IS NOT NULL, coalesce({c}, 0)"
    for c in ("open_price", "high_price", "low_price", "close_price", "volume")) + ")")

DEDUPE_LATEST_BARS_SQL = f"""
SELECT ticker, price_date, l.open_price, l.high_price, l.low_price, l.close_price, l.volume,
       l.ingested_at
FROM (SELECT ticker, price_date,
             arg_max({{'open_price': open_price, 'high_price': high_price,
                      'low_price': low_price, 'close_price': close_price, 'volume': volume,
                      'ingested_at': ingested_at}}, {_LATEST_KEY}) AS l
      FROM ({STAGED_BARS_SQL}) kept GROUP BY ticker, price_date)
"""

COMPACT_RAW_BARS_SQL = """
WITH loads AS (
  SELECT ticker, date, ingested_at,
         list_sort(list(DISTINCT {'o': open, 'h': high, 'l': low, 'c': close, 'v': volume})) AS content
  FROM stock_prices GROUP BY ALL),
compared AS (
  SELECT *, lag(content) OVER (PARTITION BY ticker, date ORDER BY ingested_at) AS before FROM loads),
kept AS (SELECT *, unnest(content) AS b FROM compared WHERE before IS DISTINCT FROM content)
SELECT ticker, date, b.o, b.h, b.l, b.c, b.v, ingested_at FROM kept
"""
