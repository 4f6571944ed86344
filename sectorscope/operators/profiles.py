"""Small profiles of bar loads, to compare a new load with all earlier ones.

A profile holds row counts and two mergeable sketches: one estimates distinct tickers, the other the
quantiles of daily returns. Earlier loads are compared through their profiles alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.operators.marts import PRICE_METRIC_EXPRS

TICKER_SKETCH = 14    # base-two logarithm of its buckets: a standard error of under 1%
RETURN_SKETCH = 2048  # values a level holds: rank errors of under 0.2%, merged or not
PROFILE = ("load_date date, row_count bigint, returns bigint, ticker_sketch binary, "
           "return_sketch binary")


def load_profiles(kept_bars: DataFrame) -> DataFrame:
    """One profile for each date (UTC) on which staged bars were loaded."""
    returns = PRICE_METRIC_EXPRS[1].removesuffix(" AS daily_return_pct")
    return (kept_bars.selectExpr("to_date(ingested_at) AS load_date", "ticker", f"{returns} AS r")
            .groupBy("load_date").agg(
                F.expr("count(1) AS row_count"), F.expr("count(r) AS returns"),
                F.expr(f"hll_sketch_agg(ticker, {TICKER_SKETCH}) AS ticker_sketch"),
                F.expr(f"kll_sketch_agg_double(r, {RETURN_SKETCH}) AS return_sketch")))


def compare_loads(profiles: DataFrame) -> DataFrame:
    """Each load next to everything loaded before it.

    The window has no key, but only one small row per load, and merges each profile once.
    """
    before = "OVER (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    merged = profiles.selectExpr(
        "*", f"coalesce(sum(row_count) {before}, 0L) AS rows_before", f"sum(returns) {before} AS returns_before",
        f"hll_union_agg(ticker_sketch) {before} AS tickers_before",
        f"kll_merge_agg_double(return_sketch) {before} AS sketch_before")

    def quantile(count: str, sketch: str, rank: float) -> str:
        return f"kll_sketch_get_quantile_double(CASE WHEN {count} > 0 THEN {sketch} END, {rank}D)"

    return merged.selectExpr(
        "load_date", "row_count", "rows_before", "hll_sketch_estimate(ticker_sketch) AS tickers",
        "CASE WHEN rows_before > 0 THEN hll_sketch_estimate(tickers_before) ELSE 0L END AS tickers_before",
        f"{quantile('returns', 'return_sketch', 0.05)} AS return_p05",
        f"{quantile('returns', 'return_sketch', 0.95)} AS return_p95",
        f"{quantile('returns_before', 'sketch_before', 0.05)} AS before_p05",
        f"{quantile('returns_before', 'sketch_before', 0.95)} AS before_p95")
