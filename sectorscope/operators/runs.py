"""Run-health views over the task run log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.config import DEFAULT, STATUS_FAILURE, STATUS_SUCCESS, Settings
from sectorscope.functions.columns import round_half_away

_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Latest first; ties on the log time are broken by the row's own fields so that the
# selection at the cut is reproducible.


def recent_order():
    return (F.desc("logged_at"), F.asc("run_id"), F.asc("task_name"), F.asc("status"))


def recent_runs(logs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The most recently logged outcomes (50 by default), latest first.

    ``orderBy`` + ``limit`` plans as a per-partition top-k merged on one task, so only
    ``limit`` rows per partition leave the scan.
    """
    return (
        logs.orderBy(*recent_order()).limit(settings.recent_runs_limit)
        .select("run_date", "task_name", "status", "rows_processed", "error_message",
                round_half_away("duration_seconds", 2).alias("duration_seconds"))
    )


def success_rate(logs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Share of successes among the most recent outcomes; no row for an empty log."""
    recent = logs.orderBy(*recent_order()).limit(settings.recent_runs_limit)
    return (
        recent.agg(F.count(F.lit(1)).alias("runs"),
                   F.count_if(F.col("status") == STATUS_SUCCESS).alias("successes"))
        .where(F.col("runs") > 0)
        .withColumn("success_pct", F.col("successes") * 100.0 / F.col("runs"))
    )


def task_health_by_day(logs: DataFrame) -> DataFrame:
    """Attempts, outcomes, success percentage and mean successful duration per day and task."""
    ok = F.col("status") == STATUS_SUCCESS
    return (
        logs.groupBy("run_date", "task_name")
        .agg(F.count(F.lit(1)).alias("attempts"),
             F.count_if(ok).alias("successes"),
             F.count_if(F.col("status") == STATUS_FAILURE).alias("failures"),
             F.avg(F.when(ok, F.col("duration_seconds"))).alias("mean_success_seconds"))
        .select("run_date", "task_name", "attempts", "successes", "failures",
                (F.col("successes") * 100.0 / F.col("attempts")).alias("success_pct"),
                "mean_success_seconds")
        .orderBy("run_date", "task_name")
    )


def failure_message_pattern(c):
    """Error text trimmed, with each run of digits replaced by '#'."""
    return F.regexp_replace(F.regexp_replace(c, _EDGE_SPACE, ""), "[0-9]+", "#")


def failure_messages_summary(logs: DataFrame) -> DataFrame:
    """Failures grouped by task and normalised message, with first and last occurrence."""
    return (
        logs.where(F.col("status") == STATUS_FAILURE)
        .groupBy("task_name", failure_message_pattern(F.col("error_message")).alias("message"))
        .agg(F.count(F.lit(1)).alias("failures"),
             F.min("logged_at").alias("first_logged_at"),
             F.max("logged_at").alias("last_logged_at"))
        .orderBy("task_name", "message")
    )


def run_duration_percentiles(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of successful durations per task."""
    q = F.percentile_approx("duration_seconds", [0.5, 0.95], accuracy)
    return (
        logs.where(F.col("status") == STATUS_SUCCESS)
        .groupBy("task_name").agg(F.count(F.lit(1)).alias("runs"), q.alias("q"))
        .select("task_name", "runs", F.col("q")[0].alias("p50_seconds"),
                F.col("q")[1].alias("p95_seconds"))
        .orderBy("task_name")
    )


RECENT_RUNS_SQL = """
SELECT run_date, task_name, status, rows_processed, error_message,
       round(duration_seconds, 2) + 0.0 AS duration_seconds
FROM run_logs ORDER BY logged_at DESC, run_id, task_name, status LIMIT 50
"""

SUCCESS_RATE_SQL = """
SELECT count(*) AS runs, count(*) FILTER (WHERE status = 'success') AS successes,
       count(*) FILTER (WHERE status = 'success') * 100.0::DOUBLE / count(*) AS success_pct
FROM (SELECT * FROM run_logs ORDER BY logged_at DESC, run_id, task_name, status LIMIT 50)
HAVING count(*) > 0
"""

TASK_HEALTH_BY_DAY_SQL = """
SELECT run_date, task_name, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'success') AS successes,
       count(*) FILTER (WHERE status = 'failure') AS failures,
       count(*) FILTER (WHERE status = 'success') * 100.0::DOUBLE / count(*) AS success_pct,
       avg(duration_seconds) FILTER (WHERE status = 'success') AS mean_success_seconds
FROM run_logs GROUP BY run_date, task_name ORDER BY run_date, task_name
"""

RAW_TABLE_ROW_COUNTS_SQL = """
SELECT 'economic_indicators' AS table_name, count(*) AS row_count FROM economic_indicators
UNION ALL SELECT 'stock_prices', count(*) FROM stock_prices
UNION ALL SELECT 'constituents', count(*) FROM constituents
UNION ALL SELECT 'run_logs', count(*) FROM run_logs
"""

VERIFY_RAW_ROW_COUNTS_SQL = """
SELECT table_name, row_count, min_rows, row_count >= min_rows AS passed FROM (
  SELECT 'economic_indicators' AS table_name, count(*) AS row_count, CAST(600 AS BIGINT) AS min_rows
  FROM economic_indicators
  UNION ALL SELECT 'stock_prices', count(*), CAST(200000 AS BIGINT) FROM stock_prices
  UNION ALL SELECT 'constituents', count(*), CAST(500 AS BIGINT) FROM constituents)
"""

FAILURE_MESSAGES_SUMMARY_SQL = """
SELECT task_name,
       regexp_replace(regexp_replace(error_message, '^[\\s\\p{Z}\\x{0B}\\x{85}]+|[\\s\\p{Z}\\x{0B}\\x{85}]+$', '', 'g'),
                      '[0-9]+', '#', 'g') AS message,
       count(*) AS failures, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM run_logs WHERE status = 'failure' GROUP BY 1, 2 ORDER BY 1, 2
"""
