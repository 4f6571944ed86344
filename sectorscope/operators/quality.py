"""Declared data-quality assertions and row-count gates.

Each check returns failure counts as rows (model, column, failures, passed), so a
failing check never stops the others and the whole suite is one DataFrame. All the
not-null checks of a model share one scan; uniqueness is one aggregate per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.config import ACCEPTED_SECTORS, DEFAULT, REGIME_LABELS, SERIES_LABELS, Settings
from sectorscope.functions.joins import broadcast_if_small
from sectorscope.operators.marts import with_warehouse

NOT_NULL_CHECKS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("stg_macro_indicators", ("series_id", "indicator_date", "indicator_value", "indicator_name")),
    ("stg_stock_prices", ("ticker", "price_date", "close_price")),
    ("stg_constituents", ("ticker", "sector", "company_name")),
    ("dim_tickers", ("ticker_id", "ticker", "sector")),
    ("dim_dates", ("date_id", "full_date")),
    ("dim_economic_regime", ("regime_id",)),
    ("fct_stock_performance",
     ("performance_id", "ticker", "price_date", "close_price", "sector", "ticker_id")),
)
UNIQUE_CHECKS: tuple[tuple[str, str], ...] = (
    ("stg_constituents", "ticker"),
    ("dim_tickers", "ticker_id"),
    ("dim_tickers", "ticker"),
    ("dim_dates", "date_id"),
    ("dim_dates", "full_date"),
    ("dim_economic_regime", "regime_id"),
    ("fct_stock_performance", "performance_id"),
)
ACCEPTED_VALUE_CHECKS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("stg_macro_indicators", "indicator_name", tuple(v[0] for v in SERIES_LABELS.values())),
    ("dim_tickers", "sector", ACCEPTED_SECTORS),
    ("dim_economic_regime", "economic_regime", REGIME_LABELS),
)
RELATIONSHIP_CHECKS: tuple[tuple[str, str, str, str], ...] = (
    ("fct_stock_performance", "ticker_id", "dim_tickers", "ticker_id"),
)


def _result(model: str, column: str, failures: DataFrame) -> DataFrame:
    return failures.selectExpr(
        f"'{model}' AS model", f"'{column}' AS column_name",
        "CAST(failures AS BIGINT) AS failures", "failures = 0 AS passed")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def not_null_failures(models: dict[str, DataFrame]) -> DataFrame:
    """Rows whose column is NULL, per declared (model, column); NaN and '' are not NULL.

    All checks of one model share a single aggregate (one scan of the model).
    """
    frames = []
    for model, columns in NOT_NULL_CHECKS:
        counts = models[model].agg(*[F.expr(f"count_if({c} IS NULL)").alias(c) for c in columns])
        stack = ", ".join(f"'{c}', `{c}`" for c in columns)
        frames.append(counts.selectExpr(
            f"'{model}' AS model",
            f"stack({len(columns)}, {stack}) AS (column_name, failures)").selectExpr(
            "model", "column_name", "CAST(failures AS BIGINT) AS failures",
            "failures = 0 AS passed"))
    return _union(frames)


def unique_failures(models: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL values occurring in more than one row, per declared key."""
    frames = []
    for model, column in UNIQUE_CHECKS:
        repeated = (models[model].where(f"{column} IS NOT NULL")
                    .groupBy(column).count().where("count > 1"))
        frames.append(_result(model, column, repeated.agg(F.expr("count(1)").alias("failures"))))
    return _union(frames)


def accepted_value_failures(models: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL values outside the accepted list (exact text), per check."""
    frames = []
    for model, column, values in ACCEPTED_VALUE_CHECKS:
        allowed = ", ".join("'" + v.replace("'", "''") + "'" for v in values)
        outside = models[model].where(f"{column} IS NOT NULL AND {column} NOT IN ({allowed})")
        frames.append(_result(model, column,
                              outside.agg(F.expr(f"count(DISTINCT {column})").alias("failures"))))
    return _union(frames)


def relationship_failures(models: dict[str, DataFrame],
                          settings: Settings = DEFAULT) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key (NULL keys pass)."""
    frames = []
    for child, column, parent, field in RELATIONSHIP_CHECKS:
        keys = broadcast_if_small(
            models[parent].select(F.col(field).alias("_key")).distinct(),
            settings.broadcast_max_bytes)
        orphans = (models[child].where(f"{column} IS NOT NULL")
                   .join(keys, F.expr(f"{column} = _key"), "left_anti"))
        frames.append(_result(child, column, orphans.agg(F.expr("count(1)").alias("failures"))))
    return _union(frames)


def suite_report(models: dict[str, DataFrame], settings: Settings = DEFAULT) -> DataFrame:
    """All declared assertions with their check name, failures and outcome."""
    parts = [
        (not_null_failures(models), "not_null"),
        (unique_failures(models), "unique"),
        (accepted_value_failures(models), "accepted_values"),
        (relationship_failures(models, settings), "relationships"),
    ]
    return _union([df.selectExpr("model", "column_name", f"'{name}' AS check_name",
                                 "failures", "passed") for df, name in parts])


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, every row counted (repeats and NULL fields included)."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count")
                   for name, df in tables.items()])


def row_count_checks(tables: dict[str, DataFrame], settings: Settings = DEFAULT) -> DataFrame:
    """Row counts against the configured minimums; equality passes."""
    frames = []
    for name, minimum in settings.min_rows:
        frames.append(
            tables[name].agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count",
                    F.lit(minimum).cast("long").alias("min_rows"),
                    (F.col("row_count") >= minimum).alias("passed")))
    return _union(frames)


class RowCountGateError(RuntimeError):
    """A raw table holds fewer rows than its minimum."""


def enforce_row_minimums(tables: dict[str, DataFrame], settings: Settings = DEFAULT) -> list:
    """Check tables in order and raise at the first one below its minimum."""
    results = []
    for name, minimum in settings.min_rows:
        count = tables[name].count()
        results.append((name, count, minimum))
        if count < minimum:
            raise RowCountGateError(f"{name}: {count} rows, fewer than {minimum}")
    return results


def _dq_sql(body: str) -> str:
    return with_warehouse(body)


_NOT_NULL_ROWS = "\nUNION ALL ".join(
    f"SELECT '{model}' AS model, '{column}' AS column_name, "
    f"count(*) FILTER (WHERE {column} IS NULL) AS failures FROM {model}"
    for model, columns in NOT_NULL_CHECKS for column in columns)
_UNIQUE_ROWS = "\nUNION ALL ".join(
    f"SELECT '{model}' AS model, '{column}' AS column_name, "
    f"(SELECT count(*) FROM (SELECT {column} FROM {model} WHERE {column} IS NOT NULL "
    f"GROUP BY {column} HAVING count(*) > 1)) AS failures"
    for model, column in UNIQUE_CHECKS)
_ACCEPTED_ROWS = "\nUNION ALL ".join(
    f"SELECT '{model}' AS model, '{column}' AS column_name, "
    f"count(DISTINCT {column}) FILTER (WHERE {column} NOT IN "
    f"({', '.join(repr(v) for v in values)})) AS failures FROM {model}"
    for model, column, values in ACCEPTED_VALUE_CHECKS)
_RELATIONSHIP_ROWS = "\nUNION ALL ".join(
    f"SELECT '{child}' AS model, '{column}' AS column_name, count(*) AS failures "
    f"FROM {child} c WHERE c.{column} IS NOT NULL "
    f"AND c.{column} NOT IN (SELECT {field} FROM {parent} WHERE {field} IS NOT NULL)"
    for child, column, parent, field in RELATIONSHIP_CHECKS)

# DuckDB statements for the declared checks, used to check the Spark results.
DQ_NOT_NULL_SQL = _dq_sql(
    f"SELECT model, column_name, failures, failures = 0 AS passed FROM ({_NOT_NULL_ROWS})")
DQ_UNIQUE_SQL = _dq_sql(
    f"SELECT model, column_name, failures, failures = 0 AS passed FROM ({_UNIQUE_ROWS})")
DQ_ACCEPTED_VALUES_SQL = _dq_sql(
    f"SELECT model, column_name, failures, failures = 0 AS passed FROM ({_ACCEPTED_ROWS})")
DQ_RELATIONSHIPS_SQL = _dq_sql(
    f"SELECT model, column_name, failures, failures = 0 AS passed FROM ({_RELATIONSHIP_ROWS})")
DQ_SUITE_REPORT_SQL = _dq_sql(f"""
SELECT model, column_name, check_name, failures, failures = 0 AS passed FROM (
  SELECT *, 'not_null' AS check_name FROM ({_NOT_NULL_ROWS})
  UNION ALL SELECT *, 'unique' FROM ({_UNIQUE_ROWS})
  UNION ALL SELECT *, 'accepted_values' FROM ({_ACCEPTED_ROWS})
  UNION ALL SELECT *, 'relationships' FROM ({_RELATIONSHIP_ROWS}))""")
