"""The landed snapshot objects: naming, inventory and presence of expected snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.config import STATUS_SUCCESS, TASK_BARS, TASK_MACRO, USED_SERIES
from sectorscope.functions.columns import strict_date

# Snapshot object names: one CSV per series and run date, one CSV of all bars per run date.
SERIES_SNAPSHOT = r"^fred/(" + "|".join(USED_SERIES) + r")/([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\z"
BARS_SNAPSHOT = r"^stocks/all_tickers/([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\z"
BARS_DATASET = "all_tickers"
SNAPSHOT_DATASETS: tuple[str, ...] = USED_SERIES + (BARS_DATASET,)


def classify_landed_files(files: DataFrame, *kept: str) -> DataFrame:
    """Each landed object with its dataset and run date when its name is a valid snapshot.

    Columns named in ``kept`` follow the size.
    """
    series_date = F.regexp_extract("path", SERIES_SNAPSHOT, 2)
    bars_date = F.regexp_extract("path", BARS_SNAPSHOT, 1)
    is_series = F.col("path").rlike(SERIES_SNAPSHOT)
    is_bars = F.col("path").rlike(BARS_SNAPSHOT)
    run_date = F.when(is_series, strict_date(series_date)).when(is_bars, strict_date(bars_date))
    dataset = (F.when(is_series, F.regexp_extract("path", SERIES_SNAPSHOT, 1))
               .when(is_bars, F.lit(BARS_DATASET)))
    return (
        files.select("path", dataset.alias("ds"), run_date.alias("run_date"), "size_bytes",
                     *kept)
        .select("path", F.when(F.col("run_date").isNotNull(), F.col("ds")).alias("dataset"),
                "run_date", F.col("run_date").isNotNull().alias("valid"), "size_bytes", *kept)
    )


def expected_snapshots(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """Every (dataset, run date) pair in the inclusive range, generated in parallel."""
    days = (last - first).days + 1
    n = len(SNAPSHOT_DATASETS)
    names = F.array(*[F.lit(d) for d in SNAPSHOT_DATASETS])
    return spark.range(max(days, 0) * n).select(
        F.element_at(names, (F.col("id") % n + 1).cast("int")).alias("dataset"),
        F.date_add(F.lit(first), (F.col("id") / n).cast("int")).alias("run_date"))


def snapshot_presence(spark: SparkSession, files: DataFrame, first: dt.date,
                      last: dt.date) -> DataFrame:
    """Expected snapshots with no valid landed object."""
    present = (classify_landed_files(files).where("valid")
               .select("dataset", "run_date").distinct())
    return (expected_snapshots(spark, first, last)
            .join(present, ["dataset", "run_date"], "left_anti")
            .orderBy("dataset", "run_date"))


def snapshot_arrivals(files: DataFrame) -> DataFrame:
    """When each snapshot first landed, and in a row without a snapshot the latest time of any file.

    One row per snapshot, so it can be the state of a stream.
    """
    seen = F.array(F.struct("dataset", "run_date"), F.struct(
        F.lit(None).cast("string").alias("dataset"), F.lit(None).cast("date").alias("run_date")))
    return (classify_landed_files(files, "modified_at")
            .select(F.explode(seen).alias("snapshot"), "modified_at")
            .groupBy("snapshot.dataset", "snapshot.run_date")
            .agg(F.min("modified_at").alias("first_at"), F.max("modified_at").alias("last_at")))


def snapshot_alarms(spark: SparkSession, arrivals: DataFrame, first: dt.date, last: dt.date,
                    due: dt.timedelta) -> DataFrame:
    """Overdue snapshots by the latest time in ``arrivals``, and when late ones landed after all."""
    clock = arrivals.where("dataset IS NULL").select(F.col("last_at").alias("now"))
    due_at = F.col("run_date").cast("timestamp") + F.lit(due)
    events = F.array(F.struct(F.lit("missing").alias("event"), F.col("due_at").alias("event_at")),
                     F.struct(F.lit("landed_late").alias("event"), F.col("first_at").alias("event_at")))
    return (expected_snapshots(spark, first, last).withColumn("due_at", due_at)
            .join(F.broadcast(clock), F.col("now") > F.col("due_at"))  # one row
            .join(arrivals.select("dataset", "run_date", "first_at"), ["dataset", "run_date"], "left")
            .where("first_at IS NULL OR first_at > due_at")
            .select("dataset", "run_date", F.inline(events)).where("event_at IS NOT NULL"))


def plan_backfill(spark: SparkSession, logs: DataFrame, files: DataFrame, first: dt.date,
                  last: dt.date) -> DataFrame:
    """Run dates on which an ingestion task has to run again, and why.

    A task is due again if it never ran, if no attempt succeeded, or if one did but a snapshot that it
    should have left is missing. Constituents are replaced by every run, so they need no backfill.
    """
    task = F.when(F.col("dataset") == BARS_DATASET, TASK_BARS).otherwise(TASK_MACRO).alias("task_name")
    missing = snapshot_presence(spark, files, first, last).withColumn("missing", F.lit(1))
    due = (expected_snapshots(spark, first, last).join(missing, ["dataset", "run_date"], "left")
           .groupBy("run_date", task).agg(F.count("missing").alias("missing_snapshots")))
    ran = logs.groupBy("run_date", "task_name").agg(
        F.max(F.col("status") == STATUS_SUCCESS).alias("succeeded"))
    reason = (F.when(F.col("succeeded").isNull(), "never_ran").when(~F.col("succeeded"), "failed")
              .when(F.col("missing_snapshots") > 0, "snapshot_missing"))
    return (due.join(ran, ["run_date", "task_name"], "left").withColumn("reason", reason)
            .where("reason IS NOT NULL")
            .select("run_date", "task_name", "reason", "missing_snapshots"))


LANDED_FILE_INVENTORY_SQL = """
WITH m AS (
  SELECT path, size_bytes,
         regexp_extract(path, '^fred/(FEDFUNDS|CPIAUCSL|GDP|UNRATE)/([0-9]{4}-[0-9]{2}-[0-9]{2})\\.csv$', 1) AS s,
         regexp_extract(path, '^fred/(FEDFUNDS|CPIAUCSL|GDP|UNRATE)/([0-9]{4}-[0-9]{2}-[0-9]{2})\\.csv$', 2) AS sd,
         regexp_extract(path, '^stocks/all_tickers/([0-9]{4}-[0-9]{2}-[0-9]{2})\\.csv$', 1) AS bd
  FROM landed_files),
d AS (
  SELECT path, size_bytes,
         CASE WHEN s <> '' THEN s WHEN bd <> '' THEN 'all_tickers' END AS ds,
         CASE WHEN s <> '' THEN try_strptime(sd, '%Y-%m-%d')
              WHEN bd <> '' THEN try_strptime(bd, '%Y-%m-%d') END AS ts,
         CASE WHEN s <> '' THEN sd WHEN bd <> '' THEN bd END AS txt
  FROM m),
v AS (
  SELECT path, size_bytes, ds,
         CASE WHEN ts IS NOT NULL AND strftime(ts, '%Y-%m-%d') = txt THEN CAST(ts AS DATE) END AS run_date
  FROM d)
SELECT path, CASE WHEN run_date IS NOT NULL THEN ds END AS dataset, run_date,
       run_date IS NOT NULL AS valid, size_bytes
FROM v
"""

SNAPSHOT_PRESENCE_SQL = f"""
WITH inventory AS ({LANDED_FILE_INVENTORY_SQL}),
expected AS (
  SELECT ds AS dataset, CAST(d AS DATE) AS run_date
  FROM (VALUES ('FEDFUNDS'), ('CPIAUCSL'), ('GDP'), ('UNRATE'), ('all_tickers')) t(ds),
       range(TIMESTAMP '2026-05-24', TIMESTAMP '2027-01-10', INTERVAL 1 DAY) r(d))
SELECT dataset, run_date FROM expected
ANTI JOIN (SELECT dataset, run_date FROM inventory WHERE valid) USING (dataset, run_date)
ORDER BY dataset, run_date
"""

PLAN_BACKFILL_SQL = f"""
WITH missing AS ({SNAPSHOT_PRESENCE_SQL}),
due AS (
  SELECT CAST(d AS DATE) AS run_date, task_name,
         (SELECT count(*) FROM missing m WHERE m.run_date = CAST(d AS DATE)
          AND (m.dataset = 'all_tickers') = (task_name = 'ingest_stocks')) AS missing_snapshots
  FROM (VALUES ('ingest_fred'), ('ingest_stocks')) t(task_name),
       range(TIMESTAMP '2026-05-24', TIMESTAMP '2027-01-10', INTERVAL 1 DAY) r(d)),
ran AS (SELECT run_date, task_name, bool_or(status = 'success') AS succeeded FROM run_logs GROUP BY ALL)
SELECT run_date, task_name,
       CASE WHEN succeeded IS NULL THEN 'never_ran' WHEN NOT succeeded THEN 'failed'
            ELSE 'snapshot_missing' END AS reason, missing_snapshots
FROM due LEFT JOIN ran USING (run_date, task_name)
WHERE succeeded IS NOT TRUE OR missing_snapshots > 0
"""

SNAPSHOT_ALARMS_SQL = f"""
WITH inventory AS ({LANDED_FILE_INVENTORY_SQL}),
landed AS (
  SELECT dataset, run_date, min(modified_at) AS landed_at FROM inventory JOIN landed_files USING (path)
  WHERE valid GROUP BY ALL),
due AS (
  SELECT ds AS dataset, CAST(d AS DATE) AS run_date, (d + INTERVAL 7 HOUR)::TIMESTAMPTZ AS due_at
  FROM (VALUES ('FEDFUNDS'), ('CPIAUCSL'), ('GDP'), ('UNRATE'), ('all_tickers')) t(ds),
       range(TIMESTAMP '2026-05-24', TIMESTAMP '2027-01-10', INTERVAL 1 DAY) r(d)),
overdue AS (
  SELECT * FROM due LEFT JOIN landed USING (dataset, run_date)
  WHERE due_at < (SELECT max(modified_at) FROM landed_files) AND (landed_at IS NULL OR landed_at > due_at))
SELECT dataset, run_date, 'missing' AS event, due_at AS event_at FROM overdue
UNION ALL SELECT dataset, run_date, 'landed_late', landed_at FROM overdue
WHERE landed_at IS NOT NULL
"""
