"""Streaming staging of bars, regimes, run health, snapshot alarms and fact upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType,
)

from sectorscope.config import DEFAULT, STATUS_FAILURE, STATUS_SUCCESS, Settings
from sectorscope.operators import bars as bar_ops
from sectorscope.operators import landed, marts, staging
from sectorscope.plans import warehouse
from sectorscope.plans.models import Warehouse
from sectorscope.sources.store import TableStore
from sectorscope.sources.tables import ECONOMIC_INDICATORS, LANDED_FILES, RUN_LOGS, STOCK_PRICES


def read_landing(spark: SparkSession, landing_dir: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of ``landing_dir`` as a stream (oldest files first).

    A micro-batch takes all files that have landed, unless ``max_files_per_trigger`` bounds it.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run_until_caught_up(stream: DataFrame, checkpoint_dir: str, batch_fn,
                        output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop (restartable)."""
    query = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_dir)
             .foreachBatch(batch_fn).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the folder of ``batch_id`` under ``path`` (idempotent on replay)."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def stream_bar_staging(spark: SparkSession, landing_dir: str, out_root: str,
                       checkpoint_dir: str, settings: Settings = DEFAULT,
                       max_files_per_trigger: int | None = None) -> None:
    """Stage landed bars as they arrive; rejected rows are counted per batch.

    Late bars of any age are accepted: staging has no event-time state, so nothing is
    ever dropped for lateness. ``dbt_updated_at`` is the batch's processing time.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        staged = staging.stage_stock_prices(df, None, settings)
        _write_batch(staged, f"{out_root}/staged_bars", batch_id)
        rejected = bar_ops.quarantine_invalid_bars(df, settings).groupBy("reason").agg(
            F.count(F.lit(1)).alias("rows"))
        _write_batch(rejected, f"{out_root}/rejected_counts", batch_id)
        df.unpersist()

    run_until_caught_up(read_landing(spark, landing_dir, STOCK_PRICES, max_files_per_trigger),
                        checkpoint_dir, batch)


STAGED_BARS = StructType([
    StructField("ticker", StringType()), StructField("price_date", DateType()),
    StructField("open_price", DoubleType()), StructField("high_price", DoubleType()),
    StructField("low_price", DoubleType()), StructField("close_price", DoubleType()),
    StructField("volume", LongType()), StructField("dbt_updated_at", TimestampType()),
    StructField("batch_id", LongType()),
])


def staged_bars(spark: SparkSession, out_root: str) -> DataFrame:
    """Every bar the stream has staged so far (empty before its first batch)."""
    path = f"{out_root}/staged_bars"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        return spark.createDataFrame([], STAGED_BARS).drop("batch_id")
    return spark.read.schema(STAGED_BARS).parquet(path).drop("batch_id")


def stream_run_health(spark: SparkSession, landing_dir: str, out_root: str,
                      checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Per-task outcome counts kept in checkpointed aggregation state.

    Each micro-batch updates the state and writes the complete, current table as a new
    version. The last status is the status of the latest row ('failure' when rows tie
    on that time with different statuses).
    """
    store = TableStore(spark, out_root)

    def batch(df: DataFrame, batch_id: int) -> None:
        store.publish(shaped_run_health(df), "run_health")

    store.create_if_absent("run_health", shaped_run_health(run_health(spark.createDataFrame([], RUN_LOGS))))
    run_until_caught_up(run_health(read_landing(spark, landing_dir, RUN_LOGS, max_files_per_trigger)),
                        checkpoint_dir, batch, output_mode="complete")


def run_health(logs: DataFrame) -> DataFrame:
    """Outcome counts per task, with the least and the greatest status of its latest log time."""
    return logs.groupBy("task_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == STATUS_SUCCESS).alias("successes"),
        F.count_if(F.col("status") == STATUS_FAILURE).alias("failures"),
        F.min(F.struct((-F.unix_micros("logged_at")).alias("age"), "status")).alias("least"),
        F.max(F.struct("logged_at", "status")).alias("greatest"))


def shaped_run_health(health: DataFrame) -> DataFrame:
    """``run_health`` as stored: differing statuses at the latest time count as a failure."""
    return health.select(
        "task_name", "attempts", "successes", "failures",
        F.col("greatest.logged_at").alias("last_logged_at"),
        F.when(F.col("least.status") == F.col("greatest.status"), F.col("least.status"))
        .otherwise(STATUS_FAILURE).alias("last_status"))


def stream_snapshot_alarm(spark: SparkSession, landing_dir: str, out_root: str, checkpoint_dir: str,
                          settings: Settings = DEFAULT, max_files_per_trigger: int | None = None) -> None:
    """Keep the alarms for overdue snapshots current as listings of landed files arrive.

    The state holds when each snapshot landed and the latest time seen, which is the stream's clock. Each
    micro-batch derives all alarms from it and replaces the table, so a replay repeats none.
    """
    store = TableStore(spark, out_root)

    def alarms(arrivals: DataFrame) -> DataFrame:
        return landed.snapshot_alarms(spark, arrivals, settings.snapshot_first, settings.snapshot_last,
                                      settings.snapshot_due)

    def batch(df: DataFrame, batch_id: int) -> None:
        store.publish(alarms(df.persist()), "snapshot_alarms")
        df.unpersist()

    store.create_if_absent("snapshot_alarms", alarms(
        landed.snapshot_arrivals(spark.createDataFrame([], LANDED_FILES))))
    run_until_caught_up(landed.snapshot_arrivals(
        read_landing(spark, landing_dir, LANDED_FILES, max_files_per_trigger)),
        checkpoint_dir, batch, output_mode="complete")


def stream_macro_regime(spark: SparkSession, landing_dir: str, out_root: str,
                        checkpoint_dir: str, settings: Settings = DEFAULT,
                        max_files_per_trigger: int | None = None) -> None:
    """Maintain the regime dimension as observations arrive.

    The monthly panel (largest value per series and month) is the streaming state: one
    row per month, so it stays small however long the stream runs. After each batch the
    complete panel is classified again, because a late or revised observation changes
    its own month and the inflation figure twelve rows later, and the dimension is
    replaced by a new version.
    """
    staged = staging.staged_macro_rows(
        read_landing(spark, landing_dir, ECONOMIC_INDICATORS, max_files_per_trigger))
    panel = marts.macro_monthly_panel(staged)
    store = TableStore(spark, out_root)

    def batch(df: DataFrame, batch_id: int) -> None:
        store.publish(marts.dim_economic_regime_from_panel(df, settings), "dim_economic_regime")

    empty = staging.staged_macro_rows(spark.createDataFrame([], ECONOMIC_INDICATORS))
    store.create_if_absent("dim_economic_regime", marts.dim_economic_regime(empty, settings))
    run_until_caught_up(panel, checkpoint_dir, batch, output_mode="complete")


def stream_fact_upsert(spark: SparkSession, landing_dir: str, data_dir: str, out_root: str,
                       checkpoint_dir: str, settings: Settings = DEFAULT,
                       max_files_per_trigger: int | None = None) -> None:
    """Upsert landed bars into the fact by (ticker, day) as they arrive, latest load winning.

    Dimensions are read as they stand in ``data_dir``. Each batch is staged, rejected
    rows are counted, and the batch is merged into the stored fact of the years and ticker
    buckets it touches; a replayed batch changes nothing.
    """
    wh = Warehouse(spark, data_dir, settings)
    store = TableStore(spark, out_root)

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        rejected = bar_ops.quarantine_invalid_bars(df, settings).groupBy("reason").agg(
            F.count(F.lit(1)).alias("rows"))
        _write_batch(rejected, f"{out_root}/rejected_counts", batch_id)
        warehouse.merge_bar_loads(spark, store, staging.kept_bars(df, settings), wh, settings)
        df.unpersist()

    empty = staging.kept_bars(spark.createDataFrame([], STOCK_PRICES), settings)
    store.create_if_absent(warehouse.FACT, warehouse.fact_slots(wh.fact_over(empty)),
                           slot="_slot")
    run_until_caught_up(read_landing(spark, landing_dir, STOCK_PRICES, max_files_per_trigger),
                        checkpoint_dir, batch)


# DuckDB statement for the run-health table over the whole log, used to check the stream.
RUN_HEALTH_SQL = """
SELECT task_name, count(*) AS attempts, count(*) FILTER (WHERE status = 'success') AS successes,
       count(*) FILTER (WHERE status = 'failure') AS failures, max(logged_at) AS last_logged_at,
       CASE WHEN count(DISTINCT status) FILTER (WHERE logged_at = m) > 1 THEN 'failure'
            ELSE max(status) FILTER (WHERE logged_at = m) END AS last_status
FROM (SELECT *, max(logged_at) OVER (PARTITION BY task_name) AS m FROM run_logs)
GROUP BY task_name
"""
