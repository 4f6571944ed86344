"""Every query of the warehouse as a job over one folder of raw tables.

Each function takes a session and the folder holding the raw Parquet tables
(``stock_prices``, ``constituents``, ``economic_indicators``, ``constituent_pages``,
``run_logs``, ``watchlists``, ``landed_files``) and returns the result DataFrame
without collecting it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.config import DEFAULT
from sectorscope.operators import bars, landed, macro, marts, quality, regimes, reports, runs
from sectorscope.operators import allocation, classify, staging, total_return, universe
from sectorscope.operators.constituents import constituents_from_pages
from sectorscope.functions.clock import now_utc
from sectorscope.plans import ingest, warehouse
from sectorscope.plans.models import Warehouse
from sectorscope.session import new_workspace
from sectorscope.sources.html import extract_first_tables
from sectorscope.sources.store import TableStore
from sectorscope.sources.tables import RawTables


# Staging models and marts -------------------------------------------------------------

def stage_stock_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged daily bars: upper-cased tickers, 4-place prices, positive closes from 2010."""
    return Warehouse(spark, data_dir).stg_stock_prices


def stage_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged constituent snapshot: upper-cased tickers, rows without a ticker removed."""
    return Warehouse(spark, data_dir).stg_constituents


def stage_macro_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged macro observations with display name and frequency."""
    return Warehouse(spark, data_dir).stg_macro_indicators


def build_dim_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker dimension keyed by the MD5 of the ticker."""
    return Warehouse(spark, data_dir).dim_tickers


def build_dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension over the configured span."""
    return Warehouse(spark, data_dir).dim_dates


def macro_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly panel of policy rate, CPI and unemployment (largest value per month)."""
    return Warehouse(spark, data_dir).macro_panel


def cpi_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPI change against the panel row twelve rows earlier."""
    return marts.cpi_year_over_year(Warehouse(spark, data_dir).macro_panel)


def build_dim_economic_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regime dimension: each month classified into one of five regimes."""
    return Warehouse(spark, data_dir).dim_economic_regime


def daily_price_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged bar: open-to-close profit and return, and intraday range."""
    return marts.daily_price_metrics(Warehouse(spark, data_dir).stg_stock_prices)


def build_fct_stock_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily performance fact, written as a new table version in a fresh store."""
    return warehouse.publish_fact(spark, data_dir, new_workspace(spark, "warehouse"))


# Reports ------------------------------------------------------------------------------

def sector_return_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised mean open-to-close return per sector and calendar year."""
    return reports.sector_return_by_year(Warehouse(spark, data_dir).fct_stock_performance)


def sector_return_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised mean open-to-close return per sector and calendar quarter."""
    return reports.sector_return_by_quarter(Warehouse(spark, data_dir).fct_stock_performance)


def sector_return_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised mean open-to-close return per sector and calendar month."""
    return reports.sector_return_by_month(Warehouse(spark, data_dir).fct_stock_performance)


def sector_return_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised return and trading days per economic regime and sector."""
    return reports.sector_return_by_regime(Warehouse(spark, data_dir).fct_stock_performance)


def sector_return_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-sector returns with yearly subtotals and a grand total."""
    return reports.sector_return_rollup(Warehouse(spark, data_dir).fct_stock_performance)


def ticker_return_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised return and trading days per ticker and regime."""
    return reports.ticker_return_by_regime(Warehouse(spark, data_dir).fct_stock_performance)


def top_tickers_by_regime_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per regime, the five best tickers with at least 20 trading days."""
    fact = Warehouse(spark, data_dir).fct_stock_performance
    return reports.top_tickers_by_regime_return(reports.ticker_return_by_regime(fact))


def regime_return_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per regime, the best and worst sector and the gap between them."""
    fact = Warehouse(spark, data_dir).fct_stock_performance
    return reports.regime_return_spread(reports.sector_return_by_regime(fact))


def busiest_tickers_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten tickers with the largest total traded volume."""
    return reports.busiest_tickers_by_volume(Warehouse(spark, data_dir).stg_stock_prices)


def approx_return_quantiles_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of daily returns per sector."""
    fact = Warehouse(spark, data_dir).fct_stock_performance
    return reports.approx_return_quantiles_by_sector(fact)


def approx_distinct_tickers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct tickers and exact bars per year."""
    return reports.approx_distinct_tickers_by_year(Warehouse(spark, data_dir).stg_stock_prices)


def report_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows the sector reports leave out, by reason, next to those they use."""
    return reports.report_exclusions(Warehouse(spark, data_dir).fct_stock_performance)


# Data quality --------------------------------------------------------------------------

def _models(wh: Warehouse) -> dict[str, DataFrame]:
    return {
        "stg_macro_indicators": wh.stg_macro_indicators,
        "stg_stock_prices": wh.stg_stock_prices,
        "stg_constituents": wh.stg_constituents,
        "dim_tickers": wh.dim_tickers,
        "dim_dates": wh.dim_dates,
        "dim_economic_regime": wh.dim_economic_regime,
        "fct_stock_performance": wh.fct_stock_performance,
    }


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared not-null assertions with failure counts."""
    return quality.not_null_failures(_models(Warehouse(spark, data_dir)))


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared uniqueness assertions with failure counts."""
    return quality.unique_failures(_models(Warehouse(spark, data_dir)))


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared accepted-value assertions with failure counts."""
    return quality.accepted_value_failures(_models(Warehouse(spark, data_dir)))


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared relationship assertion (fact ticker keys exist in the dimension)."""
    return quality.relationship_failures(_models(Warehouse(spark, data_dir)))


def raw_table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each raw table used by the ingestion checks and the run log."""
    raw = RawTables(spark, data_dir)
    return quality.row_counts({
        "economic_indicators": raw.economic_indicators, "stock_prices": raw.stock_prices,
        "constituents": raw.constituents, "run_logs": raw.run_logs})


def verify_raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate the raw row counts against their minimums, logging the outcome; the checks."""
    raw = RawTables(spark, data_dir)
    tables = {"economic_indicators": raw.economic_indicators, "stock_prices": raw.stock_prices,
              "constituents": raw.constituents}
    return ingest.verify_row_counts(_run(spark), tables, raise_on_failure=False)


# Run health -----------------------------------------------------------------------------

def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty most recently logged task outcomes."""
    return runs.recent_runs(RawTables(spark, data_dir).run_logs)


def success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of successes among the fifty most recent outcomes."""
    return runs.success_rate(RawTables(spark, data_dir).run_logs)


def task_health_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, outcomes and mean successful duration per run date and task."""
    return runs.task_health_by_day(RawTables(spark, data_dir).run_logs)


def failure_messages_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures grouped by task and normalised message."""
    return runs.failure_messages_summary(RawTables(spark, data_dir).run_logs)


def run_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of successful durations per task."""
    return runs.run_duration_percentiles(RawTables(spark, data_dir).run_logs)


# Bar and macro hygiene ------------------------------------------------------------------

def duplicate_bar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged ticker-days held more than once, with the spread of their closes."""
    return bars.duplicate_bar_report(Warehouse(spark, data_dir).stg_stock_prices)


def dedupe_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One staged bar per ticker and day, from the latest load."""
    return bars.dedupe_latest_bars(Warehouse(spark, data_dir).kept_bars)


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-days whose landed close changed between loads."""
    return bars.price_revisions(RawTables(spark, data_dir).stock_prices)


def late_bar_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load, kept bars dated no later than what earlier loads held for the ticker."""
    return bars.late_bar_arrivals(RawTables(spark, data_dir).stock_prices)


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged ticker: span, bars, weekend bars and missing weekdays."""
    return bars.calendar_coverage(Warehouse(spark, data_dir).stg_stock_prices)


def bars_without_constituent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged tickers with no constituent row."""
    wh = Warehouse(spark, data_dir)
    return bars.bars_without_constituent(wh.stg_stock_prices, wh.dim_tickers)


def months_without_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months with staged bars but no regime row."""
    wh = Warehouse(spark, data_dir)
    return bars.months_without_regime(wh.stg_stock_prices, wh.dim_economic_regime)


def bar_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implausible bars (inverted ranges, prices outside the range, outsized jumps)."""
    return bars.bar_anomaly_flags(bars.dedupe_latest_bars(Warehouse(spark, data_dir).kept_bars))


def macro_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro observations whose value differs between loads."""
    return macro.macro_revisions(staging.staged_macro_rows(RawTables(spark, data_dir).economic_indicators))


def dedupe_latest_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """One macro observation per series and date, from the latest load."""
    return macro.dedupe_latest_macro(
        staging.staged_macro_rows(RawTables(spark, data_dir).economic_indicators))


# Regimes --------------------------------------------------------------------------------

def regime_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months per regime with first and last month."""
    return regimes.regime_month_counts(Warehouse(spark, data_dir).dim_economic_regime, spark)


def regime_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive runs of months sharing a regime."""
    return regimes.regime_spells(Warehouse(spark, data_dir).dim_economic_regime)


def regime_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-month regime transition counts and probabilities."""
    return regimes.regime_transition_matrix(Warehouse(spark, data_dir).dim_economic_regime)


def regime_stationary_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-run share of months per regime implied by the transitions."""
    return regimes.regime_stationary_distribution(
        Warehouse(spark, data_dir).dim_economic_regime, spark)


def regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months grouped into five k-means clusters of standardised macro measures."""
    return regimes.regime_clusters(Warehouse(spark, data_dir).dim_economic_regime)


def next_month_regime_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markov forecast of the regime of the month after the latest one."""
    return regimes.next_month_regime_forecast(
        Warehouse(spark, data_dir).dim_economic_regime, spark)


# Universe, landed files and pages --------------------------------------------------------

def symbol_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned symbols of all watchlists."""
    return universe.symbol_universe(RawTables(spark, data_dir).watchlists)


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per universe symbol: landed bars and bars the ingest keeps."""
    raw = RawTables(spark, data_dir)
    return universe.symbol_coverage(universe.symbol_universe(raw.watchlists), raw.stock_prices)


def universe_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols of the universe, the constituents and the bars, and where each is missing."""
    raw = RawTables(spark, data_dir)
    return universe.universe_diff(raw.watchlists, raw.constituents, raw.stock_prices)


def landed_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed object classified by dataset and run date."""
    return landed.classify_landed_files(RawTables(spark, data_dir).landed_files)


def snapshot_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected snapshots missing from the landed listing (default run-date range)."""
    s = DEFAULT
    return landed.snapshot_presence(spark, RawTables(spark, data_dir).landed_files,
                                    s.snapshot_first, s.snapshot_last)


def html_table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header-to-cell maps for the rows of each page's first HTML table."""
    return extract_first_tables(RawTables(spark, data_dir).constituent_pages)


def constituent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers added, removed or changed between the stored snapshot and the pages."""
    wh = Warehouse(spark, data_dir)
    fetched = constituents_from_pages(wh.raw.constituent_pages)
    return universe.constituent_changes(wh.stg_constituents, fetched)


# Stored warehouse --------------------------------------------------------------------

def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every model into a fresh store below the shared folder; rows per model."""
    return warehouse.build_warehouse(spark, data_dir, new_workspace(spark, "warehouse"))


def dq_suite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, evaluate all 33 declared assertions and persist the outcome."""
    root, built_at = new_workspace(spark, "warehouse"), now_utc()
    warehouse.build_warehouse(spark, data_dir, root, clock=built_at)
    return warehouse.run_quality_suite(spark, root, built_at=built_at)


# Years rewritten by the registered correction job.
CORRECTED_YEARS = (2012, 2020, 2024)


def rebuild_fact_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the fact for selected years from the current inputs; those years' rows."""
    fact = warehouse.rebuild_fact_years(spark, data_dir, new_workspace(spark, "warehouse"),
                                        CORRECTED_YEARS)
    return fact.select("performance_id", "ticker", "price_date", "close_price",
                       "daily_return_pct", "sector", "year", "economic_regime")


def upsert_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed loads into the fact in load order instead of rebuilding it."""
    return warehouse.upsert_fact_incremental(spark, data_dir, new_workspace(spark, "warehouse"))


# Ingestion runs --------------------------------------------------------------------------

def _run(spark: SparkSession, run_date=None) -> ingest.IngestRun:
    clock = now_utc()
    return ingest.IngestRun(spark, new_workspace(spark, "lake"), run_date or clock.date(), clock)


def ingest_macro_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed macro observations of the four used series into a fresh lake."""
    return ingest.ingest_macro_series(_run(spark), RawTables(spark, data_dir).economic_indicators)


def ingest_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed bars of the watchlist universe into a fresh lake."""
    raw = RawTables(spark, data_dir)
    return ingest.ingest_daily_bars(_run(spark), raw.stock_prices, raw.watchlists)


def ingest_constituents_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fetched pages and replace the raw constituents table of a fresh lake."""
    return ingest.ingest_constituents_from_pages(_run(spark), RawTables(spark, data_dir).constituent_pages)


def daily_ingestion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily chain for the latest landed run date (today when nothing has landed);
    returns its run-log rows."""
    raw = RawTables(spark, data_dir)
    latest = (landed.classify_landed_files(raw.landed_files).where("valid")
              .agg(F.max("run_date")).first()[0])
    tables = {name: getattr(raw, name)
              for name in ("economic_indicators", "stock_prices", "constituents")}
    return ingest.daily_ingestion_run(_run(spark, latest or None), tables, raw.landed_files,
                                      raw.constituent_pages, raise_on_failure=False)


def quarantine_invalid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bars staging rejects, with their reason, to a quarantine table in a fresh
    lake, log the count per reason, and return the stored rejects."""
    return ingest.quarantine_bars(_run(spark), RawTables(spark, data_dir).stock_prices)


def sector_classifier_from_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted sector per ticker from its daily return history."""
    return classify.sector_classifier_from_returns(Warehouse(spark, data_dir).fct_stock_performance)


def sector_risk_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised return, volatility, return-to-risk and up-day share per regime and sector."""
    return reports.sector_risk_by_regime(Warehouse(spark, data_dir).fct_stock_performance)


def sector_returns_after_regime_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised sector returns in the first three months of each new regime."""
    wh = Warehouse(spark, data_dir)
    return regimes.sector_returns_after_regime_change(wh.fct_stock_performance,
                                                      wh.dim_economic_regime)


def sector_drawdowns_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deepest fall of an equal-weight sector index within each regime spell."""
    wh = Warehouse(spark, data_dir)
    return regimes.sector_drawdowns_by_regime(wh.fct_stock_performance, wh.dim_economic_regime)


# Sectors and the economy -------------------------------------------------------------------

def backtest_regime_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month, the sector that did best so far in the prevailing regime, against all sectors."""
    wh = Warehouse(spark, data_dir)
    return allocation.backtest_regime_rotation(wh.fct_stock_performance, wh.dim_economic_regime)


def sector_macro_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each sector's monthly return reacts to changes of rate, inflation and unemployment."""
    wh = Warehouse(spark, data_dir)
    return allocation.sector_macro_sensitivity(wh.fct_stock_performance, wh.dim_economic_regime)


def sector_correlation_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sectors' daily returns move together in each regime."""
    return allocation.sector_correlation_by_regime(Warehouse(spark, data_dir).fct_stock_performance)


# Time whose report the registered job compares with today's.
RESTATED_SINCE = dt.datetime(2027, 1, 4, tzinfo=dt.timezone.utc)


def restated_regime_returns(spark: SparkSession, data_dir: str,
                            cutoff: dt.datetime = RESTATED_SINCE) -> DataFrame:
    """The regime report as it was at ``cutoff`` next to today's.

    Bars loaded before and since are read by two scans that share no rows.
    """
    then, now = Warehouse(spark, data_dir, loaded_before=cutoff), Warehouse(spark, data_dir)
    since = staging.stage_stock_prices(now.raw.stock_prices.where(F.col("ingested_at") >= F.lit(cutoff)))
    return allocation.restated_regime_returns(
        then.fct_stock_performance, now.fact_over(since), then.dim_economic_regime,
        now.dim_economic_regime)


def regime_returns_without_hindsight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector returns by the economic regime that was known on each trade date."""
    wh = Warehouse(spark, data_dir)
    macro_rows = wh.raw.economic_indicators
    known = allocation.known_regimes(staging.staged_macro_rows(macro_rows),
                                     macro_rows.agg(F.min("ingested_at").alias("ingested_at")))
    return allocation.regime_returns_without_hindsight(wh.fct_stock_performance, known)


def regime_effect_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each sector's monthly returns really differ between regimes, or by chance."""
    return allocation.regime_effect_significance(Warehouse(spark, data_dir).fct_stock_performance)


def sector_total_return_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily total-return index per sector, from close-to-close moves within one load."""
    wh = Warehouse(spark, data_dir)
    return total_return.sector_total_return_index(wh.kept_bars, wh.dim_tickers)


# Upkeep ------------------------------------------------------------------------------------

def plan_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past run dates whose ingestion tasks have to run again, with the reason."""
    raw, s = RawTables(spark, data_dir), DEFAULT
    return landed.plan_backfill(spark, raw.run_logs, raw.landed_files, s.snapshot_first, s.snapshot_last)


def track_constituent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of constituents after the stored snapshot and the newly fetched pages."""
    wh = Warehouse(spark, data_dir)
    store = TableStore(spark, new_workspace(spark, "history"))
    warehouse.track_constituents(spark, store, wh.stg_constituents)
    fetched = ingest.ingest_constituents_from_pages(_run(spark), wh.raw.constituent_pages)
    return warehouse.track_constituents(spark, store, fetched)


def compact_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw bars without what later loads only repeat, stored beside the full table."""
    return ingest.compact_bars(_run(spark), RawTables(spark, data_dir).stock_prices)


def profile_bar_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily load of bars next to all earlier ones, from stored profiles."""
    path = f"{new_workspace(spark, 'profiles')}/bar_loads"
    return warehouse.profile_bar_loads(spark, Warehouse(spark, data_dir).kept_bars, path)
