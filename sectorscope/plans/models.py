"""The warehouse model graph, composed lazily from the raw tables.

Function composition is the dependency graph: asking for the fact pulls in staging
and the three dimensions, and Catalyst plans the whole chain as one query. Models are
memoised per instance so a query that reads the fact twice builds one plan.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sectorscope.config import DEFAULT, Settings
from sectorscope.operators import marts, staging
from sectorscope.sources.tables import RawTables


class Warehouse:
    """Staging models, dimensions and the fact over one folder of raw tables.

    With ``loaded_before`` they are what a build at that time would have given, apart from
    constituents, which each load replaces.
    """

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                 clock: dt.datetime | None = None, loaded_before: dt.datetime | None = None):
        self.spark = spark
        self.raw = RawTables(spark, data_dir, loaded_before)
        self.settings = settings
        self.clock = clock

    @cached_property
    def stg_stock_prices(self) -> DataFrame:
        return staging.stage_stock_prices(self.raw.stock_prices, self.clock, self.settings)

    @cached_property
    def stg_constituents(self) -> DataFrame:
        return staging.stage_constituents(self.raw.constituents, self.clock)

    @cached_property
    def stg_macro_indicators(self) -> DataFrame:
        return staging.stage_macro_indicators(self.raw.economic_indicators, self.clock)

    @cached_property
    def kept_bars(self) -> DataFrame:
        """Staged bars with their load time (staging's filter and shaping)."""
        return staging.kept_bars(self.raw.stock_prices, self.settings)

    @cached_property
    def dim_tickers(self) -> DataFrame:
        return marts.dim_tickers(self.stg_constituents)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return marts.dim_dates(self.spark, self.settings)

    @cached_property
    def macro_panel(self) -> DataFrame:
        return marts.macro_monthly_panel(self.stg_macro_indicators)

    @cached_property
    def dim_economic_regime(self) -> DataFrame:
        return marts.dim_economic_regime(self.stg_macro_indicators, self.settings)

    @cached_property
    def fct_stock_performance(self) -> DataFrame:
        return self.fact_over(self.stg_stock_prices)

    def fact_over(self, staged_bars: DataFrame) -> DataFrame:
        """The fact built over any staged-bar input (for example, deduplicated bars)."""
        return marts.fct_stock_performance(staged_bars, self.dim_tickers, self.dim_dates,
                                           self.dim_economic_regime, self.settings)
