"""sectorscope: a Spark warehouse for comparing equity sector returns across macro regimes.

Raw daily bars, macro observations, index constituents and run logs are staged, shaped
into a star schema (ticker, calendar and regime dimensions around a daily performance
fact) and summarised into sector reports, data-quality checks and run-health views.
Every operator is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst plans the whole job.
"""

__all__ = ["config", "session"]
