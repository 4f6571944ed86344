"""Parameters of the warehouse: dates, labels, thresholds and limits in one place."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Macro series the warehouse uses: series id -> (display name, frequency).
SERIES_LABELS: dict[str, tuple[str, str]] = {
    "FEDFUNDS": ("Federal Funds Rate", "monthly"),
    "CPIAUCSL": ("CPI Inflation", "monthly"),
    "GDP": ("GDP (Billions USD)", "quarterly"),
    "UNRATE": ("Unemployment Rate", "monthly"),
}
USED_SERIES: tuple[str, ...] = ("FEDFUNDS", "CPIAUCSL", "GDP", "UNRATE")

# Sector names accepted on the ticker dimension (GICS names, plus the legacy 'Technology').
ACCEPTED_SECTORS: tuple[str, ...] = (
    "Technology", "Financials", "Health Care", "Energy", "Consumer Discretionary",
    "Consumer Staples", "Industrials", "Utilities", "Materials", "Real Estate",
    "Communication Services", "Information Technology",
)
# The eleven GICS sectors a classifier predicts ('Technology' folds into IT).
GICS_SECTORS: tuple[str, ...] = tuple(s for s in ACCEPTED_SECTORS if s != "Technology")

# Regime labels, in the order the classification rules are tried.
REGIME_TIGHTENING = "High Inflation / Tightening"
REGIME_ACCOMMODATIVE = "High Inflation / Accommodative"
REGIME_NEAR_ZERO = "Near-Zero Rates"
REGIME_HIGH_UNEMPLOYMENT = "High Unemployment"
REGIME_NORMAL = "Normal"
REGIME_LABELS: tuple[str, ...] = (
    REGIME_TIGHTENING, REGIME_ACCOMMODATIVE, REGIME_NEAR_ZERO,
    REGIME_HIGH_UNEMPLOYMENT, REGIME_NORMAL,
)

# Null placeholder used when hashing surrogate keys, so NULL and '' hash differently.
SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"

# Logged task names and statuses of the daily ingestion chain.
TASK_MACRO = "ingest_fred"
TASK_BARS = "ingest_stocks"
TASK_CONSTITUENTS = "ingest_sp500"
TASK_VERIFY = "verify_bq_counts"
STATUS_SUCCESS = "success"
STATUS_FAILURE = "failure"


@dataclass(frozen=True)
class Settings:
    """Everything the jobs would otherwise hard-code."""

    history_start: dt.date = dt.date(2010, 1, 1)
    # Calendar spine: first day included, last day excluded.
    calendar_start: dt.date = dt.date(2010, 1, 1)
    calendar_end: dt.date = dt.date(2026, 12, 31)
    # Regime thresholds (strict comparisons, first matching rule wins).
    inflation_high: float = 4.0
    tight_rate: float = 3.0
    near_zero_rate: float = 1.0
    unemployment_high: float = 7.0
    cpi_lag_rows: int = 12
    trading_days_per_year: int = 252
    # Minimum raw row counts for the ingestion gate, checked in this order.
    min_rows: tuple[tuple[str, int], ...] = field(
        default=(("economic_indicators", 600), ("stock_prices", 200_000), ("constituents", 500))
    )
    recent_runs_limit: int = 50
    # Run dates the snapshot-presence check expects, inclusive.
    snapshot_first: dt.date = dt.date(2026, 5, 24)
    snapshot_last: dt.date = dt.date(2027, 1, 9)
    # Time of day (UTC) by which a run date's snapshots are due.
    snapshot_due: dt.timedelta = dt.timedelta(hours=7)
    # Estimated size under which a join side is broadcast to every task.
    broadcast_max_bytes: int = 64 * 1024 * 1024


DEFAULT = Settings()
