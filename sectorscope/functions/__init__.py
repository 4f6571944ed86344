"""Column expressions shared by the operators (all JVM-side, inside whole-stage codegen)."""

from sectorscope.functions.columns import (
    annualized_mean_return,
    clean_symbol,
    hash_key,
    is_positive_number,
    nan_to_null,
    round_half_away,
    strict_date,
    weekdays_between,
)

__all__ = [
    "annualized_mean_return", "clean_symbol", "hash_key", "is_positive_number",
    "nan_to_null", "round_half_away", "strict_date", "weekdays_between",
]
