"""Column expressions shared by the operators: parsing, time, ranking, hashing."""

from tidemark.functions.numeric import (
    decimal_cell, integer_cell, is_decimal_text, is_integer_text, safe_ratio, simple_return,
)
from tidemark.functions.timecols import epoch_ms_to_hour, floor_to_hour, parse_utc_seconds
from tidemark.functions.ranking import average_rank_fraction, quantile_position

__all__ = [
    "decimal_cell", "integer_cell", "is_decimal_text", "is_integer_text", "safe_ratio",
    "simple_return", "epoch_ms_to_hour", "floor_to_hour", "parse_utc_seconds",
    "average_rank_fraction", "quantile_position",
]
