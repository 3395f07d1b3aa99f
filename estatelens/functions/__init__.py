"""Column expressions shared by the operators; all run inside the JVM."""

from estatelens.functions.columns import (
    ANALYSIS_END,
    ANALYSIS_START,
    SQFT_PER_SQM,
    clean_label,
    contains_flag,
    in_analysis_window,
    parse_deed_date,
    per_sqft,
    round_half_even,
    safe_divide,
    to_finite_double,
    to_whole_number,
)

__all__ = [
    "ANALYSIS_END", "ANALYSIS_START", "SQFT_PER_SQM", "clean_label",
    "contains_flag", "in_analysis_window", "parse_deed_date", "per_sqft",
    "round_half_even", "safe_divide", "to_finite_double", "to_whole_number",
]
