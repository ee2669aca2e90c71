"""Column expressions shared by every operator; all of them are JVM built-ins."""
from strata.functions.measures import (exact_mean, finish_measures, mean_measures, mean_parts,
                                       round_half_away)
from strata.functions.parse import (parse_date_prefix, parse_decimal, parse_instant,
                                    parse_whole_number, run_date)
from strata.functions.text import clean_text, default_category, normalize_key, normalize_key_column

__all__ = [
    "parse_whole_number",
    "parse_decimal",
    "parse_date_prefix",
    "parse_instant",
    "run_date",
    "clean_text",
    "default_category",
    "normalize_key",
    "normalize_key_column",
    "round_half_away",
    "mean_parts",
    "exact_mean",
    "mean_measures",
    "finish_measures",
]
