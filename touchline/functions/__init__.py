"""Column expressions shared by the operators: parsing, ratios and calendar helpers."""

from touchline.functions.scalars import (
    MONTH_ABBREVIATIONS,
    date_parts,
    delivery_day_of_file,
    is_valid_score,
    match_date_is_valid,
    parse_match_date,
    safe_ratio,
    score_goals,
    season_half,
    season_of,
    trimmed_int,
)

__all__ = [
    "MONTH_ABBREVIATIONS", "date_parts", "delivery_day_of_file", "is_valid_score", "match_date_is_valid",
    "parse_match_date", "safe_ratio", "score_goals", "season_half", "season_of", "trimmed_int",
]
