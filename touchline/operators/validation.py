"""Validation of staged result lines: valid lines pass on, the rest go to quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import delivery_day_of_file, is_valid_score, match_date_is_valid, parse_match_date

REASON = "reason"


def annotate_match_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing rule in the order date, home team, away team, score.

    reason is 'bad_date', 'no_home', 'no_away' or 'bad_result', and NULL for a valid line.
    Team spelling is not checked here.
    """
    reason = (F.when(~match_date_is_valid("match_date"), F.lit("bad_date"))
              .when(F.col("home_team").isNull(), F.lit("no_home"))
              .when(F.col("away_team").isNull(), F.lit("no_away"))
              .when(~is_valid_score("result"), F.lit("bad_result")))
    return lines.withColumn(REASON, reason)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Invalid lines with their raw fields and reason, repeats kept."""
    return annotate_match_lines(lines).where(F.col(REASON).isNotNull())


def valid_match_lines(lines: DataFrame) -> DataFrame:
    """Valid lines with ``match_date`` typed as a date and the file's ``delivery_day``.

    Expects the staged columns file_name, match_date, home_team, result, away_team.
    """
    return (annotate_match_lines(lines)
            .where(F.col(REASON).isNull())
            .drop(REASON)
            .withColumn("match_date", parse_match_date("match_date"))
            .withColumn("delivery_day", delivery_day_of_file("file_name")))
