"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations accepted in match dates, exact case, January to December.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Text form of a match day: two digits, month abbreviation, four digits, e.g. 09-Sep-2030.
MATCH_DATE_FORMAT = "dd-MMM-yyyy"
MATCH_DATE_PATTERN = r"\A[0-9]{2}-(" + "|".join(MONTH_ABBREVIATIONS) + r")-[0-9]{4}\z"

# A score is ASCII digits, a colon, ASCII digits and nothing else.
SCORE_PATTERN = r"\A[0-9]+:[0-9]+\z"

# Delivery day inside a result file name: results_<competition>_<YYYYMMDD>.csv
FILE_DAY_PATTERN = r"_([0-9]{8})\.csv\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_date_is_valid(text: Column | str) -> Column:
    """True when the text is dd-Mon-yyyy with an exact-case month and names a real calendar day."""
    text = _col(text)
    return F.coalesce(text.rlike(MATCH_DATE_PATTERN) & F.try_to_date(text, MATCH_DATE_FORMAT).isNotNull(),
                      F.lit(False))


def parse_match_date(text: Column | str) -> Column:
    """The match day as a date, or NULL when the text is not a valid dd-Mon-yyyy day."""
    text = _col(text)
    return F.when(match_date_is_valid(text), F.try_to_date(text, MATCH_DATE_FORMAT))


def is_valid_score(result: Column | str) -> Column:
    """NULL scores are valid (a pending match); otherwise digits:digits exactly."""
    result = _col(result)
    return result.isNull() | F.coalesce(result.rlike(SCORE_PATTERN), F.lit(False))


def score_goals(result: Column | str, side: int) -> Column:
    """Goals of one side of a 'home:away' score, split on the colon (two-digit scores included).

    side 1 is the home side, 2 the away side.  NULL for a NULL score.
    """
    return F.split_part(_col(result), F.lit(":"), F.lit(side)).try_cast("int")


def delivery_day_of_file(file_name: Column | str) -> Column:
    """The YYYYMMDD delivery day at the end of a result file name, as a date."""
    return F.try_to_date(F.regexp_extract(_col(file_name), FILE_DAY_PATTERN, 1), "yyyyMMdd")


def trimmed_int(text: Column | str) -> Column:
    """Text with surrounding spaces removed, as an integer; NULL when empty or not an integer."""
    return F.trim(_col(text)).try_cast("int")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as decimal(10,4), rounded half up; 0 for a zero denominator.

    A NULL operand gives NULL unless the denominator is 0.  The division runs in decimal
    arithmetic (18 fractional digits) before rounding, so it is exact for any denominator
    below 10^14.
    """
    num = _col(numerator).cast("decimal(20,0)")
    den = _col(denominator).cast("decimal(20,0)")
    return (F.when(den == 0, F.lit(0).cast("decimal(10,4)"))
            .otherwise((num / den).cast("decimal(10,4)")))


def season_of(day: Column | str) -> Column:
    """Season holding a day: the 1 August to 31 July year, named by its starting year."""
    day = _col(day)
    return F.when(F.month(day) >= 8, F.year(day)).otherwise(F.year(day) - 1)


def season_half(day: Column | str) -> Column:
    """'first' for August to December, 'second' for January to July."""
    return F.when(F.month(_col(day)) >= 8, F.lit("first")).otherwise(F.lit("second"))


def date_parts(day: Column | str) -> list[Column]:
    """Calendar year, month (1-12) and day of month."""
    day = _col(day)
    return [F.year(day).alias("year"), F.month(day).alias("month"), F.dayofmonth(day).alias("day")]
