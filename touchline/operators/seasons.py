"""Season views: trusted match results, league tables through a season, and players' season totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import parse_match_date, safe_ratio, score_goals, season_of
from touchline.functions.scalars import SCORE_PATTERN
from touchline.operators.facts import team_sides
from touchline.operators.keys import number_rows
from touchline.operators.reports import attacker_order

PLACEHOLDER = "trialist"  # the name under which unregistered players are listed
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def plain_name(name: str) -> Column:
    """A name as it is compared: without surrounding spaces, in lower case."""
    return F.lower(F.trim(name))


def clean_match_results(match_feed: DataFrame, standings_feed: DataFrame) -> DataFrame:
    """One row per match played: all its lines merged, teams as the standings spell them, the latest score.

    Dates may also be ISO, scores may have surrounding spaces.  Lines without a real date or with a team that the
    standings don't know are left out.  ``lines`` counts a match's lines and ``scores`` its different scores; goals are
    NULL if none ever came.  Of several spellings of a team the last in code-point order is taken."""
    date = F.coalesce(parse_match_date("match_date"), F.when(F.col("match_date").rlike(ISO_DATE), F.try_to_date("match_date", "yyyy-MM-dd")))
    score = F.when(F.trim("result").rlike(SCORE_PATTERN), F.struct(score_goals(F.trim("result"), 1).alias("home"), score_goals(F.trim("result"), 2).alias("away")))
    lines = match_feed.select(date.alias("match_date"), plain_name("home_team").alias("home"), plain_name("away_team").alias("away"),
                              score.alias("score"), F.struct("loaded_at", "file_name", "line_no").alias("at")).where("match_date IS NOT NULL")
    matches = lines.groupBy("match_date", "home", "away").agg(
        F.max_by("score", F.when(F.col("score").isNotNull(), F.col("at"))).alias("last"), F.count("*").alias("lines"), F.count_distinct("score").alias("scores"))
    names = standings_feed.where("team IS NOT NULL").groupBy(plain_name("team").alias("team")).agg(F.max(F.trim("team")).alias("name"))
    named = matches.join(names.toDF("home", "home_team"), "home").join(names.toDF("away", "away_team"), "away")
    return named.select("match_date", "home_team", "away_team", F.col("last.home").alias("home_goals"), F.col("last.away").alias("away_goals"), "lines", "scores")


def league_table_by_matchday(fact: DataFrame, teams: DataFrame) -> DataFrame:
    """Every competition's table after each of its match days: totals so far and position of each of its teams, also
    those that did not play that day or have not played yet.  On a season's last match day it is the final table."""
    scored = fact.where("home_goals_scored IS NOT NULL AND away_goals_scored IS NOT NULL")
    won, drawn = F.col("goals_for") > F.col("goals_against"), F.col("goals_for") == F.col("goals_against")
    sides = team_sides(scored).select(season_of("date_id").alias("season"), F.floor((F.col("team_id") - 1) / 20).cast("bigint").alias("competition"),
                                      F.col("date_id").alias("match_day"), "team_id", "goals_for", (F.col("goals_for") - F.col("goals_against")).alias("goal_diff"),
                                      F.when(won, 3).when(drawn, 1).otherwise(0).alias("points"))
    league, figures = ["season", "competition"], ["played", "points", "goals_for", "goal_diff"]
    daily = sides.groupBy(*league, "match_day", "team_id").agg(F.count("*").alias("played"), *(F.sum(c).alias(c) for c in figures[1:]))
    # A league has some twenty teams, so this has one row for each row of the result.
    every = daily.select(*league, "team_id").distinct().join(daily.select(*league, "match_day").distinct(), league)
    so_far = Window.partitionBy("season", "team_id").orderBy("match_day").rowsBetween(Window.unboundedPreceding, 0)
    totals = every.join(daily, [*league, "match_day", "team_id"], "left").select(
        *league, "match_day", "team_id", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c) for c in figures))
    order = Window.partitionBy(*league, "match_day").orderBy(F.desc("points"), F.desc("goal_diff"), F.desc("goals_for"), "team_name", "team_id")
    return totals.join(teams.select("team_id", "team_name"), "team_id", "left").select(
        *league, "match_day", "team_id", "team_name", F.row_number().over(order).alias("position"), *figures)


FIGURES = ["appearances", "goals", "penalties"]


def _stints(player_feed: DataFrame, *more: Column) -> DataFrame:
    """The highest figures of each player with one team and shirt number in a season, for each value of ``more``."""
    named = player_feed.dropna(subset=["team", "jersey_no", "player"]).where(plain_name("player") != PLACEHOLDER)
    return named.groupBy(season_of("feed_date").alias("season"), plain_name("team").alias("team"), "jersey_no", plain_name("player").alias("name"), *more).agg(
        F.max(F.trim("player")).alias("player"), *(F.max(c).alias(c) for c in FIGURES))


def player_season_totals(player_feed: DataFrame) -> DataFrame:
    """Every player's totals of each season, added up over teams and shirt numbers, and ranked as attackers.

    Delivered figures only grow while a player stays with a team and number, so the highest of each counts.
    Namesakes are one player here; placeholders and rows without team, number or name don't count."""
    stints = _stints(player_feed)
    totals = stints.groupBy("season", "name").agg(F.max("player").alias("player"), F.count_distinct("team").alias("teams"), *(F.sum(c).alias(c) for c in FIGURES))
    rated = totals.withColumn("goals_per_appearance", safe_ratio("goals", "appearances")).withColumn("penalties_ratio", safe_ratio("penalties", "goals"))
    # Numbered through all seasons, so that no season is sorted in one task; each season then starts at 1 again.
    numbered = number_rows(rated, [F.col("season").asc(), *attacker_order()[:-1], F.col("player").asc()], "number")
    firsts = numbered.groupBy("season").agg(F.min("number").alias("first"))
    return numbered.join(F.broadcast(firsts), "season").select(
        "season", "player", "teams", *FIGURES, "goals_per_appearance", "penalties_ratio", (F.col("number") - F.col("first") + 1).cast("int").alias("rank"))


def player_monthly_totals(player_feed: DataFrame) -> DataFrame:
    """Every player's appearances, goals and penalties of each month with a delivery, and the rank among its players.

    Delivered figures are those of the season so far, so a month's are its highest minus those of the months before,
    for each team and shirt number; they count in the month in which they were first delivered."""
    monthly = _stints(player_feed, F.year("feed_date").alias("year"), F.month("feed_date").alias("month"))
    stint = Window.partitionBy("season", "team", "jersey_no", "name").orderBy("year", "month")
    until = lambda c, last: F.coalesce(F.max(c).over(stint.rowsBetween(Window.unboundedPreceding, last)), F.lit(0))
    gained = monthly.select("season", "year", "month", "name", F.max("player").over(Window.partitionBy("season", "name")).alias("player"),
                            *((until(c, 0) - until(c, -1)).alias(c) for c in FIGURES))
    totals = gained.groupBy("year", "month", "player").agg(*(F.sum(c).alias(c) for c in FIGURES))
    order = [F.col("year").asc(), F.col("month").asc(), F.col("goals").desc(), F.col("appearances").asc(), F.col("penalties").asc(), F.col("player").asc()]
    numbered = number_rows(totals, order, "number")
    firsts = numbered.groupBy("year", "month").agg(F.min("number").alias("first"))
    return numbered.join(F.broadcast(firsts), ["year", "month"]).select("year", "month", "player", *FIGURES, (F.col("number") - F.col("first") + 1).cast("int").alias("rank"))
