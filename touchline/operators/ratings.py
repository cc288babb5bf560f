"""Team ratings that allow for the strength of the opponents met."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import season_of
from touchline.operators.facts import team_sides
from touchline.session import materialize

ACCURACY = 1e-9


def team_strength(fact: DataFrame, teams: DataFrame, day) -> DataFrame:
    """Ratings after ``day``, from the scored matches of its season so far.  They average 0.5.

    Each rating solves: rating * (2 + played) = 1 + (won - lost) / 2 + the sum of the opponents' ratings.  Written as
    ratings = own + weights * ratings, the solution is the sum of own, weights * own, weights^2 * own and so on.  Each step
    squares the weights and so doubles the number of terms summed; they shrink at least by played / (2 + played).  The
    weights have a row for each pair of teams that are linked through their opponents."""
    day = F.lit(day).cast("date")
    scored = fact.where((F.col("date_id") <= day) & (season_of("date_id") == season_of(day))
                        & F.col("home_goals_scored").isNotNull() & F.col("away_goals_scored").isNotNull())
    won, lost = F.col("goals_for") > F.col("goals_against"), F.col("goals_for") < F.col("goals_against")
    record = materialize(team_sides(scored).groupBy("team_id").agg(
        F.count("*").alias("played"), F.count_if(won).alias("won"), F.count_if(lost).alias("lost"),
        (F.count("*") + 2 * F.count_if(won) - F.count_if(lost)).alias("points")), "team-records")
    most = record.agg(F.max("played")).first()[0] or 0
    met = scored.select(F.col("home_team_id").alias("team_id"), F.col("away_team_id").alias("other")).union(scored.select("away_team_id", "home_team_id"))
    share = 1 / (2 + F.col("played"))
    weights = materialize(met.groupBy("team_id", "other").agg(F.count("*").alias("n")).join(record, "team_id")
                          .select("team_id", "other", (F.col("n") * share).alias("weight")), "rating-weights")
    ratings = record.select("team_id", ((1 + (F.col("won") - F.col("lost")) / 2) * share).alias("rating"))
    terms = math.log(ACCURACY) / math.log(most / (2 + most)) if most else 1
    for _ in range(math.ceil(math.log2(max(terms, 1)))):
        through = weights.join(ratings.withColumnRenamed("team_id", "other"), "other").select("team_id", (F.col("weight") * F.col("rating")).alias("rating"))
        ratings = materialize(ratings.union(through).groupBy("team_id").agg(F.sum("rating").alias("rating")), "ratings")
        onward = weights.select(F.col("team_id").alias("other"), F.col("other").alias("last"), F.col("weight").alias("next"))
        weights = materialize(weights.join(onward, "other").groupBy("team_id", F.col("last").alias("other"))
                              .agg(F.sum(F.col("weight") * F.col("next")).alias("weight")), "rating-weights")
    return record.join(ratings, "team_id").join(teams.select("team_id", "team_name"), "team_id", "left").select(
        "team_id", "team_name", "played", "won", "lost", "points", "rating")
