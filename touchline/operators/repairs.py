"""Repairs of published tables: teams and players listed under several spellings become one, and the match fact takes
the trusted results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import season_of
from touchline.operators.keys import max_key, number_rows
from touchline.operators.scd import PLAYER_DIM_COLUMNS
from touchline.operators.seasons import plain_name

MATCH = ["date_id", "home_team_id", "away_team_id"]


def merged_teams(teams: DataFrame) -> DataFrame:
    """One row per team under all its spellings: (name, team_id, team_name, stadium_id), ``name`` as it is compared and
    the rest of the row with the smallest id."""
    first = F.min_by(F.struct("team_id", "team_name", "stadium_id"), "team_id")
    return teams.groupBy(plain_name("team_name").alias("name")).agg(first.alias("team")).select("name", "team.*")


def with_team_ids(results: DataFrame, teams: DataFrame) -> DataFrame:
    """Trusted results with the ids of both teams and the home team's ground; matches of a team without id drop out."""
    known = merged_teams(teams)
    home = known.select(F.col("name").alias("home"), F.col("team_id").alias("home_team_id"), "stadium_id")
    away = known.select(F.col("name").alias("away"), F.col("team_id").alias("away_team_id"))
    named = results.withColumn("home", plain_name("home_team")).withColumn("away", plain_name("away_team"))
    return named.join(home, "home").join(away, "away").drop("home", "away")


def repair_match_fact(fact: DataFrame, results: DataFrame, teams: DataFrame) -> DataFrame:
    """The match fact with one row per trusted result and its goals.

    A match keeps its smallest id; matches that the fact lacks are numbered on from its highest.  ``action`` says whether
    a match was ``added``, ``changed`` (other goals, or several rows) or ``kept``.  Repairing the result changes nothing."""
    merged = merged_teams(teams)
    ids = teams.select("team_id", plain_name("team_name").alias("name")).join(merged.select("name", F.col("team_id").alias("kept_id")), "name").drop("name")
    loaded = (fact.join(ids.toDF("home_team_id", "home"), "home_team_id").join(ids.toDF("away_team_id", "away"), "away_team_id")
              .groupBy("date_id", F.col("home").alias("home_team_id"), F.col("away").alias("away_team_id"))
              .agg(F.min("match_id").alias("match_id"), F.count("*").alias("rows"),
                   F.first(F.struct("home_goals_scored", "away_goals_scored")).alias("was")))
    now = with_team_ids(results, teams).select(
        F.col("match_date").alias("date_id"), "home_team_id", "away_team_id", F.col("stadium_id").cast("bigint"),
        F.col("home_goals").alias("home_goals_scored"), F.col("away_goals").alias("away_goals_scored"))
    same = (F.col("rows") == 1) & F.col("was").eqNullSafe(F.struct("home_goals_scored", "away_goals_scored"))
    both = now.join(loaded, MATCH, "left").withColumn(
        "action", F.when(F.col("match_id").isNull(), "added").when(same, "kept").otherwise("changed")).drop("rows", "was")
    added = number_rows(both.where("match_id IS NULL").drop("match_id"), [F.col(c).asc() for c in MATCH], "match_id", start=max_key(fact, "match_id"))
    return both.where("match_id IS NOT NULL").unionByName(added).select(
        "match_id", "home_team_id", "away_team_id", "date_id", "stadium_id", "home_goals_scored", "away_goals_scored", "action")


def merged_players(player_dim: DataFrame) -> DataFrame:
    """Which member each player id belongs to: (player_id, kept_player_id, player_name, members).  Members whose names
    differ only in case or outer spaces are one, under the smallest id and the last spelling in code-point order."""
    of_name = Window.partitionBy("name")
    members = player_dim.groupBy("player_id").agg(F.max("player_name").alias("player_name")).withColumn("name", plain_name("player_name"))
    return members.select("player_id", F.min("player_id").over(of_name).alias("kept_player_id"), F.max(F.trim("player_name")).over(of_name).alias("player_name"),
                          F.count("*").over(of_name).alias("members"))


def repair_player_dim(player_dim: DataFrame, players: DataFrame) -> DataFrame:
    """One continuous history per member of ``merged_players``.

    The versions of all its ids follow each other by their first day; of several on one day that of the largest id
    counts, and a version like the one before it is none."""
    state = F.struct("curr_team_id", "curr_pos_id")
    days = (player_dim.select("player_id", "valid_from", state.alias("state")).join(players, "player_id")
            .groupBy("kept_player_id", "player_name", "members", "valid_from").agg(F.max_by("state", "player_id").alias("state")))
    in_order = Window.partitionBy("kept_player_id").orderBy("valid_from")
    before = F.lag("state").over(in_order)
    changes = days.withColumn("same", F.coalesce(before.eqNullSafe(F.col("state")) & before.isNotNull(), F.lit(False))).where("NOT same")
    until = F.lead("valid_from").over(in_order)
    return changes.select(
        F.col("kept_player_id").alias("player_id"), F.row_number().over(in_order).alias("version"), "player_name",
        before["curr_team_id"].alias("prev_team_id"), "state.curr_team_id", before["curr_pos_id"].alias("prev_pos_id"), "state.curr_pos_id",
        "valid_from", until.alias("valid_to"), until.isNull().alias("is_current"), "members").select(*PLAYER_DIM_COLUMNS, "members")


def missing_results(results: DataFrame, teams: DataFrame) -> DataFrame:
    """Matches of a full double round robin for which no score ever came.

    In each season in which one of its teams has a match, every team of a competition meets each other one at home and
    away.  ``match_date`` is the first day on which the match is known without goals, NULL if it is not known at all."""
    competition = lambda team: F.floor((F.col(team) - 1) / 20).cast("bigint")
    played = with_team_ids(results, teams).withColumn("season", season_of("match_date"))
    active = (played.select("season", competition("home_team_id").alias("competition"))
              .union(played.select("season", competition("away_team_id"))).distinct())
    team = merged_teams(teams).select(competition("team_id").alias("competition"), "team_id", "team_name")
    # At most twenty teams share a competition.
    pairs = team.toDF("competition", "home_team_id", "home_team").join(team.toDF("competition", "away_team_id", "away_team"), "competition").where(
        "home_team_id <> away_team_id")
    scored = F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    known = played.groupBy("season", "home_team_id", "away_team_id").agg(F.max(scored).alias("scored"), F.min("match_date").alias("match_date"))
    return active.join(pairs, "competition").join(known, ["season", "home_team_id", "away_team_id"], "left").where("scored IS NOT TRUE").select(
        "season", "competition", "home_team_id", "home_team", "away_team_id", "away_team", "match_date")
