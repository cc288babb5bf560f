"""Static dimensions: stadium, team, position and date, and their extension with new members.

Dimensions here stay small relative to the facts, but they still grow with the number of
competitions, so no join below forces a broadcast: adaptive execution broadcasts a side
only after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import date_parts, trimmed_int
from touchline.operators.keys import max_key, number_rows


def stadium_dim(stadium_list: DataFrame) -> DataFrame:
    """One row per listed ground; shared grounds keep separate ids even when names are equal."""
    return stadium_list.select(F.col("stadium_id").cast("bigint"), "stadium_name")


def _position_ids(standings: DataFrame, stadiums: DataFrame) -> DataFrame:
    """(team, id, loaded_on) for stored rows whose trimmed pos is an integer naming a ground."""
    ids = (standings.where(F.col("team").isNotNull())
           .select("team", trimmed_int("pos").cast("bigint").alias("id"), "loaded_on")
           .where(F.col("id").isNotNull()))
    return ids.join(stadiums.select(F.col("stadium_id").cast("bigint").alias("id")), "id", "left_semi")


def team_dim(standings: DataFrame, stadiums: DataFrame) -> DataFrame:
    """A team's stored league position becomes both its team id and its stadium id.

    When several teams claim one id, the team whose claim was loaded earliest wins, ties by
    team name in code-point order.  Whether the ground is truly the team's home is not checked.
    """
    claims = (_position_ids(standings, stadiums)
              .groupBy("team", "id").agg(F.min("loaded_on").alias("first_loaded")))
    winner = F.min(F.struct("first_loaded", "team")).alias("winner")
    return (claims.groupBy("id").agg(winner)
            .select(F.col("id").alias("team_id"), F.col("winner.team").alias("team_name"),
                    F.col("id").alias("stadium_id")))


def team_dim_conflicts(standings: DataFrame, stadiums: DataFrame, teams: DataFrame) -> DataFrame:
    """Stored team names that got no team id, with the reason.

    'bad_pos'    no stored pos of the team is an integer;
    'no_stadium' integers exist but none names a ground;
    'taken'      another team holds the id; taken_by names the holder of its smallest such id.
    """
    stored = standings.where(F.col("team").isNotNull())
    unplaced = (stored.select("team").distinct()
                .join(teams.select(F.col("team_name").alias("team")), "team", "left_anti"))
    integers = (stored.select("team", trimmed_int("pos").alias("id")).where(F.col("id").isNotNull())
                .groupBy("team").agg(F.count(F.lit(1)).alias("n_int")))
    grounds = _position_ids(stored, stadiums).groupBy("team").agg(F.min("id").alias("min_id"))
    holders = teams.select(F.col("team_id").alias("min_id"), F.col("team_name").alias("holder"))
    joined = (unplaced.join(integers, "team", "left").join(grounds, "team", "left")
              .join(holders, "min_id", "left"))
    reason = (F.when(F.col("n_int").isNull(), F.lit("bad_pos"))
              .when(F.col("min_id").isNull(), F.lit("no_stadium"))
              .otherwise(F.lit("taken")))
    return joined.select("team", reason.alias("reason"),
                         F.when(reason == "taken", F.col("holder")).alias("taken_by"))


def pos_dim(player_stats: DataFrame) -> DataFrame:
    """Distinct positions, NULL included as its own row, numbered 1..n: NULL first, then
    code-point order, so case matters.  The NULL row never matches a player."""
    positions = player_stats.select(F.col("position").alias("pos_name")).distinct()
    return number_rows(positions, [F.col("pos_name").asc_nulls_first()], "pos_id", id_type="int") \
        .select("pos_id", "pos_name")


def extend_pos_dim(dim: DataFrame, player_stats: DataFrame) -> DataFrame:
    """Add positions not yet in ``dim`` (NULL included) with ids after the current maximum,
    in code-point order; existing ids and names never change."""
    seen = player_stats.select(F.col("position").alias("pos_name")).distinct()
    fresh = seen.join(dim, seen["pos_name"].eqNullSafe(dim["pos_name"]), "left_anti")
    numbered = number_rows(fresh, [F.col("pos_name").asc_nulls_first()], "pos_id",
                           start=max_key(dim, "pos_id"), id_type="int")
    return dim.select("pos_id", "pos_name").unionByName(numbered.select("pos_id", "pos_name"))


def date_dim(matches: DataFrame) -> DataFrame:
    """One row per distinct non-NULL match day, with year, month and day.  Not a calendar."""
    days = matches.select(F.col("match_date").alias("date_id")).where(F.col("date_id").isNotNull()).distinct()
    return days.select("date_id", *date_parts("date_id"))


def extend_date_dim(dim: DataFrame, matches: DataFrame) -> DataFrame:
    """Add match days not yet in ``dim``; existing rows never change."""
    fresh = date_dim(matches).join(dim.select("date_id"), "date_id", "left_anti")
    return dim.unionByName(fresh)
