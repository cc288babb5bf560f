"""Fact loads: the match fact (delta append) and the player fact (rollup and keyed merge)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import safe_ratio, score_goals
from touchline.operators.ingest import first_delivery_rows, merge_latest
from touchline.operators.keys import max_key, number_rows
from touchline.schemas import MATCH_FACT_COLUMNS, PLAYER_FACT_COLUMNS

MATCH_FACT_KEY = ["home_team_id", "away_team_id", "match_date"]
PLAYER_FACT_KEY = ["player_id", "team_id", "pos_id"]

def _match_order() -> list:
    """Numbering order of the matches loaded on one day; a NULL score sorts first."""
    return [F.col("match_date").asc(), F.col("home_team_id").asc(), F.col("away_team_id").asc(),
            F.col("result").asc_nulls_first()]


def resolve_match_teams(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Swap both team names for ids (the team dimension in two roles) and attach the home
    team's ground.  Names compare exactly; rows with an unknown or NULL team drop out."""
    home = teams.select(F.col("team_name").alias("home_team"), F.col("team_id").alias("home_team_id"),
                        "stadium_id")
    away = teams.select(F.col("team_name").alias("away_team"), F.col("team_id").alias("away_team_id"))
    return matches.join(home, "home_team").join(away, "away_team")


def match_rejects(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Operational match rows that can never reach the fact: a team name with no team row.
    reason says which side failed: 'home', 'away' or 'both'."""
    names = teams.select(F.col("team_name"), F.lit(True).alias("_known"))
    flagged = (matches
               .join(names.withColumnRenamed("team_name", "home_team").withColumnRenamed("_known", "_home_ok"),
                     "home_team", "left")
               .join(names.withColumnRenamed("team_name", "away_team").withColumnRenamed("_known", "_away_ok"),
                     "away_team", "left"))
    home_bad, away_bad = F.col("_home_ok").isNull(), F.col("_away_ok").isNull()
    reason = (F.when(home_bad & away_bad, F.lit("both")).when(home_bad, F.lit("home"))
              .when(away_bad, F.lit("away")))
    return (flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*matches.columns, "reason"))


def _fact_columns(rows: DataFrame, *ids: str) -> DataFrame:
    return rows.select(
        *ids, "home_team_id", "away_team_id", F.col("match_date").alias("date_id"),
        F.col("stadium_id").cast("bigint"),
        score_goals("result", 1).alias("home_goals_scored"),
        score_goals("result", 2).alias("away_goals_scored"), "result")


def played_matches(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """The rows of ``match_fact_history`` without their ids, so without a global sort: enough for
    every report that only adds matches up."""
    return _fact_columns(first_delivery_rows(resolve_match_teams(matches, teams), MATCH_FACT_KEY, "delivery_day"))


def match_fact_history(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """The match fact after appending every delivery day in order, computed in one pass.

    On its first delivery day every stored row of a match (home id, away id, date) loads;
    later rows of that match never do.  Ids follow the day, then the daily numbering order,
    which is exactly "previous maximum + rank within the day".
    """
    return number_matches(resolve_match_teams(matches, teams))


def number_matches(resolved: DataFrame) -> DataFrame:
    """The match fact from matches with team ids: the rows of each match's first delivery day, numbered."""
    first = first_delivery_rows(resolved, MATCH_FACT_KEY, "delivery_day")
    numbered = number_rows(first, [F.col("delivery_day").asc()] + _match_order(), "match_id")
    return _fact_columns(numbered, "match_id")


def append_matches(fact: DataFrame, candidates: DataFrame, teams: DataFrame, last_id: int | None = None) -> DataFrame:
    """New fact rows for one day: resolvable candidates whose (home, away, date) is not yet in
    the fact, numbered after the current maximum.  The caller appends them.  With ``last_id``, the
    highest id given so far, ``fact`` needs to hold only the days of the candidates."""
    resolved = resolve_match_teams(candidates, teams)
    loaded = fact.select(F.col("home_team_id"), F.col("away_team_id"), F.col("date_id").alias("match_date"))
    fresh = resolved.join(loaded, MATCH_FACT_KEY, "left_anti")
    numbered = number_rows(fresh, _match_order(), "match_id", start=max_key(fact, "match_id") if last_id is None else last_id)
    return _fact_columns(numbered, "match_id").select(*MATCH_FACT_COLUMNS)


def team_sides(fact: DataFrame) -> DataFrame:
    """Each fact row twice, once from each team's side:
    (team_id, side, date_id, goals_for, goals_against)."""
    home = fact.select(F.col("home_team_id").alias("team_id"), F.lit("home").alias("side"), "date_id",
                       F.col("home_goals_scored").alias("goals_for"),
                       F.col("away_goals_scored").alias("goals_against"))
    away = fact.select(F.col("away_team_id").alias("team_id"), F.lit("away").alias("side"), "date_id",
                       F.col("away_goals_scored").alias("goals_for"),
                       F.col("home_goals_scored").alias("goals_against"))
    return home.unionByName(away)


# ---- player fact ---------------------------------------------------------------------------

def with_ratios(totals: DataFrame) -> DataFrame:
    """Add goals per appearance and penalties per goal (decimal(10,4), half up, 0 for a zero
    denominator) and order the columns as the player fact."""
    return (totals
            .withColumn("goals_per_appearance", safe_ratio("goals", "appearances"))
            .withColumn("penalties_ratio", safe_ratio("penalties", "goals"))
            .select(*PLAYER_FACT_COLUMNS))


def player_totals(player_stats: DataFrame) -> DataFrame:
    """Totals of the stored rows of each name: (player_name, appearances, goals, penalties).  Repeated rows count each
    time."""
    return _summed(player_stats.where(F.col("player").isNotNull()).withColumnRenamed("player", "player_name"))


def add_totals(totals: DataFrame, more: DataFrame) -> DataFrame:
    """Stored totals with those of new rows added."""
    return _summed(totals.unionByName(more))


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("player_name").agg(*(F.sum(c).alias(c) for c in ("appearances", "goals", "penalties")))


def credit_totals(totals: DataFrame, player_dim: DataFrame) -> DataFrame:
    """Each name's totals under its current team and position, whatever teams the rows named."""
    current = player_dim.where("is_current").select(
        "player_id", "player_name", F.col("curr_team_id").alias("team_id"), F.col("curr_pos_id").alias("pos_id"))
    return current.join(totals, "player_name").select("player_id", "team_id", "pos_id", "appearances", "goals", "penalties")


def player_stats_rollup(player_stats: DataFrame, player_dim: DataFrame) -> DataFrame:
    """Totals of every stored row of each current member, credited to its current team and position.  Rows are summed
    per name first, so a name with many rows is combined map-side before the join."""
    return credit_totals(player_totals(player_stats), player_dim)


def merge_player_fact(fact: DataFrame, totals: DataFrame) -> DataFrame:
    """Keyed merge on (player, team, position): matched rows are overwritten with the fresh
    totals, new keys inserted, other fact rows kept."""
    return merge_latest(fact.select(*PLAYER_FACT_COLUMNS), with_ratios(totals), PLAYER_FACT_KEY)


def running_player_totals(player_stats: DataFrame) -> DataFrame:
    """Each player's totals over the rows stored so far, for every day on which the player got new ones:
    (player_name, day, appearances, goals, penalties)."""
    daily = (player_stats.where(F.col("player").isNotNull()).groupBy(F.col("player").alias("player_name"), F.col("loaded_on").alias("day"))
             .agg(F.sum("appearances").alias("appearances"), F.sum("goals").alias("goals"), F.sum("penalties").alias("penalties")))
    so_far = Window.partitionBy("player_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("player_name", "day", *(F.sum(c).over(so_far).alias(c) for c in ("appearances", "goals", "penalties")))


def player_fact_spans(totals: DataFrame, player_dim: DataFrame) -> DataFrame:
    """Every state of every player fact row: the fact's columns, ``valid_from`` and ``valid_to`` (NULL: still valid).

    On each day the rollup holds, for every member, its current team and position with the totals of that day, and
    the merge overwrites that key.  So each running total belongs to the version valid on its day, and stays in the
    fact until the same key is overwritten.  The fact of any day is one filter (``fact_as_of``).  Totals meet
    versions inside one window per name, which holds one row per delivery day and version at most."""
    key = F.struct("player_id", F.col("curr_team_id").alias("team_id"), F.col("curr_pos_id").alias("pos_id"))
    versions = player_dim.select("player_name", F.col("valid_from").alias("day"), F.lit(0).alias("kind"), key.alias("key"))
    upto = Window.partitionBy("player_name").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, 0)
    states = (versions.unionByName(totals.withColumn("kind", F.lit(1)), allowMissingColumns=True)
              .withColumn("key", F.last("key", ignorenulls=True).over(upto)).where("kind = 1 AND key IS NOT NULL"))
    overwritten = F.lead("day").over(Window.partitionBy("player_name", *PLAYER_FACT_KEY).orderBy("day"))  # by name, as above: no further shuffle
    rows = states.select("player_name", "key.*", "appearances", "goals", "penalties", "day").withColumn("valid_to", overwritten)
    spans = rows.withColumn("goals_per_appearance", safe_ratio("goals", "appearances")).withColumn("penalties_ratio", safe_ratio("penalties", "goals"))
    return spans.select(*PLAYER_FACT_COLUMNS, F.col("day").alias("valid_from"), "valid_to")


def fact_as_of(spans: DataFrame, day=None) -> DataFrame:
    """The player fact as it stood after ``day`` (default: now)."""
    if day is None:
        return spans.where("valid_to IS NULL").select(*PLAYER_FACT_COLUMNS)
    day = F.lit(day).cast("date")
    return spans.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))).select(*PLAYER_FACT_COLUMNS)


def mark_current(fact: DataFrame, player_dim: DataFrame, day) -> DataFrame:
    """``fact`` with ``is_current``: whether the player's version valid on ``day`` has the row's team and position."""
    day = F.lit(day).cast("date")
    valid = player_dim.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))).select(
        "player_id", F.col("curr_team_id").alias("team_id"), F.col("curr_pos_id").alias("pos_id"), F.lit(True).alias("is_current"))
    return fact.join(valid, PLAYER_FACT_KEY, "left").withColumn("is_current", F.coalesce("is_current", F.lit(False)))


def player_fact_history(player_stats: DataFrame, player_dim: DataFrame) -> DataFrame:
    """The player fact after merging every delivery day's rollup in order, in one pass."""
    return fact_as_of(player_fact_spans(running_player_totals(player_stats), player_dim))


def player_fact_changes(spans: DataFrame) -> DataFrame:
    """What each night changed in the player fact, from its states: (change_day, player_id, team_id, pos_id, change,
    appearances, goals, penalties), ``insert`` for a new row and ``update`` for other totals.  Applied in order of days
    they give the fact of any day; a row overwritten with equal totals is no change."""
    totals = F.struct("appearances", "goals", "penalties")
    states = spans.withColumn("before", F.lag(totals).over(Window.partitionBy(*PLAYER_FACT_KEY).orderBy("valid_from")))
    changed = F.col("before").isNull() | ~F.col("before").eqNullSafe(totals)
    return states.where(changed).select(
        F.col("valid_from").alias("change_day"), *PLAYER_FACT_KEY, F.when(F.col("before").isNull(), "insert").otherwise("update").alias("change"),
        "appearances", "goals", "penalties")
