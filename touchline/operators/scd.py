"""Type-6 player dimension (types 1, 2 and 3 combined) keyed by player name.

Snapshot
    For a day d, each player's top stored row among rows loaded on or before d: most
    appearances (NULL last), then team, position and shirt number ascending (NULL last).
    The top row is chosen before the team and position lookups, so a player whose top row
    names an unknown team or position is absent from that day's snapshot.

One step (``scd6_apply``)
    Names without a member get fresh ids after the current maximum, numbered by name.
    Current members whose team or position differs are closed as of the day and reopened
    as version + 1 carrying both previous ids.  Members missing from the snapshot stay.

Many days at once (``extend_history``)
    The top row only changes on days the player has new stored rows, so the history is
    driven by per-(name, day) events instead of one snapshot per day.  A running minimum
    gives each event's top row, and versions are the runs of equal (team, position) among
    the present events, a gaps-and-islands window per name.  Rows are pre-aggregated per
    (name, day) first, so a name with very many rows costs one row per day in the window.
    The result equals applying ``scd6_apply`` day after day.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.keys import max_key, number_rows
from touchline.session import materialize
from touchline.schemas import PLAYER_DIM, PLAYER_DIM_COLUMNS

FAR_FUTURE = "9999-12-31"

# Type of the top-row struct kept per player between loads (see top_row_order).
TOP_ROW_DDL = ("struct<a_null:boolean,neg_app:bigint,t_null:boolean,t_key:string,p_null:boolean,p_key:string,"
               "j_null:boolean,j_key:int,team:string,position:string,jersey_no:int>")


def as_date(day) -> datetime.date:
    """A date given as a date or as ISO text."""
    return day if isinstance(day, datetime.date) else datetime.date.fromisoformat(str(day))


def top_row_order() -> Column:
    """Struct whose minimum is the top row (see module docstring), carrying the row's fields."""
    return F.struct(
        F.col("appearances").isNull().alias("a_null"),
        (-F.coalesce(F.col("appearances").cast("bigint"), F.lit(0))).alias("neg_app"),
        F.col("team").isNull().alias("t_null"), F.coalesce(F.col("team"), F.lit("")).alias("t_key"),
        F.col("position").isNull().alias("p_null"), F.coalesce(F.col("position"), F.lit("")).alias("p_key"),
        F.col("jersey_no").isNull().alias("j_null"), F.coalesce(F.col("jersey_no"), F.lit(0)).alias("j_key"),
        F.col("team"), F.col("position"), F.col("jersey_no"))


def _resolve(tops: DataFrame, teams: DataFrame, positions: DataFrame) -> DataFrame:
    """Attach team_id and pos_id of a top row; ``present`` when both resolve (NULL never does)."""
    team_ids = teams.select(F.col("team_name").alias("top_team"), "team_id")
    pos_ids = positions.where(F.col("pos_name").isNotNull()).select(F.col("pos_name").alias("top_position"), "pos_id")
    return (tops.join(team_ids, "top_team", "left").join(pos_ids, "top_position", "left")
            .withColumn("present", F.col("team_id").isNotNull() & F.col("pos_id").isNotNull()))


def snapshot(player_stats: DataFrame, teams: DataFrame, positions: DataFrame, day=None) -> DataFrame:
    """The snapshot of one day (default: every stored row): one row per present player with
    the top row's team_id, pos_id and jersey_no."""
    rows = player_stats.where(F.col("player").isNotNull())
    if day is not None:
        rows = rows.where(F.col("loaded_on") <= F.lit(day).cast("date"))
    tops = (rows.groupBy(F.col("player").alias("player_name")).agg(F.min(top_row_order()).alias("top"))
            .select("player_name", F.col("top.team").alias("top_team"),
                    F.col("top.position").alias("top_position"), F.col("top.jersey_no").alias("jersey_no")))
    return (_resolve(tops, teams, positions).where("present")
            .select("player_name", F.col("team_id").cast("bigint"), F.col("pos_id").cast("int"), "jersey_no"))


def snapshot_events(player_stats: DataFrame, teams: DataFrame, positions: DataFrame,
                    prior_tops: DataFrame | None = None) -> DataFrame:
    """Snapshot changes per (player_name, day) for every day a player got stored rows.

    Columns: player_name, day, team_id, pos_id, jersey_no, present, top.  ``prior_tops``
    (player_name, top) carries the top rows of earlier days when only new rows are given.
    """
    rows = player_stats.where(F.col("player").isNotNull())
    daily = rows.groupBy(F.col("player").alias("player_name"), F.col("loaded_on").alias("day")) \
        .agg(F.min(top_row_order()).alias("best"))
    if prior_tops is not None:
        seed = prior_tops.select("player_name", F.lit(None).cast("date").alias("day"), F.col("top").alias("best"))
        daily = seed.unionByName(daily)
    upto = Window.partitionBy("player_name").orderBy(F.col("day").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    running = daily.withColumn("top", F.min("best").over(upto)).where(F.col("day").isNotNull())
    return resolve_tops(running, teams, positions)


def resolve_tops(tops: DataFrame, teams: DataFrame, positions: DataFrame) -> DataFrame:
    """Snapshot changes from the top rows (player_name, day, top)."""
    named = tops.select("player_name", "day", "top", F.col("top.team").alias("top_team"),
                        F.col("top.position").alias("top_position"), F.col("top.jersey_no").alias("jersey_no"))
    return (_resolve(named, teams, positions)
            .select("player_name", "day", F.col("team_id").cast("bigint"), F.col("pos_id").cast("int"),
                    "jersey_no", "present", "top"))


def empty_dimension(spark) -> DataFrame:
    return spark.createDataFrame([], PLAYER_DIM)


def extend_history(dimension: DataFrame, events: DataFrame) -> DataFrame:
    """Apply every present event, day by day, to ``dimension``; returns the new dimension.

    Events must be for days on or after the latest valid_from of ``dimension``; an earlier
    day is rejected.
    """
    latest = dimension.agg(F.max("valid_from")).first()[0]
    if latest is not None:
        first = events.agg(F.min("day")).first()[0]
        if first is not None and first < latest:
            raise ValueError(f"as_of {first} is earlier than the latest valid_from {latest}")
    current = dimension.where("is_current").select(
        "player_name", F.col("valid_from").alias("day"), F.lit(0).alias("kind"), "player_id",
        F.col("version").alias("base_version"), F.col("curr_team_id").alias("team_id"),
        F.col("curr_pos_id").alias("pos_id"), "prev_team_id", "prev_pos_id")
    present = events.where("present").select(
        "player_name", "day", F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("player_id"),
        F.lit(None).cast("int").alias("base_version"), "team_id", "pos_id",
        F.lit(None).cast("bigint").alias("prev_team_id"), F.lit(None).cast("int").alias("prev_pos_id"))
    seq = Window.partitionBy("player_name").orderBy("day", "kind")
    ids = F.struct("team_id", "pos_id")
    # A present event opens a version when it is the first state or its ids differ.
    states = (current.unionByName(present)
              .withColumn("_before", F.lag(ids).over(seq))
              .where((F.col("kind") == 0) | F.col("_before").isNull() | (F.col("_before") != ids))
              .drop("_before"))
    whole = Window.partitionBy("player_name")
    runs = (states
            .withColumn("_base", F.max("base_version").over(whole))
            .withColumn("_known_id", F.max("player_id").over(whole))
            .withColumn("_n", F.row_number().over(seq))
            .withColumn("_next", F.lead("day").over(seq))
            .withColumn("_prev_ids", F.lag(ids).over(seq)))
    version = F.when(F.col("_base").isNull(), F.col("_n")).otherwise(F.col("_base") + F.col("_n") - 1)
    rows = runs.select(
        "player_name", "kind", "_known_id", version.cast("int").alias("version"),
        F.when(F.col("kind") == 0, F.col("prev_team_id")).otherwise(F.col("_prev_ids.team_id")).alias("prev_team_id"),
        F.col("team_id").alias("curr_team_id"),
        F.when(F.col("kind") == 0, F.col("prev_pos_id")).otherwise(F.col("_prev_ids.pos_id")).alias("prev_pos_id"),
        F.col("pos_id").alias("curr_pos_id"),
        F.col("day").alias("valid_from"), F.col("_next").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"))
    # Ids for names without a member: after the current maximum, by first day, then name.
    newcomers = (rows.where(F.col("_known_id").isNull() & (F.col("version") == 1))
                 .select("player_name", F.col("valid_from").alias("first_day")))
    numbered = number_rows(newcomers, [F.col("first_day").asc(), F.col("player_name").asc()], "player_id",
                           start=max_key(dimension, "player_id")).select("player_name", F.col("player_id").alias("_new_id"))
    resolved = (rows.join(numbered, "player_name", "left")
                .withColumn("player_id", F.coalesce("_known_id", "_new_id")))
    history = dimension.where(~F.col("is_current"))
    return history.select(*PLAYER_DIM_COLUMNS).unionByName(resolved.select(*PLAYER_DIM_COLUMNS))


@dataclass
class PlayerHistory:
    """The replayed dimension and the events it was built from."""

    dimension: DataFrame
    events: DataFrame


def replay_history(events: DataFrame) -> PlayerHistory:
    """The dimension after applying every delivery day's snapshot in order, from empty."""
    dim = materialize(extend_history(empty_dimension(events.sparkSession), events), "player-dim")
    return PlayerHistory(dim, events)


def history_before(events: DataFrame, day) -> DataFrame:
    """The replayed dimension over the days strictly before ``day``."""
    return extend_history(empty_dimension(events.sparkSession), events.where(F.col("day") < F.lit(day).cast("date")))


# ---- one step ------------------------------------------------------------------------------

@dataclass
class ScdStep:
    """The parts of one snapshot applied to a dimension."""

    inserted: DataFrame
    changes: DataFrame
    closed: DataFrame
    opened: DataFrame
    dimension: DataFrame


def detect_changes(dimension: DataFrame, snap: DataFrame) -> DataFrame:
    """Current members whose team or position differs from the snapshot (NULL is no difference)."""
    current = dimension.where("is_current")
    joined = current.join(snap, current["player_name"] == snap["player_name"])
    differs = (F.coalesce(current["curr_team_id"] != snap["team_id"], F.lit(False))
               | F.coalesce(current["curr_pos_id"] != snap["pos_id"], F.lit(False)))
    return joined.where(differs).select(
        current["player_id"], current["curr_team_id"].alias("old_team_id"), snap["team_id"].alias("new_team_id"),
        current["curr_pos_id"].alias("old_pos_id"), snap["pos_id"].alias("new_pos_id"))


def insert_new(dimension: DataFrame, snap: DataFrame, as_of) -> DataFrame:
    """Version-1 rows for snapshot names with no member yet, ids after the current maximum by name."""
    fresh = snap.join(dimension.select("player_name"), "player_name", "left_anti")
    numbered = number_rows(fresh, [F.col("player_name").asc()], "player_id", start=max_key(dimension, "player_id"))
    return numbered.select(
        "player_id", F.lit(1).alias("version"), "player_name", F.lit(None).cast("bigint").alias("prev_team_id"),
        F.col("team_id").cast("bigint").alias("curr_team_id"), F.lit(None).cast("int").alias("prev_pos_id"),
        F.col("pos_id").cast("int").alias("curr_pos_id"), F.lit(as_of).cast("date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"))


def close_versions(dimension: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """Every row of ``dimension``; changed members' current rows end as of ``as_of``."""
    marks = changes.select("player_id", F.lit(True).alias("_changed"))
    hit = F.col("is_current") & F.col("_changed").isNotNull()
    return (dimension.join(marks, "player_id", "left")
            .withColumn("valid_to", F.when(hit, F.lit(as_of).cast("date")).otherwise(F.col("valid_to")))
            .withColumn("is_current", F.when(hit, F.lit(False)).otherwise(F.col("is_current")))
            .select(*PLAYER_DIM_COLUMNS))


def open_versions(dimension: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """New current versions for changed members; both previous ids take the old current ids."""
    current = dimension.where("is_current").select("player_id", "player_name", "version")
    return changes.join(current, "player_id").select(
        "player_id", (F.col("version") + 1).cast("int").alias("version"), "player_name",
        F.col("old_team_id").alias("prev_team_id"), F.col("new_team_id").alias("curr_team_id"),
        F.col("old_pos_id").alias("prev_pos_id"), F.col("new_pos_id").alias("curr_pos_id"),
        F.lit(as_of).cast("date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"))


def scd6_apply(dimension: DataFrame, snap: DataFrame, as_of) -> ScdStep:
    """Apply one day's snapshot: insert newcomers, close and reopen changed members.

    Rejects an ``as_of`` earlier than the latest valid_from.  Applying the same snapshot again
    with the same ``as_of`` changes nothing.
    """
    latest = dimension.agg(F.max("valid_from")).first()[0]
    if latest is not None and as_date(as_of) < latest:
        raise ValueError(f"as_of {as_of} is earlier than the latest valid_from {latest}")
    changes = detect_changes(dimension, snap)
    inserted = insert_new(dimension, snap, as_of)
    closed = close_versions(dimension, changes, as_of)
    opened = open_versions(dimension, changes, as_of)
    new_dim = closed.unionByName(opened).unionByName(inserted)
    return ScdStep(inserted, changes, closed, opened, new_dim)


# ---- views of the history ------------------------------------------------------------------

def current_squads(dimension: DataFrame, teams: DataFrame, positions: DataFrame) -> DataFrame:
    """Each member's current version with its team and position names."""
    return (dimension.where("is_current")
            .join(teams.select(F.col("team_id").alias("curr_team_id"), "team_name"), "curr_team_id")
            .join(positions.select(F.col("pos_id").alias("curr_pos_id"), "pos_name"), "curr_pos_id")
            .select("player_id", "player_name", "version", F.col("curr_team_id").alias("team_id"),
                    "team_name", "pos_name", "valid_from"))


def version_as_of(dimension: DataFrame, lookups: DataFrame) -> DataFrame:
    """For each (player_name, as_of) lookup, the version valid that day:
    valid_from <= as_of < valid_to.  An as-of match inside one window per name."""
    starts = dimension.select("player_name", F.col("valid_from").alias("t"), F.lit(0).alias("kind"),
                              F.struct("player_id", "version", "curr_team_id", "curr_pos_id").alias("v"))
    asks = lookups.select("player_name", F.col("as_of").alias("t"), F.lit(1).alias("kind"),
                          F.lit(None).cast(starts.schema["v"].dataType).alias("v"))
    upto = Window.partitionBy("player_name").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    found = (starts.unionByName(asks).withColumn("valid", F.last("v", ignorenulls=True).over(upto))
             .where((F.col("kind") == 1) & F.col("valid").isNotNull()))
    return found.select("valid.player_id", F.col("t").alias("as_of"), "valid.version", "valid.curr_team_id",
                        "valid.curr_pos_id")


def transfers(dimension: DataFrame) -> DataFrame:
    """Versions after the first whose team differs from the previous one."""
    return (dimension.where((F.col("version") > 1) & (F.col("curr_team_id") != F.col("prev_team_id")))
            .select("player_id", "player_name", "version", F.col("valid_from").alias("moved_on"),
                    F.col("prev_team_id").alias("from_team_id"), F.col("curr_team_id").alias("to_team_id")))


def history_problems(dimension: DataFrame) -> DataFrame:
    """Members breaking a history law, one row per (player_id, problem):
    'current', 'versions', 'chain', 'open' and 'prev'."""
    by_version = Window.partitionBy("player_id").orderBy("version")
    rows = (dimension
            .withColumn("_next_from", F.lead("valid_from").over(by_version))
            .withColumn("_prev_ids", F.lag(F.struct("curr_team_id", "curr_pos_id")).over(by_version))
            .withColumn("_next_version", F.lead("version").over(by_version)))
    per = rows.groupBy("player_id").agg(
        F.count_if(F.col("is_current")).alias("n_current"),
        F.max("version").alias("max_version"),
        F.max_by(F.col("is_current"), F.col("version")).alias("top_is_current"),
        F.min("version").alias("min_version"), F.count(F.lit(1)).alias("n"),
        F.count_distinct("version").alias("n_distinct"),
        F.count_if(F.col("_next_version").isNotNull() & (
            ~F.coalesce(F.col("valid_to") == F.col("_next_from"), F.lit(False))
            | ~F.coalesce(F.col("valid_to") >= F.col("valid_from"), F.lit(False)))).alias("bad_chain"),
        F.count_if((~F.col("is_current") & F.col("valid_to").isNull())
                   | (F.col("is_current") & F.col("valid_to").isNotNull())).alias("bad_open"),
        F.count_if((F.col("version") > 1) & (
            ~F.col("prev_team_id").eqNullSafe(F.col("_prev_ids.curr_team_id"))
            | ~F.col("prev_pos_id").eqNullSafe(F.col("_prev_ids.curr_pos_id")))).alias("bad_prev"))
    checks = [
        ("current", ~((F.col("n_current") == 1) & F.coalesce(F.col("top_is_current"), F.lit(False)))),
        ("versions", ~((F.col("min_version") == 1) & (F.col("max_version") == F.col("n"))
                       & (F.col("n_distinct") == F.col("n")))),
        ("chain", F.col("bad_chain") > 0),
        ("open", F.col("bad_open") > 0),
        ("prev", F.col("bad_prev") > 0),
    ]
    flagged = per.select("player_id", F.explode(F.array(*[
        F.when(cond, F.lit(name)) for name, cond in checks])).alias("problem"))
    return flagged.where(F.col("problem").isNotNull())


def latest_jersey(events: DataFrame) -> DataFrame:
    """Type-1 shirt number per name: the top row's jersey_no on the latest day the player was
    in the snapshot (NULL if that value is NULL)."""
    return (events.where("present").groupBy("player_name")
            .agg(F.max_by("jersey_no", "day").alias("jersey_no")))


def type1_overwrite(dimension: DataFrame, attribute: DataFrame, name: str) -> DataFrame:
    """Overwrite a type-1 attribute on every version of a member without opening versions."""
    return dimension.join(attribute.select("player_name", name), "player_name", "left") \
        .select(*PLAYER_DIM_COLUMNS, name)


def change_summary(events: DataFrame, dimension: DataFrame, days: DataFrame) -> DataFrame:
    """Per replay day: snapshot players that were new, changed or unchanged, and members absent.

    Counts come from state transitions, not from one snapshot per day: a name's presence
    only changes on its event days, so the snapshot size of a day is a running sum of +1/-1
    transitions over the (small) table of days.
    """
    by_name = Window.partitionBy("player_name").orderBy("day")
    prior = F.coalesce(F.lag("present").over(by_name), F.lit(False))
    delta = (events.withColumn("_delta", F.col("present").cast("int") - prior.cast("int"))
             .groupBy("day").agg(F.sum("_delta").alias("delta")))
    new = dimension.where(F.col("version") == 1).groupBy(F.col("valid_from").alias("day")) \
        .agg(F.count(F.lit(1)).alias("new_members"))
    changed = dimension.where(F.col("version") > 1).groupBy(F.col("valid_from").alias("day")) \
        .agg(F.count(F.lit(1)).alias("changed"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    table = (days.select("day").distinct()
             .join(delta, "day", "left").join(new, "day", "left").join(changed, "day", "left")
             .fillna(0, ["delta", "new_members", "changed"])
             .withColumn("in_snapshot", F.sum("delta").over(upto))
             .withColumn("members_before", F.sum("new_members").over(upto) - F.col("new_members")))
    return table.select(
        F.col("day").alias("as_of"), F.col("new_members").cast("bigint"), F.col("changed").cast("bigint"),
        (F.col("in_snapshot") - F.col("new_members") - F.col("changed")).cast("bigint").alias("unchanged"),
        (F.col("members_before") - (F.col("in_snapshot") - F.col("new_members"))).cast("bigint").alias("absent"))
