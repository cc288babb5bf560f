"""Delta ingest into the operational tables.

Insert-only ingest appends a staged row when no stored row has an equal key; stored rows
never change, NULL never equals NULL, and every passing row of a batch is appended.

Two forms are provided:

* ``insert_unseen`` applies one batch to a stored table (the nightly job), ``insert_unseen_days`` one of several days.
* ``first_delivery_rows`` gives the table that many batches produce when applied in day
  order, in one pass: a row with a complete key survives exactly when its day is the
  earliest day its key was delivered, and a row with a NULL key part always survives.
  That is a rank of the days of each key, instead of one job per day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators.validation import valid_match_lines

MATCH_KEY = ["match_date", "home_team", "result", "away_team"]
PLAYER_KEY = ["team", "jersey_no", "player"]
STANDINGS_KEY = ["team"]

PLAYER_COLUMNS = [f.name for f in schemas.PLAYER_CSV.fields]
STANDINGS_COLUMNS = [f.name for f in schemas.STANDINGS_CSV.fields]

# Tie-break among a batch's rows sharing a key: greatest first, NULL lowest.
PLAYER_PREFERENCE = ["appearances", "goals", "penalties", "substitutions", "yellow_cards", "red_cards", "position"]
STANDINGS_PREFERENCE = ["played", "points", "goal_diff", "goals_for", "pos", "won", "drawn", "lost", "goals_against"]


def _all_not_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def first_delivery_rows(rows: DataFrame, key: list[str], day: str) -> DataFrame:
    """Rows that day-ordered insert-only ingest keeps (see module docstring).

    Rows are ranked by day within their key.  As only the first rank is asked for, Spark drops later deliveries
    before the shuffle too, so few of them are moved, however often a key is delivered.  Keys are compared by hash
    first.  Rows with a NULL key part have no day to be ranked by and are spread by all their columns.
    """
    complete = _all_not_null(key)
    spread = F.when(complete, F.xxhash64(*key)).otherwise(F.xxhash64(*rows.columns))
    days = Window.partitionBy("__spread", *key).orderBy(F.when(complete, F.col(day)).asc_nulls_last())
    return (rows.withColumn("__spread", spread).withColumn("__rank", F.rank().over(days))
            .where("__rank = 1").select(*rows.columns))


def insert_unseen(batch: DataFrame, stored: DataFrame, key: list[str], dedupe: bool = False,
                  null_safe: bool = False, preference: list[str] | None = None) -> DataFrame:
    """Rows of one batch to append to ``stored``.

    By default the key compares exactly and NULL never matches, so a row with a NULL key part
    is appended every time, and repeats within the batch all load.  ``null_safe`` makes NULL
    equal NULL; ``dedupe`` keeps one row per key, the greatest in ``preference``.
    """
    if null_safe:
        cond = reduce(lambda a, b: a & b, [batch[c].eqNullSafe(stored[c]) for c in key])
        fresh = batch.join(stored.select(*key), cond, "left_anti")
    else:
        fresh = batch.join(stored.select(*key).where(_all_not_null(key)), key, "left_anti")
    if dedupe:
        fresh = greatest_per_key(fresh, key, preference or [])
    return fresh


def insert_unseen_days(batch: DataFrame, stored: DataFrame, key: list[str], day: str) -> DataFrame:
    """Rows to append to ``stored`` of a batch of several days, applied in day order.  The batch is read once, and later
    deliveries of a key go before the stored keys are looked up."""
    return insert_unseen(first_delivery_rows(batch, key, day), stored, key)


def greatest_per_key(rows: DataFrame, key: list[str], preference: list[str]) -> DataFrame:
    """One row per key (NULL equal to NULL): the greatest in ``preference``, NULL lowest.

    A single aggregate over a struct, so a hot key is combined map-side.
    """
    rest = [c for c in rows.columns if c not in key and c not in preference]
    best = F.max(F.struct(*[F.col(c) for c in preference + rest])).alias("__best")
    return (rows.groupBy(*key).agg(best)
            .select(*key, *[F.col("__best")[c].alias(c) for c in preference + rest])
            .select(*rows.columns))


# ---- operational tables built from whole feeds -------------------------------------------

def operational_matches(match_feed: DataFrame) -> DataFrame:
    """Operational match table after every delivery day: valid lines whose
    (date, home, result, away) was not stored on an earlier day."""
    valid = valid_match_lines(match_feed).select(*MATCH_KEY, "delivery_day")
    return first_delivery_rows(valid, MATCH_KEY, "delivery_day")


def operational_player_stats(player_feed: DataFrame) -> DataFrame:
    """Operational player statistics after every weekly delivery (insert-only on team, jersey, player)."""
    rows = player_feed.select(*PLAYER_COLUMNS, F.col("feed_date").alias("loaded_on"))
    return first_delivery_rows(rows, PLAYER_KEY, "loaded_on")


def operational_standings(standings_feed: DataFrame) -> DataFrame:
    """Operational standings after every delivery: rows of a team's first delivery only."""
    rows = standings_feed.select(*STANDINGS_COLUMNS, F.col("feed_date").alias("loaded_on"))
    return first_delivery_rows(rows, STANDINGS_KEY, "loaded_on")


def player_stats_dedupe_null_safe(player_feed: DataFrame) -> DataFrame:
    """Insert-only player ingest with NULL-safe keys and one row per key per batch.

    The result is one row per distinct key: among the rows of the key's first delivery day,
    the greatest in PLAYER_PREFERENCE; loaded_on is that first day.
    """
    order = [F.datediff(F.lit("1970-01-01"), F.col("feed_date")).alias("__earliest")]
    order += [F.col(c) for c in PLAYER_PREFERENCE]
    best = F.max(F.struct(*order)).alias("__best")
    return (player_feed.groupBy(*PLAYER_KEY).agg(best)
            .select(*PLAYER_KEY, *[F.col("__best")[c].alias(c) for c in PLAYER_PREFERENCE],
                    F.date_sub(F.lit("1970-01-01").cast("date"), F.col("__best.__earliest")).alias("loaded_on"))
            .select(*PLAYER_COLUMNS, "loaded_on"))


def latest_per_key(rows: DataFrame, key: list[str], day: str, preference: list[str]) -> DataFrame:
    """Upsert result of day-ordered merges: each key's row from its latest day (greatest in
    ``preference`` among that day's rows, NULL lowest), plus its first and last day."""
    complete = rows.where(_all_not_null(key))
    rest = [c for c in rows.columns if c not in key and c not in preference and c != day]
    best = F.max(F.struct(F.col(day), *[F.col(c) for c in preference + rest])).alias("__best")
    return (complete.groupBy(*key)
            .agg(best, F.min(day).alias("first_loaded"))
            .select(*key, *[F.col("__best")[c].alias(c) for c in preference + rest],
                    "first_loaded", F.col("__best")[day].alias("last_loaded")))


def upsert_player_stats(player_feed: DataFrame) -> DataFrame:
    """Latest delivered statistics per (team, jersey, player) instead of the first delivery."""
    latest = latest_per_key(player_feed, PLAYER_KEY, "feed_date", PLAYER_PREFERENCE)
    return latest.select(*PLAYER_COLUMNS, "first_loaded", "last_loaded")


def upsert_standings(standings_feed: DataFrame) -> DataFrame:
    """Each team's latest delivered standings row."""
    latest = latest_per_key(standings_feed, STANDINGS_KEY, "feed_date", STANDINGS_PREFERENCE)
    return latest.select(*STANDINGS_COLUMNS, "last_loaded")


def merge_latest(target: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Keyed upsert of one batch: batch rows replace target rows with an equal key, new keys are
    inserted, other target rows stay.  ``batch`` must hold one row per key."""
    return target.join(batch.select(*key), key, "left_anti").unionByName(batch)
