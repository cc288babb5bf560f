"""Job entry points: each takes a session and the folder holding the four feeds, builds what it
needs of the warehouse and returns the result as a DataFrame (nothing is collected).

Feeds: match_feed, player_feed, standings_feed and stadium_list, one Parquet table each.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import safe_ratio, score_goals, trimmed_int
from touchline.operators import constraints, dimensions, facts, ingest, quality, reports, scd, validation
from touchline.plans.warehouse import MATCH_TABLES, PLAYER_TABLES, Warehouse, stored_tables
from touchline.session import materialize, scratch_dir
from touchline.sources.feeds import Feeds

# Bootstrap cutoff: deliveries on or before it form the initial warehouse.
DEFAULT_CUTOFF = datetime.date(2029, 12, 31)


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.from_folder(spark, data_dir)


def _feeds(spark: SparkSession, data_dir: str) -> Feeds:
    return Feeds.read(spark, data_dir)


def _last_feed_date(feeds: Feeds) -> datetime.date:
    return feeds.player_feed.agg(F.max("feed_date")).first()[0]


def _publish(spark: SparkSession, tables: dict[str, DataFrame], as_of=None,
             counts: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Write tables into a new run folder, validate keys, publish; returns the written tables.
    ``counts`` are logged as step row counts."""
    from touchline.plans.daily import publish_tables
    from touchline.plans.runs import RunStore
    run = RunStore(spark, scratch_dir(spark, "warehouse")).new_run(as_of)
    for step, df in (counts or {}).items():
        run.record(step, "ok", rows=df.count())
    return publish_tables(run, tables)


# ---- staging and operational tables --------------------------------------------------------

def match_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged result lines that cannot load, with the first failing rule.  The quarantine table
    (raw line fields and reason) is written; only valid lines pass on to ingest."""
    quarantine = validation.quarantined_lines(_feeds(spark, data_dir).match_feed)
    written = materialize(quarantine, "quarantine")
    return written.select("file_name", "line_no", "reason")


def score_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home and away goals of every valid line, split on the colon."""
    valid = validation.valid_match_lines(_feeds(spark, data_dir).match_feed)
    return valid.select("file_name", "line_no", score_goals("result", 1).alias("home_goals"),
                        score_goals("result", 2).alias("away_goals"))


def staging_truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match staging table after the latest delivery day replaced it."""
    from touchline.plans.daily import reload_staging
    return reload_staging(spark, _feeds(spark, data_dir).match_feed)


def retype_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings with the text position converted to an integer (NULL when not an integer)."""
    feed = _feeds(spark, data_dir).standings_feed
    return feed.select("feed_date", "pos", trimmed_int("pos").alias("pos_num"), "team", "played", "won", "drawn",
                       "lost", "goals_for", "goals_against", "goal_diff", "points")


def schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged player rows in the operational schema with 64-bit totals."""
    feed = _feeds(spark, data_dir).player_feed
    wide = {"appearances", "substitutions", "goals", "penalties"}
    cols = [F.col(c).cast("bigint").alias(c) if c in wide else F.col(c) for c in ingest.PLAYER_COLUMNS]
    return feed.select(*cols, F.col("feed_date").alias("loaded_on"))


def ingest_new_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operational match table after every delivery day (insert-only on date, teams and score)."""
    return _wh(spark, data_dir).match_results


def ingest_new_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operational player statistics after every delivery (insert-only on team, jersey, player)."""
    return _wh(spark, data_dir).player_stats


def ingest_new_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operational standings after every delivery (insert-only on team)."""
    return _wh(spark, data_dir).points_table.select(
        "pos", "team", "played", "won", "drawn", "lost", "goals_for", "goals_against", "goal_diff", "points",
        "loaded_on")


def ingest_dedupe_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only player ingest with NULL-safe keys and one row per key per batch."""
    return ingest.player_stats_dedupe_null_safe(_feeds(spark, data_dir).player_feed)


def upsert_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivered statistics per (team, jersey, player)."""
    return ingest.upsert_player_stats(_feeds(spark, data_dir).player_feed)


def upsert_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's latest delivered standings row."""
    return ingest.upsert_standings(_feeds(spark, data_dir).standings_feed).select(
        "team", "pos", "played", "won", "drawn", "lost", "goals_for", "goals_against", "goal_diff", "points",
        "last_loaded")


# ---- dimensions ----------------------------------------------------------------------------

def stadium_dim_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stadium dimension from the seed list of grounds."""
    return _wh(spark, data_dir).stadium_dim


def team_dim_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team dimension: a team's stored league position becomes its team and stadium id."""
    return _wh(spark, data_dir).team_dim


def team_dim_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored teams that got no team id, and why."""
    wh = _wh(spark, data_dir)
    return dimensions.team_dim_conflicts(wh.points_table, wh.feeds.stadium_list, wh.team_dim)


def pos_dim_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct playing positions numbered NULL first, then in code-point order."""
    return _wh(spark, data_dir).pos_dim


def date_dim_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct match day with its calendar parts."""
    return _wh(spark, data_dir).date_dim


def dimension_extend(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Position dimension bootstrapped from rows loaded up to ``cutoff``, then extended with the
    positions first seen later; existing ids never change."""
    wh = _wh(spark, data_dir)
    stats, matches = wh.player_stats, wh.match_results
    up_to = F.col("loaded_on") <= F.lit(cutoff)
    early = F.col("delivery_day") <= F.lit(cutoff)
    positions = dimensions.extend_pos_dim(dimensions.pos_dim(stats.where(up_to)), stats.where(~up_to))
    dates = dimensions.extend_date_dim(dimensions.date_dim(matches.where(early)), matches.where(~early))
    return _publish(spark, {"pos_dim": positions, "date_dim": dates})["pos_dim"]


def warehouse_bootstrap(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """One-time load of the five dimensions from deliveries up to ``cutoff``; row count per table."""
    from touchline.plans.daily import bootstrap
    return bootstrap(spark, _feeds(spark, data_dir), cutoff)


# ---- match fact and reports ----------------------------------------------------------------

def match_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match fact after every delivery day's delta append, published with the date
    dimension it needs and the rejected rows, after its keys were checked."""
    return _publish(spark, stored_tables(_feeds(spark, data_dir), *MATCH_TABLES, "match_rejects"))["match_fact"]


def match_reject_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operational match rows with a team name that has no team row."""
    wh = _wh(spark, data_dir)
    return materialize(facts.match_rejects(wh.match_results, wh.team_dim), "match-rejects")


def union_team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home and away sides of the fact as a set of (team, goals, day)."""
    return reports.union_team_matches(_wh(spark, data_dir).played_matches)


def match_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each match with team names, stadium name and date parts."""
    wh = _wh(spark, data_dir)
    return reports.match_star_view(wh.match_fact, wh.team_dim, wh.stadium_dim, wh.date_dim)


def report_home_vs_away(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals each team scored at home and away."""
    wh = _wh(spark, data_dir)
    return reports.home_vs_away(wh.played_matches, wh.team_dim)


def report_team_monthly_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals per team per month number, numbered by month then team."""
    wh = _wh(spark, data_dir)
    return reports.team_monthly_goals(wh.played_matches, wh.team_dim, wh.date_dim)


def report_stadium_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals scored per stadium name, most first."""
    wh = _wh(spark, data_dir)
    return reports.stadium_goals(wh.played_matches, wh.stadium_dim)


def report_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches and goals per team per calendar month with the change from the previous month."""
    wh = _wh(spark, data_dir)
    return reports.monthly_trend(wh.played_matches, wh.team_dim)


def report_sliced(spark: SparkSession, data_dir: str, teams=(1, 2, 3), stadiums=()) -> DataFrame:
    """Match fact restricted to chosen teams (either side) and grounds."""
    return reports.sliced(_wh(spark, data_dir).match_fact, list(teams), list(stadiums))


def report_team_weak_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and side: goals for and against per match, flagged against the league."""
    wh = _wh(spark, data_dir)
    return reports.team_weak_points(wh.played_matches, wh.team_dim)


def report_season_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, goals and points per team, season and half."""
    wh = _wh(spark, data_dir)
    return reports.season_halves(wh.played_matches, wh.team_dim)


def standings_from_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """League tables recomputed from the match fact."""
    wh = _wh(spark, data_dir)
    return reports.standings_from_results(wh.played_matches, wh.team_dim)


def standings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered standings figures that disagree with the match fact."""
    wh = _wh(spark, data_dir)
    return reports.standings_reconciliation(wh.played_matches, wh.team_dim, wh.feeds.standings_feed)


# ---- constraints and feed quality ----------------------------------------------------------

def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match-fact keys (home, away, date) held by several rows or with a NULL part."""
    return constraints.primary_key_violations(_wh(spark, data_dir).played_matches,
                                              ["home_team_id", "away_team_id", "date_id"])


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-feed team names with no team row."""
    wh = _wh(spark, data_dir)
    return constraints.foreign_key_orphans(wh.feeds.player_feed, wh.team_dim, ["team"], ["team_name"])


# Identifying columns of the player feed and their rules.
PLAYER_COLUMN_RULES = [("team", "not_null"), ("jersey_no", "not_null"), ("player", "not_null"),
                       ("team", "max_50_chars"), ("player", "max_50_chars"), ("position", "max_50_chars")]


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOT NULL and 50-character violations in the player feed."""
    return constraints.column_rule_violations(_feeds(spark, data_dir).player_feed, PLAYER_COLUMN_RULES)


def match_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches delivered with two or more different scores."""
    return quality.match_corrections(_wh(spark, data_dir).valid_match_lines)


def duplicate_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-feed rows delivered more than once in identical form."""
    return quality.repeated_rows(_feeds(spark, data_dir).player_feed)


def late_match_lines(spark: SparkSession, data_dir: str, max_days: int = 7) -> DataFrame:
    """Valid lines delivered more than ``max_days`` after the match."""
    return quality.late_lines(_wh(spark, data_dir).valid_match_lines, max_days)


# ---- player dimension ----------------------------------------------------------------------

def scd_stage_snapshot(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Snapshot of ``day`` (default the last delivery): one row per present player."""
    wh = _wh(spark, data_dir)
    day = day or _last_feed_date(wh.feeds)
    return materialize(scd.snapshot(wh.player_stats, wh.team_dim, wh.pos_dim, day), "snapshot")


def scd_initial_load(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Initial player dimension from deliveries up to ``cutoff``, numbered by name."""
    from touchline.plans.daily import feeds_up_to, initial_player_dim
    return initial_player_dim(Warehouse(spark, feeds_up_to(_feeds(spark, data_dir), cutoff)), cutoff)


def scd_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type-6 player dimension after every delivery day's snapshot, published after its
    keys were checked."""
    return _publish(spark, stored_tables(_feeds(spark, data_dir), *PLAYER_TABLES))["player_dim"]


class _LastDay:
    """Inputs of the one-step operators: the dimension before the last delivery day and that
    day's snapshot."""

    def __init__(self, spark: SparkSession, data_dir: str):
        wh = _wh(spark, data_dir)
        self.as_of = _last_feed_date(wh.feeds)
        self.before = materialize(scd.history_before(wh.snapshot_events, self.as_of), "player-dim-before")
        self.snapshot = scd.snapshot(wh.player_stats, wh.team_dim, wh.pos_dim, self.as_of)
        self.teams, self.positions = wh.team_dim, wh.pos_dim

    def step(self) -> scd.ScdStep:
        return scd.scd6_apply(self.before, self.snapshot, self.as_of)


def scd_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """New members of the last delivery day."""
    return _LastDay(spark, data_dir).step().inserted


def scd_detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current members whose team or position changed on the last delivery day."""
    return _LastDay(spark, data_dir).step().changes


def scd_close_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension with changed members' current versions closed on the last delivery day."""
    return _LastDay(spark, data_dir).step().closed


def scd_open_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """New current versions opened on the last delivery day."""
    return _LastDay(spark, data_dir).step().opened


def scd6_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension after applying the last delivery day's snapshot in one step, published
    after its keys were checked, with inserted, closed and opened counts in the run log."""
    last = _LastDay(spark, data_dir)
    step = last.step()
    tables = {"player_dim": step.dimension, "team_dim": last.teams, "pos_dim": last.positions}
    counts = {"scd:inserted": step.inserted, "scd:closed": step.changes, "scd:opened": step.opened}
    return _publish(spark, tables, last.as_of, counts)["player_dim"]


def scd_type1_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version with the member's latest shirt number (type 1, no new versions)."""
    wh = _wh(spark, data_dir)
    return scd.type1_overwrite(wh.player_dim, scd.latest_jersey(wh.snapshot_events), "jersey_no")


def scd_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery day: new, changed, unchanged and absent counts."""
    wh = _wh(spark, data_dir)
    days = wh.feeds.player_feed.select(F.col("feed_date").alias("day"))
    return scd.change_summary(wh.snapshot_events, wh.player_dim, days)


def check_scd_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members breaking a history law of the type-6 dimension."""
    return scd.history_problems(_wh(spark, data_dir).player_dim)


def current_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's squads: current versions with team and position names."""
    wh = _wh(spark, data_dir)
    return scd.current_squads(wh.player_dim, wh.team_dim, wh.pos_dim)


def player_version_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The version valid on each day a player's statistics were stored."""
    wh = _wh(spark, data_dir)
    lookups = (wh.player_stats.where(F.col("player").isNotNull())
               .select(F.col("player").alias("player_name"), F.col("loaded_on").alias("as_of")).distinct())
    return scd.version_as_of(wh.player_dim, lookups)


def transfer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recorded move of a player to another team."""
    return scd.transfers(_wh(spark, data_dir).player_dim)


# ---- player fact and reports ---------------------------------------------------------------

def player_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current member's totals over all its stored rows."""
    wh = _wh(spark, data_dir)
    return facts.player_stats_rollup(wh.player_stats, wh.player_dim)


def safe_ratio_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals per appearance and penalties per goal of every rollup row."""
    wh = _wh(spark, data_dir)
    rollup = facts.player_stats_rollup(wh.player_stats, wh.player_dim)
    return rollup.select("player_id", "team_id", "pos_id", safe_ratio("goals", "appearances").alias("goals_per_appearance"),
                         safe_ratio("penalties", "goals").alias("penalties_ratio"))


def player_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player fact after every day's merge of fresh totals, published after its key was
    checked.  The merged fact of each day is stored too, as rows with the days on which they were valid."""
    tables = stored_tables(_feeds(spark, data_dir), *PLAYER_TABLES, "player_fact_history", "player_fact")
    return _publish(spark, tables)["player_fact"]


def report_best_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All current players ranked as attackers."""
    wh = _wh(spark, data_dir)
    return reports.best_attackers(wh.player_fact, wh.player_dim)


def report_position_leaderboard(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top ``n`` current players per position."""
    wh = _wh(spark, data_dir)
    return reports.position_leaderboard(wh.player_fact, wh.player_dim, wh.pos_dim, n)


def report_sale_candidates(spark: SparkSession, data_dir: str, min_appearances: int = 10) -> DataFrame:
    """Bottom quarter of each position by goals per appearance."""
    wh = _wh(spark, data_dir)
    return reports.sale_candidates(wh.player_fact, wh.player_dim, min_appearances)


def report_player_of_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current player with the most non-penalty goals."""
    wh = _wh(spark, data_dir)
    return reports.player_of_season(wh.player_fact, wh.player_dim)


def approx_goals_quantiles_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of goals per appearance per position."""
    wh = _wh(spark, data_dir)
    return reports.approx_goals_quantiles(wh.player_fact, wh.player_dim)


def approx_distinct_players_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct player names listed per team."""
    return reports.approx_distinct_players(_feeds(spark, data_dir).player_feed)


# ---- writing loads -------------------------------------------------------------------------

def daily_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every delivery day (validated, written to a run folder, published) and report
    the rows each nightly step inserts and updates per run day."""
    from touchline.plans.daily import backfill, daily_step_counts
    _, wh = backfill(spark, _feeds(spark, data_dir))
    return daily_step_counts(wh)


def etl_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log of a full warehouse load: one dated entry for each step of each day's run, and those of the load
    as a whole, with status, rows and error text."""
    from touchline.plans.daily import backfill
    store, _ = backfill(spark, _feeds(spark, data_dir))
    return store.log()


# ---- form and rivalries --------------------------------------------------------------------

def report_team_form(spark: SparkSession, data_dir: str, last: int = 5) -> DataFrame:
    """Each team's points and goal difference over its last ``last`` scored matches, at every match."""
    wh = _wh(spark, data_dir)
    return reports.team_form(wh.match_fact, wh.team_dim, last)


def report_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record of every pair of teams that met."""
    wh = _wh(spark, data_dir)
    return reports.head_to_head(wh.played_matches, wh.team_dim)
