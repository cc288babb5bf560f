"""The warehouse as a lazily built graph of DataFrames over one delivery folder.

Each table is built on first use and shared by the tables that depend on it, so one job
plans each table once.  The operational tables, the team dimension, the snapshot events and
the player dimension are written once as Parquet tables below the shared checkpoint folder:
several later steps read them, and without that every action would re-derive them from the
raw feeds.  Read back as Parquet, later scans prune columns and take pushed filters.  Tables
that assign dense ids (positions, matches, players) are written as well, which also keeps
later plans short.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import dimensions, facts, ingest, scd, validation
from touchline.session import checkpoint_dir, materialize
from touchline.sources.feeds import Feeds


class Warehouse:
    """Operational tables, dimensions and facts derived from the four feeds, all days loaded."""

    def __init__(self, spark: SparkSession, feeds: Feeds):
        self.spark = spark
        self.feeds = feeds
        checkpoint_dir(spark)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Warehouse":
        return cls(spark, Feeds.read(spark, folder))

    # -- staging and operational layer --
    @cached_property
    def valid_match_lines(self) -> DataFrame:
        return validation.valid_match_lines(self.feeds.match_feed)

    @cached_property
    def match_results(self) -> DataFrame:
        return materialize(ingest.operational_matches(self.feeds.match_feed), "match-results")

    @cached_property
    def player_stats(self) -> DataFrame:
        return materialize(ingest.operational_player_stats(self.feeds.player_feed), "player-stats")

    @cached_property
    def points_table(self) -> DataFrame:
        return ingest.operational_standings(self.feeds.standings_feed)

    # -- dimensions --
    @cached_property
    def stadium_dim(self) -> DataFrame:
        return dimensions.stadium_dim(self.feeds.stadium_list)

    @cached_property
    def team_dim(self) -> DataFrame:
        return materialize(dimensions.team_dim(self.points_table, self.feeds.stadium_list), "team-dim")

    @cached_property
    def pos_dim(self) -> DataFrame:
        return dimensions.pos_dim(self.player_stats)

    @cached_property
    def date_dim(self) -> DataFrame:
        return dimensions.date_dim(self.match_results)

    # -- player dimension (type 6) --
    @cached_property
    def snapshot_events(self) -> DataFrame:
        return materialize(scd.snapshot_events(self.player_stats, self.team_dim, self.pos_dim), "snapshot-events")

    @cached_property
    def player_history(self) -> scd.PlayerHistory:
        return scd.replay_history(self.snapshot_events)

    @cached_property
    def player_dim(self) -> DataFrame:
        return self.player_history.dimension

    # -- facts --
    @cached_property
    def played_matches(self) -> DataFrame:
        """The match fact without ``match_id``, for reports that do not return it."""
        return materialize(facts.played_matches(self.match_results, self.team_dim), "played-matches")

    @cached_property
    def match_fact(self) -> DataFrame:
        return materialize(facts.match_fact_history(self.match_results, self.team_dim), "match-fact")

    @cached_property
    def player_fact(self) -> DataFrame:
        return facts.player_fact_history(self.player_stats, self.player_dim)


def stored_tables(feeds: Feeds, *names: str) -> dict[str, DataFrame | Callable[[dict], DataFrame]]:
    """How to build the named warehouse tables over all delivery days, for ``publish_tables``: in the order of their
    dependencies, each from the stored copies of those before it.  A table's own needs must be named as well."""
    first = scd.empty_dimension(feeds.match_feed.sparkSession)
    known = {
        "stadium_dim": dimensions.stadium_dim(feeds.stadium_list),
        "match_results": ingest.operational_matches(feeds.match_feed),
        "player_stats": ingest.operational_player_stats(feeds.player_feed),
        "points_table": ingest.operational_standings(feeds.standings_feed),
        "team_dim": lambda t: dimensions.team_dim(t.get("points_table", ingest.operational_standings(feeds.standings_feed)), feeds.stadium_list),
        "pos_dim": lambda t: dimensions.pos_dim(t["player_stats"]),
        "date_dim": lambda t: dimensions.date_dim(t["match_results"]),
        "snapshot_events": lambda t: scd.snapshot_events(t["player_stats"], t["team_dim"], t["pos_dim"]),
        "player_dim": lambda t: scd.extend_history(first, t["snapshot_events"]),
        "player_fact_history": lambda t: facts.player_fact_spans(facts.running_player_totals(t["player_stats"]), t["player_dim"]),
        "player_fact": lambda t: facts.fact_as_of(t["player_fact_history"]),
        "match_fact": lambda t: facts.match_fact_history(t["match_results"], t["team_dim"]),
        "match_rejects": lambda t: facts.match_rejects(t["match_results"], t["team_dim"]),
    }
    return {name: table for name, table in known.items() if name in names}


PLAYER_TABLES = ("player_stats", "team_dim", "pos_dim", "snapshot_events", "player_dim")
MATCH_TABLES = ("stadium_dim", "match_results", "team_dim", "date_dim", "match_fact")
