"""The four analytical reports over one published version of the warehouse, as a dashboard runs them: nothing is
read from the raw feeds, so later deliveries change nothing until the warehouse is published again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import reports
from touchline.plans.daily import publish_tables
from touchline.plans.runs import RunStore
from touchline.plans.warehouse import MATCH_TABLES, PLAYER_TABLES, stored_tables
from touchline.session import scratch_dir
from touchline.sources.feeds import Feeds


def publish_warehouse(store: RunStore, feeds: Feeds) -> str:
    """Build all dimensions and both facts from the feeds, check and publish them; returns the version's name."""
    run = store.new_run()
    publish_tables(run, stored_tables(feeds, *MATCH_TABLES, *PLAYER_TABLES, "player_fact_history", "player_fact"))
    return run.run_id


def publish_reports(store: RunStore, version: str) -> dict[str, DataFrame]:
    """Run the reports on the tables of one published version and publish each as a table: home_vs_away,
    team_monthly_goals, best_attackers and stadium_goals."""
    tables = store.version(version)
    run = store.new_run()
    run.record("reports", "ok", message=f"of version {version}")
    return publish_tables(run, {
        "home_vs_away": reports.home_vs_away(tables["match_fact"], tables["team_dim"]),
        "team_monthly_goals": reports.team_monthly_goals(tables["match_fact"], tables["team_dim"], tables["date_dim"]),
        "best_attackers": reports.best_attackers(tables["player_fact"], tables["player_dim"]),
        "stadium_goals": reports.stadium_goals(tables["match_fact"], tables["stadium_dim"]),
    })


def stacked(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of all four reports in one table: (report, name, month, place, goals)."""
    def rows(table: str, report: str, name: str, goals: str, place: str | None = None, month: str | None = None) -> DataFrame:
        maybe = lambda c: F.col(c) if c else F.lit(None)
        columns: list[Column] = [F.lit(report).alias("report"), F.col(name).alias("name"), maybe(month).cast("int").alias("month"),
                                 maybe(place).cast("int").alias("place"), F.col(goals).cast("bigint").alias("goals")]
        return tables[table].select(*columns)

    return reduce(DataFrame.unionByName, [
        rows("home_vs_away", "home", "team_name", "home_goals"), rows("home_vs_away", "away", "team_name", "away_goals"),
        rows("team_monthly_goals", "month", "team_name", "goals", "row_no", "month"),
        rows("best_attackers", "attacker", "player_name", "goals", "rank"), rows("stadium_goals", "stadium", "stadium_name", "goals_scored", "rank")])


def published_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse once, run the four reports on the published tables, and return their rows."""
    store = RunStore(spark, scratch_dir(spark, "warehouse"))
    return stacked(publish_reports(store, publish_warehouse(store, Feeds.read(spark, data_dir))))
