"""The four raw feeds as they arrive, read from a folder of Parquet tables.

``match_feed``      one row per data line of a daily result file
``player_feed``     weekly squad lists with season-to-date totals
``standings_feed``  weekly league tables
``stadium_list``    the seed list of grounds
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FEED_NAMES = ("match_feed", "player_feed", "standings_feed", "stadium_list")


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one feed table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Feeds:
    """The four feeds of one delivery folder, as lazy DataFrames."""

    match_feed: DataFrame
    player_feed: DataFrame
    standings_feed: DataFrame
    stadium_list: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Feeds":
        return cls(*(read_feed(spark, folder, name) for name in FEED_NAMES))
