"""Dense ids, and the one-pass forms of the day-by-day loads checked against applying the days
one after another on generated rows (made-up names and teams)."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from touchline.operators import ingest, scd
from touchline.operators.keys import number_rows


def test_dense_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id").alias("v"))
    order = [F.col("k"), F.col("v").desc()]
    one = {(r.k, r.v, r.i) for r in number_rows(df.coalesce(1), order, "i", partitions=1).collect()}
    seven = {(r.k, r.v, r.i) for r in number_rows(df.repartition(7), order, "i", partitions=7).collect()}
    assert one == seven
    assert sorted(i for _, _, i in one) == list(range(1, 5001))


def test_dense_ids_with_ties_offset_and_empty_input(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    got = sorted((r.k or "", r.i) for r in number_rows(df, [F.col("k").asc_nulls_first()], "i", start=10).collect())
    assert [i for _, i in got] == [11, 12, 13, 14] and got[0] == ("", 11) and got[-1] == ("b", 14)
    assert number_rows(df.limit(0), [F.col("k")], "i").count() == 0


def _random_feed(seed: int, days: int = 6):
    rng = random.Random(seed)
    names = ["Ada", "Bo", "Cy", "Di", "Ed", "Flo", None]
    teams = ["Alpha", "Beta", "Gamma", "Omega", None]
    positions = ["Defender", "Forward", "Midfielder", None]
    start = datetime.date(2030, 1, 1)
    rows = []
    for d in range(days):
        for _ in range(rng.randint(3, 12)):
            rows.append((start + datetime.timedelta(days=7 * d), rng.choice(teams), rng.choice([1, 2, 3, None]),
                         rng.choice(names), rng.choice(positions), rng.choice([0, 1, 2, 3, None]), 0,
                         rng.choice([0, 1, None]), 0, 0.0, 0.0))
    return rows


SCHEMA = ("feed_date date, team string, jersey_no int, player string, position string, appearances int, "
          "substitutions int, goals int, penalties int, yellow_cards double, red_cards double")


def test_insert_only_ingest_one_pass_equals_day_by_day(spark):
    feed = spark.createDataFrame(_random_feed(1), SCHEMA)
    rows = feed.select(*ingest.PLAYER_COLUMNS, F.col("feed_date").alias("loaded_on"))
    stored = rows.limit(0)
    for (day,) in sorted(feed.select("feed_date").distinct().collect()):
        batch = rows.where(F.col("loaded_on") == F.lit(day))
        stored = stored.unionByName(ingest.insert_unseen(batch, stored, ingest.PLAYER_KEY)).checkpoint()
    one_pass = ingest.first_delivery_rows(rows, ingest.PLAYER_KEY, "loaded_on")
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, one_pass.collect()), key=repr)


def test_history_one_pass_equals_applying_each_snapshot(spark):
    for seed in (2, 3):
        feed = spark.createDataFrame(_random_feed(seed), SCHEMA)
        stats = ingest.operational_player_stats(feed).checkpoint()
        teams = spark.createDataFrame([("Alpha", 1), ("Beta", 2), ("Gamma", 3)], "team_name string, team_id bigint")
        positions = spark.createDataFrame([(1, None), (2, "Defender"), (3, "Forward"), (4, "Midfielder")],
                                          "pos_id int, pos_name string")
        events = scd.snapshot_events(stats, teams, positions).checkpoint()
        one_pass = scd.extend_history(scd.empty_dimension(spark), events)
        dim = scd.empty_dimension(spark)
        for (day,) in sorted(feed.select("feed_date").distinct().collect()):
            snap = scd.snapshot(stats, teams, positions, day)
            dim = scd.scd6_apply(dim, snap, day).dimension.checkpoint()
        cols = scd.PLAYER_DIM_COLUMNS
        assert sorted(map(tuple, dim.select(*cols).collect()), key=repr) == \
            sorted(map(tuple, one_pass.select(*cols).collect()), key=repr)
        assert scd.history_problems(one_pass).count() == 0


def test_an_earlier_as_of_is_rejected(spark):
    # Made-up member for the test.
    dim = spark.createDataFrame(
        [(1, 1, "Ada", None, 1, None, 2, datetime.date(2030, 2, 1), None, True)], scd.PLAYER_DIM)
    snap = spark.createDataFrame([("Ada", 2, 2, 9)], "player_name string, team_id bigint, pos_id int, jersey_no int")
    with pytest.raises(ValueError):
        scd.scd6_apply(dim, snap, datetime.date(2030, 1, 1))
    events = spark.createDataFrame([("Ada", datetime.date(2030, 1, 1), 2, 2, 9, True)],
                                   "player_name string, day date, team_id bigint, pos_id int, jersey_no int, "
                                   "present boolean")
    with pytest.raises(ValueError):
        scd.extend_history(dim, events)
    same_day = scd.scd6_apply(dim, snap.where("false"), datetime.date(2030, 2, 1)).dimension
    assert same_day.count() == 1
