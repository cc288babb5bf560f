"""Ratings solve their equations: compared with a direct solution, and with a table worked out by hand."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.operators.ratings import team_strength
from touchline.plans.warehouse import Warehouse

FACT = "home_team_id long, away_team_id long, date_id date, home_goals_scored int, away_goals_scored int"
TEAMS = "team_id long, team_name string"


def direct(rows):
    teams = sorted({t for r in rows for t in r[:2]})
    place = {t: i for i, t in enumerate(teams)}
    left, right = 2 * np.eye(len(teams)), np.ones(len(teams))
    for home, away, hg, ag in rows:
        h, a = place[home], place[away]
        left[h, h] += 1
        left[a, a] += 1
        left[h, a] -= 1
        left[a, h] -= 1
        right[h] += np.sign(hg - ag) / 2
        right[a] -= np.sign(hg - ag) / 2
    return dict(zip(teams, np.linalg.solve(left, right)))


def test_two_teams_by_hand(spark):
    """After one win the equations 3a = 1.5 + b and 3b = 0.5 + a give 0.625 and 0.375."""
    day = datetime.date(2030, 9, 1)
    fact = spark.createDataFrame([(1, 2, day, 2, 0), (1, 2, day, None, None), (2, 1, datetime.date(2030, 10, 1), 5, 0), (2, 1, datetime.date(2030, 7, 31), 5, 0)], FACT)
    found = {r.team_id: r for r in team_strength(fact, spark.createDataFrame([(1, "Alpha"), (2, "Beta")], TEAMS), day).collect()}
    assert found[1].rating == pytest.approx(0.625, rel=1e-7) and found[2].rating == pytest.approx(0.375, rel=1e-7)
    assert tuple(found[1])[:6] == (1, "Alpha", 1, 1, 0, 3) and tuple(found[2])[:6] == (2, "Beta", 1, 0, 1, 0)
    assert team_strength(fact, spark.createDataFrame([], TEAMS), "2030-08-15").count() == 0


def test_against_a_direct_solution(spark, sf001):
    wh = Warehouse.from_folder(spark, sf001)
    last = wh.played_matches.agg(F.max("date_id")).first()[0]
    start = datetime.date(last.year - (last.month < 8), 8, 1)
    rows = [tuple(r) for r in wh.played_matches.where(F.col("date_id").between(start, last)).dropna(subset=["home_goals_scored", "away_goals_scored"])
            .select("home_team_id", "away_team_id", "home_goals_scored", "away_goals_scored").collect()]
    found = {r.team_id: r.rating for r in team_strength(wh.played_matches, wh.team_dim, last).collect()}
    assert found == pytest.approx(direct(rows), rel=1e-6) and np.mean(list(found.values())) == pytest.approx(0.5)
