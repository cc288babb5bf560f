"""Approximate queries stay within their stated error of the exact answer."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from touchline.operators import reports
from touchline.plans import jobs
from touchline.plans.warehouse import Warehouse


def test_distinct_players_within_five_percent(spark, sf001):
    approx = {r.team: r.distinct_players for r in jobs.approx_distinct_players_by_team(spark, sf001).collect()}
    feed = Warehouse.from_folder(spark, sf001).feeds.player_feed
    exact = {r.team: r.n for r in feed.where(F.col("team").isNotNull() & F.col("player").isNotNull())
             .groupBy("team").agg(F.count_distinct("player").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[t] - exact[t]) <= 0.05 * exact[t] for t in exact)


def test_quartiles_within_rank_error(spark, sf001):
    wh = Warehouse.from_folder(spark, sf001)
    got = {r.pos_id: r for r in jobs.approx_goals_quantiles_by_position(spark, sf001).collect()}
    eligible = (reports.current_players(wh.player_fact, wh.player_dim)
                .where((F.col("appearances") >= 10) & F.col("goals_per_appearance").isNotNull()))
    values = {}
    for r in eligible.select("pos_id", F.col("goals_per_appearance").cast("double").alias("v")).collect():
        values.setdefault(r.pos_id, []).append(r.v)
    assert got.keys() == values.keys()
    for pos, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[pos].players == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            value = getattr(got[pos], name)
            ranks = [i + 1 for i, v in enumerate(vs) if v == value]
            assert ranks, (pos, name, value)
            tolerance = max(1, math.ceil(0.01 * n))
            assert min(abs(r - q * n) for r in ranks) <= tolerance
