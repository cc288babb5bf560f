"""Connected components of a link table, found by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node that is not its component's
    smallest.  ``links`` has two columns of node ids; direction, repeats and links of a node with itself do
    not matter.

    Each step ties the larger neighbours of a node to its smallest one, then its smaller ones, until every
    component is a star (Kiveris et al., "Connected Components in MapReduce and Beyond").  Neighbourhoods are
    never gathered: a node's minimum is an aggregate, joined back to its links."""
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    state, before = materialize(edges, "links"), None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component"))
        both = state.union(state.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
        large = both.join(least, F.col("a") == F.col("k")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), "m")
        small = large.join(least, F.col("a") == F.col("k")).where("b <> m").select("b", "m").union(least)
        state, before = materialize(small.toDF("a", "b").distinct(), "links"), now
