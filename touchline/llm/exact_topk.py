"""Exact top-k search by inner product in buckets of vectors of similar length.

A query's k-th best score so far, divided by the lengths of query and bucket, is the cosine that a vector of
the bucket needs.  Over 1, the whole bucket is skipped.  If it is high, a vector's largest coordinates must
lie close to the query's, which rules out most vectors before any product is formed; otherwise all vectors
that are long enough are multiplied.  Both ways are exact (Teflioudi et al., "LEMP: Fast Retrieval of Large
Entries in a Matrix Product").
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.vector_blocks import QUERIES, VECTORS, best, best_of_rows, blocks_of, kth_highest, matrix, meet, numbers_below, stored, whole_numbers, widest

SEEDS = 4096  # longest vectors that give every query its first threshold
CHUNK = 4096  # vectors of similar length that share a local threshold
PRODUCTS = 1 << 22  # formed at once
SHARP = 0.95  # local cosine from which coordinates are compared first
FOCUS = 4  # coordinates compared
RATIO = 1.1  # between the longest and shortest vector of a bucket
LOWEST = -float(1 << 62)
SLACK = 1e-9  # for rounding of lengths and cosines
FOUND = "query_id long, vec_id long, score long"


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """For each of ``queries`` the ``k`` vectors with the highest inner product (all, if there are fewer):
    query_id, rank from 1, vec_id, score.  Both tables have vec_id and embedding.

    Components are multiplied by ``scale`` and rounded down, so scores are whole and exact.  Of equal scores
    the smaller vec_id comes first.  A vector with the query's own vec_id is never returned.  Vectors that are
    null or hold nulls or values that are not finite take no part, nor do rows without a vec_id; a shorter
    vector counts as having zeros behind.  Repeated vectors are returned as often as they are stored, but a
    vec_id is asked for only once, with its first vector in order."""
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    rows = stored(whole_numbers(vectors, scale).withColumn("length", length), "search-vectors")
    bucket = F.floor(F.log(F.greatest("length", F.lit(1.0))) / float(np.log(RATIO))).cast("int")
    # Lengths span few powers of RATIO, so there are some hundred buckets at most.
    buckets = rows.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n"), F.max("length").alias("longest")).collect()
    seeds = rows.orderBy(F.desc("length"), "vec_id").limit(SEEDS).select("vec_id", "v").toArrow()
    shared = rows.sparkSession.sparkContext.broadcast(seeds)

    def thresholds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = pa.Table.from_batches([batch])
            width = widest(asked, shared.value)
            q, own = matrix(asked["v"], width), asked["vec_id"].to_numpy()
            longest, ids = matrix(shared.value["v"], width), shared.value["vec_id"].to_numpy()
            least = np.full(len(q), LOWEST)
            for part in _parts(np.arange(len(q)), len(ids)):
                least[part] = kth_highest(_scores(q[part], own[part], longest, ids), k, least[part])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least)], names=[*batch.schema.names, "least"])

    asked = whole_numbers(queries, scale).groupBy("vec_id").agg(F.min("v").alias("v")).withColumn("length", length)
    asked = stored(asked.mapInArrow(thresholds, "vec_id long, v array<int>, length double, least double"), "search-queries")
    parts = blocks_of(asked.count(), QUERIES)
    if not buckets:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    known = F.array(*(F.struct(F.lit(b.bucket).alias("bucket"), F.lit(b.longest).alias("longest"), F.lit(blocks_of(b.n, VECTORS)).alias("slots")) for b in buckets))
    reached = F.filter(known, lambda b: b.longest * F.col("length") * (1 + SLACK) >= F.col("least"))
    placed = asked.withColumn("part", F.pmod("place", F.lit(parts)).cast("int")).select("*", F.inline(reached)).withColumn("slot", F.explode(numbers_below(F.col("slots"))))
    slots = F.element_at(F.create_map(*(F.lit(x) for b in buckets for x in (b.bucket, blocks_of(b.n, VECTORS)))), F.col("bucket"))
    dealt = rows.withColumn("bucket", bucket).withColumn("slot", F.pmod("place", slots).cast("int")).withColumn("part", F.explode(numbers_below(F.lit(parts))))
    found = meet(placed.select("bucket", "part", "slot", "vec_id", "v", "length", "least"), dealt.select("bucket", "part", "slot", "vec_id", "v", "length"),
                 ["bucket", "part", "slot"], lambda q, p: _search(q, p, k), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _scores(q: np.ndarray, own: np.ndarray, p: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Inner products of queries and vectors; LOWEST where both have the same vec_id."""
    if np.abs(q).max(initial=0) * np.abs(p).max(initial=0) * q.shape[1] < 1 << 53:
        q, p = q.astype(np.float64), p.astype(np.float64)  # still exact, and faster
    scores = q @ p.T
    same = np.flatnonzero(np.isin(own, ids))
    row, col = np.nonzero(own[same, None] == ids)
    scores[same[row], col] = LOWEST
    return scores


def _search(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The best vectors of one block for each of its queries, as far as they can be among the best of all."""
    width = widest(queries, vectors)
    q, own, q_length, least = matrix(queries["v"], width), queries["vec_id"].to_numpy(), queries["length"].to_numpy(), queries["least"].to_numpy().copy()
    by_length = np.argsort(-vectors["length"].to_numpy(), kind="stable")
    p, ids, p_length = matrix(vectors["v"], width)[by_length], vectors["vec_id"].to_numpy()[by_length], vectors["length"].to_numpy()[by_length]
    row, col, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for start in range(0, len(p), CHUNK):
        chunk, chunk_ids = p[start:start + CHUNK], ids[start:start + CHUNK]
        reach = q_length * p_length[start]
        live = np.flatnonzero(reach * (1 + SLACK) >= least)
        if not len(live):
            break  # the other vectors are shorter still
        cosine = np.where(reach[live] > 0, least[live] / np.maximum(reach[live], 1), -1)
        found = [(row, col, score)]
        plain = [live[cosine < SHARP]]
        for part in _parts(live[cosine >= SHARP], len(chunk)):
            near = _near_coordinates(q[part], q_length[part], least[part], chunk, p_length[start:start + CHUNK])
            many = near.sum(axis=1) > len(chunk) // 16
            plain.append(part[many])  # whole copies of the query, say
            r, c = np.nonzero(near & ~many[:, None])
            for some in _parts(np.arange(len(r)), q.shape[1]):
                asker, other = part[r[some]], c[some]
                scores = np.einsum("ij,ij->i", q[asker], chunk[other])
                keep = (scores >= least[asker]) & (own[asker] != chunk_ids[other])
                found.append((asker[keep], other[keep] + start, scores[keep]))
        for part in _parts(np.concatenate(plain), len(chunk)):
            r, c, scores = best_of_rows(_scores(q[part], own[part], chunk, chunk_ids), chunk_ids, k, np.maximum(least[part], LOWEST / 2))
            found.append((part[r], c + start, scores.astype(np.int64)))
        row, col, score = map(np.concatenate, zip(*found))
        first = best(row, score, ids[col], k)
        row, col, score = row[first], col[first], score[first]
        full = np.flatnonzero(np.append(row[1:] != row[:-1], True)[:len(row)])
        full = full[np.bincount(row, minlength=len(q))[row[full]] == k]
        least[row[full]] = np.maximum(least[row[full]], score[full])
    return pa.table([pa.array(own[row]), pa.array(ids[col]), pa.array(score)], names=["query_id", "vec_id", "score"])


def _parts(rows: np.ndarray, width: int) -> list[np.ndarray]:
    return np.array_split(rows, -(-len(rows) * max(1, width) // PRODUCTS)) if len(rows) else []


def _near_coordinates(q: np.ndarray, q_length: np.ndarray, least: np.ndarray, p: np.ndarray, p_length: np.ndarray) -> np.ndarray:
    """Which pairs' directions can be as close as the threshold asks, judged by the query's largest coordinates:
    two directions at an angle of t differ by at most t in their angle to every axis."""
    q, p = q / q_length[:, None], p / np.maximum(p_length, 1)[:, None]
    angle = np.arccos(np.clip(least / (q_length * p_length[0]), -1, 1)) + 1e-6
    possible = np.ones((len(q), len(p)), bool)
    for axis in np.argsort(-np.abs(q), axis=1)[:, :FOCUS].T:
        to_axis = np.arccos(np.clip(q[np.arange(len(q)), axis], -1, 1))
        low, high = np.cos(np.minimum(to_axis + angle, np.pi)), np.cos(np.maximum(to_axis - angle, 0))
        along = p.T[axis]
        possible &= (along >= low[:, None] - SLACK) & (along <= high[:, None] + SLACK)
    return possible
