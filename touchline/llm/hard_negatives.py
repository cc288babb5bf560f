"""Hard negatives for contrastive training, from exact scores of anchors against every vector.

Scores are formed by the method of the Four Russians.  For every eight dimensions of an anchor a table holds
the sums of all 256 subsets of its components.  A vector's components are cut into bit planes, eight bits to
a byte, and each byte picks its subset's sum; doubling from plane to plane gives the full inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.vector_blocks import QUERIES, VECTORS, best, best_of_rows, blocks_of, matrix, meet, numbers_below, place_in_row, stored, whole_numbers, widest

TOGETHER = 64  # anchors and
ROWS = 1024  # vectors that are scored in one go, so that sums stay in the processor's cache
LOWEST = -(1 << 62)


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """The packed bits of whole numbers by plane, group of eight dimensions and vector; the last plane is that of
    the sign (two's complement)."""
    largest = int(max(vectors.max(initial=0), -vectors.min(initial=0) - 1))
    return np.stack([np.packbits((vectors >> b & 1).astype(np.uint8), axis=1, bitorder="little").T for b in range(largest.bit_length() + 1)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions and each byte, every anchor's sum of the components whose bits are set."""
    groups = -(-anchors.shape[1] // 8)
    padded = np.zeros((len(anchors), groups * 8), anchors.dtype)
    padded[:, :anchors.shape[1]] = anchors
    sums = np.zeros((groups, 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + padded[:, bit::8].T[:, None]
    return sums


def scores(anchors: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Inner products of all anchors with all vectors, piece by piece: numbers of the anchors, numbers of the
    vectors and the matrix of their scores."""
    planes = bit_planes(vectors)
    bound = int(np.abs(anchors).max(initial=0)) * max(1, anchors.shape[1]) << len(planes)
    whole = np.int32 if bound < 1 << 31 else np.int64
    for a in range(0, len(anchors), TOGETHER):
        sums = subset_sums(anchors[a:a + TOGETHER].astype(whole))
        for v in range(0, len(vectors), ROWS):
            total = np.zeros((len(vectors[v:v + ROWS]), sums.shape[2]), whole)
            picked = np.empty_like(total)
            for plane in reversed(range(len(planes))):
                total <<= 1
                for table, byte in zip(sums, planes[plane, :, v:v + ROWS]):
                    np.take(table, byte, axis=0, out=picked, mode="clip")
                    if plane == len(planes) - 1:
                        total -= picked
                    else:
                        total += picked
            yield np.arange(a, a + total.shape[1]), np.arange(v, v + len(total)), total.T.astype(np.int64)


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """Hard negatives for ``anchors``: anchor_id, positive_id, rank from 1, negative_id, positive_score,
    negative_score.  Both tables have vec_id, label and embedding.

    An anchor's positives are the ``positives`` other vectors of its label with the highest scores.  For each of
    them the ``negatives`` highest vectors of other labels are returned whose score is from ``low`` to ``high``
    percent of the positive's.  Where there are fewer, all are returned; a positive with a negative score has
    none.  Of equal scores the smaller vec_id comes first.

    A score is the inner product of the components times ``scale``, rounded down.  Rows without vec_id or label,
    and vectors that are null or hold nulls or values that are not finite, take no part; a shorter vector counts
    as having zeros behind.  Repeated vectors count each time; of anchors with the same vec_id only the first by
    label, then vector, counts."""
    label = F.col("label").cast("string").alias("label")
    rows = stored(whole_numbers(vectors.where("label IS NOT NULL"), scale, label), "mined-vectors")
    one = whole_numbers(anchors.where("label IS NOT NULL"), scale, label).groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("a"))
    asked = stored(one.select("vec_id", "a.*"), "anchors")
    slots, parts = blocks_of(rows.count(), VECTORS), blocks_of(asked.count(), QUERIES)
    keys = ["part", "slot"]
    dealt = rows.select("vec_id", "label", "v", F.pmod("place", F.lit(slots)).cast("int").alias("slot"), F.explode(numbers_below(F.lit(parts))).alias("part"))
    spread = lambda a: a.withColumn("part", F.pmod("place", F.lit(parts)).cast("int")).withColumn("slot", F.explode(numbers_below(F.lit(slots)))).drop("place")

    near = meet(spread(asked), dealt, keys, lambda a, v: _positives(a, v, positives), "anchor_id long, positive_id long, score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    chosen = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    wanted = chosen.where("score >= 0").groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "score"))).alias("positives"))
    with_positives = stored(asked.drop("place").join(wanted.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), "anchors-with-positives")

    found = meet(spread(with_positives), dealt, keys, lambda a, v: _negatives(a, v, negatives, low, high),
                 "anchor_id long, positive_id long, place int, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _by_label(anchors: pa.Table, vectors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The labels of both as numbers."""
    different = {label: i for i, label in enumerate(dict.fromkeys([*anchors["label"].to_pylist(), *vectors["label"].to_pylist()]))}
    return tuple(np.fromiter(map(different.get, t["label"].to_pylist()), np.int64, t.num_rows) for t in (anchors, vectors))


def _positives(anchors: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The best vectors of a block with each anchor's own label."""
    width = widest(anchors, vectors)
    a, v, a_id, v_id = matrix(anchors["v"], width), matrix(vectors["v"], width), anchors["vec_id"].to_numpy(), vectors["vec_id"].to_numpy()
    a_label, v_label = _by_label(anchors, vectors)
    found = [(np.zeros(0, np.int64),) * 3]
    for label in np.unique(a_label):
        mine, same = np.flatnonzero(a_label == label), np.flatnonzero(v_label == label)
        for r, c, score in scores(a[mine], v[same]):
            r, c = mine[r], same[c]
            score[a_id[r][:, None] == v_id[c]] = LOWEST
            row, col, value = best_of_rows(score, v_id[c], k, np.full(len(r), LOWEST + 1))
            found.append((r[row], c[col], value))
    row, col, score = map(np.concatenate, zip(*found))
    first = best(row, score, v_id[col], k)
    return pa.table([pa.array(a_id[row[first]]), pa.array(v_id[col[first]]), pa.array(score[first])], names=["anchor_id", "positive_id", "score"])


def _negatives(anchors: pa.Table, vectors: pa.Table, k: int, low: int, high: int) -> pa.Table:
    """The best vectors of a block with other labels within the bounds of each anchor's positives."""
    width = widest(anchors, vectors)
    a, v, a_id, v_id = matrix(anchors["v"], width), matrix(vectors["v"], width), anchors["vec_id"].to_numpy(), vectors["vec_id"].to_numpy()
    a_label, v_label = _by_label(anchors, vectors)
    wanted = anchors["positives"].to_pylist()
    most = max(map(len, wanted), default=0)
    positive = np.array([[p["score"] for p in own] + [-1] * (most - len(own)) for own in wanted], np.int64).reshape(len(wanted), most)
    # Percentages of whole scores, rounded inwards; what is missing gets bounds that nothing meets.
    floor = np.where(positive < 0, -LOWEST, -(-low * positive // 100))
    ceiling = np.where(positive < 0, LOWEST, high * positive // 100)
    found = [(np.zeros(0, np.int64),) * 4]
    for r, c, score in scores(a, v):
        score[a_label[r][:, None] == v_label[c]] = LOWEST
        row, col = np.nonzero((score >= floor[r].min(axis=1)[:, None]) & (score <= ceiling[r].max(axis=1)[:, None]))
        value = score[row, col]
        order = np.lexsort((v_id[c][col], -value, row))
        row, col, value = row[order], col[order], value[order]
        for place in range(most):
            inside = np.flatnonzero((value >= floor[r[row], place]) & (value <= ceiling[r[row], place]))
            inside = inside[place_in_row(row[inside]) < k]
            found.append((r[row[inside]] * most + place, c[col[inside]], value[inside], np.full(len(inside), place)))
    pair, col, value, place = map(np.concatenate, zip(*found))
    first = best(pair, value, v_id[col], k)
    pair, col, value, place = pair[first], col[first], value[first], place[first]
    row = pair // max(most, 1)
    return pa.table([pa.array(a_id[row]), pa.array([wanted[i][j]["positive_id"] for i, j in zip(row.tolist(), place.tolist())], pa.int64()), pa.array(place + 1, pa.int32()),
                     pa.array(v_id[col]), pa.array(positive[row, place]), pa.array(value)],
                    names=["anchor_id", "positive_id", "place", "negative_id", "positive_score", "negative_score"])
