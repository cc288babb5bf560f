"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction, and a vector passes it when it points closely enough that way.  The directions form
a random product code: either half of the vector has a code book, and a direction takes one word of each.  So
the many directions are never stored, and those that a vector passes are listed by combining the best sums of
its halves.  Vectors that pass a common filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.session import materialize

BLOCK = 256  # members of one filter that are compared with each other in one go
PAIRS = 100_000  # compared at once


class CapFilters:
    """About ``count`` random product-code directions for vectors of ``dim`` numbers.  Each vector passes those
    ``each`` that it points to most, so its cap is as wide as that takes.  Vectors with fewer than 8 numbers
    all share one filter."""

    def __init__(self, dim: int, count: int, each: int, seed: int = 11):
        rng = np.random.default_rng([seed, dim])
        self.each, self.size = each, max(each, round(count ** 0.5))
        self.halves = [slice(0, dim // 2), slice(dim // 2, dim)] if dim >= 8 else []
        books = [rng.standard_normal((self.size, dim // 2 if h.start == 0 else dim - dim // 2)) for h in self.halves]
        self.books = [b / np.linalg.norm(b, axis=1, keepdims=True) for b in books]
        # The sum of the i-th best left word and the j-th best right word has i * j sums at least as good.
        left, right = np.divmod(np.arange(each * each), each)
        reach = (left + 1) * (right + 1) <= each
        self.left, self.right = left[reach], right[reach]

    def _highest(self, sums: np.ndarray) -> np.ndarray:
        """The words with each row's ``each`` highest sums, best first."""
        top = np.argpartition(-sums, self.each - 1, axis=1)[:, :self.each]
        return np.take_along_axis(top, np.argsort(-np.take_along_axis(sums, top, axis=1), axis=1), axis=1)

    @classmethod
    def for_recall(cls, dim: int, vectors: int, least: float, recall: float) -> CapFilters:
        """Filters for so many vectors, of which each passes as many as it takes for the wanted share of pairs with
        a cosine of ``least`` to meet in one.  There are so many filters that unrelated vectors meet a few times at
        most, however many vectors there are; so near pairs need more filters each as the table grows."""
        each = 20
        while True:
            filters = cls(dim, max(100_000, vectors * each // 4), each)
            if filters.met(least) >= recall:
                return filters
            each = each * 6 // 5

    def met(self, cosine: float, pairs: int = 2000, seed: int = 1) -> float:
        """The share of random pairs with the given cosine that pass a common filter."""
        if not self.books:
            return 1.0
        rng, found, piece = np.random.default_rng(seed), 0, max(1, min(pairs, 10_000_000 // self.size))
        dim = self.halves[1].stop
        for start in range(0, pairs, piece):
            x, away = rng.standard_normal((2, min(piece, pairs - start), dim))
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            away -= (away * x).sum(axis=1, keepdims=True) * x
            y = cosine * x + (1 - cosine ** 2) ** 0.5 * away / np.linalg.norm(away, axis=1, keepdims=True)
            found += sum(bool(np.intersect1d(a, b).size) for a, b in zip(self.passed(x), self.passed(y)))
        return found / pairs

    def passed(self, unit: np.ndarray) -> np.ndarray:
        """The sorted numbers of the filters that each unit vector passes, a row for each."""
        if not self.books:
            return np.zeros((len(unit), 1), np.int64)
        sums = [unit[:, h] @ b.T for h, b in zip(self.halves, self.books)]
        best = [self._highest(s) for s in sums]
        top = [np.take_along_axis(s, b, axis=1) for s, b in zip(sums, best)]
        chosen = np.argsort(-(top[0][:, self.left] + top[1][:, self.right]), axis=1)[:, :self.each]
        number = best[0][:, self.left] * self.size + best[1][:, self.right]
        return np.sort(np.take_along_axis(number, chosen, axis=1), axis=1)


def _unit(vectors: pa.Array, dim: int) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _forest(first: np.ndarray, second: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows the smallest row that it reaches by the given pairs."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[first], root[second])
        new = root.copy()
        np.minimum.at(new, first, low)
        np.minimum.at(new, second, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(table: pa.Table, dim: int, least: float) -> Iterator[pa.RecordBatch]:
    """Link counts and a spanning forest of the links within each group of consecutive rows."""
    get = lambda c: table.column(c).to_numpy()
    code, slot, vec, weight = get("filter"), get("slot"), get("id"), get("copies")
    cross = get("low") != get("high")
    x, n = _unit(table.column("v").combine_chunks(), dim), table.num_rows
    starts = np.flatnonzero(np.append(True, _new_group(table)))
    end = np.repeat(np.append(starts[1:], n), np.diff(np.append(starts, n)))
    lists = table.column("filters").combine_chunks().flatten().to_numpy().reshape(n, -1)
    later = end - np.arange(n) - 1
    links, pairs = np.zeros(n, np.int64), []
    for rows in np.split(np.arange(n), np.flatnonzero(np.diff(np.cumsum(later) // PAIRS)) + 1):
        first = np.repeat(rows, later[rows])
        second = first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(later[rows]) - later[rows], later[rows])
        keep = ~cross[first] | (slot[first] != slot[second])
        first, second = first[keep], second[keep]
        near = np.einsum("ij,ij->i", x[first], x[second]) >= least
        first, second = first[near], second[near]
        pairs.append((first, second))
        # A pair that shares several filters is counted at the smallest one.
        earlier = np.zeros(len(first), bool)
        for column in range(lists.shape[1]):
            own = lists[first, column]
            earlier |= (own < code[first]) & (lists[second] == own[:, None]).any(axis=1)
        first, second = first[~earlier], second[~earlier]
        np.add.at(links, first, weight[second])
        np.add.at(links, second, weight[first])
    root = _forest(*map(np.concatenate, zip(*pairs)), n)
    told = (links > 0) | (root != np.arange(n))
    yield pa.RecordBatch.from_arrays([pa.array(vec[told]), pa.array(vec[root[told]]), pa.array(links[told])], names=["id", "other", "links"])


KEYS = ["label", "filter", "low", "high"]


def _new_group(table: pa.Table) -> np.ndarray:
    """Whether each row but the first begins a new group."""
    return np.any([np.diff(table.column(k).to_numpy()) != 0 for k in KEYS], axis=0)


def link_vectors(vectors: DataFrame, least: float = 0.93, recall: float = 0.985) -> DataFrame:
    """One row per ``vec_id``: ``n_links``, the other vectors with the same label and a cosine of ``least`` or
    more that the filters find, ``component_id``, the smallest vec_id reachable by links, and ``kept``, whether
    that is the vector itself.

    Of links at the limit about the share ``recall`` is found, however large the table is, and of closer ones more;
    none is below ``least``.  Vectors that are null, zero, or hold nulls or values
    that are not finite, and those without a label, link with nothing.  Equal vectors are compared once and
    counted fully.  Of rows with the same vec_id the first by label, then embedding, counts; rows without an id
    give one row without links."""
    one = vectors.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("r")).select(
        "vec_id", F.col("r.label").cast("long").alias("label"), F.col("r.embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = one.where("vec_id IS NOT NULL AND label IS NOT NULL").where(finite)
    classes = materialize(usable.groupBy("label", "v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    facts = []
    for dim, count in sorted(tuple(r) for r in classes.groupBy(F.size("v")).count().collect()):
        facts.append(_links_of(classes.where(F.size("v") == dim), dim, count, least, recall))
    empty = classes.sparkSession.createDataFrame([], "id long, other long, links long")
    found = materialize(_union([empty, *facts]), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("id", "other")).withColumnRenamed("node", "id")
    told = classes.join(counts, "id", "left").join(roots, "id", "left").select(
        "label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    members = usable.select("vec_id", "label", "v").join(told, ["label", "v"]).select("vec_id", "n_links", "component_id")
    return one.select("vec_id").join(members, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def _union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for t in tables[1:]:
        out = out.union(t)
    return out


def _links_of(classes: DataFrame, dim: int, count: int, least: float, recall: float) -> DataFrame:
    """Link counts and spanning links of vectors of one length."""
    filters = CapFilters.for_recall(dim, count, least, recall)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                lists = filters.passed(_unit(piece.column("v"), dim))
                offsets = np.arange(0, lists.size + 1, lists.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([piece.column("id"), pa.ListArray.from_arrays(offsets, lists.ravel())], names=["id", "filters"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            cut = np.flatnonzero(_new_group(table))
            rest = table
            if len(cut):  # the last group may go on in the next batch
                yield from _compare(table.slice(0, cut[-1] + 1), dim, least)
                rest = table.slice(cut[-1] + 1)
        if rest is not None and rest.num_rows:
            yield from _compare(rest, dim, least)

    signed = materialize(classes.select("id", "v").mapInArrow(sign, "id long, filters array<long>").join(classes, "id"), "vector-filters")
    posts = signed.select("id", "label", F.explode("filters").alias("filter"))
    slots = posts.groupBy("label", "filter").agg(F.count("*").alias("n")).where("n > 1").select("label", "filter", F.ceil(F.col("n") / BLOCK).alias("slots"))
    # A filter with many members is divided into slots, and each pair of slots is compared by itself.
    placed = posts.join(slots, ["label", "filter"]).withColumn("slot", F.pmod(F.xxhash64("id"), "slots"))
    dealt = placed.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1))).select(
        "id", "label", "filter", "slot", F.least("slot", "with").alias("low"), F.greatest("slot", "with").alias("high"))
    full = dealt.join(signed.select("id", "v", "filters", "copies"), "id")
    return full.repartition(*KEYS).sortWithinPartitions(*KEYS).mapInArrow(compare, "id long, other long, links long")
