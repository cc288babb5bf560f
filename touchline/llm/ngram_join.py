"""Groups of documents whose sets of word n-grams (shingles) are nearly equal, by an exact Jaccard join.

Equal sets are joined first and go on as one.  Each other set is ordered with its rare shingles first; two
similar sets must share one of their first few, so only those are joined.  Pairs must also fit in length, in
the shared shingle's position and in what the rest of the sets can share.  Only then are the texts compared,
once per pair.

To find groups, not every pair is needed.  First, each document is compared with just two others of each
shared shingle.  All that this links is one component, and then only pairs of different components remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrow_text import Windows, mixed, slices, word_hashes, words
from touchline.llm.components import connected_components
from touchline.llm.substring_dedup import packed
from touchline.session import materialize

# Shingles are counted in so many cells by hash.  The table has a fixed size, so every task can have it; a
# shared cell only makes a rare shingle look more frequent, which changes the order but no result.
CELLS = 1 << 19
SKETCH = 8  # 64-bit words that tell whether an odd or even number of shingles fell on each bit
# The sketch of a large set is full, so sets of more than LONG shingles have a second one that is finer.
LONG, FINE = 1000, 128


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every different shingle of every text, sorted by both."""
    flat, offsets = words(texts, lower=True)
    size = np.diff(offsets)
    n = np.where(size >= width, size - width + 1, np.minimum(size, 1))
    text = np.repeat(np.arange(len(size)), n)
    start = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(offsets[:-1], n)
    code = Windows(word_hashes(flat)).at(start, np.minimum(start + width, offsets[1:][text]))
    order = np.lexsort((code, text))
    text, code = text[order], code[order]
    new = np.append(True, (text[1:] != text[:-1]) | (code[1:] != code[:-1]))[:len(text)]
    return text[new], code[new]


def needed(n: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles a set of ``n`` shares with any similar set at least."""
    return -(-percent * n // 100)


def frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents' shingles fall into each cell."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for piece in slices(batch):
                total += np.bincount((shingles(piece.column("text"), width)[1] % CELLS).astype(np.int64), minlength=CELLS)
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], names=["cell", "n"])

    found = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(CELLS, np.int64)
    out[found.cell] = found.n
    return out


def parities(owner: np.ndarray, code: np.ndarray, rows: int, size: int) -> np.ndarray:
    """For each of ``rows`` sets ``size`` 64-bit words, whose bits tell which cells hold an odd number of its
    shingles."""
    bit = (mixed(code) >> np.uint64(20)).astype(np.int64) % (64 * size)
    odd = (np.bincount(owner * 64 * size + bit, minlength=rows * 64 * size) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little").view(np.int64)


def describe(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """For every row its doc_id, ``n`` shingles, the set's hash in two parts, its ``sketch``, the ``fine`` one
    of a large set (else empty) and the ``rare`` shingles that a similar set must share one of."""
    shared = docs.sparkSession.sparkContext.broadcast(frequencies(docs, width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                text, code = shingles(piece.column("text"), width)
                rows = piece.num_rows
                n = np.bincount(text, minlength=rows)
                ends = np.cumsum(n)
                total = lambda values: np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])[np.append(0, ends)])
                one, two = total(mixed(code)), total(mixed(code ^ np.uint64(0x5851F42D4C957F2D)))
                sketch = parities(text, code, rows, SKETCH)
                long = n > LONG
                inside = long[text]
                fine = parities((np.cumsum(long) - 1)[text[inside]], code[inside], int(long.sum()), FINE)
                order = np.lexsort((code, shared.value[(code % CELLS).astype(np.int64)], text))
                place = np.arange(len(text)) - np.repeat(ends - n, n)
                # Sets this small are similar to equal ones only.
                first = np.where(100 * n >= percent * (n + 1), n - needed(n, percent) + 1, 0)
                rare = code[order][place < first[text]].view(np.int64)
                lists = lambda values, sizes: pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), pa.array(values))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(n), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)),
                     lists(sketch, np.full(rows, SKETCH)), lists(fine, FINE * long), lists(rare, first)],
                    names=["doc_id", "n", "one", "two", "sketch", "fine", "rare"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, one long, two long, sketch array<long>, fine array<long>, rare array<long>")


def _can_match(a: str, b: str, percent: int) -> Column:
    """Whether lengths and sketches allow two sets to be similar: they differ by so many shingles at least as
    their sketches have different bits."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    differ = sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH)), F.lit(0))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * differ <= (100 - percent) * (n + m))


def close_sketches(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of ids without those of two large sets whose fine sketches rule a match out.  An id
    may have several sets; one match is enough."""
    x, y = (sets.select(F.col("id").alias(c), F.col("n").alias(f"n_{c}"), F.col("fine").alias(f"fine_{c}")) for c in "ab")
    bits = F.zip_with("fine_a", "fine_b", lambda v, w: F.bit_count(v.bitwiseXOR(w)))
    # Null when just one of the two is large.
    differ = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    fits = (100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    return pairs.join(x, "a").join(y, "b").where(F.coalesce(fits, F.lit(True))).select("a", "b").distinct()


def similar(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) of document ids whose texts are similar."""
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = packed(docs, ["doc_id"]).join(ids, "doc_id")
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("packed").alias("left")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("packed").alias("right")), "b")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                sets = [shingles(pa.array([unpack(t).decode() for t in part.column(c).to_pylist()], pa.string()), width) for c in ("left", "right")]
                pair, code = (np.concatenate(x) for x in zip(*sets))
                order = np.lexsort((code, pair))
                pair, code = pair[order], code[order]
                common = np.bincount(pair[1:][(pair[1:] == pair[:-1]) & (code[1:] == code[:-1])], minlength=part.num_rows)
                union = np.bincount(pair, minlength=part.num_rows) - common
                yield part.select(["a", "b"]).filter(pa.array((100 * common >= percent * union) & (union > 0)))

    return both.select("a", "b", "left", "right").mapInArrow(verify, "a long, b long")


def group_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``n_shingles`` and ``component_id``, the smallest doc_id reachable
    by links.  Two documents are linked when they share at least ``percent`` of all their shingles.

    Words are compared with A-Z in lower case.  A text with fewer than ``width`` words is one shingle; a null
    text or one without words has none and is linked with nothing.  Rows with the same doc_id are one
    document, linked by any of their texts; a row without a doc_id is linked with nothing."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = materialize(describe(docs, width, percent), "shingles")
    known = rows.where("n > 0 AND doc_id IS NOT NULL")
    sets = known.groupBy("one", "two", "n").agg(F.min("doc_id").alias("id"))
    # One document stands for each set; its row is found again by id and hash.
    chosen = known.join(sets.select("one", "two", F.col("id").alias("doc_id")), ["one", "two", "doc_id"]).dropDuplicates(["doc_id", "one", "two"])
    chosen = materialize(chosen.select(F.col("doc_id").alias("id"), "n", "sketch", "fine", "rare"), "sets")
    posts = chosen.select("id", F.posexplode("rare").alias("place", "shingle"))
    sketches = chosen.select("id", "n", "sketch")

    ends = posts.groupBy("shingle").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    # Most shingles stand in one set only; both searches need no more than the others.
    shared = materialize(posts.join(ends, "shingle").select("id", "place", "shingle", "low", "high"), "shared")
    near = shared.select("id", F.explode(F.array("low", "high")).alias("other")).where("id <> other")
    near = near.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    near = near.join(sketches.alias("x"), F.col("a") == F.col("x.id")).join(sketches.alias("y"), F.col("b") == F.col("y.id"))
    near = close_sketches(near.where(_can_match("x", "y", percent)).select("a", "b"), chosen, percent)
    links = materialize(similar(materialize(near, "pairs"), docs, width, percent), "links")

    # What is left: pairs that share a shingle and are not in one component yet.
    roots = connected_components(links)
    placed = shared.join(roots, shared.id == roots.node, "left").select("id", "place", "shingle", F.coalesce("component", "id").alias("component"))
    mixed_up = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    open_posts = materialize(placed.join(mixed_up, "shingle").join(sketches, "id"), "open")
    x, y = F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place")
    reach = F.least("x.place", "y.place") + F.least(x, y)
    rest = open_posts.alias("x").join(open_posts.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.id") < F.col("y.id"))
                                      & (F.col("x.component") != F.col("y.component")) & _can_match("x", "y", percent)
                                      & ((100 + percent) * reach >= percent * (F.col("x.n") + F.col("y.n"))))
    rest = rest.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    rest = materialize(close_sketches(rest, chosen, percent), "pairs")
    if not rest.isEmpty():
        roots = connected_components(roots.toDF("a", "b").union(similar(rest, docs, width, percent)))

    members = sets.join(roots, sets.id == roots.node, "left").select("one", "two", F.coalesce("component", "id").alias("root"))
    own = known.select("doc_id", "one", "two").distinct().join(members, ["one", "two"]).groupBy("doc_id").agg(F.min("root").alias("root"))
    return rows.select("doc_id", F.col("n").alias("n_shingles")).join(own, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
