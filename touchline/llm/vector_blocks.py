"""Integer vectors, and queries that meet all of them in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import materialize

LARGEST = 1 << 23  # limit of a component, so that sums of products are exact
VECTORS = 65_536  # in a block at most
QUERIES = 16_384


def whole_numbers(vectors: DataFrame, scale: int, *columns: str) -> DataFrame:
    """``vec_id``, ``columns`` and ``v``, the components of ``embedding`` times ``scale`` rounded down.

    Rows without a vec_id are left out, and so are vectors that are null or hold nulls or values that are not
    finite.  Components beyond LARGEST count as that."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), *columns, whole.alias("v"))


def stored(vectors: DataFrame, purpose: str) -> DataFrame:
    """The vectors as a stored table with their ``place`` in it, by which repeated rows are dealt out evenly."""
    return materialize(vectors.withColumn("place", F.monotonically_increasing_id()), purpose)


def blocks_of(rows: int, most: int) -> int:
    """Into how many blocks so many rows are divided: small tables into a few dozen, to work on side by side."""
    return max(1, -(-rows // most), min(64, rows // 4096))


def numbers_below(n: Column) -> Column:
    return F.sequence(F.lit(0), n - 1)


def meet(queries: DataFrame, vectors: DataFrame, keys: list[str], compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """What ``compare`` returns for the queries and vectors of each block, a combination of ``keys``."""
    return queries.groupBy(*keys).cogroup(vectors.groupBy(*keys)).applyInArrow(compare, schema)


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` numbers; shorter ones are filled with zeros."""
    lists = vectors.combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks) if lists.num_chunks else pa.array([], vectors.type)
    sizes = np.diff(np.asarray(lists.offsets))
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def widest(*tables: pa.Table) -> int:
    """The size of the longest vector in column ``v``."""
    return max((int(np.diff(np.asarray(c.offsets)).max(initial=0)) for t in tables for c in t.column("v").chunks), default=0)


def place_in_row(row: np.ndarray) -> np.ndarray:
    """For sorted row numbers the place of each entry within its row, from 0."""
    return np.arange(len(row)) - np.searchsorted(row, row)


def best(row: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` highest scores of each row are, of equal ones those with the smallest vec_id, in order."""
    order = np.lexsort((vec_id, -score, row))
    return order[place_in_row(row[order]) < k]


def kth_highest(scores: np.ndarray, k: int, least: np.ndarray) -> np.ndarray:
    """For each row of a matrix its k-th highest score, or ``least`` where that is higher."""
    n = scores.shape[1]
    return np.maximum(least, np.partition(scores, n - k, axis=1)[:, n - k]) if n >= k else least


def best_of_rows(scores: np.ndarray, vec_id: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of the ``k`` highest scores in each row of a matrix, from ``least`` on."""
    row, col = np.nonzero(scores >= kth_highest(scores, k, least)[:, None])
    value = scores[row, col]
    first = best(row, value, vec_id[col], k)
    return row[first], col[first], value[first]
