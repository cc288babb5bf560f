"""Whole-text helpers for Arrow batches: words, their hashes and added columns.

A word is a run of characters other than the space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

# Texts are worked on in pieces of about this many bytes, so that a task's memory depends on the
# longest text and not on how many rows Spark puts into a batch.
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Consecutive pieces of ``batch`` with about SLICE_BYTES of text each; no text is divided."""
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(size.astype(np.int64)) // SLICE_BYTES
    starts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
    for a, b in zip(starts, starts[1:]):
        yield batch.slice(a, b - a)


def words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in one array, and where each text's words start (one more than there
    are texts).  A null text has none.  ``lower`` turns A-Z, and nothing else, to lower case."""
    texts = pc.fill_null(texts, "")
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = split.flatten()
    offsets = np.asarray(split.offsets).astype(np.int64)
    offsets -= offsets[0]
    full = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    return flat.filter(full), before[offsets]


def distinct_words(flat: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The different words, and for every word its place among them."""
    encoded = flat.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)


def word_hashes(flat: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word."""
    if not len(flat):
        return np.zeros(0, np.uint64)
    different, place = distinct_words(flat)
    return pd.util.hash_array(different.to_numpy(zero_copy_only=False), categorize=False)[place]


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes with every input bit spread over all output bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


class Windows:
    """Hashes of any run of consecutive words by differences of prefix sums, modulo 2**64."""

    BASE = 0xD6E8FEB86659FD93

    def __init__(self, hashes: np.ndarray, base: int = BASE):
        def powers(factor: int) -> np.ndarray:
            out = np.full(len(hashes) + 1, factor, np.uint64)
            out[0] = 1
            return np.cumprod(out, dtype=np.uint64)

        self.down = powers(pow(base, -1, 1 << 64))
        self.sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers(base)[:-1], dtype=np.uint64, out=self.sums[1:])

    def at(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The hash of words ``start`` up to ``stop`` for each pair of positions."""
        return mixed((self.sums[stop] - self.sums[start]) * self.down[start])


def add_columns(df: DataFrame, fields: list[StructField], compute: Callable[[pa.RecordBatch], list],
                text: str = "text", keep: list[str] | None = None, finish: Callable[[], None] = lambda: None) -> DataFrame:
    """``df`` (or its columns ``keep``) with the columns ``fields``, which ``compute`` returns for each
    piece of a batch.  A column of ``df`` with the name of a new one is replaced.  ``finish`` runs at the end of
    each task, to let go of what the process, which outlives it, need not keep."""
    new = {f.name for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    read = list(dict.fromkeys([*kept, text]))
    schema = StructType([*(df.schema[c] for c in kept), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                for piece in slices(batch, text):
                    columns = [piece.column(c) for c in kept]
                    yield pa.RecordBatch.from_arrays([*columns, *(c if isinstance(c, pa.Array) else pa.array(c) for c in compute(piece))],
                                                     names=schema.names)
        finally:
            finish()
            pa.default_memory_pool().release_unused()

    return df.select(*(f"`{c}`" for c in read)).mapInArrow(run, schema)
