"""Removal of long word sequences that an earlier document already holds.

The corpus is read as a De Bruijn graph of word k-mers.  Of each window of ``span`` words the k-mer with the
smallest hash stands for it, so that equal windows choose the same k-mer and only one k-mer in about a dozen
is ever shuffled.  Where a repeated k-mer always has the same surroundings, its path does not branch, and one
row decides all windows around it.  At branches the windows are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from touchline.llm.arrow_text import Windows, add_columns, slices, word_hashes, words
from touchline.session import materialize

SECOND_BASE = 0xA0761D6478BD642F | 1


def choose_kmers(hashes: np.ndarray, offsets: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """For every run of window starts that share a k-mer: text number, first and last start (in all words),
    k-mer hash and the hash of all words from the first window to the last."""
    k = (span + 1) // 2
    size = np.diff(offsets)
    n = np.maximum(size - span + 1, 0)
    if not n.any():
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    grams = Windows(hashes)
    code = grams.at(np.arange(len(hashes) - k + 1), np.arange(k, len(hashes) + 1))
    text = np.repeat(np.arange(len(size)), n)
    start = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(offsets[:-1], n)
    choice = np.empty(len(hashes) - span + 1, np.int64)
    view = np.lib.stride_tricks.sliding_window_view(code, span - k + 1)
    for a in range(0, len(view), 1 << 18):
        choice[a:a + (1 << 18)] = view[a:a + (1 << 18)].argmin(axis=1)
    at = start + choice[start]
    first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (text[1:] != text[:-1])))
    last = np.append(first[1:], len(at)) - 1
    low, high = start[first], start[last]
    # The k-mer's place among these words belongs to its surroundings.
    around = Windows(hashes, SECOND_BASE).at(low, high + span) + (at[first] - low).astype(np.uint64)
    return text[first], low, high, code[at[first]].view(np.int64), around.view(np.int64)


def _covered(starts: list[dict] | None, span: int) -> list[tuple[int, int]]:
    """Merged word ranges under windows whose first and last starts are given."""
    out: list[tuple[int, int]] = []
    for low, high in sorted((s["low"], s["high"]) for s in starts or ()):
        if out and low <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], high + span)
        else:
            out.append((low, high + span))
    return out


def repeated_windows(docs: DataFrame, span: int = 50) -> DataFrame:
    """``doc_id``, ``copy`` (a hash of the text) and ``starts``: runs of window starts (low to high) whose
    ``span`` words also start in a document with a smaller doc_id."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    docs = docs.withColumn("copy", F.xxhash64("text"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                flat, offsets = words(piece.column("text"))
                text, low, high, kmer, around = choose_kmers(word_hashes(flat), offsets, span)
                place = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id").take(place), piece.column("copy").take(place), pa.array(low - offsets[text], pa.int32()),
                     pa.array(high - offsets[text], pa.int32()), pa.array(kmer), pa.array(around)],
                    names=["doc_id", "copy", "low", "high", "kmer", "around"])

    marks = docs.mapInArrow(mark, "doc_id long, copy long, low int, high int, kmer long, around long")
    shared = marks.groupBy("kmer").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("latest"),
                                       (F.min("around") != F.max("around")).alias("branches")).where("source < latest")
    runs = marks.select("doc_id", "copy", "low", "high", "kmer").join(shared.select("kmer", "source", "branches"), "kmer").where("branches OR source < doc_id")
    per_text = materialize(runs.groupBy("doc_id", "copy").agg(
        F.collect_set(F.when(~F.col("branches"), F.struct("low", "high"))).alias("sure"),
        F.collect_set(F.when(F.col("branches"), F.struct("low", "high"))).alias("open")), "repeats")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for i in range(batch.num_rows):
                hashes = word_hashes(words(pa.array([unpack(batch.column("packed")[i].as_py()).decode()]))[0])
                start = np.concatenate([np.arange(s["low"], s["high"] + 1) for s in batch.column("open")[i].as_py()])
                one, two = (Windows(hashes, base).at(start, start + span).view(np.int64) for base in (Windows.BASE, SECOND_BASE))
                same = lambda c: pa.array(np.full(len(start), batch.column(c)[i].as_py(), np.int64))
                yield pa.RecordBatch.from_arrays([same("doc_id"), same("copy"), pa.array(start, pa.int32()), pa.array(one), pa.array(two)],
                                                 names=["doc_id", "copy", "start", "one", "two"])

    branching = per_text.where(F.size("open") > 0).select("doc_id", "copy", "open")
    opened = packed(docs, ["doc_id", "copy"]).join(branching, ["doc_id", "copy"]).select("doc_id", "copy", "packed", "open")
    single = materialize(opened.mapInArrow(windows, "doc_id long, copy long, start int, one long, two long"), "windows")
    first = single.groupBy("one", "two").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("latest")).where("source < latest")
    later = single.join(first.select("one", "two", "source"), ["one", "two"]).where("source < doc_id")
    found = later.groupBy("doc_id", "copy").agg(F.collect_set(F.struct(F.col("start").alias("low"), F.col("start").alias("high"))).alias("sure"))
    return per_text.select("doc_id", "copy", "sure").where(F.size("sure") > 0).union(found).groupBy("doc_id", "copy").agg(
        F.flatten(F.collect_list("sure")).alias("starts"))


def packed(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and each text as compressed bytes, which shuffle better; null for a null text."""
    def compute(piece: pa.RecordBatch) -> list:
        pack = zstandard.ZstdCompressor(3).compress
        return [pa.array([None if t is None else pack(t.encode()) for t in piece.column("text").to_pylist()], pa.binary())]

    return add_columns(docs, [StructField("packed", BinaryType())], compute, keep=keep)


def remove_repeats(docs: DataFrame, span: int = 50) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words joined
    by one space) and ``removed``, the ranges of removed words (first, and the one after the last).

    A word goes when a window of ``span`` words over it also starts in a document with a smaller doc_id.
    Null and empty texts have no words.  Rows that share a doc_id do not remove each other's words, and
    rows without one neither lose words nor make others lose them."""
    starts = repeated_windows(docs, span)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("copy", F.xxhash64("text"))
    joined = packed(texts, ["doc_id", "copy"]).join(starts, ["doc_id", "copy"], "left")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("packed"), batch.column("starts")):
                own = unpack(text.as_py()).split() if text.is_valid else []
                ranges, at, kept = _covered(found.as_py(), span), 0, []
                for low, high in ranges:
                    kept += own[at:low]
                    at = high
                kept += own[at:]
                rows.append((len(own), len(own) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest(),
                             [{"low": low, "high": high} for low, high in ranges]))
            columns = list(zip(*rows)) or [[]] * 4
            types = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                                             names=["doc_id", "n_words", "n_removed", "kept_sha256", "removed"])

    return joined.select("doc_id", "packed", "starts").mapInArrow(
        digest, "doc_id long, n_words long, n_removed long, kept_sha256 string, removed array<struct<low:int,high:int>>")
