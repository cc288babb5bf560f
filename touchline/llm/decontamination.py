"""Benchmark decontamination: finds test items inside training documents.

The test items are indexed with BM25 weights, as a posting list for each term with the best weight of every
block of items.  Every document is cut into overlapping passages, each passage is a query, and all items above a
threshold are retrieved with block-max WAND: the terms' best weights drop most passages, the most common terms
open no block by themselves, the blocks' best weights drop most of those opened, and the rest are scored exactly.
A retrieved item counts when both its question and its answer overlap the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from touchline.llm.arrow_text import add_columns, distinct_words, words

BLOCK = 16  # items in a block
AT_ONCE = 1 << 20  # list entries worked on at a time
ROUNDING = 1e-6  # bounds may be short of the exact score by this much
GRAM = 3  # words that must follow each other to count as overlap
LEAK = StructType([StructField("item_id", LongType()), StructField("bm25", DoubleType()), StructField("question_overlap", DoubleType()),
                   StructField("answer_overlap", DoubleType()), StructField("first_word", LongType())])


def plain(flat: pa.Array) -> pa.Array:
    """Words in lower case with nothing but letters and digits."""
    return pc.replace_substring_regex(pc.utf8_lower(flat), r"[^\pL\pN]+", "")


def places(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each start up to its stop, and the number of the pair that each belongs to."""
    size = stop - start
    owner = np.repeat(np.arange(len(size)), size)
    return np.arange(len(owner)) + (start - np.cumsum(size) + size)[owner], owner


def portions(size: np.ndarray) -> list[tuple[int, int]]:
    """Consecutive ranges with sizes of about AT_ONCE together."""
    cuts = np.flatnonzero(np.diff(np.cumsum(size) // AT_ONCE)) + 1
    return list(zip([0, *cuts], [*cuts, len(size)])) if len(size) else []


class ItemIndex:
    """Posting lists with BM25 weights of the items' words, scaled so that an item scores 1 against itself."""

    def __init__(self, ids: list[int], texts: list[str], answer_share: float, k1: float = 1.2, b: float = 0.75):
        flat, offsets = words(pa.array(texts, pa.string()))
        flat, size = plain(flat), np.diff(offsets)
        spelt, place = distinct_words(flat)
        item = np.repeat(np.arange(len(ids)), size)
        count = pd.Series(1, index=[item, place]).groupby(level=[0, 1]).sum()
        at, term, tf = count.index.get_level_values(0).to_numpy(), count.index.get_level_values(1).to_numpy(), count.to_numpy()
        df = np.bincount(term, minlength=len(spelt))
        weight = np.log1p((len(ids) - df + 0.5) / (df + 0.5))[term] * tf * (k1 + 1) / (tf + k1 * (1 - b + b * size[at] / size.mean()))
        weight /= np.bincount(at, weight, len(ids))[at]
        self.ids = np.array(ids, np.int64)
        self.terms = pd.Index(spelt.to_numpy(zero_copy_only=False))
        order = np.lexsort((at, term))
        self.item, self.weight = at[order].astype(np.int32), weight[order].astype(np.float32)
        self.blocks = -(-len(ids) // BLOCK)
        # An entry is a term in a block: its key, where its postings start (and the last ones end), its best weight.
        key = term[order] * self.blocks + self.item // BLOCK
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        self.key, self.postings, self.most = key[first], np.append(first, len(key)), np.maximum.reduceat(self.weight, first)
        self.lists = np.searchsorted(self.key, np.arange(len(spelt) + 1) * self.blocks)
        self.best = np.maximum.reduceat(self.most, self.lists[:-1])
        self.words, self.offsets = place, offsets
        self.answer_share = answer_share
        self.step = int(size.max())

    def candidates(self, term: np.ndarray, offsets: np.ndarray, threshold: float) -> list[tuple[int, int, int, float]]:
        """Document, passage start, item and score of all passages and items above ``threshold``."""
        known = np.flatnonzero(term >= 0)
        if not len(known):
            return []
        size = np.diff(offsets)
        doc = np.repeat(np.arange(len(size)), size)[known]
        base = np.concatenate([[0], np.cumsum(size // self.step + 1)])
        # A word at place q is in the passages that start at q's multiple of the step and at the one before.
        local = (known - offsets[doc]) // self.step
        second = local > 0
        passage = np.concatenate([base[doc] + local, (base[doc] + local - 1)[second]])
        pair = np.unique(passage * len(self.terms) + np.concatenate([term[known], term[known][second]]))
        passage, word = np.divmod(pair, len(self.terms))
        keep = (np.bincount(passage, self.best[word]) >= threshold)[passage]
        passage, word = passage[keep], word[keep]
        if not len(passage):
            return []
        starts = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
        stops = np.append(starts[1:], len(passage))
        found = []
        for row, block in self.open_blocks(word, starts, stops, threshold):
            cell, item, score = self.scores(word, starts[row], stops[row], block, threshold)
            where = passage[starts[row[cell]]]
            owner = np.searchsorted(base, where, "right") - 1
            found += zip(owner, (where - base[owner]) * self.step, item, score)
        return found

    def open_blocks(self, word: np.ndarray, starts: np.ndarray, stops: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Portions of the passages (given by where their words start and stop) and blocks that may hold an
        item above ``threshold``."""
        owner, size, best = np.repeat(np.arange(len(starts)), stops - starts), np.diff(self.lists)[word], self.best[word].astype(float)
        # The longest lists whose best weights stay below half the threshold together need not be read.
        order = np.lexsort((-size, owner))
        total = np.cumsum(best[order])
        total -= np.append(0, total)[starts][owner]
        read = np.ones(len(word), bool)
        read[order] = total > threshold / 2
        rest = np.bincount(owner, best * ~read, len(starts))
        for a, z in portions(np.bincount(owner, size * read, len(starts)).astype(np.int64) + self.blocks):
            pair = starts[a] + np.flatnonzero(read[starts[a]:stops[z - 1]])
            entry, at = places(self.lists[word[pair]], self.lists[word[pair] + 1])
            cell = (owner[pair] - a)[at] * self.blocks + self.key[entry] % self.blocks
            bound = np.bincount(cell, self.most[entry], (z - a) * self.blocks).reshape(z - a, self.blocks)
            row, block = np.nonzero((bound > 0) & (bound + rest[a:z, None] >= threshold - ROUNDING))
            row += a
            for b, y in portions((stops - starts)[row]):
                yield row[b:y], block[b:y]

    def scores(self, word: np.ndarray, start: np.ndarray, stop: np.ndarray, block: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The items above ``threshold`` in each passage's block: number of the pair, item and score."""
        place, cell = places(start, stop)
        key = word[place] * self.blocks + block[cell]
        entry = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        there = self.key[entry] == key
        entry, cell = entry[there], cell[there]
        may = (np.bincount(cell, self.most[entry], len(block)) >= threshold - ROUNDING)[cell]
        entry, cell = entry[may], cell[may]
        posting, at = places(self.postings[entry], self.postings[entry + 1])
        score = np.bincount(cell[at] * BLOCK + self.item[posting] % BLOCK, self.weight[posting], len(block) * BLOCK)
        hit = np.flatnonzero(score >= threshold)
        return hit // BLOCK, block[hit // BLOCK] * BLOCK + hit % BLOCK, score[hit]

    def overlaps(self, item: int, passage: np.ndarray) -> tuple[float, float, int]:
        """Shares of the question's and the answer's word groups that the passage holds, and the first
        such place in it."""
        groups = lambda w: list(zip(*(w[i:len(w) - GRAM + 1 + i].tolist() for i in range(GRAM)))) if len(w) >= GRAM else [tuple(w.tolist())]
        own = self.words[self.offsets[item]:self.offsets[item + 1]]
        cut = len(own) - max(1, round(len(own) * self.answer_share))
        there = groups(passage) if len(own) >= GRAM else [(w,) for w in passage.tolist()]
        seen, first = set(there), {}
        for i, g in enumerate(there):
            first.setdefault(g, i)
        every = groups(own) if len(own) >= GRAM else [(w,) for w in own.tolist()]
        # A group belongs to the answer when it ends in it.
        end = max(cut - min(GRAM, len(own)) + 1, 0)
        share = lambda part: sum(g in seen for g in part) / len(part) if part else 1.0
        return share(every[:end]), share(every[end:]), min((first[g] for g in every if g in first), default=0)

    def leaks(self, texts: pa.Array, threshold: float, overlap: float) -> list[list[tuple]]:
        """For every text the items it gives away, each with its best passage."""
        flat, offsets = words(texts)
        different, place = distinct_words(flat)
        term = self.terms.get_indexer(plain(different).to_numpy(zero_copy_only=False))[place] if len(flat) else place
        best: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for doc, start, item, score in self.candidates(term, offsets, threshold):
            a = offsets[doc] + start
            question, answer, first = self.overlaps(item, term[a:min(a + 2 * self.step, offsets[doc + 1])])
            row = (int(self.ids[item]), score, question, answer, int(start + first))
            if min(question, answer) >= overlap and (item not in best[doc] or row[1:4] > best[doc][item][1:4]):
                best[doc][item] = row
        return [sorted(b.values()) for b in best]


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.6, answer_share: float = 1 / 3,
               part_postings: int = 1 << 20, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``leaks``: for each test item found in the text its item_id,
    BM25 share, overlaps and the number of the first shared word.

    ``benchmark`` has item_id and text; an item's last words (``answer_share``) are its answer.  Items with
    null or wordless texts are never found; equal items are all reported.  A null text leaks nothing.
    The items are indexed and handed to all tasks in parts of at most about ``part_postings`` postings, of which
    a task holds one at a time."""
    items = benchmark.where("item_id IS NOT NULL").where(F.col("text").rlike(r"[\p{L}\p{N}]")).select(F.col("item_id").cast("long"), "text")
    # No item has more postings than words.
    postings = items.agg(F.coalesce(F.sum(F.size(F.split("text", r"[ \t-\r]+"))), F.lit(0))).first()[0]
    parts, shared = int(postings // part_postings) + 1, []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        if rows:
            index = ItemIndex([r.item_id for r in rows], [r.text for r in rows], answer_share)
            shared.append(docs.sparkSession.sparkContext.broadcast(index))

    def compute(piece: pa.RecordBatch) -> list:
        found = [[] for _ in range(piece.num_rows)]
        for part in shared:
            for row, leaks in zip(found, loaded(part, len(shared) == 1).leaks(piece.column("text"), threshold, overlap)):
                row += leaks
        return [pa.array([[dict(zip(LEAK.names, leak)) for leak in sorted(row)] for row in found], LEAKS)]

    return add_columns(docs, [StructField("leaks", ArrayType(LEAK))], compute, keep=keep)


def loaded(part: Broadcast, stays: bool) -> ItemIndex:
    """The index of a part; one that does not stay is read from the task's disk each time, unless Spark has
    decrypted it into memory already."""
    path = getattr(part, "_path", None)
    return part.value if stays or path is None else part.load_from_path(path)


LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("bm25", pa.float64()), ("question_overlap", pa.float64()),
                                ("answer_overlap", pa.float64()), ("first_word", pa.int64())]))
