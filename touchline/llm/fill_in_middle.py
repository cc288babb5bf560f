"""Fill-in-middle training texts: a text's prefix, middle and suffix in another order, between marks.

Cuts are chosen by code points, but texts are stored as UTF-8.  A Fenwick tree over blocks of bytes holds how
many bytes and code points they have; descending it finds the block of a cut, and only that block is read to
find the byte where the cut falls.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from touchline.llm.arrow_text import add_columns

BLOCK = 512  # bytes
MARKS = ("<P>", "<S>", "<M>")  # before prefix, suffix and middle


class BlockTree:
    """Finds code points in a UTF-8 text by descending a Fenwick tree over blocks of its bytes."""

    def __init__(self, text: np.ndarray):
        self.starts = (text & 0xC0) != 0x80  # bytes at which a code point starts
        first = np.arange(0, len(text), BLOCK)
        self.tree = np.zeros((len(first) + 1, 2), np.int64)  # bytes and code points
        if len(first):
            self.tree[1:, 0] = np.diff(np.append(first, len(text)))
            self.tree[1:, 1] = np.add.reduceat(self.starts, first, dtype=np.int64)
        self.length = int(self.tree[:, 1].sum())
        step = 1
        while 2 * step <= len(first):  # each node adds the one that covers the first half of its blocks
            self.tree[2 * step::2 * step] += self.tree[step::2 * step][:len(self.tree[2 * step::2 * step])]
            step *= 2

    def byte_of(self, point: int) -> int:
        """The byte at which code point number ``point`` starts, or the end of the text."""
        node, at, left = 0, 0, point
        step = 1 << len(self.tree).bit_length()
        while step := step >> 1:
            if node + step < len(self.tree) and self.tree[node + step, 1] <= left:
                node += step
                at += int(self.tree[node, 0])
                left -= int(self.tree[node, 1])
        return at + int(np.flatnonzero(self.starts[at:at + BLOCK])[left]) if at < len(self.starts) else at


def _marks(marks: tuple[str, str, str]) -> tuple[str, str, str]:
    """Marks must be told apart wherever texts touch them: all begin with a character that comes only there."""
    if len(set(marks)) < 3 or any(not m or m.rfind(marks[0][0]) for m in marks) or any(a != b and a.startswith(b) for a in marks for b in marks):
        raise ValueError("marks must differ, begin with the same character, hold it only there, and none may begin another")
    return marks


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, spm_percent: int = 20, marks: tuple[str, str, str] = MARKS,
                   keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``fim_text``, the rearranged whole text, ``form``, ``n``, the
    text's code points, and ``prefix_chars`` and ``middle_chars`` of them (null if plain).

    ``percent`` of the texts are cut at two places.  Form psm is prefix, suffix, middle, each behind its mark;
    ``spm_percent`` of the cut ones become spm: suffix, prefix, middle.  Form plain is the text itself, also for
    empty texts and those that hold a mark.  A null text counts as empty.  Everything is drawn from the SHA-256
    of ``seed`` and doc_id, so it does not change from run to run; rows with the same doc_id, or without one, draw
    alike."""
    before_prefix, before_suffix, before_middle = _marks(marks)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = F.array(*(F.conv(F.substring(digest, i, 8), 16, 10).cast("long") for i in (1, 9, 17, 25)))
    draws = "draws"
    while draws in map(str.lower, docs.columns):
        draws += "_"

    def compute(piece: pa.RecordBatch) -> list:
        out = []
        chances = piece.column(draws).flatten().to_numpy().reshape(-1, 4).tolist()
        for text, (one, other, cut, order) in zip(piece.column("text").cast(pa.binary()).to_pylist(), chances):
            text = text or b""
            tree = BlockTree(np.frombuffer(text, np.uint8))
            n = tree.length
            if not n or cut % 100 >= percent or any(m in text for m in encoded):
                out.append((text, "plain", n, None, None))
                continue
            first, second = sorted((one % (n + 1), other % (n + 1)))
            a, b = tree.byte_of(first), tree.byte_of(second)
            prefix, middle, suffix = encoded[0] + text[:a], encoded[2] + text[a:b], encoded[1] + text[b:]
            spm = order % 100 < spm_percent
            out.append((b"".join((suffix, prefix, middle) if spm else (prefix, suffix, middle)), "spm" if spm else "psm", n, first, second - first))
        texts, *others = zip(*out)
        return [pa.array(texts, pa.binary()).cast(pa.string()), *(pa.array(c, t) for c, t in zip(others, (pa.string(), pa.int64(), pa.int64(), pa.int64())))]

    encoded = [m.encode() for m in (before_prefix, before_suffix, before_middle)]
    fields = [StructField("fim_text", StringType()), StructField("form", StringType()), *(StructField(c, LongType()) for c in ("n", "prefix_chars", "middle_chars"))]
    kept = docs.columns if keep is None else keep
    return add_columns(docs.withColumn(draws, drawn), fields, compute, keep=[*kept, draws]).drop(draws)


def restored(fim_text: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text, read back from a rearranged one and its form."""
    before_prefix, before_suffix, before_middle = _marks(marks)
    between = lambda after, before: F.substring_index(F.substring_index(fim_text, after, -1), before, 1)
    middle = F.substring_index(fim_text, before_middle, -1)
    psm = F.concat(between(before_prefix, before_suffix), middle, between(before_suffix, before_middle))
    spm = F.concat(between(before_prefix, before_middle), middle, between(before_suffix, before_prefix))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(fim_text)
