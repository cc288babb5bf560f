"""Fill-in-middle texts: cut positions, and exact round trips."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm.fill_in_middle import BLOCK, BlockTree, fill_in_middle, restored


def test_bytes_of_code_points():
    rng = random.Random(2)
    for size in (0, 1, 5, BLOCK - 1, BLOCK, BLOCK + 1, 3 * BLOCK, 9000):
        text = "".join(rng.choice("aé€😀\n") for _ in range(size))
        tree = BlockTree(np.frombuffer(text.encode(), np.uint8))
        assert tree.length == size
        for point in {0, size, *(rng.randrange(size + 1) for _ in range(60))}:
            assert tree.byte_of(point) == len(text[:point].encode())


def expected(doc_id, text):
    """The cut, written out by code points."""
    text, digest = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, cut, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or cut % 100 >= 90:
        return text, "plain", len(text), None, None
    a, b = sorted((one % (len(text) + 1), other % (len(text) + 1)))
    if order % 100 < 20:
        return f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", "spm", len(text), a, b - a
    return f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "psm", len(text), a, b - a


def test_texts_are_cut_and_restored(spark):
    rng = random.Random(3)
    texts = [None, "", "x", "a <P> b", "<M", "<S<P", "S>M>P>", "\n\n", "é" * 70_000]
    texts += ["".join(rng.choice("ab<PSM>é😀 ") for _ in range(rng.choice([1, 3, 30, 2000]))) for _ in range(300)]
    rows = [*enumerate(texts), (None, "without an id"), (9, texts[9])]
    docs = spark.createDataFrame([(i, t, "f", "d") for i, t in rows], "doc_id long, text string, form string, draws string")
    got = fill_in_middle(docs)
    assert got.columns == ["doc_id", "text", "draws", "fim_text", "form", "n", "prefix_chars", "middle_chars"]
    found = got.select("doc_id", "text", "fim_text", "form", "n", "prefix_chars", "middle_chars", restored(F.col("fim_text"), F.col("form"))).collect()
    assert sorted(map(repr, (tuple(r) for r in found))) == sorted(repr((i, t, *expected(i, t), t or "")) for i, t in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_marks_that_texts_could_complete(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    for marks in (("<P>", "<P>", "<M>"), ("<P>", "[S]", "<M>"), ("<P", "<P>", "<M>"), ("<<P>", "<S>", "<M>")):
        with pytest.raises(ValueError):
            fill_in_middle(docs, marks=marks)
