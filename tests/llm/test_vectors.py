"""Exact vector searches against brute force, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from touchline.llm import exact_topk, hard_negatives
from touchline.llm.vector_blocks import LARGEST

SCHEMA = "vec_id long, label int, embedding array<float>, v string, score int"


@pytest.fixture(scope="module")
def rows():
    """Lengths from tiny to large, a group of copies, and odd rows."""
    rng = np.random.default_rng(3)
    plain = rng.standard_normal((300, 12)) * rng.choice([0.01, 0.3, 1, 8], (300, 1))
    near = plain[0] + rng.standard_normal((80, 12)) * 0.001
    found = [(i, int(rng.integers(4)), v.astype(np.float32).tolist()) for i, v in enumerate([*plain, *near, *[plain[1]] * 40])]
    odd = [(1000, 1, None), (1001, 1, [float("nan")] * 12), (1002, 1, [None] * 12), (1003, 1, [float("inf")] * 12), (1004, None, [0.5] * 12),
           (1005, 2, []), (1006, 2, [1.0, 2.0]), (1007, 3, [0.0] * 12), (None, 1, [1.0] * 12), (1008, 0, [1e30] + [0.0] * 11), found[7], found[7]]
    return [(*r, "x", 5) for r in found + odd]


def usable(rows, labelled):
    """Ids, labels and whole components of the rows that take part."""
    out = []
    for vec_id, label, v, *_ in rows:
        if vec_id is not None and v is not None and all(x is not None and np.isfinite(x) for x in v) and not (labelled and label is None):
            whole = [int(np.floor(np.clip(256 * float(x), -LARGEST, LARGEST))) for x in v]
            out.append((vec_id, label, whole + [0] * (12 - len(v))))
    return out


def ranked(of, others):
    """All other vectors with their scores, best first."""
    return sorted(((-sum(a * b for a, b in zip(of[2], o[2])), o[0], o[1]) for o in others if o[0] != of[0]), key=lambda r: r[:2])


@pytest.mark.parametrize("k", [1, 5, 700])
def test_top_k(spark, rows, k):
    known = usable(rows, False)
    asked = {r[0]: r for r in known if r[0] % 6 == 1}
    want = [(i, rank, o[1], -o[0]) for i, q in asked.items() for rank, o in enumerate(ranked(q, known)[:k], 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = exact_topk.top_k(table.where("vec_id % 6 = 1"), table, k)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert exact_topk.top_k(table, table.limit(0)).count() == 0 == exact_topk.top_k(table.limit(0), table).count()


def test_close_directions_are_found_by_coordinates(spark, monkeypatch):
    """With small chunks and few first thresholds most vectors are judged by their coordinates."""
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((30, 16))
    vectors = (centres[rng.integers(30, size=1500)] + rng.standard_normal((1500, 16)) * 0.02) * 0.3
    table = [(i, 0, v) for i, v in enumerate(np.floor(256 * vectors).astype(int).tolist())]
    monkeypatch.setattr(exact_topk, "CHUNK", 100)
    rows = spark.createDataFrame([(i, v) for i, _, v in table], "vec_id long, v array<int>").toArrow()
    length = np.linalg.norm(np.array([v for *_, v in table]), axis=1)
    rows = rows.append_column("length", [length]).append_column("least", [np.full(len(length), exact_topk.LOWEST)])
    got = exact_topk._search(rows.slice(0, 40), rows, 3).to_pylist()
    want = [{"query_id": i, "vec_id": o[1], "score": -o[0]} for i in range(40) for o in ranked(table[i], table)[:3]]
    assert got == want


def test_scores_by_bit_planes():
    rng = np.random.default_rng(4)
    for high, width in ((3, 5), (200, 64), (LARGEST, 17), (1, 0)):
        a, v = rng.integers(-high, high, (70, width)), rng.integers(-high, high, (1100, width))
        got = np.zeros((70, 1100), np.int64)
        for r, c, score in hard_negatives.scores(a, v):
            got[np.ix_(r, c)] = score
        assert (got == a @ v.T).all()


def test_hard_negatives(spark, rows):
    known = usable(rows, True)
    want = []
    for anchor in {r[0]: r for r in known if r[0] % 6 == 1}.values():
        others = ranked(anchor, known)
        for score, positive, _ in [o for o in others if o[2] == anchor[1]][:4]:
            hard = [o for o in others if o[2] != anchor[1] and 50 * -score <= 100 * -o[0] <= 95 * -score][:2]
            want += [(anchor[0], positive, rank, o[1], -score, -o[0]) for rank, o in enumerate(hard, 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives.mine(table, table.where("vec_id % 6 = 1"), positives=4, negatives=2)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert hard_negatives.mine(table, table.limit(0)).count() == 0 == hard_negatives.mine(table.limit(0), table).count()
