"""Duplicate search against brute force on small tables made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from corpus_pipeline import fresh_lines, known_language, one_of_each
from touchline.llm import embedding_dedup, line_dedup, ngram_join, substring_dedup
from touchline.llm.components import connected_components


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.fixture(scope="module")
def texts():
    """Families of copies with single words changed, exact copies, and odd rows."""
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(900)]
    out = [None, "", " \n", "one", "One two", "one two", "a a a a a a a a a a", "A a a a a a a a a a a"]
    for family in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([6, 9, 60, 150, 400]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3, 6])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            out.append(rng.choice([" ", "  ", "\n"]).join(copy))
    out += [" ".join(rng.choice(vocabulary) for _ in range(20_000))] * 2
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_similar_groups(spark, texts, width, percent):
    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} if w else set()

    sets = [shingles(t) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= percent * len(a | b)]
    want = smallest_reachable(range(len(texts)), links)
    docs = spark.createDataFrame([*((i, t, "x") for i, t in enumerate(texts)), (None, texts[9], "x")], "doc_id int, text string, shingle string")
    got = ngram_join.group_similar(docs, width, percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None) == [(i, len(s), want[i]) for i, s in enumerate(sets)]
    assert len(got) == len(texts) + 1
    assert ngram_join.group_similar(docs.limit(0), width, percent).count() == 0


def test_similar_large_sets(spark):
    """Long texts on both sides of the threshold, and an id with a long and a short text."""
    rng = random.Random(8)
    base = [f"w{rng.randrange(5000)}" for _ in range(1600)]
    changed = lambda step: " ".join("x" if i % step == step - 1 else w for i, w in enumerate(base))
    short = " ".join(f"s{i}" for i in range(40))
    rows = [(1, " ".join(base)), (2, changed(60)), (3, changed(20)), (4, " ".join(f"y{i}" for i in range(1500))), (4, short), (5, short + " end")]
    sets = {}
    for i, text in rows:
        w = text.split()
        sets.setdefault(i, []).append({tuple(w[k:k + 4]) for k in range(len(w) - 3)})
    links = [(i, j) for i in sets for j in sets if i < j and any(100 * len(a & b) >= 85 * len(a | b) for a in sets[i] for b in sets[j])]
    assert links == [(1, 2), (4, 5)]
    got = ngram_join.group_similar(spark.createDataFrame(rows, "doc_id int, text string"), 4, 85).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(1, 1), (2, 1), (3, 3), (4, 4), (5, 4)}


def test_repeated_spans(spark, texts):
    span, first = 20, {}
    words = [(t or "").split() for t in texts]
    for i, w in enumerate(words):
        for k in range(len(w) - span + 1):
            first.setdefault(tuple(w[k:k + span]), i)
    want = []
    for i, w in enumerate(words):
        gone = {k + j for k in range(len(w) - span + 1) if first[tuple(w[k:k + span])] < i for j in range(span)}
        want.append((i, len(w), len(gone)))
    docs = spark.createDataFrame([*((i, t, 1) for i, t in enumerate(texts)), (None, texts[9], 1)], "doc_id int, text string, copy int")
    got = substring_dedup.remove_repeats(docs, span).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in got if r.doc_id is not None) == want
    assert all(sum(x.high - x.low for x in r.removed) == r.n_removed for r in got)
    assert substring_dedup.remove_repeats(docs.limit(0), span).count() == 0


def test_repeated_lines(spark):
    rng = random.Random(7)
    rows = ["\n".join(rng.choice(["a", "b", "c", "", "  ", f"own {rng.random()}"]) for _ in range(rng.randint(1, 25))) for _ in range(60)]
    rows += [rows[3], "", "\n\n", "a\nb"]
    first, want = {}, []
    for i, text in enumerate(rows):
        lines = text.split("\n")
        at, gone = [k for k, x in enumerate(lines) if x.strip()], set()
        for k in at:
            if first.setdefault(lines[k], (i, k)) != (i, k):
                gone.add(k)
        want.append((i, "\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone)))
    docs = spark.createDataFrame([*((i, t, 1, 2) for i, t in enumerate(rows)), (99, None, 1, 2), (None, rows[3], 1, 2)],
                                 "doc_id int, text string, place int, n_lines int")
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert [(i, got[i].text, got[i].n_removed_lines) for i, _, _ in want] == want
    assert got[99].text is None and got[None].text == rows[3]
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_lines_between_other_neighbours(spark):
    texts = ["one\ntwo\nthree", "new\ntwo\nown", "one", "three\none\nlast", "one\ntwo\nthree\nend"]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [(r.text, r.n_removed_lines, r.longest_run) for r in found] == [
        (texts[0], 0, 0), ("new\nown", 1, 1), ("", 1, 1), ("last", 2, 1), ("end", 3, 3)]


def test_vector_links(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((30, 24))
    x = np.concatenate([centres + s * rng.standard_normal(centres.shape) for s in (0.0, 0.15, 0.2, 0.25, 0.3)] + [centres[:5]] + [centres[:1] + 0.05 * rng.standard_normal((400, 24))])
    label = np.arange(len(x)) % 30 % 3
    label[150:] = 0
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label[None])
    np.fill_diagonal(near, False)
    want = smallest_reachable(range(len(x)), [*zip(*np.nonzero(near))])
    odd = [(1000, None, 0), (1001, [0.0] * 24, 0), (1002, [float("nan")] * 24, 0), (1003, [None] * 24, 0), (1004, x[0].tolist(), None), (None, x[0].tolist(), 0), (1005, [1.0, 2.0], 0), (1006, [1.0, 2.0], 0)]
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, label))]
    table = spark.createDataFrame([*rows, *odd, rows[5]], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embedding_dedup.link_vectors(table).collect()}
    assert len(got) == len(x) + len(odd)
    found = sum(got[i].n_links for i in range(len(x)))
    assert 0.98 * near.sum() <= found <= near.sum()
    assert all(got[i].n_links <= near[i].sum() and got[i].component_id >= want[i] for i in range(len(x)))
    assert [(got[i].n_links, got[i].component_id) for i in (1000, 1001, 1002, 1003, 1004, 1005, 1006)] == [*((0, i) for i in range(1000, 1005)), (1, 1005), (1, 1005)]


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3), (200, 150)]
    want = smallest_reachable({n for link in links for n in link}, links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: c for n, c in want.items() if n != c}


def test_one_row_of_each_document_stays(spark):
    text, other = (" ".join(f"{c}{i}" for i in range(30)) for c in "ab")
    rows = [("x", 1, text), ("x", 1, text), ("x", 2, text), ("x", 3, other), (None, None, text), (None, None, text)]
    left = one_of_each(spark, spark.createDataFrame(rows, "source string, doc_id long, text string"), "").collect()
    assert sorted(map(tuple, left), key=str) == sorted([rows[0], *rows[3:]], key=str)


def test_lines_of_documents_with_any_column_names(spark):
    names = ["places", "longest", "_doc", "_all", "all", "filled", "kept", "row", "copy", "island", "name"]
    rows = [(1, "a\nb\nc", *names), (2, "x\na\nb", *names), (3, "a\n\t\n\nb", *names), (3, "a\n\t\n\nb", *names), (4, None, *names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    got = line_dedup.remove_repeated_lines(docs).collect()
    assert sorted((r.doc_id, r.text) for r in got if r.text is not None) == [(1, "a\nb\nc"), (2, "x"), (3, "\t\n"), (3, "\t\n")]
    assert all(r[2:2 + len(names)] == tuple(names) for r in got)
    # Of document 3 only blank lines are left.
    assert sorted((r.doc_id, r.text) for r in fresh_lines(spark, docs, "").collect()) == [(1, "a\nb\nc"), (2, "x"), (4, None)]


def test_texts_in_unknown_languages_go(spark):
    known = "the quick brown fox jumps over the lazy dog and runs away from here"
    rows = [(i, known, "en") for i in range(5)] + [(10, "это русский текст о погоде и природе", None), (11, "1 2 3", "en"), (12, None, "en"), (13, "the brown dogs run", None), (14, "zzz", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in known_language(spark, docs, "").collect()) == [*range(5), 13, 14]
    unlabelled = known_language(spark, docs.where("lang IS NULL"), "")
    assert sorted(r.doc_id for r in unlabelled.collect()) == [10, 13, 14] and unlabelled.columns == docs.columns


@pytest.mark.parametrize("vectors", [10_000, 1_000_000])
def test_near_vectors_meet_in_tables_of_any_size(vectors):
    filters = embedding_dedup.CapFilters.for_recall(64, vectors, 0.93, 0.985)
    assert filters.size ** 2 >= vectors and filters.met(0.93, pairs=1000, seed=5) >= 0.975
