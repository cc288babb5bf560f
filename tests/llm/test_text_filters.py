"""Language, toxicity, URL and benchmark filters on small tables made up for the tests."""

from __future__ import annotations

import pickle
import random

import numpy as np
import pytest

from touchline.llm import decontamination, language_id, toxicity, url_filter

EN = "the house and the garden were quiet when they came back from the long road over the hills".split()
DE = "das haus und der garten waren still als sie von der langen strasse zurück über die hügel kamen".split()


def sentence(rng, words, n=14):
    return " ".join(rng.choice(words) for _ in range(n))


def test_language_by_words_then_by_ngrams(spark):
    rng = random.Random(1)
    rows = [(sentence(rng, w), lang) for w, lang in ((EN, "en"), (DE, "de")) for _ in range(40)]
    model = language_id.train(spark.createDataFrame([*rows, (None, "en"), ("lost", None)], "text string, lang string"))
    docs = spark.createDataFrame([(1, sentence(rng, EN), "x"), (2, sentence(rng, DE), "y"), (3, None, "z"), (4, " 12 !!\n", None), (5, "", "z"),
                                  (6, "gardens hills", "x"), (7, "gärten hügels", "x"), (1, sentence(rng, EN, 30_000), "x")],
                                 "doc_id int, text string, score string")
    got = [(r.doc_id, r.lang_pred) for r in language_id.identify(docs, model).collect()]
    assert got == [(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "en"), (7, "de"), (1, "en")]
    assert all(0 <= r.score <= 1 for r in language_id.identify(docs, model).collect())


def test_no_labels_and_empty_tables(spark):
    nothing = spark.createDataFrame([], "text string, lang string, toxic int")
    assert language_id.train(nothing) is None and toxicity.train(nothing) is None
    docs = spark.createDataFrame([(1, "a text")], "doc_id int, text string")
    assert language_id.identify(docs, None).first().lang_pred == "und"
    assert toxicity.score_toxicity(docs, None).first().score == 0
    assert language_id.identify(docs.where("doc_id = 2"), None).count() == 0


def test_toxicity_holds_on_unseen_texts(spark):
    rng = random.Random(2)
    insults = ["blockhead", "nitwit", "dunderhead"]  # stand for the insults of a labelled corpus

    def row(toxic):
        words = [rng.choice(EN) + rng.choice(["", "s", "ly"]) for _ in range(20)]
        return " ".join([*words[:9], *([rng.choice(insults)] if toxic else []), *words[9:]]), int(toxic)

    model = toxicity.train(spark.createDataFrame([row(i % 4 == 0) for i in range(600)], "text string, toxic int"))
    held = [row(i % 2 == 0) for i in range(80)] + [("you b.l.o.c.k.h.e.a.d", 1), ("", 0), (None, 0), ("quiet " * 30_000, 0)]
    scored = toxicity.score_toxicity(spark.createDataFrame(held, "text string, toxic int"), model).collect()
    assert all((r.score >= 0.7) == bool(r.toxic) for r in scored)
    own = toxicity.pa.array(["blockhead", "blockxhead", "garden"])
    exact, inserted, clean = model.of_words(toxicity.plain(own))
    assert exact > inserted > clean


@pytest.mark.parametrize("url, expected", [
    ("http://A.Example.NET/en/1?x=/de/", ("a.example.net", "/en/1", "example.net/en/", "allow")),
    ("http://b.net/en/", ("b.net", "/en/", "net/", "block")),
    ("http://example.com/de/#x", ("example.com", "/de/", "example.com/de/", "block")),
    ("http://notexample.com/de/", ("notexample.com", "/de/", None, "allow")),
    ("http://x.org?u=/fr/", ("x.org", "", None, "allow")),
    ("x.org/fr/", ("", "", None, "allow")),
    (None, ("", "", None, "allow")),
    ("http://free-casino.com/", ("free-casino.com", "/", None, "block")),
    ("http://casino.com/casino", ("casino.com", "/casino", None, "allow")),
    ("http://essex.com/sexton-free", ("essex.com", "/sexton-free", None, "allow")),
    ("http://a.com/XXX", ("a.com", "/XXX", None, "block")),
])
def test_url_verdicts(url, expected):
    policy = url_filter.UrlPolicy((("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")))
    assert policy.judge(url)[:4] == expected


@pytest.mark.parametrize("url, verdict", [
    ("https://porn.university.edu/", "block"), ("https://xxx-school.com/health", "block"),
    ("http://m.poker-bonus.com/en/1", "block"),
    ("http://www.lottery-winners.org/", "block"),
    ("https://generic-meds.com/a?page=2", "block"),
    ("http://banner-clicks.com/7.html", "block"),
    ("http://payday-loans.com/", "block"),
    ("http://singles-hookup.com/", "block"),
    ("http://spam-links.org/", "block"),
    ("http://adult-education.org/free/online", "allow"),
    ("http://best-deals.com/buy/cheap-offers/free", "allow"),
    ("http://farm-track.com/winner?ref=x", "allow"),
    ("http://pharmacy.org/contact", "allow"),
    ("https://hotpornvideos.info/", "block"), ("https://royalcasino.bet/en", "block"),
    ("https://bank.com/loans/best-offers", "allow"),
    ("https://cats.com/naked-mole-rat/free", "allow"), ("https://clinic.org/specialist-care/free", "allow"),
])
def test_url_vocabulary(url, verdict):
    """URLs made up for the test, each judged by its words alone."""
    assert url_filter.UrlPolicy().judge(url)[3] == verdict


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(3, 8))) for _ in range(3000)]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randint(12, 50)))) for i in range(60)]
    benchmark = spark.createDataFrame([*items, (100, None), (None, "no id"), (101, " ?! "), (102, items[7][1])], "item_id long, text string")
    clean = [" ".join(rng.choice(vocabulary) for _ in range(n)) for n in (0, 3, 40, 4000, 25_000)]
    docs = [(i, t, "x") for i, t in enumerate(clean)] + [(5, None, None)]
    docs += [(10 + i, f"{clean[2]} {items[i][1].upper()}!! {clean[2]}", "x") for i in range(20)]
    docs += [(40, " ".join(items[9][1].split()[:4]), "x"), (41, clean[4] + " " + items[7][1], "x")]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id int, text string, leaks string"), benchmark, part_postings=700)
    got = {r.doc_id: [x.item_id for x in r.leaks] for r in found.collect()}
    assert len(got) == len(docs)
    assert {d: x for d, x in got.items() if x} == {**{10 + i: [i] if i != 7 else [7, 102] for i in range(20)}, 41: [7, 102]}
    assert decontamination.find_leaks(spark.createDataFrame(docs[:3], "doc_id int, text string, leaks string"), benchmark.limit(0)).count() == 3


def test_item_index_grows_with_its_postings_and_skips_no_match(monkeypatch):
    """Many items with words of their own and some common ones; passages mix the words of two items."""
    monkeypatch.setattr(decontamination, "AT_ONCE", 500)
    rng = random.Random(4)
    texts = [" ".join([f"own{i}x{k}" for k in range(rng.randint(3, 15))] + rng.choices(EN, k=8)) for i in range(1500)]
    index = decontamination.ItemIndex(list(range(len(texts))), texts, 1 / 3)
    assert len(pickle.dumps(index)) < 100 * sum(len(t.split()) for t in texts)
    docs = [rng.sample(texts[i].split(), 8) + texts[i + 1].split()[:9] for i in range(0, 1400, 7)]
    weights = np.zeros((len(index.terms), len(texts)))
    weights[np.repeat(index.key // index.blocks, np.diff(index.postings)), index.item] = index.weight
    term, want = [index.terms.get_indexer(d) for d in docs], set()
    for doc, known in enumerate(term):
        for start in range(0, len(known), index.step):
            score = weights[np.unique(known[start:start + 2 * index.step])].sum(axis=0)
            want |= {(doc, start, item) for item in np.flatnonzero(score >= 0.5)}
    got = index.candidates(np.concatenate(term), np.cumsum([0, *map(len, docs)]), 0.5)
    assert want and {g[:3] for g in got} == want and len(got) == len(want)
