"""Toxicity by a support vector machine on a gapped subsequence string kernel.

Two words are alike by the kernel when they share groups of four letters in the same order, also with
another letter between them, so ``idxiot`` and ``i.d.i.o.t`` stay close to the insult they hide.  The kernel is
approximated from landmark words (Nystroem).  As it is an inner product over letter groups, the trained
machine folds into one table of group weights, and scoring a word is a sum over its groups.

Labels mark whole texts.  Training takes for insults the words that stand in many more toxic texts than
chance explains, or whose beginning does: an insult has many endings.  By chance a harmless text may hold a
word that looks like one, so a text is judged by its worst few different words and its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from touchline.llm.arrow_text import add_columns, distinct_words, mixed, word_hashes, words

CODES = 1 << 18  # places for the hashes of letter groups
DECAY = 0.5  # for each character that stands between those of a group
# Offsets of the second, third and fourth letter of a group: next to each other, or with one more letter inside.
SHAPES = [(1, 2, 3), (2, 3, 4), (1, 3, 4), (1, 2, 4)]
TELLING = 10.0  # log odds times the square root of the number of toxic texts, from which a word is an insult
STEMS = range(4, 9)  # lengths of word beginnings that may tell an insult
WORST = 3  # so many different words judge a text
FITTED = 4000  # words of either kind that the machine is fitted on at first
PART = 20_000  # words worked on together
HARMLESS = -0.5  # words of a lower value do not count


def plain(flat: pa.Array) -> pa.Array:
    """Words in lower case, between two marks, with nothing but letters and digits left."""
    inner = pc.replace_substring_regex(pc.utf8_lower(flat), r"[^\pL\pN]+", "")
    return pc.binary_join_element_wise("", inner, "", "_")


def groups(flat: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, code and weight of every gapped letter group.  Each word's weights have norm 1."""
    n = len(flat)
    letter = np.frombuffer("".join(flat.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(n), pc.utf8_length(flat).to_numpy(zero_copy_only=False))
    found = []
    for shape in SHAPES:
        same = np.flatnonzero(owner[:-shape[-1]] == owner[shape[-1]:]) if len(owner) > shape[-1] else np.zeros(0, np.int64)
        code = letter[same]
        for offset in shape:
            code = code * 1_000_003 + letter[same + offset]
        found.append((owner[same], (code ^ code >> 21) % CODES, np.full(len(same), DECAY ** (shape[-1] - 3))))
    word, code, weight = map(np.concatenate, zip(*found))
    return word, code, weight / np.sqrt(np.bincount(word, weight ** 2, n))[word]


def features(flat: pa.Array, used: np.ndarray) -> np.ndarray:
    """A row for each word with its weights of the groups ``used`` (sorted codes); for some thousand words."""
    word, code, weight = groups(flat)
    column = np.minimum(np.searchsorted(used, code), len(used) - 1)
    hit = used[column] == code
    out = np.zeros((len(flat), len(used)), np.float32)
    np.add.at(out, (word[hit], column[hit]), weight[hit])
    return out


def fit_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps with halving."""
    def loss(w: np.ndarray) -> float:
        return ridge * w @ w + weight @ np.maximum(1 - y * (x @ w), 0) ** 2

    w = np.zeros(x.shape[1])
    for _ in range(30):
        short = y * (x @ w) < 1
        a = x[short] * weight[short, None]
        step = np.linalg.solve(a.T @ x[short] + ridge * np.eye(len(w)), a.T @ y[short]) - w
        size = next((s for s in 0.5 ** np.arange(12) if loss(w + s * step) < loss(w) - 1e-9), 0)
        if not size:
            break
        w = w + size * step
    return w


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.005) -> np.ndarray:
    """Weights that turn the rows of ``x`` into the log odds of ``y`` (0 or 1), by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w = w + step / max(1.0, np.abs(step).max() / 5)
        if np.abs(step).max() < 1e-8:
            break
    return w


def excess(place: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How much each item tells for toxic texts, and the number of other texts that hold it; ``place`` and
    ``doc`` list which text holds which item."""
    n = place.max() + 1
    doc, item = np.divmod(np.unique(doc * n + place), n)
    bad, good = np.bincount(item, toxic[doc], n), np.bincount(item, ~toxic[doc], n)
    odds = np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((good + 0.5) / ((~toxic).sum() + 1))
    return odds * np.sqrt(bad), good


@dataclass
class ToxicityModel:
    """Weights of letter groups, and those of a text's worst words and length in its score."""

    table: np.ndarray
    bias: float
    judge: np.ndarray | None = None

    def of_words(self, flat: pa.Array) -> np.ndarray:
        out = np.full(len(flat), self.bias)
        for start in range(0, len(flat), PART):
            word, code, weight = groups(flat.slice(start, PART))
            out[start:start + PART] += np.bincount(word, weight * self.table[code], len(out[start:start + PART]))
        return out

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """A row for each text: the sum of its worst different words' values, its length and a constant."""
        flat, offsets = words(texts)
        size = np.diff(offsets)
        worst = np.full((len(texts), WORST), HARMLESS)
        if len(flat):
            different, place = distinct_words(flat)
            spelt, same = distinct_words(plain(different))
            value, place = self.of_words(spelt), same[place]
            counts = np.flatnonzero(value[place] > HARMLESS)
            text, word = np.divmod(np.unique(np.repeat(np.arange(len(size)), size)[counts] * len(spelt) + place[counts]), len(spelt))
            order = np.lexsort((-value[word], text))
            text, word = text[order], word[order]
            rank = np.arange(len(text)) - np.searchsorted(text, text)
            top = rank < WORST
            worst[text[top], rank[top]] = np.minimum(value[word[top]], 1)
        return np.column_stack([worst.sum(axis=1), np.log1p(size) / 10, np.ones(len(size))])

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ self.judge, -30, 30)))


def train(labelled: DataFrame, max_documents: int = 6_000, landmarks: int = 1000) -> ToxicityModel | None:
    """Learns from the text and toxic (0 or 1) of ``labelled``; rows where either is null teach nothing.

    At most ``max_documents`` rows, chosen by a hash of their text, are fitted on the driver.  None when
    they do not hold both labels."""
    labelled = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("text IS NOT NULL AND toxic IN (0, 1)")
    share = min(1.0, max_documents / max(labelled.count(), 1))
    rows = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003).orderBy(F.xxhash64("text"), "toxic").limit(max_documents).toPandas()
    # Near copies of a text would count its words many times: of those with the same extreme hashes one stays.
    flat, offsets = words(pa.array(rows.text, pa.string()))
    rows, starts, code = rows[np.diff(offsets) > 0], offsets[:-1][np.diff(offsets) > 0], word_hashes(flat)
    if rows.empty:
        return None
    extremes = {"low": np.minimum.reduceat(code, starts), "high": np.maximum.reduceat(code, starts), "other": np.minimum.reduceat(mixed(code), starts)}
    rows = rows.assign(**extremes).drop_duplicates(list(extremes))
    toxic = rows.toxic.to_numpy() == 1
    if toxic.all() or not toxic.any():
        return None
    # In how many texts of either label each word occurs.
    flat, offsets = words(pa.array(rows.text, pa.string()))
    spelt, place = distinct_words(plain(flat))
    # Each word of a text once, which keeps the driver's memory small.
    doc, place = np.divmod(np.unique(np.repeat(np.arange(len(rows)), np.diff(offsets)) * len(spelt) + place), len(spelt))
    telling, good = excess(place, doc, toxic)
    for length in STEMS:
        stem = distinct_words(pc.utf8_slice_codeunits(spelt, 0, length + 1))[1]
        telling = np.maximum(telling, excess(stem[place], doc, toxic)[0][stem])
    insults = np.flatnonzero(telling >= min(TELLING, telling.max()))
    # The machine is fitted on the most telling of them, and on as many other words.
    fitted = insults[np.argsort(-telling[insults], kind="stable")[:FITTED]]
    # Landmarks: the words that tell most for toxic texts, and the most usual ones of the others.
    marks = np.unique(np.concatenate([np.argsort(-telling, kind="stable")[:landmarks // 2], np.argsort(-good, kind="stable")[:landmarks // 2]]))
    marks = spelt.take(pa.array(marks))
    used = np.unique(groups(marks)[1])
    base = features(marks, used)
    value, vector = np.linalg.eigh(base @ base.T)
    root = vector[:, value > 1e-6] / np.sqrt(value[value > 1e-6])
    project = base.T @ root

    # Insults against all other words: the most usual ones, and those that look most like insults so far.
    others = np.setdiff1d(np.flatnonzero(good > 0), insults)
    against = others[np.argsort(-good[others], kind="stable")[:FITTED]]
    for _ in range(4):
        x = np.concatenate([features(spelt.take(pa.array(part)), used) @ project for group in (fitted, against) if len(group)
                            for part in np.array_split(group, len(group) // 200 + 1)])
        x = np.column_stack([x, np.ones(len(x))])
        sizes = [len(fitted), len(against)]
        w = fit_svm(x, np.repeat([1.0, -1.0], sizes), np.repeat(1 / np.maximum(sizes, 1), sizes))
        weights = np.zeros(CODES)
        weights[used] = project @ w[:-1]
        model = ToxicityModel(weights, float(w[-1]))
        value = model.of_words(spelt)
        against = np.union1d(against, others[np.argsort(-value[others], kind="stable")[:1000]])
    texts = pa.array(rows.text, pa.string())
    model.judge = fit_logistic(np.concatenate([model.evidence(texts.slice(i, 500)) for i in range(0, len(texts), 500)]), toxic.astype(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``score`` from 0 to 1, higher for likelier toxic texts.
    Null and empty texts get the score of a text without words; without a model every score is 0.  Rows
    are scored one by one, so repeated rows stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(piece: pa.RecordBatch) -> list:
        return [shared.value.score(piece.column("text")) if shared.value else np.zeros(piece.num_rows)]

    return add_columns(docs, [StructField("score", DoubleType())], compute, keep=keep)
