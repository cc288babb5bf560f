"""Language identification by words first, then by ever shorter character n-grams.

A known word scores its log frequency in each language.  An unseen word scores the mean of its longest
character n-grams that any language knows.  A text's language is the one with the best mean score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from touchline.llm.arrow_text import add_columns, distinct_words, slices, words
from touchline.session import materialize

LONGEST = 5
UNDETERMINED = "und"
FAMILIAR = 4  # size from which a known n-gram makes a word familiar
REMEMBERED = 100_000  # unseen words whose scores a task keeps


def letters_of(flat: pa.Array) -> pa.Array:
    """Words in lower case without anything that is not a letter or a mark."""
    return pc.utf8_lower(pc.replace_substring_regex(flat, r"[^\pL\pM]+", ""))


def ngrams(word: str, n: int) -> list[str]:
    """The character n-grams of a word between its bounds."""
    bounded = f" {word} "
    return [bounded[i:i + n] for i in range(len(bounded) - n + 1)]


@dataclass
class LanguageModel:
    """Log frequencies of words and of character n-grams by length, a row with one value per language."""

    languages: list[str]
    tables: list[dict[str, int]]  # by n-gram length; the words at 0
    values: np.ndarray
    seen: dict[str, tuple[np.ndarray, bool]] = field(default_factory=dict)

    def unseen(self, word: str) -> tuple[np.ndarray, bool]:
        for n in range(LONGEST, 0, -1):
            table = self.tables[n]
            if known := [i for g in ngrams(word, n) if (i := table.get(g)) is not None]:
                return self.values[known].mean(axis=0), n >= FAMILIAR
        return np.zeros(len(self.languages), np.float32), False

    def scores(self, different: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's scores by language, and whether the word or a long n-gram of it is known."""
        out, familiar = np.zeros((len(different), len(self.languages)), np.float32), np.zeros(len(different), bool)
        known = self.tables[0]
        for k, word in enumerate(different):
            i = known.get(word)
            if i is not None:
                out[k], familiar[k] = self.values[i], True
            elif word:
                found = self.seen.get(word)
                if found is None:
                    found = self.unseen(word)
                    if len(self.seen) < REMEMBERED:
                        self.seen[word] = found
                out[k], familiar[k] = found
        return out, familiar

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The language of each text, the share of certainty from 0 to 1, and the share of familiar words."""
        flat, offsets = words(texts)
        different, place = distinct_words(flat)
        plain = letters_of(different).to_pylist()
        counted = np.fromiter(map(bool, plain), bool, len(plain))[place].astype(np.float64)
        each, familiar = self.scores(plain)
        upto = lambda v: np.concatenate([[0.0], np.cumsum(v)])
        total = np.stack([np.diff(upto(each[place, j].astype(np.float64))[offsets]) for j in range(len(self.languages))], axis=1)
        n = np.diff(upto(counted)[offsets])
        mean = total / np.maximum(n, 1)[:, None]
        # The evidence of ten words at most, so that long texts of mixed languages are not all certain.
        certain = np.exp((mean - mean.max(axis=1, keepdims=True)) * np.minimum(n, 10)[:, None])
        best = mean.argmax(axis=1)
        score = certain[np.arange(len(best)), best] / certain.sum(axis=1)
        share = np.where(n > 0, (np.diff(upto(familiar[place].astype(np.float64))[offsets]) + 1) / (n + 1), 0.0)
        return [self.languages[b] if k else UNDETERMINED for b, k in zip(best, n)], np.where(n > 0, score, 0.0), share


def with_ngrams(known: DataFrame) -> DataFrame:
    """Word counts (lang, token, n) with those of all n-grams: an n-gram is as frequent as its words.  ``size``
    is its length, 0 for the words."""
    bounded = F.concat(F.lit(" "), F.col("token"), F.lit(" "))
    grams = F.transform(F.sequence(F.lit(1), F.length(bounded)), lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST), F.length(bounded) - i + 1)), lambda size: F.struct(size.alias("size"), F.substr(bounded, i, size).alias("token"))))
    return known.select("lang", "n", F.inline(F.concat(F.array(F.struct(F.lit(0).alias("size"), "token")), F.flatten(grams))))


def train(labelled: DataFrame, max_documents: int = 5_000, max_entries: int = 100_000) -> LanguageModel | None:
    """Learns from the text and lang of ``labelled``; rows where either is null teach nothing.

    About ``max_documents`` rows are used, chosen by a hash of their text, and the ``max_entries`` most
    frequent words, and as many n-grams of each length, form the model; so its size is bounded.  None
    when there is nothing to learn from."""
    labelled = labelled.select("text", F.col("lang").cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    share = min(1.0, max_documents / max(labelled.count(), 1))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                flat, offsets = words(piece.column("text"))
                lang = np.repeat(piece.column("lang").to_numpy(zero_copy_only=False), np.diff(offsets))
                seen = pd.DataFrame({"lang": lang, "token": letters_of(flat).to_numpy(zero_copy_only=False)}).value_counts()
                seen = seen.rename("n").reset_index()
                yield pa.RecordBatch.from_pandas(seen[seen.token != ""], schema=counts, preserve_index=False)

    counts = pa.schema([("lang", pa.string()), ("token", pa.string()), ("n", pa.int64())])
    known = chosen.mapInArrow(count, "lang string, token string, n long").groupBy("token", "lang").agg(F.sum("n").alias("n"))
    known = materialize(known, "language-words")
    languages = sorted(r.lang for r in known.select("lang").distinct().collect())
    if not languages:
        return None
    counted = materialize(known.transform(with_ngrams).groupBy("size", "token").agg(
        F.sum("n").alias("all"), *(F.coalesce(F.sum(F.when(F.col("lang") == lang, F.col("n"))), F.lit(0)).alias(f"n{i}") for i, lang in enumerate(languages))), "language-counts")
    tables, values, at = [], [], 0
    for size in range(LONGEST + 1):
        table = counted.where(F.col("size") == size).orderBy(F.desc("all"), "token").limit(max_entries).toArrow()
        n = np.stack([table.column(f"n{i}").to_numpy() for i in range(len(languages))], axis=1).astype(np.float64)
        values.append(np.log((n + 0.1) / (n.sum(axis=0) + 0.1 * len(n) + 1)))
        tables.append(dict(zip(table.column("token").to_pylist(), range(at, at + len(n)))))
        at += len(n)
    return LanguageModel(languages, tables, np.concatenate(values).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel | None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``lang_pred``, ``score`` and ``familiar``, the share of words that
    are known or hold a known n-gram of FAMILIAR characters or more: near 0 for a language that was never learned,
    unless the text is short, as one familiar word is added to each.
    A null text, or one without a letter, is ``und`` with 0 for both; so is every text when there is no model.
    Rows are judged one by one, so repeated rows stay; of equally good languages the first by name is taken."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(piece: pa.RecordBatch) -> list:
        if shared.value is None:
            return [pa.array([UNDETERMINED] * piece.num_rows, pa.string()), np.zeros(piece.num_rows), np.zeros(piece.num_rows)]
        lang, *shares = shared.value.predict(piece.column("text"))
        return [pa.array(lang, pa.string()), *shares]

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("familiar", DoubleType())]
    return add_columns(docs, fields, compute, keep=keep, finish=lambda: shared.value and shared.value.seen.clear())
