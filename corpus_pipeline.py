"""Preparing a text corpus: from raw documents to token ids.

Each stage takes (spark, docs, folder of the corpus tables) and returns what the next one works on.  Rows
without a doc_id pass the stages that compare documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import decontamination, language_id, line_dedup, ngram_join, sentencepiece_codec
from touchline.session import materialize

# Share of familiar words below which a text is in no language that the labels name.  Of held-out documents none
# had less than 0.87; texts in other scripts have none but the one that is added.
FAMILIAR_FROM = 0.2


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without any letter, and those whose words are nearly all unlike the languages that the
    documents' own labels teach.  Without any label only the letters count."""
    model = language_id.train(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\pL"))
    found = language_id.identify(docs, model).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return found.where(F.col("familiar") >= FAMILIAR_FROM).select(*(f"`{c}`" for c in docs.columns))


def fresh_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes runs of lines that stand earlier, and documents of which nothing is left; n_chars follows."""
    found = line_dedup.remove_repeated_lines(docs).where((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return found.select(*(F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(F.col(c)).cast(docs.schema[c].dataType).alias(c)
                          if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves one document, the one with the smallest doc_id, of each group of near copies, and one row of each
    doc_id: of different texts the one with the smallest hash."""
    groups = ngram_join.group_similar(docs, width=5, percent=80)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    left = docs.join(groups.where("component_id <> doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*columns)
    # Only rows whose doc_id repeats are grouped, so that the other texts are not moved.
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    first = left.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.min_by(F.struct(*columns), F.struct(F.xxhash64("text"), F.xxhash64(*columns))).alias("row"))
    return left.join(repeated, "doc_id", "left_anti").select(*columns).union(first.select("row.*"))


def without_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that give away an item of the benchmark."""
    found = decontamination.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0).select(*(f"`{c}`" for c in docs.columns))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document that is left."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece_codec.tokenize(docs, model_file, keep=["doc_id"]).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language", known_language),
    ("lines", fresh_lines),
    ("near copies", one_of_each),
    ("benchmark", without_test_items),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each result written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
