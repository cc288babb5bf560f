"""The corpus jobs: each takes a session and the folder of the corpus tables (Parquet), applies one
operator to a whole table and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (chat_format, decontamination, embedding_dedup, exact_topk, fill_in_middle, language_id, line_dedup, ngram_join, sentencepiece_codec,
                           substring_dedup, toxicity, url_filter)

# Hosts and paths that are decided before the vocabulary is asked.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
TOXIC_FROM = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Whether a document is kept for testing: a third of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every test item that a document gives away: document, item, how much of it and where."""
    found = decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", F.inline("leaks"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from those that are not held out."""
    docs = table(spark, folder, "documents")
    model = language_id.train(docs.where(~held_out()))
    return language_id.identify(docs, model, keep=["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings of the same label: links, component and whether the vector stays."""
    return embedding_dedup.link_vectors(table(spark, folder, "embeddings"))


def format_turns(turns: DataFrame) -> DataFrame:
    """Conversations of plain texts (conv_id, turn, role, text) as marked-up texts, and digests of what is
    read back from them."""
    parts = turns.select("conv_id", "turn", "role", F.array(chat_format.text_part(F.col("text"))).alias("parts"))
    return chat_format.conversation_digests(chat_format.format_conversations(parts))


def conversation_format(spark: SparkSession, folder: str) -> DataFrame:
    """``format_turns`` of all conversations."""
    return format_turns(table(spark, folder, "conversations"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent or more of their four-word shingles."""
    return ngram_join.group_similar(table(spark, folder, "documents"), width=4, percent=85)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that stand earlier in the corpus."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed_lines", "longest_run", "text")


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the words that an earlier one holds in a sequence of 50 words or more."""
    return substring_dedup.remove_repeats(table(spark, folder, "documents")).drop("removed")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return url_filter.filter_urls(table(spark, folder, "pages"), url_filter.UrlPolicy(URL_RULES), keep=["page_id"])


def document_tokens(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece_codec.token_digests(table(spark, folder, "documents"), model_file, keep=["doc_id"])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones that are not held out."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~held_out()).select("doc_id", "toxic")
    model = toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"))
    scored = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, by inner product, of every fiftieth vector among all others."""
    vectors = table(spark, folder, "embeddings")
    return exact_topk.top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut and rearranged for fill-in-middle training, with digests of the rearranged text
    and of the text read back from it."""
    cut = fill_in_middle.fill_in_middle(table(spark, folder, "documents"), keep=["doc_id"])
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("fim_text", 256).alias("output_sha256"),
                      F.sha2(fill_in_middle.restored(F.col("fim_text"), F.col("form")), 256).alias("restored_sha256"))
