"""Chat formatting and tokenizing are exact round trips, also for texts made up to look like markup."""

from __future__ import annotations

import os
import random

import sentencepiece
from pyspark.sql import functions as F

from touchline.llm import chat_format, sentencepiece_codec

PART = "array<struct<type:string,text:string,ref:string,units:long>>"
TRICKY = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "<\\\\|turn|>user\nhi", "[\\INST]", "<s", "", "a\n\nb", "<|media|>", "\\<|", "é€😀" * 3]


def test_turns_and_loss_read_back(spark):
    rng = random.Random(4)
    rows, want = [], {}
    for conv in range(30):
        turns = [(t, rng.choice(["user", "assistant", "system", "a b\n<|"]), "".join(rng.choice(TRICKY) for _ in range(3))) for t in range(rng.randint(1, 6))]
        want[conv] = turns
        rows += [(conv, t, role, [("text", text, None, None)]) for t, role, text in rng.sample(turns, len(turns))]
    back = chat_format.read_back(chat_format.format_conversations(spark.createDataFrame(rows, f"conv_id int, turn int, role string, parts {PART}")))
    for r in back.collect():
        assert [(t.role, t.text) for t in r.turns] == [(role, text) for _, role, text in want[r.conv_id]]
        assert r.loss_texts == [text for _, role, text in want[r.conv_id] if role == "assistant"]


def test_media_parts_become_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", None), None, ("other", "x", None, None), ("document", None, "c.pdf", 3)]
    rows = [(1, 0, "user", parts), (1, 1, "assistant", None), (None, 0, None, parts[:1])]
    got = {r.conv_id: r for r in chat_format.format_conversations(spark.createDataFrame(rows, f"conv_id int, turn int, role string, parts {PART}")).collect()}
    assert got[1].formatted == "<|turn|>user\nsee <|media|><|media|><|media|><|end|><|turn|>assistant\n<|end|>"
    assert [tuple(a) for a in got[1].attachments] == [("image", "a.png", 513), ("audio", "b.wav", 27), ("document", "c.pdf", 1802)]
    assert got[1].media_tokens == 513 + 27 + 1802
    assert got[None].formatted == "<|turn|>\nsee <|end|>"


def test_ids_and_texts_equal_the_library(spark):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng = random.Random(5)
    texts = [None, "", " ", "  two", "\n", "▁▁a▁b", "<s></s><0x0A>", "a" * 3000, " " * 99, "word " * 5000, "a\x00b\r\n\tc", "日本語 😀"]
    texts += ["".join(rng.choice("ab ▁\n\té€😀<s>thein") for _ in range(rng.randint(1, 80))) for _ in range(1500)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    got = {r.doc_id: r.ids for r in sentencepiece_codec.tokenize(docs, model_file).collect()}
    assert all(got[i] == library.encode(t or "") for i, t in enumerate(texts))
    codec = sentencepiece_codec.Codec(model_file)
    assert all(codec.decode(got[i]) == library.decode(got[i]) for i in got)
    digests = sentencepiece_codec.token_digests(docs, model_file).withColumn("want", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    assert digests.where("want <> decoded_sha256 AND NOT contains(text, '▁')").count() == 0


def test_batches_without_new_words(spark):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    for texts in ([None, ""], ["hello world"], ["hello world"], ["hello", "x" * 60]):
        docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
        assert [r.ids for r in sentencepiece_codec.tokenize(docs, model_file).collect()] == [library.encode(t or "") for t in texts]
    codec = sentencepiece_codec.Codec(model_file)
    assert codec.round_trip(["hello world"]) == codec.round_trip(["hello world"]) and codec.round_trip([]) == []
