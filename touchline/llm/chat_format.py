"""Chat formatting: conversations of typed content parts become one marked-up text each, and can be
read back from it.  Everything is built from Spark's own functions.

Format of a turn: ``<|turn|>role``, a line feed, the content, ``<|end|>``.  Inside texts, control
strings (``<|``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``) get a backslash after their first character;
one that already has backslashes there gets one more, so that removing one restores any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, END, MEDIA = "<|turn|>", "<|end|>", "<|media|>"
CONTROL = r"(\||/?s>|/?INST\])"

# Tokens that one attachment takes in the model's input: a fixed part and one for each unit of its size
# (image tiles, seconds of audio, document pages).
TOKENS = {"image": (1, 256), "audio": (2, 25), "document": (2, 600)}


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def text_part(text: Column) -> Column:
    """A content part that holds a text."""
    return F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                    F.lit(None).cast("long").alias("units"))


def _tokens(part: Column) -> Column:
    count = F.lit(0)
    for kind, (fixed, each) in TOKENS.items():
        count = F.when(part["type"] == kind, fixed + each * F.greatest(F.coalesce(part["units"], F.lit(1)), F.lit(1))).otherwise(count)
    return count.cast("long")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text, ``loss_spans`` (start from 1 and length, in
    characters, of each assistant content), ``attachments`` (type, ref and tokens, in order) and
    ``media_tokens`` (their sum).

    ``turns`` has conv_id, turn, role and parts, an array of (type, text, ref, units).  A text part gives its
    escaped text; an image, audio or document part gives ``<|media|>`` and is listed in attachments.
    Parts of other types, null parts and null texts give nothing.  Turns are ordered by turn, nulls first;
    equal turn numbers by role, then content; repeated rows stay.  A null conv_id is a conversation too.
    """
    known = F.col("parts")
    content = F.array_join(F.transform(F.coalesce(known, F.array()), lambda p: F.when(
        p["type"] == "text", escape(F.coalesce(p["text"], F.lit("")))).when(p["type"].isin(*TOKENS), MEDIA).otherwise("")), "")
    media = F.transform(F.filter(F.coalesce(known, F.array()), lambda p: p["type"].isin(*TOKENS)),
                        lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), _tokens(p).alias("tokens")))
    role = F.coalesce(F.col("role"), F.lit(""))
    head = F.concat(F.lit(TURN), F.url_encode(role), F.lit("\n"))
    rows = turns.select("conv_id", "turn", role.alias("role"), content.alias("content"), media.alias("media"), head.alias("head"))
    # A running sum of lengths gives each turn its place in the whole text.
    length = (F.length("head") + F.length("content") + len(END)).cast("long")
    earlier = Window.partitionBy("conv_id").orderBy("turn", "role", "content").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("at", F.coalesce(F.sum(length).over(earlier), F.lit(0)) + 1)
    loss = F.when(F.col("role") == "assistant", F.struct((F.col("at") + F.length("head")).alias("start"), F.length("content").cast("long").alias("length")))
    ordered = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "at", F.concat("head", "content", F.lit(END)).alias("text"), loss.alias("loss"), "media"))).alias("ts"))
    attachments = F.flatten(F.col("ts.media"))
    return ordered.select(
        "conv_id", F.array_join("ts.text", "").alias("formatted"),
        F.filter(F.col("ts.loss"), lambda s: s.isNotNull()).alias("loss_spans"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda a, m: a + m["tokens"]).alias("media_tokens"))


def read_back(formatted: DataFrame) -> DataFrame:
    """``turns`` (role, text) and ``loss_texts``, both unescaped, read from the formatted text alone and
    its loss spans."""
    parts = F.filter(F.split("formatted", r"<\|end\|>"), lambda p: p != "")
    turns = F.transform(parts, lambda p: F.struct(
        F.url_decode(F.substring_index(F.substr(p, F.lit(len(TURN) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(p, F.locate("\n", p) + 1)).alias("text")))
    loss = F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"].cast("int"), s["length"].cast("int"))))
    return formatted.withColumns({"turns": turns, "loss_texts": loss})


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what ``read_back`` finds in each conversation."""
    back = read_back(formatted)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"), "media_tokens")
