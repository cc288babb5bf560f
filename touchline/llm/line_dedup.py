"""Removal of runs of lines that stand earlier in the corpus, with Spark's own functions only.

Every place in a document begins a suffix: the sequence of its lines from there on.  Prefix doubling names
the first 1, 2, 4, 8, ... lines of each suffix, each name made of two of half the length, so that equal
names stand for equal lines.  Suffixes with the same name are an interval of the suffix array whose common
prefix is at least that long; those alone in their interval drop out, until none is left.  The longest named
copies that begin at neighbouring places overlap and add up to the maximal repeated runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import materialize

PLACE = ["doc_id", "copy", "place"]


def _shared(suffixes: DataFrame, length: int) -> DataFrame:
    """The suffixes whose name others have too; ``again`` tells whether the name's first place is an earlier
    one that these lines do not overlap."""
    names = suffixes.groupBy("name").agg(F.min(F.struct(*PLACE)).alias("first"), F.max(F.struct(*PLACE)).alias("last"))
    same = (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.copy") == F.col("copy"))
    return suffixes.join(names.where("first < last").select("name", "first"), "name").select(
        *PLACE, "name", F.when(same, F.col("place") - F.col("first.place") >= length)
        .otherwise(F.col("first") < F.struct(*PLACE)).alias("again"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Copies of earlier runs of one line or more: doc_id, ``copy`` (a hash of the text), ``place`` among the
    document's filled lines and ``length``, a power of two.  A copy may be listed for several places."""
    filled = F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "")
    lines = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("copy"), F.posexplode(filled).alias("place", "line"))
    suffixes = lines.select(*PLACE, F.xxhash64("line").alias("name"))
    length, runs = 1, None
    while True:
        level = materialize(_shared(suffixes, length), "suffixes")
        found = level.where("again").select("doc_id", "copy", "place", F.lit(length).alias("length"))
        runs = found if runs is None else runs.union(found)
        if level.isEmpty():
            return runs
        ahead = Window.partitionBy("doc_id", "copy").orderBy("place").rangeBetween(length, length)
        suffixes = level.withColumn("next", F.first("name").over(ahead)).where("next IS NOT NULL").select(
            *PLACE, F.xxhash64("name", "next").alias("name"))
        length *= 2


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the lines removed from ``text`` that stand earlier, alone or in a run:
    in a document with a smaller doc_id, or before it in the same one.  ``n_lines`` counts all lines,
    ``n_removed_lines`` those removed, and ``longest_run`` the longest removed run (0: none).  Lines that are copies of
    separate places are separate runs, also side by side.

    Blank lines neither count in runs nor go, and runs reach across them.  Null texts stay null with 0 lines,
    and rows without a doc_id stay whole.  Repeated rows are one document here: they do not remove each
    other's lines.  Of rows with one doc_id but different texts, the smaller text hash comes first.  Columns of
    ``docs`` with one of the new names are replaced."""
    new = ["n_lines", "n_removed_lines", "longest_run"]
    runs = repeated_runs(docs).distinct()
    # Where no earlier run reaches into the next, a new island of removed lines starts.
    before = Window.partitionBy("doc_id", "copy").orderBy("place", "length").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.max(F.col("place") + F.col("length")).over(before), F.lit(0)) <= F.col("place")
    so_far = Window.partitionBy("doc_id", "copy").orderBy("place", "length").rowsBetween(Window.unboundedPreceding, 0)
    islands = runs.withColumn("begins", begins.cast("int")).withColumn("island", F.sum("begins").over(so_far))
    spans = islands.groupBy("doc_id", "copy", "island").agg(F.min("place").alias("low"), F.max(F.col("place") + F.col("length")).alias("high"))
    gone = spans.groupBy("doc_id", "copy").agg(
        F.flatten(F.collect_list(F.sequence("low", F.col("high") - 1))).alias("places"), F.max(F.col("high") - F.col("low")).alias("longest"))
    # The columns of docs stay together in one, so that their names do not matter here.
    own = [c for c in docs.columns if c not in new]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in own)).alias("row"))
    joined = rows.join(gone, (F.col("row.doc_id") == F.col("doc_id")) & (F.xxhash64("row.text") == F.col("copy")), "left")
    # Numbered lines, so that blank ones can be left out of the places and still be kept.
    numbered = F.transform(F.split("row.text", "\n"), lambda x, i: F.struct(i.alias("line"), x.alias("text"), (F.trim(x) != "").alias("filled")))
    split = joined.withColumn("all", F.when(F.col("places").isNotNull(), numbered)).withColumn("filled", F.filter("all", lambda s: s["filled"]))
    goes = F.transform("places", lambda p: F.get("filled", p)["line"])
    split = split.withColumn("kept", F.array_except(F.col("all.line"), goes))
    text = F.when(F.col("places").isNull(), F.col("row.text")).otherwise(F.array_join(F.transform("kept", lambda i: F.get("all", i)["text"]), "\n"))
    return split.select(
        *(text.alias("text") if c == "text" else F.col("row").getField(c).alias(c) for c in own),
        F.coalesce(F.length("row.text") - F.length(F.replace("row.text", F.lit("\n"))) + 1, F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_removed_lines"), F.coalesce("longest", F.lit(0)).cast("long").alias("longest_run"))
