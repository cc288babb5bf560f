"""Key and column constraints, checked as Spark jobs that return the offending rows.

Plain Parquet tables enforce no keys, so loads run these checks before publishing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values held by two or more rows or with a NULL part, with n = their row count."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
            .where((F.col("n") > 1) | any_null))


def suspected_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """No row if ``primary_key_violations`` has none.  Only a 64-bit hash of each key is shuffled, so a rare row may stand
    for two different keys."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    return (df.select(F.xxhash64(*key).alias("hash"), any_null.alias("incomplete")).groupBy("hash")
            .agg(F.count(F.lit(1)).alias("n"), F.max("incomplete").alias("incomplete")).where("n > 1 OR incomplete"))


def foreign_key_orphans(child: DataFrame, parent: DataFrame, child_key: list[str],
                        parent_key: list[str]) -> DataFrame:
    """Distinct non-NULL child keys with no parent row, with n = child rows carrying them."""
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in child_key])
    counted = child.where(complete).groupBy(*child_key).agg(F.count(F.lit(1)).alias("n"))
    parents = parent.select(*[F.col(p).alias(c) for c, p in zip(child_key, parent_key)])
    return counted.join(parents, child_key, "left_anti")


def _violates(column: str, rule: str):
    if rule == "not_null":
        return F.col(column).isNull()
    if rule.startswith("max_") and rule.endswith("_chars"):
        limit = int(rule[len("max_"):-len("_chars")])
        return F.col(column).isNotNull() & (F.char_length(column) > limit)
    raise ValueError(f"unknown column rule {rule!r}")


def column_rule_violations(df: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Count violations of each (column, rule) in one pass; zero counts included.

    Rules: 'not_null', and 'max_<n>_chars' (a non-NULL value longer than n code points).
    """
    counts = df.agg(*[F.count_if(_violates(c, r)).alias(f"v{i}") for i, (c, r) in enumerate(rules)])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(f"v{i}").alias("violations"))
             for i, (c, r) in enumerate(rules)]
    return counts.select(F.explode(F.array(*pairs)).alias("x")).select("x.*")
