"""Surrogate keys: dense numbering in a global order and continuing after an existing maximum.

A global ``row_number()`` without a partition runs in one task.  ``number_rows`` instead
range-partitions the rows on the order, numbers them inside each partition, counts each
partition and adds the running total of the earlier partitions.  The offsets table has one
row per partition, so broadcasting it is bounded by the partition count, not by the data.
The range-partitioned rows are checkpointed to the shared checkpoint folder first (a
reliable checkpoint): range boundaries come from sampling, and a re-evaluation could
otherwise move rows between partitions after they were counted.  Each row keeps its
partition index in its position number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import checkpoint_dir

_POS = "__row_pos"
_PART = "__row_part"
_OFFSET = "__row_offset"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def number_rows(df: DataFrame, order: list[Column], id_col: str, start: int = 0,
                partitions: int | None = None, id_type: str = "bigint") -> DataFrame:
    """Add ``id_col`` = start + 1..n following ``order``, which should be total.

    Rows equal in every order column get distinct consecutive numbers in an arbitrary order.
    ``partitions`` fixes the number of range partitions; by default adaptive execution
    chooses it from the data size.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    # Without an explicit count, adaptive execution sizes the range partitions from the data;
    # coalescing only merges neighbouring ranges, so the order across partitions holds.
    ranged = (df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order))
    ranged = (ranged.sortWithinPartitions(*order)
              .withColumn(_POS, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col(_POS), _LOCAL_BITS)
    counts = ranged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PART, (F.sum("__n").over(Window.orderBy(_PART)) - F.col("__n")).alias(_OFFSET))
    local = F.col(_POS).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    numbered = (ranged.withColumn(_PART, part)
                .join(F.broadcast(offsets), _PART)
                .withColumn(id_col, (F.lit(start) + F.col(_OFFSET) + local + 1).cast(id_type)))
    return numbered.drop(_POS, _PART, _OFFSET)


def max_key(df: DataFrame, key: str) -> int:
    """The highest existing key, or 0 for an empty table."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0
