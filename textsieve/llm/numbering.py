"""Exact places of rows within ordered groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsieve.session import stored

#: Bits of monotonically_increasing_id() that count the rows of one partition.
ROW_BITS = 33


def never_null(key: Column) -> Column:
    """Text that is equal for equal keys and sorts like a key's own text, null first."""
    return F.coalesce(F.concat(F.lit("="), key.cast("string")), F.lit(""))


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their group, from 0, and the group's number of ``members``.

    Rows are dealt to ranges of group and order, so a large group is spread
    over many tasks; only the rows of each group and range are counted then.
    ``group`` is never null; nulls in ``order`` come first; rows that are equal
    in it stand side by side in any order.
    """
    by_range = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    seated = stored(by_range.withColumn("seat", F.monotonically_increasing_id()), "numbered-rows")
    part = F.shiftright("seat", ROW_BITS).alias("part")
    counted = seated.groupBy(group, part).agg(F.min("seat").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    before = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counted.select(group, "part", (before - F.col("first")).alias("offset"), F.sum("n").over(whole).alias("members"))
    return (seated.withColumn("part", part).join(offsets, [group, "part"])
            .select(*rows.columns, (F.col("seat") + F.col("offset")).alias("place"), "members"))
