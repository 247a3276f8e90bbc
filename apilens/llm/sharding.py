"""A reproducible shuffle of rows into shards, by a permutation of their global row numbers.

A Feistel network permutes the numbers 0 to n - 1: nothing is drawn at random
or stored, so the shard and slot of any row follow from its number, the row
count and the seed alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apilens.llm.scratch import Scratch

ROUNDS = 6


def numbered(rows: DataFrame, order: list[str], scratch: Scratch) -> DataFrame:
    """``rows`` with ``number``: 0 to n - 1 in the order of the columns ``order``.

    Sorted ranges number their own rows; only one count per range is then
    summed up. Rows equal in all of ``order`` are numbered in any order.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    # Written, because ranges are sampled anew each time they are computed.
    ranged = scratch.save(ranged, "ranged").withColumn("range", F.shiftright("at", 33))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return ranged.join(starts, "range").withColumn("number", F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1)).drop("at", "range", "start")


def _permuted(number: Column, side: int, seed: int) -> Column:
    """``number`` mapped one-to-one within 0 to side * side - 1, by a Feistel network on its two digits to base ``side``."""

    def turn(digits: Column, i: Column) -> Column:
        mixed = digits["l"] + F.pmod(F.xxhash64(digits["r"], F.lit(seed), i), F.lit(side).cast("long"))
        return F.struct(digits["r"].alias("l"), (mixed % side).alias("r"))

    rounds = F.array(*[F.lit(i) for i in range(ROUNDS)])
    high = (number - number % side) / side  # a whole number, exact as a double
    start = F.struct(high.cast("long").alias("l"), (number % side).alias("r"))
    return F.aggregate(rounds, start, turn, lambda digits: digits["l"] * side + digits["r"])


def longest_walk(spark: SparkSession, total: int, side: int, seed: int) -> int:
    """How many times a number under ``total`` is permuted at most until it is under ``total`` again.

    Only walks over the numbers outside matter, about twice the root of ``total``.
    """
    outside, steps, remaining = spark.range(total, side * side).toDF("x"), 1, side * side - total
    while remaining:
        outside = outside.select(_permuted(F.col("x"), side, seed).alias("x")).where(F.col("x") >= total)
        was, remaining = remaining, outside.count()
        if remaining == was:  # closed loops outside, which no walk from inside enters
            break
        steps += 1
    return steps


def shuffled(df: DataFrame, number: str, total: int, seed: int = 0) -> DataFrame:
    """``df`` with the row numbers 0 to ``total`` - 1 in column ``number`` permuted.

    The network works on the next square number at or above ``total``. A row that
    lands outside is permuted again until it is inside.
    """
    side = max(1, math.isqrt(max(total, 1) - 1) + 1)
    walks = F.sequence(F.lit(1), F.lit(longest_walk(df.sparkSession, total, side, seed)))
    walk = F.aggregate(walks, F.col(number), lambda x, k: F.when((k == 1) | (x >= total), _permuted(x, side, seed)).otherwise(x))
    return df.withColumn(number, walk)


def shards(docs: DataFrame, count: int = 8, seed: int = 0) -> DataFrame:
    """Deal ``docs`` (doc_id, text) to ``count`` shards whose row counts differ by one at most.

    One row per row of ``docs``: doc_id, size (UTF-8 bytes of the text plus 1),
    text_crc32, law (always 'rows'), shard, slot (place in the shard, from 0 without
    gaps) and grown_shard (null: this law moves rows when a shard is added). A null
    text counts as empty; a null doc_id sorts first; repeated rows each get a slot.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    facts = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = numbered(facts, ["doc_id", "text_crc32", "size"], Scratch(docs.sparkSession))
    placed = shuffled(rows, "number", docs.count(), seed)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), (F.col("number") % count).cast("int").alias("shard"),
        F.expr(f"number div {count}").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
