"""Exact duplicates of whole texts by deterministic block naming.

Each text is cut into blocks of a fixed size. Sorting brings equal blocks
together, and each run of equal blocks gets one integer name. Adjacent names
are then paired and the pairs named in the same way, until each document has
a single name. Names stand for contents, never for hashes of them, so two
documents share their last name exactly if their texts are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apilens.llm.scratch import Scratch, keep_rows, row_key

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Rows of equal content agree on a name within this many parts first, so that a
#: block which a large share of all documents holds is no single task's work.
PARTS = 32
#: Texts are first cut in parts of so many blocks.
PART_BLOCKS = 64


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def _named(rows: DataFrame, content: list[str]) -> DataFrame:
    """``rows`` with ``name`` in place of ``content``: the smallest ``id`` among rows of equal content."""
    # The hash leads the sort order, so contents are compared only where hashes agree.
    by = [F.xxhash64(*content), *content]
    part = F.pmod(F.xxhash64("id"), F.lit(PARTS))
    local = rows.withColumn("local", F.min("id").over(Window.partitionBy(*by, part))).drop(*content)
    least = [F.min(F.when(part == k, F.col("id"))).alias(f"part{k}") for k in range(PARTS)]
    heads = rows.groupBy(*content).agg(*least).select(
        F.least(*[f"part{k}" for k in range(PARTS)]).alias("name"), F.explode(F.array_compact(F.array(*[f"part{k}" for k in range(PARTS)]))).alias("local")
    )
    return local.join(heads, "local").drop("local")


def duplicate_groups(docs: DataFrame, block_chars: int = 4096) -> DataFrame:
    """Which rows of ``docs`` (doc_id, text) have equal texts, ignoring the case of A-Z.

    One row per row of ``docs``: doc_id, keep_id (largest doc_id of the group),
    group_size, kept, text_sha256 (of the lower-cased text) and row_key. One row
    of a group is kept, also where rows repeat in full. A null text counts as
    empty; a null doc_id is below all others. ``docs`` is read twice and must give
    its rows in the same partitions each time, as a stored table does.
    """
    scratch = Scratch(docs.sparkSession)
    text = docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("row_key"), lower_ascii(F.col("text")).alias("text"))
    texts = text.withColumns({"row": F.monotonically_increasing_id(), "text_sha256": F.sha2("text", 256), "blocks": F.greatest(F.lit(1), F.ceil(F.length("text") / block_chars)).cast("long")})
    facts = ["doc_id", "row_key", "text_sha256"]
    # Cut in two steps, for finding a place in a text takes as long as the text before it.
    cut = lambda text, size: F.transform(F.sequence(F.lit(0), F.greatest(F.lit(1), F.ceil(F.length(text) / size)) - 1), lambda i: F.substring(F.col(text), (i * size + 1).cast("int"), F.lit(size)))
    parts = texts.select("row", "blocks", F.struct(*facts).alias("facts"), F.posexplode(cut("text", PART_BLOCKS * block_chars)).alias("part", "piece"))
    blocks = parts.select("row", "blocks", "facts", "part", F.posexplode(cut("piece", block_chars)).alias("place", "block"))
    blocks = blocks.withColumn("place", F.col("part") * PART_BLOCKS + F.col("place")).drop("part")
    blocks = blocks.withColumns({"id": F.monotonically_increasing_id(), "facts": F.when(F.col("place") == 0, F.col("facts"))})
    level = scratch.save(_named(blocks, ["block"]), "names-0")
    done, depth = level.where("blocks = 1"), 0
    while not (longer := level.where("blocks > 1")).isEmpty():
        pairs = longer.groupBy("row", F.expr("place div 2").cast("int").alias("place")).agg(
            F.first("facts", ignorenulls=True).alias("facts"), F.expr("(first(blocks) + 1) div 2").alias("blocks"), F.min("id").alias("id"),
            F.min(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"), F.coalesce(F.min(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        depth += 1
        level = scratch.save(_named(pairs, ["left", "right"]), f"names-{depth}")
        done = done.unionByName(level.where("blocks = 1").withColumn("depth", F.lit(depth)), allowMissingColumns=True)
    if depth == 0:
        done = done.withColumn("depth", F.lit(0))
    named = done.select("facts.*", "row", F.coalesce("depth", F.lit(0)).alias("depth"), "name")
    groups = named.groupBy("depth", "name").agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size"))
    groups = scratch.save(groups, "groups")
    return named.join(groups, ["depth", "name"]).select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"), "text_sha256", "row_key"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts (the one with the largest doc_id), columns unchanged."""
    return keep_rows(docs, duplicate_groups(docs).where("kept").select("row_key"))
