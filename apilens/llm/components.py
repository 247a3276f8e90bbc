"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apilens.llm.scratch import Scratch


def _to_least(edges: DataFrame, both_ways: bool, scratch: Scratch, name: str) -> DataFrame:
    """Link every neighbour of a node to the least of the node and its neighbours.

    ``edges`` go from the larger node ``a`` to the smaller ``b``. With ``both_ways``
    a node's larger neighbours are linked anew, else its smaller ones and itself.
    The least ones are written as table ``name`` before the edges are joined with them:
    so Spark can split the edges of a node that has very many.
    """
    if both_ways:
        seen = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = scratch.save(seen.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), name)
        # Each edge as its smaller end sees it: the larger end is what moves.
        moved = edges.select(F.col("b").alias("a"), F.col("a").alias("node")).join(least, "a").select("node", "least")
    else:
        least = scratch.save(edges.groupBy("a").agg(F.min("b").alias("least")), name)
        moved = edges.join(least, "a").select(F.col("b").alias("node"), "least").unionByName(least.select(F.col("a").alias("node"), "least"))
    return moved.where("node > least").select(F.col("node").alias("a"), F.col("least").alias("b")).distinct()


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Node and component (its least node) of every node of ``edges`` that isn't itself the least.

    ``edges`` has two columns of node numbers, in either direction; loops and
    repeats do no harm. The edges are turned into stars around the least nodes in
    rounds, about as many as the logarithm of the longest path. Every round is
    written, and nothing but two numbers per round reaches the driver.
    """
    a, b = edges.columns
    now = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    now, turn, was = scratch.save(now, "edges-0"), 0, None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == was or not mark[0]:
            return now.toDF("node", "component")
        was, turn = mark, turn + 1
        stars = scratch.save(_to_least(now, True, scratch, f"least-{turn}"), f"stars-{turn}")
        now = scratch.save(_to_least(stars, False, scratch, f"centres-{turn}"), f"edges-{turn}")
        for used in (f"edges-{turn - 1}", f"least-{turn}", f"stars-{turn}", f"centres-{turn}"):
            scratch.drop(used)
