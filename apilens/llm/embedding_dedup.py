"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random direction.
Vectors near a split go to both sides, and every tree draws other directions, so a
close pair shares a leaf of some tree almost surely. Vectors are compared within
leaves only; each pair within the limit is a link, and links make up groups.

Trees would cut a group that is larger than a leaf, and lose links. Such groups are
taken out first, as balls around their centres. By the triangle inequality, vectors
within half the limit's angle of a centre are all linked and needn't be compared; and
whatever is linked to a vector of the ball lies within twice the angle of the centre.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apilens.llm.components import components
from apilens.llm.scratch import Scratch
from apilens.llm.simhash import joined_nodes

#: A leaf with more vectors is compared in blocks of about this size, pair by pair of blocks.
BLOCK = 1024
#: A node gets splits of its own only from so many sampled vectors, else those of its whole level.
LEAST = 64
#: A group with so many vectors in the sample is taken out first. One with fewer can't sway the median of a node.
SEEN = 8


@dataclass
class Forest:
    """Per tree and level a direction; per node the projections up to which a vector goes left and from which it goes right.

    Nodes below the levels that the sample could tell use the bounds of their whole level.
    """

    directions: np.ndarray  # tree, level, dimension
    bounds: list[list[np.ndarray]]  # tree, level: node, (left up to, right from)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and leaves (of all trees, numbered on) that the unit ``vectors`` belong to."""
        rows, leaves = [], []
        for tree, (directions, bounds) in enumerate(zip(self.directions, self.bounds)):
            row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
            for direction, own in zip(directions, bounds):
                at = (vectors @ direction)[row]
                upto, begin = own[node if len(own) > 1 else np.zeros_like(node)].T
                left, right = at <= upto, at >= begin
                row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
            rows.append(row)
            leaves.append((tree << 40) + node)
        return np.concatenate(rows), np.concatenate(leaves)


def grow(sample: np.ndarray, levels: int, trees: int, spill: float, seed: int = 0, least: int = LEAST) -> Forest:
    """A forest with medians and spill bounds (``spill`` of a node's vectors on each side) from a sample of unit vectors."""
    random = np.random.default_rng(seed)
    directions = random.standard_normal((trees, levels, sample.shape[1]))
    bounds = []
    for tree in directions:
        node, own = np.zeros(len(sample), np.int64), []
        for level, direction in enumerate(tree):
            at = sample @ direction
            if len(sample) < least << level:
                own.append(np.quantile(at, [[0.5 + spill, 0.5 - spill]]))
                continue
            cuts = np.zeros((1 << level, 3))
            order = np.lexsort((at, node))
            starts = np.searchsorted(node[order], np.arange((1 << level) + 1))
            for n, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
                cuts[n] = np.quantile(at[order[a:b]], [0.5 + spill, 0.5 - spill, 0.5]) if b > a else 0
            own.append(cuts[:, :2])
            node = 2 * node + (at > cuts[node, 2])
        bounds.append(own)
    return Forest(directions, bounds)


def _unit(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as unit vectors in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # so that no square overflows
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _before(row: np.ndarray, leaf: np.ndarray) -> pa.ListArray:
    """For each vector in a leaf, the lower leaves of the same vector. Both arrays are sorted by row, then leaf."""
    start = np.searchsorted(row, row)
    many = np.arange(len(row)) - start
    ends = np.concatenate([[0], np.cumsum(many)])
    at = np.arange(ends[-1]) + np.repeat(start - ends[:-1], many)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(leaf[at]))


def _met_before(a: np.ndarray, b: np.ndarray, before: pa.ListArray) -> np.ndarray:
    """Whether the vectors of each pair (a, b) share one of the leaves in ``before``."""
    row = np.repeat(np.arange(len(before)), before.value_lengths().to_numpy())
    leaves, leaf = np.unique(before.flatten().to_numpy(), return_inverse=True)
    bits = np.zeros((len(before), len(leaves) // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (row, leaf // 64), np.uint64(1) << (leaf % 64).astype(np.uint64))
    step = 1 + 4_000_000 // bits.shape[1]
    parts = [(bits[a[i : i + step]] & bits[b[i : i + step]]).any(axis=1) for i in range(0, len(a), step)]
    return np.concatenate([np.zeros(0, bool), *parts])


def centres(sample: np.ndarray, least: float, many: int) -> np.ndarray:
    """Centres of the balls that hold at least ``many`` of the unit vectors in ``sample``, the fullest first."""
    sample = sample.astype(np.float32)  # centres needn't be exact, as vectors are placed by their own cosines

    def near(others: np.ndarray) -> np.ndarray:
        parts = [(sample[i : i + 1000] @ others.T >= least).sum(axis=1) for i in range(0, len(sample), 1000)]
        return np.concatenate([np.zeros(0, np.int64), *parts])

    found, left = [], np.ones(len(sample), bool)
    count = near(sample)
    while len(sample) and (count * left).max() >= many:
        first = np.argmax(count * left)
        centre = sample[left & (sample @ sample[first] >= least)].sum(axis=0)
        centre /= np.linalg.norm(centre)
        inside = left & (sample @ centre >= least)
        if inside.sum() >= many:
            found.append(centre)
        inside[first] = True
        left &= ~inside
        count -= near(sample[inside])
    return np.array(found).reshape(-1, sample.shape[1])


def _homes(vectors: np.ndarray, balls: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The ball that each unit vector belongs to, or the number of balls if to none, and its cosines with all centres."""
    cosines = vectors @ balls.T
    return np.where(cosines.max(axis=1) >= least, cosines.argmax(axis=1), len(balls)), cosines


def _outside(points: DataFrame, balls: np.ndarray, least: float) -> DataFrame:
    """The ``points`` that belong to no ball."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                yield part.filter(pa.array(_homes(_unit(part.column(2)), balls, least)[0] == len(balls)))

    return points.mapInArrow(run, points.schema)


def _ball_links(points: DataFrame, balls: np.ndarray, least: float, scratch: Scratch, name: str) -> DataFrame:
    """Links with at least one end in a ball, in the form of ``_links``.

    A pair with ends in two balls is counted in the first one. The inner vectors of
    a ball are all linked; others are compared with it in blocks.
    """
    angle = np.arccos(least)
    inner, reach = np.cos(angle / 2) + 1e-12, np.cos(min(np.pi, 2 * angle)) - 1e-12

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                home, cosines = _homes(_unit(part.column(2)), balls, least)
                row, ball = np.nonzero((home[:, None] == np.arange(len(balls))) | (cosines >= reach) & (home[:, None] > np.arange(len(balls))))
                own = home[row] == ball
                yield pa.RecordBatch.from_arrays([pa.array(ball), pa.array(own), pa.array(own & (cosines[row, ball] >= inner)), *part.take(pa.array(row)).columns], ["ball", "own", "inner", "node", "copies", "embedding"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, copies, block, own, inner = (table[c].to_numpy() for c in ("node", "copies", "block", "own", "inner"))
        vectors = _unit(table["embedding"].combine_chunks())
        close = np.triu(vectors @ vectors.T >= least, 1) & (own[:, None] | own) & ~(inner[:, None] & inner)
        if (block != block[0]).any():  # each block is compared with itself elsewhere
            close &= block[:, None] != block
        return _counted(node, copies, *np.nonzero(close))

    vector = points.schema["embedding"].dataType.simpleString()
    placed = scratch.save(points.mapInArrow(place, f"ball long, own boolean, inner boolean, node long, copies long, embedding {vector}"), name)
    blocks = lambda rows: F.ceil(F.count_if(rows) / BLOCK)
    sizes = placed.groupBy("ball").agg(
        blocks(~F.col("inner")).alias("outer_blocks"), blocks(F.col("inner")).alias("inner_blocks"),
        F.sum(F.when(F.col("inner"), F.col("copies"))).alias("inside"), F.min(F.when(F.col("inner"), F.col("node"))).alias("root"),
    )
    placed = placed.join(F.broadcast(sizes), "ball")
    all_linked = placed.where("inner").select("node", (F.col("inside") - F.col("copies")).alias("others"), "root")
    # Outer blocks come first. Each is compared with all blocks, an inner one with the outer ones only.
    turn = F.xxhash64("node")
    block = F.when(F.col("inner"), F.col("outer_blocks") + F.pmod(turn, "inner_blocks")).otherwise(F.pmod(turn, "outer_blocks"))
    with_blocks = F.when(F.col("inner"), F.col("outer_blocks")).otherwise(F.col("outer_blocks") + F.col("inner_blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), with_blocks - 1), lambda o: F.struct(F.least(o, "block").alias("low"), F.greatest(o, "block").alias("high")))
    parts = placed.where("outer_blocks > 0").withColumn("block", block).withColumn("part", F.explode(pairs))
    parts = parts.select("ball", "part", "block", "own", "inner", "node", "copies", "embedding")
    return all_linked.unionByName(parts.groupBy("ball", "part").applyInArrow(compare, "node long, others long, root long"))


def _counted(node: np.ndarray, copies: np.ndarray, a: np.ndarray, b: np.ndarray, new: np.ndarray | None = None) -> pa.Table:
    """For every node with links (a, b): how many rows its ``new`` links (all by default) reach, and the least node that links join it to."""
    order = np.argsort(node, kind="stable")
    rank = np.argsort(order)
    root = node[order][joined_nodes(rank[a], rank[b], len(node))][rank]
    linked = np.unique(np.concatenate([a, b]))
    if new is not None:
        a, b = a[new], b[new]
    others = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
    return pa.table({"node": node[linked], "others": others[linked].astype(np.int64), "root": root[linked]})


def _links(points: DataFrame, forest: Forest, least: float, scratch: Scratch, name: str) -> DataFrame:
    """For every point (node, copies, embedding) with links in a leaf: the least node its links reach there, and how many rows it is linked to that no lower leaf has counted.

    A pair that shares several leaves is counted in the lowest one, so counts of
    leaves add up and no list of pairs leaves a task.
    """

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                row, leaf = forest.leaves(_unit(part.column(2)))
                order = np.lexsort((leaf, row))
                row, leaf = row[order], leaf[order]
                yield pa.RecordBatch.from_arrays([pa.array(leaf), _before(row, leaf), *part.take(pa.array(row)).columns], ["leaf", "before", "node", "copies", "embedding"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                leaf, many = np.unique(forest.leaves(_unit(batch.column(0).slice(start, 2000)))[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(many)], ["leaf", "many"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, copies, block = (table[c].to_numpy() for c in ("node", "copies", "block"))
        vectors = _unit(table["embedding"].combine_chunks())
        close = np.triu(vectors @ vectors.T >= least, 1)
        if (block != block[0]).any():  # each block is compared with itself elsewhere
            close &= block[:, None] != block[None, :]
        a, b = np.nonzero(close)
        return _counted(node, copies, a, b, ~_met_before(a, b, table["before"].combine_chunks()))

    vector = points.schema["embedding"].dataType.simpleString()
    sizes = points.select("embedding").mapInArrow(count, "leaf long, many long").groupBy("leaf").agg(F.sum("many").alias("count"))
    large = scratch.save(sizes.where(F.col("count") > 2 * BLOCK).select("leaf", F.ceil(F.col("count") / BLOCK).alias("blocks")), name)
    block = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1)))
    routed = points.mapInArrow(route, f"leaf long, before array<long>, node long, copies long, embedding {vector}")
    parts = routed.join(large, "leaf", "left").withColumn("block", block)
    pairs = F.transform(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1), lambda o: F.least(o, "block") * F.col("blocks") + F.greatest(o, "block"))
    parts = parts.withColumn("part", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs)))
    return parts.select("leaf", "part", "block", "before", "node", "copies", "embedding").groupBy("leaf", "part").applyInArrow(compare, "node long, others long, root long")


def near_vectors(rows: DataFrame, least: float = 0.9, trees: int = 8, leaf: int = 512, spill: float = 0.06, sample: int = 50_000) -> DataFrame:
    """Link the vectors of ``rows`` (vec_id, embedding) whose cosine is ``least`` or more.

    One row per row: vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id reachable, itself included) and kept (vec_id = component_id). Null,
    empty and zero vectors and those with null or non-finite components link with
    nothing; nor do vectors of different lengths. Equal vectors are compared as one.
    The trees take their splits from at most ``sample`` vectors; all are indexed.
    """
    scratch = Scratch(rows.sparkSession)
    embedding = F.col("embedding")
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce((F.size(embedding) > 0) & ~bad & F.exists(embedding, lambda x: x != 0), F.lit(False))
    own = rows.select("vec_id", F.when(usable, embedding).alias("embedding"))
    whole = own.where(F.col("embedding").isNotNull()).groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    points = scratch.save(whole.withColumn("node", F.monotonically_increasing_id()), "points")
    found = None
    for width, count in sorted(points.groupBy(F.size("embedding")).count().collect()):
        same = points.where(F.size("embedding") == width).select("node", "copies", "embedding")
        drawn = same.orderBy(F.xxhash64("embedding")).limit(sample).select("embedding").toArrow()["embedding"].combine_chunks()
        drawn = _unit(drawn)
        balls = centres(drawn, least, max(SEEN, int(leaf * len(drawn) / count)))
        if len(balls):
            links = _ball_links(same, balls, least, scratch, f"balls-{width}")
            found = links if found is None else found.unionByName(links)
            apart = _homes(drawn, balls, least)[0] == len(balls)
            # One vector stays in any case, for the splits need some.
            same, count, drawn = _outside(same, balls, least), count * apart.mean(), drawn[apart] if apart.any() else drawn[:1]
        levels = np.log(max(count, 1) / leaf) / -np.log(0.5 + spill)  # each side of a split gets its spill too
        forest = grow(drawn, max(0, int(np.ceil(levels))), trees, spill)
        links = _links(same, forest, least, scratch, f"large-leaves-{width}")
        found = links if found is None else found.unionByName(links)
    if found is None:
        return own.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = scratch.save(found, "links")
    groups = components(found.select("node", "root"), scratch)
    counts = found.groupBy("node").agg(F.sum("others").alias("others"))
    rooted = points.join(groups, "node", "left").join(counts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    rooted = scratch.save(rooted.select("embedding", "component", "first", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "rooted")
    # Written before it is joined, so that Spark can split a large group.
    least_id = scratch.save(rooted.groupBy("component").agg(F.min("first").alias("component_id")), "least-ids")
    placed = scratch.save(rooted.join(least_id, "component").select("embedding", "n_links", "component_id"), "placed")
    return own.join(placed, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"),
    )
