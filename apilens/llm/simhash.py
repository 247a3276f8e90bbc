"""Near-duplicate documents by SimHash fingerprints.

Pairs of fingerprints a few bits apart are found on a grid. A fingerprint is
mapped to the bit counts of its two-bit segments; the Manhattan distance of two
such points never exceeds the number of differing bits. Of two fingerprints at
most ``max_bits`` apart, one half (16 segments) is at most ``max_bits`` / 2 apart,
so both reach a common grid cell within half of that. Pairs that meet in a cell
are then compared bit by bit. No pair within the limit is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apilens.llm.components import components
from apilens.llm.scratch import Scratch, keep_rows, row_key

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: A cell with more fingerprints is compared in blocks of this size, pair by pair of blocks.
BLOCK = 4096


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of the ``shingle``-word sequences of ``text``, repeats included.

    Words are lower-cased (A-Z) runs without ASCII white space. A text of fewer
    words counts as one sequence; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1 :] - 1
    set_bits = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, 65536):
        pieces = zip(starts[at : min(n, at + 65536)].tolist(), last[at : at + 65536].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in pieces], np.uint64)
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id, row_key and fingerprint (the 64 bits as a long) of every row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(2)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(marks.view(np.int64))], ["doc_id", "row_key", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), row_key(F.col("doc_id"), F.col("text")).alias("row_key"), "text")
    return rows.mapInArrow(run, "doc_id long, row_key string, fingerprint long")


def grid_cells(marks: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and cells: for each half of each mark, all grid points within ``reach`` of its segment counts.

    A cell is a long: the half's 16 counts (0 to 2, two bits each), with the top
    bit telling the halves apart.
    """
    rows, cells = [], []
    pairs = marks - ((marks >> np.uint64(1)) & np.uint64(0x5555555555555555))  # bit count of each segment, in place
    for half in (0, 1):
        base = (pairs >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
        # Steps only go to later segments, or on in the same direction in the same one: each point is reached once.
        front = [(np.arange(len(marks)), base, np.full(len(marks), -1), np.zeros(len(marks), np.int64))]
        for step in range(reach + 1):
            row, cell, at, way = (np.concatenate(x) for x in zip(*front))
            rows.append(row)
            cells.append(cell | np.uint64(half << 63))
            if step == reach:
                break
            front = []
            for s in range(16):
                count = ((cell >> np.uint64(2 * s)) & np.uint64(3)).astype(np.int64)
                for d in (1, -1):
                    ok = (count + d >= 0) & (count + d <= 2) & ((at < s) | ((at == s) & (way == d)))
                    moved = cell[ok] + np.uint64(1 << 2 * s) if d == 1 else cell[ok] - np.uint64(1 << 2 * s)
                    front.append((row[ok], moved, np.full(ok.sum(), s), np.full(ok.sum(), d)))
    return np.concatenate(rows), np.concatenate(cells)


def joined_nodes(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """The least node that each of the ``n`` nodes is linked to, over the given links."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def links_in_runs(cells: np.ndarray, marks: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (mark, mark) that join all marks of one cell that chains of close pairs join.

    Rows of a cell lie side by side. Only links to the least mark of each chain
    are returned, so that a cell of many close marks gives as many links, not pairs.
    """
    n = len(cells)
    ends = np.searchsorted(cells, cells, side="right")
    root, at, step = np.arange(n), np.arange(n), 1
    left, right, held = [], [], 0
    while True:
        at = at[ends[at] > at + step]
        if len(at):
            close = at[np.bitwise_count(marks[at] ^ marks[at + step]) <= max_bits]
            left.append(close)
            right.append(close + step)
            held += len(close)
        if held > 1_000_000 or not len(at):
            linked = np.flatnonzero(root != np.arange(n))
            root = joined_nodes(np.concatenate([linked, *left]), np.concatenate([root[linked], *right]), n)
            left, right, held = [], [], 0
        if not len(at):
            linked = np.flatnonzero(root != np.arange(n))
            return marks[linked], marks[root[linked]]
        step += 1


def close_links(marks: DataFrame, max_bits: int, scratch: Scratch) -> DataFrame:
    """Links (a, b) between distinct ``marks`` (one long column) that join all chains of marks ``max_bits`` or fewer apart."""
    reach = -(-(max_bits // 2) // 2)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(own), 4096):
                row, cell = grid_cells(own[at : at + 4096], reach)
                yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), pa.array(own[at : at + 4096][row].view(np.int64))], ["cell", "mark"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]))
            rows = np.concatenate(held, axis=1)
            # The last cell may go on in the next batch.
            cut = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
            whole = cut[-1] + 1 if len(cut) else 0
            held = [rows[:, whole:]]
            if whole:
                yield links(rows[:, :whole])
        if held:
            yield links(held[0])

    def links(rows: np.ndarray) -> pa.RecordBatch:
        change = np.ones(rows.shape[1], bool)
        change[1:] = (rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1])
        a, b = links_in_runs(np.cumsum(change), rows[2].view(np.uint64), max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    cells = scratch.save(marks.mapInArrow(spread, "cell long, mark long"), "cells")
    # Cells of more than one block: every pair of blocks becomes a cell of its own.
    large = cells.groupBy("cell").count().where(F.col("count") > BLOCK).select("cell", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    large = scratch.save(large, "large-cells")
    block = F.pmod(F.xxhash64("mark"), F.col("blocks"))
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.least(o, block) * F.col("blocks") + F.greatest(o, block))
    parts = cells.join(large, "cell", "left").select("cell", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(others)).alias("part"), "mark")
    found = parts.repartition("cell", "part").sortWithinPartitions("cell", "part").mapInArrow(compare, "a long, b long").distinct()
    return found


def near_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups of documents that chains of fingerprints ``max_bits`` or fewer bits apart link.

    One row per row of ``docs`` (doc_id, text): doc_id, fingerprint (16 hex digits),
    component_id (the smallest doc_id of the group), kept (one row of each group,
    with that doc_id) and row_key. Texts without words share fingerprint 0, which
    links like any other. Null doc_ids come after all others.
    """
    scratch = Scratch(docs.sparkSession)
    marked = scratch.save(fingerprints(docs, shingle), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    marks = scratch.save(marked.groupBy("fingerprint").agg(first), "marks")
    linked = components(close_links(marks.select("fingerprint"), max_bits, scratch), scratch)
    scratch.drop("cells")
    rooted = scratch.save(marks.join(linked.toDF("fingerprint", "root"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "rooted")
    # Written before it is joined, so that Spark can split a large group.
    groups = scratch.save(rooted.groupBy("root").agg(F.min("first").alias("least")), "least")
    groups = scratch.save(rooted.select("fingerprint", "root").join(groups, "root").select("fingerprint", "least"), "groups")
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("least.doc_id").alias("component_id"),
        (F.col("row_key") == F.col("least.row_key")).alias("kept"), "row_key",
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group of ``near_groups``, columns unchanged."""
    return keep_rows(docs, near_groups(docs, shingle, max_bits).where("kept").select("row_key").distinct())
