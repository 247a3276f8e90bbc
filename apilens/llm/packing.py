"""Packing of tokenized documents into training sequences of a fixed capacity.

Only how many pieces there are of each length matters for the plan, and lengths
go up to the capacity, so the plan is made from one small histogram however
large the corpus is. Pieces above a third of the capacity fit at most twice in a
sequence: from the longest down, each takes the longest partner that fits.
Smaller pieces then go, from the longest down, where the least room is left.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apilens.llm.scratch import Scratch
from apilens.llm.tokens import tokenizer_file, word_tokens

END = (1).to_bytes(4, "little")


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first piece, pieces per sequence, first sequence, offset).

    ``counts`` has the number of pieces of each length. Pieces of one length are
    numbered from 0; a row holds from its first piece to the next row's of that length.
    """
    rows: list[tuple[int, int, int, int, int]] = []
    placed: Counter[int] = Counter()
    opened = 0
    rooms: list[int] = []  # sorted amounts of room; runs has the sequences that have it
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def put(length: int, each: int, first: int, many: int, room: int) -> None:
        """``each`` pieces of ``length`` into each of ``many`` sequences from ``first``, which have ``room`` left."""
        rows.append((length, placed[length], each, first, capacity - room))
        placed[length] += each * many

    def keep(room: int, first: int, many: int) -> None:
        if room and many:
            if not runs[room]:
                insort(rooms, room)
            runs[room].append((first, many))

    left = {n: c for n, c in counts.items() if c}
    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        fits = bisect_left(large, capacity - longest + 1)
        partner = large[fits - 1] if fits else None
        if partner == longest and left[longest] >= 2:
            many, rest = left[longest] // 2, capacity - 2 * longest
            put(longest, 2, opened, many, capacity)
            left[longest] -= 2 * many
        elif partner is None or partner == longest:
            many, rest = left[longest], capacity - longest
            put(longest, 1, opened, many, capacity)
            left[longest] -= many
        else:
            many, rest = min(left[longest], left[partner]), capacity - longest - partner
            put(longest, 1, opened, many, capacity)
            put(partner, 1, opened, many, capacity - longest)
            left[longest] -= many
            left[partner] -= many
            if not left[partner]:
                large.remove(partner)
        keep(rest, opened, many)
        opened += many
        if not left[longest]:
            large.remove(longest)

    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        todo = left[n]
        while todo:
            at = bisect_left(rooms, n)
            if at == len(rooms):
                many = -(-todo // (capacity // n))
                keep(capacity, opened, many)
                opened += many
                continue
            room = rooms[at]
            first, many = runs[room].pop()
            if not runs[room]:
                rooms.pop(at)
            each = min(room // n, todo)
            used = min(many, todo // each)
            put(n, each, first, used, room)
            todo -= each * used
            keep(room - each * n, first, used)
            keep(room, first + used, many - used)
    return rows


def pieces(docs: DataFrame, capacity: int, definition: str) -> DataFrame:
    """The token pieces of each row of ``docs`` (doc_id, text), and which of its task's pieces of that length each is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen, task = word_tokens(definition), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), words.ids(t.as_py() for t in batch.column(1))):
                ids += END
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), task, int(seen[len(part) // 4])))
                    seen[len(part) // 4] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), SCHEMA.types)], schema=SCHEMA) if rows else pa.RecordBatch.from_pylist([], SCHEMA)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long")


SCHEMA = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("task", pa.int32()), ("nth", pa.int64())])


def packed(docs: DataFrame, capacity: int = 4096, tokenizer: str | None = None) -> DataFrame:
    """Pack the tokens of all ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    A document is its token ids by the tokenizer file ``tokenizer`` and the id 1 as
    its end, so a null or empty text has one token. Only documents longer than
    ``capacity`` are cut. One row per piece: doc_id, piece, start (tokens of the document
    before it), length, ids_crc32, sequence_id and offset (place in the sequence).
    """
    with open(tokenizer or tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    scratch = Scratch(docs.sparkSession)
    # Written, so that each piece keeps the number its task gave it.
    rows = scratch.save(pieces(docs, capacity, definition), "pieces")
    by_task = rows.groupBy("task", "length").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = scratch.save(by_task.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), "starts")
    counts = {r["length"]: r["n"] for r in starts.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most ``capacity`` rows
    # Columns of the plan, sorted by length and piece; its size depends on the capacity alone.
    length, first, each, sequence, offset = np.array(sorted(plan(counts, capacity)) or np.zeros((0, 5)), np.int64).T
    bounds = {n: (a, b) for n, a, b in zip(*[x.tolist() for x in (np.unique(length), np.searchsorted(length, np.unique(length)), np.searchsorted(length, np.unique(length), "right"))])}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, nth = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("length", "nth"))
            at = np.zeros(len(own), np.int64)
            for n in np.unique(own).tolist():
                a, b = bounds[n]
                at[own == n] = a + np.searchsorted(first[a:b], nth[own == n], "right") - 1
            within = nth - first[at]
            out = [batch.column(name) for name in ("doc_id", "piece", "start", "length", "ids_crc32")]
            out += [pa.array(sequence[at] + within // each[at]), pa.array(offset[at] + within % each[at] * own)]
            yield pa.RecordBatch.from_arrays(out, ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    numbered = rows.join(starts.drop("count"), ["task", "length"]).withColumn("nth", F.col("nth") + F.col("before"))
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "nth").mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
