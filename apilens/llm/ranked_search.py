"""The best matching documents of each query, by an exact inner-product search in ball trees.

A document's score is a sum over the query's terms: the weight of a term times its
impact in the document. As vectors, a document has weight times impact for each
term, a query has 1 for each of its terms, and the score is their inner product.

Each task puts its documents into trees of balls. A ball has a centre and a radius, so
no document in it can score more than the centre does, plus the radius times the
query's length. Balls are opened from the best such bound down, until none left can beat
the scores found. Bounds are rounded up; scores are exact whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apilens.llm.scratch import Scratch

#: ASCII without letters and digits separates terms; A-Z are lower-cased.
SPLIT = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Terms are dealt into so many sets, and a ball has a radius for each: a query is then held only to the sets of its own terms.
SETS = 4096


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order; null has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(SPLIT).split()


def impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What terms add to the score of documents of ``lengths`` terms, in which they occur ``counts`` times, before weighting."""
    measure = 50 + 50 * lengths * documents // max(1, all_terms)
    return 1_000_000_000 * counts // (1000 * counts + 20 * measure)


@dataclass
class BallTree:
    """Documents as sparse rows of whole numbers, in the order of the tree's leaves.

    Node i holds the rows from ``spans[i][0]`` to ``spans[i][1]`` and the nodes ``below[i]``, none in a leaf.
    """

    order: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    spans: list[tuple[int, int]]
    below: list[tuple[int, ...]]
    centres: np.ndarray
    radii: np.ndarray

    def bounds(self, query: np.ndarray) -> np.ndarray:
        """No row of a node scores more than this for ``query``, an array of terms."""
        lengths = np.sqrt(np.bincount(query % SETS, minlength=SETS))
        used = np.flatnonzero(lengths)
        return self.centres[:, query].sum(axis=1, dtype=np.float64) * (1 + 1e-5) + self.radii[:, used] @ lengths[used] * (1 + 1e-5) + 1

    def scores(self, node: int, wanted: np.ndarray) -> np.ndarray:
        """Exact scores of a node's rows. ``wanted`` is 1 for each term of the query, else 0."""
        a, b = self.spans[node]
        begin, end = self.starts[a], self.starts[b]
        return np.add.reduceat(self.values[begin:end] * wanted[self.terms[begin:end]], self.starts[a:b] - begin)


def grow(starts: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int, leaf: int = 8) -> BallTree:
    """A tree over sparse rows, none of them empty, with terms below ``width``. Balls are split between two far ends at the median."""
    spans, below, centres, radii, order = [], [], [], [], []

    def rows_of(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the rows' entries, which of the rows each belongs to, and where each row begins among them."""
        many = starts[rows + 1] - starts[rows]
        ends = np.cumsum(many)
        return np.arange(ends[-1]) + np.repeat(starts[rows] - ends + many, many), np.repeat(np.arange(len(rows)), many), ends - many

    def add(rows: np.ndarray) -> int:
        at, row, begins = rows_of(rows)
        term, value = terms[at], values[at].astype(np.float64)
        centre = (np.bincount(term, value, width) / len(rows)).astype(np.float32)
        base = np.bincount(np.arange(width) % SETS, centre.astype(np.float64) ** 2, SETS)
        apart, radius = np.zeros(len(rows)), np.zeros(SETS)
        own, edges = value * (value - 2 * centre[term]), np.concatenate([begins, [len(at)]])
        for i in range(0, len(rows), 200):
            # Squared distances by set of terms: those of the centre alone, changed where a row has a term.
            j = min(i + 200, len(rows))
            part = slice(edges[i], edges[j])
            cell = (row[part] - i) * SETS + term[part] % SETS
            far, size = (np.bincount(cell, x[part], (j - i) * SETS).reshape(-1, SETS) for x in (own, value * value))
            apart[i:j] = far.sum(axis=1)
            radius = np.maximum(radius, (far + 1e-9 * size).max(axis=0))
        node = len(spans)
        spans.append((len(order), len(order) + len(rows)))
        below.append(())
        centres.append(centre)
        radii.append(np.sqrt(np.maximum(0, radius + base * (1 + 1e-9))))
        if len(rows) > leaf and apart.max() + base.sum() > 0:
            towards = np.zeros(width)
            ends = rows_of(rows[[apart.argmax()]])[0]
            towards[terms[ends]] = values[ends]
            # The other end is the row farthest from the first one.
            other = (np.add.reduceat(value * (value - 2 * towards[term]), begins)).argmax()
            ends = rows_of(rows[[other]])[0]
            towards[terms[ends]] -= values[ends]
            side = np.argsort(np.add.reduceat(value * towards[term], begins), kind="stable")
            half = len(rows) // 2
            below[node] = (add(rows[side[:half]]), add(rows[side[half:]]))
        else:
            order.extend(rows.tolist())
        return node

    add(np.arange(len(starts) - 1))
    at, _, begins = rows_of(np.array(order))
    return BallTree(np.array(order), np.concatenate([begins, [len(at)]]), terms[at], values[at], spans, below, np.array(centres), np.array(radii))


class Best:
    """The highest scores of one query so far, equal ones by the lower document number, null ones last."""

    def __init__(self, many: int):
        self.many, self.least = many, 0
        self.scores, self.documents = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, documents: np.ndarray) -> None:
        """Take in rows that score at least as much as the last one held, and more than 0."""
        good = (scores >= self.least) & (scores > 0)
        if good.any():
            scores, documents = np.concatenate([self.scores, scores[good]]), np.concatenate([self.documents, documents[good]])
            order = np.lexsort((documents, -scores))[: self.many]
            self.scores, self.documents = scores[order], documents[order]
            if len(order) == self.many:
                self.least = int(self.scores[-1])


def search(tree: BallTree, documents: np.ndarray, query: np.ndarray, best: Best, width: int) -> int:
    """Bring ``best`` up to date with the rows of ``tree``; returns how many leaves were opened."""
    bounds, wanted, opened = tree.bounds(query), np.zeros(width, np.int64), 0
    wanted[query] = 1
    waiting = [(-bounds[0], 0)]
    while waiting:
        bound, node = heappop(waiting)
        if -bound < best.least:
            break
        if not tree.below[node]:
            a, b = tree.spans[node]
            best.add(tree.scores(node, wanted), documents[tree.order[a:b]])
            opened += 1
        for child in tree.below[node]:
            if bounds[child] >= best.least:
                heappush(waiting, (-bounds[child], child))
    return opened


LAST = np.iinfo(np.int64).max


def _found(docs: DataFrame, items: list[tuple[int, list[bytes]]], top: int, chunk: int, scratch: Scratch, name: str) -> DataFrame:
    """item_id, doc_id and score of the ``top`` documents of every task for each of ``items`` (id, terms)."""
    number = {term: i for i, term in enumerate(sorted({t for _, own in items for t in own}))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                lengths, found = [], []
                for text in part.column(1):
                    words = terms(text.as_py())
                    lengths.append(len(words))
                    held = Counter(map(number.get, words))
                    held.pop(None, None)
                    found.append(held)
                ends = pa.array(np.concatenate([[0], np.cumsum([len(f) for f in found])]), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array([x for f in found for x in side(f)], kind)) for side, kind in ((dict.keys, pa.int32()), (dict.values, pa.int64()))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lengths, pa.int64()), *lists], ["doc_id", "length", "terms", "counts"])

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, length long, terms array<int>, counts array<long>")
    counted = scratch.save(counted, name)
    sizes = counted.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # at most one row per term of the items
    weights = np.zeros(len(number), np.int64)
    for row in held:
        weights[row["term"]] = floor(1000 * log((2 * sizes[0] + 2) / (2 * row["count"] + 1)))
    queries = [(item, np.array(sorted({number[t] for t in own}), np.int64)) for item, own in items]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in queries]
        for batch in batches:
            for start in range(0, batch.num_rows, chunk):
                part = batch.slice(start, chunk)
                many = part.column(2).value_lengths().to_numpy()
                term, times = (part.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                lengths = np.repeat(part.column(1).to_numpy(), many)
                ids = part.column(0).fill_null(LAST).to_numpy()
                tree = grow(np.concatenate([[0], np.cumsum(many)]), term, weights[term] * impacts(times, lengths, *sizes), len(number))
                for (_, query), own in zip(queries, best):
                    search(tree, ids, query, own, len(number))
        for (item, _), own in zip(queries, best):
            if len(own.scores):
                doc_ids = pa.array(own.documents, mask=own.documents == LAST)
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(doc_ids), pa.int64()), doc_ids, pa.array(own.scores)], ["item_id", "doc_id", "score"])

    return counted.where(F.size("terms") > 0).mapInArrow(find, "item_id long, doc_id long, score long")


def ranked(docs: DataFrame, items: DataFrame, top: int = 50, block: int = 1000, chunk: int = 4096) -> DataFrame:
    """The ``top`` documents of ``docs`` (doc_id, text) for each item of ``items`` (item_id, text), by score.

    One row per item and document with a score above 0: item_id, rank (from 1), doc_id
    and score. Equal scores rank by doc_id, null last. Null and empty texts have no
    terms, so they neither find anything nor are found. Rows of ``items`` with the same
    item_id are one item with the terms of all. Repeated documents are ranked each.
    Items are worked through in blocks of about ``block``, each against all documents.
    """
    scratch = Scratch(docs.sparkSession)
    asked = items.select(F.col("item_id").cast("long"), "text").where("text is not null")
    blocks = 1 + asked.count() // block
    found = None
    for i in range(blocks):
        texts: dict[int, list[bytes]] = {}
        for row in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).collect():  # about ``block`` rows
            texts.setdefault(row["item_id"], []).extend(terms(row["text"]))
        part = _found(docs, [(item, sorted(set(own))) for item, own in texts.items()], top, chunk, scratch, f"counted-{i}")
        found = part if found is None else found.unionByName(part)
    by = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # Ranked within parts of an item first, so that no task holds the finds of all tasks.
    first = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(16))).orderBy(*by)
    kept = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(*by))
    return kept.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
