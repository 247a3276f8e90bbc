"""Alignment of two tokenizers over a corpus.

Both tokenizers cut the same bytes, each in its own way. Two sparse matrices tell
which bytes every token covers. Their product links the tokens that share bytes.
Places where tokens of both end cut the text into groups; the product of the
matrices of tokens and groups links all tokens of a group.

How often two ids are linked is counted over the whole corpus. Documents are worked
through in chunks. Each chunk lists its distinct pairs of ids, so that only these
lists are counted and looked up, not the links themselves.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apilens.llm.scratch import Scratch
from apilens.llm.sparse import Rows, product_sizes, row_products
from apilens.llm.tokens import byte_of_character, tokenizer_file

#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = "▁"


class ByteTokens:
    """A byte-level BPE tokenizer from its JSON definition. Ids are in the order of the merges."""

    def __init__(self, definition: str):
        found, byte = json.loads(definition), byte_of_character()
        special = {t["content"] for t in found["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in found["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_of[i] = token

    def ids(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=())


class PieceTokens:
    """A SentencePiece BPE tokenizer with byte fallback, which puts a space before each text."""

    def __init__(self, model: bytes, part: int = 500_000):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.part = part
        every = range(self.model.get_piece_size())
        pieces = self.model.id_to_piece(list(every))
        self.bytes_of = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in zip(every, pieces)]
        #: No piece goes from a word on into the next one, so texts may be cut there.
        self.apart = not any(SPACE in p.lstrip(SPACE) for p in pieces)

    def ids(self, text: str) -> list[int]:
        """The ids of a text. A long one is cut before words, whose space each part then gets from the model."""
        found: list[int] = []
        at = 0
        while self.apart and len(text) - at > self.part:
            cut = text.find(" ", at + self.part)
            while cut >= 0 and text[cut - 1] in (" ", SPACE):
                cut = text.find(" ", cut + 1)
            if cut < 0:
                break
            found += self.model.encode(text[at:cut], num_threads=1)
            at = cut + 1
        return found + self.model.encode(text[at:], num_threads=1)


@dataclass
class Aligned:
    """Tokens of two kinds over the same bytes: their ids and the places where they end."""

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray

    @cached_property
    def ends(self) -> tuple[np.ndarray, np.ndarray]:
        """Whether each token of ``a`` and of ``b`` ends where one of the other kind does, and with it a group."""
        found = []
        for own, other in ((self.a_ends, self.b_ends), (self.b_ends, self.a_ends)):
            marks = np.zeros(int(own[-1]) + 1 if len(own) else 1, bool)
            marks[other] = True
            found.append(marks[own])
        return found[0], found[1]

    @cached_property
    def common(self) -> np.ndarray:
        """Places where groups end."""
        return self.a_ends[self.ends[0]]

    def overlaps(self, stretch: int = 500_000) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of tokens (numbers in ``a`` and ``b``) that share a byte.

        Worked out for about ``stretch`` bytes at a time, from one common end to another.
        """
        left, right, start = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        while len(self.common) and start < self.common[-1]:
            end = int(self.common[min(np.searchsorted(self.common, start + stretch), len(self.common) - 1)])
            (i, j), (k, m) = (np.searchsorted(x, [start, end], "right") for x in (self.a_ends, self.b_ends))
            every = np.arange(end - start)
            tokens_to_bytes = Rows.ones(np.diff(self.a_ends[i:j], prepend=start), every)
            bytes_to_tokens = Rows.ones(np.ones(end - start, np.int64), np.repeat(np.arange(k, m), np.diff(self.b_ends[k:m], prepend=start)))
            shared = row_products(tokens_to_bytes, bytes_to_tokens)
            left.append(i + shared.row_of_entries())
            right.append(shared.columns)
            start = end
        return np.concatenate(left), np.concatenate(right)

    @cached_property
    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of the group that each token of ``a`` and of ``b`` is in."""
        of_a, of_b = (np.cumsum(ends) - ends for ends in self.ends)
        return of_a, of_b

    def _group_matrices(self) -> tuple[Rows, Rows]:
        """Which group each token of ``a`` is in, and which tokens of ``b`` each group has."""
        of_a, of_b = self.groups
        return Rows.ones(np.ones(len(of_a), np.int64), of_a), Rows.ones(np.bincount(of_b, minlength=len(self.common)), np.arange(len(of_b)))

    def companions(self) -> np.ndarray:
        """How many tokens of ``b`` are in the group of each token of ``a``."""
        return product_sizes(*self._group_matrices())

    def shared_groups(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of tokens in the same group. Their number grows with the square of a group's size."""
        pairs = row_products(*self._group_matrices())
        return pairs.row_of_entries(), pairs.columns


class Aligner:
    """Aligns the byte-level tokens of a space and a text with its SentencePiece tokens."""

    def __init__(self, a: str, b: bytes):
        self.a, self.b = ByteTokens(a), PieceTokens(b)
        self.a_sizes, self.b_sizes = (np.array(list(map(len, t.bytes_of)), np.int64) for t in (self.a, self.b))
        # Each id as text with what follows it: a comma, or the end of its side of a group.
        self.written = [f"{i}{mark}" for size, marks in ((len(self.a_sizes), ",|"), (len(self.b_sizes), ",;")) for mark in marks for i in range(size)]

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both kinds; none where the text is null or empty or the pieces don't give its bytes back. Byte-level tokens always do."""
        b = self.b.ids(text) if text else []
        if not b or b"".join(map(self.b.bytes_of.__getitem__, b)) != f" {text}".encode():
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return self.a.ids(f" {text}"), np.array(b, np.int64)

    def align(self, tokens: list[tuple[np.ndarray, np.ndarray]]) -> Aligned:
        """The tokens of several texts, one after another."""
        a, b = (np.concatenate([one[side] for one in tokens]).astype(np.int64) for side in (0, 1))
        return Aligned(a, b, np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))

    def groups_written(self, found: Aligned) -> list[str]:
        """The ids of each group, as pieces of text in order: ``a1,a2|b1;``."""
        of_a, of_b = found.groups
        last_a, last_b = found.ends
        a_to, b_to = (np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(found.common)))]) for of in (of_a, of_b))
        # A group has its tokens of ``a`` first: each token comes after those of the other kind in earlier groups, or up to its own.
        texts = np.zeros(len(of_a) + len(of_b), np.int64)
        texts[np.arange(len(of_a)) + b_to[of_a]] = found.a + last_a * len(self.a_sizes)
        texts[np.arange(len(of_b)) + a_to[of_b + 1]] = found.b + last_b * len(self.b_sizes) + 2 * len(self.a_sizes)
        return list(map(self.written.__getitem__, texts.tolist()))


@lru_cache(maxsize=1)
def aligner(a: str, b: bytes) -> Aligner:
    """The aligner of this process, shared by the tasks that a worker runs in turn."""
    return Aligner(a, b)


CHUNKED = "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_group_links long, groups_sha256 string, links array<int>, pairs array<struct<a:int,b:int,many:long>>"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, n_group_links long"
ARROW = pa.schema([
    *((name, pa.int64()) for name in ("chunk", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_group_links")), ("groups_sha256", pa.string()),
    ("links", pa.list_(pa.int32())), ("pairs", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("many", pa.int64())]))),
])


def _chunk_rows(number: int, doc_ids: list[int | None], tokens: list[tuple[np.ndarray, np.ndarray]], by: Aligner) -> Iterator[pa.RecordBatch]:
    """One row per document with its links as numbers of pairs, then one row that lists the chunk's pairs."""
    found = by.align(tokens)
    left, right = found.overlaps()
    width = len(by.b_sizes)
    link, pairs = pd.factorize(found.a[left] * width + found.b[right])
    many = np.bincount(link, minlength=len(pairs))
    written = by.groups_written(found)
    n_a, n_b = (np.array([len(one[side]) for one in tokens], np.int64) for side in (0, 1))
    a_to, b_to = np.cumsum(n_a), np.cumsum(n_b)
    links_to = np.searchsorted(left, a_to)
    sizes = np.concatenate([[0], np.cumsum(by.a_sizes[found.a])])[a_to]
    groups_to = np.searchsorted(found.common, sizes, "right")
    company = np.concatenate([[0], np.cumsum(found.companions())])[a_to]
    digests = []
    for end, own in zip((a_to + b_to).tolist(), (n_a + n_b).tolist()):
        digests.append(hashlib.sha256("".join(written[end - own : end])[:-1].encode()).hexdigest() if own else "")
    each = lambda to: pa.array(np.diff(to, prepend=0))
    links = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], links_to]), pa.int32()), pa.array(link, pa.int32()))
    nothing = pa.nulls(len(tokens), ARROW.field("pairs").type)
    yield pa.RecordBatch.from_arrays(
        [pa.array([number] * len(tokens), pa.int64()), pa.array(doc_ids, pa.int64()), pa.array(n_a), pa.array(n_b), each(groups_to), each(links_to), each(company), pa.array(digests, pa.string()), links, nothing], schema=ARROW
    )
    listed = pa.StructArray.from_arrays([pa.array(pairs // width, pa.int32()), pa.array(pairs % width, pa.int32()), pa.array(many, pa.int64())], fields=list(ARROW.field("pairs").type.value_type))
    whole = pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), listed)
    yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *(pa.nulls(1, t) for t in ARROW.types[1:-1]), whole], schema=ARROW)


def alignments(docs: DataFrame, a: str | None = None, b: str | None = None, chunk_chars: int = 3_000_000) -> DataFrame:
    """Align the tokens of every text of ``docs`` (doc_id, text) by the tokenizer files ``a`` (byte-level) and ``b`` (SentencePiece).

    One row per row: doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of tokens
    that share bytes), n_best (links whose pair of ids is linked as often in the corpus
    as any pair with that id of ``b``), count_sum (sum over the links of how often their
    ids are linked in the corpus), groups_sha256 (digest of all groups' ids) and n_group_links (pairs of tokens
    in the same group). Texts that are null, empty or changed by a tokenizer have no
    tokens: zeros and an empty digest. Repeated rows count as often as they occur.
    """
    with open(a or tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        a_definition = f.read()
    with open(b or tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        b_model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by, number = aligner(a_definition, b_model), TaskContext.get().partitionId() << 32
        ids, tokens, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                tokens.append(by.tokens(text.as_py()))
                size += len(text.as_py() or "")
                if size >= chunk_chars or len(ids) >= 20_000:
                    yield from _chunk_rows(number, ids, tokens, by)
                    ids, tokens, size, number = [], [], 0, number + 1
        if ids:
            yield from _chunk_rows(number, ids, tokens, by)

    def total(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        rows, order = rows.combine_chunks(), np.argsort(pairs["pair"].to_numpy())
        count, best = pairs["count"].to_numpy()[order], pairs["best"].to_numpy(zero_copy_only=False)[order]
        links = rows["links"].combine_chunks()
        link, ends = links.flatten().to_numpy(), np.cumsum(rows["n_links"].to_numpy())
        sums = [np.concatenate([[0], np.cumsum(x[link], dtype=np.int64)]) for x in (best, count)]
        n_best, count_sum = (pa.array(x[ends] - x[ends - rows["n_links"].to_numpy()]) for x in sums)
        out = {name: rows[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
        return pa.table(out | {"n_best": n_best, "count_sum": count_sum, "groups_sha256": rows["groups_sha256"], "n_group_links": rows["n_group_links"]})

    scratch = Scratch(docs.sparkSession)
    chunked = scratch.save(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, CHUNKED), "aligned")
    rows = chunked.where(F.col("pairs").isNull()).drop("pairs")
    own = chunked.where(F.col("pairs").isNotNull()).select(F.col("chunk").alias("of"), F.posexplode("pairs").alias("pair", "ids")).select("of", "pair", "ids.*")
    # Both sums are written before they are joined, so that Spark can split a pair or an id that is everywhere.
    counts = scratch.save(own.groupBy("a", "b").agg(F.sum("many").alias("count")), "pair-counts")
    highest = scratch.save(counts.groupBy("b").agg(F.max("count").alias("highest")), "highest-counts")
    judged = counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    looked_up = own.join(judged, ["a", "b"]).select("of", "pair", "count", "best")
    return rows.groupBy("chunk").cogroup(looked_up.groupBy("of")).applyInArrow(total, RESULT)
