"""Byte-level BPE encoding and decoding by a table of token ranks.

A pre-token that is a whole entry of the vocabulary is resolved by a minimal
perfect hash: one slot per token, no empty slots, and a comparison with the token
in the slot. Any other pre-token is merged from single bytes: pairs wait in a heap
by rank, and the bytes form a linked list, so each merge costs a logarithm only.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apilens.llm.tokens import tokenizer_file

#: How a text is split before merging: English contractions, then words, numbers and other runs with a space before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MASK = (1 << 64) - 1
STEP = 0x9E3779B97F4A7C15


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, by id."""
    with open(path, "rb") as f:
        pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, f))
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError(f"the ranks in {path} have gaps")
    return [token for _, token in pairs]


class PerfectHash:
    """A minimal perfect hash of distinct byte strings: ``find`` gives a string's number, or -1 if it isn't one of them.

    Keys are hashed to buckets. Each bucket of several keys, the largest first, gets
    the first multiplier that sends its keys to free slots; a bucket of one key
    names a free slot itself.
    """

    def __init__(self, keys: list[bytes]):
        self.keys, n = keys, len(keys)
        self.digest = hashlib.sha256(b"\0".join(keys)).digest()
        self.buckets = max(1, n // 4)
        hashes = np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64)
        bucket = (hashes % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
        self.moves, slots, free = np.zeros(self.buckets, np.int64), np.full(n, -1, np.int64), np.ones(n, bool)
        tries = np.arange(1, 257, dtype=np.uint64)
        for b in np.argsort(-np.diff(cuts), kind="stable").tolist():
            own = order[cuts[b] : cuts[b + 1]]
            if len(own) < 2:
                break
            base = np.uint64(0)
            while True:
                to = self._slots(hashes[own][None, :], (tries + base)[:, None], n)
                fit = free[to].all(axis=1) & (np.diff(np.sort(to, axis=1), axis=1) > 0).all(axis=1)
                if fit.any():
                    k = int(fit.argmax())
                    self.moves[b] = int(tries[k] + base)
                    slots[to[k]], free[to[k]] = own, False
                    break
                base += np.uint64(256)
        rest = iter(np.flatnonzero(free).tolist())
        for b in np.flatnonzero(np.diff(cuts) == 1).tolist():
            slot = next(rest)
            slots[slot], self.moves[b] = order[cuts[b]], -1 - slot
        self.moves, self.slots = self.moves.tolist(), slots.tolist()

    def __eq__(self, other: object) -> bool:
        return isinstance(other, PerfectHash) and self.digest == other.digest

    def __hash__(self) -> int:
        return hash(self.digest)

    @staticmethod
    def _slots(hashes: np.ndarray, move: np.ndarray, n: int) -> np.ndarray:
        mixed = (hashes ^ (move * np.uint64(STEP))) * np.uint64(STEP)
        return ((mixed >> np.uint64(32)) % np.uint64(n)).astype(np.int64)

    def find(self, key: bytes) -> int:
        if not self.keys:
            return -1
        h = xxhash.xxh64_intdigest(key)
        move = self.moves[h % self.buckets]
        slot = -1 - move if move < 0 else ((((h ^ (move * STEP & MASK)) * STEP & MASK) >> 32) % len(self.slots))
        number = self.slots[slot]
        return number if self.keys[number] == key else -1


class Ranks(dict):
    """Ids of byte strings, -1 for those that are no token; answers of the perfect hash are kept, up to ``limit``."""

    def __init__(self, tokens: PerfectHash, limit: int = 500_000):
        self.tokens, self.limit = tokens, limit

    def __missing__(self, part: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        number = self[part] = self.tokens.find(part)
        return number


class ByteBPE(dict):
    """Encoder and decoder. As a dictionary it holds the ids (as bytes) of pre-tokens seen before, up to ``limit``."""

    def __init__(self, tokens: PerfectHash, limit: int = 800_000):
        self.tokens, self.limit = tokens, limit
        self.split = regex.compile(SPLIT).findall
        self.rank = Ranks(tokens).__getitem__
        self.single = [tokens.find(bytes([b])) for b in range(256)]

    def merged(self, word: bytes) -> list[int]:
        """Ids of a pre-token that is no token itself."""
        rank, n = self.rank, len(word)
        # Part i reaches to ends[i] (0: merged into the part before it); before[] links it backwards.
        ids, ends, before = [self.single[b] for b in word], list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(word[i : i + 2])) >= 0]
        heapify(heap)
        while heap:
            r, i, end = heappop(heap)
            middle = ends[i]
            if not 0 < middle < n or ends[middle] != end:
                continue  # one of the two parts has been merged since
            ids[i], ends[i], ends[middle] = r, end, 0
            if end < n:
                before[end] = i
                after = ends[end]
                if (r := rank(word[i:after])) >= 0:
                    heappush(heap, (r, i, after))
            left = before[i]
            if left >= 0 and (r := rank(word[left:end])) >= 0:
                heappush(heap, (r, left, end))
        return [number for number, end in zip(ids, ends) if end]

    def __missing__(self, word: str) -> bytes:
        part = word.encode()
        whole = self.tokens.find(part)
        ids = array("I", [whole] if whole >= 0 else self.merged(part)).tobytes()
        if len(part) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.keys.__getitem__, array("I", ids)))


@lru_cache(maxsize=1)
def encoder(tokens: PerfectHash) -> ByteBPE:
    """The encoder of this process: the tasks that a worker runs in turn share what it remembers."""
    return ByteBPE(tokens)


def round_trips(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) and decode the ids.

    One row per row of ``docs``: doc_id, n_tokens, ids_sha256 (of the ids as
    little-endian unsigned 32-bit integers) and decoded_sha256 (of the decoded bytes).
    A null text counts as empty. ``ranks`` is a file of token ranks.
    """
    tokens = PerfectHash(read_ranks(ranks or tokenizer_file("byte_bpe_multi_50k.tiktoken")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokens)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py() or "")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
            counts, own, back = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(own, pa.string()), pa.array(back, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
