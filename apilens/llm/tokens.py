"""Word-level BPE token ids of texts, which sees each new piece of text once."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_of_character() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(moved)}


#: Lower-case words of Latin letters, and the punctuation after them, which the tokenizer always sets apart.
PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([.,;:!?]*)")
CLOSE = "</w>"
MARK = "|"


class LatinWords:
    """Token ids of many lower-case words of Latin letters at once.

    In the vocabulary, bytes that end a word are symbols of their own. Here a mark ends
    each word and is merged with the byte before it first of all. Merges then follow in
    the order of their ids. That gives the tokenizer's ids, as each of its tokens
    comes from one merge.
    """

    def __init__(self, vocabulary: dict[str, int]):
        byte = byte_of_character()
        ranks, self.id_of = {}, np.zeros(len(vocabulary), np.int64)
        for token, own in vocabulary.items():
            ends = token.endswith(CLOSE)
            spelled = token.removesuffix(CLOSE)
            if any(c not in byte for c in spelled) or MARK in spelled and (ends or len(spelled) > 1):
                continue
            single = len(spelled) == 1
            rank = own if not single else byte[spelled] + 256 * (not ends)
            ranks[bytes(byte[c] for c in spelled) + MARK.encode() * ends] = rank
            self.id_of[rank] = own
        self.ends = np.zeros(len(vocabulary), bool)
        self.ends[[rank for token, rank in ranks.items() if token.endswith(MARK.encode())]] = True
        self.encoding = tiktoken.Encoding("words", pat_str=r"[^|]+\|", mergeable_ranks=ranks, special_tokens={})

    def ids(self, words: list[str]) -> Iterator[bytes]:
        ranks = np.array(self.encoding.encode_ordinary("".join(w + MARK for w in words)), np.int64)
        cuts = np.concatenate([[0], np.flatnonzero(self.ends[ranks]) + 1]) * 4
        ids = self.id_of[ranks].astype("<u4").tobytes()
        return (ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()))


class WordTokens:
    """Token ids of texts, as bytes of little-endian unsigned 32-bit integers.

    The tokenizer drops white space and never joins what it separates, so the ids
    of a text are those of its pieces between blanks in turn. New pieces are encoded
    together, and ids of up to ``limit`` pieces are remembered.
    """

    def __init__(self, definition: str, limit: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.latin = LatinWords(json.loads(definition)["model"]["vocab"])
        self.known: dict[str, bytes] = {"": b""}
        self.limit = limit

    def learn(self, pieces: list[str]) -> None:
        """Encode ``pieces``: plain words as such, others as one text, where the place of a token tells its piece."""
        plain = list(filter(None, map(PLAIN.fullmatch, pieces)))
        words = list({m[1] for m in plain}.difference(self.known))
        self.known.update(zip(words, self.latin.ids(words)))
        others = list((set(pieces).difference(m[0] for m in plain) | {m[2] for m in plain}).difference(self.known))
        if others:
            found = self.tokenizer.encode(" ".join(others), add_special_tokens=False)
            begins = np.cumsum([0, *(len(p) + 1 for p in others)])
            cuts = np.searchsorted(np.array([a for a, _ in found.offsets], np.int64), begins) * 4
            ids = np.array(found.ids, "<u4").tobytes()
            self.known.update((p, ids[a:b]) for p, a, b in zip(others, cuts[:-1].tolist(), cuts[1:].tolist()))
        self.known.update((m[0], self.known[m[1]] + self.known[m[2]]) for m in plain)

    def ids(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; null counts as empty."""
        group: list[list[str]] = []
        size = 0
        for text in texts:
            text = text or ""
            try:  # the tokenizer lower-cases too; here it saves new pieces, and is safe without combining marks
                text = str(text.encode("latin-1"), "latin-1").lower()
            except UnicodeEncodeError:
                pass
            group.append(text.replace("\n", " ").split(" "))
            size += len(text)
            if size > 2_000_000:
                yield from self._grouped(group)
                group, size = [], 0
        yield from self._grouped(group)

    def _grouped(self, texts: list[list[str]]) -> Iterator[bytes]:
        if len(self.known) > self.limit:
            self.known = {"": b""}
        new = list(set().union(*texts).difference(self.known))
        if new:
            self.learn(new)
        for pieces in texts:
            yield b"".join(map(self.known.__getitem__, pieces))
        for long in (p for p in new if len(p) > 64):
            del self.known[long]


@lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    """The encoder of this process: the tasks that a worker runs in turn share what it remembers."""
    return WordTokens(definition)
