"""The language of documents, by a conditional random field over their words.

A word speaks for a language by how it begins and ends, by the characters that follow
each other in it, and as a whole, as an entry of a lexicon. Languages of neighbouring
words speak for each other. So each word of a text that switches languages gets
a probability for every language, and their means over a document tell its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apilens.llm.label_chain import marginals

#: Features are numbered by a hash of so many bits.
BITS = 17
#: Marks before and after a word, so that the sequences at its ends are its affixes.
BEGIN, END = 1, 2
FACTOR = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """For each code point its lower case if it is a letter, else 0."""
    small = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if chr(code).isalpha():
            small[code] = ord(chr(code).lower()[0])
    return small


def _hashed(codes: np.ndarray) -> np.ndarray:
    return ((codes * FACTOR) >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class Words:
    """Words of several texts, one after another: their features, where those of each word begin, and how many words each text has."""

    features: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """The weights of each word's features, added up."""
        return np.add.reduceat(weights[self.features], self.starts, axis=0) if len(self.starts) else np.zeros((0, weights.shape[1]))


def words(texts: list[str | None]) -> Words:
    """The words (runs of letters) of texts. Null counts as empty."""
    joined = "\n".join(t or "" for t in texts)
    own = letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.uint64)
    is_letter = np.concatenate([[False], own > 0, [False]])
    begins, ends = np.flatnonzero(is_letter[1:] & ~is_letter[:-1]), np.flatnonzero(is_letter[:-1] & ~is_letter[1:])
    text_ends = np.cumsum([len(t or "") + 1 for t in texts]) if texts else np.zeros(0, np.int64)
    counts = np.diff(np.searchsorted(begins, text_ends), prepend=0)
    if not len(begins):
        return Words(np.zeros(0, np.int64), np.zeros(0, np.int64), counts)
    # Letters with a mark at both ends of each word.
    sizes = ends - begins + 2
    starts = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(starts, sizes)
    marked = own[np.clip(np.repeat(begins, sizes) + place - 1, 0, max(0, len(own) - 1))]
    marked[starts], marked[starts + sizes - 1] = BEGIN, END
    left = np.repeat(sizes, sizes) - place  # characters from here to the end mark
    features = np.zeros((len(marked), 3), np.int64)
    code = marked.copy()
    for n in (2, 3, 4):
        code[: -n + 1] = code[: -n + 1] * np.uint64(0x110000 + n) + marked[n - 1 :]
        features[:, n - 2] = np.where(left >= n, _hashed(code), -1)
    # The whole word takes the place of the pair that would begin at its end mark.
    powers = FACTOR ** np.arange(64, dtype=np.uint64)
    features[starts + sizes - 1, 0] = _hashed(np.add.reduceat(marked * powers[place % 64], starts))
    kept = features >= 0
    per_word = np.add.reduceat(kept.sum(axis=1), starts)
    return Words(features[kept], np.cumsum(per_word) - per_word, counts)


@dataclass
class LanguageModel:
    """A weight of each feature for each language, and of each language after each other."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def word_languages(self, found: Words) -> np.ndarray:
        """The probability of each language for each word."""
        return marginals(found.sums(self.weights).astype(np.float64), self.moves, found.counts)[0]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of most weight in each text, and its mean probability over the words; ``und`` and 0 without a letter."""
        found = words(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        ends = np.cumsum(found.counts)
        sums = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(self.word_languages(found), axis=0)])
        share = (sums[ends] - sums[ends - found.counts]) / np.maximum(1, found.counts)[:, None]
        named = [self.languages[i] if n else UNKNOWN for i, n in zip(share.argmax(axis=1).tolist(), found.counts.tolist())]
        return named, np.clip(share.max(axis=1), 0, 1)


def train(texts: list[str], languages: list[str], turns: int = 30, rate: float = 0.1, decay: float = 1e-4) -> LanguageModel:
    """A model from texts in known languages, by gradient ascent (Adam) on the likelihood of the languages of their words.

    Up to three texts at a time are joined to one sequence, so that the model sees languages change.
    """
    known = sorted(set(languages))
    order = np.random.default_rng(0).permutation(len(texts))
    found = words([texts[i] for i in order])
    weights, moves = np.zeros((1 << BITS, len(known)), np.float32), np.zeros((len(known), len(known)))
    if not len(found.starts):
        return LanguageModel(known, weights, moves)
    label = np.repeat(np.searchsorted(known, [languages[i] for i in order]), found.counts)
    lengths = np.add.reduceat(found.counts, np.arange(0, len(order), 3))
    used, feature = np.unique(found.features, return_inverse=True)
    own = Words(feature, found.starts, found.counts)
    per_word = np.diff(found.starts, append=len(feature))
    right = np.eye(len(known))[label]
    inner = np.ones(len(label), bool)
    inner[np.cumsum(lengths)[lengths > 0] - 1] = False
    at = np.flatnonzero(inner)
    seen = np.zeros_like(moves)
    np.add.at(seen, (label[at], label[at + 1]), 1)
    values = np.zeros((len(used) + len(known), len(known)))
    first = second = np.zeros_like(values)
    for turn in range(1, turns + 1):
        likely, pairs = marginals(own.sums(values[: len(used)]), values[len(used) :], lengths)
        missing = np.repeat(right - likely, per_word, axis=0)
        slope = np.stack([np.bincount(feature, missing[:, k], len(used)) for k in range(len(known))], axis=1)
        slope = np.concatenate([slope, seen - pairs]) / len(label) - decay * values
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        values = values + rate * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-8)
    weights[used] = values[: len(used)]
    return LanguageModel(known, weights, values[len(used) :])


def held_out(doc_id) -> F.Column:
    """Whether a document is kept from training: a quarter of all, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def train_on(docs: DataFrame, rows: int = 200, chars: int = 600) -> LanguageModel:
    """Train on documents of ``docs`` (doc_id, text, lang) with a language that are not held out.

    For each language at most ``rows`` documents are drawn, the same for the same table,
    and of each a stretch of up to ``chars`` characters, from anywhere in it.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = usable.select("doc_id", "lang").withColumn("nth", F.row_number().over(by_hash)).where(F.col("nth") <= rows).select("doc_id", "lang").distinct()
    start = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.length("text") - chars + 1)).cast("int")
    stretch = usable.select("doc_id", "lang", F.substr("text", start, F.lit(chars)).alias("text"))
    # ``drawn`` has at most ``rows`` short rows per language.
    sample = stretch.join(F.broadcast(drawn), ["doc_id", "lang"]).orderBy("doc_id", "lang", "text").collect()
    return train([r["text"] for r in sample], [r["lang"] for r in sample])


def languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, held_out, lang_pred and score for every row of ``docs`` (doc_id, text).

    The score is the mean probability of the predicted language over the words of the
    text. Texts that are null or have no letter get ``und`` and 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, texts, size = 0, [], 0
            for i, text in enumerate(batch.column(2), 1):
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= 500_000 or i == batch.num_rows:
                    named, score = model.predict(texts)
                    yield pa.RecordBatch.from_arrays([*batch.slice(start, i - start).columns[:2], pa.array(named, pa.string()), pa.array(score)], ["doc_id", "held_out", "lang_pred", "score"])
                    start, texts, size = i, [], 0

    rows = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double")
