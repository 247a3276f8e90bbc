"""Document quality from a conditional random field over lines.

Every line is good or bad, judged by its own form, that of its neighbours and
their labels. The probabilities of its lines, weighted by length, make the
quality of a document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apilens.llm.crf import ChainCRF, fit

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
STOPS = b".,;:?'\"()-"
SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"
#: Features of one line; see line_features.
WIDTH = 9


def line_features(line: str) -> tuple[float, ...]:
    """Form of a line: length, shares of kinds of characters, and how words repeat. Nothing about what it says."""
    data = line.encode("utf-8", "surrogatepass")
    words = data.split()
    size, count = len(data) or 1, len(words) or 1
    share = lambda kind: (size - len(data.translate(None, kind))) / size if data else 0.0
    symbols = share(SYMBOLS)
    return (
        1.0,
        min(1.0, len(data) / 200),
        share(UPPER),
        share(DIGITS),
        share(STOPS),
        symbols,
        min(1.0, 10 * symbols),
        len(set(words)) / count if words else 1.0,
        sum(map(bytes.__eq__, words, words[1:])) / count,
    )


def document_rows(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines with those of the lines before and after, line counts, and line lengths.

    A null text counts as empty, and an empty text as one empty line.
    """
    own: list[tuple[float, ...]] = []
    counts, sizes = [], []
    for text in texts:
        lines = (text or "").split("\n")
        counts.append(len(lines))
        sizes += [len(line) + 1 for line in lines]
        own += map(line_features, lines)
    rows, lengths = np.array(own, np.float64).reshape(-1, WIDTH), np.array(counts, np.int64)
    before, after = np.zeros_like(rows), np.zeros_like(rows)
    before[1:], after[:-1] = rows[:-1], rows[1:]
    ends = np.cumsum(lengths)
    before[ends - lengths], after[ends - 1] = 0, 0
    return np.concatenate([rows, before, after], axis=1), lengths, np.array(sizes, np.float64)


@dataclass
class QualityModel:
    """A line model, and the logistic curve from the good share of a document to its score."""

    lines: ChainCRF
    offset: float = 0.0
    slope: float = 1.0

    def good_share(self, texts: list[str | None]) -> np.ndarray:
        """The length-weighted mean probability that a document's lines are good."""
        rows, lengths, sizes = document_rows(texts)
        if not len(lengths):
            return np.zeros(0)
        starts = np.cumsum(lengths) - lengths
        return np.add.reduceat(self.lines.marginals(rows, lengths) * sizes, starts) / np.add.reduceat(sizes, starts)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.offset - self.slope * (self.good_share(texts) - 0.5)))


def train(texts: list[str | None], labels: list[int]) -> QualityModel:
    """A model of documents with ``labels`` 1 (good) and 0 (bad). Without documents, every score is 0.5."""
    rows, lengths, _ = document_rows(texts)
    good = np.array(labels, np.int64)
    model = QualityModel(fit(rows, np.repeat(good, lengths), lengths))
    if not len(good):
        return model
    inputs = np.stack([np.ones(len(good)), model.good_share(texts) - 0.5], axis=1)
    curve = np.array([0.0, 1.0])
    for _ in range(25):  # Newton's method, with a small penalty that keeps the curve finite
        likely = 1 / (1 + np.exp(-inputs @ curve))
        slope = inputs.T @ (good - likely) - 0.1 * curve
        bend = (inputs * (likely * (1 - likely))[:, None]).T @ inputs + 0.1 * np.eye(2)
        curve = curve + np.linalg.solve(bend, slope)
    return QualityModel(model.lines, *curve.tolist())


def held_out(doc_id) -> F.Column:
    """Whether a document is kept from training: a fifth of all, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train_on(docs: DataFrame, labels: DataFrame, rows: int = 2000, longest: int = 20_000) -> QualityModel:
    """Train on documents of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) judges and that are not held out.

    At most ``rows`` labels are drawn, the same for the same table, and documents of
    more than ``longest`` characters are left out of the training.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    drawn = usable.groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").where(F.coalesce(F.length("text"), F.lit(0)) <= longest)
    # ``drawn`` has at most ``rows`` rows of two numbers.
    sample = texts.join(F.broadcast(drawn), "doc_id").orderBy("doc_id", "text").limit(rows).collect()
    return train([r["text"] for r in sample], [r["quality"] for r in sample])


def _slices(batch: pa.RecordBatch, column: int, chars: int = 4_000_000) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """``batch`` in parts whose texts have about ``chars`` characters, with these texts."""
    start, texts, size = 0, [], 0
    for i, text in enumerate(batch.column(column)):
        texts.append(text.as_py())
        size += len(texts[-1] or "")
        if size >= chars:
            yield batch.slice(start, i + 1 - start), texts
            start, texts, size = i + 1, [], 0
    if texts:
        yield batch.slice(start), texts


def quality_scores(docs: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of ``least``) for every row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in _slices(batch, 2):
                score = model.scores(texts)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(score), pa.array((score >= least).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, score double, predicted int")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, columns unchanged."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in _slices(batch, place):
                yield part.filter(pa.array(model.scores(texts) >= least))

    return docs.mapInArrow(run, docs.schema)
