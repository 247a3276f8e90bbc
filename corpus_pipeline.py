"""From raw documents to training sequences: quality, exact and near duplicates, packing.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage before
kept, and returns a DataFrame. ``run`` writes each result as Parquet and rereads it for
the next stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apilens.llm.exact_dedup import drop_exact_duplicates
from apilens.llm.jobs import table
from apilens.llm.line_quality import keep_good, train_on
from apilens.llm.packing import packed
from apilens.llm.scratch import Scratch
from apilens.llm.simhash import drop_near_duplicates


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return keep_good(docs, train_on(docs, table(spark, folder, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's tokens go in the training sequences."""
    return packed(docs)


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs, scratch = table(spark, folder, "documents"), Scratch(spark)
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
